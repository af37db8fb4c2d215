"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

The schedule is built first. Slot i is assigned to the source whose interval of the cumulative
targets contains the i-th van der Corput point, and slots are ranked within each source. Any
contiguous range of the schedule then matches the target mix, with an error in blocks that is
logarithmic in the length of the range.

Each source then fills only its assigned slots. Its documents are shuffled, concatenated and split
into blocks with equal word counts, and its k-th block goes to its k-th slot.

Planning shuffles only document sizes, never text, and large sources are spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pageweave.llm.tables import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unique_column_name,
    word_count,
)
from pageweave.operators.joins import lookup_join, salted_join, side_join, total_bytes
from pageweave.operators.ordering import number_rows, running_total
from pageweave.sources.scratch import materialize, write_scratch

BLOCK_WORDS = 2048
# Bin size for the range join between points and source intervals.
_CELL_POINTS = 256
_WORD_AND_SPACE = rf"{WORD_PATTERN}\s*"


class MixPlan(NamedTuple):
    """The DataFrames that describe a mix.

    - `documents`: one row per input row, with its `doc_id`, `source` and `size` in words, its
      source's `source_size` and `target`, the number of words `taken` from it, the number of
      `passes` (epochs) that use it, and its `pieces` in the schedule.
    - `schedule`: one row per piece, to be read in order of `slot` and then `place`. Slots are
      numbered consecutively from 0. A piece is a span of `n_words` words of `doc_id`, starting at
      `first_word`, in the given `epoch` of its source.
    """

    documents: DataFrame
    schedule: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    ranked = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", get(weights, (col("pos") - 1) % len(cycle)).alias("weight")
    )


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that joins preserve the null source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null"))


def _content_key() -> Column:
    return struct("doc_id", xxhash64(_source_key(), "text").alias("content"))


def _water_filling_level(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of `weight` that use the budget, capping each source at `supply`."""
    level = 0.0
    while True:
        is_capped = col("supply") <= level * col("weight")
        capped_supply, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("supply"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_supply or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `source_size`, `target` and `quota` (the target in whole words)."""
    totals = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    weighted = totals.join(source_weights, "source_key", "left").withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "supply": col("source_size") * float(max_epochs),
        }
    )
    sources = write_scratch(weighted, words=F.sum("source_size"))
    level = _water_filling_level(sources.rows, volume * (sources.metrics["words"] or 0))
    target = least("supply", level * col("weight"))
    quota = least(F.round(target).cast("bigint"), floor("supply"))
    return sources.rows.select(
        "source_key", "source_size", target.alias("target"), quota.alias("quota")
    )


def _point(slot: Column, n_slots: int) -> Column:
    """Return the rank of a slot's van der Corput point among the first `n_slots` points.

    Another point is smaller if its slot has a 0 in the lowest bit where the two slots differ. Ranks
    are evenly spaced, so even a single-block source is assigned exactly its share.
    """
    terms = (
        bit_get(slot, lit(bit)) * (shiftright(n_slots - 1 - slot % 2**bit, bit + 1) + 1)
        for bit in range(n_slots.bit_length())
    )
    return sum(terms, lit(0))


def _schedule_slots(sources: DataFrame, n_slots: int, block_words: int) -> DataFrame:
    """Assign each `slot` to a source and to a `block` index within that source.

    `room` is the slot's capacity in words: a full block, or the source's remaining quota if less.
    """
    bins = expr(
        f"sequence(first_point div {_CELL_POINTS}, last_point div {_CELL_POINTS})"
    )
    intervals = sources.filter(col("quota") > 0).select(
        "source_key", "quota", "first_point", "last_point", explode(bins).alias("cell")
    )
    slots = sources.sparkSession.range(n_slots).toDF("slot")
    points = slots.withColumn("point", _point(col("slot"), n_slots))
    binned = points.withColumn("cell", expr(f"point div {_CELL_POINTS}"))
    assigned = lookup_join(binned, intervals, ["cell"]).filter(
        "point BETWEEN first_point AND last_point"
    )
    ranked = number_rows(
        assigned.select("slot", "source_key", "quota"), ["slot"], ["source_key"]
    )
    block = col("pos") - 1
    capacity = least(col("quota") - block * block_words, lit(block_words))
    return materialize(
        ranked.withColumns({"block": block, "room": capacity}).drop("quota", "pos")
    )


def _pieces(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to `room` words and split them into blocks."""
    epochs = sequence(lit(0), expr("int((room - 1) div source_size)"))
    doc_epochs = docs.filter((col("size") > 0) & (col("room") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    shuffled = doc_epochs.withColumn(
        "draw", xxhash64("content_key", "epoch", lit(seed))
    )
    with_offsets = running_total(
        shuffled.drop("content_key", "source_size", "target"),
        col("size"),
        ["epoch", "draw", "row"],
        ["source_key"],
        "end",
    )
    clipped = with_offsets.withColumns(
        {"start": col("end") - col("size"), "end": least("end", "room")}
    ).filter(col("start") < col("end"))
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return clipped.withColumn("block", explode(blocks)).select(
        *["row", "doc_id", "source", "source_key", "epoch", "block"],
        (piece_start - block_start).alias("place"),
        (piece_start - col("start")).alias("first_word"),
        (least("end", block_start + block_words) - piece_start).alias("n_words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the total word count of `docs` (`doc_id`, `source`, `text`).

    The word budget is allocated in proportion to `weights` (`source`, `weight`). Each source is
    capped at `max_epochs` times its size, and any shortfall is redistributed among the others. Each
    source's last block is truncated to meet its target exactly. The result depends only on the
    input rows and `seed`.

    A null source is treated like any other, and sources without a positive weight contribute
    nothing. Null and empty texts have size 0 and are never selected. Long texts span multiple
    blocks. Duplicate rows and rows with a null id each count as a document. Other columns are
    ignored, and empty input produces an empty mix.
    """
    if block_words < 1 or volume < 0 or max_epochs < 0:
        raise ValueError(
            "block_words must be positive, volume and max_epochs not negative"
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key().alias("source_key"),
            _content_key().alias("content_key"),
            word_count(text_or_empty()).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    n_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    cumulative = running_total(
        _compute_source_targets(doc_sizes, weights, volume, max_epochs),
        n_blocks,
        ["source_key"],
    )
    interval = {"first_point": col("total") - n_blocks, "last_point": col("total") - 1}
    sources = write_scratch(cumulative.withColumns(interval), blocks=F.sum(n_blocks))
    slots = _schedule_slots(sources.rows, sources.metrics["blocks"] or 0, block_words)

    capacities = (
        slots.groupBy("source_key").agg(F.sum("room").alias("room")).hint("merge")
    )
    targets = sources.rows.select("source_key", "source_size", "target")
    allocations = targets.join(capacities, "source_key", "left")
    allocation_table = write_scratch(allocations, size=total_bytes(allocations))
    with_targets = side_join(
        doc_sizes,
        allocation_table.rows,
        ["source_key"],
        size=allocation_table.metrics["size"],
    )
    pieces = _pieces(with_targets, block_words, seed)
    schedule = materialize(
        pieces.join(slots.drop("room").hint("merge"), ["source_key", "block"])
    )
    usage = schedule.groupBy("row").agg(
        F.sum("n_words").alias("taken"),
        count_if(col("first_word") == 0).alias("passes"),
        collect_list(struct("slot", "place", "first_word", "n_words")).alias("pieces"),
    )
    documents = with_targets.join(usage.hint("merge"), "row", "left").fillna(
        0, ["taken", "passes"]
    )
    return MixPlan(
        documents.select(
            *["doc_id", "source", "size", "source_size", "target", "taken", "passes"],
            sort_array(coalesce("pieces", array())).alias("pieces"),
            "content_key",
        ),
        schedule.select(
            "slot", "place", "source", "epoch", "doc_id", "first_word", "n_words"
        ),
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the full rows of `docs` in schedule order, once per epoch that selects them.

    Rows are ordered by the position of their first word in the schedule, and that order is
    preserved when writing to files. Documents are never truncated, so a source may exceed its
    target, but by less than one document.

    All columns pass through, regardless of name. Rows with the same id, source and text share one
    representative row. Null and empty texts are never selected, and empty input produces no rows.
    """
    key_col = unique_column_name(docs, "content_key")
    start_col = unique_column_name(docs, "start")
    first_pieces = F.filter("pieces", lambda piece: piece["first_word"] == 0)
    selected = materialize(
        plan.documents.select("content_key", explode(first_pieces)).toDF(
            key_col, start_col
        )
    )
    deduplicated = docs.withColumn(key_col, _content_key()).dropDuplicates([key_col])
    return (
        salted_join(selected, deduplicated, [key_col])
        .orderBy(start_col)
        .drop(key_col, start_col)
    )


def build_mixed_blocks(
    docs: DataFrame, plan: MixPlan, separator: str = "\n\n"
) -> DataFrame:
    """Build the exact mix: one row per `slot`, with `source`, `n_words`, `doc_ids` and `text`.

    Training should read the blocks in slot order. All blocks have the same word count, except for
    each source's last block. Pieces keep the whitespace after each word and are joined with
    `separator`. Each text is tokenized once, regardless of how many blocks it spans.

    Null and empty texts are excluded, missing ids are listed as null, other columns are ignored,
    and empty input produces no blocks.
    """

    def slice_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            piece_words = F.slice(words, piece["first_word"] + 1, piece["n_words"])
            return piece.withField("text", array_join(piece_words, ""))

        return transform("pieces", with_text)

    selected = plan.documents.filter(col("passes") > 0)
    doc_pieces = materialize(
        selected.select("content_key", "doc_id", "source", "pieces")
    )
    texts = docs.select(_content_key().alias("content_key"), "text").distinct()
    words = regexp_extract_all("text", lit(_WORD_AND_SPACE), 0)
    pieces = salted_join(doc_pieces, texts, ["content_key"]).select(
        "doc_id", "source", inline(let(words, slice_pieces))
    )
    blocks = pieces.groupBy("slot", "source").agg(
        F.sum("n_words").alias("n_words"),
        sort_array(collect_list(struct("place", "doc_id", "text"))).alias("pieces"),
    )
    return blocks.withColumns(
        {"doc_ids": col("pieces.doc_id"), "text": array_join("pieces.text", separator)}
    ).drop("pieces")
