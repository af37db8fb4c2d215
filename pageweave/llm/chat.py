"""Format conversations for training, with turn delimiters and a loss mask over the responses."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from pageweave.llm.tables import text_or_empty
from pageweave.llm.templates import Template
from pageweave.operators.joins import side_join, total_bytes
from pageweave.operators.ordering import number_rows
from pageweave.sources.scratch import write_scratch

TURNS_PER_PART = 1000
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>")
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
  {{- turn_start ~ (message.role | urlencode) ~ '\n' -}}
  {%- if message.role == 'assistant' -%}
    {%- generation -%} {{- message.content -}} {%- endgeneration -%}
  {%- else -%}
    {{- message.content -}}
  {%- endif -%}
  {{- turn_end ~ '\n' -}}
{%- endfor -%}
{%- if add_generation_prompt -%} {{- turn_start ~ 'assistant\n' -}} {%- endif -%}
"""
CHATML_CONSTANTS = {
    "turn_start": CONTROL_STRINGS[0],
    "turn_end": CONTROL_STRINGS[1],
    "add_generation_prompt": False,
}

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 1000


class ControlStringEscaper:
    """Escapes control strings by inserting a backslash after their first character.

    Matching is case-insensitive. Text that already looks escaped gets another backslash, so
    escaping is always reversible. All other text is unchanged.
    """

    def __init__(self, control_strings: Sequence[str] = CONTROL_STRINGS) -> None:
        reserved_chars = {control[:1].lower() for control in control_strings} | {"\\"}
        for control in control_strings:
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:].lower())
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap another"
                )
        patterns = [
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in control_strings
        ]
        start_pattern = "|".join(patterns) or "(?!)"
        self._plain = re.compile(f"({start_pattern})", re.IGNORECASE)
        self._escaped = re.compile(rf"({start_pattern})\\", re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Escape every control string in `text`."""
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._escaped.sub(r"\1", text)


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation `part`, with sorted `messages` and the `total` turn count.

    `total` covers the whole conversation. Only multi-part conversations need row numbers. These are
    assigned with range partitioning, so no single task has to process a whole long conversation.
    """
    sort_columns = {
        "unnumbered": col("turn").isNull(),
        "turn": col("turn"),
        "role": text_or_empty("role"),
        "content": text_or_empty("text"),
    }
    keyed_df = turns.select(
        "conv_id",
        to_json(struct("conv_id")).alias("key"),
        *[column.alias(name) for name, column in sort_columns.items()],
    )
    counts_df = keyed_df.groupBy("key").agg(count("*").alias("total"))
    long_convs = write_scratch(
        counts_df.where(col("total") > turns_per_part), size=total_bytes(counts_df)
    )
    parts_df = keyed_df.withColumns(
        {"part": lit(0).cast("long"), "total": lit(None).cast("long")}
    )
    if long_convs.count:
        size = long_convs.metrics["size"]
        long_turns_df = side_join(keyed_df, long_convs.rows, ["key"], size=size)
        tagged_df = long_turns_df.withColumn("origin", spark_partition_id())
        numbered_df = number_rows(tagged_df, [*sort_columns, "origin"], ["key"])
        split_df = numbered_df.withColumn(
            "part", expr(f"(pos - 1) div {turns_per_part}")
        )
        short_turns_df = side_join(
            parts_df, long_convs.rows, ["key"], "left_anti", size=size
        )
        parts_df = short_turns_df.unionByName(split_df.drop("origin", "pos"))
    return parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct(*sort_columns))).alias("messages"),
        coalesce(F.max("total"), count("*")).alias("total"),
    )


def format_conversations(
    turns: DataFrame,
    template: str = CHATML_TEMPLATE,
    constants: Mapping[str, Any] | None = None,
    *,
    control_strings: Sequence[str] = CONTROL_STRINGS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation's rows (`conv_id`, `turn`, `role`, `text`) with a chat template.

    The template (see `pageweave.llm.templates`) is compiled once, before any job runs. It receives
    each message's `role` and `content` with `control_strings` escaped to prevent turn injection.

    The result has `conv_id`, `part`, `text` and `loss_spans`, the code point ranges that the
    template marks as generation. Each conversation produces one row, part 0, unless it has more
    than `turns_per_part` turns. In that case, concatenating its parts in order gives the full text.

    A null role or text is treated as empty, and texts are never truncated. Null turns sort last,
    with ties broken by role and text. Duplicate rows are all rendered. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    compiled = Template(template, {**CHATML_CONSTANTS, **(constants or {})})
    escaper = ControlStringEscaper(control_strings)

    def render(messages: list[dict], offset: int, total: int) -> tuple:
        escaped = [
            {name: escaper.escape(m[name]) for name in ("role", "content")}
            for m in messages
        ]
        return compiled.render(escaped, offset, total)

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_parts(
        messages: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        rows = zip(messages, offsets.to_pylist(), totals.to_pylist())
        return pa.array(
            [render(m.as_py(), offset, total) for m, offset, total in rows],
            _RENDERED_TYPE,
        )

    rendered = render_parts("messages", col("part") * turns_per_part, "total")
    parts_df = _split_conversations(turns, turns_per_part).withColumn(
        "rendered", rendered
    )
    return parts_df.select("conv_id", "part", "rendered.*")


def _digest_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    unescape = ControlStringEscaper().unescape
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in _CHATML_TURN_PATTERN.findall(part["text"]):
                turns_hash.update(
                    f"{unescape(unquote(role))}\n{unescape(text)}\n".encode()
                )
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations in the default format and compute checksums to compare with the source.

    Each `conv_id` gets `n_turns`, `turns_sha256` (over each role and text, both newline-terminated),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and
    `formatted_chars`. Hashing is sequential, so all parts of a conversation stream through a single
    task, one batch at a time.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _digest_conversations(
            row for batch in batches for row in batch.to_pylist()
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(digest_partition, schema)
