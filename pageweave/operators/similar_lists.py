"""Set similarity join for finding pages with near-duplicate link lists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from pageweave.functions.integers import integer_divide
from pageweave.operators.joins import (
    lookup_join,
    many_to_many_join,
    measure_size_bytes,
    salted_join,
    side_join,
)
from pageweave.operators.links import repartition_by_source, explode_links
from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import materialize, write_scratch
from pageweave.sources.sizing import scaled_shuffle_partitions

# Lists with up to this many targets are compared as arrays. Longer ones are joined on target.
MAX_ARRAY_TARGETS = 10_000
_PAIR_COLUMNS = ["src_a", "src_b", "size_a", "size_b"]


def _group_identical_lists(links: DataFrame, min_size: int) -> DataFrame:
    """Map each `page` whose list `size` is at least `min_size` to the lowest `src` with that list."""
    hash_aggs = [
        bit_xor(xxhash64(lit(seed), "dst")).alias(f"hash_{seed}") for seed in (0, 1)
    ]
    fingerprints = links.groupBy(col("src").alias("page")).agg(
        count("*").alias("size"), *hash_aggs
    )
    lists = materialize(fingerprints.filter(col("size") >= min_size))
    fingerprint_cols = lists.columns[1:]
    representatives = lists.groupBy(fingerprint_cols).agg(F.min("page").alias("src"))
    return materialize(
        lookup_join(lists, representatives, fingerprint_cols).select(
            "page", "size", "src"
        )
    )


def _order_targets_by_frequency(links: DataFrame, members: DataFrame) -> DataFrame:
    """Order each class's shared targets rarest first; `left` counts a target and those after it."""
    representatives = members.filter(col("page") == col("src")).drop("page")
    class_links = materialize(side_join(links, representatives, ["src"]))
    # Drop targets that occur in only one list: they cannot overlap and would sort first anyway.
    shared_targets = count_by_key(class_links, "dst").filter(col("cnt") > 1)
    shared_links = lookup_join(class_links, shared_targets, ["dst"])
    suffix_length = row_number().over(
        Window.partitionBy("src").orderBy(desc("cnt"), "dst")
    )
    return materialize(
        shared_links.withColumn("left", suffix_length.cast("bigint")).drop("cnt")
    )


def _count_shared_targets(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute the overlap, `n_shared`, of each candidate pair. Requires `size_a <= size_b`."""
    is_long = col("size_b") > MAX_ARRAY_TARGETS
    pairs = write_scratch(candidates, n_long=count_if(is_long))
    short_lists = lists.filter(col("size") <= MAX_ARRAY_TARGETS)
    target_arrays = materialize(short_lists.groupBy("src").agg(collect_list("dst")))
    short_pairs = pairs.rows.filter(~is_long)
    size_bytes = measure_size_bytes(target_arrays)
    for side in "ab":
        side_arrays = target_arrays.toDF(f"src_{side}", f"targets_{side}")
        short_pairs = side_join(
            short_pairs,
            side_arrays,
            [f"src_{side}"],
            size=size_bytes,
            origin=pairs.rows,
        )
    n_shared = F.size(array_intersect("targets_a", "targets_b")).cast("bigint")
    short_overlaps = short_pairs.select(*_PAIR_COLUMNS, n_shared.alias("n_shared"))
    if not pairs.metrics["n_long"]:
        return short_overlaps
    targets = lists.select("src", "dst")
    long_pair_targets = many_to_many_join(
        pairs.rows.filter(is_long), targets.toDF("src_a", "dst"), ["src_a"]
    )
    shared_targets = salted_join(
        long_pair_targets, targets.toDF("src_b", "dst"), ["src_b", "dst"]
    )
    return short_overlaps.union(
        count_by_key(shared_targets, *_PAIR_COLUMNS, name="n_shared")
    )


def _expand_to_page_pairs(class_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand class pairs, including a class paired with itself, into pairs of distinct pages."""
    pairs = class_pairs
    for side in "ab":
        side_members = members.select("src", "page").toDF(f"src_{side}", side)
        pairs = many_to_many_join(materialize(pairs), side_members, [f"src_{side}"])
    n_shared = col("n_shared")
    return pairs.filter("src_a <> src_b OR a < b").select(
        least("a", "b").alias("page_a"),
        greatest("a", "b").alias("page_b"),
        n_shared,
        (n_shared / (col("size_a") + col("size_b") - n_shared)).alias("similarity"),
    )


def similar_link_lists(
    adjacency: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_shared: int = 5
) -> DataFrame:
    """Find source pairs with at least `min_shared` common targets and Jaccard `min_similarity`.

    Identical lists are deduplicated into equivalence classes by a 128-bit hash and only expanded
    into page pairs in the result, so duplicates add no cost to the search.

    Candidates come from prefix and positional filtering (Xiao et al., 2008): with targets ordered
    rarest first, two similar lists must share a prefix target with enough targets remaining in both.
    Only prefixes are joined, so the most linked pages generate no candidates but still count
    towards the overlap when a candidate pair is verified.
    """
    if not 0 < min_similarity <= 1 or min_shared < 1:
        raise ValueError(
            "min_similarity must be above 0 and up to 1, and min_shared positive"
        )

    def compute_min_overlap(ratio: Fraction, size: Column) -> Column:
        numerator, denominator = ratio.as_integer_ratio()
        return greatest(
            integer_divide(size * numerator + denominator - 1, lit(denominator)),
            lit(min_shared),
        )

    def select_prefixes(lists: DataFrame, ratio: Fraction, side: str) -> DataFrame:
        prefixes = lists.filter(col("left") >= compute_min_overlap(ratio, col("size")))
        return prefixes.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("src", "size", "left")}
        )

    overlap_ratio = min_similarity / (1 + min_similarity)
    min_overlap = compute_min_overlap(overlap_ratio, col("size_a") + col("size_b"))
    with scaled_shuffle_partitions(adjacency):
        links = materialize(explode_links(repartition_by_source(adjacency)).distinct())
        members = _group_identical_lists(links, min_shared)
        lists = _order_targets_by_frequency(links, members)
        prefixes_a = select_prefixes(lists, 2 * overlap_ratio, "a")
        prefixes_b = select_prefixes(lists, min_similarity, "b")
        candidates = (
            many_to_many_join(prefixes_a, prefixes_b, ["dst"])
            .filter("size_a < size_b OR (size_a = size_b AND src_a < src_b)")
            .filter(least("left_a", "left_b") >= min_overlap)
            .select(_PAIR_COLUMNS)
            .distinct()
        )
        similar_pairs = _count_shared_targets(candidates, lists).filter(
            col("n_shared") >= min_overlap
        )
        duplicate_classes = (
            members.filter(col("page") != col("src")).drop("page").distinct()
        )
        self_pairs = duplicate_classes.select("src", "src", "size", "size", "size")
        return _expand_to_page_pairs(similar_pairs.union(self_pairs), members)
