"""Test that shards are balanced, slots are contiguous and resharding moves few rows."""

import bisect
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from pageweave.llm.queries import shard_layout
from pageweave.llm.sharding import (
    VIRTUAL_NODES,
    assign_shards,
    build_ring_nodes,
    shard_in_order,
)
from tests.llm.support import documents, collect_sorted, read_table_rows
from tests.support.compare import collect_by_key, physical_plan, rows


def assert_balanced(result_df, n_shards, n_rows):
    assignments = rows(result_df.select("shard", "slot"))
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == Counter(
        (shard, slot) for shard in range(n_shards) for slot in range(loads[shard])
    )
    assert sum(loads.values()) == n_rows
    assert {loads[shard] for shard in range(n_shards)} <= {
        n_rows // n_shards,
        n_rows // n_shards + 1,
    }


def test_balances_documents_across_shards_without_python_udfs(spark, medium_dir):
    result_df = shard_layout(spark, medium_dir)
    docs = read_table_rows(medium_dir, "documents")
    assert_balanced(result_df, 24, len(docs))
    expected_sizes = {doc["doc_id"]: len(doc["text"].encode()) + 8 for doc in docs}
    assert collect_by_key(result_df.select("doc_id", "size")) == expected_sizes
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "RDD")
    )


def test_layout_of_edge_case_texts_matches_sequential_assignment(spark, tmp_path):
    texts = [None, "", "é" * 100_000, *["same"] * 197]
    docs_df = documents(spark, texts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    nodes = build_ring_nodes(24, VIRTUAL_NODES)
    positions = collect_by_key(
        docs_df.select("doc_id", shiftrightunsigned(xxhash64("doc_id"), 2))
    )
    start_nodes = {
        i: bisect.bisect_left(nodes, (pos,)) % len(nodes)
        for i, pos in positions.items()
    }
    unassigned = sorted(
        start_nodes, key=lambda i: (nodes[start_nodes[i]][1:], positions[i])
    )
    loads, assignments, distance = Counter(), {}, 0
    while unassigned := [i for i in unassigned if i not in assignments]:
        for i in unassigned:
            shard = nodes[(start_nodes[i] + distance) % len(nodes)].shard
            if loads[shard] < len(range(shard, len(texts), 24)):
                assignments[i], loads[shard] = (shard, loads[shard]), loads[shard] + 1
        distance += 1
    encoded = [(text or "").encode() for text in texts]
    assert [
        tuple(row.values())
        for row in collect_sorted(shard_layout(spark, str(tmp_path)))
    ] == [
        (i, len(data) + 8, zlib.crc32(data), "rows", *assignments[i], None)
        for i, data in enumerate(encoded)
    ]


def test_slots_follow_file_order_regardless_of_file_size(spark, tmp_path):
    # Spark reads the largest files first, and here those are the last ones.
    numbered_df = spark.range(600, numPartitions=6).selectExpr(
        "id % 7 AS doc_id", "id AS place"
    )
    numbered_df.selectExpr("*", "sequence(0, place) AS row").write.parquet(
        input_dir := f"{tmp_path}/in"
    )
    result_df = shard_in_order(spark.read.parquet(input_dir), 5)
    assert_balanced(result_df, 5, 600)
    result_rows = result_df.select("shard", "slot", "place").collect()
    assert sorted(result_rows) == sorted(
        result_rows, key=lambda row: (row.shard, row.place)
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    keys_df = spark.range(3000).withColumn(
        "position", shiftrightunsigned(xxhash64("id"), 2)
    )
    assigned_rows = collect_sorted(
        assign_shards(keys_df, 10, key="id", slack=0.1, virtual_nodes=2), "id"
    )
    nodes = build_ring_nodes(10, 2)
    loads = Counter(row["shard"] for row in assigned_rows)
    assert max(loads.values()) == 330
    for row in assigned_rows:
        node_index = bisect.bisect_left(nodes, (row["position"],))
        while (shard := nodes[node_index % len(nodes)].shard) != row["shard"]:
            assert loads[shard] == 330
            node_index += 1


def test_adding_a_shard_moves_few_rows(spark):
    keys_df = spark.range(20_000)
    before, after = (
        collect_by_key(assign_shards(keys_df, n, key="id").drop("slot"))
        for n in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 2.5 * len(before) / 25


@pytest.mark.parametrize("copies", [0, 3, 3000])
def test_null_duplicate_and_hot_keys_get_unique_slots(spark, many_partitions, copies):
    data = [(None, None, "old", {"a": 1}), (7, "", "old", None)] * copies
    input_df = spark.createDataFrame(
        data, "doc_id long, `a.b` string, SLOT string, row map<string,int>"
    )
    result_df = assign_shards(input_df, 7)
    assert result_df.columns == ["doc_id", "a.b", "row", "shard", "slot"]
    assert_balanced(result_df, 7, len(data))
