"""Test prefix tries against a brute-force dictionary of all prefixes of synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from pageweave.llm import count_min, prefix_trie
from pageweave.llm.prefix_trie import build_trie, with_end_digests
from pageweave.sources.scratch import write_scratch_bucketed
from tests.llm.support import random_text
from tests.support.compare import assert_rows, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, depth string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


def group_by_prefix(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    return ids_by_prefix


def brute_force_nodes(conversations):
    """Return each node's `NODE_COLUMNS` and end digest, given (role, text) lists keyed by ID."""
    ids_by_prefix = group_by_prefix(conversations)
    children = defaultdict(list)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)
    leaf_counts, saved_bytes, nodes = {}, {}, []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        node_saved_bytes = (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaf_counts[prefix] = sum(map(leaf_counts.get, child_prefixes)) or 1
        saved_bytes[prefix] = node_saved_bytes + sum(
            map(saved_bytes.get, child_prefixes)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        end_ids = ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
        counts = len(ids), len(child_prefixes), leaf_counts[prefix], saved_bytes[prefix]
        digest = hashlib.sha256(end_ids.encode()).hexdigest()
        nodes.append((ids[0], len(prefix), parent_id, *counts, digest))
    return nodes


def make_conversation_dfs(spark, conversations):
    turn_rows = [
        (i, n, *turn, "x")
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return spark.createDataFrame(turn_rows, TURNS_SCHEMA).repartition(3), ids_df


def assert_nodes(trie, conversations):
    actual_df = with_end_digests(trie).select(*NODE_COLUMNS, "ends_sha256")
    assert_rows(actual_df, brute_force_nodes(conversations))


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 1, "part_turns": 3}])
@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_branching_trie_matches_brute_force_regardless_of_sketch_size(
    spark, monkeypatch, options
):
    if options:
        # Collisions in a sketch of about 150 bytes send many singletons to the exact grouping.
        monkeypatch.setattr(count_min, "MIN_STRIPES", 2)
        monkeypatch.setattr(count_min, "COUNTERS_PER_DIGEST", 0.25)
    rng = random.Random(0)
    messages = [("user", "hi"), ("user", "héllo"), ("assistant", "hi")]
    conversations = {
        7 * i - 50: rng.choices(messages, k=rng.randrange(9)) for i in range(200)
    }
    conversations |= {
        10**12 + i: [("system", "be brief"), *messages] for i in range(100)
    }
    trie = build_trie(*make_conversation_dfs(spark, conversations), **options)
    assert_nodes(trie, conversations)

    ids_by_prefix = group_by_prefix(conversations)
    expected_ends = []
    expected_branches = []
    for i, turns in conversations.items():
        owner_ids = [
            ids_by_prefix[tuple(turns[:depth])][0] for depth in range(len(turns) + 1)
        ]
        expected_ends.append((owner_ids[-1], len(turns), i))
        if (depth := sum(owner_id != i for owner_id in owner_ids) - 1) >= 0:
            reused_bytes = sum(len(text.encode()) for _, text in turns[:depth])
            expected_branches.append((i, depth, owner_ids[depth], reused_bytes))
    assert_rows(trie.ends.drop("n_ends"), expected_ends)
    assert_rows(trie.branches, expected_branches)


def make_diverging_turns(spark):
    """Return the hashed turns of 1,000 20-turn conversations that share only their first turn."""
    turns_df = spark.range(20_000).selectExpr(
        "id div 20 AS conv_id",
        "id % 20 AS turn",
        "'user' AS role",
        "string(id * sign(turn)) text",
    )
    return prefix_trie._hash_turns(turns_df, None)


def test_prefilter_excludes_unique_tails_with_and_without_broadcast(spark):
    shared_lengths = []
    for broadcast_limit in (2**20, 1):
        prefiltered_df = prefix_trie._prefilter_prefixes(
            make_diverging_turns(spark), 1024, broadcast_limit
        )
        n_grouped, n_local = prefiltered_df.agg(
            F.sum(size("shared")), F.sum(size("tail"))
        ).first()
        assert 2000 <= n_grouped < 2050 and n_grouped + n_local == 21_000
        shared_lengths.append(
            sorted(prefiltered_df.select("conv_id", size("shared")).collect())
        )
    assert shared_lengths[0] == shared_lengths[1]


def test_non_broadcast_sketch_shuffles_only_lookups_and_results(spark):
    paths_df = write_scratch_bucketed(
        prefix_trie._paths(
            prefix_trie._chunk_conversations(make_diverging_turns(spark), 1024)
        ),
        "sheaf",
    )
    counts_df = prefix_trie._with_candidate_counts(
        paths_df, count_min.CountMinSketch.sized_for(21_000)
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_sketch_scales_with_stripes_that_fit_in_one_task():
    sketch = count_min.CountMinSketch.sized_for(10**11)
    assert sketch.stripes * sketch.width >= count_min.COUNTERS_PER_DIGEST * 10**11
    assert sketch.n_bytes / sketch.stripes <= 3 * 2**20


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 1}])
def test_handles_edge_case_rows(spark, options):
    long_text = random_text(100_000, 0)
    data = [(1, 5, "ab", "c"), (1, None, None, None), (2, 0, "", ""), (2, 1, "a", "bc")]
    data += [
        (3, 0, "user", long_text),
        (3, 0, "user", long_text),
        (4, 9, "user", long_text),
        (None, 0, "a", "b"),
    ]
    data += [(5, 0, "user", f"{long_text}!")]
    conversations = {1: [("", ""), ("ab", "c")], 2: [("", ""), ("a", "bc")]}
    conversations |= {
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
        5: [("user", f"{long_text}!")],
    }
    turns_df = spark.createDataFrame([(*row, "x") for row in data], TURNS_SCHEMA)
    assert_nodes(build_trie(turns_df, **options), conversations)
    assert_nodes(
        build_trie(turns_df.filter("conv_id = 1"), **options), {1: conversations[1]}
    )
    assert_nodes(build_trie(turns_df.limit(0), **options), {})


def test_orders_tied_turns_deterministically_and_accepts_string_ids(spark):
    data = [(conv_id, 0, "user", text) for conv_id, text in ("xa", "xb", "yb", "ya")]
    trie = build_trie(spark.createDataFrame(data, ["conv_id", "turn", "role", "text"]))
    leaves_df = (
        with_end_digests(trie)
        .filter("n_children = 0")
        .select("conv_id", "depth", "ends_sha256")
    )
    assert list(rows(leaves_df)) == [("x", 2, hashlib.sha256(b"x,y").hexdigest())]
