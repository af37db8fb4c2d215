"""Test source mixing targets and schedules against pure Python references."""

from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import explode, lit, when, xxhash64

from pageweave.llm import mixing
from pageweave.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
)
from pageweave.llm.queries import source_mix
from tests.llm.support import random_text, collect_sorted, read_table_rows
from tests.support.compare import collect_by_key, rows

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining_words = volume * sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: remaining_words * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped
        }
        over_cap = {
            name for name in targets if targets[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | {name: max_epochs * sizes[name] for name in capped}
        capped |= over_cap


def expected_slot_sources(quotas, block_words):
    """Return the source of each slot. `quotas` must be in the order of the sources' intervals."""
    block_sources = [
        name for name, quota in quotas.items() for _ in range(0, quota, block_words)
    ]
    bit_reversed_slots = sorted(
        range(len(block_sources)), key=lambda slot: f"{slot:032b}"[::-1]
    )
    return [name for _, name in sorted(zip(bit_reversed_slots, block_sources))]


def test_document_allocations_match_word_by_word_schedule(spark, medium_dir):
    actual = collect_sorted(source_mix(spark, medium_dir))
    sizes = {row["doc_id"]: row["size"] for row in actual}
    quotas = dict(
        sorted({row["source"]: int(row["target"] + 0.5) for row in actual}.items())
    )
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    shuffle_key = xxhash64(mixing._content_key(), "epoch", lit(0))
    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1])))
    word_doc_ids = defaultdict(list)
    for source, *_, doc_id in sorted(
        doc_epochs.select("source", "epoch", shuffle_key, "doc_id").collect()
    ):
        word_doc_ids[source] += [doc_id] * sizes[doc_id]

    streams = {name: islice(word_doc_ids[name], quotas[name]) for name in word_doc_ids}
    slots = defaultdict(list)
    for slot, source in enumerate(expected_slot_sources(quotas, mixing.BLOCK_WORDS)):
        for doc_id in islice(streams[source], mixing.BLOCK_WORDS):
            slots[doc_id].append(slot)
    assert [(row["taken"], row["first_slot"], row["last_slot"]) for row in actual] == [
        (len(slots[i]), min(slots[i], default=None), max(slots[i], default=None))
        for i in sizes
    ]


def test_source_without_slots_contributes_no_words(spark, small_dir, monkeypatch):
    original_point = mixing._point
    monkeypatch.setattr(
        mixing, "_point", lambda slot, n: when(slot < 3, original_point(slot, n))
    )
    assert (
        source_mix(spark, small_dir)
        .filter("taken > 0")
        .select("source")
        .distinct()
        .count()
        <= 3
    )


def test_handles_long_document_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, random_text(200_000, 0), None, "extra")], SOURCED_DOCUMENTS_SCHEMA
    )
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]), volume=1.5, max_epochs=2)
    words = [
        w
        for block in collect_sorted(build_mixed_blocks(docs, mix), "slot")
        for w in block["text"].split()
    ]
    assert words == (random_text(200_000, 0).split() * 2)[:300_000]
    empty_mix = mix_sources(docs := docs.limit(0), assign_cyclic_weights(docs, [1]))
    results = (
        *empty_mix,
        build_mixed_blocks(docs, empty_mix),
        build_mixed_documents(docs, empty_mix),
    )
    assert all(result.isEmpty() for result in results)


def test_every_source_meets_its_target(spark, small_dir):
    sizes = Counter()
    for doc in read_table_rows(small_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    targets = expected_targets(sizes, weights, 1.5, 2)
    words_by_source = Counter()
    for row in collect_sorted(source_mix(spark, small_dir)):
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        words_by_source[row["source"]] += row["taken"]
    assert words_by_source == pytest.approx(targets, abs=0.5)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [("é",), (None,), ("Z",), ("a",), ("a",), ("",)], "source string"
    )
    assert collect_by_key(assign_cyclic_weights(docs, [5, 2, 1])) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_schedule_follows_van_der_corput_sequence_with_edge_case_rows(
    spark, many_partitions
):
    data = [
        (i, random_text(5 + i % 40, i), ("hot", "hot", None)[i % 3], "extra")
        for i in range(150)
    ]
    data += [
        (150, None, "hot", None),
        (151, " ", "empty", None),
        (152, random_text(900, 0), "null", None),
    ]
    data += [
        (153, "has no weight", "other", None),
        (None, "no id", None, None),
        data[0],
    ]
    docs = spark.createDataFrame(data, SOURCED_DOCUMENTS_SCHEMA)
    weight_rows = [
        ("hot", 2.0),
        (None, 1.0),
        ("null", 9.0),
        ("empty", 1.0),
        ("absent", 5.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    mix = mix_sources(docs, weights, volume=1.2, max_epochs=2, block_words=16)

    segments = mix.schedule.toArrow().to_pylist()
    words_by_slot = Counter()
    words_by_source = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment["slot"], segment["place"])
    ):
        assert segment["place"] == words_by_slot[segment["slot"], segment["source"]]
        words_by_slot[segment["slot"], segment["source"]] += segment["n_words"]
        words_by_source[segment["source"]] += segment["n_words"]
    assert (
        words_by_source.keys() == {"hot", None, "null"}
        and words_by_source["null"] == 1800
    )
    assert words_by_source["hot"] == pytest.approx(2 * words_by_source[None], abs=2)
    assert sum(n_words != 16 for n_words in words_by_slot.values()) <= 3

    quotas = {name: words_by_source[name] for name in ("hot", "null", None)}
    assert list(words_by_slot) == list(enumerate(expected_slot_sources(quotas, 16)))

    repartitioned_mix = mix_sources(
        docs.repartition(3), weights, volume=1.2, max_epochs=2, block_words=16
    )
    assert rows(repartitioned_mix.schedule) == rows(mix.schedule)
    assert mix.documents.count() == len(data)
    mixed_docs = build_mixed_documents(docs, mix).collect()
    scheduled_ids = [
        segment.doc_id
        for segment in sorted(mix.schedule.collect())
        if segment.first_word == 0
    ]
    assert (
        set(mixed_docs) <= set(data)
        and [row.doc_id for row in mixed_docs] == scheduled_ids
    )


def test_blocks_contain_scheduled_words_and_preserve_whitespace(spark):
    texts = {
        1: " one\ttwo\n\nthree\xa0still ",
        2: random_text(500, 2),
        3: None,
        4: "",
        None: "no id",
    }
    data = [(i, text, "long" if i == 2 else None, "extra") for i, text in texts.items()]
    docs = spark.createDataFrame(data + data[:1] * 40, SOURCED_DOCUMENTS_SCHEMA)
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), volume=1.5, max_epochs=2, block_words=8
    )
    schedule = sorted(mix.schedule.collect())

    blocks = collect_sorted(build_mixed_blocks(docs, mix, separator="|"), "slot")
    assert sum(block["n_words"] for block in blocks) == 938
    assert sum(block["n_words"] != 8 for block in blocks) <= 2
    assert any("one\ttwo\n\nthree\xa0still |" in block["text"] for block in blocks)
    for block in blocks:
        segments = [segment for segment in schedule if segment.slot == block["slot"]]
        assert block["doc_ids"] == [segment.doc_id for segment in segments]
        assert [text.encode().split() for text in block["text"].split("|")] == [
            texts[segment.doc_id]
            .encode()
            .split()[segment.first_word :][: segment.n_words]
            for segment in segments
        ]
