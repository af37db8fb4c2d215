"""End-to-end pipeline tests on a synthetic corpus with injected bad documents."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pageweave.llm.queries import build_standard_mix
from tests.llm.support import random_text, collect_sorted

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(data_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_drops_bad_documents_then_mixes_and_shards_clean_ones(spark, tmp_path):
    # "zorgling" and "grumpnik" are made-up insults.
    toxic_texts = [
        f"{random_text(20, i)} zorgling {random_text(3, -i)} grumpnik {random_text(20, i + 0.5)}"
        for i in range(40)
    ]
    clean_texts = [random_text(100, f"clean {i}") for i in range(160)]
    question = random_text(20, "question")
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{random_text(50, 'a')} {question}",
        None,
        "",
    ]
    texts = [*toxic_texts, *clean_texts, *injected_texts]
    docs = [
        (i, text, ("web", "web", None)[i % 3], "extra") for i, text in enumerate(texts)
    ]
    labels = [(i, int(i < 40)) for i in range(5, 150)]
    data_dir = write_corpus(
        tmp_path, documents=[*docs, docs[50]], labels=labels, benchmark=[(1, question)]
    )

    actual = collect_sorted(corpus_pipeline.run(spark, data_dir))
    doc_counts = Counter(tuple(row.values())[:4] for row in actual)
    assert set(doc_counts) == set(docs[40:200]) and set(doc_counts.values()) == {1, 2}
    assert 240 <= len(actual) <= 242
    shard_sizes = Counter(row["shard"] for row in actual)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )

    clean_docs = spark.createDataFrame(docs[40:200], list(SCHEMAS["documents"]))
    schedule = sorted(
        build_standard_mix(clean_docs).schedule.filter("first_word = 0").collect()
    )
    for shard, shard_size in shard_sizes.items():
        slots = sorted(
            (row["slot"], row["doc_id"]) for row in actual if row["shard"] == shard
        )
        remaining_ids = (segment.doc_id for segment in schedule)
        assert [slot for slot, doc_id in slots if doc_id in remaining_ids] == list(
            range(shard_size)
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [0, 1, 2, 3, 3, None]),
        ("near_duplicates", [0, 2, 3, None]),
        ("decontamination", [0, 1, 2, 3, 3, None]),
        ("mixing", [2, 2, 3, 3, 3, 3, None, None]),
        ("sharding", [0, 1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    data = [
        (0, None, "a"),
        (1, "", None),
        (2, random_text(100_000, 0), "a"),
        *[(3, "twice", None)] * 2,
    ]
    data.append((None, "no id", "b"))
    colliding_columns = "row score predicted digest n_words content_key start place shard Slot a.b".split()
    columns = ["doc_id", "text", "source", *colliding_columns]
    docs = spark.createDataFrame([(*row, *colliding_columns) for row in data], columns)
    data_dir = write_corpus(
        tmp_path, labels=[(2, 0), (9, 1)], benchmark=[(1, "unasked"), (2, None)]
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect()
    rows_by_id = {row[0]: (*row, *colliding_columns) for row in data}
    assert Counter(row[: len(columns)] for row in actual) == Counter(
        map(rows_by_id.get, kept)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result.columns == [*SCHEMAS["documents"], "shard", "slot"]
        and result.count() == 0
    )
