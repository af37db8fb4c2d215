"""Test token files against the tokenizer's full-text encoding, and check that reads are pruned."""

import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from pageweave.llm.encoding import CachingEncoder
from pageweave.llm.queries import stored_tokens
from pageweave.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from pageweave.session import session_settings
from tests.llm.support import documents, random_text, collect_sorted, read_table_rows
from tests.support.compare import physical_plan

WORD_BPE, BYTE_BPE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)
TOKENIZER = Tokenizer.from_file(WORD_BPE)
SMALL_PAGES = TokenFileLayout(row_group_bytes=10_000, page_bytes=2000, page_documents=8)
EDGE_CASE_PIECES = [
    *"aB1 \n\t,.'sé中Σ—😎́\xa0 \x1c\x85\0",
    "<|endoftext|>",
    "the",
    "  ",
]
WORDS = [
    " the",
    " Then",
    " other",
    " camelCase",
    " UPPER",
    " a",
    " q" + "z" * 99,
    " it's",
    "\nNew",
]
PIECES = EDGE_CASE_PIECES + WORDS


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(
    scope="module",
    params=["words", "bytes", "prefixed", "unsplit", "respelled", "extended"],
)
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(WORD_BPE if request.param == "words" else BYTE_BPE)
    if request.param == "prefixed":
        tokenizer.normalizer = normalizers.Prepend("x")
    if request.param == "unsplit":
        tokenizer.pre_tokenizer = None
    if request.param == "respelled":
        tokenizer.normalizer = normalizers.Replace("the", "t-e")
    if request.param == "extended":
        tokenizer.add_tokens(["othe"])
    return tokenizer, CachingEncoder(tokenizer.to_str(), cache_bytes=600)


@settings(deadline=None)
@example(texts=[*WORDS, "".join(WORDS)])
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join)
    )
)
def test_caching_encoder_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_only_non_plain_words_fall_back_to_pre_tokenizer(file, monkeypatch):
    tokenizer = Tokenizer.from_file(file)
    text = "".join(WORDS)
    fallback_words = []
    encoder = CachingEncoder(tokenizer.to_str())
    original_fallback = encoder._ids_of_any

    def spy_fallback(words):
        fallback_words.extend(words.to_pylist())
        return original_fallback(words)

    monkeypatch.setattr(encoder, "_ids_of_any", spy_fallback)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert fallback_words == [b" camelCase", b" UPPER", b" it's", b"\nNew"]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def stored(request, spark, tmp_path_factory):
    """Write 1,200 documents to three files; return the directory, reader and expected token IDs."""
    texts = [f"{random_text(3, i)} " * (29 - i % 25) for i in range(1200)]
    output_dir = tmp_path_factory.mktemp("stream") / "out"
    layout = SMALL_PAGES._replace(encoding=request.param)
    docs_df = documents(spark, texts).repartition(5)
    write_token_files(docs_df, str(output_dir), WORD_BPE, 1, layout=layout, n_files=3)
    return output_dir, TokenFiles(spark, str(output_dir)), list(map(ids_of, texts))


def test_standard_parquet_reader_reads_token_stream_in_file_order(stored):
    output_dir, reader, expected = stored
    paths = sorted(output_dir.glob("part-*.parquet"))
    assert [
        ids for path in paths for ids in pq.read_table(path)["ids"].to_pylist()
    ] == expected
    assert (len(paths), reader.manifest["n_tokens"]) == (3, sum(map(len, expected)))
    is_delta = reader.manifest["layout"]["encoding"] == "delta"
    for footer in map(pq.read_metadata, paths):
        assert footer.num_row_groups > 1
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = [row_group.column(i) for i in range(row_group.num_columns)]
            assert sum(chunk.total_compressed_size for chunk in chunks) < 15_000
            assert all(
                chunk.has_column_index and chunk.has_offset_index for chunk in chunks
            )
            assert ("DELTA_BINARY_PACKED" if is_delta else "RLE_DICTIONARY") in chunks[
                4
            ].encodings


def test_reads_token_ranges_and_document_ranges(stored):
    _, reader, expected = stored
    stream = np.concatenate(expected).tolist()
    for start, end in [
        (0, 1),
        (777, 779),
        (5000, 150_000),
        (len(stream) - 9, 10**12),
        (9, 9),
    ]:
        slices = collect_sorted(reader.tokens(start, end), "start")
        assert [i for row in slices for i in row["ids"]] == stream[start:end]
        assert all(
            stream[row["start"] :][: row["n_tokens"]] == row["ids"] != []
            for row in slices
        )
    assert [
        row["ids"] for row in collect_sorted(reader.documents(390, 810))
    ] == expected[390:811]
    assert [row["doc_id"] for row in collect_sorted(reader.documents(last=1))] == [0, 1]
    assert reader.documents(first=1200).count() == 0


def test_small_reads_skip_pages_and_metadata_reads_prune_ids_column(spark, stored):
    def get_scan_metrics(df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return [
            scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
        ]

    _, reader, _ = stored
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for result_df in (reader.documents(600, 601), reader.tokens(100_000, 100_050)):
            n_files, n_rows = get_scan_metrics(result_df)
            assert n_files == 1 and 0 < n_rows <= 2 * SMALL_PAGES.page_documents
    assert "ids#" in physical_plan(reader.documents())
    assert "ids#" not in physical_plan(reader.documents().drop("ids"))


def test_handles_edge_case_rows(spark, tmp_path, no_broadcast):
    long_text = random_text(100_000, 0)
    data = [(7, "b", 1), (None, "no id", 2), (3, None, None), (7, "b", 1)]
    data += [(4, "", 5), (-2, long_text, 6)]
    docs_df = spark.createDataFrame(data, "doc_id long, text string, `start` int")
    reader = write_token_files(
        docs_df, str(tmp_path / "odd"), WORD_BPE, 1, metadata=["start"]
    )
    sorted_data = [data[i] for i in (1, 5, 2, 4, 0, 3)]
    ids_per_doc = [ids_of(text) for _, text, _ in sorted_data]
    assert collect_sorted(reader.documents(), "start") == [
        {
            "doc_id": i,
            "start": offset,
            "n_tokens": len(ids),
            "ids": ids,
            "metadata": {"start": meta_value},
        }
        for (i, _, meta_value), ids, offset in zip(
            sorted_data, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    empty_reader = write_token_files(
        docs_df.limit(0), str(tmp_path / "empty"), WORD_BPE, 1
    )
    assert empty_reader.documents().count() == empty_reader.tokens(0, 5).count() == 0
    assert empty_reader.manifest["n_tokens"] == 0
    with pytest.raises(ValueError):
        write_token_files(
            docs_df, str(tmp_path / "bad"), WORD_BPE, 1, layout=TokenFileLayout("plain")
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["empty", "odd"]


def test_round_trips_every_document_in_dataset(spark, medium_dir):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = ids_of(doc["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert [
        tuple(row.values()) for row in collect_sorted(stored_tokens(spark, medium_dir))
    ] == expected
