"""End-to-end tests for every CLI command. All texts, numbers and keys are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pageweave import cli
from pageweave.llm.__main__ import main
from tests.llm.support import random_text


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Run a command and return its output and quarantine rows. List arguments become Parquet tables."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def next_path():
        return tmp_path / str(len(list(tmp_path.iterdir())))

    def to_cli_arg(value):
        if isinstance(value, list):
            pq.write_table(pa.Table.from_pylist(value), value := next_path())
        return str(value)

    def read_sorted_rows(path):
        rows = pq.read_table(path).to_pylist() if path.exists() else []
        return sorted(rows, key=lambda row: next(iter(row.values())))

    def run_command(command, rows, *options):
        input_path, *options = map(to_cli_arg, (rows, *options))
        assert (
            main([command, input_path, str(output_path := next_path()), *options]) == 0
        )
        assert main([command, input_path, str(output_path), *options]) == 1
        return read_sorted_rows(output_path), read_sorted_rows(
            output_path / "_quarantine"
        )

    return run_command


def make_corpus(*texts):
    """Build documents with extra columns whose names collide with the operators' own columns."""
    colliding_columns = dict.fromkeys(
        ["row", "kept", "score", "spans", "findings"], "mine"
    )
    return [
        {"doc_id": i, "text": text, **colliding_columns} for i, text in enumerate(texts)
    ]


def test_extract_text_converts_pages_to_documents(run):
    url = "https://www.example.org/a"
    page = {
        "page_id": 7,
        "url": url,
        "html": "<nav>Home</nav><article>A &amp; B</article>",
    }
    expected = {"doc_id": 7, "text": "A & B", "source": "example.org", "url": url}
    assert run("extract-text", [page]) == ([expected], [])


def test_filter_quality_quarantines_documents_with_failed_rule(run):
    docs = make_corpus(random_text(100, 0), None)
    assert run("filter-quality", docs) == (
        docs[:1],
        [{"doc_id": 1, "rejected_by": "too_short"}],
    )


def test_filter_toxicity_quarantines_documents_with_toxic_passages(run):
    toxic_texts = [
        f"{random_text(20, i)} zorgling {random_text(3, -i)} grumpnik {random_text(20, i + 0.5)}"
        for i in range(40)
    ]
    docs = make_corpus(
        *toxic_texts, *[random_text(100, f"clean {i}") for i in range(160)], None
    )
    labels = [{"doc_id": i, "toxic": int(i < 40)} for i in range(5, 150)]
    output, quarantined = run("filter-toxicity", docs, "--labels", labels)
    assert output == docs[40:]
    assert [row["doc_id"] for row in quarantined if row["passages"]] == list(range(40))


def test_replace_personal_data_round_trips_with_key_file(run, tmp_path):
    (key_file := tmp_path / "key").write_text("a key that is made up\n")
    docs = make_corpus("pay with 4111 1111 1111 1111", "nothing", None)
    pseudonymized, _ = run("replace-personal-data", docs, "--key-file", key_file)
    assert pseudonymized[0] != docs[0] and pseudonymized[1:] == docs[1:]
    assert run(
        "replace-personal-data", pseudonymized, "--key-file", key_file, "--undo"
    ) == (docs, [])


def test_deduplicate_keeps_one_document_per_cluster(run):
    docs = make_corpus(
        "another",
        random_text(100, 0),
        random_text(100, 0),
        f"{random_text(100, 0)} more",
    )
    assert run("deduplicate", docs) == (docs[:2], [])


def test_cut_repeats_outputs_valid_utf8_when_splitting_multibyte_character(run):
    docs = make_corpus("a-long passageé", "b+long passageè", "other", None)
    expected = make_corpus("a-�", "b+�", "other", "")
    assert run("cut-repeats", docs, "--length", 10) == (expected, [])


def test_decontaminate_removes_passages_or_quarantines_documents(run):
    question = random_text(13, "question")
    long_text = random_text(300, 0)
    docs = make_corpus(f"{long_text} <{question}>", None, question)
    output, quarantined = run(
        "decontaminate", docs, "--benchmark", [{"item_id": 5, "text": question}]
    )
    assert output == make_corpus(f"{long_text} <>", None)
    assert quarantined == [{"doc_id": 2, "n_words": 13, "n_hit": 13, "item_ids": ["5"]}]


def test_mix_interleaves_sources(run):
    docs = [
        {**doc, "source": doc["text"][0]}
        for doc in make_corpus("a1 a2 a3 a4", "b1 b2 b3 b4")
    ]
    weights = [{"source": source, "weight": 1} for source in "ab"]
    blocks, _ = run("mix", docs, "--weights", weights, "--block-words", 2)
    assert [block["text"] for block in blocks] == ["a1 a2 ", "b1 b2 ", "a3 a4", "b3 b4"]


def test_shard_partitions_output_by_shard(run):
    sharded, _ = run("shard", make_corpus(*"abcdef"), "--shards", 3)
    assignments = sorted((row["shard"], row["slot"]) for row in sharded)
    assert assignments == [divmod(i, 2) for i in range(6)]


def test_format_chats_applies_template_file(run, tmp_path):
    (template_file := tmp_path / "template").write_text(
        "{% for m in messages %}{{ m.role }}: "
        "{% generation %}{{ m.content }}{% endgeneration %}{% endfor %}"
    )
    turn = {"conv_id": 1, "turn": 0, "role": "assistant", "text": "hello"}
    [chat], _ = run("format-chats", [turn], "--template-file", template_file)
    assert (chat["text"], chat["loss_spans"]) == (
        "assistant: hello",
        [{"start": 11, "end": 16}],
    )


def test_collapse_runs_keeps_only_first_period(run):
    docs = make_corpus("so no way no way no way\nok", None)
    assert run("collapse-runs", docs, "--min-words", 6) == (
        make_corpus("so no way\nok", ""),
        [],
    )


def test_read_tokens_returns_range_of_written_tokens(run, tmp_path):
    tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    written_rows, _ = run(
        "write-tokens", make_corpus("a b c", None), "--tokenizer-file", tokenizer_file
    )
    assert [len(row["ids"]) for row in written_rows] == [4, 1]
    assert written_rows[0]["metadata"]["row"] == "mine"
    read_rows, _ = run("read-tokens", tmp_path / "1", "--start", 2, "--count", 2)
    assert [row["ids"] for row in read_rows] == [written_rows[0]["ids"][2:]]


def test_share_prefixes_writes_trie_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    turns = [{"conv_id": i, "turn": 0, "role": "user", "text": "hello"} for i in (4, 6)]
    pq.write_table(pa.Table.from_pylist(turns), tmp_path / "turns")
    assert (
        main(["share-prefixes", str(tmp_path / "turns"), str(tmp_path / "trie")]) == 0
    )
    assert pq.read_table(tmp_path / "trie" / "nodes")["saved_bytes"].to_pylist() == [
        5,
        5,
    ]
    assert pq.read_table(tmp_path / "trie" / "branches").to_pylist() == [
        {"conv_id": 6, "fork_depth": 1, "fork_conv_id": 4, "reused_bytes": 5}
    ]
