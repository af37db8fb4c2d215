"""Command-line interface for preparing training data: `python -m pageweave.llm COMMAND ...`."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pageweave.cli import add_commands, run_job
from pageweave.llm import jobs

COMMANDS = (
    jobs.extract_text,
    jobs.filter_quality,
    jobs.filter_toxicity,
    jobs.replace_personal_data,
    jobs.deduplicate,
    jobs.cut_repeats,
    jobs.collapse_runs,
    jobs.decontaminate,
    jobs.mix,
    jobs.shard,
    jobs.write_tokens,
    jobs.read_tokens,
    jobs.format_chats,
    jobs.share_prefixes,
)

PARAMETER_HELP = {
    "benchmark": "Parquet table with item_id and text",
    "block_words": "words in each block",
    "conversations": "Parquet table with conv_id, turn, role and text",
    "count": "number of tokens",
    "documents": "Parquet table with doc_id and text, and source for mixing",
    "encoding": "how the ids are stored: dictionary or delta",
    "end_id": "the token id that closes each document",
    "key_file": "text file with a secret of at least 16 bytes",
    "labels": "Parquet table with doc_id and toxic, 0 or 1",
    "length": "bytes from which a passage is cut",
    "max_epochs": "most passes over any source",
    "min_repeats": "times that a run says its words, at least",
    "min_words": "words in a run, at least",
    "output": "folder for the result",
    "pages": "Parquet table with page_id, url and html",
    "seed": "chooses the order of each source's documents",
    "shards": "number of shards",
    "significance": "a document goes if clean text has its passages with a chance below this",
    "slack": "share by which a shard may exceed the average, so that fewer rows ever move",
    "start": "place of the first token in the stream",
    "template_file": "text file with a chat template, instead of ChatML",
    "threshold": "weighted Jaccard similarity from which texts are copies",
    "tokenizer_file": "JSON file of the tokenizers library",
    "tokens": "folder written by write-tokens",
    "undo": "turn pseudonyms back into the original values",
    "volume": "words in the mix, as a multiple of all words",
    "weights": "Parquet table with source and weight",
    "window": "consecutive words of a benchmark item that make a hit",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="pageweave.llm", description="Prepare training data."
    )
    add_commands(parser, COMMANDS, PARAMETER_HELP)
    return run_job(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    sys.exit(main())
