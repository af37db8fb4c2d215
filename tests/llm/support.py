"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_vocabulary(size=3000, seed=0):
    """Generate a sorted list of distinct random words."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 11) for _ in range(size))
    return sorted({"".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths})


WORDS = make_vocabulary()


def random_text(n_words, seed):
    """Generate a text of random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted(df, key="doc_id"):
    """Collect rows as dicts, sorted ascending by the non-null column `key`."""
    return df.toArrow().sort_by(key).to_pylist()


def read_table_rows(folder, table_name):
    """Read a dataset's Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
