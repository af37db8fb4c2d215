"""Partition sizing for jobs that explode short lines into many rows.

Spark sizes tasks by compressed bytes and never exceeds the configured number of shuffle partitions.
A link takes four bytes on disk, but about a hundred in a task's hash table.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from pageweave.session import session_settings, get_shuffle_partitions
from pageweave.sources.files import HadoopPath

# About a million links.
BYTES_PER_PARTITION = 4 * 2**20
# Above this, the overhead of tracking partitions outweighs the benefit of smaller tasks.
MAX_PARTITIONS = 20_000


def estimate_partitions(table: DataFrame) -> int:
    """Estimate a partition count from input file size, with the configured count as the minimum."""
    spark = table.sparkSession
    input_bytes = sum(
        HadoopPath(spark, unquote(uri)).size() for uri in table.inputFiles()
    )
    n_partitions = min(math.ceil(input_bytes / BYTES_PER_PARTITION), MAX_PARTITIONS)
    return max(get_shuffle_partitions(spark), n_partitions)


def scaled_shuffle_partitions(table: DataFrame) -> AbstractContextManager:
    """Temporarily scale partitioning so that a larger `table` gets more tasks, not larger ones."""
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_partitions(table)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * BYTES_PER_PARTITION),
        "spark.sql.files.maxPartitionBytes": str(4 * BYTES_PER_PARTITION),
    }
    return session_settings(table.sparkSession, settings)
