"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pageweave.errors import OutputExistsError

SUCCESS_MARKER = "_SUCCESS"
# Readers skip underscore-prefixed names, so rejected rows can be stored in the output directory.
QUARANTINE_DIR = "_quarantine"
MAX_SMALL_FILE_BYTES = 16 * 2**20


class HadoopPath:
    """A wrapper around a Hadoop path and its file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as a manifest or a delimiter file, into memory."""
        if self.size() > MAX_SMALL_FILE_BYTES:
            raise ValueError(f"{self._path} is too large for a settings file")
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def rename(self, target: str) -> None:
        """Rename to `target`, which must not exist."""
        raise_if_exists(self._spark, target)
        if not self._system.rename(self._path, HadoopPath(self._spark, target)._path):
            raise OSError(f"could not rename {self._path} to {target}")


class ManagedPath(HadoopPath):
    """A unique path owned by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self.make_folder()
        self._system.deleteOnExit(self._path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise `OutputExistsError` if `path` exists."""
    if HadoopPath(spark, path).exists():
        raise OutputExistsError(f"{path} already exists")


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has a success marker, meaning its output is complete."""
    return HadoopPath(spark, f"{directory}/{SUCCESS_MARKER}").exists()


@contextmanager
def _staged_output(spark: SparkSession, target: str) -> Iterator[str]:
    raise_if_exists(spark, target)
    parent_dir, separator, _ = target.rstrip("/").rpartition("/")
    staging = ManagedPath(spark, parent_dir + separator or ".", "_staging")
    try:
        yield staging.path
        staging.rename(target)
    finally:
        staging.remove()


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory next to `target` and rename it to `target` on success.

    Raises before the block runs if `target` exists. Staged files are deleted if the block fails.
    """
    with _staged_output(spark, target) as staging_dir:
        yield staging_dir
        if not has_success_marker(spark, staging_dir):
            HadoopPath(spark, f"{staging_dir}/{SUCCESS_MARKER}").write_text("")


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the Spark part files in `directory`."""
    return [
        name
        for name in HadoopPath(spark, directory).names()
        if name.startswith("part-")
    ]


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory whose contents replace the output in `target` on success.

    The previous output is archived in a hidden subdirectory, and unrelated files are left in place.
    The success marker is moved out first and written last, so it never marks a partial output.
    """

    def move_entries(names: list[str], source_dir: str, dest_dir: str) -> None:
        for name in names:
            if (entry := HadoopPath(spark, f"{source_dir}/{name}")).exists():
                HadoopPath(spark, dest_dir).make_folder()
                entry.rename(f"{dest_dir}/{name}")

    staging = ManagedPath(spark, target, "_staging")
    try:
        yield staging.path
        previous_entries = [
            SUCCESS_MARKER,
            QUARANTINE_DIR,
            *list_data_files(spark, target),
        ]
        move_entries(previous_entries, target, f"{target}/_replaced-{uuid.uuid4().hex}")
        move_entries(
            [*list_data_files(spark, staging.path), QUARANTINE_DIR],
            staging.path,
            target,
        )
        HadoopPath(spark, f"{target}/{SUCCESS_MARKER}").write_text("")
    finally:
        staging.remove()


def write_text_atomic(spark: SparkSession, text: str, target: str) -> None:
    """Create a small text file atomically."""
    with _staged_output(spark, target) as staging_path:
        HadoopPath(spark, staging_path).write_text(text)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(
    rows: DataFrame, target: str, rejected: DataFrame | None = None
) -> None:
    """Atomically write a new Parquet table and quarantine any `rejected` input rows with it."""
    with staged(rows.sparkSession, target) as staging_dir:
        rows.write.parquet(staging_dir)
        if rejected is not None:
            write_quarantine(rejected, staging_dir)


def write_quarantine(rejected: DataFrame, output_dir: str) -> None:
    """Write rejected input rows as Parquet to the quarantine subdirectory of `output_dir`."""
    rejected.write.parquet(f"{output_dir}/{QUARANTINE_DIR}")


def quarantine_batch(rejected: DataFrame, table_path: str, batch_name: str) -> None:
    """Write a batch's rejected rows to the table's quarantine, unless already written."""
    target = f"{table_path}/{QUARANTINE_DIR}/batch={quote(batch_name, safe='')}"
    if not has_success_marker(rejected.sparkSession, target):
        publish_table(rejected, target)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the input rows rejected by the job that wrote `output_dir`."""
    return spark.read.parquet(f"{output_dir}/{QUARANTINE_DIR}")
