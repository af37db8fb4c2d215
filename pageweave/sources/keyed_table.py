"""A Parquet table with atomic upserts that are idempotent per batch.

Each commit writes its rows to a new directory and then publishes a versioned manifest listing the
table's data directories. Readers therefore always see a consistent snapshot, and the cost of an
upsert is proportional to the rows it writes. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from pageweave.operators.joins import side_join, total_bytes
from pageweave.sources.files import HadoopPath, write_text_atomic
from pageweave.sources.pruning import read_near, write_sorted
from pageweave.sources.scratch import write_scratch

_VERSION, _DELETED = "_version", "_deleted"
_LAYOUT_FILE = "layout.json"


class BatchId(NamedTuple):
    """Identifies a commit by `source` and batch `number`, which must increase within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    """A snapshot's base and delta directories, plus the latest commit's directory and batch."""

    folders: list[str] = field(default_factory=list)
    written: str | None = None
    progress: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A table stored at `path` with `keys` as its primary key.

    Compaction runs when there are more than `max_changes` delta directories. Files are never
    deleted; `unused_folders` lists the directories that a retention job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._layout = json.dumps({"schema": schema, "keys": self.keys})
        self._schema = StructType.fromDDL(schema)
        self._file_schema = f"{schema}, {_VERSION} bigint, {_DELETED} boolean"
        self._max_changes = max_changes
        self._version: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at `path` using the schema and keys from its first commit."""
        layout_file = HadoopPath(spark, f"{path}/{_LAYOUT_FILE}")
        if not layout_file.exists():
            raise FileNotFoundError(f"{path} holds no keyed table")
        return cls(spark, path, **json.loads(layout_file.read_text()))

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        if self._version is None:
            manifest_names = HadoopPath(self.spark, f"{self.path}/manifests").names()
            self._version = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        while HadoopPath(self.spark, self._manifest_path(self._version + 1)).exists():
            self._version += 1
        return self._version

    def progress(self, source: str) -> int:
        """Return the last batch number committed from `source`, or -1 if there is none."""
        if (batch_number := self._manifest().progress.get(source)) is not None:
            return batch_number
        return max(
            map(int, HadoopPath(self.spark, self._progress_path(source)).names()),
            default=-1,
        )

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether `batch` has already been committed."""
        return batch.number <= self.progress(batch.source)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`."""
        return self._merged(self._manifest(version).folders)

    def lookup(
        self,
        keys: DataFrame,
        version: int | None = None,
        *,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the rows matching `keys`, a DataFrame of non-null leading key columns.

        Only buckets that may contain the keys are read. Keys within the broadcast limit are
        broadcast, so only matching rows are shuffled. The `where` predicate is applied before any
        shuffle, so an update must never change a row from matching it to not matching it.
        """
        data_dirs = self._manifest(version).folders
        if not data_dirs:
            return self._merged(data_dirs)
        lookup_keys = write_scratch(keys.distinct(), size=total_bytes(keys))
        pruned_df = read_near(
            list(map(self._folder, data_dirs)), self._file_schema, lookup_keys.rows
        )
        if where is not None:
            pruned_df = pruned_df.filter(where | col(_DELETED))
        matched_df = side_join(
            pruned_df,
            lookup_keys.rows,
            keys.columns,
            "left_semi",
            size=lookup_keys.metrics["size"],
        )
        return self._live(
            self._latest(matched_df) if len(data_dirs) > 1 else matched_df
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by commit `version`."""
        return self._merged([self._manifest(version).written])

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        deleted: Column | bool = False,
    ) -> None:
        """Upsert `df`, which must have unique keys, deleting the rows where `deleted` is true.

        This is a no-op if `batch` has already been committed.
        """
        self._commit(df, batch, deleted, keep_others=True)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the table with `df`, unless `batch` has already been committed."""
        self._commit(df, batch, False, keep_others=False)

    def unused_folders(self) -> list[str]:
        """Return data directories not needed by the last two versions or an in-progress commit."""
        version = self.version()
        manifests = [self._manifest(v) for v in (max(version - 1, 0), version)]
        referenced_dirs = {
            name
            for manifest in manifests
            for name in (*manifest.folders, manifest.written)
        }
        all_dirs = HadoopPath(self.spark, f"{self.path}/data").names()
        candidate_dirs = [
            name for name in all_dirs if int(name.partition("-")[0]) <= version
        ]
        return [
            self._folder(name) for name in candidate_dirs if name not in referenced_dirs
        ]

    def _commit(
        self,
        df: DataFrame,
        batch: BatchId | None,
        deleted: Column | bool,
        keep_others: bool,
    ) -> None:
        if batch and self.has_applied(batch):
            return
        version = self.version() + 1
        layout_path = f"{self.path}/{_LAYOUT_FILE}"
        if version == 1 and not HadoopPath(self.spark, layout_path).exists():
            write_text_atomic(self.spark, self._layout, layout_path)
        prev_manifest = self._manifest(version - 1)
        commit_dir = self._write(df, version, deleted)
        data_dirs = (
            [*prev_manifest.folders, commit_dir] if keep_others else [commit_dir]
        )
        if len(data_dirs) > 1 + self._max_changes:
            data_dirs = self._compacted(data_dirs, version)
        progress = {batch.source: batch.number} if batch else prev_manifest.progress
        # A manifest tracks only one source, so save the previous source's progress to a marker first.
        for source in prev_manifest.progress.keys() - progress.keys():
            marker = HadoopPath(
                self.spark,
                f"{self._progress_path(source)}/{prev_manifest.progress[source]}",
            )
            if not marker.exists():
                marker.write_text("")
        manifest_json = json.dumps(asdict(_Manifest(data_dirs, commit_dir, progress)))
        write_text_atomic(self.spark, manifest_json, self._manifest_path(version))

    def _compacted(self, data_dirs: list[str], version: int) -> list[str]:
        """Compact the deltas into one, or into the base once they total at least half its size."""
        base_size, *delta_sizes = (
            HadoopPath(self.spark, self._folder(name)).size() for name in data_dirs
        )
        if 2 * sum(delta_sizes) >= base_size:
            merged_df = self._merged(data_dirs).repartitionByRange(*self.keys)
            return [self._write(merged_df, version, False)]
        latest_df = self._latest(self._scan(data_dirs[1:]))
        return [data_dirs[0], self._write(latest_df, version, col(_DELETED))]

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _progress_path(self, source: str) -> str:
        return f"{self.path}/progress/{hashlib.sha256(source.encode()).hexdigest()}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if version == 0:
            return _Manifest()
        manifest_json = HadoopPath(self.spark, self._manifest_path(version)).read_text()
        return _Manifest(**json.loads(manifest_json))

    def _write(self, df: DataFrame, version: int, deleted: Column | bool) -> str:
        dir_name = f"{version:010d}-{uuid.uuid4().hex}"
        typed_df = df.select(
            *[col(column.name).cast(column.dataType) for column in self._schema],
            lit(version).cast("bigint").alias(_VERSION),
            lit(deleted).alias(_DELETED),
        )
        write_sorted(typed_df, self._folder(dir_name), self.keys)
        return dir_name

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        if not data_dirs:
            file_schema = StructType.fromDDL(self._file_schema)
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in file_schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(self._file_schema).parquet(
            *map(self._folder, data_dirs)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *[name for name in changes_df.columns if name not in self.keys]
        )
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(value_struct, _VERSION).alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*")

    def _merged(self, data_dirs: Sequence[str]) -> DataFrame:
        """Merge the base and deltas, keeping the latest row per key and dropping tombstones."""
        df = self._scan(data_dirs[:1])
        if len(data_dirs) > 1:
            changes_df = self._scan(data_dirs[1:])
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self.keys]
            unchanged_df = df.join(changes_df, join_condition, "left_anti")
            df = unchanged_df.unionByName(self._latest(changes_df))
        return self._live(df)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_DELETED)).select(self._schema.names)
