"""Upsert rows by key into plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from classmill.runtime import create_local_dataframe
from classmill.sources.folders import glob_uris, size_in_bytes

# Maximum number of directories a reader should have to open, however small the changes are.
_MAX_LIVE_FOLDERS = 500


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one current row per key.

    ``resolve`` deduplicates rows to one per key. Like ``min``, it must be insensitive to order and duplicates, so
    that merging a late or replayed batch is safe.

    Each merge writes a new versioned directory, which is committed once Spark writes its ``_SUCCESS`` marker, so a
    failed merge leaves the table unchanged. The directory is normally a full ``snapshot``. Once the snapshot reaches
    ``rewrite_below_bytes``, merges write only their ``changes``, which are compacted when they total half the
    snapshot's size. This keeps the amortised cost of a merge proportional to the batch size rather than the table
    size. Directories older than the latest snapshot are no longer read.

    If ``ranged_by`` is set, rows are sorted by those key columns. Each file and row group then covers a narrow key
    range, so reads that filter by key can skip most of them using min/max statistics.
    """

    spark: SparkSession
    uri: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame]
    rewrite_below_bytes: int = 32 * 2**20
    ranged_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._live_folders())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        Later merges do not affect the result. ``key_filter`` can filter the stored rows by key before deduplication.
        """
        live_dirs = self._live_folders()
        df = key_filter(self._scan(live_dirs))
        return self.resolve(df) if len(live_dirs) > 1 else df

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of rows, creating the table if it does not exist."""
        live_dirs = self._live_folders()
        version = (
            int(live_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1
            if live_dirs
            else 1
        )
        commit_type = "snapshot" if self._is_due_for_snapshot(live_dirs) else "changes"
        existing_df = self._scan(live_dirs if commit_type == "snapshot" else [])
        merged_df = self.resolve(
            existing_df.unionByName(updates_df.select(*existing_df.columns))
        )
        if self.ranged_by:
            merged_df = merged_df.orderBy(*self.ranged_by)
        writer = merged_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.uri}/{version:010d}-{commit_type}")

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest committed snapshot and the changes committed after it."""
        committed_dirs = [
            marker.removesuffix("/_SUCCESS")
            for marker in glob_uris(self.spark, f"{self.uri}/*/_SUCCESS")
        ]
        snapshot_indices = [
            index
            for index, dir_uri in enumerate(committed_dirs)
            if dir_uri.endswith("-snapshot")
        ]
        return committed_dirs[snapshot_indices[-1] :] if snapshot_indices else []

    def _is_due_for_snapshot(self, live_dirs: list[str]) -> bool:
        if not 0 < len(live_dirs) < _MAX_LIVE_FOLDERS:
            return True
        snapshot_size, *change_sizes = (
            size_in_bytes(self.spark, dir_uri) for dir_uri in live_dirs
        )
        return (
            snapshot_size < self.rewrite_below_bytes
            or 2 * sum(change_sizes) >= snapshot_size
        )

    def _scan(self, dir_uris: list[str]) -> DataFrame:
        if not dir_uris:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*dir_uris)
