"""Upserts into a Parquet directory, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftag.sizing import estimate_size_bytes, fits_broadcast
from shelftag.sources import files

# Compact once the deltas reach this fraction of the snapshot size, or this many directories.
COMPACTION_RATIO = 0.25
MAX_DELTA_DIRS = 256


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` columns for each ``key``.

    An upsert writes only the changed keys to a new numbered delta directory, and readers merge the deltas with the
    latest snapshot. Compaction runs once there are more than ``min_changes`` deltas and they reach a size or
    count threshold, so write cost scales with the incoming data rather than the table size. A directory is visible
    only after its write commits and nothing is modified in place, so interrupted or repeated upserts are safe.
    Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    version: Sequence[str]
    min_changes: int = 8

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace older versions. Keys missing from ``df`` are unchanged."""
        self._commit(df, "changes")
        snapshot_dirs, delta_dirs = self._live_folders()
        if len(delta_dirs) > self.min_changes:
            snapshot_bytes, delta_bytes = (
                estimate_size_bytes(self._scan(dirs))
                for dirs in (snapshot_dirs, delta_dirs)
            )
            if (
                delta_bytes >= COMPACTION_RATIO * snapshot_bytes
                or len(delta_dirs) >= MAX_DELTA_DIRS
            ):
                self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot. Lower-numbered directories are no longer read."""
        self._commit(self.read(), "snapshot")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_df, delta_df = map(self._scan, self._live_folders())
        changed_keys_df = delta_df.select(self.key)
        if not fits_broadcast(changed_keys_df):
            return self._newest(snapshot_df.union(delta_df))
        # The changed keys are small enough to broadcast, so unmatched snapshot rows avoid a shuffle.
        matched_df, unmatched_df = (
            snapshot_df.join(changed_keys_df, self.key, how)
            for how in ("left_semi", "left_anti")
        )
        return self._newest(matched_df.unionByName(delta_df)).unionByName(unmatched_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.schema.names if name not in (self.key, *self.version)
        ]
        latest_df = df.groupBy(self.key).agg(
            F.max(F.struct(*self.version, *value_columns)).alias("row")
        )
        return latest_df.select(self.key, "row.*").select(self.schema.names)

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*dirs)

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot directory, if any, and the delta directories committed after it."""
        delta_dirs = []
        for directory in (
            f"{self.path}/{name}" for name in reversed(self._folder_names())
        ):
            if files.exists(self.spark, f"{directory}/_SUCCESS"):
                if directory.endswith("snapshot"):
                    return [directory], delta_dirs
                delta_dirs.append(directory)
        return [], delta_dirs

    def _folder_names(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.endswith(("-changes", "-snapshot"))]

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        commit_no = (
            max((int(name.split("-")[0]) for name in self._folder_names()), default=0)
            + 1
        )
        writer = df.select(self.schema.names).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.path}/{commit_no:010d}-{commit_type}")
