"""Merge-on-read upserts on plain Parquet.

Each upsert writes only the changed rows to a new folder, then creates a commit marker that
references it. Readers select the latest committed row per key, so partial writes are never
visible. Upserting the same version twice is idempotent.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latebell.sources.folders import Folder
from latebell.sources.sinks import read_folders

VERSION_COLUMN = "table_version"
DELETED_COLUMN = "is_deleted"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_NUMERIC_CONVERSIONS = {
    "bigint": ("bigint", "bigint"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}


def filter_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df` on all columns of `keys_df`.

    IDs and timestamps increase with arrival order, so their min/max ranges are also pushed down to the scan.
    Parquet can then skip most of the history, keeping a batch's cost proportional to the data it touches.
    """
    if not df.inputFiles():
        return df
    for column, dtype in keys_df.dtypes:
        if dtype in _NUMERIC_CONVERSIONS:
            to_number, from_number = _NUMERIC_CONVERSIONS[dtype]
            low, high = (
                keys_df.selectExpr(
                    f"{to_number}(min({column}))", f"{to_number}(max({column}))"
                )
                .fillna(0)
                .first()
            )
            df = df.where(
                f"{column} BETWEEN {from_number}({low}) AND {from_number}({high})"
            )
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")


class KeyedTable:
    """A versioned table with one row per key, updated by a single writer in ascending version order.

    A full snapshot is written after `snapshot_every` versions. Reads start from the latest snapshot, which
    keeps them cheap for long-running streams. The caller is responsible for expiring older folders.
    Each file is sorted by the optional `sorted_by` columns to enable data skipping when filtering on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int | None = 30,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._stored = StructType.fromDDL(
            f"{schema}, {VERSION_COLUMN} BIGINT, {DELETED_COLUMN} BOOLEAN"
        )
        self._commits = Folder(spark, f"{path}/_commits")
        self._snapshot_every = snapshot_every
        self._sorted_by = list(sorted_by)

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(self._committed(_CHANGES))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state prior to version `before`."""
        return self._newest(before, None)

    def lookup(
        self, keys_df: DataFrame, before: int | None = None, where: str = "true"
    ) -> DataFrame:
        """Like `read`, but return only rows matching `keys_df`, whose columns are some or all of the key columns.

        `where` is pushed down to the scan, so it must hold for a key's latest row if it holds for any older one.
        """
        return self._newest(before, keys_df, where)

    def history(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Return the change records for `versions` (all by default), with their version and delete flag."""
        folders = self._committed(_CHANGES)
        return read_folders(
            self.spark,
            [folders[version] for version in versions or folders],
            self._stored,
        )

    def upsert(self, version: int, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert the rows of `df`, treating those that match `delete_where` as deletes. Keys must be unique in `df`."""
        if version not in self.versions():
            self.upsert_each(
                [version], df.withColumn(VERSION_COLUMN, F.lit(version)), delete_where
            )

    def upsert_each(
        self, versions: Sequence[int], df: DataFrame, delete_where: str = "false"
    ) -> None:
        """Commit several new versions in order from one write. The `table_version` column gives each row's version."""
        committed = self.versions()
        if committed and min(versions) <= committed[-1]:
            raise ValueError(
                f"{self.path} is at version {committed[-1]} and cannot take older version {min(versions)}"
            )
        self._commit(
            _CHANGES,
            sorted(versions),
            df.withColumn(DELETED_COLUMN, F.expr(delete_where)),
        )
        if (
            self._snapshot_every
            and len(self._live_folders(None)) > self._snapshot_every
        ):
            snapshot_df = self.read().selectExpr(
                "*",
                f"{max(versions)} AS {VERSION_COLUMN}",
                f"false AS {DELETED_COLUMN}",
            )
            self._commit(_SNAPSHOT, [max(versions)], snapshot_df)

    def _commit(self, commit_type: str, versions: Sequence[int], df: DataFrame) -> None:
        write_id = uuid.uuid4().hex[:12]
        output_df = df.to(self._stored).withColumn("part", F.col(VERSION_COLUMN))
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions("part", *self._sorted_by)
        if len(versions) == 1:
            output_df.drop("part").write.save(
                self._folder(write_id, versions[0]), "parquet"
            )
        else:
            output_df.write.save(
                f"{self.path}/{write_id}", "parquet", partitionBy="part"
            )
        for version in versions:
            Folder(self.spark, self._folder(write_id, version)).create()
            self._commits.write_note(f"{commit_type}.{version}.{write_id}")

    def _folder(self, write_id: str, version: int | str) -> str:
        return f"{self.path}/{write_id}/part={version}"

    def _committed(self, commit_type: str, before: int | None = None) -> dict[int, str]:
        markers = (
            name.split(".")
            for name in self._commits.names()
            if name.startswith(commit_type)
        )
        folders = sorted(
            (int(version), self._folder(write_id, version))
            for _, version, write_id in markers
        )
        return {
            version: folder
            for version, folder in folders
            if before is None or version < before
        }

    def _live_folders(self, before: int | None) -> list[str]:
        changes = self._committed(_CHANGES, before)
        snapshots = self._committed(_SNAPSHOT, before)
        if not snapshots:
            return list(changes.values())
        latest = max(snapshots)
        return [
            snapshots[latest],
            *(folder for version, folder in changes.items() if version > latest),
        ]

    def _newest(
        self, before: int | None, keys_df: DataFrame | None, where: str = "true"
    ) -> DataFrame:
        folders = self._live_folders(before)
        df = read_folders(self.spark, folders, self._stored).where(where)
        if keys_df is not None:
            df = filter_matching_rows(df, keys_df)
        if len(folders) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(VERSION_COLUMN))
            )
            df = df.withColumn("age", version_rank).where("age = 1")
        return df.where(f"NOT {DELETED_COLUMN}").select(self._stored.names[:-2])
