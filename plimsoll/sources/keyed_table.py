"""A table that supports upserts, stored as versioned Parquet directories.

``changes-<n>`` holds the rows inserted or updated in version n, and ``snapshot-<n>`` holds the full
table as of that version. A directory is committed once it has a ``_SUCCESS`` marker, so partial writes
are never read and writes are idempotent per version (``write_no``). The cost of an upsert scales with
the number of upserted rows rather than the table size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plimsoll.operators.columns import tagged_union
from plimsoll.operators.lookup import null_safe_join
from plimsoll.operators.ordering import latest_per_key
from plimsoll.storage import exists, glob_paths

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path`` with one row per key, for a single writer and multiple readers.

    Changes are compacted into a new snapshot every ``compact_after`` upserts. Directories older than
    the latest snapshot are kept for in-flight readers; a retention policy may delete them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_after: int = 50

    def last_write(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(
            self._numbers(_SNAPSHOT, before) + self._numbers(_CHANGES, before),
            default=None,
        )

    def next_write(self) -> int:
        """Return the version number to use for a new write."""
        last_version = self.last_write()
        return 0 if last_version is None else last_version + 1

    def replace(self, rows: DataFrame, write_no: int) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        self._write(rows, _SNAPSHOT, write_no)

    def upsert(self, rows: DataFrame, write_no: int) -> None:
        """Insert or update ``rows`` by key. Keys must be unique within ``rows``."""
        self._write(rows, _CHANGES, write_no)
        if len(self._current(None)[1]) >= self.compact_after:
            self.replace(self.read(), write_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        snapshot_dir, change_dirs = self._current(before)
        if not snapshot_dir and not change_dirs:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = self.spark.read.parquet(
            snapshot_dir or next(iter(change_dirs.values()))
        ).schema
        load = self.spark.read.schema(schema).parquet
        if not change_dirs:
            return load(snapshot_dir)
        changes_df = tagged_union(
            {version: load(path) for version, path in change_dirs.items()}, "_write_no"
        )
        if len(change_dirs) > 1:
            changes_df = latest_per_key(changes_df, self.keys, ["_write_no"])
        changes_df = changes_df.drop("_write_no")
        if not snapshot_dir:
            return changes_df
        unchanged_df = null_safe_join(
            load(snapshot_dir), changes_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.unionByName(changes_df)

    def _current(self, before: int | None) -> tuple[str | None, dict[int, str]]:
        """Return the latest snapshot directory and subsequent change directories keyed by version."""
        snapshot_version = max(self._numbers(_SNAPSHOT, before), default=-1)
        change_versions = [
            v for v in self._numbers(_CHANGES, before) if v > snapshot_version
        ]
        snapshot_dir = (
            self._folder(_SNAPSHOT, snapshot_version) if snapshot_version >= 0 else None
        )
        return snapshot_dir, {
            version: self._folder(_CHANGES, version) for version in change_versions
        }

    def _numbers(self, prefix: str, before: int | None) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/{prefix}-*/_SUCCESS")
        versions = (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers)
        return sorted(
            version for version in versions if before is None or version < before
        )

    def _folder(self, prefix: str, write_no: int) -> str:
        return f"{self.path}/{prefix}-{write_no:010d}"

    def _write(self, rows: DataFrame, prefix: str, write_no: int) -> None:
        version_dir = self._folder(prefix, write_no)
        writer = rows.write.mode("overwrite")
        if exists(self.spark, f"{version_dir}/_SUCCESS"):
            # A replayed micro-batch must still be evaluated so that its state is committed.
            writer.format("noop").save()
        else:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(version_dir)
