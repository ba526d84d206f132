"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK
from shelfcast.rows import create_local_df
from shelfcast.sources.storage import (
    count_files,
    list_names,
    read_json,
    remove_owned_folder,
    write_json,
)

COMPACTED_STEPS = 8

RETAINED_VERSIONS = 4
"""Number of recent versions whose files are retained for in-flight readers."""

_owned_folders: dict[str, dict[str, int]] = defaultdict(dict)
"""Per table, maps each data folder written by this application to the last version that referenced it."""


def _parse_folder_version(data_folder: str) -> int:
    return int(data_folder.removeprefix("data/").partition("-")[0])


@dataclass(frozen=True)
class Commit:
    """Manifest of one table version: the data folder of each part, plus writer-defined metadata in ``bookmark``."""

    parts: dict[str, str] = field(default_factory=dict)
    bookmark: dict = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write adds new data files, then publishes them atomically with a small commit file.

    Partial writes are therefore invisible, and the version number shows whether a write was already applied.
    Versions are consecutive, starting at 0. An application deletes only the superseded files it wrote itself. Files
    from earlier applications that are outside ``live_folders`` are left to the storage retention policy.
    """

    spark: SparkSession
    folder: str
    schema: str

    def next_version(self) -> int:
        """Return the first uncommitted version, using exponential search to avoid listing all commits."""

        def is_missing(version: int) -> bool:
            return not count_files(self.spark, self._commit_path(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def is_applied(self, version: int) -> bool:
        """Return whether ``version`` is already committed. Raise ValueError if it would skip a version."""
        expected_version = self.next_version()
        if version > expected_version:
            raise ValueError(
                f"{self.folder} needs step {expected_version} before step {version}"
            )
        return version < expected_version

    def current(self) -> Commit:
        """Return the latest commit, or an empty commit if there is none."""
        return self._commit_before(self.next_version())

    def live_folders(self, months: Collection[int] | None = None) -> list[str]:
        """Return the data folders of the current version, optionally restricted to ``months``."""
        parts = self.current().parts
        part_names = (
            parts
            if months is None
            else [str(month) for month in months if str(month) in parts]
        )
        return [f"{self.folder}/{parts[name]}" for name in part_names]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not change what the DataFrame reads."""
        folders = self.live_folders(months)
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_appended(self, version: int) -> DataFrame | None:
        """Read the rows just appended by ``version``, or return None if that version was due for compaction."""
        if (version + 1) % COMPACTED_STEPS == 0:
            return None
        data_folder = self._commit_before(version + 1).parts[f"step-{version}"]
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{data_folder}"
        )

    def replace_months(
        self,
        version: int,
        df: DataFrame,
        bookmark: dict | None = None,
        only: bool = False,
    ) -> None:
        """Overwrite the month partitions present in ``df``. Others are left as is, or dropped if ``only`` is set."""
        data_folder = self._new_data_folder(version)
        by_month = df.withColumn("part", F.col(BLOCK)).hint("rebalance", "part")
        by_month.write.parquet(f"{self.folder}/{data_folder}", partitionBy="part")
        partition_names = list_names(self.spark, f"{self.folder}/{data_folder}/part=*")
        new_parts = {
            name.removeprefix("part="): f"{data_folder}/{name}"
            for name in partition_names
        }
        retained_parts = {} if only else self._commit_before(version).parts
        self._publish(version, Commit(retained_parts | new_parts, bookmark or {}))

    def replace_all(self, version: int, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._publish(version, Commit({"all": self._write(version, df)}))

    def append(
        self,
        version: int,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows to the table, with tiered compaction.

        Every 8th commit merges the last 8 into one part, every 64th the last 64, and so on, applying ``compact`` to
        the merged rows. The number of parts and the write amplification thus grow logarithmically with the commits.
        """
        span = 1
        while (version + 1) % (span * COMPACTED_STEPS) == 0:
            span *= COMPACTED_STEPS
        parts = self._commit_before(version).parts
        retained_parts = {
            name: path
            for name, path in parts.items()
            if _parse_folder_version(path) <= version - span
        }
        if paths_to_compact := [
            f"{self.folder}/{path}"
            for name, path in parts.items()
            if name not in retained_parts
        ]:
            df = compact(
                self.spark.read.schema(self.schema)
                .parquet(*paths_to_compact)
                .unionByName(df)
            )
        self._publish(
            version,
            Commit(retained_parts | {f"step-{version}": self._write(version, df)}),
        )

    def _write(self, version: int, df: DataFrame) -> str:
        data_folder = self._new_data_folder(version)
        df.write.parquet(f"{self.folder}/{data_folder}")
        return data_folder

    def _new_data_folder(self, version: int) -> str:
        data_folder = f"data/{version}-{uuid.uuid4().hex}"
        _owned_folders[self.folder][data_folder] = version
        return data_folder

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version}.json"

    def _commit_before(self, version: int) -> Commit:
        return (
            Commit(**read_json(self.spark, self._commit_path(version - 1)))
            if version
            else Commit()
        )

    def _publish(self, version: int, commit: Commit) -> None:
        write_json(
            self.spark, self._commit_path(version), asdict(commit), replace=False
        )
        last_used = _owned_folders[self.folder]
        for data_folder in list(last_used):
            if any(part.startswith(data_folder) for part in commit.parts.values()):
                last_used[data_folder] = version
            elif last_used[data_folder] <= version - RETAINED_VERSIONS:
                remove_owned_folder(self.spark, f"{self.folder}/{data_folder}")
                del last_used[data_folder]
