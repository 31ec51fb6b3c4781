"""Versioned result tables that stay readable if a job fails mid-write.

Overwriting a directory in place deletes the old rows before the new ones are committed. Instead, every write goes to a
new ``version=...`` directory and becomes visible only once Spark writes its ``_SUCCESS`` marker. An upsert writes only
the changed rows, as a delta version. For tables partitioned by month, reads and compaction can be limited to the
affected partitions. Files are never deleted; ``Table.superseded`` lists what a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmatide.functions.numeric import holds
from sigmatide.runtime import resolve_hadoop_path, new_work_path, run_concurrently

log = logging.getLogger(__name__)

# Compact the affected partitions after this many consecutive delta versions to keep reads cheap.
MAX_PARTIAL_VERSIONS = 32

_DELETED = "_deleted"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "ignoreNullFields": False,
}


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a table. ``label`` can record how much of the input has been processed.

    ``extent`` is ``whole`` for a full snapshot, ``months`` for rewritten month partitions, or ``part`` for a delta.
    """

    number: int
    extent: str
    label: str

    @property
    def folder(self) -> str:
        return f"version={self.number:08d}.{self.extent}.{self.label}".rstrip(".")

    @classmethod
    def of_folder(cls, folder: str) -> "Version":
        number, extent, *label = folder.removeprefix("version=").split(".", 2)
        return cls(int(number), extent, "".join(label))


def to_month_key(day: date) -> int:
    """Return the month partition key for a date, such as 202412."""
    return 100 * day.year + day.month


class VersionedFolder:
    """A directory of numbered versions on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current state, starting from the latest full snapshot."""
        active = []
        for version in self._listing(finished_only=True):
            if version.extent != "part":
                active = [
                    earlier
                    for earlier in active
                    if version.extent == "months" and earlier.extent != "part"
                ]
            active.append(version)
        return active

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def last_label(self) -> str | None:
        """Return the latest committed label. It commits with the data, so it is safe to use as a checkpoint."""
        versions = self.versions()
        return versions[-1].label if versions else None

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need: obsolete versions and abandoned writes."""
        active = self.versions()
        return [
            self.location(version)
            for version in self._listing(finished_only=False)
            if active and version < active[-1] and version not in active
        ]

    def location(self, version: Version) -> str:
        """Return the path of a version's directory."""
        return f"{self.path}/{version.folder}"

    def last_location(self) -> str:
        """Return the path of the latest committed version."""
        return self.location(self._current()[-1])

    def next_location(self, extent: str = "whole", label: str = "") -> str:
        """Return an unused path for the next write."""
        max_number = max(
            (version.number for version in self._listing(finished_only=False)),
            default=0,
        )
        return self.location(Version(max_number + 1, extent, label))

    def mark_finished(self, location: str) -> None:
        """Commit a version whose writer does not create its own ``_SUCCESS`` marker."""
        file_system, marker = resolve_hadoop_path(self.spark, f"{location}/_SUCCESS")
        file_system.create(marker).close()

    def _current(self) -> list[Version]:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"No finished write under {self.path}")
        return versions

    def _listing(self, finished_only: bool) -> list[Version]:
        matches = self._matching(f"{self.path}/version=*" + "/_SUCCESS" * finished_only)
        return sorted(
            Version.of_folder(match.removesuffix("/_SUCCESS").rsplit("/", 1)[1])
            for match in matches
        )

    def _matching(self, pattern: str) -> list[str]:
        file_system, path = resolve_hadoop_path(self.spark, pattern)
        return [
            match.getPath().toString() for match in file_system.globStatus(path) or []
        ]


class Table(VersionedFolder):
    """A result table stored as Parquet or JSON. Parquet tables with a ``key`` also support upserts.

    ``by_month`` names a date column used to partition the table by month. Its value must be determined by the key. If
    the stored table has a different partition layout, the next upsert rewrites it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: tuple[str, ...] = (),
        file_format: str = "parquet",
        by_month: str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.file_format = file_format
        self.by_month = by_month
        self._schema: StructType | None = None

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows``. Like ``upsert``, return the written rows read back from storage."""
        return self._write(rows, F.lit(False), "whole", label)

    def upsert(
        self, rows: DataFrame, label: str = "", delete: Column | None = None
    ) -> DataFrame:
        """Replace the stored rows for every key in ``rows``. Rows matching ``delete`` act as tombstones."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        delete = F.lit(False) if delete is None else holds(delete)
        versions = self.versions()
        if not versions:
            return self.replace(rows.filter(~delete), label)
        delta_versions = [version for version in versions if version.extent == "part"]
        if bool(self.by_month) != bool(self._columns_folder(versions[0])):
            self.replace(self.read(), versions[-1].label)
        elif len(delta_versions) >= MAX_PARTIAL_VERSIONS:
            self._compact(delta_versions)
        return self._write(rows, delete, "part", label)

    def read(self, month_filter: Callable[[int], bool] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning month partitions with a predicate on their ``to_month_key`` value.

        Readers do not need to specify the key or partition layout, as both are stored with the table.
        """
        return _drop_tombstones(self._state(month_filter))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the month partitions that ``rows`` fall into. Distinct months are few enough to collect safely."""
        affected_months = {
            month for (month,) in rows.select(self._month()).distinct().collect()
        }
        return self.read(lambda month: month in affected_months)

    def _month(self) -> Column:
        return 100 * F.year(self.by_month) + F.month(self.by_month)

    def _columns_folder(self, whole: Version) -> list[str]:
        """Find a snapshot's schema-only directory, which exists only for tables partitioned by month."""
        return self._matching(f"{self.location(whole)}/columns")

    def _folders(self, location: str) -> dict[int | None, str]:
        """Map month keys to a version's partition paths. An unpartitioned or empty version is keyed by None."""
        partitions = {
            int(folder.rpartition("=")[2]): folder
            for folder in self._matching(f"{location}/month=*")
        }
        return partitions or {None: location}

    def _state(self, month_filter: Callable[[int], bool] | None) -> DataFrame:
        """Return the latest rows for each key, including tombstones. Only partitions with deltas need a join."""
        versions = self._current()
        base_paths = {}
        delta_paths = {}
        for version in versions:
            for month, folder in self._folders(self.location(version)).items():
                if month_filter and month is not None and not month_filter(month):
                    continue
                if version.extent == "part":
                    delta_paths.setdefault(month, []).append(folder)
                else:
                    base_paths[month] = folder
        if not self._schema:
            self._schema = self._load(
                *(self._columns_folder(versions[0]) or [self.location(versions[0])])
            ).schema
        unchanged_paths = [
            folder for month, folder in base_paths.items() if month not in delta_paths
        ]
        dfs = (
            [self._load(*unchanged_paths)] if unchanged_paths or not delta_paths else []
        )
        if delta_paths:
            key = self._schema[_DELETED].metadata["key"]
            delta_df = self._load(*chain(*delta_paths.values()))
            base_df = self._load(
                *(base_paths[month] for month in delta_paths if month in base_paths)
            )
            dfs.append(
                base_df.join(delta_df.select(*key), key, "left_anti").select(
                    *base_df.columns
                )
            )
            dfs.append(
                _latest_rows_per_key(delta_df, key)
                if max(map(len, delta_paths.values())) > 1
                else delta_df
            )
        return reduce(DataFrame.unionByName, dfs)

    def _compact(self, delta_versions: list[Version]) -> None:
        if not self.by_month:
            self.replace(self.read(), delta_versions[-1].label)
            return
        months = {
            month
            for version in delta_versions
            for month in self._folders(self.location(version))
        }
        # Keep tombstones; otherwise a fully deleted month would have no new partition to supersede the old one.
        self._write(
            self._state(lambda month: month in months),
            F.col(_DELETED),
            "months",
            delta_versions[-1].label,
        )

    def _write(
        self, rows: DataFrame, delete: Column, extent: str, label: str
    ) -> DataFrame:
        location = self.next_location(extent, label)
        if self.key:
            rows = rows.select(
                *rows.drop(_DELETED).columns,
                delete.alias(_DELETED, metadata={"key": self.key}),
            )
        writer = rows.write
        if self.by_month:
            if extent == "whole":
                # Store the schema separately, since an empty partitioned write produces no data files.
                rows.limit(0).write.parquet(f"{location}/columns")
            writer = (
                rows.withColumn("month", self._month())
                .hint("rebalance", "month")
                .write.partitionBy("month")
            )
        writer.options(**_WRITE_OPTIONS).save(location, self.file_format, mode="append")
        log.info("Wrote %s", location)
        self._schema = rows.schema
        return _drop_tombstones(self._load(location))

    def _load(self, *locations: str) -> DataFrame:
        return self.spark.read.load(
            list(locations), self.file_format, self._schema, recursiveFileLookup=True
        )


def _latest_rows_per_key(delta_df: DataFrame, key: list[str]) -> DataFrame:
    """Return each key's rows from the latest version that contains that key."""
    version_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/version=", -1), "/", 1
    )
    version_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc("_version")))
    ranked_df = delta_df.withColumn("_version", version_folder).withColumn(
        "_age", version_rank
    )
    return ranked_df.filter(F.col("_age") == 1).select(*delta_df.columns)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~F.col(_DELETED)).drop(_DELETED)
        if _DELETED in rows.columns
        else rows
    )


class OutputFolder:
    """The root directory for a job's tables: ``output_dir``, or a new directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.path = (
            str(output_dir).rstrip("/") if output_dir else new_work_path(spark, job)
        )

    def table(
        self,
        name: str,
        key: tuple[str, ...] = (),
        file_format: str = "parquet",
        by_month: str | None = None,
    ) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", key, file_format, by_month)

    def folder(self, name: str) -> VersionedFolder:
        """Return a versioned directory for output that is not a plain table."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return its rows read back from storage."""
        return self.table(name).replace(rows)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = (partial(self.publish, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
