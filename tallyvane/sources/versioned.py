"""Versioned, partitioned Parquet tables for restartable jobs.

Rows are stored in ``<table>/partition_day=<date>/load_version=<n>/``, so reading a day lists only
that partition. Each load is staged, then committed by renaming its directory to ``_loads/<n>``,
which only one writer can do. Its partitions are then moved into place; if the writer fails first,
the next job to access the table completes the move. Nothing is ever overwritten or deleted.
"""

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyvane.operators.keyed import latest_per_key, filter_new_rows
from tallyvane.operators.reshaping import conform_to_schema
from tallyvane.session import shuffle_partitions
from tallyvane.sources import folders
from tallyvane.sources.generated import empty_df

_PARTITION_COLUMN = "partition_day"

# A partition has one directory per load, and may have a compacted one for loads up to a version.
_LOAD, _MERGED = "load_version", "merged_to"

# With fewer shuffle partitions than this, several days often hash to one and cause a straggler.
_MIN_DAY_BUCKETS = 200

# A keyed table's partition is compacted once it has more active directories than this.
_MAX_REVISIONS = 20


class _Folder(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True, eq=False)
class _VersionedTable:
    """A table defined by a path, a DDL schema and an optional non-null partition date."""

    spark: SparkSession
    path: str
    columns: str
    day: Column | None = None
    _in_place: dict[int, list[str | None]] = field(
        default_factory=dict, init=False, repr=False
    )

    def create_if_absent(self) -> None:
        """Create the table directory. A table with no loads reads as empty."""
        folders.make_folder(self.spark, self.path)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._versions(), default=None)

    def next_version(self) -> int:
        """Return the version number for the next load."""
        return max(self._versions(), default=-1) + 1

    def days_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``, at most one per calendar day."""
        days = rows.select(self.day.alias("day")).distinct()
        return {row.day for row in days.select(col("day").cast("string")).collect()}

    def superseded_folders(self) -> list[str]:
        """List superseded directories for a retention policy to delete.

        Delete them only when no job is running and derived tables have caught up.
        """
        latest = self.latest_version()
        return [
            folder.path
            for day in self._days_in(self.path)
            for folder in sorted(
                set(self._folders(day)) - set(self._in_use(day, latest))
            )
        ]

    def _versions(self) -> list[int]:
        versions = sorted(map(int, folders.names_in(self.spark, f"{self.path}/_loads")))
        if versions:
            self._put_in_place(versions[-1])
        return versions

    def _put_in_place(self, version: int) -> list[str | None]:
        """Move a committed load's remaining data into place and return its partition values."""
        if version not in self._in_place:
            commit_path = f"{self.path}/_loads/{version}"
            name = f"{_LOAD}={version}"
            days = self._days_in(commit_path)
            for day in days:
                folders.move(
                    self.spark,
                    _build_partition_path(commit_path, day, name),
                    _build_partition_path(self.path, day, name),
                )
            self._in_place[version] = days
        return self._in_place[version]

    def _days_in(self, base_path: str) -> list[str | None]:
        """List the partition values under a path, or ``[None]`` for an unpartitioned table."""
        if self.day is None:
            return [None]
        entries = (
            name.partition("=") for name in folders.names_in(self.spark, base_path)
        )
        return sorted(value for key, _, value in entries if key == _PARTITION_COLUMN)

    def _days_since(self, after: int | None) -> Collection[str | None]:
        if after is None or self.day is None:
            return self._days_in(self.path)
        newer_versions = (version for version in self._versions() if version > after)
        return {
            day for version in newer_versions for day in self._put_in_place(version)
        }

    def _folders(self, day: str | None) -> list[_Folder]:
        partition_path = _build_partition_path(self.path, day)
        entries = (
            name.partition("=") for name in folders.names_in(self.spark, partition_path)
        )
        return sorted(
            _Folder(int(version), kind, f"{partition_path}/{kind}={version}")
            for kind, _, version in entries
            if kind in (_LOAD, _MERGED)
        )

    def _in_use(self, day: str | None, as_of: int | None) -> list[_Folder]:
        """List a partition's active directories as of a version, from the last compaction on."""
        visible = (
            []
            if as_of is None
            else [f for f in self._folders(day) if f.version <= as_of]
        )
        compacted_indices = (
            i for i, folder in enumerate(visible) if folder.kind == _MERGED
        )
        return visible[max(compacted_indices, default=0) :]

    def _write(self, rows: DataFrame, version: int) -> None:
        """Cast a load to the table schema and commit it, unless it has no partitions."""
        df = conform_to_schema(rows, self.columns)
        staging_path = folders.hidden_path(self.path)
        if self.day is not None:
            # Rebalance to write few files per day and to split skewed days.
            num_partitions = max(shuffle_partitions(self.spark), _MIN_DAY_BUCKETS)
            df = df.withColumn(_PARTITION_COLUMN, self.day).hint(
                "rebalance", num_partitions, _PARTITION_COLUMN
            )
        self._stage(df, staging_path, _LOAD, version)
        if not self._days_in(staging_path):
            return
        # A local rename would overwrite an empty directory, so keep a marker file in each commit.
        folders.make_marker(self.spark, f"{staging_path}/_TAKEN")
        commit_path = f"{self.path}/_loads/{version}"
        if version < self.next_version() or not folders.move(
            self.spark, staging_path, commit_path
        ):
            raise RuntimeError(
                f"Another job has written to {self.path} meanwhile; run again."
            )
        self._put_in_place(version)

    def _stage(
        self, rows: DataFrame, staging_path: str, kind: str, version: int
    ) -> None:
        if self.day is None:
            rows.write.parquet(f"{staging_path}/{kind}={version}")
        else:
            rows.withColumn(kind, lit(version)).write.partitionBy(
                _PARTITION_COLUMN, kind
            ).parquet(staging_path)

    def _scan(
        self, data_dirs: Iterable[_Folder], base_path: str | None = None
    ) -> DataFrame:
        schema, data_dirs = StructType.fromDDL(f"{self.columns}, {_LOAD} int"), list(
            data_dirs
        )
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path or self.path)
            .parquet(*(folder.path for folder in data_dirs if folder.kind == kind))
            .select(schema.names)
            for kind in sorted({folder.kind for folder in data_dirs})
        ]
        return reduce(DataFrame.union, scans) if scans else empty_df(self.spark, schema)


class AppendTable(_VersionedTable):
    """An append-only table in which every earlier version remains readable."""

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0. Fails if the table already has a committed version."""
        if self._versions():
            raise FileExistsError(f"The table at {self.path} already exists.")
        self._write(rows, 0)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as the next version.

        If they depend on existing rows, pass the :meth:`next_version` obtained before reading
        those. The append then fails if another job has committed in between.
        """
        self._write(rows, self.next_version() if version is None else version)

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows with new keys (see :meth:`unseen`)."""
        version = self.next_version()
        days = None if self.day is None else self.days_of(rows)
        if days != set():
            self.append(filter_new_rows(self.read(days=days), rows, keys), version)

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        A key must determine its row's partition: only the partitions of ``rows`` are scanned.
        """
        can_prune = self.day is not None and self._versions()
        return filter_new_rows(
            self.read(days=self.days_of(rows) if can_prune else None), rows, keys
        )

    def hand_over(
        self, consumer_id: str, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Call ``process_batch`` with the loads that the consumer has not processed yet.

        Progress is checkpointed only after the callback returns, so delivery is at-least-once.
        """
        checkpoint_path = f"{self.path}/_readers/{consumer_id}"
        last_processed = max(
            map(int, folders.names_in(self.spark, checkpoint_path)), default=None
        )
        latest = self.latest_version()
        if last_processed != latest:
            process_batch(self.read(as_of=latest, after=last_processed))
            folders.make_marker(self.spark, f"{checkpoint_path}/{latest}")

    def next_id(self, column: str) -> int:
        """Return the maximum ID plus one, or 1. IDs only increase, so older loads are skipped."""
        for version in reversed(self._versions()):
            max_id = self.read(version, version - 1).agg(F.max(column)).first()[0]
            if max_id is not None:
                return max_id + 1
        return 1

    def history(
        self,
        as_of: int | None = None,
        after: int | None = None,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Return rows with the ``load_version`` that added them.

        ``as_of`` is the inclusive upper version bound, ``after`` is the exclusive lower bound, and
        ``days`` prunes the scan to those partitions.
        """
        versions = self._versions()
        if as_of is not None and as_of not in versions:
            raise ValueError(f"The table at {self.path} has no version {as_of}.")
        latest = max(versions, default=None)
        first = 0 if after is None else after + 1
        last = latest if as_of is None else as_of
        rows = self._scan(
            folder
            for day in (self._days_since(after) if days is None else days)
            for folder in self._in_use(day, latest)
            if first <= folder.version
            and (folder.version <= last or folder.kind == _MERGED)
        )
        is_full_history = (first, last) == (0, latest)
        return rows if is_full_history else rows.filter(col(_LOAD).between(first, last))

    def read(
        self,
        as_of: int | None = None,
        after: int | None = None,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Return :meth:`history` without the ``load_version`` column."""
        return self.history(as_of, after, days).drop(_LOAD)

    def files_per_day(self) -> DataFrame:
        """Return the active ``files`` count and total ``bytes`` per ``day``, from file listings."""
        latest = self.latest_version()
        paths = [
            f.path
            for day in self._days_in(self.path)
            for f in self._in_use(day, latest)
        ]
        if not paths:
            return empty_df(
                self.spark, StructType.fromDDL("day date, files bigint, bytes bigint")
            )
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        day = regexp_extract(
            "path", rf"{_PARTITION_COLUMN}=([^/]+)/[^/]+/[^/]+$", 1
        ).cast("date")
        return files.groupBy(day.alias("day")).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(self, before: date, file_bytes: int) -> None:
        """Compact each partition older than ``before`` into one file per ``file_bytes`` of input.

        A partition's new files are swapped in atomically, and only if row counts and checksums
        match. Rows keep their versions. Partitions with few enough files, or with no loads since
        their last compaction, are skipped. The old files appear in :meth:`superseded_folders`.
        """
        latest, target_counts = self.latest_version(), {}
        for day, num_files, size in (
            self.files_per_day().filter(col("day") < before).collect()
        ):
            target_count = math.ceil(size / file_bytes)
            if (
                num_files > target_count
                and self._in_use(str(day), latest)[-1].kind != _MERGED
            ):
                target_counts[str(day)] = target_count
        if not target_counts:
            return

        def lookup_by_day(values: Iterable[int]) -> Column:
            return map_from_arrays(lit(list(target_counts)), lit(list(values)))[
                col(_PARTITION_COLUMN)
            ]

        source_df = self.history(latest, days=target_counts)
        first_file_id = lookup_by_day([0, *accumulate(target_counts.values())][:-1])
        file_id = first_file_id + pmod(
            F.hash(*source_df.columns), lookup_by_day(target_counts.values())
        )
        bucketed_df = source_df.withColumn(
            _PARTITION_COLUMN, self.day.cast("string")
        ).withColumn("_file", file_id)
        staging_path = folders.hidden_path(self.path)
        name = f"{_MERGED}={latest}"
        repartitioned_df = bucketed_df.repartitionById(
            sum(target_counts.values()), "_file"
        ).drop("_file")
        self._stage(repartitioned_df, staging_path, _MERGED, latest)
        compacted_dirs = {
            day: _Folder(
                latest, _MERGED, _build_partition_path(staging_path, day, name)
            )
            for day in target_counts
        }
        if self._checksums(
            self._scan(compacted_dirs.values(), staging_path)
        ) != self._checksums(source_df):
            raise RuntimeError(
                f"The merged files of {self.path} differ; the old ones stay in use."
            )
        for day, folder in compacted_dirs.items():
            folders.move(
                self.spark, folder.path, _build_partition_path(self.path, day, name)
            )

    def _checksums(self, rows: DataFrame) -> set[tuple]:
        checksum = F.sum(xxhash64(*rows.columns).cast("decimal(38,0)"))
        return set(rows.groupBy(self.day).agg(count("*"), checksum).collect())


class SnapshotTable(_VersionedTable):
    """A table where each load replaces the partitions it contains, or all rows if unpartitioned."""

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a new snapshot. They may be computed from the table itself.

        For a derived table, pass the source table's ``version`` to track progress. Writing a
        version that has already been reached is a no-op.
        """
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._write(rows, next_version if version is None else version)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        latest, days = self.latest_version(), (
            self._days_in(self.path) if days is None else days
        )
        return self._scan(f for day in days for f in self._in_use(day, latest)).drop(
            _LOAD
        )

    def _in_use(self, day: str | None, as_of: int | None) -> list[_Folder]:
        return super()._in_use(day, as_of)[-1:]


@dataclass(frozen=True, eq=False)
class KeyedTable(_VersionedTable):
    """A merge-on-read table: loads store only changed rows; reads return the latest row per key."""

    keys: Sequence[str] = field(kw_only=True)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` as ``version``, which must be greater than all existing versions.

        For a derived table, pass the source table's version to track how much of the source has
        been processed.
        """
        self._write(rows, version)
        name = f"{_MERGED}={version}"
        for day in self._in_place.get(version, []):
            if len(self._in_use(day, version)) > _MAX_REVISIONS:
                compacted_df = self._rows([day], version).withColumn(
                    _LOAD, lit(version)
                )
                folders.write_once(
                    self.spark,
                    _build_partition_path(self.path, day, name),
                    compacted_df.write.parquet,
                )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        latest = self.latest_version()
        return self._rows(self._days_in(self.path) if days is None else days, latest)

    def changes(self, after: int | None, as_of: int) -> tuple[DataFrame, DataFrame]:
        """Return the pre-image and post-image rows of the keys upserted between two versions."""
        days = self._days_since(after)
        if after is None:
            return self._rows([], None), self._rows(days, as_of)
        data_dirs = (folder for day in days for folder in self._folders(day))
        load_dirs = [
            f for f in data_dirs if f.kind == _LOAD and after < f.version <= as_of
        ]
        changed_keys = self._scan(load_dirs).select(*self.keys)
        old_df = self._rows(days, after)
        preimage_df = old_df.join(changed_keys, list(self.keys), "left_semi").select(
            old_df.columns
        )
        return preimage_df, self._newest(load_dirs)

    def _rows(self, days: Iterable[str | None], as_of: int | None) -> DataFrame:
        """Read partitions as of a version, avoiding a shuffle for those with a single directory."""
        partitions = [self._in_use(day, as_of) for day in days]
        single_dir_df = self._scan(
            dirs[0] for dirs in partitions if len(dirs) == 1
        ).drop(_LOAD)
        dirs_to_merge = [
            folder for dirs in partitions if len(dirs) > 1 for folder in dirs
        ]
        return (
            single_dir_df.union(self._newest(dirs_to_merge))
            if dirs_to_merge
            else single_dir_df
        )

    def _newest(self, data_dirs: Sequence[_Folder]) -> DataFrame:
        rows = self._scan(data_dirs)
        needs_dedup = len({folder.version for folder in data_dirs}) > 1
        return (latest_per_key(rows, self.keys, [_LOAD]) if needs_dedup else rows).drop(
            _LOAD
        )


def _build_partition_path(base_path: str, day: str | None, *names: str) -> str:
    return "/".join(
        [base_path, *([] if day is None else [f"{_PARTITION_COLUMN}={day}"]), *names]
    )
