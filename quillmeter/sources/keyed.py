"""A versioned Parquet table that supports upserts and deletes by key."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmeter.operators.ranking import top_k_per_group
from quillmeter.sources.files import literal, resolve_hadoop_path, glob_paths

MAX_BROADCAST_GROUPS = 2_000_000


class _VersionPart(NamedTuple):
    """A version's snapshot or delta for one bucket, or for all buckets if `bucket` is None."""

    version: int
    bucket: int | None
    is_whole: bool
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a snapshot plus deltas, with one folder per version.

    An update writes only the changed rows. Rows are hashed into `buckets` by their first key, so
    a lookup scans only the relevant buckets. Each bucket is compacted independently into a new
    snapshot once it has `snapshot_every` parts. The first write fixes the number of buckets.

    A version is committed once Spark writes its `_SUCCESS` marker. It depends only on earlier
    versions, so an interrupted write is safe to retry. The last two versions are always readable.
    Superseded parts are deleted if this instance wrote them; `superseded_folders` lists the rest.

    Set `changes_by_group` if updates affect few values of the first key, but many rows per value.
    Rows with any other value are then read without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    snapshot_every: int = 16
    buckets: int = 1
    changes_by_group: bool = False
    _own_versions: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((part.version for part in self._versions()), default=-1)

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version `as_of`: the latest (default) or the one before it.

        If `matching`, a materialized DataFrame of the leading key columns, is given, return only
        the rows with those key values and scan only their buckets.
        """
        parts = self._parts()
        if parts and as_of is not None and as_of < parts[-1].version - 1:
            raise ValueError(
                f"{self.path} is at version {parts[-1].version}; {as_of} has expired"
            )
        parts = self._live(parts, as_of)
        if matching is None or not parts:
            return self._content(parts)
        bucket_ids = {
            row[0] for row in matching.select(self._bucket()).distinct().collect()
        }
        return self._content(
            [part for part in parts if part.bucket in bucket_ids],
            lambda df: df.join(matching, matching.columns, "left_semi"),
        )

    def replace(self, df: DataFrame, version: int, balanced: bool = False) -> None:
        """Overwrite the table with `df`, written as a full snapshot at `version`.

        Set `balanced` to skip rebalancing if a shuffle has already distributed `df` evenly.
        """
        snapshot_df = df.select(*self.columns, F.lit(True).alias("whole"))
        self._write(snapshot_df, "snapshot", version, balanced)

    def merge(
        self, df: DataFrame, version: int, delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key; rows matching `delete_if` are deletes."""
        is_deleted = F.lit(False) if delete_if is None else delete_if
        version_col = F.lit(version).cast("long").alias("version")
        delta_df = df.select(*self.columns, is_deleted.alias("deleted"), version_col)
        live_parts = self._live(self._parts(), version - 1)
        if not live_parts:
            return self.replace(delta_df.filter(~F.col("deleted")), version)

        part_counts = Counter(part.bucket for part in live_parts)
        to_compact = [
            bucket
            for bucket, count in part_counts.items()
            if count >= self.snapshot_every
        ]
        if to_compact:
            # Keep tombstones in a compacted bucket so it is written even if it has no live rows.
            existing_df = self._content(
                [part for part in live_parts if part.bucket in to_compact]
            )
            delta_df = delta_df.unionByName(
                self._without(existing_df, delta_df), allowMissingColumns=True
            )
        version_type = "snapshot" if len(to_compact) == self.buckets else "changes"
        self._write(
            delta_df.withColumn("whole", self._bucket().isin(to_compact)),
            version_type,
            version,
        )

    def superseded_folders(self) -> list[str]:
        """List folders that are safe to expire: not needed to read or retry the latest version."""
        return [part.folder for part in self._superseded()]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))

    def _content(
        self,
        parts: list[_VersionPart],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, deleted boolean, version long")
        snapshot_paths = [literal(part.folder) for part in parts if part.is_whole]
        delta_paths = [literal(part.folder) for part in parts if not part.is_whole]
        df = filter_rows(reader.parquet(*snapshot_paths))
        if delta_paths:
            delta_df = filter_rows(reader.parquet(*delta_paths))
            latest_df = top_k_per_group(
                delta_df, self.keys, [F.desc("version")], 1
            ).drop("place")
            df = self._unchanged(df, delta_df).unionByName(latest_df)
        return df.filter(~F.col("deleted").eqNullSafe(True)).select(self.columns)

    def _unchanged(self, df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys do not appear in the stored changes `delta_df`."""
        group_hash = F.xxhash64(self.keys[0])
        changed_groups_df = delta_df.select(
            group_hash.alias("changed_group")
        ).distinct()
        if (
            not self.changes_by_group
            or changed_groups_df.count() > MAX_BROADCAST_GROUPS
        ):
            return self._without(df, delta_df)
        join_args = F.broadcast(changed_groups_df), group_hash == F.col("changed_group")
        unaffected_df = df.join(*join_args, "left_anti")
        return unaffected_df.unionByName(
            self._without(df.join(*join_args, "left_semi"), delta_df)
        )

    def _without(self, df: DataFrame, delta_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        return df.alias("old").join(delta_df.alias("new"), join_condition, "left_anti")

    def _write(
        self, df: DataFrame, version_type: str, version: int, balanced: bool = False
    ) -> None:
        latest = self.latest_version()
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}; cannot write version {version}"
            )
        if self.buckets == 1:
            writer = df.drop("whole").write
        else:
            bucket_label = F.format_string(
                "%d-of-%d", self._bucket(), F.lit(self.buckets)
            )
            bucketed_df = df.withColumn("bucket", bucket_label)
            bucketed_df = (
                bucketed_df if balanced else bucketed_df.hint("rebalance", "bucket")
            )
            writer = bucketed_df.write.partitionBy("bucket", "whole")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.path}/{version:08d}-{version_type}", mode="overwrite")

        self._own_versions.add(version)
        for part in self._superseded():
            if part.version in self._own_versions:
                file_system, hadoop_path = resolve_hadoop_path(self.spark, part.folder)
                file_system.delete(hadoop_path, True)

    def _versions(self) -> list[_VersionPart]:
        versions = []
        pattern = f"{literal(self.path)}/*-{{snapshot,changes}}/_SUCCESS"
        for success_marker in glob_paths(self.spark, pattern):
            folder = success_marker.removesuffix("/_SUCCESS")
            version, version_type = folder.rpartition("/")[2].split("-")
            versions.append(
                _VersionPart(int(version), None, version_type == "snapshot", folder)
            )
        return sorted(versions, key=lambda part: part.version)

    def _parts(self) -> list[_VersionPart]:
        """List each committed version, followed by its per-bucket parts."""
        return [
            part
            for version in self._versions()
            for part in (version, *self._buckets_of(version))
        ]

    def _buckets_of(self, version: _VersionPart) -> Iterable[_VersionPart]:
        folders = glob_paths(self.spark, f"{literal(version.folder)}/bucket=*/whole=*")
        for folder in folders:
            bucket, num_buckets, snapshot_flag = re.search(
                r"=(\d+)-of-(\d+)/whole=(\w+)$", folder
            ).groups()
            if int(num_buckets) != self.buckets:
                raise ValueError(
                    f"{self.path} has {num_buckets} buckets, not {self.buckets}"
                )
            yield _VersionPart(
                version.version, int(bucket), snapshot_flag == "true", folder
            )
        if self.buckets == 1:
            yield version._replace(bucket=0)
        elif glob_paths(self.spark, f"{literal(version.folder)}/part-*"):
            raise ValueError(f"{self.path} has one bucket, not {self.buckets}")

    @staticmethod
    def _live(parts: list[_VersionPart], as_of: int | None) -> list[_VersionPart]:
        """Return each bucket's latest snapshot and subsequent deltas, up to version `as_of`."""
        parts_by_bucket: dict[int, list[_VersionPart]] = {}
        for part in (part for part in parts if as_of is None or part.version <= as_of):
            if part.bucket is not None:
                previous_parts = (
                    [] if part.is_whole else parts_by_bucket.get(part.bucket, [])
                )
                parts_by_bucket[part.bucket] = [*previous_parts, part]
            elif part.is_whole:
                parts_by_bucket = {}
        return [
            part for bucket_parts in parts_by_bucket.values() for part in bucket_parts
        ]

    def _superseded(self) -> list[_VersionPart]:
        """List fully obsolete versions, and the obsolete parts of old versions still in use."""
        parts = self._parts()
        previous_version = parts[-1].version - 1 if parts else -1
        live_parts = set(self._live(parts, previous_version))
        # Retain the last snapshot even if it is empty, since it masks earlier versions.
        snapshots = [
            part.version for part in parts if part.bucket is None and part.is_whole
        ]
        last_snapshot = max((v for v in snapshots if v <= previous_version), default=-1)
        live_versions = {last_snapshot, *(part.version for part in live_parts)}
        return [
            part
            for part in parts
            if part.version < previous_version
            and part not in live_parts
            and (
                part.version not in live_versions
                if part.bucket is None
                else part.version in live_versions
            )
        ]
