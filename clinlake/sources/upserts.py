"""Upserts on plain Parquet folders, for lakes without a transactional table format."""

from __future__ import annotations

import contextlib
import itertools
import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from clinlake import settings, storage
from clinlake.operators.schema import create_empty_df
from clinlake.operators.skew import (
    lookup,
    sparse_lookup,
    repartition_across_cores,
    union_all,
)

_BUCKET_COLUMN = "key_bucket"


class _ManifestEntry(NamedTuple):
    """A committed write: the ``buckets`` (subfolders) in one numbered ``folder``.

    The write is a delta if ``replaces`` is None. Otherwise it is base data that supersedes the listed buckets.
    """

    version: int
    folder: int
    buckets: list[str]
    replaces: list[str] | None


class _Manifest(NamedTuple):
    version: int
    bucket_count: int
    tags: list[str]
    writes: list[_ManifestEntry]

    def live(self, version: int) -> list[tuple[_ManifestEntry, set[str]]]:
        """Return the writes visible at ``version``, each with the buckets that no later write has superseded."""
        visible, replaced = [], set()
        for write in reversed(
            [write for write in self.writes if write.version <= version]
        ):
            visible.append((write, set(write.buckets) - replaced))
            replaced.update(write.replaces or ())
        return [(write, buckets) for write, buckets in visible if buckets]


class UpsertTable:
    """A merge-on-read table that stores each bucket as base data plus deltas. An upsert writes only changed rows.

    Rows are bucketed by ``partition_by`` if given, otherwise by key hash, with the bucket count set by the parallelism
    of the session that creates the table. After ``compact_after`` upserts, the affected buckets are compacted. A table
    that is always read in full need not be ``bucketed``: writes then avoid a shuffle, and reads shuffle little more
    than the rows of changed keys.

    A write is committed once the manifest lists it, so an interrupted job leaves the last committed version readable.
    The last ``history`` versions are retained, and a write with the ``tag`` of one of them is skipped. Folders that no
    retained version references are reused, so old versions don't accumulate. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_after: int = 8,
        history: int = 4,
        bucketed: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = partition_by
        self.compact_after = compact_after
        self.history = history
        self.bucketed = bucketed
        # Reuse full-folder DataFrames while the manifest references them, to avoid repeated file listings.
        self._opened: dict[int, DataFrame] = {}

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest().version

    @property
    def oldest_version(self) -> int:
        return max(self.version - self.history, 0)

    @property
    def tags(self) -> list[str]:
        """The tags of the most recent tagged writes, oldest first."""
        return self._manifest().tags

    def upsert(
        self, df: DataFrame, tag: str = "", removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete keys in ``removed`` that ``df`` lacks."""
        if tag in self.tags:
            return
        df = df.select(self.schema.names)
        if removed is not None:
            df = union_all(
                [df, removed.select(*self.keys, F.lit(True).alias("_removed"))]
            )
        manifest = self._commit(df, tag, replaces=None if self.version else [])
        live_writes = manifest.live(manifest.version)
        if (
            sum(write.replaces is None for write, _ in live_writes)
            >= self.compact_after
        ):
            to_compact = {
                bucket
                for write, buckets in live_writes
                if write.replaces is None
                for bucket in buckets
            }
            # Also compact the remaining buckets of any folder that would be mostly stale, so that it can be reused.
            to_compact.update(
                *(
                    buckets
                    for write, buckets in live_writes
                    if 2 * len(buckets - to_compact) < len(write.buckets)
                )
            )
            self._commit(
                self._read(manifest, manifest.version, to_compact),
                "",
                replaces=sorted(to_compact),
            )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the whole table with ``df``."""
        all_buckets = {
            bucket for write in self._manifest().writes for bucket in write.buckets
        }
        self._commit(df.select(self.schema.names), tag, replaces=sorted(all_buckets))

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at ``version`` (default: latest). With ``near``, prune to the hash buckets of its keys."""
        manifest, buckets = self._manifest(), None
        if near is not None and not self.partition_by:
            bucket_ids = near.select(self._bucket(manifest)).distinct().collect()
            buckets = {f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids}
        return self._read(
            manifest, manifest.version if version is None else version, buckets
        )

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the keys that upserts have written or deleted after ``version``, which must be at least 1."""
        manifest = self._manifest()
        self._require_kept(manifest, version)
        delta_writes = (
            write
            for write in manifest.writes
            if write.version > version and write.replaces is None
        )
        deltas = [self._open(write, write.buckets) for write in delta_writes]
        return (
            union_all([create_empty_df(self.spark, self.schema), *deltas])
            .select(self.keys)
            .distinct()
        )

    def _read(
        self, manifest: _Manifest, version: int, bucket_filter: set[str] | None
    ) -> DataFrame:
        self._require_kept(manifest, version)
        to_scan = (
            (write, buckets if bucket_filter is None else buckets & bucket_filter)
            for write, buckets in manifest.live(version)
        )
        scans = [
            (write, self._open(write, buckets)) for write, buckets in to_scan if buckets
        ]
        if not scans:
            return create_empty_df(self.spark, self.schema)
        df = union_all([scan_df for _, scan_df in scans])
        if deltas := [scan_df for write, scan_df in scans if write.replaces is None]:
            latest_versions = (
                union_all(deltas)
                .groupBy("_row_key")
                .agg(F.max("_version").alias("_newest"))
            )
            is_current = F.isnull("_newest") | (F.col("_version") == F.col("_newest"))
            if self.bucketed:
                df = lookup(df, latest_versions, ["_row_key"], repeats=True).filter(
                    is_current
                )
            else:
                df = sparse_lookup(
                    df, latest_versions, ["_row_key"], union_all(deltas)
                ).filter(is_current)
        return df.filter(F.isnull("_removed")).select(self.schema.names)

    def _require_kept(self, manifest: _Manifest, version: int) -> None:
        if version < manifest.version - self.history:
            raise LookupError(f"Version {version} of {self.path} is no longer kept")

    def _open(self, write: _ManifestEntry, buckets: Collection[str]) -> DataFrame:
        if len(buckets) < len(write.buckets):
            return self._scan(write, buckets)
        if write.version not in self._opened:
            self._opened[write.version] = self._scan(write, [""])
        return self._opened[write.version]

    def _scan(self, write: _ManifestEntry, subfolders: Collection[str]) -> DataFrame:
        folder = self._folder(write.folder)
        paths = [f"{folder}/{name}" for name in subfolders]
        schema = StructType([*self.schema, StructField("_removed", BooleanType())])
        df = (
            self.spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*paths)
            .select(schema.names)
        )
        # Struct equality treats null fields as equal, which makes the join key null-safe.
        return df.withColumns(
            {"_row_key": F.struct(*self.keys), "_version": F.lit(write.version)}
        )

    def _commit(self, df: DataFrame, tag: str, replaces: list[str] | None) -> _Manifest:
        manifest = self._manifest()
        used_folder_ids = {write.folder for write in manifest.writes}
        folder_id = next(
            folder_id
            for folder_id in itertools.count()
            if folder_id not in used_folder_ids
        )
        self._write(df, self._folder(folder_id), manifest)

        version = manifest.version + 1
        min_version = manifest.version + 1 - self.history
        buckets = [
            name
            for name in storage.list_names(self.spark, self._folder(folder_id))
            if "=" in name
        ]
        retained_versions = {
            *(write.version for write, _ in manifest.live(min_version)),
            *range(min_version + 1, version),
        }
        retained_writes = [
            write for write in manifest.writes if write.version in retained_versions
        ]
        tags = [*manifest.tags, tag][-self.history :] if tag else manifest.tags
        new_manifest = _Manifest(
            version,
            manifest.bucket_count,
            tags,
            [*retained_writes, _ManifestEntry(version, folder_id, buckets, replaces)],
        )
        storage.write_bytes(
            self.spark,
            f"{self.path}/_manifests/{version % 2}.json",
            json.dumps(new_manifest).encode(),
        )
        self._opened = {
            version: df
            for version, df in self._opened.items()
            if version in retained_versions
        }
        return new_manifest

    def _write(self, df: DataFrame, folder: str, manifest: _Manifest) -> None:
        if self.partition_by:
            df = repartition_across_cores(df, self.partition_by)
        elif manifest.bucket_count > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(manifest))
            # Stateful streams disable AQE. Spark then ignores the rebalance hint, and each task would write a file
            # for every bucket.
            aqe_enabled = (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            df = (
                df.hint("rebalance", _BUCKET_COLUMN)
                if aqe_enabled
                else df.repartition(_BUCKET_COLUMN)
            )
        else:
            df.write.parquet(f"{folder}/{_BUCKET_COLUMN}=0", mode="overwrite")
            return
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            folder, mode="overwrite", partitionBy=self.partition_by or _BUCKET_COLUMN
        )

    def _manifest(self) -> _Manifest:
        """Load the latest valid manifest. Commits alternate between two files in case a crash truncates one."""
        manifests = [
            _Manifest(
                0, settings.get_parallelism(self.spark) if self.bucketed else 1, [], []
            )
        ]
        for name in storage.list_names(self.spark, f"{self.path}/_manifests"):
            with contextlib.suppress(json.JSONDecodeError):
                *header, writes = json.loads(
                    storage.read_bytes(self.spark, f"{self.path}/_manifests/{name}")
                )
                manifests.append(
                    _Manifest(*header, [_ManifestEntry(*write) for write in writes])
                )
        return max(manifests, key=lambda manifest: manifest.version)

    def _bucket(self, manifest: _Manifest) -> Column:
        keys = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*keys), F.lit(manifest.bucket_count))

    def _folder(self, folder_id: int) -> str:
        return f"{self.path}/rows{folder_id:04d}"
