"""Versioned Parquet tables with atomic upserts by key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from gridprep.functions.sql import is_in
from gridprep.operators.joins import semi_join, lookup_join
from gridprep.sources.filesystem import open_filesystem, qualify_path
from gridprep.sources.version_claims import VersionAllocator
from gridprep.sources.workspace import materialize

# Minimum number of versions that ``merge_recent`` will compact.
MIN_VERSIONS_TO_COMPACT = 4

# Target number of rows for each task to unpack, sort and write.
ROWS_PER_TASK = 500_000

_SUCCESS_MARKER = "_SUCCESS"
# Marker file for a version that supersedes earlier ones. It contains the first version covered.
_SNAPSHOT = "_SNAPSHOT"


@dataclass(frozen=True)
class Folders:
    """Partition spec that splits each version into ``name=N`` folders.

    N is computed by applying the SQL template ``rule`` to the key column ``column``.
    """

    name: str
    column: str
    rule: str

    @classmethod
    def by_case(cls, n_buckets: int) -> "Folders":
        """Hash-partition by ``case_id`` into a fixed number of buckets."""
        return cls("case_bucket", "case_id", f"pmod(xxhash64({{}}), {n_buckets:d})")

    @classmethod
    def by_days(cls, n_days: int) -> "Folders":
        """Partition by ``cal_date`` into periods of ``n_days`` days."""
        return cls("period", "cal_date", f"floor(unix_date({{}}) / {n_days:d})")

    def of(self, value_expr: str) -> str:
        """Return the SQL expression for the partition number of a column value."""
        return self.rule.format(value_expr)

    def around(self, df: DataFrame) -> Column:
        """Build a pruning predicate for the partitions and the value range that ``df`` covers."""
        bounds_df = df.groupBy(expr(self.of(self.column))).agg(
            F.min(self.column), F.max(self.column)
        )
        bounds = bounds_df.dropna().collect()
        if not bounds:
            return lit(False)
        partition_ids, min_values, max_values = zip(*bounds, strict=True)
        return expr(is_in(self.name, partition_ids)) & col(self.column).between(
            min(min_values), max(max_values)
        )


class StoredTable:
    """A merge-on-read Parquet table with one ``version=N`` subfolder per write.

    Each key resolves to its rows in the latest committed version that contains it. Partition overwrite
    is avoided because it deletes before it renames and cannot delete a key. Writes are append-only and
    become visible once Spark writes the success marker, so an interrupted write leaves the table unchanged.

    Jobs may write, merge and compact concurrently without losing committed writes. Among concurrent writes
    to a key, one wins atomically; a job that does a read-modify-write on a key must be its only writer.

    With ``partitioning``, each version is partitioned and sorted by one key column, so that ``read_case``
    and ``read_matching`` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Folders | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema
        self.key = list(key)
        self.folders = partitioning
        self._claims = VersionAllocator(self.path)

    def replace(
        self,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        is_repartitioned: bool = False,
    ) -> DataFrame:
        """Replace the stored rows of every key in ``df`` and return the written rows.

        Keys that appear only in ``keys_df`` are deleted. Set ``is_repartitioned`` to skip the rebalance before writing.
        """
        changes_df = df.selectExpr(*self.schema.names, "false AS emptied")
        if keys_df is not None and not self.is_new():
            tombstones_df = keys_df.selectExpr(*self.key, "true AS emptied").distinct()
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, version := self._claims.claim(), is_repartitioned)
        # A concurrent snapshot may have missed this version and would shadow it, so rewrite it as a newer one.
        while self._claims.has_snapshot_after(version):
            written_df = self._scan([version]).select(*changes_df.columns)
            self._write(written_df, version := self._claims.claim())
        return self._rows(self._scan([version]))

    def replace_packed(
        self,
        packed_df: DataFrame,
        unpack: Callable[[DataFrame], DataFrame],
        row_count_expr: str,
    ) -> DataFrame:
        """Call ``replace`` on ``unpack(packed_df)``, where each packed row expands to ``row_count_expr`` rows.

        These rows compress so well that tasks sized by shuffle bytes would each sort many millions. Instead, the
        packed rows are range-partitioned by table partition, then by their columns, based on the unpacked row count.
        """
        packed_df = materialize(packed_df)
        (total_rows,) = packed_df.selectExpr(f"nvl(sum({row_count_expr}), 0)").first()
        partition_exprs = (
            [expr(self.folders.of(self.folders.column))] if self.folders else []
        )
        repartitioned_df = packed_df.repartitionByRange(
            total_rows // ROWS_PER_TASK + 1, *partition_exprs, *packed_df.columns
        )
        return self.replace(unpack(repartitioned_df), None, True)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self.replace(
            df if self.is_new() else df.join(self.read(), self.key, "left_anti")
        )

    def read(self, key_filter: str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by a SQL predicate on the key."""
        return self._current(list(self.live_versions()), key_filter)

    def read_case(self, case_id: int) -> DataFrame:
        """Return the current rows of one case, pruning partitions where possible."""
        condition = f"case_id = {case_id:d}"
        if self.folders and self.folders.column == "case_id":
            condition += (
                f" AND {self.folders.name} = {self.folders.of(f'{case_id:d}L')}"
            )
        return self.read(condition)

    def read_matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``df`` on the key columns ``on``.

        The semi join runs before versions are resolved, so the cost scales with the size of ``df``. If the
        table is partitioned by a column in ``on``, partitions and row groups outside its range are pruned.
        """
        if not on or not set(on) <= set(self.key):
            raise ValueError(
                f"Rows are matched on some of the key columns {self.key}, not on {list(on)}"
            )
        keys_df = materialize(df.select(*on).distinct())
        key_filter = "true"
        if self.folders and self.folders.column in on:
            key_filter = self.folders.around(keys_df)
        return self._current(list(self.live_versions()), key_filter, keys_df)

    def compact(self) -> list[str]:
        """Rewrite the current rows as a single version and return ``obsolete_folders``."""
        version = self._claims.claim(for_snapshot=True)
        current_df = self._current(list(self.live_versions(below=version)))
        self._write_snapshot(
            current_df.selectExpr("*", "false AS emptied"), version, first=0
        )
        return self.obsolete_folders()

    def merge_recent(self) -> None:
        """Compact the latest versions once the newer ones together cover as many writes as the oldest of them.

        When called after every write, this keeps both the number of live versions and the write
        amplification logarithmic in the number of writes.
        """
        if not _select_versions_to_compact(self.live_versions()):
            return
        version = self._claims.claim(for_snapshot=True)
        live = self.live_versions(below=version)
        if to_compact := _select_versions_to_compact(live):
            self._write_snapshot(
                self._newest(to_compact).select(*self.schema.names, "emptied"),
                version,
                first=live[to_compact[0]],
            )

    def obsolete_folders(self) -> list[str]:
        """List the version folders that are no longer read. The table owner may delete them once no job uses them."""
        live = self.live_versions()
        latest_version = max(live, default=0)
        return [
            self._folder(version)
            for version in self._claims.versions()
            if version < latest_version and version not in live
        ]

    def live_versions(self, below: float = math.inf) -> dict[int, int]:
        """Map each version that a read scans, oldest first, to the first version that it covers."""
        fs, root = open_filesystem(self.path)
        live = {}
        for version in reversed(self._claims.versions()):
            if version >= min(live.values(), default=below):
                continue
            success_info, snapshot_info = fs.get_file_info(
                [
                    f"{root}/version={version}/{name}"
                    for name in (_SUCCESS_MARKER, _SNAPSHOT)
                ]
            )
            if success_info.is_file and snapshot_info.size:
                with fs.open_input_stream(snapshot_info.path) as marker:
                    live[version] = int(marker.read())
            elif success_info.is_file:
                live[version] = version
        return dict(reversed(live.items()))

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self.live_versions()

    def _current(
        self,
        versions: Sequence[int],
        key_filter: str | Column = "true",
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        if not versions:
            return self.spark.range(0).select(
                *(lit(None).cast(c.dataType).alias(c.name) for c in self.schema)
            )
        return self._rows(self._newest(versions, key_filter, keys_df))

    def _newest(
        self,
        versions: Sequence[int],
        key_filter: str | Column = "true",
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows, including tombstones, from the latest of ``versions`` that contains it."""
        changelog_df = self._scan(versions).filter(key_filter)
        if keys_df is not None:
            changelog_df = semi_join(changelog_df, keys_df)
        if len(versions) == 1:
            return changelog_df
        latest_df = (
            changelog_df.filter(f"version > {versions[0]}")
            .groupBy(*self.key)
            .agg(F.max("version").alias("newest"))
        )
        return lookup_join(changelog_df, latest_df, self.key, "left").filter(
            "version = nvl(newest, version)"
        )

    def _write(
        self, changes_df: DataFrame, version: int, is_repartitioned: bool = False
    ) -> None:
        writer = changes_df.write
        if partitioning := self.folders:
            partitioned_df = changes_df.selectExpr(
                "*", f"{partitioning.of(partitioning.column)} AS {partitioning.name}"
            )
            if not is_repartitioned:
                partitioned_df = partitioned_df.hint("rebalance", partitioning.name)
            writer = partitioned_df.sortWithinPartitions(
                partitioning.name, partitioning.column
            ).write.partitionBy(partitioning.name)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("append").parquet(self._folder(version))

    def _write_snapshot(self, df: DataFrame, version: int, first: int) -> None:
        """Write a snapshot and then its marker. Until the marker exists, it is a regular version that changes no data."""
        self._write(df, version)
        fs, folder = open_filesystem(self._folder(version))
        with fs.open_output_stream(f"{folder}/{_SNAPSHOT}") as marker:
            marker.write(b"%d" % first)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        read_schema = (
            StructType(list(self.schema))
            .add("emptied", "boolean")
            .add("version", "long")
        )
        if self.folders:
            read_schema.add(self.folders.name, "long")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))

    def _rows(self, changelog_df: DataFrame) -> DataFrame:
        return changelog_df.filter("NOT emptied").select(*self.schema.names)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


def _select_versions_to_compact(live: dict[int, int]) -> list[int]:
    """Return the longest suffix of live versions whose oldest covers no more writes than the rest combined."""
    versions = list(live)
    for start, oldest in enumerate(
        versions[: max(len(versions) - MIN_VERSIONS_TO_COMPACT + 1, 0)]
    ):
        if oldest - live[oldest] < versions[-1] - oldest:
            return versions[start:]
    return []
