"""A versioned Parquet table with idempotent upserts, for jobs that must be able to retry a step after a restart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tablewright.operators.cleaning import dedup_by_key
from tablewright.operators.reshape import create_literal_df
from tablewright.sources import filesystem
from tablewright.workspace import stash

# Commit marker files. A version is a full snapshot, a single delta, or all changes since an earlier version.
SNAPSHOT = "_is_snapshot"
CHANGES = "_is_changes"
CHANGES_SINCE = "_is_changes_since_"

CLUSTER_COLUMN = "_cluster"
# Rows per Parquet row group, the unit of data skipping.
ROWS_PER_GROUP = 100_000
# Lookup keys and clusters are pushed down to Parquet only up to these limits. The join finds the matches either way.
MAX_PUSHDOWN_KEYS = 1_000
MAX_PUSHDOWN_CLUSTERS = 20_000
# False positive probability of each row group's Bloom filter.
BLOOM_FILTER_FPP = 0.05 / MAX_PUSHDOWN_KEYS


def cluster_by_numeric_range(key: str) -> str:
    """Return a ``cluster`` expression that groups numeric keys into ranges of 100,000."""
    return f"{key} DIV 100000"


def cluster_by_string_prefix(key: str) -> str:
    """Return a ``cluster`` expression that groups strings differing only in their last five characters."""
    return f"hash(left({key}, length({key}) - 5))"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as ``version=N`` partitions under ``path``.

    An upsert overwrites only its own partition with the changed rows; a read returns the latest row per key. A version
    is visible only once its commit marker exists, and rewriting a version replaces it. When ``max_versions`` are
    active, the next upsert compacts the most recent ones, going back while each is at most twice the combined size of
    the later ones. A large version is therefore rewritten only after changes of half its size, so write volume scales
    with the batches rather than the table. Obsolete versions are deleted only if this instance wrote them; versions
    from earlier runs are retained.

    ``cluster`` is an integer SQL expression over the keys, such as a month or an ID range. If set, rows are sorted by
    it and every row group gets a Bloom filter on the last key column. A lookup then reads only the row groups that
    contain one of its clusters and may contain one of its keys.

    Set ``append_only`` if no key is ever written twice. Reads then skip deduplication and its shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    append_only: bool = False
    max_versions: int = 16
    cluster: str | None = None

    def last_version(self) -> int | None:
        """Return the latest committed version number, if any."""
        return max(self._complete(), default=None)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state ``before`` a version, optionally filtered to the keys in ``matching``."""
        versions = self._versions_in_use(before)
        df = self._stored(versions)
        if matching is not None:
            if self.cluster and versions:
                df = df.filter(self._may_match(matching))
            df = df.join(
                matching.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return (self._latest(df) if len(versions) > 1 else df).select(*self._columns)

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows`` as ``version`` and return their materialized copy. Keys must be unique within ``rows``."""
        prior_versions = self._versions_in_use(before=version)
        if len(prior_versions) < self.max_versions:
            return self._write(rows, version, CHANGES)
        changes_df = stash(rows.select(*self._columns), "changes")
        versions_to_compact = self._worth_merging(prior_versions)
        combined_df = (
            self._stored(versions_to_compact)
            .drop(CLUSTER_COLUMN)
            .unionByName(changes_df.withColumn("version", lit(version)))
        )
        self._write(
            self._latest(combined_df),
            version,
            f"{CHANGES_SINCE}{versions_to_compact[0]}",
        )
        self._retire(prior_versions, version)
        return changes_df

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Write ``rows`` as a full snapshot of the table at ``version``."""
        snapshot_df = self._write(rows, version, SNAPSHOT)
        self._retire(self._versions_in_use(before=version), version)
        return snapshot_df

    def add(self, increments_df: DataFrame, version: int) -> DataFrame:
        """Add ``increments_df`` to a table whose non-key columns are totals, dropping keys whose totals are all 0."""
        total_columns = [name for name in self._columns if name not in self.keys]
        combined_df = self.read(before=version).unionByName(
            increments_df.select(*self._columns)
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in total_columns]
        )
        return self.replace(
            totals_df.filter(" OR ".join(f"{name} != 0" for name in total_columns)),
            version,
        )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _columns(self) -> list[str]:
        return self._struct.names

    @cached_property
    def _own(self) -> filesystem.ManagedFolders:
        return filesystem.ManagedFolders(self.spark)

    @property
    def _cluster(self) -> Column:
        return expr(f"bigint(coalesce({self.cluster}, 0)) AS {CLUSTER_COLUMN}")

    def _may_match(self, wanted: DataFrame) -> str:
        """Build a pushdown predicate that Parquet can check against its statistics, dictionaries and Bloom filters."""
        key_field = self._struct[self.keys[-1]]
        hex_key = F.hex(col(key_field.name).cast(key_field.dataType).cast("string"))
        lookup_rows = (
            wanted.select(self._cluster, hex_key)
            .dropna()
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        )
        conditions = ["true" if lookup_rows else "false"]
        if len(lookup_rows) > MAX_PUSHDOWN_KEYS:
            lookup_rows = (
                wanted.select(self._cluster)
                .distinct()
                .limit(MAX_PUSHDOWN_CLUSTERS + 1)
                .collect()
            )
        elif lookup_rows:
            key_literals = (
                f"CAST(string(X'{hex_value}') AS {key_field.dataType.simpleString()})"
                for _, hex_value in lookup_rows
            )
            conditions.append(f"{key_field.name} IN ({', '.join(key_literals)})")
        if 0 < len(lookup_rows) <= MAX_PUSHDOWN_CLUSTERS:
            # The cluster column is null in versions written without clustering.
            conditions.append(
                f"({CLUSTER_COLUMN} IS NULL OR {CLUSTER_COLUMN} IN ({', '.join({str(row[0]) for row in lookup_rows})}))"
            )
        return " AND ".join(conditions)

    def _worth_merging(self, versions: Sequence[int]) -> Sequence[int]:
        sizes = [
            filesystem.get_total_bytes(self.spark, self._folder(version))
            for version in versions
        ]
        start = len(versions) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return versions[start:]

    def _retire(self, versions_for_retry: Sequence[int], version: int) -> None:
        for obsolete_version in self._complete(before=version).keys() - set(
            versions_for_retry
        ):
            self._own.remove(self._folder(obsolete_version))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.append_only
            else dedup_by_key(rows, self.keys, "version", keep="last")
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _write(self, rows: DataFrame, version: int, marker: str) -> DataFrame:
        self._own.make(self._folder(version))
        rows, write_options = rows.to(self._struct), {}
        if self.cluster:
            rows = (
                rows.select("*", self._cluster)
                .hint("rebalance", CLUSTER_COLUMN)
                .sortWithinPartitions(CLUSTER_COLUMN, *self.keys)
            )
            write_options = {
                "parquet.block.row.count.limit": ROWS_PER_GROUP,
                f"parquet.bloom.filter.enabled#{self.keys[-1]}": True,
                f"parquet.bloom.filter.fpp#{self.keys[-1]}": BLOOM_FILTER_FPP,
                # Parquet picks the smallest candidate filter that fits the row group's keys.
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.candidates.number#{self.keys[-1]}": 10,
            }
        rows.write.options(**write_options).parquet(self._folder(version), "overwrite")
        filesystem.touch(self.spark, f"{self._folder(version)}/{marker}")
        return self._stored([version]).select(*self._columns)

    def _stored(self, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {CLUSTER_COLUMN} bigint, version bigint"
        if not versions:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _complete(self, before: int | None = None) -> dict[int, float]:
        """Map each committed version to the earliest version whose changes it includes."""
        start_versions = {}
        for marker_path in filesystem.glob_paths(
            self.spark, f"{self.path}/version=*/_is_*"
        ):
            version, marker = marker_path.rsplit("version=", 1)[1].split("/")
            if before is None or int(version) < before:
                start_versions[int(version)] = float(
                    {SNAPSHOT: "-inf", CHANGES: version}.get(
                        marker, marker.rpartition("_")[2]
                    )
                )
        return start_versions

    def _versions_in_use(self, before: int | None = None) -> list[int]:
        """Return the committed versions not superseded by a later snapshot or compaction, oldest first."""
        start_versions = self._complete(before)
        active_versions = []
        for version in sorted(start_versions, reverse=True):
            if not active_versions or version < start_versions[active_versions[0]]:
                active_versions.insert(0, version)
        return active_versions
