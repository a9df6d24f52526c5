"""Parquet tables stored as ``NAME.parquet`` in a directory and optionally registered in the catalog."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.names import column, quoted
from tablewright.sources import filesystem
from tablewright.workspace import make_scratch_path

# Target bucket size. Each bucket is read by a single task.
ROWS_PER_BUCKET = 4_000_000

# Filename prefix of the empty marker file that records a table's bucket spec.
_BUCKETS_MARKER = "_buckets-"


class BucketSpec(NamedTuple):
    """A layout of ``number`` bucket files, hashed and sorted by ``key``, so joins can avoid shuffling the table.

    The key should be unique or nearly unique to avoid skew, since all rows with the same value go to one file.
    """

    key: str
    number: int

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, n_rows: int) -> BucketSpec:
        """Choose a bucket count that keeps buckets small and uses all available cores."""
        n_buckets = max(
            math.ceil(n_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        return cls(key, min(n_buckets, spark._jconf.bucketingMaxBuckets()))

    @classmethod
    def of_table(cls, spark: SparkSession, folder: str, name: str) -> BucketSpec | None:
        """Return the bucket spec that a ``Warehouse`` recorded for the table, if any."""
        for marker in filesystem.glob_paths(
            spark, f"{table_path(folder, name)}/{_BUCKETS_MARKER}*"
        ):
            n_buckets, key = marker.rpartition(f"/{_BUCKETS_MARKER}")[2].split("-", 1)
            return cls(unquote(key), int(n_buckets))
        return None

    def aligned(self, rows: DataFrame, key: str) -> DataFrame:
        """Co-partition ``rows``, already aggregated by ``key``, with the buckets so a join shuffles only ``rows``."""
        is_aligned = rows.sparkSession._jconf.numShufflePartitions() == self.number
        return rows if is_aligned else rows.repartition(self.number, column(key))


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder``, using the stored schema unless ``schema`` is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def read_bucketed_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Like ``read_table``, but with a bucket-aware scan, regardless of which session or catalog wrote the table."""
    df = read_table(spark, folder, name, schema)
    if not (bucket_spec := BucketSpec.of_table(spark, folder, name)):
        return df
    # Spark reads bucket metadata only from the catalog. The table is external, so dropping it keeps the files.
    temp_table = f"tablewright_{uuid.uuid4().hex}"
    key = quoted(bucket_spec.key)
    storage_clause = f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {bucket_spec.number} BUCKETS"
    location = (
        filesystem.qualify_path(spark, table_path(folder, name))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {temp_table} ({df.schema.toDDL()}) {storage_clause} LOCATION '{location}'"
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and read it back with the same schema."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """A catalog schema with tables stored in ``folder``, where ``read_table`` can also read them without a catalog."""

    spark: SparkSession
    schema: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create a temporary warehouse whose files exist for the lifetime of the application."""
        folder = make_scratch_path(spark, label)
        return cls(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)

    def replace(
        self, name: str, rows: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite table ``name``, including partial output from an interrupted run, and return the saved table."""
        folder = filesystem.qualify_path(self.spark, self.folder)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} LOCATION {{folder}}",
            folder=folder,
        )
        path = table_path(folder, name)
        writer = rows.write
        if buckets:
            # Repartition on the bucket key so each task holds one bucket and writes one file.
            writer = rows.repartition(buckets.number, column(buckets.key)).write
            writer = writer.bucketBy(buckets.number, buckets.key).sortBy(buckets.key)
        writer.format("parquet").mode("overwrite").option("path", path).saveAsTable(
            self._full_name(name)
        )
        if buckets:
            filesystem.touch(
                self.spark,
                f"{path}/{_BUCKETS_MARKER}{buckets.number}-{quote(buckets.key, safe='')}",
            )
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read table ``name`` from the catalog."""
        return self.spark.table(self._full_name(name))

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables in this schema."""
        if not self.spark.catalog.databaseExists(quoted(self.schema)):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.schema)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def _full_name(self, name: str) -> str:
        return f"{quoted(self.schema)}.{quoted(name)}"
