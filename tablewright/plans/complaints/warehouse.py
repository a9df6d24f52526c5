"""Full load of the complaints warehouse: staging, product and channel dimensions, fact table and aggregate counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablewright.operators.aggregates import find_key_violations
from tablewright.operators.columns import require_columns, select_rename
from tablewright.operators.encoding import (
    build_dimensions,
    lookup_surrogate_keys,
    select_dimension,
)
from tablewright.operators.joins import join_chain
from tablewright.operators.ordering import add_row_ids
from tablewright.operators.reshape import union_by_name
from tablewright.plans.complaints.source import (
    read_complaint_columns,
    export_complaints_csv,
    read_complaints,
)
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.sources.csv_records import UTF8
from tablewright.sources.databases import DatabaseWarehouse
from tablewright.sources.tables import Warehouse
from tablewright.workspace import stash, step, run_concurrently

logger = logging.getLogger(__name__)

STAGING_TABLE = "stg_consumer_complaints"
FACT_TABLE = "fact_complaint"
COUNTS_TABLE = "agg_complaints_by_product_channel"
VIOLATIONS_TABLE = "rpt_complaint_id_violations"

# Accepted source column names for each dimension.
SOURCE_COLUMN_ALIASES = {
    "product": ("product", "product_name"),
    "channel": ("submitted_via",),
}
SURROGATE_KEYS = {"product": "product_id", "channel": "channel_id"}
FACT_SOURCE_COLUMNS = ("complaint_id", "product_name", "submitted_via", "date_received")


@dataclass(frozen=True)
class StarSchema:
    """The combined product and channel ``dimensions``, and the ``fact`` table that references them."""

    dimensions: DataFrame
    fact: DataFrame


def with_generated_key(df: DataFrame) -> DataFrame:
    """Add a sequential ``row_id`` in file order, and its string form as ``complaint_id``, to a source with no key."""
    return add_row_ids(df, [LINE_NO_COLUMN]).withColumn(
        "complaint_id", col("row_id").cast("string")
    )


def select_fact_columns(source_df: DataFrame) -> DataFrame:
    """Select the fact table's input columns, renaming aliases to ``product`` and ``channel``.

    Both are required. ``complaint_id`` is generated if the column is missing, and ``date_received`` is optional.
    """
    renames = dict(
        zip(
            require_columns(source_df, *SOURCE_COLUMN_ALIASES.values()),
            SOURCE_COLUMN_ALIASES,
        )
    )
    df = select_rename(
        source_df,
        {name: name for name in (LINE_NO_COLUMN, "complaint_id", "date_received")}
        | renames,
    )
    return df if "complaint_id" in df.columns else with_generated_key(df).drop("row_id")


def build_fact(df: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Replace dimension values in the ``select_fact_columns`` output with surrogate keys. Null values get null keys."""
    date_columns = ["date_received"] if "date_received" in df.columns else []
    return lookup_surrogate_keys(df, dimensions, SURROGATE_KEYS).select(
        LINE_NO_COLUMN, "complaint_id", *SURROGATE_KEYS.values(), *date_columns
    )


def build_star(source_df: DataFrame) -> StarSchema:
    """Build the star schema, with surrogate keys in order of first appearance and one fact row per source row."""
    df = select_fact_columns(source_df)
    dimensions = stash(
        build_dimensions(df, list(SURROGATE_KEYS), LINE_NO_COLUMN), "dimensions"
    )
    return StarSchema(dimensions, build_fact(df, dimensions))


def validate_dimensions(dimensions: DataFrame) -> None:
    """Raise ``ValueError`` unless ids and names are non-null and unique within each dimension."""
    violations = (
        union_by_name(
            find_key_violations(dimensions, ["dimension", key])
            for key in ("id", "name")
        )
        .limit(5)
        .collect()
    )
    if violations:
        raise ValueError(f"Dimension keys are not unique: {violations}")


def named_counts(counts: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Join product and channel names to counts keyed by ``product_id`` and ``channel_id``."""
    joins = [
        (select_dimension(dimensions, name).toDF(key, name), key)
        for name, key in SURROGATE_KEYS.items()
    ]
    return join_chain(counts, *joins).select(
        "product_id", "product", "channel_id", "channel", "complaints_count"
    )


def count_complaints(star: StarSchema) -> DataFrame:
    """Count complaints by product and channel, excluding rows where either is null."""
    counts = star.fact.groupBy(*SURROGATE_KEYS.values()).agg(
        count("*").alias("complaints_count")
    )
    return named_counts(counts, star.dimensions)


def find_complaint_id_violations(df: DataFrame) -> DataFrame:
    """Return duplicate or missing complaint ids with their first and last source line numbers."""
    violations = find_key_violations(df, ["complaint_id"], line=LINE_NO_COLUMN)
    return violations.select(
        "first_line", "complaint_id", "problem", "n_rows", "last_line"
    )


def store_star(
    star: StarSchema, warehouse: Warehouse | DatabaseWarehouse
) -> StarSchema:
    """Validate the dimensions, overwrite the dimension and fact tables, and return the schema with the stored fact."""
    validate_dimensions(star.dimensions)
    tables = {FACT_TABLE: star.fact} | {
        f"dim_{name}": select_dimension(star.dimensions, name)
        for name in SURROGATE_KEYS
    }
    fact, *_ = run_concurrently(
        warehouse.spark,
        *[partial(warehouse.replace, name, df) for name, df in tables.items()],
    )
    return StarSchema(star.dimensions, fact)


def stage_csv(
    source_path: str, warehouse: Warehouse | DatabaseWarehouse, encoding: str = UTF8
) -> DataFrame:
    """Validate required columns, then overwrite the staging table with the raw values of CSV files with headers."""
    df = read_complaints(warehouse.spark, source_path, encoding=encoding)
    require_columns(df, *SOURCE_COLUMN_ALIASES.values())
    return warehouse.replace(STAGING_TABLE, df)


def load_csv(
    source_path: str, warehouse: Warehouse | DatabaseWarehouse, encoding: str = UTF8
) -> DataFrame:
    """Reload the staging, dimension, fact and count tables from CSV files with headers, and return the stored counts.

    The CSV is parsed once, into staging. The load is idempotent: every table depends only on the source and is fully
    overwritten, so rerunning an interrupted load leaves them consistent. Rows with a duplicate or missing complaint id
    stay in the fact table, and those ids are listed in a report table.
    """
    with step(warehouse.spark):
        star = store_star(
            build_star(stage_csv(source_path, warehouse, encoding)), warehouse
        )
        counts, n_violations = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(COUNTS_TABLE, count_complaints(star)),
            lambda: warehouse.replace(
                VIOLATIONS_TABLE, find_complaint_id_violations(star.fact)
            ).count(),
        )
    if n_violations:
        logger.warning(
            "%d complaint ids are repeated or missing; see %s",
            n_violations,
            VIOLATIONS_TABLE,
        )
    return counts


def complaints_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complaints to CSV, run the full load into a scratch warehouse, and return the stored counts."""
    return load_csv(
        export_complaints_csv(spark, data_dir), Warehouse.scratch(spark, "complaints")
    )


def complaints_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complaints to CSV, load them into a scratch staging table, and return the table."""
    return stage_csv(
        export_complaints_csv(spark, data_dir), Warehouse.scratch(spark, "complaints")
    )


def complaints_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension and fact tables to a scratch warehouse, and return the stored fact table."""
    star = build_star(read_complaint_columns(spark, data_dir, *FACT_SOURCE_COLUMNS))
    return store_star(star, Warehouse.scratch(spark, "complaints")).fact


def complaints_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four dimensions of low (channel) to high (ZIP code) cardinality, with ids in order of first appearance."""
    columns = ["product_name", "submitted_via", "company", "zip_code"]
    return build_dimensions(
        read_complaint_columns(spark, data_dir, *columns), columns, LINE_NO_COLUMN
    )


def complaints_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate and missing ids that prevent ``complaint_id`` from being the fact table's primary key."""
    return find_complaint_id_violations(
        read_complaint_columns(spark, data_dir, "complaint_id")
    )


def complaints_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive ids that would be generated for the complaints if the source had no key."""
    return with_generated_key(read_complaint_columns(spark, data_dir))
