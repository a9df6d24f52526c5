"""Load ragged CSV files with inconsistent column order and field counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, size, when

from tablewright.functions.names import quoted, safe_name
from tablewright.operators.cleaning import normalize_nulls
from tablewright.sources.csv_files import LINE_NO_COLUMN, resolve_line_number
from tablewright.sources.csv_records import UTF8, read_csv_records
from tablewright.sources.tables import Warehouse
from tablewright.workspace import write_with_metrics, stash, step, run_concurrently

logger = logging.getLogger(__name__)

LOADED_TABLE = "complaints_loaded"
QUARANTINE_TABLE = "complaints_set_aside"
STATUSES = ("complete", "padded", "rejected")


@dataclass(frozen=True)
class RaggedLoad:
    """The loaded and quarantine tables, with counts of ``complete``, ``padded`` and ``rejected`` records."""

    loaded: DataFrame
    set_aside: DataFrame
    counts: Mapping[str, int]

    def outcomes(self) -> DataFrame:
        """Return every record with its ``status`` and ``n_fields``. Data columns are null for rejected records."""
        loaded_df = self.loaded.withColumnsRenamed(
            {"_status": "status", "_n_fields": "n_fields"}
        )
        rejected_df = self.set_aside.select(
            LINE_NO_COLUMN,
            lit("rejected").alias("status"),
            size("fields").alias("n_fields"),
        )
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def load_ragged_csv(
    source_path: str, warehouse: Warehouse, encoding: str = UTF8
) -> RaggedLoad:
    """Overwrite the loaded and quarantine tables from CSV files, matching columns by SQL-safe header name.

    Short records are padded with nulls and loaded with the complete ones, each with its ``_status`` and ``_n_fields``.
    Records with extra fields may be misaligned, so they are quarantined with their source file and all their fields.
    Missing markers become null; other values are unchanged.
    """
    records = read_csv_records(warehouse.spark, source_path, safe_name, encoding)
    columns = [name for name in records.names if name != LINE_NO_COLUMN]
    surplus = col("surplus")
    status = col("_status")
    classified_df = records.rows(records.names, keep_overlong=True).select(
        resolve_line_number(records, first_line=1),
        when(surplus < 0, "padded")
        .when(surplus > 0, "rejected")
        .otherwise("complete")
        .alias("_status"),
        col("n_fields").alias("_n_fields"),
        *[f"cells.{quoted(name)}" for name in columns],
        col("overlong").alias("_record"),
    )
    with step(warehouse.spark):
        classified_df, counts = write_with_metrics(
            classified_df,
            stash,
            **{name: count_if(status == name) for name in STATUSES},
        )
        is_rejected = status == "rejected"
        loaded_df, quarantine_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                LOADED_TABLE,
                normalize_nulls(
                    classified_df.filter(~is_rejected).drop("_record"), columns=columns
                ),
            ),
            lambda: warehouse.replace(
                QUARANTINE_TABLE,
                classified_df.filter(is_rejected).select(LINE_NO_COLUMN, "_record.*"),
            ),
        )
    logger.info(
        "Records: %(complete)d complete, %(padded)d padded, %(rejected)d rejected",
        counts,
    )
    return RaggedLoad(loaded_df, quarantine_df, counts)
