"""Load CSV deliveries with different encodings and line endings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.operators.reshape import create_literal_df, union_by_name
from tablewright.plans.complaints.source import read_complaints
from tablewright.sources import filesystem
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.sources.csv_records import UTF8, UnreadableCsvError
from tablewright.sources.tables import Warehouse
from tablewright.workspace import step, run_concurrently

logger = logging.getLogger(__name__)

LOADED_TABLE = "complaints_delivered"
REJECTED_TABLE = "deliveries_rejected"
# SQL-safe names never start with an underscore, so this cannot collide with a source column.
DELIVERY_COLUMN = "_delivery"


class Delivery(NamedTuple):
    """A batch of CSV files with headers, accepted or rejected as a unit, and the encoding declared by its sender."""

    path: str
    encoding: str = UTF8


@dataclass(frozen=True)
class DeliveryLoad:
    """The loaded table and the rejection table, which lists each rejected ``delivery``, ``file`` and ``reason``."""

    loaded: DataFrame
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return a row with a ``status`` per loaded record and per rejected delivery. Rejections have ``line_no`` 0."""
        data_cols_sql = f"* EXCEPT ({DELIVERY_COLUMN}, {LINE_NO_COLUMN})"
        loaded_df = self.loaded.selectExpr(
            f"{DELIVERY_COLUMN} AS delivery",
            LINE_NO_COLUMN,
            "'loaded' AS status",
            data_cols_sql,
        )
        return union_by_name(
            [
                loaded_df,
                self.rejected.selectExpr(
                    "delivery", f"0L AS {LINE_NO_COLUMN}", "'rejected' AS status"
                ),
            ]
        )


def load_deliveries(
    deliveries: Sequence[Delivery], warehouse: Warehouse, set_aside: bool = False
) -> DeliveryLoad:
    """Overwrite the loaded table with ``deliveries``, numbered from 0, using SQL-safe column names.

    All files are fully validated before anything is overwritten. A missing file always raises an error. Invalid encoding
    or an unterminated quote also raises, unless ``set_aside`` is true, in which case the whole delivery is skipped and
    reported. Missing markers become null; all other values are unchanged.
    """
    spark = warehouse.spark
    filesystem.require_paths(spark, *[delivery.path for delivery in deliveries])
    accepted_dfs = [
        create_literal_df(spark, [], f"{DELIVERY_COLUMN} int, {LINE_NO_COLUMN} bigint")
    ]
    rejections = []

    def read_delivery(delivery: Delivery) -> DataFrame | UnreadableCsvError:
        try:
            return read_complaints(spark, delivery.path, encoding=delivery.encoding)
        except UnreadableCsvError as exc:
            if not set_aside:
                raise
            return exc

    with step(spark):
        for delivery_id, result in enumerate(
            run_concurrently(
                spark, *[partial(read_delivery, delivery) for delivery in deliveries]
            )
        ):
            if isinstance(result, UnreadableCsvError):
                logger.warning("Delivery %d is rejected: %s", delivery_id, result)
                rejections.append((delivery_id, result.file, result.reason))
            else:
                accepted_dfs.append(
                    result.withColumn(DELIVERY_COLUMN, lit(delivery_id))
                )
        rejected_df = create_literal_df(
            spark, rejections, "delivery int, file string, reason string"
        )
        return DeliveryLoad(
            warehouse.replace(LOADED_TABLE, union_by_name(accepted_dfs)),
            warehouse.replace(REJECTED_TABLE, rejected_df),
        )
