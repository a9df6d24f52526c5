"""Incrementally merge complaint deliveries into the star schema without a full reload."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tablewright.operators.cleaning import dedup_by_key
from tablewright.operators.columns import require_columns
from tablewright.operators.encoding import build_dimensions
from tablewright.plans.complaints.source import read_complaint_columns, read_complaints
from tablewright.plans.complaints.warehouse import (
    FACT_SOURCE_COLUMNS,
    SOURCE_COLUMN_ALIASES,
    SURROGATE_KEYS,
    select_fact_columns,
    named_counts,
    build_fact,
)
from tablewright.sources import filesystem
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.sources.csv_records import UTF8
from tablewright.sources.deliveries import REPLAY_BATCHES
from tablewright.sources.keyed_table import KeyedTable, cluster_by_string_prefix
from tablewright.workspace import (
    ensure_columnar,
    make_scratch_path,
    stash,
    step,
    run_concurrently,
)

LINES_PER_DELIVERY = 10**12

_FACT_SCHEMA = "complaint_id string, line_no bigint, product_id bigint, channel_id bigint, date_received string"
_QUARANTINE_SCHEMA = (
    "line_no bigint, product string, channel string, date_received string"
)
_COUNTS_SCHEMA = "product_id bigint, channel_id bigint, complaints_count bigint"
_DIMENSIONS_SCHEMA = "dimension string, id bigint, name string"


class IncrementalStarSchema:
    """The dimension, fact and count tables in ``folder``, plus a quarantine table for rows without a complaint ID.

    Deliveries are numbered, and ``line_no`` increases from one delivery to the next. They may arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.receipts = f"{folder}/deliveries"
        self.dimensions = KeyedTable(
            spark,
            f"{folder}/dimensions",
            _DIMENSIONS_SCHEMA,
            ["dimension", "id"],
            append_only=True,
        )
        clustering = cluster_by_string_prefix("complaint_id")
        self.fact = KeyedTable(
            spark, f"{folder}/fact", _FACT_SCHEMA, ["complaint_id"], cluster=clustering
        )
        self.set_aside = KeyedTable(
            spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA, [LINE_NO_COLUMN]
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, list(SURROGATE_KEYS.values())
        )

    def merge(self, delivery_df: DataFrame, delivery_id: int) -> None:
        """Upsert a delivery, keeping the row with the highest ``line_no`` per complaint.

        New dimension values get new surrogate keys. The merge is idempotent: every step starts from the table versions
        before this delivery, and the counts are written last. An interrupted delivery can therefore be retried, and a
        completed one is skipped.
        """
        require_columns(
            delivery_df,
            LINE_NO_COLUMN,
            "complaint_id",
            "date_received",
            *SOURCE_COLUMN_ALIASES.values(),
        )
        version = (self.counts.last_version() or 0) + 1
        if any(
            merged_version < version
            for _, merged_version in self._receipts(delivery_id, "*")
        ):
            return
        for pending_id, _ in self._receipts("*", version):
            if pending_id != delivery_id:
                raise ValueError(
                    f"Delivery {pending_id} was stopped half-way; merge it again before delivery {delivery_id}"
                )
        filesystem.touch(self.spark, f"{self.receipts}/{delivery_id}_as_{version}")
        with step(self.spark):
            self._store(ensure_columnar(select_fact_columns(delivery_df)), version)

    def _receipts(
        self, delivery_id: int | str, version: int | str
    ) -> list[tuple[int, ...]]:
        """Return the delivery ID and target table version of each started merge whose marker file matches."""
        marker_paths = filesystem.glob_paths(
            self.spark, f"{self.receipts}/{delivery_id}_as_{version}"
        )
        return [
            tuple(map(int, path.rsplit("/", 1)[1].split("_as_")))
            for path in marker_paths
        ]

    def _store(self, df: DataFrame, version: int) -> None:
        existing_dims_df = self.dimensions.read(before=version)
        changes_df, *_ = run_concurrently(
            self.spark,
            lambda: self._newer_than_stored(
                df.filter("complaint_id IS NOT NULL"), version
            ),
            lambda: self.dimensions.upsert(
                build_dimensions(
                    df, list(SURROGATE_KEYS), LINE_NO_COLUMN, existing_dims_df
                ),
                version,
            ),
            lambda: self.set_aside.upsert(df.filter("complaint_id IS NULL"), version),
        )
        facts_df = self.fact.upsert(
            build_fact(changes_df, self.dimensions.read(before=version + 1)), version
        )
        increments_df = facts_df.selectExpr(
            "product_id", "channel_id", "1L AS complaints_count"
        )
        decrements_df = changes_df.selectExpr(
            "stored.product_id", "stored.channel_id", "-1L AS complaints_count"
        )
        self.counts.add(increments_df.unionByName(decrements_df).dropna(), version)

    def merge_csv(
        self, source_path: str, delivery_id: int, encoding: str = UTF8
    ) -> None:
        """Merge CSV files with headers. If line numbers are absent, generate them above those of earlier deliveries."""
        self.merge(
            read_complaints(
                self.spark, source_path, delivery_id * LINES_PER_DELIVERY + 1, encoding
            ),
            delivery_id,
        )

    def _newer_than_stored(self, df: DataFrame, version: int) -> DataFrame:
        """Return each complaint's latest row if it is new or supersedes the existing row, attached as ``stored``."""
        latest_df = dedup_by_key(df, ["complaint_id"], LINE_NO_COLUMN, keep="last")
        stored_df = self.fact.read(before=version, matching=df).select(
            "complaint_id", struct("*").alias("stored")
        )
        changes_df = latest_df.join(stored_df, "complaint_id", "left").filter(
            "stored IS NULL OR line_no > stored.line_no"
        )
        return stash(changes_df, "changes")

    def named_counts(self) -> DataFrame:
        """Return the stored counts with product and channel names."""
        return named_counts(self.counts.read(), self.dimensions.read())


def split_into_deliveries(
    df: DataFrame, num_deliveries: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_deliveries`` consecutive ``line_no`` ranges."""
    min_line, max_line = (
        df.agg(F.min(LINE_NO_COLUMN), F.max(LINE_NO_COLUMN)).fillna(0).collect()[0]
    )
    boundaries = [
        min_line - 1 + (max_line - min_line + 1) * i // num_deliveries
        for i in range(num_deliveries + 1)
    ]
    return [
        df.filter(col(LINE_NO_COLUMN).between(lower + 1, upper))
        for lower, upper in pairwise(boundaries)
    ]


def complaints_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the complaints into a temporary star schema as successive deliveries and return the final fact table."""
    star_schema = IncrementalStarSchema(spark, make_scratch_path(spark, "complaints"))
    for delivery_id, delivery_df in enumerate(
        split_into_deliveries(
            read_complaint_columns(spark, data_dir, *FACT_SOURCE_COLUMNS)
        )
    ):
        star_schema.merge(delivery_df, delivery_id)
    return star_schema.fact.read()
