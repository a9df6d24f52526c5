"""Streaming complaint counts by product and channel, computed from incoming CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.cleaning import normalize_nulls
from tablewright.plans.complaints.source import read_complaints_table
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.keyed_table import KeyedTable
from tablewright.streaming.runner import replay, start


def get_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``count_complaints``."""
    schema = "product string, channel string, complaints_count bigint"
    return KeyedTable(spark, f"{output}/counts", schema, ["product", "channel"])


def count_complaints(
    spark: SparkSession, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Count incoming rows that have both a product and a channel, without deduplicating complaints."""
    complaints_df = normalize_nulls(
        inbox.stream(spark).selectExpr(
            "product_name AS product", "submitted_via AS channel"
        )
    )
    counts_df = (
        complaints_df.dropna()
        .groupBy("product", "channel")
        .agg(count("*").alias("complaints_count"))
    )
    return start(counts_df, get_counts_table(spark, output).upsert, output, every)


def stream_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the complaints table as a stream of CSV files and return the final counts."""
    output = replay(
        read_complaints_table(spark, data_dir), partial(count_complaints, spark), "csv"
    )
    return get_counts_table(spark, output).read()
