"""Streaming case status, agency closing times and monthly activity from the debt collection status log.

Every job pre-aggregates each batch to one row per key within each task, so a hot case ID does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.aggregates import get_first_event
from tablewright.operators.joins import lookup
from tablewright.plans.debt.tables import DebtTables, rename_status_log_columns
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.keyed_table import KeyedTable, cluster_by_numeric_range
from tablewright.streaming.runner import replay, start
from tablewright.workspace import stash, run_concurrently

# Maximum number of case ID ranges pushed down to the cases table scan per batch.
MAX_ID_RANGES = 256


def get_cases_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``track_cases``."""
    schema = (
        "case_id bigint, n_entries bigint, ever_paid boolean, in_default boolean, paid_date date, last_date date, "
        "last_status bigint"
    )
    return KeyedTable(spark, f"{output}/cases", schema, ["case_id"])


def track_cases(
    tables: DebtTables, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each case's entry count, first payment, default flag and latest status (highest ID breaks date ties)."""
    spark = tables.statuses.sparkSession
    entries_df = lookup(
        rename_status_log_columns(inbox.stream(spark)).filter("case_id IS NOT NULL"),
        tables.statuses,
        "status_id",
    )
    latest_entry = F.max(when(col("date").isNotNull(), struct("date", "status_id")))
    cases_df = entries_df.groupBy("case_id").agg(
        count("*").alias("n_entries"),
        bool_or("is_paid").alias("ever_paid"),
        bool_or("is_default").alias("in_default"),
        F.min(when(col("is_paid"), col("date"))).alias("paid_date"),
        latest_entry["date"].alias("last_date"),
        latest_entry["status_id"].alias("last_status"),
    )
    return start(cases_df, get_cases_table(spark, output).upsert, output, every)


def _get_agency_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/agencies",
        "agency_id bigint, n_cases bigint, total_days bigint",
        ["agency_id"],
    )


def _build_case_range_filter(df: DataFrame) -> str:
    """Build a file-skipping predicate that covers the case IDs in ``df`` with a bounded number of ranges."""
    buckets = df.groupBy(expr(f"pmod(case_id DIV 1000000, {MAX_ID_RANGES})"))
    id_ranges = buckets.agg(F.min("case_id"), F.max("case_id")).collect()
    return (
        " OR ".join(
            f"(case_id >= {min_id} AND case_id <= {max_id})"
            for _, min_id, max_id in id_ranges
        )
        or "false"
    )


def track_closing_times(
    tables: DebtTables, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each agency's paid case count and total days to payment.

    Each case's duration is also stored. When an earlier payment arrives late, the agency total is adjusted by the delta,
    so a batch only recomputes the cases it contains.
    """
    spark = tables.statuses.sparkSession
    schema = "case_id bigint, days int"
    durations_table = KeyedTable(
        spark,
        f"{output}/spans",
        schema,
        ["case_id"],
        cluster=cluster_by_numeric_range("case_id"),
    )
    totals_table = _get_agency_totals_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_payments_df = stash(
            get_first_event(batch_df, "case_id", "date", "paid_date"), "payments"
        )
        existing_df = durations_table.read(
            before=batch_id, matching=first_payments_df
        ).withColumnRenamed("days", "known_days")
        cases_df = tables.cases.filter(_build_case_range_filter(first_payments_df))
        durations_df = first_payments_df.join(cases_df, "case_id").withColumn(
            "days", datediff("paid_date", "start_date")
        )
        new_or_shorter_df = durations_df.join(existing_df, "case_id", "left").filter(
            "days IS NOT NULL AND (days < known_days) IS NOT FALSE"
        )
        updates_df = stash(
            new_or_shorter_df.select("case_id", "agency_id", "days", "known_days"),
            "spans",
        )
        deltas_df = updates_df.groupBy("agency_id").agg(
            count_if(col("known_days").isNull()).alias("n_cases"),
            F.sum(expr("days - coalesce(known_days, 0)")).alias("total_days"),
        )
        deltas_df = lookup(deltas_df, tables.agencies.select("agency_id"), "agency_id")
        run_concurrently(
            spark,
            lambda: durations_table.upsert(updates_df, batch_id),
            lambda: totals_table.add(deltas_df, batch_id),
        )

    payments_df = lookup(
        rename_status_log_columns(inbox.stream(spark)),
        tables.statuses.filter("is_paid"),
        "status_id",
        "left_semi",
    )
    return start(payments_df, write_batch, output, every)


def get_closing_times(spark: SparkSession, output: str) -> DataFrame:
    """Return each agency's current ``n_cases`` and ``mean_days`` from the output of ``track_closing_times``."""
    return (
        _get_agency_totals_table(spark, output)
        .read()
        .selectExpr("agency_id", "n_cases", "total_days / n_cases AS mean_days")
    )


def get_monthly_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``count_by_month``."""
    schema = "month_start date, status_class string, n_entries bigint, n_cases bigint"
    return KeyedTable(
        spark, f"{output}/months", schema, ["month_start", "status_class"]
    )


def count_by_month(
    tables: DebtTables, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the entry count and exact distinct case count per month and status class.

    Cases that have already been counted are stored, and each batch is deduplicated only against the months it contains.
    """
    spark = tables.statuses.sparkSession
    key_columns = ["month_start", "status_class", "case_id"]
    schema = "month_start date, status_class string, case_id bigint"
    month_index_expr = "12 * year(month_start) + month(month_start)"
    seen_cases_table = KeyedTable(
        spark,
        f"{output}/counted",
        schema,
        key_columns,
        append_only=True,
        cluster=month_index_expr,
    )
    monthly_table = get_monthly_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_df = stash(
            batch_df.groupBy(*key_columns).agg(count("*").alias("n_entries")),
            "activity",
        )
        existing_df = seen_cases_table.read(before=batch_id, matching=activity_df)
        new_cases_df = seen_cases_table.upsert(
            activity_df.filter("case_id IS NOT NULL").join(
                existing_df, key_columns, "left_anti"
            ),
            batch_id,
        )
        deltas_df = activity_df.unionByName(
            new_cases_df.withColumn("n_cases", lit(1)), allowMissingColumns=True
        )
        monthly_table.add(deltas_df.fillna(0, ["n_entries", "n_cases"]), batch_id)

    status_classes_df = tables.statuses.select("status_id", "status_class").filter(
        "status_class IS NOT NULL"
    )
    entries_df = lookup(
        rename_status_log_columns(inbox.stream(spark)).filter("date IS NOT NULL"),
        status_classes_df,
        "status_id",
    )
    return start(
        entries_df.withColumn("month_start", trunc("date", "month")),
        write_batch,
        output,
        every,
    )


def _replay(
    job: Callable[[DebtTables, LandingZone, str], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> str:
    tables = DebtTables.in_folder(spark, data_dir)
    return replay(tables.read("bitacora"), partial(job, tables))


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status log in micro-batches and return the final status of every case."""
    return get_cases_table(spark, _replay(track_cases, spark, data_dir)).read()


def stream_agency_closing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status log in micro-batches and return each agency's final mean closing time."""
    return get_closing_times(spark, _replay(track_closing_times, spark, data_dir))


def stream_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status log in micro-batches and return the final monthly counts."""
    return get_monthly_table(spark, _replay(count_by_month, spark, data_dir)).read()
