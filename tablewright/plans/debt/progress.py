"""Case progress over time: status transitions and recovery curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    product,
    when,
)

from tablewright.operators.distribution import Distribution
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import with_next
from tablewright.plans.debt.tables import DebtTables
from tablewright.workspace import stash, materialize_result


def transitions(tables: DebtTables) -> DataFrame:
    """Compute the transition count, case count and mean and median days for each pair of consecutive case statuses.

    Log rows are deduplicated, and same-day entries are ordered by status ID. ``share`` is the pair's fraction of all
    transitions out of its ``from_status``.
    """
    entries = lookup(
        tables.log.dropna(),
        tables.statuses.select("status_id"),
        "status_id",
        "left_semi",
    ).distinct()
    entry_pairs = with_next(entries, ["case_id"], ["date", "status_id"]).filter(
        "next IS NOT NULL"
    )
    group_keys = ["from_status", "to_status"]
    transitions_df = entry_pairs.select(
        "case_id", "status_id", "next.status_id", datediff("next.date", "date")
    )
    transitions_df = stash(transitions_df.toDF("case_id", *group_keys, "days"), "moves")
    counts = transitions_df.groupBy(*group_keys).agg(
        count("*").alias("n_moves"),
        count_distinct("case_id").alias("n_cases"),
        avg("days").alias("mean_days"),
    )
    medians = Distribution.of(transitions_df, "days", group_keys).quantiles(
        {"median_days": 0.5}
    )
    share = col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_status"))
    metric_cols = [
        "n_moves",
        "n_cases",
        share.alias("share"),
        "mean_days",
        col("median_days").cast("double"),
    ]
    return counts.join(medians, group_keys).select(*group_keys, *metric_cols)


def recovery_curves(tables: DebtTables) -> DataFrame:
    """Compute each agency's Kaplan-Meier cumulative share of paid cases at every ``days`` value with a payment.

    Unpaid cases are right-censored at the last date in the log. Cases are pre-aggregated by agency and duration, so
    the window functions process one row per distinct duration, regardless of how many cases an agency has.
    """
    censor_date = lit(tables.log.agg(F.max("date")).first()[0]).cast("date")
    cases = tables.cases.join(
        tables.payments().withColumn("paid", lit(True)), "case_id", "left"
    )
    days = datediff(
        when(col("paid"), col("paid_date")).otherwise(censor_date), "start_date"
    ).alias("days")
    counts = cases.groupBy("agency_id", days).agg(
        count("*").alias("n_ended"), count("paid").alias("n_paid")
    )
    counts = lookup(
        counts.dropna(), tables.agencies.select("agency_id"), "agency_id", "left_semi"
    )

    agency_window = Window.partitionBy("agency_id")
    risk_table = counts.withColumn(
        "n_at_risk", F.sum("n_ended").over(agency_window.orderBy(desc("days")))
    ).filter("n_paid > 0")
    survival_prob = product(1 - col("n_paid") / col("n_at_risk")).over(
        agency_window.orderBy("days")
    )
    return risk_table.select(
        "agency_id",
        "days",
        "n_at_risk",
        "n_paid",
        (1 - survival_prob).alias("paid_share"),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of status transitions to identify collection bottlenecks."""
    return materialize_result(
        spark, lambda: transitions(DebtTables.in_folder(spark, data_dir)), "transitions"
    )


def agency_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's cumulative share of paid cases over time, treating unpaid cases as censored."""
    return recovery_curves(DebtTables.in_folder(spark, data_dir))
