"""Time to payment and paid case counts by receiving agency. Agencies are grouped by id, as labels may not be unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from tablewright.functions.numeric import exact_ratio
from tablewright.functions.text import format_amount, format_text
from tablewright.operators.charts import compute_box_stats
from tablewright.operators.distribution import Distribution
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import (
    ascending,
    descending,
    number_report_rows,
    rank_top,
)
from tablewright.operators.reshape import create_literal_df, union_by_name
from tablewright.plans.debt.tables import DebtTables
from tablewright.sources.json_files import write_json_reports
from tablewright.sources.text_files import write_text
from tablewright.workspace import make_scratch_path, stash, run_concurrently

TOP_AGENCIES = 10

# Spanish report text: section headings, and placeholders for a missing label and an empty section.
HEADINGS = (
    "Días promedio hasta el pago total, de la agencia más rápida a la más lenta:",
    "Agencias con más procesos pagados en su totalidad:",
    "Agencias con más procesos cerrados sin pago total:",
)
NO_LABEL = "(sin nombre)"
NO_DATA = "(sin datos)"


def compute_agency_metrics(tables: DebtTables) -> DataFrame:
    """Aggregate case metrics for each known receiving agency in a single pass over the status log.

    ``n_paid`` counts cases with a paid log entry, and ``n_unpaid`` counts closed cases without one. ``n_timed`` counts
    cases with both a start date and a payment date, and ``total_days`` sums the days between the two.
    """
    cases = tables.cases.join(
        tables.payments().withColumn("paid", lit(True)), "case_id", "left"
    )
    days_to_payment = datediff("paid_date", "start_date")
    metrics = cases.groupBy("agency_id").agg(
        count("paid").alias("n_paid"),
        count_if(col("closed") & col("paid").isNull()).alias("n_unpaid"),
        count(days_to_payment).alias("n_timed"),
        F.sum(days_to_payment).alias("total_days"),
    )
    return lookup(metrics, tables.agencies, "agency_id")


def get_closing_times(metrics: DataFrame) -> DataFrame:
    """Rank agencies by ascending mean days to payment, breaking ties by descending case count."""
    return _rank_by_closing_time(metrics).select(
        "agency_id", "agency", "mean_days", "n_cases", "seq"
    )


def _rank_by_closing_time(metrics: DataFrame) -> DataFrame:
    closing_times = metrics.filter("n_timed > 0").selectExpr(
        "*", "total_days / n_timed AS mean_days", "n_timed AS n_cases"
    )
    return number_report_rows(
        closing_times, ["mean_days", descending("n_cases"), "agency_id"]
    )


def get_top_agencies(
    metrics: DataFrame, count_column: str, k: int = TOP_AGENCIES
) -> DataFrame:
    """Return the top ``k`` agencies by ``n_paid`` or ``n_unpaid``, breaking ties by label and then by id."""
    counts = metrics.select(
        "agency_id", "agency", col(count_column).alias("n_cases")
    ).filter("n_cases > 0")
    return rank_top(
        counts, [descending("n_cases"), ascending("agency"), "agency_id"], k
    )


def build_report_entries(metrics: DataFrame) -> DataFrame:
    """Build the report lines, excluding headings, with the columns ``section``, ``seq`` and ``entry``."""
    label = coalesce("agency", lit(NO_LABEL))
    mean_days = format_amount(exact_ratio(col("total_days"), col("n_cases")), 2)
    closing_time_text = format_text(
        "%s: %s días (procesos %s)", label, mean_days, "n_cases"
    )
    ranking_text = format_text("%s) %s: %s procesos", "seq", label, "n_cases")
    sections = [
        (_rank_by_closing_time(metrics), closing_time_text),
        (get_top_agencies(metrics, "n_paid"), ranking_text),
        (get_top_agencies(metrics, "n_unpaid"), ranking_text),
    ]
    entries = [
        section_df.select(lit(section_no).alias("section"), "seq", entry.alias("entry"))
        for section_no, (section_df, entry) in enumerate(sections, 1)
    ]
    placeholders = create_literal_df(
        metrics.sparkSession, [(1, 1), (2, 1), (3, 1)], "section int, seq int"
    )
    entry = coalesce(F.max("entry"), lit(NO_DATA)).alias("entry")
    return union_by_name([*entries, placeholders]).groupBy("section", "seq").agg(entry)


def write_agency_report(
    tables: DebtTables, output: str, headings: Sequence[str] = HEADINGS
) -> DataFrame:
    """Replace ``agency_report.txt`` and ``agency_report.json`` in ``output``, and return ``report_entries``."""
    metrics = stash(compute_agency_metrics(tables), "agencies")
    spark = metrics.sparkSession
    entries = build_report_entries(metrics)
    heading_rows = [
        (section_no, 0, heading if section_no == 1 else f"\n{heading}")
        for section_no, heading in enumerate(headings, 1)
    ]
    lines = entries.unionByName(
        create_literal_df(spark, heading_rows, "section int, seq int, entry string")
    )
    reports = {
        "closing_time": get_closing_times(metrics),
        "top_paid": get_top_agencies(metrics, "n_paid"),
        "top_unpaid": get_top_agencies(metrics, "n_unpaid"),
    }
    run_concurrently(
        spark,
        lambda: write_text(
            lines, f"{output}/agency_report.txt", "entry", ["section", "seq"]
        ),
        lambda: write_json_reports(reports, f"{output}/agency_report.json"),
    )
    return entries


def compute_closing_time_stats(tables: DebtTables) -> DataFrame:
    """Compute box plot statistics of days to payment for each agency."""
    durations = lookup(
        tables.spans(),
        tables.agencies.select("agency_id"),
        "agency_id",
        keys_from=tables.cases,
    )
    return compute_box_stats(
        Distribution.of(
            durations.withColumn("days", col("days").cast("double")),
            "days",
            ["agency_id"],
        )
    )


def agency_closing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receiving agencies by mean days to full payment."""
    return get_closing_times(
        compute_agency_metrics(DebtTables.in_folder(spark, data_dir))
    )


def top_agencies_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten agencies with the most cases ever paid in full."""
    return get_top_agencies(
        compute_agency_metrics(DebtTables.in_folder(spark, data_dir)), "n_paid"
    )


def top_agencies_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten agencies that closed the most cases without full payment."""
    return get_top_agencies(
        compute_agency_metrics(DebtTables.in_folder(spark, data_dir)), "n_unpaid"
    )


def agency_closing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outliers of each agency's closing times."""
    return compute_closing_time_stats(DebtTables.in_folder(spark, data_dir))


def agency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agency report to a scratch directory and return its entries."""
    return write_agency_report(
        DebtTables.in_folder(spark, data_dir), make_scratch_path(spark, "agency-report")
    )
