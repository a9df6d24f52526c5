"""Case-level datasets: the ledger export and the feature table used by downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, flatten, lit

from tablewright.functions.text import format_amount, format_day, format_text
from tablewright.operators.aggregates import collect_ordered
from tablewright.operators.columns import select_by_type
from tablewright.operators.joins import anti_join, join_chain, join_roles, lookup
from tablewright.operators.ordering import ascending, number_within_groups
from tablewright.operators.profiling import describe_numeric
from tablewright.plans.debt.snapshot import load_snapshot
from tablewright.plans.debt.tables import TOTAL_TYPE, DebtTables
from tablewright.sources.json_files import write_paged_json
from tablewright.sources.tables import Warehouse
from tablewright.workspace import (
    make_scratch_path,
    repartition_for_parallelism,
    stash,
    materialize_result,
    run_concurrently,
)

COMPONENT_ORDER = ("date", "type_id", "component_id")
# Maximum number of components a task collects into one array, about 6 MB of text.
PAGE_SIZE = 100_000


def _join_case_parties(tables: DebtTables) -> DataFrame:
    cases = tables.cases.drop("start_date", "closed")
    cases = join_roles(
        cases,
        tables.agencies,
        "agency_id",
        {"sender": "sender_id", "receiver": "agency_id"},
    )
    return tables.with_countries(cases, "creditor", "debtor", named=True).select(
        "case_id",
        "creditor_name",
        "creditor_country",
        "debtor_name",
        "debtor_country",
        "sender_agency",
        "receiver_agency",
    )


def _join_component_names(components: DataFrame, tables: DebtTables) -> DataFrame:
    joins = [
        (tables.names(kind, f"{kind}_id", kind), f"{kind}_id")
        for kind in ("type", "currency")
    ]
    return join_chain(components, *joins)


def _aggregate_claims(components: DataFrame) -> DataFrame:
    amount_text = format_amount(col("amount"), 6)
    date_text = format_day(col("date"))
    component_text = format_text(
        "%s, [%s, %s], %s", "type", amount_text, "currency", date_text
    )
    return components.groupBy("case_id", "page").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        collect_ordered(component_text, COMPONENT_ORDER).alias("components"),
    )


def build_ledger_pages(tables: DebtTables, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build the paginated ledger: each case's parties, their countries, both agencies, total and ordered components.

    Cases and components with unmatched foreign keys are dropped, and the total is summed across currencies. A case
    with more than ``page_size`` components is split into ``n_pages`` rows, numbered by ``page``, each with the full
    case total. No task collects more than one page into an array, however skewed the data is.
    """
    components = tables.components
    component_counts = components.select("case_id").dropna().groupBy("case_id").count()
    cases, large_cases = run_concurrently(
        components.sparkSession,
        lambda: stash(_join_case_parties(tables), "parties"),
        lambda: stash(
            component_counts.filter(col("count") > page_size).select("case_id"),
            "long-cases",
        ),
    )

    def build_single_pages(small_case_components: DataFrame) -> DataFrame:
        claims = _aggregate_claims(
            _join_component_names(small_case_components, tables).withColumn(
                "page", lit(1)
            )
        )
        return cases.join(claims, "case_id").withColumn("n_pages", lit(1))

    if large_cases.isEmpty():
        return build_single_pages(repartition_for_parallelism(components))

    small_case_components, large_case_components = (
        lookup(components, large_cases, "case_id", how)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = number_within_groups(
        _join_component_names(large_case_components, tables),
        ["case_id"],
        [ascending(name) for name in COMPONENT_ORDER],
        "line",
    )
    pages = stash(
        _aggregate_claims(
            numbered_df.withColumn("page", expr(f"int((line - 1) div {page_size}) + 1"))
        ),
        "pages",
    )
    totals = pages.groupBy("case_id").agg(
        F.sum("total_amount").alias("total_amount"), F.max("page").alias("n_pages")
    )
    cases_with_totals = stash(cases.join(totals, "case_id"), "parties")
    return build_single_pages(small_case_components).unionByName(
        lookup(pages.drop("total_amount"), cases_with_totals, "case_id")
    )


def merge_ledger_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one row per case. A case's components form a single array, which must fit in task memory."""
    single_page_cases = pages.filter("n_pages = 1").drop("page", "n_pages")
    merged_components = flatten(collect_ordered(col("components"), ["page"])).alias(
        "components"
    )
    return single_page_cases.unionByName(
        pages.filter("n_pages > 1")
        .groupBy(single_page_cases.drop("components").columns)
        .agg(merged_components)
    )


def write_ledger(
    tables: DebtTables, output: str, layout: str = "compact", page_size: int = PAGE_SIZE
) -> DataFrame:
    """Overwrite ``ledger.json`` in ``output`` with one record per case, sorted by case id, and return the ledger pages.

    Large cases are streamed page by page into a single record, so ``page_size`` does not affect the written JSON.
    """
    pages = materialize_result(
        tables.cases.sparkSession,
        lambda: build_ledger_pages(tables, page_size),
        "ledger",
    )
    write_paged_json(pages, f"{output}/ledger.json", "case_id", layout)
    return pages


def features(tables: DebtTables) -> DataFrame:
    """Build per-case features: log entry and component counts, claim total, dates, default flag and ``outcome``."""
    cases = tables.cases.join(tables.history(count_all=True), "case_id", "left")
    return cases.join(tables.claims(), "case_id", "left").selectExpr(
        "case_id",
        "coalesce(n_entries, 0) AS n_entries",
        "coalesce(n_components, 0) AS n_components",
        "total_amount",
        "start_date",
        "paid_date",
        "datediff(paid_date, start_date) AS days_to_paid",
        "coalesce(in_default, false) AS in_default",
        "CASE WHEN ever_paid THEN 'paid' WHEN closed THEN 'closed_unpaid' ELSE 'open' END AS outcome",
    )


def find_closed_unpaid_cases(tables: DebtTables) -> DataFrame:
    """Return closed cases that were never paid in full, with their agency and claim totals."""
    closed_cases = tables.cases.filter("closed").select(
        "case_id", "agency_id", "start_date"
    )
    unpaid_cases = anti_join(closed_cases, tables.cases_with("is_paid"), "case_id")
    return unpaid_cases.join(tables.claims(), "case_id", "left").fillna(
        0, "n_components"
    )


def store_features(tables: DebtTables, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the ``case_features`` table, using the same bucketing as the cases table, if any."""
    buckets = tables.case_buckets and tables.case_buckets._replace(key="case_id")
    return warehouse.replace("case_features", features(tables), buckets)


def compute_outcome_metrics(tables: DebtTables) -> DataFrame:
    """Aggregate case and log entry counts, claim totals and mean days to payment by outcome and default flag."""
    return (
        features(tables)
        .groupBy("outcome", "in_default")
        .agg(
            count("*").alias("n_cases"),
            *[
                F.sum(name).alias(name)
                for name in ("n_entries", "n_components", "total_amount")
            ],
            avg("days_to_paid").alias("mean_days"),
        )
    )


def case_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as JSON to a scratch directory, and return it with one row per case."""
    return merge_ledger_pages(
        write_ledger(
            DebtTables.in_folder(spark, data_dir), make_scratch_path(spark, "ledger")
        )
    )


def case_ledger_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger in pages of 100 components, for display or printing."""
    return build_ledger_pages(
        DebtTables.in_folder(spark, data_dir), page_size=100
    ).drop("n_pages")


def closed_unpaid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases closed without full payment, for follow-up."""
    return find_closed_unpaid_cases(DebtTables.in_folder(spark, data_dir))


def case_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the case features in a scratch warehouse and return the stored table."""
    return store_features(
        DebtTables.in_folder(spark, data_dir), Warehouse.scratch(spark, "cases")
    )


def case_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for log entry count, component count, total amount and days to payment across cases."""
    numeric_features = select_by_type(
        features(DebtTables.in_folder(spark, data_dir)).drop("case_id")
    )
    stat_columns = [
        "n",
        "missing_pct",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    ]
    return describe_numeric(stash(numeric_features, "measures")).select(
        "column_name", *stat_columns
    )


def warehouse_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the debt collection tables into a scratch warehouse, and compute outcome metrics from its bucketed cases."""
    warehouse = Warehouse.scratch(spark, "collections")
    load_snapshot(data_dir, warehouse)
    return compute_outcome_metrics(DebtTables.in_folder(spark, warehouse.folder))
