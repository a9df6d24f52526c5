"""Country-level reports. Countries are grouped by name, and those with a null name form a single group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_xml,
    inline,
    lit,
    posexplode,
    when,
)

from tablewright.operators.aggregates import compute_mean_duration
from tablewright.operators.joins import group_max_rows, lookup, semi_join
from tablewright.operators.ordering import ascending, descending, number_report_rows
from tablewright.operators.reshape import union_by_name
from tablewright.plans.debt.tables import TOTAL_TYPE, DebtTables
from tablewright.sources.json_files import read_json_report, write_json_report
from tablewright.sources.xml_files import FIELD_OPTIONS, write_grouped_xml
from tablewright.workspace import make_scratch_path, stash, run_concurrently

DEFAULTS_FILE = "defaults_by_country.json"
DELAYS_FILE = "closing_delay_by_country.json"
COMPONENTS_FILE = "top_components_by_country.xml"


def _join_debtor_country(tables: DebtTables, cases: DataFrame) -> DataFrame:
    """Add the debtor's ``country`` to ``cases``. This shuffles the rows, so do any joins on ``case_id`` first."""
    return tables.with_countries(cases, "debtor").select(
        *cases.columns, col("debtor_country").alias("country")
    )


def _rank_defaults(defaulted_cases: DataFrame) -> DataFrame:
    agg_exprs = count_distinct("debtor_id").alias("n_debtors"), F.sum(
        "total_amount"
    ).alias("total_amount")
    totals = defaulted_cases.groupBy("country").agg(*agg_exprs)
    ranked = number_report_rows(
        totals,
        [descending("n_debtors"), descending("total_amount"), ascending("country")],
    )
    return ranked.select("seq", "country", "n_debtors", "total_amount")


def _rank_delays(cases: DataFrame) -> DataFrame:
    delays = compute_mean_duration(cases, ["country"], "start_date", "paid_date")
    return number_report_rows(
        delays, [descending("mean_days"), ascending("country")]
    ).select("seq", "country", "mean_days")


def _rank_top_component_types(cases: DataFrame, tables: DebtTables) -> DataFrame:
    counts_by_id = (
        cases.select("country", inline("types"))
        .groupBy("country", "type_id")
        .agg(F.sum("count").alias("count"))
    )
    with_type_names = lookup(
        counts_by_id, tables.names("type", "type_id", "component_type"), "type_id"
    )
    counts = with_type_names.groupBy("country", "component_type").agg(
        F.sum("count").alias("n_components")
    )
    top_types = group_max_rows(counts, ["country"], "n_components")
    ranked = number_report_rows(
        top_types, [ascending("country"), ascending("component_type")]
    )
    return ranked.select("seq", "country", "component_type", "n_components")


def build_country_cases(tables: DebtTables) -> DataFrame:
    """Build the shared input of the three country reports: one row per case with a matching debtor ``country``."""
    cases = tables.cases.select("case_id", "debtor_id", "start_date").join(
        tables.history(), "case_id", "left"
    )
    return _join_debtor_country(
        tables, cases.join(tables.typed_claims(), "case_id", "left")
    )


def rank_countries_by_defaults(tables: DebtTables) -> DataFrame:
    """Rank countries by number of debtors in default (broken promise or lawsuit), with the amount claimed in those cases.

    Cases without components are excluded. Amounts are summed across currencies; see ``aggregate_defaults_by_currency``.
    """
    defaulted_cases = semi_join(
        tables.cases, tables.cases_with("is_default"), "case_id"
    ).join(tables.claims(), "case_id")
    return _rank_defaults(_join_debtor_country(tables, defaulted_cases))


def rank_countries_by_delay(tables: DebtTables) -> DataFrame:
    """Rank debtor countries by mean days from case start to first payment in full, slowest first."""
    return _rank_delays(
        _join_debtor_country(tables, tables.cases.join(tables.payments(), "case_id"))
    )


def get_top_component_types(tables: DebtTables) -> DataFrame:
    """Return the most frequent component types for each non-null debtor country, including ties."""
    return _rank_top_component_types(
        _join_debtor_country(
            tables, tables.cases.join(tables.typed_claims(), "case_id")
        ),
        tables,
    )


def aggregate_defaults_by_currency(tables: DebtTables) -> DataFrame:
    """Compute the claimed amount, defaulted amount and number of debtors in default per debtor country and currency."""
    defaults = tables.cases_with("is_default").withColumn("in_default", lit(True))
    cases = _join_debtor_country(
        tables,
        tables.cases.select("case_id", "debtor_id").join(defaults, "case_id", "left"),
    )
    in_default = col("in_default")
    totals = (
        lookup(
            tables.components.select("case_id", "currency_id", "amount"),
            cases,
            "case_id",
        )
        .groupBy("country", "currency_id")
        .agg(
            coalesce(F.sum("amount"), lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
            coalesce(F.sum(when(in_default, col("amount"))), lit(0))
            .cast(TOTAL_TYPE)
            .alias("default_amount"),
            count_distinct(when(in_default, col("debtor_id"))).alias(
                "n_default_debtors"
            ),
        )
    )
    with_currency = lookup(
        totals, tables.names("currency", "currency_id", "currency"), "currency_id"
    )
    return with_currency.select(
        "country",
        "currency_id",
        "currency",
        "total_amount",
        "default_amount",
        "n_default_debtors",
    )


def aggregate_country_flows(tables: DebtTables) -> DataFrame:
    """Count cases, parties and outcomes for each observed pair of creditor country and debtor country."""
    cases = tables.cases.select("case_id", "creditor_id", "debtor_id").join(
        tables.history(), "case_id", "left"
    )
    flows = (
        tables.with_countries(cases, "creditor", "debtor")
        .groupBy("creditor_country_id", "debtor_country_id")
        .agg(
            count("*").alias("n_cases"),
            count_distinct("creditor_id").alias("n_creditors"),
            count_distinct("debtor_id").alias("n_debtors"),
            count_if("ever_paid").alias("n_paid"),
            count_if("in_default").alias("n_default"),
        )
    )
    return flows.withColumn("paid_rate", col("n_paid") / col("n_cases"))


def write_country_reports(tables: DebtTables, output: str) -> None:
    """Overwrite the three debtor-country reports in ``output``. Each large table is joined once for all three."""
    cases = stash(build_country_cases(tables), "cases")
    defaults = _rank_defaults(cases.filter("in_default AND n_components > 0"))
    run_concurrently(
        cases.sparkSession,
        lambda: write_json_report(defaults, f"{output}/{DEFAULTS_FILE}"),
        lambda: write_json_report(_rank_delays(cases), f"{output}/{DELAYS_FILE}"),
        lambda: write_grouped_xml(
            _rank_top_component_types(cases, tables),
            f"{output}/{COMPONENTS_FILE}",
            root_tag="componentes_por_pais",
            parent=("pais", {"nombre": "country"}),
            child=(
                "componente",
                {"nombre": "component_type", "frecuencia": "n_components"},
            ),
        ),
    )


def read_country_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three reports into one DataFrame, tagging each record with its ``report`` and its position ``seq``."""
    defaults = read_json_report(
        spark,
        f"{folder}/{DEFAULTS_FILE}",
        f"country string, n_debtors bigint, total_amount {TOTAL_TYPE}",
    )
    delays = read_json_report(
        spark, f"{folder}/{DELAYS_FILE}", "country string, mean_days double"
    )
    xml_schema = "pais array<struct<`@nombre` string, componente array<struct<`@nombre` string, `@frecuencia` bigint>>>>"
    elements = (
        spark.read.text(f"{folder}/{COMPONENTS_FILE}", wholetext=True)
        .select(
            posexplode(from_xml("value", xml_schema, FIELD_OPTIONS)["pais"]).alias(
                "outer", "pais"
            )
        )
        .select(
            "outer", "pais", posexplode("pais.componente").alias("inner", "componente")
        )
    )
    components = number_report_rows(elements, ["outer", "inner"]).selectExpr(
        "seq",
        "pais.`@nombre` AS country",
        "componente.`@nombre` AS component_type",
        "componente.`@frecuencia` AS n",
    )
    reports = {
        "defaults": defaults.withColumnRenamed("n_debtors", "n"),
        "delays": delays,
        "components": components,
    }
    records = union_by_name(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return records.select(
        "report", "seq", "country", "component_type", "n", "total_amount", "mean_days"
    )


def defaults_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by number of debtors in default, with the total defaulted amount."""
    return rank_countries_by_defaults(DebtTables.in_folder(spark, data_dir))


def closing_delay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank debtor countries by mean days until a case is paid in full, slowest first."""
    return rank_countries_by_delay(DebtTables.in_folder(spark, data_dir))


def top_components_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent debt component types in each debtor country."""
    return get_top_component_types(DebtTables.in_folder(spark, data_dir))


def defaults_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claimed and defaulted amounts by debtor country and currency."""
    return aggregate_defaults_by_currency(DebtTables.in_folder(spark, data_dir))


def country_debt_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize case outcomes by creditor country and debtor country."""
    return aggregate_country_flows(DebtTables.in_folder(spark, data_dir))


def country_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three country reports to a scratch directory and read their records back."""
    output = make_scratch_path(spark, "country-reports")
    write_country_reports(DebtTables.in_folder(spark, data_dir), output)
    return read_country_reports(spark, output)
