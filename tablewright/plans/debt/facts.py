"""Denormalized fact table of debt components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.operators.joins import join_chain
from tablewright.plans.debt.tables import DebtTables
from tablewright.sources.tables import Warehouse
from tablewright.workspace import stash, step


def store_component_facts(tables: DebtTables, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return ``component_facts``: one row per component with its type, currency and countries.

    A null or unmatched foreign key keeps the row and leaves the corresponding dimension columns null.
    """
    with step(warehouse.spark):
        cases = tables.with_countries(tables.cases, "creditor", "debtor", how="left")
        facts = join_chain(
            tables.components,
            (
                stash(
                    cases.select("case_id", "creditor_country", "debtor_country"),
                    "countries",
                ),
                "case_id",
            ),
            (tables.names("type", "type_id", "component_type"), "type_id"),
            (tables.names("currency", "currency_id", "currency"), "currency_id"),
            how="left",
        )
        dimension_cols = [
            "creditor_country",
            "debtor_country",
            "type_id",
            "component_type",
            "currency_id",
            "currency",
        ]
        output_df = facts.selectExpr(
            "component_id AS id",
            "case_id",
            *dimension_cols,
            "amount AS monto",
            "date AS fecha",
        )
        return warehouse.replace("component_facts", output_df)
