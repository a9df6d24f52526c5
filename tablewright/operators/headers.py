"""Normalization of column headers stored as rows, such as the values that become a pivot table's columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, regexp_replace, when

from tablewright.functions.names import deduplicate_names, safe_name, standard_name
from tablewright.operators.reshape import melt

_NAMING_RULES = {"standard_name": standard_name, "safe_name": safe_name}


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Return ``column_no`` and ``header`` with the names ``standardize_names`` and ``sql_safe_names`` would produce.

    Names can only collide if they are equal once numeric suffixes are stripped, so each such group is deduplicated
    independently.
    """

    @pandas_udf(", ".join(f"{rule} string" for rule in _NAMING_RULES))
    def apply_rules(raw_headers: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {rule: raw_headers.map(rename) for rule, rename in _NAMING_RULES.items()}
        )

    def deduplicate_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = group_pdf.sort_values("column_no")
        return sorted_pdf.assign(name=deduplicate_names(sorted_pdf["name"]))

    named_df = headers.select(
        "column_no", "header", apply_rules("header").alias("names")
    ).select("*", "names.*")
    candidates_df = melt(
        named_df,
        list(_NAMING_RULES),
        ["column_no", "header"],
        name="rule",
        value="name",
    )
    candidates_df = candidates_df.withColumn(
        "family", regexp_replace("name", r"(_\d+)+\z", "")
    )
    deduplicated_df = candidates_df.groupBy("rule", "family").applyInPandas(
        deduplicate_group, candidates_df.schema
    )
    return deduplicated_df.groupBy("column_no", "header").agg(
        *[
            F.max(when(col("rule") == rule, col("name"))).alias(rule)
            for rule in _NAMING_RULES
        ]
    )
