"""Generic cleaning pipeline for raw string tables: type inference, imputation, deduplication and outlier capping."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tablewright.functions.cells import MISSING_MARKERS, to_number
from tablewright.functions.names import quoted, standard_name
from tablewright.operators.cleaning import (
    GENDER_SYNONYMS,
    MAX_NULL_RATIO,
    dedup_rows,
    fill_nulls,
    normalize_categories,
    normalize_nulls,
)
from tablewright.operators.columns import require_columns, get_string_columns
from tablewright.operators.distribution import Distribution
from tablewright.operators.inference import (
    MIN_RATIO,
    cast_columns,
    count_cell_values,
    infer_types,
)
from tablewright.operators.outliers import IQR_MULTIPLIER, cap_iqr
from tablewright.operators.reshape import create_literal_df, melt, union_by_name
from tablewright.sources.csv_files import LINE_NO_COLUMN, read_csv_text, write_csv
from tablewright.sources.csv_records import UTF8
from tablewright.sources.tables import write_parquet
from tablewright.workspace import (
    ensure_columnar,
    write_with_metrics,
    repartition_for_parallelism,
    stash,
    step,
    run_concurrently,
)

logger = logging.getLogger(__name__)

# Case-sensitive tokens treated as null in text columns, in addition to the missing markers.
NULL_TOKENS = ("na", "none", "missing", "desconocido")

KINDS = ("number", "boolean", "date", "text")


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds, null tokens and synonyms. The first three fields are passed to ``infer_types``."""

    min_ratio: float = MIN_RATIO
    count_missing: bool = True
    mixed_dates: bool = False
    null_tokens: Sequence[str] = NULL_TOKENS
    max_null_share: float = MAX_NULL_RATIO
    synonyms: Mapping[str, str] = field(default_factory=GENDER_SYNONYMS.copy)
    fence_factor: float = IQR_MULTIPLIER


class StageStats(NamedTuple):
    """The row count and the null count of each remaining column after a cleaning stage."""

    name: str
    n_rows: int
    nulls: Mapping[str, int]


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned ``rows``, the inferred kind of each cleaned column, and per-stage statistics."""

    rows: DataFrame
    kinds: Mapping[str, str]
    stages: Sequence[StageStats]

    def cells(self) -> DataFrame:
        """Unpivot to a fixed long-format schema: one row per line and column, with a numeric or text value."""

        def melt_kind(kind: str) -> DataFrame:
            columns = [
                name for name, column_kind in self.kinds.items() if column_kind == kind
            ]
            data_type, value_col = (
                ("double", "number_value")
                if kind == "number"
                else ("string", "text_value")
            )
            return melt(
                self.rows,
                columns,
                [LINE_NO_COLUMN],
                value=value_col,
                data_type=data_type,
            ).withColumn("kind", lit(kind))

        return union_by_name(map(melt_kind, KINDS)).select(
            LINE_NO_COLUMN, "column_name", "kind", "number_value", "text_value"
        )


def audit_stages(spark: SparkSession, stages: Sequence[StageStats]) -> DataFrame:
    """Return one audit row per stage with the resulting table size, null count, and rows and columns removed."""
    audit_rows = [
        (
            stage_no,
            stage.name,
            stage.n_rows,
            len(stage.nulls),
            sum(stage.nulls.values()),
            previous.n_rows - stage.n_rows,
            ",".join(sorted(previous.nulls.keys() - stage.nulls.keys())),
        )
        for stage_no, (previous, stage) in enumerate(
            zip([stages[0], *stages], stages), 1
        )
    ]
    schema = "stage_no int, stage string, n_rows bigint, n_columns int, n_null_cells bigint, rows_removed bigint"
    return create_literal_df(spark, audit_rows, f"{schema}, dropped_columns string")


def type_and_deduplicate(
    raw_df: DataFrame, keys: Sequence[str], rules: CleaningRules = CleaningRules()
) -> CleaningResult:
    """Run the initial stages of ``clean_table``: all those that can change the row, column or null counts.

    The table is scanned twice. The first pass computes value counts per column, which determine its type, null count
    and median, so sparse columns are never cast or stored. The second pass casts, imputes and deduplicates, collecting
    the remaining row and null counts as write metrics.
    """
    columns = [name for name in get_string_columns(raw_df) if name not in keys]
    options = {
        "min_ratio": rules.min_ratio,
        "count_missing": rules.count_missing,
        "mixed_dates": rules.mixed_dates,
    }
    counts_df = stash(
        count_cell_values(
            raw_df, columns, rules.mixed_dates, rules.null_tokens, keep_numbers=True
        ),
        "texts",
    )
    types, medians = run_concurrently(
        raw_df.sparkSession,
        lambda: infer_types(
            raw_df, columns, tokens=rules.null_tokens, texts=counts_df, **options
        ).collect(),
        lambda: _medians_from_counts(counts_df),
    )
    types = {row.column_name: row for row in types}
    n_rows = max((row.n_rows for row in types.values()), default=0)

    raw_nulls = {name: n_rows - types[name].n_present for name in columns}
    typed_nulls = {name: n_rows - types[name].n_typed for name in columns}
    normalized_nulls = {
        name: typed_nulls[name] + types[name].n_tokens * (types[name].kind == "text")
        for name in columns
    }
    dense_col_nulls = {
        name: n
        for name, n in normalized_nulls.items()
        if n <= Fraction(str(rules.max_null_share)) * n_rows
    }
    kinds = {name: types[name].kind for name in dense_col_nulls}
    nulls_after_imputation = {
        name: 0 if kinds[name] == "number" else n for name, n in dense_col_nulls.items()
    }

    pruned_df = repartition_for_parallelism(
        raw_df.select(
            [
                quoted(name)
                for name in raw_df.columns
                if name in (LINE_NO_COLUMN, *keys, *dense_col_nulls)
            ]
        )
    )
    typed_df = cast_columns(pruned_df, [types[name] for name in dense_col_nulls])
    text_cols = [name for name in dense_col_nulls if kinds[name] == "text"]
    typed_df = normalize_nulls(
        typed_df, (*MISSING_MARKERS, *rules.null_tokens), text_cols
    )

    deduped_df = dedup_rows(
        fill_nulls(
            typed_df,
            {
                name: medians[name]
                for name in dense_col_nulls
                if kinds[name] == "number"
            },
        ),
        LINE_NO_COLUMN,
    )
    null_counts = expr(
        f"array({', '.join(f'count_if({quoted(name)} IS NULL)' for name in dense_col_nulls)})"
    )
    stored_df, metrics = write_with_metrics(
        deduped_df, stash, n_rows=count("*"), nulls=null_counts
    )
    dedup_stats = StageStats(
        "deduplicated", metrics["n_rows"], dict(zip(dense_col_nulls, metrics["nulls"]))
    )

    nulls_by_stage = {
        "read": raw_nulls,
        "typed": typed_nulls,
        "tokens": normalized_nulls,
        "sparse": dense_col_nulls,
        "imputed": nulls_after_imputation,
    }
    stages = [
        StageStats(name, n_rows, null_counts)
        for name, null_counts in nulls_by_stage.items()
    ]
    # Category normalization and outlier capping only replace values, so row and null counts do not change.
    return CleaningResult(
        stored_df,
        kinds,
        [
            *stages,
            dedup_stats,
            dedup_stats._replace(name="categories"),
            dedup_stats._replace(name="capped"),
        ],
    )


def _medians_from_counts(counts_df: DataFrame) -> dict[str, float]:
    """Compute the exact median of each column's numeric values from its value counts, avoiding a table scan."""
    numeric_df = counts_df.withColumn(
        "value", to_number(col("value"), decimal_comma=True)
    )
    medians_df = Distribution.of(
        numeric_df, "value", ["column_name"], weight="count"
    ).quantiles({"median": 0.5})
    return dict(medians_df.select("column_name", "median").collect())


def clean_table(
    raw_df: DataFrame, keys: Sequence[str] = (), rules: CleaningRules = CleaningRules()
) -> CleaningResult:
    """Clean the string columns of a table with a ``line_no``. ``keys`` are compared in deduplication but never modified.

    In order: cast columns, replace null tokens, drop sparse columns, impute numeric medians, deduplicate, normalize
    categories and cap outliers. Medians therefore include duplicate rows, and IQR bounds include imputed values.
    """
    result = type_and_deduplicate(raw_df, keys, rules)
    numeric_cols, text_cols = (
        [name for name, column_kind in result.kinds.items() if column_kind == kind]
        for kind in ("number", "text")
    )
    capped_df = cap_iqr(result.rows, numeric_cols, rules.fence_factor, min_coverage=0)
    return replace(
        result, rows=normalize_categories(capped_df, text_cols, rules.synonyms)
    )


def clean_csv(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    keys: Sequence[str] = (),
    rules: CleaningRules = CleaningRules(),
    encoding: str = UTF8,
) -> CleaningResult:
    """Clean CSVs with headers, overwriting ``clean.parquet``, ``clean.csv`` and ``audit.csv`` in ``output_dir``."""
    with step(spark):
        raw_df = read_csv_text(
            spark,
            source_path,
            rename=standard_name,
            first_line=1,
            markers=(),
            encoding=encoding,
        )
        require_columns(raw_df, *keys)
        result = clean_table(ensure_columnar(raw_df), keys, rules)
        stored_df = write_parquet(result.rows, f"{output_dir}/clean.parquet")
    run_concurrently(
        spark,
        lambda: write_csv(stored_df, f"{output_dir}/clean.csv", keep_empty=True),
        lambda: write_csv(
            audit_stages(spark, result.stages).coalesce(1), f"{output_dir}/audit.csv"
        ),
    )
    first, last = result.stages[0], result.stages[-1]
    logger.info(
        "Dropped sparse columns: %s",
        ", ".join(sorted(first.nulls.keys() - last.nulls.keys())) or "none",
    )
    logger.info("Removed %d duplicate rows", first.n_rows - last.n_rows)
    logger.info(
        "The clean table has %d rows and %d columns",
        last.n_rows,
        len(stored_df.columns),
    )
    return replace(result, rows=stored_df)
