"""Export the data for the standard charts of a cohort or feature table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.functions.names import safe_name
from tablewright.operators.charts import (
    compute_box_stats,
    density,
    compute_histogram,
    scatter_points,
)
from tablewright.operators.columns import drop_incomplete, require_columns
from tablewright.operators.correlation import (
    find_correlation_candidates,
    correlation_matrix,
    pivot_correlation_matrix,
)
from tablewright.operators.distribution import Distribution
from tablewright.sources.csv_files import LINE_NO_COLUMN, write_reports
from tablewright.workspace import ensure_columnar


def write_figure_tables(
    df: DataFrame,
    output_dir: str,
    group_col: str,
    columns: Sequence[str] = (),
    bins: int | None = None,
) -> None:
    """Overwrite the CSVs for histograms, density curves, box plots, a heatmap and scatter plots in ``output_dir``.

    ``columns`` defaults to the numeric columns, excluding flags and identifiers. Box plots and scatter points are
    grouped by ``group_col``, and the first column is plotted against each of the others.
    """
    df = ensure_columnar(df)
    columns = list(
        columns or find_correlation_candidates(df.drop(LINE_NO_COLUMN, group_col))
    )
    require_columns(df, group_col, *columns)
    overall_distribution = Distribution.of_columns(df, columns)
    reports = {
        "histograms": lambda: compute_histogram(overall_distribution, bins),
        "densities": lambda: density(overall_distribution),
        "boxes": lambda: compute_box_stats(
            Distribution.of_columns(
                drop_incomplete(df, [group_col]), columns, [group_col]
            )
        ),
        "correlation_matrix": lambda: pivot_correlation_matrix(
            correlation_matrix(df, columns), columns
        ),
    }
    for other_col in columns[1:]:
        reports[f"scatter_{safe_name(other_col)}"] = partial(
            scatter_points, df, columns[0], other_col, group_col
        )
    write_reports(df.sparkSession, output_dir, reports)
