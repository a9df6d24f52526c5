"""Type inference and casting for string columns, based on every cell rather than a sample."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    expr,
    greatest,
    lit,
    octet_length,
    size,
    try_element_at,
    when,
    year,
)

from tablewright.functions.cells import present, to_boolean, to_number
from tablewright.functions.dates import (
    DATE_FORMATS,
    normalize_date_text,
    resolve_date_candidates,
    parse_date_candidates,
    guess_date,
    to_date,
)
from tablewright.functions.names import quoted
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.reshape import (
    fill_missing_column_stats,
    map_columns,
    melt,
    scan_cells,
    union_by_name,
)
from tablewright.workspace import stash

MIN_RATIO = 0.8
MIN_NUMBERS = 5
PLAUSIBLE_YEARS = (1900, 2100)

# Marks a column whose date format has to be inferred per value.
MIXED_LAYOUT = "mixed"

_MAX_DATE_LENGTH = len("31/12/2000")


def _parse_date(cell: Column, layout: str) -> Column:
    return guess_date(cell) if layout == MIXED_LAYOUT else to_date(cell, layout)


def _shorten_for_inference(
    cell: Column, tokens: Collection[str], keep_numbers: bool = False
) -> Column:
    """Replace a long ``cell`` with a short placeholder of the same inferred type.

    A long value can only be a token, a number or free text.
    """
    is_number = to_number(cell, decimal_comma=True).isNotNull()
    number_text = (
        cell if keep_numbers else when(cell.contains(","), "2,5").otherwise("2.5")
    )
    replacement = (
        when(cell.isin(*tokens), cell).when(~is_number, "text").otherwise(number_text)
    )
    return when(octet_length(cell) > _MAX_DATE_LENGTH, replacement).otherwise(cell)


def count_cell_values(
    rows: DataFrame,
    columns: Sequence[str],
    mixed_dates: bool = False,
    tokens: Collection[str] = (),
    keep_numbers: bool = False,
) -> DataFrame:
    """Return the ``count`` of each ``value`` per ``column_name``, which is all the data ``infer_types`` needs.

    Long values are replaced with a placeholder. ``keep_numbers`` preserves long numbers, and ``mixed_dates`` preserves
    all values.
    """
    value = (
        col("value")
        if mixed_dates
        else _shorten_for_inference(col("value"), tokens, keep_numbers)
    )
    return (
        scan_cells(rows, columns).groupBy("column_name", value.alias("value")).count()
    )


def _count_matching(condition: str) -> Column:
    """Count the cells that satisfy ``condition`` by summing their value counts."""
    return expr(f"sum(IF({condition}, count, 0))")


def _first_matching_layout(layouts: Iterable[str], min_count: Column) -> Column:
    return coalesce(
        *[
            when(_count_matching(f"{quoted(layout)} IS NOT NULL") >= min_count, layout)
            for layout in layouts
        ]
    )


def infer_types(
    rows: DataFrame,
    columns: Sequence[str],
    min_ratio: float = MIN_RATIO,
    min_numbers: int = MIN_NUMBERS,
    count_missing: bool = True,
    mixed_dates: bool = False,
    tokens: Collection[str] = (),
    texts: DataFrame | None = None,
) -> DataFrame:
    """Infer types in a single scan, returning one row per string column with its ``kind`` and supporting counts.

    Values are counted first, so each distinct value is parsed once. Long values are replaced with a placeholder to
    avoid shuffling them. The first matching rule determines the kind:

    - ``boolean``: every non-missing cell parses as a boolean, which includes 0/1 columns and empty columns;
    - ``date``: one ``date_layout`` parses at least ``min_ratio`` of the rows, and all its dates are in plausible years;
    - ``number``: at least ``min_ratio`` of the rows, and at least ``min_numbers``, are numbers (decimal commas count);
    - ``text``.

    Missing cells count against the ratio unless ``count_missing`` is false. ``mixed_dates`` adds a fallback that infers
    the date format per value. ``n_typed`` is the number of cells that cast successfully, and ``n_tokens`` the number
    that equal one of ``tokens``. Pass the result of ``count_cell_values`` as ``texts`` to skip the scan.
    """
    cell = col("value")
    layouts = [*DATE_FORMATS, MIXED_LAYOUT] if mixed_dates else list(DATE_FORMATS)
    texts = (
        count_cell_values(rows, columns, mixed_dates, tokens)
        if texts is None
        else texts
    )
    parsed_df = texts.select(
        "column_name",
        "count",
        present(cell).isNotNull().alias("is_present"),
        to_boolean(cell).isNotNull().alias("is_boolean"),
        to_number(cell, decimal_comma=True).isNotNull().alias("is_number"),
        cell.contains(",").alias("has_comma"),
        cell.isin(*tokens).alias("is_token"),
        *[year(_parse_date(cell, layout)).alias(layout) for layout in layouts],
    )
    ratio = lit(Decimal(str(min_ratio)))
    layout = _first_matching_layout(
        layouts, ratio * _count_matching("true" if count_missing else "is_present")
    )

    def count_plausible_dates(name: str) -> Column:
        min_year, max_year = PLAUSIBLE_YEARS
        in_range = (F.min(quoted(name)) >= min_year) & (F.max(quoted(name)) <= max_year)
        return when(
            (layout == name) & in_range, _count_matching(f"{quoted(name)} IS NOT NULL")
        )

    counts = {
        "n_rows": _count_matching("true"),
        "n_present": _count_matching("is_present"),
        "n_booleans": _count_matching("is_boolean"),
        "n_numbers": _count_matching("is_number"),
        "n_strict_numbers": _count_matching("is_number AND NOT has_comma"),
        "n_tokens": _count_matching("is_present AND is_token"),
        "n_dates": coalesce(*map(count_plausible_dates, layouts)),
    }
    stats_df = parsed_df.groupBy("column_name").agg(
        layout.alias("layout"), *[c.alias(name) for name, c in counts.items()]
    )
    numeric_threshold = greatest(
        ratio * col("n_rows" if count_missing else "n_present"), lit(min_numbers)
    )
    kind = (
        when(col("n_booleans") == col("n_present"), "boolean")
        .when(col("n_dates") > 0, "date")
        .when(col("n_numbers") >= numeric_threshold, "number")
        .otherwise("text")
    )
    return (
        fill_missing_column_stats(stats_df, columns, zero=list(counts))
        .withColumn("kind", kind)
        .selectExpr(
            "column_name",
            "kind",
            "IF(kind = 'date', layout, NULL) AS date_layout",
            "n_strict_numbers = n_present AS strictly_numeric",
            "n_rows",
            "n_present",
            "n_numbers",
            "CASE kind WHEN 'date' THEN n_dates WHEN 'number' THEN n_numbers ELSE n_present END AS n_typed",
            "n_tokens",
        )
    )


def cast_columns(rows: DataFrame, inferred_types: Iterable[Row]) -> DataFrame:
    """Cast string columns using the collected output of ``infer_types``. Values that fail to parse become null."""
    columns_by_type = defaultdict(list)
    for inferred in inferred_types:
        columns_by_type[inferred.date_layout or inferred.kind].append(
            inferred.column_name
        )
    columns_by_type.pop("text", None)
    parsers = {"boolean": to_boolean, "number": partial(to_number, decimal_comma=True)}
    for kind_or_layout, columns in columns_by_type.items():
        rows = map_columns(
            rows,
            columns,
            parsers.get(kind_or_layout) or partial(_parse_date, layout=kind_or_layout),
        )
    return rows


def infer_numeric_strict(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of ``columns`` to double if all its non-missing cells are numbers; leave the rest as strings."""
    cell = col("value")
    values_df = (
        scan_cells(rows, columns)
        .select("column_name", _shorten_for_inference(cell, ()).alias("value"))
        .distinct()
    )
    failures_df = values_df.groupBy("column_name").agg(
        (count(present(cell)) - count(to_number(cell))).alias("n")
    )
    non_numeric_cols = {
        row.column_name for row in failures_df.filter("n > 0").collect()
    }
    return map_columns(
        rows, [name for name in columns if name not in non_numeric_cols], to_number
    )


def infer_date_layouts(
    rows: DataFrame, columns: Sequence[str], min_ratio: float = MIN_RATIO
) -> dict[str, str]:
    """Map each string column to the first date format that parses at least ``min_ratio`` of all its rows, if any."""
    cell = col("value")
    candidate = when(octet_length(cell) <= _MAX_DATE_LENGTH, cell).alias("value")
    counts_df = scan_cells(rows, columns).groupBy("column_name", candidate).count()
    parsed_df = counts_df.withColumns(
        {layout: to_date(cell, layout) for layout in DATE_FORMATS}
    )
    layout = _first_matching_layout(
        DATE_FORMATS, lit(Decimal(str(min_ratio))) * _count_matching("true")
    )
    return {
        name: inferred
        for name, inferred in parsed_df.groupBy("column_name").agg(layout).collect()
        if inferred
    }


def parse_dates(
    rows: DataFrame, columns: Sequence[str], min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Convert each string column to dates using the first format that parses at least ``min_ratio`` of all its rows.

    Values that do not match their column's format become null. If no format qualifies, the whole column becomes null.
    """
    layouts = infer_date_layouts(rows, columns, min_ratio)
    return rows.withColumns(
        {
            name: (
                to_date(col(quoted(name)), layouts[name])
                if layouts.get(name)
                else lit(None).cast("date")
            )
            for name in columns
        }
    )


def guess_dates(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Parse mixed-format dates, returning one row per cell with its ``text``, ``date`` and ``form``.

    A cell is ``ambiguous`` if day-first and month-first parsing give different dates. It is resolved by majority vote
    among the cells in its column that parse only one of the two ways, with ties going to month-first. Each distinct
    value is parsed once.
    """
    cells_df = melt(rows, columns, keep, value="text")
    counts_df = (
        cells_df.groupBy("column_name", "text")
        .count()
        .withColumn("bare", normalize_date_text(col("text")))
    )
    parsed_df = stash(
        counts_df.select(
            "column_name",
            "text",
            "count",
            parse_date_candidates(col("bare")).alias("readings"),
        ),
        "dates",
    )
    parsed_df = parsed_df.filter(size("readings") > 0)

    candidates = col("readings")
    day_first, month_first = (
        try_element_at(candidates, lit(form)) for form in ("day-first", "month-first")
    )
    day_first_margin = col("count") * (
        day_first.isNotNull().cast("int") - month_first.isNotNull().cast("int")
    )
    date_order_df = parsed_df.groupBy("column_name").agg(
        (F.sum(day_first_margin) > 0).alias("day_first")
    )
    best_match = resolve_date_candidates(candidates, col("day_first"))
    resolved_df = lookup(
        parsed_df, with_accurate_size(date_order_df), "column_name"
    ).select(
        "column_name",
        "text",
        best_match["value"].alias("date"),
        best_match["key"].alias("form"),
        (day_first != month_first).alias("ambiguous"),
    )
    return lookup(
        cells_df, with_accurate_size(resolved_df), ["column_name", "text"], "left"
    ).fillna(False, "ambiguous")


def recover_dates(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return one row per cell with its parsed ``date`` and its column's ``layout``.

    Columns with no dominant format are parsed per value and get the layout ``guessed``. ``is_date_column`` is true if
    at least ``min_ratio`` of the column's rows have a date and all its dates are in plausible years. Dates are returned
    regardless of this flag.
    """
    layouts = infer_date_layouts(rows, columns, min_ratio)
    parsed_dfs = []
    for name, layout in layouts.items():
        parsed_cols = {"layout": lit(layout), "date": to_date(col("value"), layout)}
        parsed_dfs.append(melt(rows, [name], keep).withColumns(parsed_cols))
    if mixed_cols := [name for name in columns if name not in layouts]:
        parsed_dfs.append(
            guess_dates(rows, mixed_cols, keep).withColumn("layout", lit("guessed"))
        )
    cells_df = stash(
        union_by_name(
            df.select(*keep, "column_name", "layout", "date") for df in parsed_dfs
        ),
        "dates",
    )
    meets_ratio = count("date") >= lit(Decimal(str(min_ratio))) * count("*")
    flags = (
        cells_df.groupBy("column_name")
        .agg(meets_ratio & every(year("date").between(*PLAUSIBLE_YEARS)))
        .collect()
    )
    return cells_df.withColumn(
        "is_date_column",
        col("column_name").isin([name for name, is_date in flags if is_date]),
    )
