"""Distributed sorting, row numbering and running totals.

A window over an entire table or a heavily skewed group runs in a single task. To avoid that, these operators
range-partition rows by their sort order, process each range independently, and combine the results using per-range
subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DecimalType

from tablewright.functions.constants import constant_array
from tablewright.functions.names import column
from tablewright.workspace import count_input_files, stash

Order = Sequence[Column | str]

RANGE_ID = "_range"
SORT_KEY = "_sort_key"

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33
# Spark stores decimals up to this precision as longs, and higher-precision decimals as objects.
_COMPACT_DIGITS = 18


def ascending(col_name: str) -> Column:
    """Return an ascending sort expression with nulls last, following the SQL database convention."""
    return column(col_name).asc_nulls_last()


def descending(col_name: str) -> Column:
    """Return a descending sort expression with nulls first, following the SQL database convention."""
    return column(col_name).desc_nulls_first()


def with_sort_key(rows: DataFrame, col_name: str) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and sort columns to use for sorting efficiently by ``col_name``.

    High-precision decimals are slow to compare, so a double approximation is added as the leading ``SORT_KEY`` and
    the decimal only breaks ties.
    """
    data_type = rows.schema[col_name].dataType
    if isinstance(data_type, DecimalType) and data_type.precision > _COMPACT_DIGITS:
        return rows.withColumn(SORT_KEY, column(col_name).cast("double")), [
            SORT_KEY,
            col_name,
        ]
    return rows, [col_name]


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)


def add_row_ids(rows: DataFrame, order: Order, output_col: str = "row_id") -> DataFrame:
    """Add consecutive row IDs from 1 in ``order``, which must not have ties. Requires one shuffle."""
    return _number_rows_by_range(rows, order, output_col).drop(RANGE_ID)


def _number_rows_by_range(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = stash(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(column(output_col), _ROW_INDEX_BITS).cast("int")
    row_number = column(output_col).bitwiseAND(2**_ROW_INDEX_BITS - 1) + 1
    if count_input_files(sorted_df) > 1:
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        row_number += constant_array(offsets, "bigint")[partition_id]
    return sorted_df.withColumns({RANGE_ID: partition_id, output_col: row_number})


def add_average_rank(
    rows: DataFrame, value_col: str, key_col: str, output_col: str = "average_rank"
) -> DataFrame:
    """Add a global rank by ``value_col``. Ties get their average rank, and null values get a null rank.

    ``key_col`` must be unique: it lets rows with a skewed value spread across multiple range partitions.
    """
    keyed_df, sort_cols = with_sort_key(
        rows.filter(column(value_col).isNotNull()), value_col
    )
    numbered_df = _number_rows_by_range(keyed_df, [*sort_cols, key_col], "_place")
    row_number = col("_place")
    average_rank = (F.min(row_number) + F.max(row_number)) / 2

    # Only a range's minimum and maximum values can also appear in another range, which bounds the broadcast size.
    bounds = numbered_df.groupBy(RANGE_ID).agg(
        explode(array(F.min(value_col), F.max(value_col))).alias(value_col)
    )
    boundary_ranks = (
        numbered_df.join(broadcast(bounds), value_col, "left_semi")
        .groupBy(value_col)
        .agg(average_rank.alias("_shared"))
    )

    tie_window = Window.partitionBy(RANGE_ID, *sort_cols)
    local_rank = (
        F.min(row_number).over(tie_window) + F.max(row_number).over(tie_window)
    ) / 2
    ranked_df = (
        _repartition_by_range(numbered_df)
        .withColumn("_within", local_rank)
        .join(broadcast(boundary_ranks), value_col, "left")
    )
    ranked_df = ranked_df.select(
        *map(column, rows.columns), coalesce("_shared", "_within").alias(output_col)
    )
    return ranked_df.unionByName(
        rows.filter(column(value_col).isNull()), allowMissingColumns=True
    )


def _repartition_by_range(partitioned_df: DataFrame) -> DataFrame:
    """Repartition by range ID. Ranges are equally sized, so direct assignment balances better than hashing."""
    return partitioned_df.repartitionById(
        max(count_input_files(partitioned_df), 1), RANGE_ID
    )


def cut_into_ranges(rows: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort ``rows`` by group and ``order``, adding the range ID used by ``add_running_totals``.

    Spark chooses range boundaries by sampling, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    return stash(partitioned_df.withColumn(RANGE_ID, spark_partition_id()), "ranges")


def cut_aggregate_into_ranges(
    totals: DataFrame, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``cut_into_ranges`` to an aggregation result, which is often small regardless of input size.

    The aggregate is materialized once. If it fits in a single partition, it is used as one range without repartitioning.
    """
    materialized_df = stash(totals.withColumn(RANGE_ID, lit(0)), "totals")
    return (
        materialized_df
        if count_input_files(materialized_df) <= 1
        else cut_into_ranges(materialized_df, order, by)
    )


def add_running_totals(
    partitioned_df: DataFrame,
    order: Order,
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
    predicate: str = "true",
) -> DataFrame:
    """Add ``<weight>_before`` (sum of preceding rows in the group) and ``<weight>_total`` (group sum) per weight column.

    ``partitioned_df`` must come from ``cut_into_ranges`` with the same ``order`` and ``by``. ``predicate`` filters rows
    by their weights and totals. It is also used to prune ranges before the shuffle, so whenever it matches a row, it
    must also match the aggregate of any contiguous block containing that row.
    """
    if count_input_files(partitioned_df) <= 1:
        return (
            _add_window_totals(
                partitioned_df.coalesce(1), [RANGE_ID, *by], order, weight_cols
            )
            .drop(RANGE_ID)
            .filter(predicate)
        )

    # Groups are contiguous, so at most two per range cross a range boundary, which bounds the broadcast size.
    subtotals = partitioned_df.groupBy(RANGE_ID, *by).agg(
        *[F.sum(weight).alias(weight) for weight in weight_cols]
    )
    subtotals = _add_window_totals(
        subtotals.withColumn("_pieces", lit(1)),
        by,
        [RANGE_ID],
        [*weight_cols, "_pieces"],
    )
    offsets = subtotals.filter("_pieces_total > 1").select(
        struct("*", expr(predicate).alias("_needed")).alias("_link")
    )
    join_condition = [col(key).eqNullSafe(col("_link")[key]) for key in (RANGE_ID, *by)]
    joined_df = partitioned_df.join(broadcast(offsets), join_condition, "left").filter(
        "_link._needed IS NOT FALSE"
    )
    local_totals = _add_window_totals(
        _repartition_by_range(joined_df), [RANGE_ID, *by], order, weight_cols
    )
    totals = {}
    for weight in weight_cols:
        totals[f"{weight}_before"] = expr(
            f"{weight}_before + coalesce(_link.{weight}_before, 0)"
        )
        totals[f"{weight}_total"] = expr(
            f"coalesce(_link.{weight}_total, {weight}_total)"
        )
    return local_totals.withColumns(totals).drop(RANGE_ID, "_link").filter(predicate)


def _add_window_totals(
    rows: DataFrame, by: Sequence[str], order: Order, weight_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weight_cols:
        totals[f"{weight}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return rows.withColumns(totals)


def number_within_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    output_col: str,
    aggregated: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1 in ``order``. Scales to arbitrarily large groups.

    Set ``aggregated`` if ``rows`` is the direct result of an aggregation; see ``cut_aggregate_into_ranges``.
    """
    partitioned_df = (cut_aggregate_into_ranges if aggregated else cut_into_ranges)(
        rows, order, by
    )
    running_counts = add_running_totals(
        partitioned_df.withColumn("_rows", lit(1)), order, ["_rows"], by
    )
    return running_counts.withColumn(output_col, col("_rows_before") + 1).drop(
        "_rows", "_rows_before", "_rows_total"
    )


def with_next(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct of the ``order`` columns from the group's next row. Scales to arbitrarily large groups.

    ``rows`` must be unique on ``by`` and ``order``. The first row of each range is copied into the previous range so
    that ``lead`` works across range boundaries.
    """
    partitioned_df = cut_aggregate_into_ranges(rows, order, by)
    first_rows = partitioned_df.groupBy(RANGE_ID).agg(
        F.min(struct(*by, *order)).alias("first")
    )
    previous_range_id = lag(RANGE_ID).over(Window.orderBy(RANGE_ID))
    lookahead_df = first_rows.select(
        previous_range_id.alias(RANGE_ID), "first.*", lit(True).alias("_lent")
    )
    combined_df = partitioned_df.unionByName(
        lookahead_df.dropna(subset=[RANGE_ID]), allowMissingColumns=True
    )
    next_row = lead(struct(*order)).over(
        Window.partitionBy(RANGE_ID, *by).orderBy(*order)
    )
    return (
        _repartition_by_range(combined_df)
        .withColumn("next", next_row)
        .filter("_lent IS NULL")
        .drop(RANGE_ID, "_lent")
    )


def number_report_rows(report: DataFrame, order: Order) -> DataFrame:
    """Sort the rows of a report and number them from 1 as ``seq``.

    Runs in a single task, so use it only for small results, such as one row per column or per code list entry. For
    large tables, see ``add_row_ids``.
    """
    return report.withColumn("seq", F.row_number().over(Window.orderBy(*order)))


def rank_top(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows in ``order``, numbered from 1 as ``seq``. Each task keeps only ``k`` rows."""
    return number_report_rows(rows.orderBy(*order).limit(k), order)


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered as ``seq``. Each task shuffles only its top ``k`` per group."""
    return rows.withColumn(
        "seq", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col("seq") <= k)
