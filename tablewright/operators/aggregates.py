"""Aggregations shared by reports, and key and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tablewright.functions.names import column
from tablewright.operators.reshape import create_literal_df, union_by_name


def collect_ordered(
    value: Column, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Collect ``value`` into an array sorted by ``order_by`` (ascending, nulls last); empty if no rows match.

    The array must fit in one row, so use this only when the output has to list an entire group.
    """
    sort_keys = [
        key for name in order_by for key in (column(name).isNull(), column(name))
    ]
    entry = struct(
        *[key.alias(f"key_{i}") for i, key in enumerate(sort_keys)],
        value.alias("value"),
    )
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def concat_ordered(
    text: Column, order_by: Sequence[str], separator: str, empty: str = ""
) -> Column:
    """Concatenate a group's ``text`` values, ascending by ``order_by``. Return ``empty`` if all are null."""
    joined = array_join(collect_ordered(text, order_by), separator)
    return when(count(text) > 0, joined).otherwise(empty)


def get_first_event(
    events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Return the earliest ``time_col`` per non-null ``key`` as ``output_col``; null if all its times are null."""
    return (
        events.filter(column(key).isNotNull())
        .groupBy(key)
        .agg(F.min(time_col).alias(output_col))
    )


def compute_mean_duration(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute ``n``, ``total_days`` and ``mean_days`` per group over rows with both dates, including negative spans."""
    with_dates = df.dropna(subset=[start_col, end_col])
    totals = with_dates.groupBy(*keys).agg(
        count("*").alias("n"), F.sum(datediff(end_col, start_col)).alias("total_days")
    )
    return totals.withColumn("mean_days", col("total_days") / col("n"))


def find_key_violations(
    df: DataFrame,
    keys: Sequence[str],
    line: str | None = None,
    allow_null: bool = False,
) -> DataFrame:
    """Return the key values that violate a primary key, with ``problem`` (repeated or missing) and ``n_rows``.

    With ``allow_null``, check a unique constraint instead, which ignores null keys. If ``line`` names a column, its
    minimum and maximum are added as ``first_line`` and ``last_line``.
    """
    line_aggs = (
        [F.min(line).alias("first_line"), F.max(line).alias("last_line")]
        if line
        else []
    )
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"), *line_aggs)
    has_null_key = array_contains(array(*[column(key).isNull() for key in keys]), True)
    violation = when(has_null_key, None if allow_null else "missing").when(
        col("n_rows") > 1, "repeated"
    )
    return counts.withColumn("problem", violation).filter("problem IS NOT NULL")


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to the ``id`` column of ``target``."""

    table: str
    column: str
    target: str


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count total rows, null references, dangling references and distinct dangling ids for each foreign key.

    References and target ids are unioned and aggregated instead of joined, so a hot key shuffles one row per task.
    """

    def select_references(table: str) -> DataFrame:
        structs = [
            struct(lit(key_no).alias("key_no"), column(key.column).alias("id"))
            for key_no, key in enumerate(keys)
            if key.table == table
        ]
        return tables[table].select(inline(array(*structs)))

    def select_target_ids(target: str) -> DataFrame:
        key_numbers = [
            key_no for key_no, key in enumerate(keys) if key.target == target
        ]
        return tables[target].select(explode(lit(key_numbers)).alias("key_no"), "id")

    references = union_by_name(
        select_references(table) for table in dict.fromkeys(key.table for key in keys)
    ).withColumn("uses", lit(1))
    target_ids = union_by_name(
        select_target_ids(target)
        for target in dict.fromkeys(key.target for key in keys)
    ).withColumn("uses", lit(0))
    id_counts = (
        union_by_name([references, target_ids])
        .groupBy("key_no", "id")
        .agg(F.sum("uses").alias("n"), F.min("uses").alias("unknown"))
    )
    is_dangling = col("id").isNotNull() & (col("unknown") == 1)
    metrics = id_counts.groupBy("key_no").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(col("id").isNull(), col("n"))).alias("n_null"),
        F.sum(when(is_dangling, col("n"))).alias("n_dangling"),
        count_if(is_dangling).alias("n_dangling_ids"),
    )
    keys_df = create_literal_df(
        metrics.sparkSession,
        [(key_no, key.table, key.column) for key_no, key in enumerate(keys)],
        "key_no int, table_name string, column_name string",
    )
    return keys_df.join(metrics, "key_no", "left").drop("key_no").fillna(0)
