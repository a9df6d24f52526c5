"""Reshape DataFrames between wide and long formats.

Most operations on a wide table apply the same logic to every column. Applying it once, in long format or over an array
of values, keeps the query plan and generated code small regardless of the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.constants import constant_array
from tablewright.functions.names import column, quoted
from tablewright.workspace import is_parquet_scan, repartition_for_parallelism

# Above this many columns, one expression per column compiles to a method too large for the JVM to optimize.
MAX_SEPARATE_EXPRESSIONS = 10
COLUMNS_PER_SCAN = 16
NUMBERS_PER_CHUNK = 1 << 18


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    data_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, the column name, and its value cast to ``data_type``."""
    # Avoid ``unpivot``: Spark fails to compile the generated code for any large expression that follows it.
    cast_sql = ", ".join(
        f"CAST({quoted(col_name)} AS {data_type})" for col_name in columns
    )
    id_exprs = [quoted(col_name) for col_name in id_cols]
    long_df = df.selectExpr(
        *id_exprs,
        f"posexplode(CAST(array({cast_sql}) AS array<{data_type}>)) AS (_place, {value})",
    )
    return long_df.select(
        *id_exprs, get(constant_array(columns, "string"), "_place").alias(name), value
    )


def scan_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to strings with ``melt``, optimized for processing every value of a very wide table.

    Parquet input is split into several scans of a few columns each. The scans run in parallel, avoid redundant reads,
    and keep each generated method small enough for the JVM to optimize.
    """
    n_scans = math.ceil(len(columns) / COLUMNS_PER_SCAN)
    if n_scans > 1 and is_parquet_scan(df):
        return union_by_name(
            melt(df, columns[offset::n_scans], id_cols) for offset in range(n_scans)
        )
    return melt(
        repartition_for_parallelism(df.selectExpr(*map(quoted, [*id_cols, *columns]))),
        columns,
        id_cols,
    )


def map_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of ``columns`` with the result of applying ``func`` to it. The columns must have the same type."""
    if len(columns) <= MAX_SEPARATE_EXPRESSIONS:
        return df.withColumns({name: func(column(name)) for name in columns})
    indices = {name: i for i, name in enumerate(columns)}
    return df.withColumn(
        "_cells", transform(columns_to_array(columns), lambda x: func(x))
    ).selectExpr(
        *[
            (
                f"_cells[{indices[name]}] AS {quoted(name)}"
                if name in indices
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def columns_to_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a single array column."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_range(df: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, added as column ``name``.

    Large ranges are generated in chunks across multiple tasks.
    """
    chunk_starts = when(
        start <= end,
        sequence(start.cast("long"), end.cast("long"), lit(NUMBERS_PER_CHUNK)),
    )
    chunks_df = df.withColumn(name, explode(chunk_starts)).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    chunk_end = least(column(name) + NUMBERS_PER_CHUNK - 1, end)
    return chunks_df.withColumn(name, explode(sequence(column(name), chunk_end)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a small collection of driver-side rows, such as one row per column."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_column_stats(
    stats: DataFrame,
    columns: Sequence[str],
    zero: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Add a row for each of ``columns`` missing from ``stats``. The statistics listed in ``zero`` default to 0."""
    columns_df = create_literal_df(
        stats.sparkSession, [(col_name,) for col_name in columns], f"{name} string"
    )
    return columns_df.join(stats, name, "left").fillna(0, list(zero))
