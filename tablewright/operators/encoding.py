"""Categorical encoding: ordinal codes, one-hot indicator columns and surrogate keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.dataset import dataset
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, repeat

from tablewright.functions.names import column, deduplicate_names
from tablewright.operators.aggregates import collect_ordered
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.ordering import number_within_groups, add_row_ids
from tablewright.operators.reshape import melt
from tablewright.sources import filesystem
from tablewright.sources.file_ranges import resolve_file_system, write_whole
from tablewright.workspace import make_scratch_path, stash

# Spark's query planning is slow for much wider tables.
INDICATORS_PER_BLOCK = 500
ROWS_PER_BLOCK_FILE = 1 << 20


def ordinal_encode(
    df: DataFrame, input_col: str, output_col: str, levels: DataFrame | None = None
) -> DataFrame:
    """Add ``output_col``, the 1-based index of each ``input_col`` value among the column's sorted distinct values.

    If given, ``levels`` from ``find_levels`` supplies the codes instead. Null and unseen values are encoded as null.
    For ordered categories, such as bins, see ``level_code``.
    """
    if levels is None:
        codes = add_row_ids(
            df.select(column(input_col)).dropna().distinct(),
            [column(input_col)],
            output_col,
        )
    else:
        codes = (
            levels.filter(col("column_name") == input_col)
            .select("level", "code")
            .toDF(input_col, output_col)
        )
    return lookup(
        df,
        codes.withColumn(output_col, column(output_col).cast("int")),
        input_col,
        "left",
    )


def find_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct strings as ``column_name``, ``level`` and ``code`` (rank in code-point order)."""
    levels = melt(df, columns, value="level").dropna().distinct()
    return stash(
        number_within_groups(
            levels, ["column_name"], ["level"], "code", aggregated=True
        ),
        "levels",
    )


def indicator_flags(code: Column, n_levels: int) -> Column:
    """One-hot encode an ordinal ``code`` as a string with one 0 or 1 per level. Null is encoded as all zeros."""
    zeros = partial(repeat, lit("0"))
    return coalesce(
        concat(zeros(code - 1), lit("1"), zeros(n_levels - code)), zeros(n_levels)
    )


def write_one_hot(
    df: DataFrame,
    levels: DataFrame,
    join_key: str,
    folder: str,
    block_size: int = INDICATORS_PER_BLOCK,
) -> list[str]:
    """Write ``df`` with a boolean ``COLUMN_CODE_LEVEL`` column per level and return the output paths.

    To support any number of ``levels``, the output is split into blocks of ``block_size`` indicator columns that join
    on ``join_key``. The first block also holds the original columns and overwrites ``indicators.parquet`` in
    ``folder``. The extra blocks are nested under that path so that they are overwritten with it.

    ``df`` is scanned once for all blocks. Each row gets one level index per encoded column, and the task that writes
    the row to the first block expands those indices into the extra blocks.
    """
    indexed_levels = add_row_ids(levels, ["column_name", "code"], "place")
    path = f"{folder}/indicators.parquet"
    indexed_levels = indexed_levels.withColumn(
        "name", concat_ws("_", "column_name", "code", "level")
    )
    first_block_levels = (
        indexed_levels.filter(col("place") <= block_size).orderBy("place").collect()
    )
    output_df = df
    extra_blocks = range(1, math.ceil(indexed_levels.count() / block_size))
    if extra_blocks:
        target = filesystem.qualify_path(df.sparkSession, path)
        writer = _ExtraBlockWriter(
            _store_block_column_names(indexed_levels, block_size),
            target,
            join_key,
            df.columns,
            block_size,
        )
        output_df = _with_level_indices(df, indexed_levels).mapInArrow(
            writer.pass_through, df.schema
        )
    indicators = [
        column(row.column_name).eqNullSafe(row.level) for row in first_block_levels
    ]
    names = deduplicate_names([*df.columns, *(row.name for row in first_block_levels)])
    output_df.select("*", *indicators).toDF(*names).write.parquet(path, "overwrite")
    return [path, *(_block_path(path, block_id) for block_id in extra_blocks)]


def _block_path(path: str, block_id: int) -> str:
    return f"{path}/_blocks/block-{block_id}.parquet"


def _store_block_column_names(levels: DataFrame, block_size: int) -> str:
    """Write the extra blocks' column names to a scratch path, so tasks can read them a few blocks at a time."""
    spark = levels.sparkSession
    folder = filesystem.qualify_path(spark, make_scratch_path(spark, "names"))
    blocks = (
        levels.withColumn("block", expr(f"(place - 1) DIV {block_size}"))
        .filter("block > 0")
        .groupBy("block")
    )
    blocks.agg(collect_ordered(col("name"), ["place"]).alias("names")).write.parquet(
        folder
    )
    return folder


def _with_level_indices(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Append one level index column per encoded column, as a sparse representation of the indicators."""
    indexed_df = df
    for i, (name,) in enumerate(levels.select("column_name").distinct().collect()):
        indices = (
            levels.filter(col("column_name") == name)
            .select("level", "place")
            .toDF(name, f"_place_{i}")
        )
        indexed_df = lookup(indexed_df, indices, name, "left", keys_from=df)
    return indexed_df


@dataclass(frozen=True)
class _ExtraBlockWriter:
    """Writes all blocks but the first. Files are named by partition and sequence, so task retries are idempotent."""

    names_folder: str
    path: str
    key: str
    columns: Sequence[str]
    block_size: int

    def pass_through(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        file_counter = count()
        n_cols = len(self.columns)
        for batch in batches:
            yield batch.select(range(n_cols))
            sparse = pa.table(
                batch.select(
                    [self.columns.index(self.key), *range(n_cols, batch.num_columns)]
                )
            )
            buffer = (
                sparse
                if buffer is None
                else pa.concat_tables([buffer, sparse]).combine_chunks()
            )
            while len(buffer) > ROWS_PER_BLOCK_FILE:
                self._write(buffer[:ROWS_PER_BLOCK_FILE], next(file_counter))
                buffer = buffer[ROWS_PER_BLOCK_FILE:]
        if buffer is not None:
            self._write(buffer, next(file_counter))

    def _write(self, sparse: pa.Table, file_index: int) -> None:
        keys, *index_cols = sparse.columns
        level_indices = np.concatenate(
            [index_col.fill_null(0).to_numpy() for index_col in index_cols]
        )
        order = np.argsort(level_indices)
        level_indices = level_indices[order]
        row_indices = order % len(keys)
        fs, folder = resolve_file_system(self.names_folder)
        for batch in dataset(folder, filesystem=fs).to_batches(batch_size=16):
            for block_id, names in zip(
                batch["block"].to_pylist(), batch["names"].to_pylist()
            ):
                table = {self.key: keys}
                bounds = np.searchsorted(
                    level_indices,
                    block_id * self.block_size + 1 + np.arange(len(names) + 1),
                )
                for name, start, end in zip(
                    deduplicate_names([*self.columns, *names])[-len(names) :],
                    bounds,
                    bounds[1:],
                ):
                    flags = np.zeros(len(keys), bool)
                    flags[row_indices[start:end]] = True
                    table[name] = pa.array(flags)
                filename = (
                    f"part-{TaskContext.get().partitionId():05}-{file_index:03}.parquet"
                )
                with write_whole(
                    f"{_block_path(self.path, block_id)}/{filename}"
                ) as stream:
                    pq.write_table(pa.table(table), stream)


def one_hot_encode(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add a boolean ``COLUMN_LEVEL`` column per level; return the DataFrame and the new names for each source column.

    Nulls are false in every indicator. Levels that differ only in case get a suffix, since Spark resolves column names
    case-insensitively.
    """
    pairs = [
        (name, level)
        for name, column_levels in levels.items()
        for level in column_levels
    ]
    aliases = deduplicate_names(
        [*df.columns, *(f"{name}_{level}" for name, level in pairs)]
    )[len(df.columns) :]
    indicators = [
        column(name).eqNullSafe(level).alias(alias)
        for (name, level), alias in zip(pairs, aliases)
    ]
    output_cols = {
        name: [alias for (source, _), alias in zip(pairs, aliases) if source == name]
        for name in levels
    }
    return df.select("*", *indicators), output_cols


def build_dimensions(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to each column's distinct non-null strings, in order of first appearance.

    Returns ``dimension``, ``id`` and ``name``. Given the ``existing`` rows from previous loads, only new names are
    returned, and their ids continue from each dimension's highest existing id.
    """
    melted = melt(df, columns, [order_by], name="dimension", value="name").filter(
        "name IS NOT NULL"
    )
    members = melted.groupBy("dimension", "name").agg(
        F.min(order_by).alias("first_seen")
    )
    if existing is not None:
        members = members.join(existing, ["dimension", "name"], "left_anti")
    numbered = number_within_groups(
        members, ["dimension"], ["first_seen"], "id", aggregated=True
    )
    if existing is not None:
        max_ids = with_accurate_size(
            existing.groupBy("dimension").agg(F.max("id").alias("last_id"))
        )
        numbered = lookup(numbered, max_ids, "dimension", "left").withColumn(
            "id", expr("id + coalesce(last_id, 0)")
        )
    return numbered.select("dimension", "id", "name")


def select_dimension(dimensions: DataFrame, name: str) -> DataFrame:
    """Return the ``id`` and ``name`` rows of a single dimension."""
    return dimensions.filter(col("dimension") == name).select("id", "name")


def lookup_surrogate_keys(
    df: DataFrame, dimensions: DataFrame, key_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each column in ``key_cols`` with its surrogate key under the mapped name; null if null or unmatched."""
    keyed_df = df
    for name, key_col in key_cols.items():
        keyed_df = lookup(
            keyed_df,
            select_dimension(dimensions, name).toDF(key_col, name),
            name,
            "left",
            keys_from=df,
        )
    return keyed_df.drop(*key_cols)
