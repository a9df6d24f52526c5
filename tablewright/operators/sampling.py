"""Deterministic sampling, train/test splits and class balancing.

All randomness comes from a seeded hash of a key. Spark's built-in ``sample`` and ``randomSplit`` depend on partitioning
and row order, so their results can change between runs or after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tablewright.functions.draws import seeded_hash, seeded_uniform
from tablewright.functions.names import column
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import rank_top, add_row_ids
from tablewright.operators.reshape import explode_range
from tablewright.workspace import stash

DEFAULT_SEED = 42


def sample_rows(
    df: DataFrame, n: int, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer, numbered as ``seq``."""
    return rank_top(df, [seeded_hash(seed, column(key_col)), column(key_col)], n)


def is_held_out(key_col: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that is true for approximately ``fraction`` of the keys.

    Rows with the same key are assigned to the same split, and smaller holdout sets are subsets of larger ones.
    """
    return seeded_uniform(seed, column(key_col)) < fraction


def train_test_split(
    df: DataFrame, key_col: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test`` and materialize the result, since fitting and scoring read it repeatedly."""
    return stash(
        df.withColumn("is_test", is_held_out(key_col, test_fraction, seed)), "split"
    )


def oversample(
    df: DataFrame, label_col: str, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Oversample minority classes with replacement to the size of the majority class, keeping all labelled rows.

    ``slot`` numbers the rows of each class from 1: original rows first, then resampled rows, flagged by ``is_redraw``.
    ``key_col`` must be unique.
    """
    numbered_df = add_row_ids(
        df.filter(column(label_col).isNotNull()), [label_col, key_col], "_row"
    )
    # Row IDs are contiguous within a class, so slots and sampled rows are offsets from the start of the class.
    class_ranges = numbered_df.groupBy(label_col).agg(
        (F.min("_row") - 1).alias("_start"), count("*").alias("_size")
    )
    class_ranges = stash(class_ranges, "classes")
    start = col("_start")
    size = col("_size")
    original_df = lookup(numbered_df, class_ranges, label_col).withColumns(
        {"slot": col("_row") - start, "is_redraw": lit(False)}
    )

    slots = explode_range(
        class_ranges,
        size + 1,
        lit(class_ranges.agg(F.max(size)).first()[0] or 0),
        "slot",
    )
    sampled_ids = slots.select(
        (start + pmod(seeded_hash(seed, start, col("slot")), size) + 1).alias("_row"),
        "slot",
    )
    resampled_df = lookup(sampled_ids, numbered_df, "_row").withColumn(
        "is_redraw", lit(True)
    )
    return original_df.drop("_start", "_size").unionByName(resampled_df).drop("_row")
