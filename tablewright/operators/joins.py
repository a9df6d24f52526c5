"""Skew-aware joins for tables in which a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tablewright.functions.constants import constant_array
from tablewright.functions.names import column
from tablewright.workspace import estimate_size_bytes, get_input_bytes, stash

BROADCAST_SETTING = "spark.tablewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

# Join keys are hashed into this many buckets to detect hot keys, which bounds the data collected to the driver.
KEY_BUCKETS = 8_192
# Hot buckets are salted into splits of about 1/N of the table, provided the splits are large enough to be worthwhile.
SALT_SPLITS_PER_TABLE = 4_096
MIN_ROWS_PER_SALT = 100
# Maximum size, in 64-bit words, of the Bloom filter broadcast by ``lookup_sparse_matches`` and ``lookup_large_rows``.
FILTER_WORDS = 1 << 19


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether both the estimated size and the input file size of ``table`` are within the broadcast limit."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return estimate_size_bytes(table) <= limit and get_input_bytes(table) <= limit


def with_accurate_size(table: DataFrame) -> DataFrame:
    """Materialize ``table`` if needed so that ``lookup`` gets an accurate size estimate.

    Intended for aggregates, which are otherwise estimated to be as large as their input.
    """
    return table if fits_broadcast(table) else stash(table, "lookup")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame ``rows`` to a lookup ``table`` with an inner, left, left_semi or left_anti join.

    The table is broadcast if it is within the broadcast limit. Otherwise both sides are shuffled and hot keys are
    salted, spreading their rows over many tasks and replicating the matching lookup rows. Detecting hot keys costs one
    scan of the key columns; pass ``keys_from`` to scan a cheaper DataFrame than ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_match_{i}" for i, key in enumerate(keys)}
    table = table.withColumnsRenamed(key_aliases)
    join_conditions = [
        column(key).eqNullSafe(col(alias)) if nulls_match else column(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    if fits_broadcast(table):
        table = broadcast(table)
    elif not rows.isStreaming:
        salt_counts = _count_salts_per_bucket(
            rows if keys_from is None else keys_from, keys
        )
        if max(salt_counts) > 1:
            rows, table = _salt_join_inputs(rows, table, key_aliases, salt_counts)
            join_conditions.append(col("_salt") == col("_match_salt"))
    return rows.join(table, join_conditions, how).drop(
        "_salt", "_match_salt", *key_aliases.values()
    )


def lookup_sparse_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join large ``rows`` to a materialized ``table`` that matches few of them, shuffling only possible matches.

    A Bloom filter of the table's keys is broadcast, and only the rows that pass it are joined. The filter's size is
    bounded, so a larger table only raises the false positive rate. ``rows`` is scanned twice.
    """
    candidates_df, unmatched_df = _split_by_key_filter(rows, table, keys)
    return candidates_df.join(table.hint("merge"), list(keys), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def lookup_large_rows(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run ``lookup`` against a materialized ``table`` for ``rows`` that are expensive to shuffle, such as long strings.

    Above the broadcast limit, only rows that pass the Bloom filter (see ``lookup_sparse_matches``) are shuffled. The
    filter is skipped if the table has more rows than the filter has bits, because most rows would pass it anyway.
    """
    if fits_broadcast(table) or table.count() > 64 * FILTER_WORDS:
        return lookup(rows, table, keys, how, nulls_match)
    candidates_df, unmatched_df = _split_by_key_filter(rows, table, keys)
    joined_df = lookup(candidates_df, table, keys, how, nulls_match)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def _split_by_key_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches, using a single-hash Bloom filter."""
    # Cast the keys to a common type, since equal numbers of different types hash differently.
    key_schema = rows.select(*keys).union(table.select(*keys)).schema
    key_hash = xxhash64(
        *[column(field.name).cast(field.dataType) for field in key_schema]
    )
    word_idx = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit_idx = pmod(key_hash, lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    filter_df = broadcast(
        stash(
            table.groupBy(word_idx.alias("_word")).agg(bitmask.alias("_bits")), "filter"
        )
    )
    might_match = (word_idx == col("_word")) & (getbit("_bits", bit_idx) == 1)
    return rows.join(filter_df, might_match, "left_semi"), rows.join(
        filter_df, might_match, "left_anti"
    )


def _salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    key_aliases: Mapping[str, str],
    pieces: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt ``rows`` and replicate each ``table`` row once per salt. ``pieces`` holds the salt count of each bucket."""
    salt_counts = constant_array(pieces, "bigint")
    n_salts = salt_counts[
        _hash_bucket(
            [
                col(alias).try_cast(rows.schema[key].dataType)
                for key, alias in key_aliases.items()
            ]
        )
    ]
    # Salt by partition ID: a random salt would change on retry, and a row hash would not spread duplicate rows.
    salt = (
        spark_partition_id()
        % salt_counts[_hash_bucket([column(key) for key in key_aliases])]
    )
    return rows.withColumn("_salt", salt), table.withColumn(
        "_match_salt", explode(sequence(lit(0), n_salts - 1))
    )


def _hash_bucket(key: Sequence[Column]) -> Column:
    return pmod(xxhash64(*key), lit(KEY_BUCKETS)).cast("int")


def _count_salts_per_bucket(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    bucket_sizes = dict(
        rows.groupBy(_hash_bucket([column(key) for key in keys])).count().collect()
    )
    rows_per_salt = max(
        sum(bucket_sizes.values()) // SALT_SPLITS_PER_TABLE, MIN_ROWS_PER_SALT
    )
    return [
        bucket_sizes.get(bucket, 0) // rows_per_salt + 1
        for bucket in range(KEY_BUCKETS)
    ]


def join_chain(
    rows: DataFrame,
    *steps: tuple[DataFrame, str],
    keys_from: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Apply a sequence of ``(table, key)`` lookups. Unmatched rows are dropped by default; ``left`` keeps them."""
    sources = [rows] if keys_from is None else [keys_from, rows]
    for table, key in steps:
        key_source = next((source for source in sources if key in source.columns), None)
        rows = lookup(rows, table, key, how, keys_from=key_source)
    return rows


def join_roles(
    rows: DataFrame, table: DataFrame, key: str, roles: Mapping[str, str]
) -> DataFrame:
    """Join a role-playing dimension once per role, such as an agency table as both sender and receiver.

    ``roles`` maps each role to the foreign key in ``rows`` that references ``key``. The table's other columns are added
    as ``ROLE_COLUMN``. Rows that are unmatched in any role are dropped.
    """
    steps = []
    for role, foreign_key in roles.items():
        aliases = [
            foreign_key if name == key else f"{role}_{name}" for name in table.columns
        ]
        steps.append((table.toDF(*aliases), foreign_key))
    return join_chain(rows, *steps)


def semi_join(rows: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` (unique on ``key``) that have an event. Event keys are deduplicated before the shuffle."""
    return rows.join(events.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` (unique on ``key``) that have no event."""
    return rows.join(events.select(key).distinct(), key, "left_anti")


def group_max_rows(rows: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the rows with the maximum ``measure`` in each group, including ties.

    Rows with a null key or measure are dropped. Spark also applies the rank filter before the shuffle, so only each
    partition's top-ranked rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(column(measure).desc()))
    return (
        rows.dropna(subset=[*keys, measure])
        .withColumn("_place", rank)
        .filter("_place = 1")
        .drop("_place")
    )
