"""Helpers for shuffling rows of packed NumPy records, which tasks read and write in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.arrays import run_start_mask
from tablewright.workspace import settings

# The flush threshold for Arrow batches sent to or from Python, and the estimated overhead per row.
BATCH_BYTES = 2 << 20
_ROW_BYTES = 200
_PARQUET_ROWS = 512
_BINARY_TYPES = (bytes, np.ndarray)


def limit_batch_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow and Parquet batch sizes for large rows. Spark's defaults assume small rows."""
    overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        "spark.sql.parquet.columnarReaderBatchSize": str(_PARQUET_ROWS),
    }
    return settings(spark, overrides)


def select_int_type(max_value: int) -> str:
    """Return the 32- or 64-bit dtype used to pack integers up to ``max_value``."""
    return "<i4" if max_value < 2**31 else "<i8"


def runs(keys: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over each distinct key and its slice of ``records``. ``keys`` must be sorted."""
    starts = np.flatnonzero(run_start_mask(keys)).tolist()
    return zip(
        keys[starts].tolist(),
        (records[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])),
    )


def map_messages(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``df``, passing each row's values as positional arguments."""
    return _map_in_arrow(
        df,
        lambda messages: (row for message in messages for row in func(*message)),
        schema,
    )


def map_groups(
    df: DataFrame,
    bucket: Column,
    partitions: int,
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Repartition ``df`` by ``bucket`` modulo ``partitions``, then group each partition by the first of ``keys``.

    ``func`` receives the group key and an iterator over the rows' other values, sorted by ``keys``, and yields rows.
    """

    def apply_to_groups(messages: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(messages, itemgetter(0)):
            yield from func(key, (message[1:] for message in group))

    keyed_df = df.select(keys[0], *(name for name in df.columns if name != keys[0]))
    partitioned_df = keyed_df.repartitionById(
        partitions, pmod(bucket, lit(partitions)).cast("int")
    )
    return _map_in_arrow(
        partitioned_df.sortWithinPartitions(*keys), apply_to_groups, schema
    )


def _map_in_arrow(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(row)
            n_bytes += _ROW_BYTES + sum(
                memoryview(value).nbytes
                for value in row
                if isinstance(value, _BINARY_TYPES)
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
