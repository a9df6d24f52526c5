"""Helpers for adding columns without colliding with the caller's column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm.words import chunks
from tablewright.workspace import settings

ROW = "_row"
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_tag() -> Column:
    """Return a short hash that distinguishes texts with the same ``doc_id``."""
    return F.hash(col("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for every element of an enclosing array."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns of ``docs`` into one struct and select ``extra_columns`` alongside it."""
    return docs.select(
        struct("*").alias(ROW),
        *[value.alias(name) for name, value in extra_columns.items()],
    )


def unpack_columns(packed: DataFrame, *results: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``results``, replacing columns of the same name."""
    original_names = packed.schema[ROW].dataType.names
    restored = [
        name.lower() if name.lower() in results else col(ROW)[name].alias(name)
        for name in original_names
    ]
    return packed.select(
        *restored,
        *[name for name in results if name not in map(str.lower, original_names)],
    )


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` to ``docs`` as a column."""
    packed = pack_columns(docs, result=result)
    return unpack_columns(
        packed.select(ROW, "result.*"), *packed.schema["result"].dataType.names
    )


def limit_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    return settings(
        spark,
        {
            _BATCH_BYTES_CONF: spark.conf.get(_BATCH_BYTES_CONF, None)
            or str(BATCH_BYTES)
        },
    )


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Apply the ``limit_arrow_batches`` setting for the rest of the session, to cover lazily evaluated results."""
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, None) or BATCH_BYTES
    )


def apply_text_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array | list]], return_type: str
) -> Column:
    """Compute one ``return_type`` value per text with an Arrow UDF. Only the ``text`` column is sent to Python.

    ``func_factory`` runs once per task and returns a function that is called on about a megabyte of text at a time.
    """
    set_arrow_batch_limit(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = func_factory()
        for texts in batches:
            results = [
                pa.array(compute(texts[chunk]), arrow_type) for chunk in chunks(texts)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    return arrow_udf(process_batches, data_type).asNondeterministic()(sanitized_text())
