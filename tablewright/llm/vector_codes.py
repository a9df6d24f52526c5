"""Int16 vector quantization, which reduces shuffle size when building a nearest-neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.llm.arrays import flatten_list_array
from tablewright.llm.words import flat_bytes

# Maximum number of vectors sampled to estimate the centre and scale.
SAMPLE_VECTORS = 1_024
_MAX_QUANTIZED_VALUE = np.iinfo(np.int16).max
# Scaled vectors are clipped to this magnitude so that squared distances fit in float32.
_MAX_REACH = 1e12


def code_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a code: the quantization step and the components as multiples of it."""
    return np.dtype([("step", "<f4"), ("parts", "<i2", (dimensions,))])


def encode(nodes: DataFrame, num_nodes: int) -> DataFrame:
    """Quantize each vector into a binary ``code``. ``node`` ids range from 0 to ``num_nodes`` - 1.

    All vectors are centred and scaled by the same sample medians, which preserves the ordering of their distances.
    """
    sample = (
        nodes.filter(col("node") % math.ceil(num_nodes / SAMPLE_VECTORS) == 0)
        .select("vector")
        .toArrow()["vector"]
    )
    points = _halve_vectors(sample) if len(sample) else np.zeros((1, 1))
    centre = np.median(points, axis=0)
    scale = np.median(np.abs(points - centre).max(axis=1) / 2) or 1.0

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _halve_vectors(batch["vector"]) - centre
            max_abs = np.abs(centred).max(axis=1)
            codes = np.zeros(len(batch), code_dtype(centred.shape[1]))
            codes["parts"] = np.rint(
                centred
                / np.where(max_abs > 0, max_abs, 1)[:, None]
                * _MAX_QUANTIZED_VALUE
            )
            with np.errstate(over="ignore"):
                codes["step"] = (
                    np.minimum(max_abs / scale, _MAX_REACH) / _MAX_QUANTIZED_VALUE
                )
            yield pa.record_batch(
                {"node": batch["node"], "code": [code.tobytes() for code in codes]}
            )

    return nodes.select("node", "vector").mapInArrow(
        encode_batches, "node long, code binary"
    )


def decode(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary ``codes`` into float32 vectors."""
    return decode_records(code_records(codes))


def code_records(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View binary ``codes`` as a structured array of ``code_dtype`` records."""
    data = flat_bytes(
        codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    )[0]
    return data.view(
        code_dtype((len(data) // len(codes) - code_dtype(0).itemsize) // 2)
    )


def decode_records(records: np.ndarray) -> np.ndarray:
    """Decode a ``code_dtype`` array of any shape into float32 vectors."""
    return records["parts"] * records["step"][..., None]


def _halve_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a float64 matrix, halved so that subtracting them cannot overflow."""
    return (
        flatten_list_array(vectors)[1].reshape(len(vectors), -1).astype(np.float64) / 2
    )
