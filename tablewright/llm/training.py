"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, struct, xxhash64

from tablewright.llm.columns import apply_text_udf, sanitized_text
from tablewright.llm.words import shingles
from tablewright.operators.joins import lookup, lookup_large_rows
from tablewright.workspace import stash

SHINGLE_WORDS = 5
_HASH_RANGE = 1 << 40


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_data(
    examples: DataFrame,
    bytes_per_class: int,
    seed: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Downsample ``text`` and ``label`` rows to about ``bytes_per_class`` of text for each label (0 and 1).

    The ``draw`` column holds each row's sampling value. It is derived from a hash of the text, so reruns are
    deterministic. Texts are deduplicated by label and MinHash, so that the classifier does not learn the wording of a
    heavily duplicated text as a feature of its class.

    If ``labels`` (``doc_id``, ``label``) is given, ``examples`` needs only ``doc_id`` and ``text``, and the sample is
    taken from their join. Sampling uses only hashes and sizes, which avoids shuffling the texts for the join.
    """
    text = sanitized_text().alias("text")
    digest = xxhash64(lit(seed), "text")
    metadata_cols = {"digest": digest, "size": octet_length("text") + 1}
    if labels is None:
        sampled = _downsample_by_class(
            _filter_valid_labels(examples, text).withColumns(metadata_cols),
            bytes_per_class,
        )
    else:
        texts = examples.select("doc_id", text)
        valid_labels = _filter_valid_labels(labels, "doc_id").distinct()
        candidates = stash(
            lookup(
                texts.withColumns(metadata_cols).drop("text"), valid_labels, "doc_id"
            ),
            "tickets",
        )
        sampled_ids = (
            _downsample_by_class(candidates, bytes_per_class)
            .groupBy("label", "digest", "draw")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        sampled = lookup_large_rows(
            texts, stash(sampled_ids, "winners"), ["doc_id"]
        ).filter(digest == col("digest"))
    sampled = sampled.withColumn("family", apply_text_udf(lambda: _min_hash, "long"))
    return (
        sampled.groupBy("label", "family")
        .agg(F.min(struct("draw", "text")).alias("it"))
        .select("label", "it.*")
    )


def _filter_valid_labels(df: DataFrame, extra_col: Column | str) -> DataFrame:
    return df.select(extra_col, col("label").try_cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )


def _downsample_by_class(df: DataFrame, bytes_per_class: int) -> DataFrame:
    """Sample rows by ``digest`` to reduce each class's total ``size`` to about ``bytes_per_class``."""
    class_sizes = dict(df.groupBy("label").agg(F.sum("size")).collect())
    fractions = [
        min(bytes_per_class / class_sizes.get(label, 1), 1.0) for label in (0, 1)
    ]
    sampling_value = (
        pmod("digest", lit(_HASH_RANGE)) / _HASH_RANGE / lit(fractions)[col("label")]
    )
    return df.withColumn("draw", sampling_value).filter("draw < 1")


def _min_hash(texts: pa.Array) -> np.ndarray:
    text_indices, hashes = shingles(texts, SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return min_hashes
