"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Line features are structural rather than lexical, so one model works across many languages. The CRF uses the current,
previous and next line. A document's quality is the expected fraction of its length that is in good lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tablewright.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    explode_indices,
    first_occurrence_mask,
    flatten_list_array,
    to_list_array,
)
from tablewright.llm.chains import LinearChainCRF, fit_crf
from tablewright.llm.columns import apply_text_udf, with_struct_fields
from tablewright.llm.training import sample_training_data
from tablewright.llm.words import TokenizedTexts, hash_spans, terminated_bytes

# Character classes whose per-line ratios are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
SENTENCE_ENDS = ".!?\"'"
FEATURES_PER_LINE = 2 * (len(CHARACTER_CLASSES) + 4) + 4
# Lines per training sequence, and bytes to sample per requested line.
CHAIN_LINES = 64
BYTES_PER_LINE = 128


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte length of each line, and the line count of each text."""
    data, offsets = terminated_bytes(texts)
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    line_sizes = ends - starts
    lines_per_text = np.diff(np.searchsorted(ends, offsets))

    def in_charset(charset: str, values: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            values.tobytes().translate(
                bytes(chr(code) in charset for code in range(256))
            ),
            bool,
        )

    words = TokenizedTexts.of(texts, ascii_only=True)
    word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    (line_ids, positions), hashes, word_sizes = (
        explode_indices(word_counts),
        words.hashes(),
        words.ends - words.starts,
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, values, len(ends)) / np.maximum(word_counts, 1)

    ratios = [
        np.add.reduceat(in_charset(chars, data), starts, dtype=np.int32)
        / (line_sizes + 1)
        for chars in CHARACTER_CLASSES
    ]
    ratios += [
        mean_per_line(word_sizes <= 3),
        mean_per_line(word_sizes >= 15),
        mean_per_line(~run_start_mask(hashes) & (positions > 0)),
        mean_per_line(~first_occurrence_mask(line_ids, hashes)),
    ]
    extra_features = [
        np.log1p(word_counts),
        np.log1p(mean_per_line(word_sizes)),
        in_charset(SENTENCE_ENDS, data[ends - 1 - (data[ends - 1] == ord("\r"))]),
        ~first_occurrence_mask(
            explode_indices(lines_per_text)[0], hash_spans(data, starts, ends)
        ),
    ]
    return (
        np.column_stack([*ratios, *np.sqrt(ratios), *extra_features]),
        line_sizes,
        lines_per_text,
    )


def _add_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features, zero-padded at sequence boundaries, and a bias term."""
    sequence_ids, positions = explode_indices(lengths)
    prev_features = np.roll(features, 1, axis=0) * (positions > 0)[:, None]
    next_features = (
        np.roll(features, -1, axis=0) * (positions < lengths[sequence_ids] - 1)[:, None]
    )
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, where state 1 is a good line, and the statistics used to standardize its features."""

    field: LinearChainCRF
    means: np.ndarray
    deviations: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``line_quality``, each line's probability of being good, and ``quality``, their length-weighted mean.

        Lines are split on line feeds and weighted by byte length plus one. Null or empty text counts as one empty line.
        Existing columns with either name are overwritten.
        """
        return with_struct_fields(
            docs,
            apply_text_udf(
                lambda: self._score,
                "struct<quality: double, line_quality: array<double>>",
            ),
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        features, line_sizes, lengths = line_features(texts)
        inputs = _add_context_features(
            (features - self.means) / self.deviations, lengths
        )
        probs = self.field.posterior(inputs, lengths).marginals
        doc_indices = explode_indices(lengths)[0]
        quality = np.bincount(doc_indices, probs * (line_sizes + 1)) / np.bincount(
            doc_indices, line_sizes + 1
        )
        return pa.StructArray.from_arrays(
            [quality, to_list_array(sizes_to_offsets(lengths), probs)],
            ["quality", "line_quality"],
        )


def fit_quality(
    examples: DataFrame,
    max_lines: int = 50_000,
    seed: int = 0,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Train a quality model on the rows of ``examples`` whose ``label`` is 1 (good) or 0 (bad).

    Spark extracts line features from a random sample of the texts, and the CRF is fitted on at most ``max_lines``
    lines. Near-duplicates of a ``text`` count roughly once. Each line inherits its document's label. Documents are
    concatenated so that the CRF also sees transitions between good and bad lines. Without examples, every text scores
    0.5. ``labels`` may also be passed as a separate table; see ``sample_training_data``.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, _, lengths = line_features(texts)
        lines = to_list_array(
            np.arange(len(features) + 1) * FEATURES_PER_LINE,
            features.astype(np.float32).ravel(),
        )
        return to_list_array(sizes_to_offsets(lengths), lines)

    sample = sample_training_data(examples, max_lines * BYTES_PER_LINE, seed, labels)
    features_df = sample.select(
        "draw",
        "label",
        apply_text_udf(lambda: featurize, "array<array<float>>").alias("lines"),
    )
    lines = features_df.select(
        "draw", "label", posexplode("lines").alias("line", "features")
    )
    lines = lines.orderBy("draw", "label", "line").limit(max_lines).toArrow()

    features = (
        flatten_list_array(lines["features"])[1]
        .astype(float)
        .reshape(-1, FEATURES_PER_LINE)
    )
    scaling_data = features if len(features) else np.zeros((1, FEATURES_PER_LINE))
    means = scaling_data.mean(axis=0)
    deviations = np.maximum(scaling_data.std(axis=0), 0.05)
    lengths = np.bincount(np.arange(len(features)) // CHAIN_LINES)
    inputs = _add_context_features((features - means) / deviations, lengths)
    return QualityModel(
        fit_crf(inputs, lines["label"].to_numpy(), lengths), means, deviations
    )
