"""Score toxicity with two Kneser-Ney language models, one for toxic and one for non-toxic text.

A text's evidence is its per-word log-likelihood ratio. Independently trained models would differ by chance on every
word, and that noise would mask the few informative words, so the models pool their counts. An n-gram's count is split
by its observed class proportions only if they differ significantly from those predicted by its lower-order n-grams;
otherwise the predicted proportions are used. The backoff mass is pooled in the same way.
Rare and out-of-vocabulary words back off to their stem, so unseen variants of a known insult still carry signal.
Each n-gram and stem is counted once per document to limit the influence of any single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, when

from tablewright.llm.arrays import explode_indices, first_occurrence_mask
from tablewright.llm.columns import pack_columns, apply_text_udf, unpack_columns
from tablewright.llm.optimize import minimize, sigmoid
from tablewright.llm.training import sample_training_data
from tablewright.llm.words import TokenizedTexts, chunks, hash_sequences, ngram_columns
from tablewright.workspace import (
    eager_shuffle_cleanup,
    repartition_for_parallelism,
    stash,
    step,
    run_concurrently,
)

DISCOUNT = 0.75
# Minimum G-test statistic for an n-gram to use its observed class proportions (p-value of about 0.0001).
SIGNIFICANCE_THRESHOLD = 15.0
# Base probability of an out-of-vocabulary word.
UNKNOWN_WORD_PROBABILITY = 1e-7
# Length of the prefix used as a language-independent stem. Shorter words have no stem.
STEM_LETTERS = 5
# Smoothing term added to each text's word count, so that one word cannot give a very short text an extreme score.
EXTRA_LENGTH = 20


class _NgramTable(NamedTuple):
    """Parameters for one n-gram order. Each table has non-toxic and toxic columns, and a last row for unknown keys."""

    ngrams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, lowest order first, and the logistic calibration that maps evidence to a score.

    ``unknown`` holds both models' out-of-vocabulary probabilities: one row per entry in ``stems``, plus a default row.
    """

    orders: Sequence[_NgramTable]
    stems: np.ndarray
    unknown: np.ndarray
    slope: float = 0.0
    intercept: float = -np.inf

    def word_probabilities(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps texts to each word's text index and its probability under both models."""
        indexed_orders = [
            (pd.Index(order.ngrams), pd.Index(order.contexts), order)
            for order in self.orders
        ]
        stem_index = pd.Index(self.stems)

        def compute_probabilities(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            text_ids, stems, columns = _extract_ngrams(texts, len(indexed_orders))
            probs = self.unknown.take(stem_index.get_indexer(stems), axis=0)
            for length, (ngrams, contexts, order) in enumerate(indexed_orders, 1):
                ngram_ids = ngrams.get_indexer(
                    hash_sequences(columns[-length:], len(text_ids))
                )
                context_ids = contexts.get_indexer(
                    hash_sequences(
                        columns[-length:-1], len(text_ids) if length > 1 else 1
                    )
                )
                probs = (
                    order.discounted.take(ngram_ids, axis=0)
                    + order.backoff.take(context_ids, axis=0) * probs
                )
            return text_ids, probs

        return compute_probabilities

    def evidence(self) -> Column:
        """Return the per-word log-likelihood ratio of ``text``, toxic versus non-toxic."""

        def make_scorer() -> Callable[[pa.Array], np.ndarray]:
            compute_probabilities = self.word_probabilities()

            def compute_evidence(texts: pa.Array) -> np.ndarray:
                text_ids, probs = compute_probabilities(texts)
                log_ratios = np.bincount(
                    text_ids, np.log(probs[:, 1] / probs[:, 0]), len(texts)
                )
                return log_ratios / (
                    np.bincount(text_ids, minlength=len(texts)) + EXTRA_LENGTH
                )

            return compute_evidence

        return apply_text_udf(make_scorer, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``evidence`` (0 if the text is null or has no words) and a ``toxicity`` score between 0 and 1.

        Existing columns with those names are replaced.
        """
        toxicity = 1 / (1 + exp(-(self.slope * col("evidence") + self.intercept)))
        return unpack_columns(
            pack_columns(docs, evidence=self.evidence()).withColumn(
                "toxicity", toxicity
            ),
            "evidence",
            "toxicity",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows with toxicity below ``threshold``, leaving their columns unchanged.

        Texts that are null or have no words get zero evidence, and are kept unless most zero-evidence examples were toxic.
        """
        return docs.where(
            self.slope * self.evidence() + self.intercept
            < float(np.log(threshold / (1 - threshold)))
        )


def fit_toxicity(
    examples: DataFrame,
    order: int = 2,
    class_bytes: int = 128 << 20,
    min_count: int = 3,
    seed: int = 0,
    labels: DataFrame | None = None,
) -> ToxicityModel:
    """Train on the ``text`` of ``examples`` with ``label`` 1 (toxic) or 0. Near-duplicates count roughly once.

    Each class is downsampled to about ``class_bytes`` of text before counting in Spark, which is the only bound on
    model size. Every n-gram in at least ``min_count`` documents is kept regardless of corpus size, and counts of rarer
    ones go to the backoff mass. Every text scores 0 if there are no toxic examples, and 1 if there are only toxic
    examples. ``labels`` may also be passed as a separate DataFrame; see ``sample_training_data``.
    """
    spark = examples.sparkSession
    with step(spark), eager_shuffle_cleanup(spark):
        sample = repartition_for_parallelism(
            stash(sample_training_data(examples, class_bytes, seed, labels), "sample")
        )
        model = _estimate_model(
            *_collect_ngram_tables(_document_counts(sample, order), order, min_count)
        )
        # Evidence is a mean of bounded terms, so rounding bounds the number of distinct values to collect.
        rounded = sample.select(F.round(model.evidence(), 3).alias("evidence"), "label")
        histogram = rounded.groupBy("evidence", "label").count()
        return _calibrate_model(
            model, *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )


def _word_column_names(order: int) -> list[str]:
    return [f"back_{lag}" for lag in range(order - 1, -1, -1)]


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each word's text index, stem hash (0 if none), and the n-gram ending at it as one array per position."""
    words = TokenizedTexts.of(texts)
    text_ids, positions = explode_indices(np.diff(words.bounds))
    stems = words.stem_hashes(STEM_LETTERS).astype(np.int32)
    hashes = words.hashes().astype(np.int32)
    return text_ids, stems, ngram_columns(hashes, positions, order)


def _document_counts(sample: DataFrame, order: int) -> DataFrame:
    """Count total ``documents`` and ``toxic`` documents per n-gram up to ``order``. Unused word columns are null.

    Unigram rows include their ``stem``. Rows whose word columns are all null hold the counts for the stem itself.
    """
    word_cols = _word_column_names(order)
    fields = [*word_cols, "stem", "label"]

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
        ):
            text_ids, stems, columns = _extract_ngrams(rows["text"], order)
            for length in range(order + 1):
                words = columns[order - length :]
                is_first = first_occurrence_mask(
                    text_ids, hash_sequences(words or [stems], len(text_ids))
                )
                labels = rows["label"].to_numpy()[text_ids[is_first]]
                nulls = pa.nulls(len(labels), pa.int32())
                ngram = [nulls] * (order - length) + [word[is_first] for word in words]
                yield pa.record_batch(
                    [*ngram, stems[is_first] if length <= 1 else nulls, labels], fields
                )

    occurrences = sample.select("text", "label").mapInArrow(
        extract_occurrences, ", ".join(f"{name} int" for name in fields)
    )
    aggregates = count("*").alias("documents"), F.sum("label").alias("toxic")
    return stash(occurrences.groupBy(*word_cols, "stem").agg(*aggregates), "ngrams")


def _collect_ngram_tables(
    counts: DataFrame, order: int, min_count: int
) -> tuple[pa.Table, list[list[pa.Table]]]:
    """Collect frequent stems and, by ascending order, n-grams with their Kneser-Ney ``count`` and context totals."""
    word_cols = _word_column_names(order)
    ngram_length = sum(col(name).isNotNull().cast("int") for name in word_cols)
    aggregates = [
        F.min("stem").alias("stem"),
        *[F.sum(name).alias(name) for name in ("count", "documents", "toxic")],
    ]
    ngrams = counts.where(ngram_length == order).withColumn("count", col("documents"))
    if order == 1:
        # Words with colliding hashes may have different stems.
        ngrams = ngrams.groupBy(*word_cols).agg(*aggregates)
    is_frequent = col("documents") >= min_count
    tables = []
    for length in range(order, 0, -1):
        key_cols = word_cols[-length:]
        contexts = ngrams.groupBy(*key_cols[:-1]).agg(
            F.sum("count").alias("count"), F.max(is_frequent).alias("used")
        )
        tables.append(
            run_concurrently(
                counts.sparkSession,
                ngrams.where(is_frequent).toArrow,
                contexts.where("used").toArrow,
            )
        )
        if length > 1:
            # A retained n-gram adds 1 to its suffix's continuation count; a pruned n-gram adds its full count.
            suffixes = ngrams.select(
                *key_cols[1:],
                when(is_frequent, 1).otherwise(col("count")).alias("count"),
            )
            lower_order = suffixes.unionByName(
                counts.where(ngram_length == length - 1), allowMissingColumns=True
            )
            ngrams = stash(
                lower_order.groupBy(*key_cols[1:]).agg(*aggregates), "ngrams"
            )
    return (
        counts.where((ngram_length == 0) & (col("stem") != 0) & is_frequent).toArrow(),
        tables[::-1],
    )


def _hash_ngram_keys(table: pa.Table, word_cols: Sequence[str]) -> np.ndarray:
    return hash_sequences([table[name].to_numpy() for name in word_cols], len(table))


def _toxic_shares(
    n_documents: np.ndarray, n_toxic: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return each n-gram's smoothed toxic share, or ``expected`` if a G-test finds no significant difference."""
    observed = np.clip(n_toxic / n_documents, 1e-12, 1 - 1e-12)
    g_stat = 2 * (
        n_toxic * np.log(observed / expected)
        + (n_documents - n_toxic) * np.log((1 - observed) / (1 - expected))
    )
    return np.where(
        g_stat >= SIGNIFICANCE_THRESHOLD,
        (n_toxic + expected) / (n_documents + 1),
        expected,
    )


def _estimate_model(
    stems: pa.Table, tables: Sequence[Sequence[pa.Table]]
) -> ToxicityModel:
    unigrams = tables[0][0]
    prior = (unigrams["toxic"].to_numpy().sum() + 1) / (
        unigrams["documents"].to_numpy().sum() + 2
    )
    orders = []
    odds_by_order = [pd.Series(prior / (1 - prior), hash_sequences([], 1))]
    stem_shares = _toxic_shares(
        stems["documents"].to_numpy(), stems["toxic"].to_numpy(), prior
    )
    stem_shares = pd.Series(stem_shares, stems["stem"].to_numpy())[
        stem_shares != prior
    ].sort_index()

    def get_odds(table: pa.Table, word_cols: Sequence[str]) -> np.ndarray:
        return (
            odds_by_order[len(word_cols)]
            .reindex(
                _hash_ngram_keys(table, word_cols), fill_value=odds_by_order[0].item()
            )
            .to_numpy()
        )

    for length, (ngrams, contexts) in enumerate(tables, 1):
        word_cols = _word_column_names(length)
        ngrams = ngrams.sort_by([(name, "ascending") for name in word_cols])
        keys = _hash_ngram_keys(ngrams, word_cols)
        context_keys = _hash_ngram_keys(contexts, word_cols[:-1])
        odds = (
            get_odds(ngrams, word_cols[:-1])
            * get_odds(ngrams, word_cols[1:])
            / get_odds(ngrams, word_cols[1:-1])
        )
        expected = (
            stem_shares.reindex(ngrams["stem"].to_numpy(), fill_value=prior)
            if length == 1
            else odds / (1 + odds)
        )
        expected = np.clip(np.asarray(expected), 1e-9, 1 - 1e-9)
        shares = _toxic_shares(
            ngrams["documents"].to_numpy(), ngrams["toxic"].to_numpy(), expected
        )
        odds_by_order.append(pd.Series(shares / (1 - shares), keys))

        context_ids = pd.Index(context_keys).get_indexer(
            _hash_ngram_keys(ngrams, word_cols[:-1])
        )
        discounted = ngrams["count"].to_numpy() - DISCOUNT
        backoff_mass = contexts["count"].to_numpy() - np.bincount(
            context_ids, discounted, len(contexts)
        )
        class_counts = discounted[:, None] * np.column_stack([1 - shares, shares])
        odds = get_odds(contexts, word_cols[:-1])
        class_backoff = (
            np.column_stack([backoff_mass, backoff_mass * odds]) / (1 + odds)[:, None]
        )
        totals = class_backoff.copy()
        np.add.at(totals, context_ids, class_counts)
        orders.append(
            _NgramTable(
                keys,
                np.vstack([class_counts / totals[context_ids], [0, 0]]),
                context_keys,
                np.vstack([class_backoff / totals, [1, 1]]),
            )
        )
    shares = np.append(stem_shares, prior)
    unknown_probs = UNKNOWN_WORD_PROBABILITY * np.column_stack(
        [(1 - shares) / (1 - prior), shares / prior]
    )
    return ToxicityModel(orders, stem_shares.index.to_numpy(), unknown_probs)


def _calibrate_model(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> ToxicityModel:
    if labels.all() or not labels.any():
        return replace(model, intercept=np.inf if labels.any() else -np.inf)
    scale = np.sqrt(np.average(evidence**2, weights=counts)) or 1.0
    features = np.column_stack([evidence / scale, np.ones(len(evidence))])
    # A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    penalty = np.array([0.01, 0.0])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            counts @ (np.logaddexp(0, logits) - labels * logits) + penalty @ weights**2
        )
        return (
            loss,
            features.T @ (counts * (sigmoid(logits) - labels)) + 2 * penalty * weights,
        )

    slope, intercept = minimize(loss_and_gradient, np.zeros(2))
    return replace(model, slope=float(slope / scale), intercept=float(intercept))
