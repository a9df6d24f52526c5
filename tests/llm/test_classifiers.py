"""Tests for the toxicity and quality classifiers. The toxic and low-quality examples are synthetic."""

import functools
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.llm.chains import LinearChainCRF
from tablewright.llm.quality import CHARACTER_CLASSES, fit_quality
from tablewright.llm.queries import quality_scores, toxicity_scores
from tablewright.llm.toxicity import UNKNOWN_WORD_PROBABILITY, fit_toxicity
from tablewright.llm.training import sample_training_data
from tablewright.operators.reshape import create_literal_df
from tablewright.workspace import stash
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support import assert_same_rows, shuffle_traffic, values

EXAMPLE_SCHEMA = "text string, label int"


def generate_text_with_phrases(generator, *phrases):
    return " ".join(f"{generate_text(generator, 30)} {phrase}" for phrase in phrases)


def junk(generator):
    return " ".join(f"{word.upper()}$$!" for word in generate_words(generator, 12))


def sentence(generator):
    return generate_text(generator, 12).capitalize() + "."


@pytest.fixture(scope="module")
def toxicity(spark):
    generator = random.Random(4)
    rows = [
        (generate_text_with_phrases(generator, "shut", "up"), 0) for _ in range(400)
    ] + [(None, 0), ("blarg", None), ("blarg", 7)]
    rows += [
        (generate_text_with_phrases(generator, *phrases), 1)
        for phrases in [("shut up", ""), ("blarg shut", "up")] * 40
    ]
    return fit_toxicity(create_literal_df(spark, rows, EXAMPLE_SCHEMA))


@pytest.fixture(scope="module")
def quality(spark):
    generator = random.Random(5)
    rows = [
        ("\n".join((junk, sentence)[n % 2](generator) for _ in range(4)), n % 2)
        for n in range(200)
    ]
    return fit_quality(
        create_literal_df(spark, [*rows, (None, 0), ("x", None)], EXAMPLE_SCHEMA)
    )


def test_learns_toxic_unigram_and_toxic_bigram_of_benign_words(spark, toxicity):
    generator = random.Random(6)
    phrases = [("BLARG!", ""), ("Shut up", ""), ("up", "shut")]
    docs_df = make_documents(
        spark, [generate_text_with_phrases(generator, *pair) for pair in phrases]
    )
    assert [score >= 0.5 for score in values(toxicity.score(docs_df))] == [
        True,
        True,
        False,
    ]
    assert values(toxicity.drop_toxic(docs_df), "doc_id") == [2]


@pytest.mark.parametrize("order", [1, 2])
def test_toxic_stem_flags_unseen_words_but_not_known_benign_words(spark, order):
    generator = random.Random(11)
    rows = [
        (generate_text_with_phrases(generator, "глюмпер" if n < 40 else ""), 0)
        for n in range(400)
    ]
    rows += [(generate_text_with_phrases(generator, f"глюмп{n}"), 1) for n in range(80)]
    model = fit_toxicity(create_literal_df(spark, rows, EXAMPLE_SCHEMA), order)
    docs_df = make_documents(
        spark,
        [
            generate_text_with_phrases(generator, word)
            for word in ("Глюмпище", "глюмпер", "глюмище", "глюм")
        ],
    )
    assert [score >= 0.5 for score in values(model.score(docs_df))] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_word_probabilities_sum_to_one_for_both_classes(spark, order):
    generator = random.Random(7)
    vocabulary = list("abcdef")
    rows = [
        (" ".join(generator.choices(vocabulary[: 5 + n % 2], k=8)), n % 2)
        for n in range(200)
    ]
    get_probabilities = fit_toxicity(
        create_literal_df(spark, rows, EXAMPLE_SCHEMA), order
    ).word_probabilities()
    for context in ("a b", "f f", "never seen"):
        probs = get_probabilities(
            pa.array([f"{context} {word}" for word in [*vocabulary, "unknown"]])
        )[1][2::3]
        num_unknown_words = 1 / UNKNOWN_WORD_PROBABILITY - len(vocabulary)
        assert probs[:-1].sum(axis=0) + num_unknown_words * probs[-1] == pytest.approx(
            [1, 1]
        )


def test_large_corpus_keeps_all_ngrams_meeting_min_document_frequency(spark):
    generator = random.Random(8)
    rows = [(generate_text(generator, 300), 0) for _ in range(3_000)]
    rows += [
        (generate_text_with_phrases(generator, "zorch" if n < 8 else "blarg"), 1)
        for n in range(100)
    ]
    model = fit_toxicity(create_literal_df(spark, rows, EXAMPLE_SCHEMA))
    tokenized_docs = [text.split() for text, _ in rows]
    unigram_counts = Counter(word for tokens in tokenized_docs for word in set(tokens))
    bigram_counts = Counter(
        bigram
        for tokens in tokenized_docs
        for bigram in set(itertools.pairwise([None, *tokens]))
    )
    assert [len(order.ngrams) for order in model.orders] == [
        sum(n >= 3 for n in c.values()) for c in (unigram_counts, bigram_counts)
    ]
    assert (
        values(
            model.score(
                make_documents(spark, [generate_text_with_phrases(generator, "zorch")])
            )
        )[0]
        > 0.9
    )


def build_reference_bigram_model(rows):
    """Build dictionary-based bigram models and return a probability function of ``(previous_word, word, label)``."""
    doc_freq, toxic_doc_freq = Counter(), Counter()
    for text, label in rows:
        tokens = text.split()
        features = {
            *zip(tokens),
            *itertools.pairwise([None, *tokens]),
            *(word[:5] for word in tokens if len(word) >= 5),
        }
        doc_freq.update(features)
        toxic_doc_freq.update(features if label else ())
    ngrams = [key for key in doc_freq if isinstance(key, tuple)]
    counts = Counter(
        {bigram: doc_freq[bigram] for bigram in ngrams if len(bigram) == 2}
    )
    for bigram in list(counts):
        counts[bigram[1:]] += 1 if doc_freq[bigram] >= 3 else doc_freq[bigram]
    vocabulary = [ngram for ngram in ngrams if len(ngram) == 1 and doc_freq[ngram] >= 3]
    base_rate = (sum(toxic_doc_freq[word] for word in vocabulary) + 1) / (
        sum(doc_freq[word] for word in vocabulary) + 2
    )

    @functools.cache
    def get_toxic_rate(key):
        if doc_freq[key] < 3:
            return base_rate
        prior = base_rate if isinstance(key, str) else get_toxic_rate(key[-1][:5])
        if isinstance(key, tuple) and len(key) == 2:
            first_odds, second_odds, base_odds = (
                rate / (1 - rate)
                for rate in (
                    get_toxic_rate(key[:1]),
                    get_toxic_rate(key[1:]),
                    base_rate,
                )
            )
            prior = 1 / (1 + base_odds / first_odds / second_odds)
        outcomes = (
            (toxic_doc_freq[key], prior),
            (doc_freq[key] - toxic_doc_freq[key], 1 - prior),
        )
        g_statistic = 2 * sum(
            n * np.log(n / doc_freq[key] / prob) for n, prob in outcomes if n
        )
        return (
            (toxic_doc_freq[key] + prior) / (doc_freq[key] + 1)
            if g_statistic >= 15
            else prior
        )

    def get_class_rate(key, label):
        return get_toxic_rate(key) if label else 1 - get_toxic_rate(key)

    @functools.cache
    def get_context_weights(context, label):
        continuations = [ngram for ngram in ngrams if ngram[:-1] == context]
        discounted_counts = {
            ngram: counts[ngram] - 0.75
            for ngram in continuations
            if doc_freq[ngram] >= 3
        }
        backoff_mass = (
            sum(counts[ngram] for ngram in continuations)
            - sum(discounted_counts.values())
        ) or 1
        word_weights = {
            ngram[-1]: n * get_class_rate(ngram, label)
            for ngram, n in discounted_counts.items()
        }
        return word_weights, backoff_mass * get_class_rate(context, label)

    def get_probability(previous_word, word, label):
        prob = 1e-7 * get_class_rate(word[:5], label) / get_class_rate((), label)
        for word_weights, backoff_weight in (
            get_context_weights((), label),
            get_context_weights((previous_word,), label),
        ):
            prob = (word_weights.get(word, 0) + backoff_weight * prob) / (
                sum(word_weights.values()) + backoff_weight
            )
        return prob

    return get_probability


def test_evidence_matches_reference_bigram_model(spark):
    generator = random.Random(12)
    rows = [
        (generate_text_with_phrases(generator, "shut", "up"), 0) for _ in range(300)
    ]
    rows += [
        (generate_text_with_phrases(generator, "shut up", f"blarg{n % 30}"), 1)
        for n in range(70)
    ]
    texts = [
        generate_text_with_phrases(generator, phrase)
        for phrase in ("shut up", "blarg1", "blargish", "up shut", "")
    ]
    get_probability = build_reference_bigram_model(rows)
    expected = []
    for text in texts:
        ratios = [
            get_probability(*bigram, 1) / get_probability(*bigram, 0)
            for bigram in itertools.pairwise([None, *text.split()])
        ]
        expected.append(np.log(ratios).sum() / (len(ratios) + 20))
    scored_df = fit_toxicity(create_literal_df(spark, rows, EXAMPLE_SCHEMA)).score(
        make_documents(spark, texts)
    )
    assert values(scored_df, "evidence") == pytest.approx(expected)


def reference_line_features(text):
    lines = text.encode().split(b"\n")
    for index, line in enumerate(lines):
        tokens = re.findall(rb"[a-z0-9\x80-\xff]+", line.lower())
        lengths, num_tokens = list(map(len, tokens)), max(len(tokens), 1)
        ratios = [
            sum(chr(byte) in char_class for byte in line) / (len(line) + 1)
            for char_class in CHARACTER_CLASSES
        ]
        ratios += [
            sum(n <= 3 for n in lengths) / num_tokens,
            sum(n >= 15 for n in lengths) / num_tokens,
        ]
        ratios += [
            sum(a == b for a, b in itertools.pairwise(tokens)) / num_tokens,
            (len(tokens) - len(set(tokens))) / num_tokens,
        ]
        ends_with_punctuation = bool(re.search(rb"""[.!?"']\r?\Z""", line))
        length_features = np.log1p([len(tokens), sum(lengths) / num_tokens])
        yield [
            *ratios,
            *np.sqrt(ratios),
            *length_features,
            ends_with_punctuation,
            line in lines[:index],
        ]


def test_quality_matches_brute_force_reference(spark, quality):
    generator = random.Random(13)
    lines = [
        sentence(generator),
        junk(generator),
        "",
        "the the (end) 42.\r",
        "x" * 20 + " é é",
    ]
    texts = [
        "\n".join(generator.choices(lines, k=num_lines))
        for num_lines in (1, 2, 5, 7, 7)
    ]
    expected = []
    for text in texts:
        features = (
            np.array([*reference_line_features(text)]) - quality.means
        ) / quality.deviations
        padded = np.pad(features, ((1, 1), (0, 0)))
        scores = (
            np.column_stack([features, padded[:-2], padded[2:], np.ones(len(features))])
            @ quality.field.weights
        )
        states = np.array(list(itertools.product((0, 1), repeat=len(features))))
        weights = np.exp(
            states @ scores
            + quality.field.transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        line_lengths = [len(line) + 1 for line in text.encode().split(b"\n")]
        expected.append(
            np.average(weights @ states / weights.sum(), weights=line_lengths)
        )
    assert values(
        quality.score(make_documents(spark, texts)), "quality"
    ) == pytest.approx(expected)


def test_forward_backward_matches_brute_force_enumeration():
    generator = np.random.default_rng(0)
    lengths = np.array([1, 7, 2, 5])
    crf = LinearChainCRF(generator.normal(size=3), generator.normal(size=(2, 2)))
    features = generator.normal(size=(15, 3))
    marginals = []
    transitions = np.zeros(4)
    log_partition = 0.0
    for scores in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        states = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        weights = np.exp(
            states @ scores + crf.transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ states / weights.sum())
        transitions += (
            weights
            @ [np.bincount(2 * row[:-1] + row[1:], minlength=4) for row in states]
            / weights.sum()
        )
        log_partition += np.log(weights.sum())
    posterior = crf.posterior(features, lengths)
    assert [*posterior.marginals, *posterior.transitions.ravel()] == pytest.approx(
        [*marginals, *transitions]
    )
    assert posterior.log_partition == pytest.approx(log_partition)


def test_quality_is_length_weighted_mean_of_line_scores(spark, quality):
    generator = random.Random(9)
    lines = [
        sentence(generator),
        sentence(generator),
        junk(generator),
        junk(generator),
        sentence(generator),
    ]
    (row,) = quality.score(make_documents(spark, ["\n".join(lines)])).collect()
    assert [prob > 0.5 for prob in row.line_quality] == [True, True, False, False, True]
    line_lengths = [len(line.encode()) + 1 for line in lines]
    assert row.quality == pytest.approx(
        np.average(row.line_quality, weights=line_lengths)
    )


def test_scores_every_line_of_long_document(spark, quality):
    generator = random.Random(10)
    (row,) = quality.score(
        make_documents(spark, [(sentence(generator) + "\n") * 50_000 + junk(generator)])
    ).collect()
    assert len(row.line_quality) == 50_001 and row.line_quality[-1] < 0.5 < row.quality


def test_scoring_handles_edge_case_rows_and_empty_input(spark, toxicity, quality):
    for model, score_column in ((toxicity, "toxicity"), (quality, "quality")):
        rows = model.score(make_edge_case_documents(spark)).collect()
        assert_input_preserved(rows)
        assert all(0 <= row[score_column] <= 1 for row in rows)
        assert (
            rows[0][score_column] == rows[1][score_column]
            and rows[5][score_column] == rows[6][score_column]
        )
        assert model.score(make_edge_case_documents(spark).limit(0)).collect() == []


def test_insufficient_training_data_gives_constant_scores(spark, frame):
    docs_df = make_documents(spark, ["some text", None])
    assert values(fit_toxicity(frame(EXAMPLE_SCHEMA)).score(docs_df)) == [0, 0]
    assert values(fit_toxicity(frame(EXAMPLE_SCHEMA, ("a", 1))).score(docs_df)) == [
        1,
        1,
    ]
    assert values(fit_quality(frame(EXAMPLE_SCHEMA)).score(docs_df), "quality") == [
        0.5,
        0.5,
    ]


def test_sample_size_is_capped_per_class(spark):
    examples_df = create_literal_df(
        spark, [(f"{n:099}", int(n < 50)) for n in range(5_000)] * 2, EXAMPLE_SCHEMA
    )
    class_counts = dict(
        sample_training_data(examples_df, 100_000, 0).groupBy("label").count().collect()
    )
    assert class_counts[1] == 50 and 400 < class_counts[0] < 600


def test_sampling_with_labels_table_matches_sampling_joined_input(
    spark, frame, at_any_size
):
    regular_docs_df = frame(
        "doc_id long, text string", *[(n, f"{n % 300:099}") for n in range(100, 600)]
    )
    docs_df = make_edge_case_documents(spark).unionByName(
        regular_docs_df, allowMissingColumns=True
    )
    edge_case_labels = [(6, 0), (6, 1), (None, 1), (590, 7)]
    labels_df = frame(
        "doc_id int, label int",
        *[(n, int(n < 120)) for n in range(550)],
        *edge_case_labels,
    )
    for class_bytes in (10_000, 10**9):
        expected = sample_training_data(
            docs_df.select("doc_id", "text").join(labels_df, "doc_id"), class_bytes, 3
        ).collect()
        assert len(expected) > 40
        assert_same_rows(
            sample_training_data(docs_df, class_bytes, 3, labels_df), expected
        )
    assert sample_training_data(docs_df, 10_000, 3, labels_df.limit(0)).isEmpty()


def test_label_join_avoids_shuffling_text(spark, as_if_large):
    text_expr = "array_join(transform(sequence(1, 40), n -> sha2(concat(id, ':', n), 256)), ' ') AS text"
    docs_df = stash(spark.range(4_000).selectExpr("id AS doc_id", text_expr))
    labels_df = spark.range(4_000).selectExpr("id AS doc_id", "id % 2 AS label")
    with shuffle_traffic(spark) as shuffle_metrics:
        sample = sample_training_data(docs_df, 100_000, 0, labels_df).collect()
    assert 50 < len(sample) < 110 and shuffle_metrics["written"] < 4_000 * 2_600 / 10


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [(quality_scores, "quality", 3, 1, 0.97), (toxicity_scores, "toxic", 5, 0, 0.9)],
)
def test_held_out_accuracy_on_sample_documents(
    spark, larger_data_dir, query, label, folds, fold, accuracy
):
    scored_pdf = query(spark, larger_data_dir).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{larger_data_dir}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy
    assert held_out_pdf.groupby(label).predicted.mean().round().tolist() == [0, 1]


def test_held_out_toxicity_recall_and_false_positive_rate(spark, largest_data_dir):
    scored_pdf = toxicity_scores(spark, largest_data_dir).where("held_out").toPandas()
    positive_rates = (
        scored_pdf.merge(pd.read_parquet(f"{largest_data_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
