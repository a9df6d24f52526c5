import random
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm.divergence import compute_source_divergence
from tablewright.llm.queries import source_divergence
from tablewright.llm.sql import SOURCE_DIVERGENCE
from tablewright.llm.term_counts import count_terms
from tests.llm.corpus import make_edge_case_rows, generate_words
from tests.support import assert_same_rows, assert_same_table, run_duckdb_query

WORD_SEPARATORS = [" ", " ", ", ", "-", "7", "\n", "\N{NO-BREAK SPACE}", "\x1c", "😀 "]
CONFLICTING_COLUMNS = ["term", "chunk", "block", "key_0", "n", "p", "value"]
SCHEMA = ", ".join(
    f"{name} string" for name in ["lang", "source", "text", *CONFLICTING_COLUMNS]
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_divergence_audit(rows, min_documents):
    term_freq = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for lang, source, text in rows:
        term_freq[lang or ""][source or ""].update(tokenize(text))
        doc_freq[lang or ""].update(set(tokenize(text)))
    for lang, sources in term_freq.items():
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= min_documents]
        probs = {}
        for name, counts in {**sources, None: sum(sources.values(), Counter())}.items():
            total = sum(counts[term] + 2 for term in vocabulary)
            probs[name] = {
                term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
            }
        for source in sources:
            p = probs[source]
            divergences = {
                name: {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary}
                for name, q in probs.items()
            }
            pairs = [
                (-sum(divergences[other].values()), other)
                for other in sources
                if other != source
            ]
            terms = [
                (-divergences[None][t], t)
                for t in vocabulary
                if sources[source][t] and p[t] > probs[None][t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def make_text():
        words = (
            rng.choice([str, str, str.upper, str.title])(word)
            for word in generate_words(rng, rng.randrange(60))
        )
        return "".join(word + rng.choice(WORD_SEPARATORS) for word in words)

    sources = ["hot"] * 5 + [
        None,
        "",
        "é",
        "z",
        "😀",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "a",
        "b",
    ]
    generated = [
        (rng.choice(["en", "de", None]), rng.choice(sources), make_text())
        for _ in range(400)
    ]
    edge_cases = [("en", source, text) for _, text, source in make_edge_case_rows()]
    ties = [
        ("tie", source, text)
        for source, text in {"a": "x y", "b": "v w", "c": "v w"}.items()
    ] * 3
    no_vocabulary_terms = [
        ("en", "wordless", "12 !"),
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("lone", "a", ""),
    ]
    return [*generated, *edge_cases, *ties, *no_vocabulary_terms]


@pytest.mark.parametrize("block_bytes", [2_000, 16 << 20])
def test_term_counts_match_per_document_tokenization(frame, rows, block_bytes):
    doc_freq, term_freq = Counter(), Counter()
    for _, source, text in rows:
        keys = [(source or "", term) for term in tokenize(text)]
        doc_freq.update(set(keys))
        term_freq.update(keys)
    counts_df = count_terms(
        frame(SCHEMA, *[(*row, *CONFLICTING_COLUMNS) for row in rows]),
        ["source"],
        block_bytes=block_bytes,
    )
    assert_same_rows(
        counts_df, [(*key, doc_freq[key], n) for key, n in term_freq.items()]
    )


def test_divergence_matches_reference(frame, rows):
    docs = frame(SCHEMA, *[(*row, *CONFLICTING_COLUMNS) for row in rows])
    assert_same_rows(
        compute_source_divergence(docs, min_documents=3),
        reference_divergence_audit(rows, 3),
    )


def test_divergence_matches_reference_with_small_tiles(frame, rows, as_if_large):
    docs = frame("lang string, source string, text string", *rows)
    assert_same_rows(
        compute_source_divergence(
            docs, min_documents=3, panel_sources=3, tile_terms=50
        ),
        reference_divergence_audit(rows, 3),
    )


def test_empty_input_returns_no_rows(frame):
    assert compute_source_divergence(frame(SCHEMA)).collect() == []


def test_report_matches_sql_on_sample_documents(spark, data_dir):
    assert_same_table(
        source_divergence(spark, data_dir).toArrow(),
        run_duckdb_query(SOURCE_DIVERGENCE, data_dir),
    )
