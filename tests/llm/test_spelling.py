"""Tests for grouping spelling variants. The misspelt words are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.letter_trie import GROUPS, LetterTrie, count_vectors
from tablewright.llm.spelling import group_variants, extract_words
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_variants(occurrences, min_length=7, min_count=2, ratio=10):
    """Yield the expected rows. Words are neighbours if they share a pattern with one optional wildcard character."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    words_by_pattern = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), group in words_by_pattern.items():
        group |= {prefix + suffix} & counts.keys()
        for word in group:
            neighbours[word] |= group - {word}
    best_matches = {
        word: min(matches, key=lambda w: (-counts[w], w))
        for word, matches in neighbours.items()
        if matches
    }
    corrections = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


WORDS = st.lists(
    st.builds(
        "{}{}".format, st.sampled_from(["", "a" * 13]), st.text("abcp😀", max_size=4)
    ),
    min_size=1,
)


@settings(deadline=None)
@given(WORDS, WORDS)
def test_trie_search_finds_exactly_the_pairs_at_edit_distance_one(
    left_words, right_words
):
    tries = [
        LetterTrie(pa.array(words), count_vectors(pa.array(words), np.arange(GROUPS)))
        for words in (left_words, right_words)
    ]
    actual = [pair for batch in tries[0].near_pairs(tries[1]) for pair in zip(*batch)]
    expected = [
        (i, j)
        for i, a in enumerate(left_words)
        for j, b in enumerate(right_words)
        if edit_distance(a, b) == 1
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("task_words", [100_000, 15])
def test_groups_match_reference_regardless_of_trie_partitioning(
    frame, request, task_words
):
    if task_words == 15:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    spellings = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
        for alphabet in ["ab", "abcé😀"] * 700
    }
    occurrences = [
        word
        for word in sorted(spellings)
        for _ in range(rng.choice([1, 2, 2, 4, 4, 9, 20, 45]))
    ]
    words_df = frame(
        "word string, n string, vector string",
        *[(word, "x", "y") for word in [*occurrences, None, None]],
    )
    grouped_df = group_variants(words_df, min_length=3, ratio=2, task_words=task_words)
    assert_same_rows(grouped_df, reference_variants(occurrences, min_length=3, ratio=2))


def test_chains_corrections_breaks_ties_alphabetically_and_compares_long_words_in_full(
    frame,
):
    long_word = "abcdefghij" * 20_000
    counts = {
        "speling": 2,
        "spelling": 20,
        "spellings": 200,
        "spellingz": 200,
        "seplling": 2,
        "smelling": 3,
    }
    counts |= {
        long_word: 20,
        long_word[:150_000] + long_word[150_001:]: 2,
        long_word[:100] + "ba" + long_word[102:]: 2,
    }
    grouped_df = group_variants(frame("word string", *Counter(counts).elements()))
    expected = [
        ("speling", "spelling", "spellings", 2, 1, 20),
        ("spelling", "spellings", "spellings", 20, 4, 200),
        ("spellings", None, "spellings", 200, 2, None),
        ("spellingz", None, "spellingz", 200, 2, None),
        ("seplling", None, "seplling", 2, 0, None),
        ("smelling", None, "smelling", 3, 1, None),
    ]
    assert_same_rows(grouped_df.filter("length(word) < 99"), expected)
    long_words_df = grouped_df.filter("length(word) > 99").selectExpr(
        "length(word)", "length(form)", "n_near"
    )
    assert_same_rows(
        long_words_df, [(200_000, None, 1), (199_999, 200_000, 1), (200_000, None, 0)]
    )


def test_extract_words_preserves_accents_and_lowercases_only_ascii(spark):
    words_df = extract_words(
        make_documents(spark, ["ÉCOLE d'Été a×b łódź x1yz"]), min_length=2
    )
    assert values(words_df) == ["École", "Été", "a×b", "ód", "yz"]


def test_handles_edge_case_rows_and_empty_input(spark):
    words = [
        word
        for _, text, _ in make_edge_case_rows()
        for word in re.findall("[a-zÀ-ÿ]+", text or "")
    ]
    assert_same_rows(
        group_variants(extract_words(make_edge_case_documents(spark)), 4, ratio=2),
        reference_variants(words, 4, ratio=2),
    )
    assert (
        group_variants(
            extract_words(make_edge_case_documents(spark).limit(0))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(extract_words(make_edge_case_documents(spark)), ratio=1)
