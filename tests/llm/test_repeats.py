import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from tablewright.llm.queries import repeated_passages
from tablewright.llm.repeats import remove_repeats, find_shared_passages
from tablewright.llm.sorted_runs import decode_run, encode_run, merge_runs
from tablewright.llm.suffixes import AnchorConfig
from tablewright.llm.words import flat_bytes
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_remove_repeats(texts, length):
    """Return the retained bytes and removed spans of each text after dropping all repeated ``length``-byte windows."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_removed[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
                list(zip(bounds[::2], bounds[1::2])),
            )
        )
    return results


def reference_repeated_passages(rows, length):
    """Yield ``(doc_id, start, end)`` for each word span covered by n-grams shared between distinct ``rows``."""
    words_by_row = {row: tuple((row[1] or "").encode().split()) for row in rows}
    rows_by_ngram = defaultdict(set)
    for row, words in words_by_row.items():
        for start in range(len(words) - length + 1):
            rows_by_ngram[words[start : start + length]].add(row)
    for row, words in words_by_row.items():
        is_shared = np.zeros(len(words), bool)
        for start in range(len(words) - length + 1):
            if len(rows_by_ngram[words[start : start + length]]) > 1:
                is_shared[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(is_shared, prepend=False, append=False)
        ).tolist()
        yield from (
            (row[0], start, end) for start, end in zip(bounds[::2], bounds[1::2])
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([b"\0", b"a", b"b" * 17]), max_size=5).map(
                b"".join
            )
        ),
        max_size=9,
    )
)
def test_merge_runs_yields_sorted_keys_with_common_prefix_lengths(runs):
    encoded = [encode_run((key, key[::-1]) for key in sorted(run)) for run in runs]
    keys = sorted(key for run in runs for key in run)
    expected = [
        (len(os.path.commonprefix([prev, key])), key, key[::-1])
        for prev, key in zip([b"", *keys], keys)
    ]
    assert list(merge_runs([decode_run(run) for run in encoded])) == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=4), st.integers(1, 20))
def test_suffixes_cover_each_window_once_and_equal_windows_share_seed(texts, length):
    config = AnchorConfig(length)
    suffixes = list(config.suffixes(*flat_bytes(pa.array(texts))))
    hot_seeds = config.crowded_seeds([suffix for _, suffix in suffixes], 1)
    windows, seeds = [], defaultdict(set)
    for row, suffix in suffixes:
        for key, prefix, position in config.avoiding(suffix, hot_seeds):
            text = (prefix + key[1:]).decode()
            for start in range(len(text) - length + 1):
                windows.append(
                    (row, position - len(prefix) + start, text[start : start + length])
                )
                seeds[windows[-1][2]].add((config.seed(key), len(prefix) - start))
    expected = [
        (n, i, text[i : i + length])
        for n, text in enumerate(texts)
        for i in range(len(text) - length + 1)
    ]
    assert sorted(windows) == expected and all(
        len(window_seeds) == 1 for window_seeds in seeds.values()
    )


@pytest.mark.parametrize("length", [1, 14, 100, 400])
def test_remove_repeats_matches_brute_force(spark, at_any_size, length):
    rng = random.Random(length)
    passage = generate_text(rng, 200)
    base = generate_text(rng, 600)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(40)]
    texts += [replace_random_words(rng, base, 6) for _ in range(20)] + [
        "q" * length,
        "z" * (length + 1),
        "tick tock " * 150,
    ]
    for _ in range(300):
        start = rng.randrange(300)
        texts.append(
            generate_text(rng, 20)
            + passage[start : start + rng.randrange(600)]
            + generate_text(rng, 5)
        )
    rows = sorted(
        remove_repeats(
            make_documents(spark, texts), length, range_bytes=50_000
        ).collect()
    )
    assert [(row.kept, row.removed) for row in rows] == brute_force_remove_repeats(
        texts, length
    )


def test_removes_repeat_at_min_length_but_not_one_byte_shorter(spark):
    rng = random.Random(1)
    at_min, below_min = (
        bytes(rng.choices(b"abcdefgh", k=size)).decode() for size in (400, 399)
    )
    rows = sorted(
        remove_repeats(
            make_documents(
                spark, [f"1{at_min}2{below_min}3", f"4{below_min}5{at_min}6"]
            )
        ).collect()
    )
    assert [row.kept.decode() for row in rows] == [f"12{below_min}3", f"4{below_min}56"]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = remove_repeats(make_edge_case_documents(spark), 100).collect()
    assert_input_preserved(rows)
    assert [(row.kept, row.removed) for row in rows] == brute_force_remove_repeats(
        [row.text for row in rows], 100
    )
    assert remove_repeats(make_edge_case_documents(spark).limit(0)).collect() == []


def test_report_matches_reference_on_sample_documents(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(removed),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (retained, removed) in zip(
            docs.doc_id, docs.text, brute_force_remove_repeats(docs.text, 400)
        )
    ]
    shared_word_counts = Counter()
    for doc_id, start, end in reference_repeated_passages(
        list(zip(docs.doc_id, docs.text)), 51
    ):
        shared_word_counts[doc_id] += end - start
    expected = [
        (*row, shared_word_counts[row[0]], row[0] in shared_word_counts)
        for row in expected
    ]
    assert (
        sorted(repeated_passages(spark, data_dir).collect()) == expected
        and shared_word_counts
    )


@pytest.mark.parametrize("length", [3, 51])
def test_shared_passages_match_brute_force(frame, length):
    rng = random.Random(length)
    passage = generate_text(rng, 200).split()
    intra_doc = generate_text(rng, 60)
    cross_doc = generate_text(rng, 51)
    texts = [
        f"{intra_doc} x {intra_doc}",
        f"{cross_doc} y {cross_doc}\n{cross_doc}",
        "z " + cross_doc.replace(" ", " \t"),
        None,
        "",
    ]
    texts += [
        "tick tock " * 150,
        "tock tick " * 25,
        "ding " * 300,
        "ding " * 51,
        " ".join(cross_doc.split()[:50]),
    ]
    for _ in range(100):
        excerpt = " ".join(passage[rng.randrange(150) :][: rng.randrange(40, 70)])
        texts.append(
            " ".join(
                [
                    generate_text(rng, 20),
                    *[excerpt] * rng.randint(1, 2),
                    generate_text(rng, 5),
                ]
            )
        )
    duplicate_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 70)
    rows = [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (None, null_id_text),
        (None, f"{null_id_text} more"),
    ]
    passages_df = find_shared_passages(
        frame("doc_id long, text string", *rows), length, range_bytes=20_000
    )
    assert_same_rows(passages_df, reference_repeated_passages(rows, length))


def test_32_bit_hash_collision_does_not_mix_spans_between_texts(spark):
    texts = spark.range(300_000).selectExpr(
        "concat(md5(string(id)), md5(string(-id))) AS text"
    )
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    text_a, text_b = texts_by_hash.where("size(texts) = 2").first().texts
    docs = make_documents(spark, [text_a, text_a, text_b]).withColumn(
        "doc_id", lit(None).cast("long")
    )
    assert sorted(row.kept for row in remove_repeats(docs, 20).collect()) == [
        b"",
        b"",
        text_b.encode(),
    ]
