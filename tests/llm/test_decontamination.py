import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.llm.decontamination import WEIGHT_TABLE_BITS, ContaminationDetector
from tablewright.llm.queries import benchmark_contamination
from tablewright.llm.simhash import MultiIndexHashTable, WindowHasher
from tablewright.llm.words import TokenizedTexts
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    shingle_set,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("width", [1, 20, 5_000])
def test_sliding_fingerprints_match_per_window_simhash(width):
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=9_000, dtype=np.uint64)
    weights = rng.integers(1, 9, 9_000, np.uint8)
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    fingerprints = WindowHasher(hashes, weights, width).fingerprints(width)
    assert len(fingerprints) == 9_001 - width
    for start in range(0, len(fingerprints), 97):
        assert (
            fingerprints[start]
            == np.packbits(votes[start : start + width].sum(axis=0) > 0).view(
                np.uint64
            )[0]
        )


@pytest.mark.parametrize("radius", [0, 3, 8, 11, 13])
def test_index_search_is_exact_within_hamming_radius(radius):
    rng = random.Random(1)
    indexed = [rng.getrandbits(64) for _ in range(100)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for value in indexed
        for flips in range(16)
    ]
    expected = {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert (
        MultiIndexHashTable(np.array(indexed, np.uint64), radius).search(
            np.array(probes, np.uint64)
        )
        == expected
    )


@pytest.mark.parametrize("batch_bytes", [32 << 20, 100_000])
def test_detects_verbatim_items_of_any_length_at_correct_offset(
    spark, frame, batch_bytes
):
    rng = random.Random(2)
    items = [generate_text(rng, size) for size in range(5, 200, 4)]
    offsets = [0, *[rng.randrange(3_000) for _ in items[1:]]]
    texts = [
        f"{generate_text(rng, n)} “{item.upper()}” {generate_text(rng, n % 3)}"
        for n, item in zip(offsets, items)
    ]
    docs = make_documents(spark, texts + [generate_text(rng, 500) for _ in range(20)])
    leaks = ContaminationDetector(
        frame(BENCHMARK_SCHEMA, *enumerate(items)), batch_bytes=batch_bytes
    ).leaks(docs)
    assert sorted(leaks.collect()) == [
        (n, n, 1.0, offset) for n, offset in enumerate(offsets)
    ]


def test_scans_documents_once_for_large_benchmark(spark):
    rng = random.Random(9)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(rng, rng.randrange(20, 80)) for _ in range(20_000)]
    texts = [
        f"{generate_text(rng, 30)} {item} {generate_text(rng, 30)}"
        for item in items[::500]
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, texts)
    benchmark = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": items})
    )
    leaks = (
        ContaminationDetector(benchmark)
        .leaks(docs.mapInArrow(count_rows, docs.schema))
        .collect()
    )
    assert sorted(leaks) == [
        (n, 500 * n, 1.0, 30) for n in range(len(texts))
    ] and rows_read.value == len(texts)


def test_detects_edited_items_but_not_half_items(spark, frame):
    rng = random.Random(3)
    items = [generate_text(rng, 50) for _ in range(40)]
    texts = [
        f"{generate_text(rng, 40)} {replace_random_words(rng, item, 1)} {generate_text(rng, 40)}"
        for item in items
    ]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    detector = ContaminationDetector(frame(BENCHMARK_SCHEMA, *enumerate(items)))
    leaks = detector.leaks(make_documents(spark, texts + halves).coalesce(1)).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (n, n) for n in range(40)
    ]
    assert all(0.8 <= leak.similarity < 1 for leak in leaks)


def reference_leak_scores(texts, items):
    """Yield (index, best window cosine similarity) for each aligned text/item pair that scores at least 0.8."""
    vocabulary = sorted({word for text in (*texts, *items) for word in text})
    buckets = dict(
        zip(
            vocabulary,
            (
                TokenizedTexts.of(pa.array(vocabulary)).hashes()
                >> 64 - WEIGHT_TABLE_BITS
            ).tolist(),
        )
    )
    doc_freq = Counter(buckets[word] for item in items for word in set(item))

    def weight_shingles(words):
        weights = [
            min(
                max(
                    round(math.log2((len(items) + 1) / doc_freq.get(buckets[word], 1))),
                    1,
                ),
                8,
            )
            for word in words
        ]
        shingles = Counter()
        for start in range(len(words) - 4):
            shingles[tuple(words[start : start + 5])] += sum(weights[start : start + 5])
        return shingles

    for index, (text, item) in enumerate(zip(texts, items)):
        item_vec, starts = weight_shingles(item), range(
            max(len(text) - len(item), 0) + 1
        )
        windows = [weight_shingles(text[start : start + len(item)]) for start in starts]
        best = max(
            sum(n * item_vec[key] for key, n in vec.items()) / math.hypot(*vec.values())
            for vec in windows
        )
        if (similarity := best / math.hypot(*item_vec.values())) >= 0.8:
            yield index, similarity


EDITS = {
    "a sixth cut": lambda item: item[: -len(item) // 6],
    "a third cut": lambda item: item[len(item) * 3 // 10 :],
    "inserted": lambda item: [*item[:20], "new1", "new2", "new3", *item[20:]],
    "replaced": lambda item: [*item[:9], "new1", *item[10:30], "new2", *item[31:]],
}


@pytest.mark.parametrize(
    ("edit", "context"),
    [*zip(EDITS, (30, 0, 30, 30)), ("inserted", 0), ("replaced", 1)],
)
def test_recall_near_threshold_against_brute_force(spark, frame, edit, context):
    rng = random.Random(6)
    items = [generate_words(rng, rng.randrange(40, 70)) for _ in range(200)]
    texts = [
        generate_words(rng, context) + EDITS[edit](item) + generate_words(rng, context)
        for item in items
    ]
    detector = ContaminationDetector(
        frame(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    )
    leaks = detector.leaks(make_documents(spark, list(map(" ".join, texts)))).collect()
    actual = {leak.doc_id: leak.similarity for leak in leaks}
    expected = dict(reference_leak_scores(texts, items))
    assert all(
        similarity == pytest.approx(expected.get(doc_id))
        for doc_id, similarity in actual.items()
    )
    assert len(actual.keys() & expected) >= 0.9 * len(expected) > 50, (
        len(actual),
        len(expected),
    )


def test_items_shorter_than_a_shingle_match_verbatim(spark, frame):
    detector = ContaminationDetector(
        frame(BENCHMARK_SCHEMA, (1, "Zebra?"), (2, "two plus two"))
    )
    leaks = detector.leaks(
        make_documents(
            spark, ["zebra", "is two plus two, zebra", "two plus", "two two plus"]
        )
    )
    assert sorted(leaks.collect()) == [(0, 1, 1.0, 0), (1, 1, 1.0, 4), (1, 2, 1.0, 1)]


def test_downweights_template_shared_by_all_items(spark, frame):
    rng = random.Random(4)
    template = generate_text(rng, 60)
    benchmark = frame(
        BENCHMARK_SCHEMA,
        *[(n, f"{template} {generate_text(rng, 10)}") for n in range(100)],
    )
    assert (
        ContaminationDetector(benchmark)
        .leaks(make_documents(spark, [f"{template} {generate_text(rng, 10)}"]))
        .collect()
        == []
    )


def test_drop_contaminated_avoids_join_and_shuffle_with_many_leaks(
    spark, frame, as_if_large
):
    item = generate_text(random.Random(5), 30)
    clean_df = ContaminationDetector(
        frame(BENCHMARK_SCHEMA, (1, item))
    ).drop_contaminated(make_documents(spark, [item] * 50 + ["other"]))
    assert clean_df.collect() == [(50, "other")]
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "Join" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("batch_bytes", [32 << 20, 15_000])
def test_handles_edge_case_rows_and_empty_input(spark, frame, at_any_size, batch_bytes):
    docs = make_edge_case_documents(spark)
    texts = [row[1] for row in make_edge_case_rows()]
    suffix = " ".join(texts[3].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "absent"),
        (4, texts[5]),
        (4, texts[5]),
        (5, texts[5]),
        (6, texts[7]),
        (7, suffix),
    ]
    detector = ContaminationDetector(
        frame(BENCHMARK_SCHEMA, *items, (None, texts[9])), batch_bytes=batch_bytes
    )
    rows = detector.mark_contaminated(docs).collect()
    assert_input_preserved(rows)
    flagged = sorted(
        ((row.doc_id, row.n_items, row.item_id) for row in rows if row.contaminated),
        key=repr,
    )
    assert flagged == [(4, 1, 7), (6, 2, 4), (6, 2, 4), (7, 1, 6), (None, 1, None)]
    assert detector.drop_contaminated(docs).count() == 6
    assert ContaminationDetector(frame(BENCHMARK_SCHEMA)).leaks(docs).isEmpty()
    assert detector.leaks(docs.limit(0)).isEmpty()


def test_flags_match_shingle_containment_on_sample_documents(spark, larger_data_dir):
    docs, items = (
        pd.read_parquet(f"{larger_data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    item_shingles = [shingle_set(text) for text in items.text]
    contains_item = docs.text.map(shingle_set).map(
        lambda doc: any(len(doc & item) >= 0.8 * len(item) for item in item_shingles)
    )
    flagged = {
        row.doc_id
        for row in benchmark_contamination(spark, larger_data_dir).collect()
        if row.contaminated
    }
    assert flagged == set(docs.doc_id[contains_item]) != set()
