import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tablewright.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from tablewright.llm.queries import source_mix, standard_mix
from tests.llm.corpus import (
    assert_input_preserved,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def get_sampled_by_source(rows):
    sampled = Counter()
    for row in rows:
        sampled[row.source] += row.taken
    return sampled


def test_weights_cycle_in_code_point_order_with_nulls_last(frame):
    weights = assign_cyclic_weights(
        frame("source string", "b", None, "a", "Z", "é", "a"), (5, 2, 1)
    )
    assert dict(weights.collect()) == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(frame, at_any_size):
    sizes = {"a": 10, "b": 60, "c": 130, "unweighted": 40}
    rows = [
        (f"{source}{n}", 10, source)
        for source, count in sizes.items()
        for n in range(count)
    ]
    weights = frame(
        "source string, weight double",
        ("a", 5.0),
        ("b", 2.0),
        ("c", 1.0),
        ("absent", 9.0),
    )
    plan_rows = plan_mix(
        frame("doc_id string, n int, source string", *rows),
        weights,
        1.2514,
        2,
        col("n"),
    ).collect()
    # Of the 3003.36-token budget, a is capped at 200; b would then get 1869 but is capped at 1200; c gets the rest.
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx(
        {"a": 200, "b": 1200, "c": 1603.36, "unweighted": 0}
    )
    assert get_sampled_by_source(plan_rows) == {
        "a": 200,
        "b": 1200,
        "c": 1603,
        "unweighted": 0,
    }
    assert Counter(row.taken for row in plan_rows if row.source == "c") == {
        20: 30,
        13: 1,
        10: 99,
    }


def test_standard_mix_matches_sequential_allocation(frame):
    rng = random.Random(2)
    sources = [*"aaaaabbcdeeeeeeeeeefg", None]
    rows = [
        (n, generate_text(rng, rng.randrange(30)), rng.choice(sources))
        for n in range(600)
    ]
    plan_rows = (
        standard_mix(frame(DOCUMENT_SCHEMA, *rows))
        .orderBy(xxhash64(lit(0), "doc_id", "size"))
        .collect()
    )

    weights = dict(zip([*"abcdefg", None], [5, 2, 1] * 3))
    caps = {
        name: 2 * sum(len(text.split()) for _, text, source in rows if source == name)
        for name in weights
    }
    capped = set()
    for _ in weights:
        budget = 0.75 * sum(caps.values()) - sum(caps[name] for name in capped)
        scale = budget / sum(weights[name] for name in weights.keys() - capped)
        capped = {name for name in weights if scale * weights[name] > caps[name]}
    remaining = {
        name: int(min(scale * weights[name], caps[name]) + 0.5) for name in weights
    }
    sampled = Counter()
    for row in plan_rows * 2:
        n_words = min(len(row.text.split()), remaining[row.source])
        remaining[row.source], sampled[row.doc_id] = (
            remaining[row.source] - n_words,
            sampled[row.doc_id] + n_words,
        )
    assert {row.doc_id: row.taken for row in plan_rows} == sampled and len(capped) > 1


def test_mix_depends_on_seed_but_not_partitioning(frame):
    rng = random.Random(1)
    docs = frame(
        DOCUMENT_SCHEMA, *[(n, generate_text(rng, n % 17), "s") for n in range(200)]
    )
    weights = assign_cyclic_weights(docs, [1])
    baseline, repartitioned, reseeded = (
        sorted(plan_mix(df, weights, 0.5, seed=seed).collect())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_apply_mix_plan_repeats_and_truncates_texts(frame):
    plan_df = frame(
        "doc_id long, text string, size long, taken long",
        (1, " a\tb\n c d ", 4, 11),
        (2, "e", 1, 0),
    )
    mixed_df = apply_mix_plan(plan_df).select("doc_id", "epoch", "text", "taken")
    assert sorted(mixed_df.collect()) == [
        (1, 1, " a\tb\n c d ", 4),
        (1, 2, " a\tb\n c d ", 4),
        (1, 3, " a\tb\n c", 3),
    ]


def test_duplicate_rows_are_truncated_equally(frame):
    docs = frame(DOCUMENT_SCHEMA, *[(1, "a b c d", "s")] * 3)
    assert [
        row.taken
        for row in plan_mix(docs, assign_cyclic_weights(docs, [1]), 0.6).collect()
    ] == [2, 2, 2]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = standard_mix(make_edge_case_documents(spark)).collect()
    assert_input_preserved(rows)
    assert all(
        row["size"] == len((row.text or "").split())
        and 0 <= row.taken <= 2 * row["size"]
        for row in rows
    )
    assert (
        apply_mix_plan(standard_mix(make_edge_case_documents(spark).limit(0))).count()
        == 0
    )


def test_standard_mix_meets_targets_without_python_udfs(spark, larger_data_dir):
    mix = source_mix(spark, larger_data_dir)
    rows = mix.collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert get_sampled_by_source(rows) == pytest.approx(targets, abs=0.5)
    assert "Python" not in get_physical_plan(mix)
