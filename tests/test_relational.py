"""Tests for joins, aggregates and ordering, covering the small-table and large-table code paths."""

import random
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tablewright.operators import aggregates, joins, ordering
from tablewright.workspace import count_input_files, stash
from tests.support import assert_same_rows, get_physical_plan, shuffle_traffic, values


@pytest.fixture
def skewed(spark):
    """Return 24,000 rows where a third have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE int(id % 5000) END AS k"
    return spark.range(24_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_plain_join(frame, skewed, as_if_large, how, nulls_match):
    lookup_df = frame(
        "k bigint, name string",
        (7, "hot"),
        (8, "cold"),
        (None, "none"),
        (2**40, "unused"),
    )
    join_condition = (
        skewed.k.eqNullSafe(lookup_df.k) if nulls_match else skewed.k == lookup_df.k
    )
    joined_df = joins.lookup(skewed, lookup_df, "k", how, nulls_match)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sorted(
        joined_df.select("id", "k", *joined_df.columns[2:]).collect()
    ) == sorted(skewed.join(lookup_df, join_condition, how).drop(lookup_df.k).collect())


def test_hot_key_is_split_across_partitions(spark, skewed, as_if_large):
    joined_df = joins.lookup(skewed, spark.range(5000).toDF("k"), "k")
    hot_key_counts = values(
        joined_df.withColumn("task", spark_partition_id())
        .where("k = 7")
        .groupBy("task")
        .count()
    )
    assert sum(hot_key_counts) >= 8000 and max(hot_key_counts) < 8000 / 3


def test_broadcasts_only_tables_within_threshold(spark, skewed):
    small_df = stash(spark.range(100).toDF("k"))
    large_df = spark.range(10**9).toDF("k")
    assert "BroadcastHashJoin" in get_physical_plan(joins.lookup(skewed, small_df, "k"))
    assert not joins.fits_broadcast(large_df)


def test_role_and_chain_joins_drop_unmatched_rows(frame, at_any_size):
    cases_df = frame(
        "id int, sender int, receiver int", (1, 10, 20), (2, 10, 99), (3, None, 20)
    )
    agencies_df = frame("key int, zone int", (10, 1), (20, 2))
    with_roles_df = joins.join_roles(
        cases_df, agencies_df, "key", {"from": "sender", "to": "receiver"}
    )
    with_country_df = joins.join_chain(
        with_roles_df, (frame("to_zone int, country string", (2, "b")), "to_zone")
    )
    assert_same_rows(
        with_country_df.select("id", "from_zone", "country"), [(1, 1, "b")]
    )


def test_semi_and_anti_joins_neither_duplicate_nor_lose_rows(frame):
    cases_df = frame("k int", 1, 2)
    events_df = frame("k int", 1, 1, None)
    assert values(joins.semi_join(cases_df, events_df, "k")) == [1]
    assert values(joins.anti_join(cases_df, events_df, "k")) == [2]


def test_group_max_rows_keeps_all_ties(frame):
    df = frame(
        "g string, item int, n int",
        ("a", 1, 5),
        ("a", 2, 5),
        ("a", 3, 4),
        (None, 4, 9),
        ("b", 5, None),
    )
    assert_same_rows(joins.group_max_rows(df, ["g"], "n"), [("a", 1, 5), ("a", 2, 5)])


def test_ordered_aggregates_sort_null_keys_last(frame):
    df = frame("at int, text string", (None, "c"), (2, "b"), (1, "a"))
    text_col = col("text")
    result_df = df.agg(
        aggregates.collect_ordered(text_col, ["at"]),
        aggregates.collect_ordered(text_col, ["at"], where=lit(False)),
        aggregates.concat_ordered(text_col, ["at"], "+"),
    )
    assert_same_rows(result_df, [(["a", "b", "c"], [], "a+b+c")])
    assert values(
        df.limit(0).agg(
            aggregates.concat_ordered(text_col, ["at"], "+", empty="nothing")
        )
    ) == ["nothing"]


def test_durations_end_at_first_event_and_may_be_negative(frame):
    dates = [date(2020, 1, day) for day in range(1, 10)]
    events_df = frame(
        "k int, at date",
        (1, dates[8]),
        (1, dates[4]),
        (2, dates[0]),
        (3, None),
        (None, dates[0]),
    )
    starts_df = frame("k int, start date", (1, dates[0]), (2, dates[1]), (3, dates[0]))
    intervals_df = starts_df.join(
        aggregates.get_first_event(events_df, "k", "at", "end"), "k"
    )
    assert_same_rows(
        aggregates.compute_mean_duration(intervals_df, [], "start", "end"),
        [(2, 3, 1.5)],
    )


def test_finds_duplicate_and_null_keys(frame):
    df = frame("k string", "7", "7", "007", None)
    assert_same_rows(
        aggregates.find_key_violations(df, ["k"]),
        [("7", 2, "repeated"), (None, 1, "missing")],
    )
    assert_same_rows(
        aggregates.find_key_violations(df, ["k"], allow_null=True),
        [("7", 2, "repeated")],
    )


def test_nulls_sort_last_ascending_and_first_descending(frame):
    df = frame("x string", "b", None, "B", "á")
    assert values(df.orderBy(ordering.ascending("x"))) == ["B", "b", "á", None]
    assert values(df.orderBy(ordering.descending("x"))) == [None, "á", "b", "B"]
    assert_same_rows(
        ordering.rank_top(df, [ordering.ascending("x")], 2), [("B", 1), ("b", 2)]
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_ids_have_no_gaps(frame, at_any_size, size):
    keys = random.Random(2).sample(range(-(10**6), 10**6), size)
    numbered_df = ordering.add_row_ids(frame("k bigint", *keys).repartition(5), ["k"])
    assert_same_rows(
        numbered_df, [(key, row_id) for row_id, key in enumerate(sorted(keys), 1)]
    )


def test_running_totals_continue_across_range_partitions(frame, as_if_large):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{i % 40}"]), i, rng.randint(1, 9))
        for i in range(800)
    ]
    partitioned_df = ordering.cut_into_ranges(
        frame("g string, at int, w bigint", *rows), ["at"], ["g"]
    )
    assert count_input_files(partitioned_df) > 4
    expected = [
        (
            g,
            i,
            w,
            sum(r[2] for r in rows[:i] if r[0] == g),
            sum(r[2] for r in rows if r[0] == g),
        )
        for g, i, w in rows
    ]
    assert_same_rows(
        ordering.add_running_totals(partitioned_df, ["at"], ["w"], ["g"]), expected
    )


def test_ties_get_average_rank(frame, at_any_size):
    rng = random.Random(4)
    high_precision_amounts = [
        Decimal("99999999999999.999998"),
        Decimal("99999999999999.999999"),
    ]
    amounts = [
        rng.choice([None, Decimal(5), Decimal(5), Decimal(rng.randint(-40, 40))])
        for _ in range(600)
    ]
    amounts += high_precision_amounts
    ranks = pd.Series(amounts).dropna().rank()
    ranked_df = ordering.add_average_rank(
        frame("id int, x decimal(20,6)", *enumerate(amounts)), "x", "id"
    )
    assert_same_rows(
        ranked_df,
        [(row_id, amount, ranks.get(row_id)) for row_id, amount in enumerate(amounts)],
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 19])
def test_sparse_lookup_matches_left_join_regardless_of_filter_saturation(
    spark, frame, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(500).selectExpr("nullif(id % 400, 0) AS k", "id")
    lookup_df = frame(
        "k bigint, note string",
        *[(k, f"n{k}") for k in range(-90, 90, 3)],
        (None, "none"),
    )
    assert_same_rows(
        joins.lookup_sparse_matches(df, lookup_df, ["k"]),
        df.join(lookup_df, "k", "left").collect(),
    )


@pytest.mark.parametrize(
    ("how", "filter_words"),
    [
        ("inner", 1 << 19),
        ("left", 4),
        ("left_semi", 1),
        ("left_anti", 4),
        ("left_anti", 1),
    ],
)
def test_large_row_lookup_matches_plain_join(
    frame, skewed, as_if_large, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    lookup_df = frame(
        "k bigint, note string",
        *[(k, f"n{k}") for k in range(1, 300, 3)],
        (None, "none"),
        (2**40, "far"),
    )
    df = skewed.coalesce(4).select("k", "id")
    assert_same_rows(
        joins.lookup_large_rows(df, lookup_df, ["k"], how),
        df.join(lookup_df, "k", how).collect(),
    )


def test_large_row_lookup_avoids_shuffling_most_unmatched_rows(spark, as_if_large):
    text_expr = "array_join(transform(sequence(1, 20), n -> sha2(concat(id, ':', n), 256)), ' ') AS text"
    df = stash(spark.range(5_000).selectExpr("id", text_expr))
    lookup_df = stash(spark.range(0, 5_000, 50))
    with shuffle_traffic(spark) as shuffle_metrics:
        unmatched_df = stash(
            joins.lookup_large_rows(df, lookup_df, ["id"], "left_anti")
        )
    assert (
        unmatched_df.count() == 4_900
        and 100 * 1_000 < shuffle_metrics["written"] < 200 * 1_300
    )
