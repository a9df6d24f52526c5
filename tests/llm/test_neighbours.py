import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import lit

from tablewright.llm import graph_walk, neighbour_graph
from tablewright.llm.lots import unsigned_xxhash64
from tablewright.llm.neighbour_graph import build_knn_graph
from tablewright.llm.neighbours import NeighbourIndex, search_by_dimension
from tablewright.llm.queries import nearest_neighbours
from tablewright.llm.vector_codes import decode, encode

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(points, query, k):
    distances = np.linalg.norm(points - points[query], axis=1)
    return [
        (int(node), distances[node])
        for node in np.argsort(distances, kind="stable")
        if node != query
    ][:k]


def recall(results, points):
    queries = {row.query_id for row in results}
    expected = {
        (query, neighbour)
        for query in queries
        for neighbour, _ in brute_force_neighbours(points, query, 10)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_nn_descent_converges_from_random_graph(frame):
    points = np.random.default_rng(0).normal(size=(3_000, 6))
    graph = build_knn_graph(
        frame("node long, vector array<double>", *enumerate(points.tolist())),
        3_000,
        3,
        12,
        12,
        0.01,
    )
    hit_counts = [
        len(dict(brute_force_neighbours(points, row.node, 12)).keys() & row.links)
        for row in graph.collect()
    ]
    assert len(hit_counts) == 3_000 and np.mean(hit_counts) / 12 >= 0.97


def test_nn_descent_improves_recall_of_tree_initialization(frame, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "LEAF_NODES", 50)
    points = np.random.default_rng(3).normal(size=(1_000, 8))
    nodes = frame("node long, vector array<double>", *enumerate(points.tolist()))

    def measure_recall(rounds):
        graph = build_knn_graph(nodes, 1_000, 2, 10, rounds, 0, trees=4).collect()
        return (
            np.mean(
                [
                    len(
                        dict(brute_force_neighbours(points, row.node, 10)).keys()
                        & row.links
                    )
                    for row in graph
                ]
            )
            / 10
        )

    assert 0.4 < measure_recall(0) < 0.85 and measure_recall(1) > 0.9


@pytest.mark.parametrize(
    ("scale", "shift"), [(1.0, 0.0), (1e-200, 0.0), (1e200, 0.0), (1.0, 1e9)]
)
def test_encoding_preserves_relative_distances_at_any_scale_with_outlier(
    frame, scale, shift
):
    points = np.random.default_rng(4).normal(size=(60, 16))
    vectors = [*(points * scale + shift).tolist(), [1.7e308] * 16]
    codes = (
        encode(frame("node long, vector array<double>", *enumerate(vectors)), 61)
        .toArrow()
        .sort_by("node")
    )
    decoded = decode(codes["code"])
    ratios = np.linalg.norm(decoded[1:60] - decoded[0], axis=1) / np.linalg.norm(
        points[1:] - points[0], axis=1
    )
    assert ratios == pytest.approx(ratios[0], rel=1e-4) and np.isfinite(
        np.square(decoded).sum()
    )


def test_beam_search_from_all_nodes_is_exact_despite_per_block_limit(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph_walk, "MIN_SHARE", 1)
    rows = [(n, [1_000.0 * (n % 5) + n], [n]) for n in range(100)]
    graph_walk.store_blocks(
        frame("node long, vector array<double>, links array<long>", *rows),
        f"{tmp_path}/a b",
        5,
    )
    entry_points = frame(
        "query long, target array<double>, nodes array<long>",
        (1, [0.0], list(range(100))),
    )
    (beam,) = graph_walk.beam_search(
        f"{tmp_path}/a b", entry_points, 100, 5, 1
    ).collect()
    assert beam.nodes == sorted(range(100), key=lambda n: (n % 5, n))


def test_narrow_beam_finds_neighbours_of_unindexed_queries(frame, monkeypatch):
    monkeypatch.setattr(graph_walk, "NODES_PER_TASK", 600)
    points = np.random.default_rng(1).normal(size=(4_050, 12))
    df = frame(VECTOR_SCHEMA, *enumerate(points.tolist()))
    index = NeighbourIndex.build(df.where("vec_id < 4000"))
    results = index.search(df.where("vec_id >= 4000"), 20, recall=0).collect()
    assert len(results) == 500 and recall(results, points) >= 0.95


def test_beam_widens_until_target_recall_is_met(frame):
    points = np.random.default_rng(2).normal(size=(800, 40))
    df = frame(VECTOR_SCHEMA, *enumerate(points.tolist()))
    index = NeighbourIndex.build(df, degree=4, max_rounds=1, trees=0)
    queries = df.where("vec_id < 40")
    assert recall(index.search(queries, 60, recall=0).collect(), points) < 0.9
    assert recall(index.search(queries, 60, recall=0.9).collect(), points) >= 0.9


def test_answers_large_query_set_with_bounded_arrow_batches(frame, monkeypatch):
    points = np.random.default_rng(5).normal(size=(3_000, 16))
    df = frame(VECTOR_SCHEMA, *enumerate(points.tolist()))
    map_in_arrow = type(df).mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def check_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def checked_map_in_arrow(self, func, schema):
        return map_in_arrow(
            self,
            lambda batches: map(check_size, func(map(check_size, batches))),
            schema,
        )

    def checked_apply_in_arrow(self, func, schema):
        return apply_in_arrow(
            self, lambda group: check_size(func(check_size(group))), schema
        )

    monkeypatch.setattr(type(df), "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(GroupedData, "applyInArrow", checked_apply_in_arrow)
    results = sorted(NeighbourIndex.build(df).search(df).collect())
    assert [row[:2] for row in results] == [
        (n, rank) for n in range(3_000) for rank in range(1, 11)
    ]
    assert recall([row for row in results if row.query_id % 10 == 0], points) >= 0.99


def test_unsigned_xxhash64_matches_spark(spark):
    pairs = spark.range(50).selectExpr("id", "id * 98765432101 AS other")
    ids, other_ids, hashes = np.array(
        pairs.selectExpr("*", "xxhash64(id, other, 3)").collect()
    ).T
    assert [
        hash_value - 2**63
        for hash_value in unsigned_xxhash64(ids, other_ids, 3).tolist()
    ] == hashes.tolist()


def test_batched_nn_descent_matches_unbatched(frame, monkeypatch):
    points = np.random.default_rng(6).normal(size=(900, 8))
    nodes = frame("node long, vector array<double>", *enumerate(points.tolist()))
    monkeypatch.setattr(neighbour_graph, "LEAF_NODES", 20)

    def build_adjacency():
        return {
            row.node: set(row.links)
            for row in build_knn_graph(nodes, 900, 5, 6, 1, 0, trees=5).collect()
        }

    unbatched = build_adjacency()
    monkeypatch.setattr(neighbour_graph, "WAVE_BYTES", 1)
    assert len(unbatched) == 900 and build_adjacency() == unbatched


def test_comparing_block_of_equidistant_points_uses_bounded_memory():
    descent = neighbour_graph._NNDescent(
        size=96_000, dimensions=64, blocks=48, degree=24
    )
    points = np.zeros(96_000, descent.point_type)
    links = np.ones(96_000, descent.link_type)
    points["node"] = links["link"] = np.arange(96_000)
    points["bound"], links["node"] = np.inf, links["link"] // 48 * 48
    messages = [
        (neighbour_graph._POINTS, points.tobytes()),
        (neighbour_graph._LINKS, links.tobytes()),
    ]
    tracemalloc.start()
    try:
        n_candidates = (
            sum(len(records) for *_, records in descent.compare(0, messages))
            // descent.link_type.itemsize
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        n_candidates == 96_000 * neighbour_graph.NUM_CANDIDATES
        and peak_bytes < 80 << 20
    )


def test_handles_ties_duplicates_and_invalid_vectors(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, [1.0, 0.0]) for n in [*range(100), 3]] + [
        (None, [1.0, 0.5]),
        (101, [1.0, 2.0]),
        (100, [1.0, 1.0]),
    ]
    rows += [(110, [1.0, 1.0, 1.0]), (111, [1.0, 1.0, 4.0])]
    df = frame(VECTOR_SCHEMA, *rows, *enumerate(invalid, 200)).withColumns(
        {"node": lit("x"), "vector": lit("y")}
    )
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        NeighbourIndex.build(df)
    results = search_by_dimension(
        df, df.where("vec_id = 1 OR vec_id >= 99"), k=3
    ).collect()
    expected = {
        1: [(0, 0), (2, 0), (3, 0)],
        99: [(0, 0), (1, 0), (2, 0)],
        100: [(0, 1), (1, 1), (2, 1)],
    }
    expected |= {101: [(100, 1), (0, 2), (1, 2)], 110: [(111, 3)], 111: [(110, 3)]}
    assert sorted(results) == [
        (query, rank, *hit)
        for query in expected
        for rank, hit in enumerate(expected[query], 1)
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_handles_fewer_than_k_candidates(frame, size):
    df = frame(VECTOR_SCHEMA, *[(n, [n + 1.0]) for n in range(size)])
    assert sorted(NeighbourIndex.build(df).search(df).collect()) == [
        (0, 1, 1, 1.0),
        (1, 1, 0, 1.0),
    ] * (size == 2)


def test_returns_ranked_exact_distances_on_sample_embeddings(spark, larger_data_dir):
    embeddings = pd.read_parquet(f"{larger_data_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    points = np.stack(embeddings.embedding).astype(float)
    results = sorted(nearest_neighbours(spark, larger_data_dir).collect())
    assert [row[:2] for row in results] == [
        (n, rank) for n in range(0, len(points), 100) for rank in range(1, 11)
    ]
    distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(
        distances, rel=1e-14
    ) and recall(results, points) >= 0.9
