import random
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest

from tablewright.llm import similarity_join
from tablewright.llm.components import connected_components
from tablewright.llm.queries import near_duplicate_classes
from tablewright.llm.similarity_join import ChosenPathJoin
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    shingle_set,
)
from tests.support import shuffle_traffic, values


def find_connected_components(nodes, edges):
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def brute_force_clusters(texts, threshold=0.8):
    shingle_sets = {
        doc_id: set(map(hash, shingle_set(text))) for doc_id, text in texts.items()
    }
    pairs = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and overlap / len(a | b) >= threshold
    ]
    roots = find_connected_components(shingle_sets, pairs)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    return sorted(
        (doc_id, roots[doc_id], link_counts[doc_id]) for doc_id in shingle_sets
    )


@pytest.mark.parametrize(
    "join",
    [
        ChosenPathJoin(recall=0.99999),
        ChosenPathJoin(
            0.6, recall=0.99999, bucket_size=4, depths=(1, 2, 3), part_sets=9
        ),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, at_any_size, join):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, base, rng.randrange(5)) for _ in range(200)
    ] + chain
    texts += [f"{passage} {generate_text(rng, rng.randrange(40))}" for _ in range(60)]
    texts += [
        "Two words",
        "two, WORDS!",
        "two words more",
        *[generate_text(rng, 30) for _ in range(20)],
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)), join.threshold)
    assert sorted(join.classes(make_documents(spark, texts)).collect()) == expected


def test_drop_near_duplicates_matches_brute_force_despite_fewer_comparisons(spark):
    rng = random.Random(3)
    base = generate_text(rng, 150)
    texts = [
        replace_random_words(rng, base, rng.choice([1, *[2, 3, 3, 4] * 9]))
        for _ in range(300)
    ]
    deduplicated_df = ChosenPathJoin(recall=0.99999, part_sets=12).drop_near_duplicates(
        make_documents(spark, texts)
    )
    assert sorted(values(deduplicated_df, "doc_id")) == sorted(
        {root for _, root, _ in brute_force_clusters(dict(enumerate(texts)))}
    )


def test_drop_near_duplicates_bounds_replication_per_document(spark, monkeypatch):
    rng = random.Random(4)
    replica_counts = []
    original_compare = similarity_join._compare
    base = generate_text(rng, 300)

    def compare_spy(tiles_df, *args):
        replica_counts.extend(values(tiles_df.groupBy("leader", "set_id").count()))
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(similarity_join, "_compare", compare_spy)
    cluster_df = make_documents(
        spark, [replace_random_words(rng, base, 1) for _ in range(1_000)]
    )
    assert (
        values(ChosenPathJoin(part_sets=25).drop_near_duplicates(cluster_df), "doc_id")
        == [0]
        and max(replica_counts) == 3
    )


def test_cluster_spanning_many_buckets_is_shuffled_about_once(spark, monkeypatch):
    rng = random.Random(8)
    tile_row_counts = []
    original_compare = similarity_join._compare
    base = generate_text(rng, 300)
    texts = [
        base,
        *[replace_random_words(rng, base, rng.randrange(1, 9)) for _ in range(400)],
    ]

    def compare_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(similarity_join, "_compare", compare_spy)
    result_df = ChosenPathJoin(recall=0.99999).classes(make_documents(spark, texts))
    assert sorted(result_df.collect()) == brute_force_clusters(
        dict(enumerate(texts))
    ) and sum(tile_row_counts) < 2 * len(texts)


def test_colocated_sets_without_a_shared_bucket_are_not_linked(
    spark, frame, monkeypatch
):
    base = generate_text(random.Random(9), 200)
    leaders_df = frame(
        "set_id long, leaders array<long>", (0, [0]), (1, [0, 1]), (2, [0, 1]), (3, [1])
    )
    monkeypatch.setattr(ChosenPathJoin, "_final_buckets", lambda *_: leaders_df)
    result_df = ChosenPathJoin().classes(
        make_documents(spark, [f"{base} end{n}" for n in range(4)])
    )
    assert sorted(result_df.collect()) == [(0, 0, 2), (1, 0, 3), (2, 0, 3), (3, 0, 2)]


def test_splitting_oversized_bucket_does_not_shuffle_tokens_of_other_sets(
    spark, frame, as_if_large
):
    rng = random.Random(6)
    set_bytes = 2 * similarity_join.TOKENS
    duplicate_sets = [rng.randbytes(set_bytes)] * 20
    other_sets = [rng.randbytes(set_bytes) for _ in range(10_000)]
    sets_df = frame(
        "set_id long, tokens binary", *enumerate(duplicate_sets + other_sets)
    )

    def measure_shuffle_bytes(depths):
        with shuffle_traffic(spark) as metrics:
            assignments = (
                ChosenPathJoin(recall=0.5, bucket_size=8, depths=depths)
                ._final_buckets(sets_df)
                .collect()
            )
        assert sorted(assignments) == [(n, [0]) for n in range(20)]
        return metrics["written"]

    assert (
        measure_shuffle_bytes((3, 4)) - measure_shuffle_bytes((4,))
        < set_bytes * len(other_sets) / 10
    )


def test_handles_edge_case_rows_with_oversized_bucket(spark, frame, at_any_size):
    rng = random.Random(7)
    base = generate_text(rng, 200)
    cluster = [
        (n, replace_random_words(rng, base, rng.randrange(5))) for n in range(40)
    ]
    docs_df = frame(
        "doc_id long, text string",
        *cluster,
        *cluster[:3],
        (None, base),
        (None, None),
        (40, None),
        (41, ""),
    )
    result_df = ChosenPathJoin(
        recall=0.99999, bucket_size=4, depths=(2, 3), part_sets=16
    ).classes(docs_df)
    assert sorted(result_df.collect()) == brute_force_clusters(
        dict(cluster) | {40: None, 41: ""}
    )


def test_duplicate_rows_do_not_inflate_link_counts(spark):
    words = [f"w{n}" for n in range(104)]
    docs_df = make_documents(spark, [" ".join(words), " ".join(words[:100])])
    assert sorted(
        ChosenPathJoin().classes(docs_df.union(docs_df.where("doc_id = 1"))).collect()
    ) == [(0, 0, 1), (1, 0, 1)]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert sorted(ChosenPathJoin().classes(make_documents(spark, texts)).collect()) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
    ]


def test_reaches_target_recall_at_similarity_threshold(spark):
    words_by_pair = [[f"p{pair}w{n}" for n in range(54)] for pair in range(1_500)]
    docs_df = make_documents(
        spark, [" ".join(words[:size]) for words in words_by_pair for size in (54, 44)]
    )
    for recall in (0.6, 0.95):
        actual_recall = (
            ChosenPathJoin(recall=recall, depths=(10,))
            .classes(docs_df)
            .where("n_links = 1")
            .count()
            / 3_000
        )
        assert recall - 0.05 <= actual_recall < 1


def test_connected_components_handles_long_chains_and_large_stars(frame):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *[(20_000, node) for node in nodes[300:500]],
        (7, 7),
    ]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(120)]
    roots = find_connected_components([*nodes, 20_000], edges)
    actual = connected_components(frame("a long, b long", *edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_case_rows_and_empty_input(spark, at_any_size):
    docs_df = make_edge_case_documents(spark)
    join = ChosenPathJoin()
    assert sorted(join.classes(docs_df).collect()) == [(n, n, 0) for n in range(1, 8)]
    deduplicated_rows = join.drop_near_duplicates(docs_df).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=repr) == [
        *range(1, 8),
        None,
        None,
    ]
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in deduplicated_rows)
    assert join.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_sample_document_clusters_match_brute_force(spark, larger_data_dir):
    texts = (
        pd.read_parquet(f"{larger_data_dir}/documents.parquet").set_index("doc_id").text
    )
    assert sorted(
        near_duplicate_classes(spark, larger_data_dir).collect()
    ) == brute_force_clusters(texts)
