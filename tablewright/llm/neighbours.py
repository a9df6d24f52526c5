"""Approximate nearest neighbours by Euclidean distance: greedy search on an NN-descent graph.

The graph and the vectors stay distributed during both index construction and search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tablewright.llm.arrays import flatten_list_array
from tablewright.llm.graph_walk import store_blocks, stored_block_count, beam_search
from tablewright.llm.messages import limit_batch_sizes
from tablewright.llm.neighbour_graph import (
    block_count,
    build_knn_graph,
    random_nodes,
    reverse_links,
)
from tablewright.operators.ordering import add_row_ids, top_per_group
from tablewright.operators.reshape import union_by_name
from tablewright.workspace import (
    make_scratch_path,
    eager_shuffle_cleanup,
    stash,
    materialize_result,
    step,
)

log = logging.getLogger(__name__)

# Random long-range links per node, so a search can escape a cluster with no outgoing links.
LONG_LINKS = 2
# Number of queries whose exact neighbours are computed by a full scan to measure recall.
AUDITED_QUERIES = 100
# Number of queries, including the audited ones, used to tune the beam width. The rest use only the final width.
TRIAL_QUERIES = 1_000


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = (
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return df.select("vec_id", vector).filter(is_valid)


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    differences = zip_with(
        left_col, right_col, lambda a, b: a.cast("double") - b.cast("double")
    )
    return sqrt(
        aggregate(
            differences, lit(0.0), lambda acc, difference: acc + difference * difference
        )
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index for approximate nearest neighbour search, stored in ``folder`` and partitioned into ``blocks``.

    ``nodes`` has one row per distinct ``vector``, with its ``node`` id, its smallest vector ``ids`` and its ``links``.
    """

    nodes: DataFrame
    folder: str
    size: int
    dimensions: int
    blocks: int
    max_links: int
    k: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int = 10,
        degree: int = 24,
        max_rounds: int = 12,
        tolerance: float = 0.1,
        trees: int = 8,
    ) -> NeighbourIndex:
        """Index all valid vectors for searches of up to ``k`` neighbours. They must all have the same dimension.

        Duplicate vectors share one node, which keeps only their ``k`` + 1 smallest ids, as no others can be returned.
        See ``filter_valid_vectors`` for which vectors are valid.
        """
        spark = df.sparkSession
        vectors = filter_valid_vectors(df)
        count, dimensions, max_dim = vectors.agg(
            F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))
        ).first()
        if dimensions != max_dim:
            raise ValueError(
                f"Vectors have from {dimensions} to {max_dim} components; see search_by_length"
            )
        dimensions = dimensions or 0
        num_blocks = block_count(spark, count, dimensions, degree)
        folder = make_scratch_path(spark, "index")

        def build_linked_nodes() -> DataFrame:
            unique_rows = vectors.filter(F.size("vector") == dimensions).distinct()
            by_vector = top_per_group(
                unique_rows, ["vector"], ["vec_id"], k + 1
            ).groupBy("vector")
            unique_vectors = by_vector.agg(
                sort_array(collect_list("vec_id")).alias("ids")
            )
            nodes = add_row_ids(
                unique_vectors, [col("ids")[0], xxhash64("vector")], "node"
            )
            nodes, num_nodes = nodes.withColumn("node", col("node") - 1), max(
                nodes.count(), 1
            )
            graph = build_knn_graph(
                nodes, num_nodes, num_blocks, degree, max_rounds, tolerance, trees
            )
            incoming = (
                reverse_links(graph, degree, col("distances"))
                .groupBy("hub")
                .agg(collect_list("node"))
            )
            adjacency = graph.select("node", "links").join(
                incoming.toDF("node", "back"), "node", "left"
            )
            outgoing = concat(
                "links", random_nodes(-1 - col("node"), LONG_LINKS, num_nodes)
            )
            links = array_union(outgoing, coalesce("back", array())).alias("links")
            return nodes.join(adjacency.select("node", links), "node")

        max_links = 2 * degree + LONG_LINKS
        num_stored_blocks = stored_block_count(spark, count, dimensions, max_links)
        with eager_shuffle_cleanup(spark), limit_batch_sizes(spark), step(spark):
            nodes = store_blocks(build_linked_nodes(), folder, num_stored_blocks)
        return cls(
            nodes, folder, nodes.count(), dimensions, num_stored_blocks, max_links, k
        )

    def search(
        self, queries: DataFrame, beam_width: int = 256, recall: float = 0.95
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, excluding the query itself.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``distance``. ``queries`` has ``vec_id`` and
        ``embedding``. Queries that could not be indexed produce no rows, and duplicate ids keep the smallest vector.
        Distances are exact, in double precision, and ties go to the smaller id.

        Each query tracks its ``beam_width`` nearest nodes. The width doubles until a sample of the queries reaches
        ``recall`` against a full scan, with each pass resuming from the previous results. Only ``TRIAL_QUERIES``
        randomly chosen queries take part in tuning; the rest run once, at the final width.
        """

        def run_search() -> DataFrame:
            valid_df = filter_valid_vectors(queries).filter(
                F.size("vector") == self.dimensions
            )
            query_df = valid_df.groupBy(col("vec_id").alias("query_id")).agg(
                F.min("vector").alias("target")
            )
            query_df = add_row_ids(
                query_df, [xxhash64("query_id"), "query_id"], "query"
            )
            query = col("query")
            trial = query_df.filter(query <= TRIAL_QUERIES)
            remaining = query_df.filter(query > TRIAL_QUERIES)
            recall_sample = trial.filter(query <= AUDITED_QUERIES).toArrow()
            ground_truth = stash(
                self._ranked(self._scan(recall_sample), query_df), "truth"
            )
            width = max(beam_width, self.k + 1)
            num_true = ground_truth.count()
            beams = exact_matches = stash(self._own_nodes(query_df), "own")
            while True:
                beams = beam_search(
                    self.folder,
                    self._starts(trial, beams, width),
                    width,
                    self.blocks,
                    self.max_links,
                )
                trial_results = stash(self._ranked(beams, query_df), "found")
                hits = ground_truth.join(
                    trial_results, ["query_id", "vec_id"], "left_semi"
                ).count()
                log.info(
                    "A beam of %d found %d of the audited queries' %d true neighbours",
                    width,
                    hits,
                    num_true,
                )
                if width >= self.size or hits >= recall * num_true:
                    break
                width *= 2
            if remaining.isEmpty():
                return trial_results
            entry_points = self._starts(remaining, exact_matches, width)
            beams = beam_search(
                self.folder,
                entry_points,
                width,
                self.blocks,
                self.max_links,
                self._shortlist,
            )
            return trial_results.unionByName(self._ranked(beams, query_df))

        with eager_shuffle_cleanup(queries.sparkSession), limit_batch_sizes(
            queries.sparkSession
        ):
            return materialize_result(queries.sparkSession, run_search, "neighbours")

    @property
    def _shortlist(self) -> int:
        """The number of candidates per beam to rerank by exact distance."""
        return 2 * (self.k + 1)

    def _own_nodes(self, queries: DataFrame) -> DataFrame:
        """Return the matching node, as a one-element ``nodes`` array, for each ``query`` whose vector is indexed."""
        lookup = self.nodes.groupBy(xxhash64("vector").alias("digest")).agg(
            array(F.min("node")).alias("nodes")
        )
        return (
            queries.select("query", xxhash64("target").alias("digest"))
            .join(lookup, "digest")
            .drop("digest")
        )

    def _starts(
        self, queries: DataFrame, seed_nodes: DataFrame, count: int
    ) -> DataFrame:
        """Return each query's entry points: ``count`` evenly spaced nodes plus its ``nodes`` in ``seed_nodes``."""
        size = max(self.size, 1)
        num_starts = min(count, size)
        offset = pmod(xxhash64("query_id"), lit(size))
        indices = sequence(lit(1), lit(num_starts).cast("long"))
        spaced_nodes = transform(
            indices, lambda i: (offset + i * (size // num_starts)) % size
        )
        nodes = concat(spaced_nodes, coalesce("nodes", array())).alias("nodes")
        return queries.join(seed_nodes, "query", "left").select(
            "query", "target", nodes
        )

    def _ranked(self, beams: DataFrame, queries: DataFrame) -> DataFrame:
        """Rerank the leading ``nodes`` of each beam by exact distance and return the top ``k`` per query."""
        candidates = beams.select(
            "query", explode(F.slice("nodes", 1, self._shortlist)).alias("node")
        )
        pairs = candidates.join(self.nodes, "node").join(queries, "query")
        df = pairs.withColumn(
            "distance", _euclidean_distance("target", "vector")
        ).withColumn("vec_id", explode("ids"))
        df = (
            df.filter("vec_id != query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("distance").alias("distance"))
        )
        ranked = top_per_group(df, ["query_id"], ["distance", "vec_id"], self.k)
        return ranked.select("query_id", col("seq").alias("rank"), "vec_id", "distance")

    def _scan(self, queries: pa.Table) -> DataFrame:
        """Find the nearest ``nodes`` in every batch of the index by brute force, for a bounded set of queries."""
        count = self.k + 1
        targets = list(zip(queries["query"].to_pylist(), queries["target"].to_pylist()))

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                vectors = flatten_list_array(batch["vector"])[1].reshape(len(batch), -1)
                for query, target in targets:
                    order = np.lexsort(
                        (nodes, np.square(vectors - np.array(target)).sum(axis=1))
                    )
                    yield pa.record_batch(
                        {"query": [query], "nodes": [nodes[order[:count]]]}
                    )

        return self.nodes.select("node", "vector").mapInArrow(
            find_nearest, "query long, nodes array<long>"
        )


def search_by_dimension(df: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run ``NeighbourIndex.search`` per vector dimension, so each query searches the rows of the same dimension."""
    dimensions = sorted(
        dim
        for (dim,) in filter_valid_vectors(queries)
        .select(F.size("vector"))
        .distinct()
        .collect()
    )
    subsets = (df.filter(F.size("embedding") == dim) for dim in dimensions or [0])
    return union_by_name(
        NeighbourIndex.build(vectors, k).search(queries) for vectors in subsets
    )
