"""Batched greedy beam search over a distributed neighbour graph.

Each query keeps a *beam* of the nearest nodes visited so far. In each hop it requests distances for the neighbours of
newly added nodes from the blocks that store them, and merges the closer ones into the beam. It converges when no nodes
are added. The query vector is sent once to each requested block, and only nodes that can enter the beam are returned.
The graph is never shuffled: it is partitioned by block on storage, and each task reads the block its requests address.

A task holds one block or one query in memory at a time and streams its output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tablewright.llm.arrays import run_start_mask
from tablewright.llm.messages import map_groups, map_messages, select_int_type, runs
from tablewright.llm.neighbour_graph import block_id, effective_parallelism
from tablewright.operators.reshape import union_by_name
from tablewright.sources.file_ranges import resolve_file_system
from tablewright.sources.filesystem import qualify_path
from tablewright.workspace import rolling_stash, stash

# Target size in bytes of the vectors and links in a stored block.
STORED_BLOCK_BYTES = 16 << 20
# Target maximum number of scored nodes, with their links, that a task sends or receives per hop.
NODES_PER_TASK = 200_000
# Approximate candidates per hop for the queries that start together, raised to half the graph size if that is larger.
NODES_PER_COHORT = 1_000_000
# Per query and hop, a block returns up to this multiple of its even share of the beam, with a floor of MIN_SHARE.
SHARE_SLACK = 1.5
MIN_SHARE = 32

# A *request* has a block, a distance bound and the node addresses to score. A *beam* has a null block, and nodes with
# their distances. Both carry the query vector and ``load``, their cost to a hop in units of candidate nodes.
_MESSAGE_SCHEMA = (
    "query long, block int, load double, target binary, bound double, nodes binary"
)
# A *reply* has candidate nodes with their distances and neighbour addresses.
_REPLY_SCHEMA = "query long, nodes binary"


def stored_block_count(
    spark: SparkSession, size: int, dimensions: int, max_links: int
) -> int:
    """Return the number of blocks in which to store ``size`` nodes."""
    return max(
        math.ceil(size * 8 * (dimensions + max_links) / STORED_BLOCK_BYTES),
        effective_parallelism(spark, size),
    )


def store_blocks(nodes: DataFrame, folder: str, blocks: int) -> DataFrame:
    """Write ``nodes`` (zero-based ``node``, ``vector``, ``links``) to a new ``folder`` by block and read them back."""
    blocked = nodes.withColumn("block", block_id("node", blocks))
    blocked.repartitionById(blocks, "block").write.partitionBy("block").parquet(folder)
    return nodes.sparkSession.read.schema(blocked.schema).parquet(folder).drop("block")


def beam_search(
    folder: str,
    queries: DataFrame,
    width: int,
    blocks: int,
    max_links: int,
    keep: int | None = None,
) -> DataFrame:
    """Return each ``query`` with the ``width`` nearest ``nodes`` it visits, ordered by distance and then node id.

    ``folder`` is written by ``store_blocks``. ``queries`` has each ``query`` id with its ``target`` vector and entry
    point ``nodes``. To limit skew, the requests for a hot block are split across several tasks. A query that starts
    from all nodes, with a beam wide enough to hold them, gets its exact nearest neighbours.

    A query's first hops are the most expensive, so large query sets start in *cohorts*, staggered by one hop. If
    ``keep`` is set, only that many nodes of a converged beam are retained and returned.
    """
    spark = queries.sparkSession
    n_nodes = spark.read.schema("node long").parquet(folder).count()
    n_queries, dimensions = queries.agg(F.count("*"), F.max(F.size("target"))).first()
    block_limit = min(max(math.ceil(SHARE_SLACK * width / blocks), MIN_SHARE), width)
    search = _BeamSearch(
        qualify_path(spark, folder),
        blocks,
        n_nodes // blocks + 1,
        max_links,
        width,
        block_limit,
        keep or width,
    )
    peak_query_load = blocks * (
        block_limit + 8 * (dimensions or 0) / search.offer_type.itemsize
    )
    n_cohorts = max(
        math.ceil(n_queries * peak_query_load / max(NODES_PER_COHORT, n_nodes / 2)), 1
    )

    def start_cohort(cohort: int) -> DataFrame:
        cohort_queries = queries.filter(
            pmod(xxhash64("query"), lit(n_cohorts)) == cohort
        ).select("query", "target", "nodes")
        return map_messages(cohort_queries, search.set_out, _MESSAGE_SCHEMA)

    def run_hop(state: DataFrame, load: float) -> DataFrame:
        n_tasks = max(
            math.ceil(load / NODES_PER_TASK), effective_parallelism(spark, n_nodes)
        )
        n_salts = math.ceil(n_tasks / blocks)
        requests = state.filter("block IS NOT NULL").select(
            "block", "query", "target", "bound", "nodes"
        )
        salted_key = col("block") * n_salts + block_id("query", n_salts)
        n_readers = min(n_tasks, blocks) * n_salts
        replies = map_groups(
            requests, salted_key, n_readers, ["block"], search.measure, _REPLY_SCHEMA
        )
        beams = state.filter("block IS NULL").select("query", "target", "nodes")
        messages = beams.unionByName(replies, allowMissingColumns=True)
        return map_groups(
            messages, col("query"), n_tasks, ["query"], search.advance, _MESSAGE_SCHEMA
        )

    with rolling_stash(spark, "hop") as store:
        state = store(start_cohort(0))
        for cohort in count(1):
            n_requests, load = state.agg(F.count("block"), F.sum("load")).first()
            pending = [start_cohort(cohort)] if cohort < n_cohorts else []
            if not n_requests and not pending:
                break
            state = store(union_by_name([run_hop(state, load or 0), *pending]))
        beams = map_messages(
            state.select("query", "nodes"),
            search.result,
            "query long, nodes array<long>",
        )
        return stash(beams, "beams")


@dataclass(frozen=True)
class _BeamSearch:
    """Executor-side beam search steps. A node's *address* is its block times ``stride`` plus its row in the block."""

    folder: str
    blocks: int
    stride: int
    max_links: int
    width: int
    share: int
    keep: int

    @cached_property
    def number(self) -> np.dtype:
        return np.dtype(select_int_type(self.blocks * self.stride))

    @cached_property
    def beam_type(self) -> np.dtype:
        return np.dtype([("node", self.number), ("distance", "<f8")])

    @cached_property
    def offer_type(self) -> np.dtype:
        return np.dtype(
            [*self.beam_type.descr, ("links", self.number, (self.max_links,))]
        )

    def set_out(
        self, query: int, vector: list[float], nodes: list[int]
    ) -> Iterator[tuple]:
        """Yield a query's initial empty beam and the requests for its entry point ``nodes``."""
        target = np.array(vector, "<f8").tobytes()
        yield self._beam(query, target, b"")
        yield from self._requests(
            query, target, np.inf, np.unique(self._addresses(np.array(nodes)))
        )

    def measure(self, block: int, requests: Iterable[tuple]) -> Iterator[tuple]:
        """Reply to each request for ``block`` with up to ``share`` nearest nodes within its distance bound."""
        vectors, candidates = self._read(block)
        for query, target, bound, addresses in requests:
            rows = np.frombuffer(addresses, self.number) - block * self.stride
            differences = vectors.take(rows, axis=0)
            differences -= np.frombuffer(target, "<f8")
            distances = np.einsum("nd,nd->n", differences, differences)
            nearest = np.flatnonzero(distances <= bound)
            if len(nearest) > self.share:
                nearest = nearest[
                    distances[nearest]
                    <= np.partition(distances[nearest], self.share - 1)[self.share - 1]
                ]
                nearest = nearest[
                    np.argsort(distances[nearest], kind="stable")[: self.share]
                ]
            if len(nearest):
                reply = candidates.take(rows[nearest])
                reply["distance"] = distances[nearest]
                yield query, reply.tobytes()

    def advance(self, query: int, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Merge a query's replies into its beam, then yield the updated beam and the next requests."""
        (target, packed), *replies = sorted(
            messages, key=lambda message: message[0] is None
        )
        if not replies:
            yield self._beam(query, b"", packed[: self.keep * self.beam_type.itemsize])
            return
        previous = np.frombuffer(packed, self.beam_type)
        candidates = np.frombuffer(
            b"".join(reply for _, reply in replies), self.offer_type
        )
        merged = np.concatenate(
            [previous, candidates[["node", "distance"]].astype(self.beam_type)]
        )
        beam = np.lexsort((merged["node"], merged["distance"]))[: self.width]
        yield self._beam(query, target, merged.take(beam).tobytes())

        visited = self._addresses(merged["node"])
        frontier = beam[beam >= len(previous)] - len(previous)
        addresses = np.sort(
            np.concatenate([visited, candidates["links"][frontier].ravel()])
        )
        is_unvisited = run_start_mask(addresses)
        is_unvisited[np.searchsorted(addresses, np.sort(visited))] = False
        bound = merged["distance"][beam[-1]] if len(beam) == self.width else np.inf
        yield from self._requests(query, target, float(bound), addresses[is_unvisited])

    def result(self, query: int, packed: bytes) -> Iterator[tuple]:
        """Yield the query with the node ids of its converged beam."""
        yield query, np.frombuffer(packed, self.beam_type)["node"][: self.keep].astype(
            np.int64
        )

    def _addresses(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes % self.blocks * self.stride + nodes // self.blocks).astype(
            self.number
        )

    def _beam(self, query: int, target: bytes, packed: bytes) -> tuple:
        return (
            query,
            None,
            (len(target) + len(packed)) / self.offer_type.itemsize,
            target,
            None,
            packed,
        )

    def _requests(
        self, query: int, target: bytes, bound: float, addresses: np.ndarray
    ) -> Iterator[tuple]:
        for block, block_addresses in runs(addresses // self.stride, addresses):
            load = (
                min(len(block_addresses), self.share)
                + len(target) / self.offer_type.itemsize
            )
            yield query, block, load, target, bound, block_addresses.tobytes()

    def _read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Read a block's vectors and candidate records, padding each node's links with its own address."""
        filesystem, path = resolve_file_system(f"{self.folder}/block={block}")
        table = pq.read_table(
            path,
            columns=["node", "vector", "links"],
            filesystem=filesystem,
            use_threads=False,
        )
        table = table.sort_by("node")
        candidates = np.zeros(len(table), self.offer_type)
        candidates["node"] = table["node"].to_numpy()
        candidates["links"] = self._addresses(candidates["node"])[:, None]
        link_mask = (
            np.arange(self.max_links)
            < pc.list_value_length(table["links"]).to_numpy()[:, None]
        )
        candidates["links"][link_mask] = self._addresses(
            pc.list_flatten(table["links"]).to_numpy().astype(self.number)
        )
        return (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1),
            candidates,
        )
