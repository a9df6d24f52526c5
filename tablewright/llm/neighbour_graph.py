"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely a neighbour. Each round runs a local join: every node acts as a *hub* whose
*members* are its forward and reverse neighbours. The members are compared pairwise, and each node keeps the nearest
candidates seen so far. Hubs are grouped into blocks, so a vector is sent only once to each block that needs it, as a
compact code. Records sent from one block to another are packed into a single row, a *message* (or *parcel*), and codes
are decoded for a few hubs at a time.

The graph is initialized with random links and a few from random projection tree leaves, which saves most of the rounds.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tablewright.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    explode_indices,
    flatten_list_array,
    to_list_array,
)
from tablewright.llm.lots import unsigned_xxhash64
from tablewright.llm.messages import map_groups, map_messages, select_int_type, runs
from tablewright.llm.vector_codes import (
    code_records,
    code_dtype,
    decode,
    encode,
    decode_records,
)
from tablewright.operators.ordering import add_row_ids, top_per_group
from tablewright.operators.reshape import union_by_name
from tablewright.workspace import rolling_stash, stash, step

log = logging.getLogger(__name__)

# The memory limit for the members of one block of hubs, and the overhead per member on top of its vector.
BLOCK_BYTES = 96 << 20
_MEMBER_BYTES = 200
# Blocks run in *waves*, limiting the codes in a shuffle to this many bytes or full copies, whichever is larger.
WAVE_BYTES = 1 << 30
WAVE_COPIES = 4
# The number of candidate neighbours proposed to each member of a hub or leaf.
NUM_CANDIDATES = 6
# The maximum leaf size, and the number of hyperplanes used to order a tree's nodes.
LEAF_NODES = 2_048
_NUM_HYPERPLANES = 48
# The number of vector components decoded per batch.
_UNPACKED = 200_000
_GRAPH_SCHEMA = (
    "node long, links array<long>, distances array<float>, fresh array<boolean>"
)
_BLOCK_SCHEMA = "block int, points binary, links binary, n_fresh long"
_MESSAGE_SCHEMA = "block long, kind long, records binary"
# Message kinds, in the order a block receives them.
_KINDS = _POINTS, _LINKS, _BACK_LINKS, _OLD_LINKS = range(4)


def random_nodes(draw: Column, count: int, size: int) -> Column:
    """Sample ``count`` node ids from 0 to ``size`` - 1, seeded by ``draw``."""
    return transform(
        sequence(lit(1), lit(count)), lambda i: pmod(xxhash64(draw, i), lit(size))
    )


def build_knn_graph(
    nodes: DataFrame,
    size: int,
    blocks: int,
    degree: int,
    max_rounds: int,
    settled: float,
    trees: int = 0,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` approximate nearest neighbours as ``links``, nearest first.

    ``nodes`` must have a ``vector`` for each ``node`` from 0 to ``size`` - 1. The output ``distances`` are computed
    from the encoded vectors. Iteration stops once the fraction of links updated in a round is at most ``settled``.
    If ``trees`` is 0, the graph is initialized with random links only.
    """
    spark = nodes.sparkSession
    (dimensions,) = nodes.select(F.size("vector")).first() or (1,)
    descent = _NNDescent(size, dimensions, blocks, degree)

    def count_waves(copies: int) -> int:
        total_bytes = size * descent.point_type.itemsize
        return min(
            math.ceil(
                copies * total_bytes / max(WAVE_BYTES, WAVE_COPIES * total_bytes)
            ),
            blocks,
        )

    def generate_candidates(graph: DataFrame, round_id: int, wave: range) -> DataFrame:
        edges = map_messages(
            graph.select("block", "links"),
            partial(descent.link_ends, round_id, wave),
            _MESSAGE_SCHEMA,
        )
        hub_links = _map_blocks(edges, len(wave), descent.seats)
        members = _map_blocks(
            hub_links.union(_stored(graph, _POINTS, "points")), blocks, descent.members
        )
        return _map_blocks(members, len(wave), descent.compare, per_task=1)

    def merge_candidates(current: DataFrame, waves: list[DataFrame]) -> DataFrame:
        candidates = (
            waves if len(waves) == 1 else [stash(wave, "proposals") for wave in waves]
        )
        return _map_blocks(
            union_by_name([current, *candidates]),
            blocks,
            descent.keep_nearest,
            _BLOCK_SCHEMA,
        )

    with rolling_stash(spark, "graph") as store:
        with step(spark):
            codes = stash(encode(nodes, size), "codes")
            random_graph = codes.withColumn(
                "links", random_nodes(col("node"), degree, size)
            )
            seeds = (
                _leaf_neighbours(codes, descent, trees, count_waves(trees))
                if trees
                else []
            )
            graph = store(
                merge_candidates(
                    random_graph.mapInArrow(descent.first_parcels, _MESSAGE_SCHEMA),
                    seeds,
                )
            )
        n_waves = count_waves(2 * degree)
        waves = [
            range(wave * blocks // n_waves, (wave + 1) * blocks // n_waves)
            for wave in range(n_waves)
        ]
        for round_id in range(max_rounds):
            with step(spark):
                current = _stored(graph, _POINTS, "points").union(
                    _stored(graph, _OLD_LINKS, "links")
                )
                graph = store(
                    merge_candidates(
                        current,
                        [generate_candidates(graph, round_id, wave) for wave in waves],
                    )
                )
            n_updated = graph.agg(F.sum("n_fresh")).first()[0] or 0
            log.info("The descent renewed %d of %d links", n_updated, size * degree)
            if n_updated <= settled * size * degree:
                break
        return stash(
            graph.select("links").mapInArrow(descent.as_lists, _GRAPH_SCHEMA), "graph"
        )


def reverse_links(graph: DataFrame, degree: int, order_by: Column) -> DataFrame:
    """Return each hub's first ``degree`` incoming links by ``order_by``, as ``hub``, ``node`` and ``fresh``.

    Spark also applies the limit before the shuffle, so nodes with a high in-degree do not cause skew.
    """
    edges = _explode_edges(graph).withColumnRenamed("links", "hub")
    return top_per_group(edges, ["hub"], [order_by, "node"], degree).select(
        "hub", "node", "fresh"
    )


def block_count(spark: SparkSession, size: int, dimensions: int, degree: int) -> int:
    """Choose a block count for ``size`` nodes so each block fits in a task and, given enough data, no core is idle."""
    member_bytes = code_dtype(dimensions).itemsize + _MEMBER_BYTES
    return max(
        math.ceil(size * 2 * degree * member_bytes / BLOCK_BYTES),
        effective_parallelism(spark, size),
    )


def effective_parallelism(spark: SparkSession, size: int) -> int:
    """Return the number of cores worth using for ``size`` nodes."""
    return min(spark.sparkContext.defaultParallelism, size // 1_000 + 1)


def block_id(name: str, blocks: int) -> Column:
    """Return column ``name`` modulo ``blocks``, aliased as ``block``."""
    return pmod(name, lit(blocks)).cast("int").alias("block")


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.select("node", inline(arrays_zip("links", "distances", "fresh")))


def _stored(graph: DataFrame, kind: int, name: str) -> DataFrame:
    """Wrap column ``name`` of each block in a message addressed to that same block."""
    return graph.select("block", lit(kind).alias("kind"), col(name).alias("records"))


def _map_blocks(
    messages: DataFrame,
    blocks: int,
    func: Callable[..., Iterable[tuple]],
    schema: str = _MESSAGE_SCHEMA,
    per_task: int = 8,
) -> DataFrame:
    """Apply ``func`` to each block's ``messages``.

    The blocks are consecutive and equally sized, so round-robin assignment balances better than hash partitioning.
    """
    partitions = max(
        math.ceil(blocks / per_task),
        min(blocks, messages.sparkSession.sparkContext.defaultParallelism),
    )
    return map_groups(
        messages, col("block"), partitions, ["block", "kind"], func, schema
    )


def _leaf_neighbours(
    codes: DataFrame, descent: _NNDescent, trees: int, n_waves: int
) -> list[DataFrame]:
    """Find each node's nearest neighbours within its leaf of each tree. Return one message DataFrame per wave.

    Each tree sorts the nodes by which side of its hyperplanes they fall on. Leaves are equal-sized ranges of that
    order, so a dense cluster produces many leaves rather than one oversized leaf.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = decode(batch["code"])
            for tree in range(trees):
                planes = np.random.default_rng(tree).normal(
                    size=(points.shape[1], _NUM_HYPERPLANES)
                )
                cells = (points @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
                yield pa.record_batch(
                    {
                        "tree": np.full(len(batch), tree),
                        "cell": cells,
                        "node": batch["node"],
                    }
                )

    size = descent.size
    n_tasks = max(
        descent.blocks // (4 * n_waves),
        effective_parallelism(codes.sparkSession, descent.size),
    )
    n_leaves = math.ceil(size / LEAF_NODES)
    ranked = add_row_ids(
        codes.mapInArrow(assign_cells, "tree long, cell long, node long"),
        ["tree", "cell", "node"],
        "place",
    )
    ranked = ranked.selectExpr(
        "node",
        f"tree * {n_leaves} + (place - 1) % {size} div {math.ceil(size / n_leaves)} AS leaf",
    )

    def compare_leaves(wave: int) -> DataFrame:
        members = ranked.filter(
            f"leaf * {n_waves} div {trees * n_leaves} = {wave}"
        ).join(codes, "node")
        shuffled = members.select("*", block_id("leaf", n_tasks)).repartitionById(
            n_tasks, "block"
        )
        return shuffled.groupBy("block", "leaf").applyInArrow(
            lambda leaf: descent.compare_leaf(leaf), _MESSAGE_SCHEMA
        )

    return [compare_leaves(wave) for wave in range(n_waves)]


@dataclass(frozen=True)
class _NNDescent:
    """Executor-side NN-descent steps. A *point* holds a node's code and ``bound``, its farthest link's distance."""

    size: int
    dimensions: int
    blocks: int
    degree: int

    @cached_property
    def point_type(self) -> np.dtype:
        return np.dtype(
            [
                ("node", select_int_type(self.size)),
                ("bound", "<f4"),
                ("code", code_dtype(self.dimensions)),
            ]
        )

    @cached_property
    def link_type(self) -> np.dtype:
        id_type = select_int_type(self.size)
        return np.dtype(
            [("node", id_type), ("link", id_type), ("distance", "<f4"), ("fresh", "?")]
        )

    def first_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each node's ``code`` and initial ``links`` to its block, with infinity as a placeholder distance."""
        for batch in batches:
            points, (rows, links) = np.zeros(
                len(batch), self.point_type
            ), flatten_list_array(batch["links"])
            points["node"], points["code"] = batch["node"].to_numpy(), code_records(
                batch["code"]
            )
            yield self._batch(_POINTS, points)
            yield self._batch(_LINKS, self._links(points["node"][rows], links, np.inf))

    def compare_leaf(self, leaf: pa.Table) -> pa.Table:
        """Generate candidate links from each node to its nearest neighbours within the leaf."""
        leaf = leaf.sort_by("node")
        nodes = leaf["node"].to_numpy()
        points = decode(leaf["code"])
        k = min(NUM_CANDIDATES, len(leaf) - 1)
        points -= np.median(points, axis=0)
        # Omit each row's own squared norm, which does not affect the ranking within that row.
        distances = points @ (-2 * points.T)
        distances += np.square(points).sum(axis=1)
        np.fill_diagonal(distances, np.inf)
        candidates = np.empty((k, len(leaf)), self.link_type)
        for links in candidates:
            nearest = distances.argmin(axis=1)
            distances[np.arange(len(leaf)), nearest] = np.inf
            links[:] = self._links(
                nodes, nodes[nearest], np.square(points - points[nearest]).sum(axis=1)
            )
        return pa.table(self._batch(_LINKS, candidates.ravel()))

    def link_ends(
        self, round_id: int, wave: range, block: int, payload: bytes
    ) -> Iterator[tuple]:
        """Send a block's links to the hubs at either endpoint that belong to ``wave``.

        Each hub samples up to ``degree`` reverse neighbours, ranked by a hash in place of the distance. The limit is
        also applied before the shuffle, so nodes with a high in-degree do not cause skew.
        """
        if block in wave:
            yield block, _LINKS, payload
        links = np.frombuffer(payload, self.link_type)
        target_blocks = links["link"] % self.blocks
        links = links.compress(
            (target_blocks >= wave.start) & (target_blocks < wave.stop)
        )
        hashes = unsigned_xxhash64(links["link"], links["node"], round_id)
        back_links = self._links(links["link"], links["node"], hashes, links["fresh"])
        yield from self._parcels(_BACK_LINKS, self._nearest(back_links))

    def seats(self, _: int, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Send each hub-to-member link to the member's block, skipping hubs with no fresh links."""
        by_kind = self._opened(messages)
        hub_links = np.concatenate(
            [by_kind[_LINKS], self._nearest(by_kind[_BACK_LINKS])]
        )
        hubs = hub_links["node"] // self.blocks
        return self._parcels(
            _LINKS,
            hub_links.compress(np.bincount(hubs, hub_links["fresh"])[hubs] > 0),
            to="link",
        )

    def members(self, _: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        """Send each message of hub-to-member links back to the hubs' block, along with the points it references."""
        points = np.frombuffer(next(messages)[1], self.point_type)
        for kind, payload in messages:
            hub_links = np.frombuffer(payload, self.link_type)
            block = int(hub_links["node"][0]) % self.blocks
            rows = np.sort(hub_links["link"] // self.blocks)
            yield block, kind, payload
            yield block, _POINTS, points.take(rows[run_start_mask(rows)]).tobytes()

    def compare(self, _: int, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Compare each hub's member pairs where either link is fresh, and emit candidates below a node's ``bound``."""
        by_kind = self._opened(messages)
        points = by_kind[_POINTS]
        hub_links = by_kind[_LINKS]
        order = np.argsort(points["node"])
        positions = np.searchsorted(points["node"][order], hub_links["link"])
        members, fresh = _build_candidate_matrix(
            hub_links["node"] // self.blocks, positions, hub_links["fresh"]
        )
        members = np.where(members >= 0, order[members], -1)

        candidates = []
        batch_size = max(
            _UNPACKED // (members.shape[1] * max(self.dimensions, members.shape[1])), 1
        )
        for start in range(0, len(members), batch_size):
            indices = members[start : start + batch_size]
            is_fresh = fresh[start : start + batch_size]
            candidates.append(
                self._links(
                    *_nearest_candidates(points.take(indices), indices >= 0, is_fresh)
                )
            )
        del by_kind, points, hub_links
        return self._parcels(_LINKS, self._nearest(np.concatenate(candidates)))

    def keep_nearest(self, block: int, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Keep the nearest of each node's existing and candidate links. A rediscovered link is not marked fresh."""
        by_kind = self._opened(messages)
        by_kind[_OLD_LINKS]["fresh"] = False
        all_links = np.concatenate([by_kind.pop(_OLD_LINKS), by_kind.pop(_LINKS)])
        links = self._nearest(
            all_links.take(np.argsort(np.isinf(all_links["distance"]), kind="stable"))
        )
        points = by_kind[_POINTS].take(np.argsort(by_kind[_POINTS]["node"]))
        sizes = np.bincount(links["node"] // self.blocks)
        points["bound"] = np.where(
            sizes == self.degree, links["distance"][np.cumsum(sizes) - 1], np.inf
        )
        yield block, points.tobytes(), links.tobytes(), int(links["fresh"].sum())

    def as_lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Unpack each block's ``links`` into adjacency lists, one row per node."""
        for payload in (payload for batch in batches for payload in batch["links"]):
            links = np.frombuffer(payload.as_buffer(), self.link_type)
            nodes, sizes = np.unique(links["node"].astype(np.int64), return_counts=True)
            lists = {
                "links": links["link"].astype(np.int64),
                "distances": links["distance"],
                "fresh": links["fresh"],
            }
            columns = {
                name: to_list_array(sizes_to_offsets(sizes), values.copy())
                for name, values in lists.items()
            }
            yield pa.record_batch({"node": nodes} | columns)

    def _links(
        self,
        nodes: np.ndarray,
        targets: np.ndarray,
        distances: np.ndarray | float,
        fresh: np.ndarray | bool = True,
    ) -> np.ndarray:
        links = np.empty(len(nodes), self.link_type)
        links["node"], links["link"], links["distance"], links["fresh"] = (
            nodes,
            targets,
            distances,
            fresh,
        )
        return links

    def _nearest(self, links: np.ndarray) -> np.ndarray:
        sources = np.unique(links["node"], return_inverse=True)[1]
        return links.take(
            _top_k_per_node(sources, links["link"], links["distance"], self.degree)
        )

    def _parcels(
        self, kind: int, records: np.ndarray, to: str = "node"
    ) -> Iterator[tuple]:
        """Pack ``records`` into one message per destination block, routed by the node id in field ``to``."""
        blocks = (records[to] % self.blocks).astype(np.min_scalar_type(self.blocks))
        order = np.argsort(blocks, kind="stable")
        return (
            (block, kind, part.tobytes())
            for block, part in runs(blocks[order], records.take(order))
        )

    def _batch(self, kind: int, records: np.ndarray) -> pa.RecordBatch:
        fields = pa.struct(
            {"block": pa.int64(), "kind": pa.int64(), "records": pa.binary()}
        )
        return pa.RecordBatch.from_struct_array(
            pa.array(list(self._parcels(kind, records)), fields)
        )

    def _opened(self, messages: Iterable[tuple]) -> dict[int, np.ndarray]:
        """Deserialize a block's ``messages`` into one record array per kind."""
        buffers = {kind: bytearray() for kind in _KINDS}
        for kind, payload in messages:
            buffers[kind] += payload
        dtypes = dict.fromkeys(_KINDS, self.link_type) | {_POINTS: self.point_type}
        return {kind: np.frombuffer(buffers[kind], dtypes[kind]) for kind in _KINDS}


def _build_candidate_matrix(
    hubs: np.ndarray, members: np.ndarray, fresh: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of distinct members per hub, padded with -1, and a mask of the fresh links."""
    keys = np.sort(hubs.astype(np.int64) << 32 | members << 1 | ~fresh)
    keys = keys[run_start_mask(keys >> 1)]
    rows, cols = explode_indices(np.unique(keys >> 32, return_counts=True)[1])
    matrix = np.full((rows[-1] + 1, cols.max() + 1), -1)
    is_fresh = np.zeros((rows[-1] + 1, cols.max() + 1), bool)
    matrix[rows, cols], is_fresh[rows, cols] = (
        keys.astype(np.uint32) >> 1,
        keys & 1 == 0,
    )
    return matrix, is_fresh


def _nearest_candidates(
    members: np.ndarray, taken: np.ndarray, is_fresh: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (nodes, candidates, distances) given one row of points per hub. Ties go to the lower column index."""
    points = decode_records(members["code"])
    cols = np.arange(members.shape[1], dtype=np.uint32)
    points -= points[:, :1].copy()
    squared_norms = np.where(taken, np.einsum("hid,hid->hi", points, points), np.inf)
    distances = -2 * points @ points.transpose(0, 2, 1)
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None]
    np.abs(distances, out=distances)
    stale_penalty = np.where(is_fresh, np.float32(0), np.inf)
    distances += np.minimum(stale_penalty[:, :, None], stale_penalty[:, None])
    distances[:, cols, cols] = np.inf
    # Store the column index in the low bits of each distance so it can be recovered after sorting.
    index_mask = np.uint32((1 << len(cols).bit_length()) - 1)
    top_cols = (
        np.sort(distances.view(np.uint32) & ~index_mask | cols)[:, :, :NUM_CANDIDATES]
        & index_mask
    )
    top_distances = np.take_along_axis(distances, top_cols, axis=2)
    hub, member, _ = selected = np.nonzero(top_distances < members["bound"][:, :, None])
    return (
        members["node"][hub, member],
        members["node"][hub, top_cols[selected]],
        top_distances[selected],
    )


def _top_k_per_node(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each source node's ``count`` nearest targets, ordered by source and distance.

    Repeated (source, target) pairs are deduplicated, keeping the first occurrence.
    """
    pair_keys = sources * (targets.max(initial=0).astype(np.int64) + 1) + targets
    order = np.argsort(pair_keys)
    first = np.minimum.reduceat(order, np.flatnonzero(run_start_mask(pair_keys[order])))
    # Non-negative floats sort in the same order as their bit patterns.
    sort_keys = sources[first].astype(np.int64) << 32 | distances[first].astype(
        np.float32
    ).view(np.uint32)
    return first[np.argsort(sort_keys, kind="stable")][
        explode_indices(np.bincount(sources[first]))[1] < count
    ]
