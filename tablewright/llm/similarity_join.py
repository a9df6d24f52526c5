"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each shingle set is represented by a fixed number of its shingles, selected by MinHash. A run recursively partitions
the sets into buckets on a few of these tokens, resampled for each bucket. The sampling rate is chosen so that a pair
at the threshold is expected to share one bucket. Small buckets are compared exhaustively on their full shingle sets,
and enough runs are executed in parallel to reach the target recall.

Identical sets are deduplicated before the join. Pairs are never materialized as rows: a comparison returns each set's
link count and a single link that preserves connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tablewright.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    first_occurrence_mask,
    flatten_list_array,
    mix64,
)
from tablewright.llm.columns import (
    pack_columns,
    apply_text_udf,
    text_tag,
    unpack_columns,
    sanitized_text,
)
from tablewright.llm.components import connected_components, find_component_roots
from tablewright.llm.words import shingles
from tablewright.operators.joins import lookup, lookup_large_rows
from tablewright.operators.reshape import union_by_name
from tablewright.workspace import repartition_for_parallelism, stash, materialize_result

TOKENS = 128
_TOKEN_BYTES = 2
# Cells of the set-by-shingle incidence matrix to multiply per block.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ChosenPathJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives, and a pair exactly at the threshold is found with probability at least ``recall``.
    Bucket sizes are checked at each of ``depths``, and buckets with at most ``bucket_size`` sets stop splitting. Those
    still oversized at the last depth are mostly near-duplicate clusters. They are compared anyway, split into parts of
    about ``part_sets`` sets or ``part_shingles`` shingles, with two parts per task.

    Case and punctuation are ignored. A text shorter than a shingle counts as one shingle; a null text or one without
    words has no links. Rows with the same ``doc_id`` are one document, and if their texts differ, a representative is
    chosen by hash. Rows with a null id are excluded from the join.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    bucket_size: int = 128
    depths: Sequence[int] = (4, 7, 10)
    part_sets: int = 512
    part_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie from 0.2 to 1, and the recall between 0 and 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its component's minimum id as ``class_id`` and its link count as ``n_links``."""
        return self._classified(docs, count_links=True).select(
            "doc_id", "class_id", "n_links"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per class, the one with the smallest ``doc_id``, plus all rows with a null id.

        Link counts are not needed, so comparisons between sets already known to be connected are skipped. This makes
        the cost of a near-duplicate cluster linear in its size rather than quadratic.
        """
        classified = self._classified(docs, count_links=False)
        packed_docs = pack_columns(docs, doc_id=col("doc_id"), text_tag=text_tag())
        duplicate_ids = stash(
            classified.filter("class_id != doc_id OR n_rows > 1").select("doc_id"),
            "surplus",
        )
        deduplicated = lookup_large_rows(
            packed_docs, duplicate_ids, ["doc_id"], "left_anti"
        )
        repeated_roots = classified.filter("class_id = doc_id AND n_rows > 1").select(
            "doc_id", "text_tag"
        )
        if not repeated_roots.isEmpty():
            deduplicated = deduplicated.unionByName(
                lookup(
                    packed_docs, repeated_roots, repeated_roots.columns, "left_semi"
                ).dropDuplicates(["doc_id"])
            )
        return unpack_columns(deduplicated)

    def runs(self) -> int:
        """Return the fewest runs for a pair at the threshold to reach the last depth with probability ``recall``."""
        shared_tokens = np.arange(TOKENS + 1)
        binomial_pmf = [
            math.comb(TOKENS, n)
            * self.threshold**n
            * (1 - self.threshold) ** (TOKENS - n)
            for n in shared_tokens
        ]
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        collision_prob = np.ones(TOKENS + 1)
        for _ in range(self.depths[-1]):
            miss_prob = 1 - shared_tokens / TOKENS * collision_prob
            collision_prob = 1 - miss_prob**num_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        return next(
            num_runs
            for num_runs in count(1)
            if np.dot(binomial_pmf, (1 - collision_prob) ** num_runs) <= 1 - self.recall
        )

    def _classified(self, docs: DataFrame, count_links: bool) -> DataFrame:
        texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")

        def classify() -> DataFrame:
            signatures = repartition_for_parallelism(texts).withColumn(
                "it", _signature(self.shingle_words, self.seed)
            )
            signatures = stash(
                signatures.select("doc_id", "it.*", text_tag().alias("text_tag")),
                "signatures",
            )
            has_duplicate_ids = signatures.agg(
                F.count("*") > count_distinct("doc_id")
            ).first()[0]
            unique_docs = (
                _deduplicate_by_id(signatures)
                if has_duplicate_ids
                else signatures.withColumn("n_rows", lit(1))
            )
            representative = F.min(
                struct(col("doc_id").alias("set_id"), "text_tag", "size", "tokens")
            ).alias("it")
            sets = (
                unique_docs.filter("size > 0")
                .groupBy("digest")
                .agg(representative, F.count("*").alias("copies"))
            )
            sets = stash(sets.select("digest", "it.*", "copies"), "sets")

            matches, roots = self._connect(texts, sets, count_links, has_duplicate_ids)
            link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
            linked_sets = (
                sets.join(link_counts, "set_id", "left")
                .filter("copies > 1 OR links > 0")
                .join(roots, "set_id", "left")
            )
            linked_sets = stash(
                linked_sets.select("digest", "set_id", "root", "copies", "links"),
                "linked",
            )
            return lookup(unique_docs, linked_sets, "digest", "left").selectExpr(
                "doc_id",
                "coalesce(root, set_id, doc_id) AS class_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
                "text_tag",
                "n_rows",
            )

        return materialize_result(docs.sparkSession, classify, "classes")

    def _split(self, paths: DataFrame) -> DataFrame:
        """Split each bucket one level, on an average of ``1 / threshold`` token positions seeded by its path."""
        num_children = floor(
            1 / self.threshold + pmod("path", lit(1 << 20)) / (1 << 20)
        ).cast("int")
        paths = paths.withColumn("child", explode(sequence(lit(1), num_children)))
        token_idx = pmod(xxhash64("path", "child"), lit(TOKENS)).cast("int")
        token = substring("tokens", token_idx * _TOKEN_BYTES + 1, lit(_TOKEN_BYTES))
        return paths.select(
            "set_id", "tokens", xxhash64("path", "child", token).alias("path")
        )

    def _final_buckets(self, sets: DataFrame) -> DataFrame:
        """Return each set in a non-singleton final bucket, with the ``leaders`` (minimum set ids) of those buckets."""
        tokens = sets.select("set_id", "tokens")
        paths = repartition_for_parallelism(tokens).withColumn(
            "run", explode(sequence(lit(1), lit(self.runs())))
        )
        paths = paths.withColumn("path", xxhash64(lit(self.seed), "run"))
        final_members = []
        for prev_depth, depth in pairwise([0, *self.depths]):
            for _ in range(prev_depth, depth):
                paths = self._split(paths)
            assignments = stash(paths.select("set_id", "path"), "paths")
            buckets = assignments.groupBy("path").agg(
                F.count("*").alias("members"), F.min("set_id").alias("leader")
            )
            candidates = stash(
                lookup(
                    assignments, stash(buckets.filter("members > 1"), "buckets"), "path"
                ),
                "members",
            )
            needs_split = (col("members") > self.bucket_size) & lit(
                depth < self.depths[-1]
            )
            final_members.append(candidates.filter(~needs_split))
            if candidates.filter(needs_split).isEmpty():
                break
            # Only sets in oversized buckets are split further, which avoids shuffling the tokens of the other sets.
            pending_sets = (
                candidates.filter(needs_split)
                .groupBy("set_id")
                .agg(collect_list("path").alias("paths"))
            )
            paths = lookup_large_rows(
                tokens, stash(pending_sets, "onward"), ["set_id"]
            ).withColumn("path", explode("paths"))
        return (
            union_by_name(final_members)
            .groupBy("set_id")
            .agg(collect_set("leader").alias("leaders"))
        )

    def _connect(
        self,
        texts: DataFrame,
        sets: DataFrame,
        count_links: bool,
        has_duplicate_ids: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``_compare`` output and each set's final ``root``. Complete link counts require ``count_links``.

        Different runs often find the same groups. To avoid redundant work, buckets with the same leader are compared
        together, as are buckets that ``_merge_buckets`` finds to contain mostly the same sets.
        """
        load = least(
            greatest(col("size") / self.part_shingles, lit(1 / self.part_sets)),
            lit(1.0),
        )
        members = _merge_buckets(stash(self._final_buckets(sets), "leaders"))
        members = stash(
            members.join(sets.select("set_id", "text_tag", "size", "copies"), "set_id"),
            "members",
        )
        assignments = members.select(
            "set_id", explode("leaders").alias("leader"), load.alias("load")
        )
        part_counts = stash(
            assignments.groupBy("leader")
            .agg(ceil(F.sum("load")).alias("parts"))
            .filter("parts > 1"),
            "parts",
        )

        def join_texts_to_buckets(
            selected_sets: DataFrame, buckets: DataFrame, how: str
        ) -> DataFrame:
            rows = texts.select(
                col("doc_id").alias("set_id"), text_tag().alias("text_tag"), "text"
            )
            rows = lookup(rows, selected_sets, ["set_id", "text_tag"])
            rows = rows.dropDuplicates(["set_id"]) if has_duplicate_ids else rows
            return lookup(
                rows.withColumn("leader", explode("leaders")),
                buckets,
                "leader",
                how,
                keys_from=assignments,
            )

        def compare_parts(
            rows: DataFrame, part_expr: str, part_range_expr: str
        ) -> DataFrame:
            return stash(
                _compare(
                    _build_comparison_tiles(rows, part_expr, part_range_expr),
                    self.shingle_words,
                    self.threshold,
                ),
                "compared",
            )

        def find_roots(*edge_dfs: DataFrame) -> DataFrame:
            return connected_components(
                union_by_name(edge_dfs).select("set_id", "root")
            ).withColumnRenamed("node", "set_id")

        part_range_expr = (
            "0, parts - 1"
            if count_links
            else "greatest(part - 1, 0), least(part + 1, parts - 1)"
        )
        matches = compare_parts(
            join_texts_to_buckets(members, part_counts, "left").fillna(1, ["parts"]),
            "pmod(xxhash64(set_id), parts)",
            part_range_expr,
        )
        roots = find_roots(matches)
        if count_links or part_counts.filter("parts > 2").isEmpty():
            return matches, roots

        # Comparing adjacent parts has connected most of each cluster. Only sets outside the largest component still
        # need comparing with all others, so they go in the first parts and that component is compared only with those.
        root = coalesce("root", "set_id").alias("root")
        large_bucket_members = stash(
            lookup(assignments, part_counts.filter("parts > 2"), "leader").join(
                roots, "set_id", "left"
            ),
            "seats",
        )
        components = large_bucket_members.groupBy("leader", "parts", root).agg(
            F.sum("load").alias("load")
        )
        agg_exprs = max_by("root", "load").alias("main"), ceil(
            F.sum("load") - F.max("load")
        ).alias("open")
        disconnected_buckets = stash(
            components.groupBy("leader", "parts").agg(*agg_exprs).filter("open > 0"),
            "divided",
        )
        if disconnected_buckets.isEmpty():
            return matches, roots
        pending_sets = (
            lookup(
                large_bucket_members,
                disconnected_buckets.select("leader"),
                "leader",
                "left_semi",
            )
            .select("set_id", root)
            .distinct()
        )
        rows = join_texts_to_buckets(
            stash(members.join(pending_sets, "set_id"), "members"),
            disconnected_buckets,
            "inner",
        )
        part_expr = "IF(root = main, open + pmod(xxhash64(set_id), parts), pmod(xxhash64(set_id), open))"
        additional_matches = compare_parts(
            rows, part_expr, "0, open - 1 + IF(root = main, 0, parts)"
        )
        return matches.union(additional_matches), find_roots(roots, additional_matches)


def _deduplicate_by_id(signatures: DataFrame) -> DataFrame:
    """Return the maximum signature for each ``doc_id``, with its row count as ``n_rows``."""
    max_signature = F.max(struct(*signatures.drop("doc_id").columns)).alias("it")
    unique_docs = signatures.groupBy("doc_id").agg(
        max_signature, F.count("*").alias("n_rows")
    )
    return stash(unique_docs.select("doc_id", "it.*", "n_rows"), "documents")


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets, returning each set's merged ``leaders`` and original ``bucket_leaders``.

    A near-duplicate cluster spans many buckets with different leaders, and its texts would be shuffled and compared
    once per leader. If over half of a leader's sets have the same minimum leader, all are reassigned to that leader.
    """
    assignments = members.select(
        "set_id",
        array_min("leaders").alias("smallest"),
        explode("leaders").alias("leader"),
    )
    overlap_counts = assignments.groupBy("leader", "smallest").count()
    has_majority = (2 * F.max("count") > F.sum("count")).alias("agreed")
    merge_targets = overlap_counts.groupBy("leader").agg(
        max_by("smallest", "count").alias("host"), has_majority
    )
    merge_targets = stash(
        merge_targets.filter("agreed AND host != leader").drop("agreed"), "hosts"
    )
    return (
        lookup(assignments, merge_targets, "leader", "left")
        .groupBy("set_id")
        .agg(
            collect_set(coalesce("host", "leader")).alias("leaders"),
            collect_set("leader").alias("bucket_leaders"),
        )
    )


def _build_comparison_tiles(
    rows: DataFrame, part_expr: str, part_range_expr: str
) -> DataFrame:
    """Replicate each text to its comparison tiles, keyed by ``leader`` and a pair of parts, ``low`` and ``high``.

    ``part_expr`` is the SQL for a row's own part; ``part_range_expr`` gives the first and last part to compare it with.
    """
    rows = rows.withColumn("part", expr(part_expr)).withColumn(
        "other", expr(f"explode(sequence({part_range_expr}))")
    )
    tile_keys = [
        "leader",
        least("part", "other").alias("low"),
        greatest("part", "other").alias("high"),
    ]
    smaller_leaders = F.filter("leaders", lambda leader: leader < col("leader"))
    smaller_leaders = transform(smaller_leaders, lambda leader: xxhash64(leader)).alias(
        "earlier"
    )
    bucket_hashes = transform("bucket_leaders", lambda leader: xxhash64(leader)).alias(
        "buckets"
    )
    return rows.select(
        *tile_keys,
        "part",
        "set_id",
        "copies",
        smaller_leaders,
        bucket_hashes,
        sanitized_text().alias("text"),
    )


def _signature(shingle_words: int, seed: int) -> Column:
    """Return a struct column with a 128-bit digest of a text's shingles, the shingle count and the MinHash tokens."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=TOKENS, dtype=np.uint32) | 1
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        row_indices, hashes = shingles(texts, shingle_words)
        sizes = np.bincount(row_indices, minlength=len(texts))
        nonempty_rows = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[nonempty_rows]
        hashes32 = hashes.astype(np.uint32)
        digests = np.zeros((len(texts), 2), np.uint64)
        tokens = np.zeros((len(texts), TOKENS), np.uint16)
        digests[nonempty_rows] = np.column_stack(
            [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))]
        )
        for token_idx, multiplier in enumerate(multipliers):
            tokens[nonempty_rows, token_idx] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        fields = [
            [row.tobytes() for row in digests],
            sizes,
            [row.tobytes() for row in tokens],
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "tokens"])

    return apply_text_udf(
        lambda: compute_signatures, "struct<digest: binary, size: long, tokens: binary>"
    )


def _compare(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Compare sets within each tile, returning each matched set's ``root`` and linked document count as ``links``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        row_indices, hashes = shingles(tile["text"].combine_chunks(), shingle_words)
        is_first = first_occurrence_mask(row_indices, hashes)
        sizes = np.bincount(row_indices[is_first])
        intersections = _intersection_sizes(
            row_indices[is_first], hashes[is_first], len(tile)
        )
        adjacency = (
            intersections >= threshold * (sizes[:, None] + sizes - intersections) - 1e-9
        )

        # Candidate pairs must share an original bucket leader; sharing a merged bucket is not enough.
        adjacency &= (
            _intersection_sizes(*flatten_list_array(tile["buckets"]), len(tile)) > 0
        )
        # Count each pair once: under its smallest common leader, in the tile for its two parts.
        adjacency &= (
            _intersection_sizes(*flatten_list_array(tile["earlier"]), len(tile)) == 0
        )
        sides = (
            np.arange(len(tile))
            if tile["low"][0] == tile["high"][0]
            else tile["part"].to_numpy()
        )
        adjacency &= sides[:, None] != sides
        set_ids = tile["set_id"]
        link_counts = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            {
                "set_id": set_ids,
                "root": set_ids.take(find_component_roots(adjacency)),
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    id_type = tiles.schema["set_id"].dataType.simpleString()
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        compare_tile, f"set_id {id_type}, root {id_type}, links long"
    )


def _intersection_sizes(
    set_indices: np.ndarray, elements: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful."""
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = set_indices[order][is_repeated]
    col_indices = np.cumsum(is_run_start[is_repeated]) - 1
    intersections = np.zeros((num_sets, num_sets))
    block_width = max(_MATRIX_CELLS // num_sets, 1)
    num_cols = col_indices.max(initial=-1) + 1
    for start in range(0, num_cols, block_width):
        block = slice(*np.searchsorted(col_indices, [start, start + block_width]))
        incidence = np.zeros((num_sets, min(block_width, num_cols - start)), np.float32)
        incidence[set_indices[block], col_indices[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
