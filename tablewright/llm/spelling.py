"""Group rare spelling variants under their most frequent form using a letter-count trie.

Spark handles the top of the trie. A *branch* is a partition of words with equal counts across coarse letter groups,
using the fewest groups that keep every branch small. Each word is shuffled to the branches reachable with at most one
count increment and one decrement, where a task searches the finer levels with ``letter_trie.py``. The search is
exhaustive: oversized branches are split across tasks, so no word or candidate is dropped.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tablewright.functions.constants import constant_array
from tablewright.llm.columns import sanitized_text
from tablewright.llm.letter_trie import COUNT_BITS, GROUPS, LetterTrie, count_vectors
from tablewright.operators.joins import lookup
from tablewright.workspace import (
    write_with_metrics,
    eager_shuffle_cleanup,
    repartition_for_parallelism,
    stash,
    materialize_result,
)

# The ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

# Code points are bucketed modulo this value, which bounds the group lookup table for any script.
LETTER_SLOTS = 1_024
# A branch key is a 64-bit integer with one byte per coarse letter group.
MAX_WIDE_GROUPS = 7
QUERIES_PER_MEMBER = 4

# Row roles: a word indexed in its own branch, a query from the same branch, and a query from another branch.
_MEMBER, _AT_HOME, _FROM_ELSEWHERE = range(3)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters in ``text``.

    Only A to Z are lowercased. Null or empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        sanitized_text(), lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    words = repartition_for_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", explode(matches).alias("word")
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(col("word").rlike("[A-Z]"), lowercased).otherwise(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    task_words: int = 100_000,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the occurrence count and ``n_near`` the number of qualifying words at Levenshtein distance 1. ``form`` is
    the most frequent of those neighbours (the smallest on a tie), provided its count ``form_n`` is at least ``ratio``
    times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has none.

    Null words and other columns are ignored, words are never truncated, and empty input gives empty output. Each task
    holds an index trie of about ``task_words`` words and a query trie a few times that size.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or following forms might never end"
        )
    word = make_valid_utf8(col("word").cast("string")).alias("word")

    def build_variants() -> DataFrame:
        counts = occurrences.groupBy(word).agg(F.count("*").alias("n"))
        # Referencing the aggregate blocks predicate pushdown, so length is checked per distinct word, not per row.
        is_eligible = when(col("n") >= min_count, length("word")) >= min_length
        vocabulary = stash(counts.filter(is_eligible), "vocabulary")
        neighbours = _find_similar_words(vocabulary, task_words).groupBy("word")
        best_match = F.min(struct((-col("other_n")).alias("rank"), "other", "other_n"))
        neighbours = neighbours.agg(
            F.count("*").alias("n_near"),
            F.max("n").alias("n"),
            best_match.alias("best"),
        )
        form = when(col("best.other_n") >= ratio * col("n"), col("best"))
        forms = stash(
            neighbours.select(
                "word",
                "n_near",
                form["other"].alias("form"),
                form["other_n"].alias("form_n"),
            )
        )
        with_roots = vocabulary.join(forms, "word", "left").join(
            _resolve_roots(forms), "word", "left"
        )
        return with_roots.selectExpr(
            "word",
            "form",
            "nvl(root, word) AS root",
            "n",
            "nvl(n_near, 0) AS n_near",
            "form_n",
        )

    with eager_shuffle_cleanup(occurrences.sparkSession):
        return materialize_result(occurrences.sparkSession, build_variants, "variants")


def _letter_groups(vocabulary: DataFrame) -> np.ndarray:
    """Assign each code point slot to a letter group, balancing total frequency across groups."""
    letters = repartition_for_parallelism(vocabulary).select(
        explode(split("word", "")).alias("letter")
    )
    frequencies = letters.groupBy(F.ascii("letter") % LETTER_SLOTS).count().collect()
    slot_to_group = np.zeros(LETTER_SLOTS, np.int64)
    group_totals = np.zeros(GROUPS)
    for slot, count in sorted(frequencies, key=lambda row: (-row[1], row[0])):
        slot_to_group[slot] = group_totals.argmin()
        group_totals[slot_to_group[slot]] += count
    return slot_to_group


def _branch_key(num_groups: int) -> Column:
    """Pack the counts in ``vector`` into a branch key, merging letter groups by index modulo ``num_groups``."""
    counts = [
        f"(shiftright(vector, {COUNT_BITS * group}) & {2**COUNT_BITS - 1})"
        for group in range(GROUPS)
    ]
    return expr(
        " + ".join(
            f"shiftleft({count}, {8 * (group % num_groups)})"
            for group, count in enumerate(counts)
        )
    )


def _candidate_branches(num_groups: int) -> Column:
    """Explode ``branch`` into itself and larger keys within one edit. Matching is symmetric, so one direction suffices."""
    units = [0, *(1 << 8 * group for group in range(num_groups))]
    deltas = constant_array(
        [
            0,
            *(increment - decrement for decrement, increment in combinations(units, 2)),
        ],
        "bigint",
    )
    return explode(transform(deltas, lambda delta: col("branch") + delta))


def _find_similar_words(vocabulary: DataFrame, task_words: int) -> DataFrame:
    """Return all ``word`` and ``other`` pairs at edit distance 1, with their counts ``n`` and ``other_n``."""
    slot_to_group = _letter_groups(vocabulary)

    def compute_vectors(words: pa.Array) -> pa.Array:
        return pa.array(count_vectors(words, slot_to_group))

    words = stash(
        vocabulary.withColumn("vector", arrow_udf(compute_vectors, "long")("word")),
        "vectors",
    )
    for num_groups in range(1, MAX_WIDE_GROUPS + 1):
        keyed_words = words.withColumn("branch", _branch_key(num_groups))
        branch_sizes, metrics = write_with_metrics(
            keyed_words.groupBy("branch").count(), stash, largest=F.max("count")
        )
        if (metrics["largest"] or 0) <= task_words:
            break

    by_target = branch_sizes.select(
        _candidate_branches(num_groups).alias("target"), "branch", "count"
    ).groupBy("target")
    salt_counts = by_target.agg(
        ceil(expr("sum(count) FILTER (WHERE branch = target)") / task_words).alias(
            "slices"
        ),
        ceil(F.sum("count") / (QUERIES_PER_MEMBER * task_words)).alias("lanes"),
    )
    routed = lookup(
        keyed_words.withColumn("target", _candidate_branches(num_groups)),
        stash(salt_counts.dropna(), "tasks"),
        "target",
    )
    is_same_branch = col("branch") == col("target")

    def salt_and_replicate(
        df: DataFrame, role: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64("word"), col(salt_col))
        replica = explode(sequence(lit(0), col(replica_col) - 1))
        return df.select(
            "target",
            salt.alias(salt_col),
            replica.alias(replica_col),
            role.alias("role"),
            "word",
            "n",
            "vector",
        )

    members = salt_and_replicate(
        routed.filter(is_same_branch), lit(_MEMBER), "slices", "lanes"
    )
    queries = salt_and_replicate(
        routed,
        when(is_same_branch, _AT_HOME).otherwise(_FROM_ELSEWHERE),
        "lanes",
        "slices",
    )
    search_groups = members.unionByName(queries).groupBy("target", "slices", "lanes")
    return search_groups.applyInArrow(
        _search_branch, "word string, n long, other string, other_n long"
    )


def _search_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of query words and branch members at edit distance 1, in both directions."""
    rows = pa.concat_batches(list(batches))
    is_member = pc.equal(rows["role"], _MEMBER)
    queries = rows.filter(pc.invert(is_member))
    members = rows.filter(is_member)
    if not (len(queries) and len(members)):
        return
    query_trie, member_trie = (
        LetterTrie(side["word"], side["vector"].to_numpy())
        for side in (queries, members)
    )
    column_names = ["word", "n", "other", "other_n"]
    for query_indices, member_indices in query_trie.near_pairs(member_trie):
        left = queries.take(query_indices)
        right = members.take(member_indices)
        yield pa.record_batch(
            [left["word"], left["n"], right["word"], right["n"]], column_names
        )
        # Only mirror cross-branch pairs; same-branch pairs are already found in both directions.
        mirrored = pa.record_batch(
            [right["word"], right["n"], left["word"], left["n"]], column_names
        )
        yield mirrored.filter(pc.equal(left["role"], _FROM_ELSEWHERE))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the path length per iteration."""
    links = forms.filter("form IS NOT NULL").select("word", col("form").alias("root"))
    while True:
        next_hops = lookup(links, links.toDF("root", "further"), "root", "left")
        next_hops, metrics = write_with_metrics(
            next_hops, stash, moved=F.count("further")
        )
        links = next_hops.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return links
