"""Measure vocabulary divergence between the sources of a language and find each source's distinctive terms.

Each source is modelled as a smoothed distribution over the terms that meet a minimum document frequency in its
language. Distributions are compared term by term using triangular discrimination, (p - q)^2 / (p + q). Probabilities
are fixed-point integers scaled by 10^9 and every division rounds down, so results do not depend on summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tablewright.llm.term_counts import count_terms
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import top_per_group
from tablewright.workspace import eager_shuffle_cleanup, stash, materialize_result

GROUP = ("lang", "source")
FIXED_POINT_SCALE = 1_000_000_000
# Approximate tile dimensions: a task compares two panels (hash buckets of sources) on one stripe (bucket of terms).
SOURCES_PER_PANEL = 64
TERMS_PER_TILE = 16_384


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    panel_sources: int = SOURCES_PER_PANEL,
    tile_terms: int = TERMS_PER_TILE,
) -> DataFrame:
    """Compare sources by their ``text``, returning ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows. Within a source or a
    whole language, a term with ``count`` of the N occurrences has the scaled probability
    1 + floor(10^9 (count + s) / (N + s V)), where s is ``smoothing``.

    - Part ``pair`` has every other source of the language as ``item``, and the sum over the vocabulary as ``value``.
    - Part ``term`` has the ``top_terms`` that are overrepresented in the source relative to its language.

    Ranks start at 1 within each source and part, ordered by value descending and then by item. A null ``lang``,
    ``source`` or ``text`` is treated as empty, texts are never truncated, duplicate rows are all counted, and other
    columns are ignored. A source without terms still gets its ``pair`` rows, and empty input gives empty output.
    """
    spark = docs.sparkSession

    def count_frequent_terms() -> DataFrame:
        term_window = Window.partitionBy("lang", "term")
        counts = count_terms(docs, GROUP, min_documents).select(
            *GROUP,
            "term",
            col("n_occurrences").alias("n"),
            F.sum("n_occurrences").over(term_window).alias("lang_n"),
            F.sum("n_documents").over(term_window).alias("lang_documents"),
            (col("source") == F.min("source").over(term_window)).alias("is_first"),
        )
        return counts.filter(col("lang_documents") >= min_documents).drop(
            "lang_documents"
        )

    def smoothed_prob(count: str, total: str) -> Column:
        denominator = f"{total} + {smoothing} * n_terms"
        return expr(
            f"1 + CAST({count} + {smoothing} AS decimal(20)) * {FIXED_POINT_SCALE} DIV greatest({denominator}, 1)"
        )

    with eager_shuffle_cleanup(spark):
        term_counts = materialize_result(spark, count_frequent_terms, "kept-terms")
        sources = stash(
            _compute_source_totals(docs, term_counts).withColumn(
                "unseen", smoothed_prob("0", "total")
            ),
            "sources",
        )
    probs = lookup(term_counts, sources, GROUP).withColumns(
        {"p": smoothed_prob("n", "total"), "q": smoothed_prob("lang_n", "lang_total")}
    )

    order = [desc("value"), "item"]
    overrepresented = probs.filter("p > q").selectExpr(
        *GROUP, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    pairs = _compute_pairwise_divergence(probs, sources, panel_sources, tile_terms)
    pairs = pairs.withColumn(
        "seq", row_number().over(Window.partitionBy(*GROUP).orderBy(*order))
    )
    terms = top_per_group(overrepresented, GROUP, order, top_terms)
    combined = pairs.withColumn("part", lit("pair")).unionByName(
        terms.withColumn("part", lit("term"))
    )
    return combined.selectExpr(*GROUP, "part", "item", "value", "seq AS rank")


def _compute_source_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each source's in-vocabulary ``total`` and its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    source_keys = docs.select(
        [coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP]
    )
    combined = term_counts.select(*GROUP, "n", "is_first").union(
        source_keys.select(*GROUP, lit(0), lit(False))
    )
    totals = stash(
        combined.groupBy(*GROUP).agg(
            F.sum("n").alias("total"), count_if("is_first").alias("firsts")
        ),
        "sizes",
    )
    lang_totals = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("firsts").alias("n_terms"),
        F.count("*").alias("n_sources"),
    )
    return lookup(totals.drop("firsts"), lang_totals, "lang")


def _compute_pairwise_divergence(
    probs: DataFrame, sources: DataFrame, panel_sources: int, tile_terms: int
) -> DataFrame:
    """Compute the divergence ``value`` between each source and every other source (``item``) over bounded-size tiles.

    Only probabilities of observed terms are shuffled. Each tile fills in the rest from the source's header row.
    """
    n_panels = ceil(col("n_sources") / panel_sources)
    n_stripes = greatest(ceil(col("n_terms") / tile_terms), lit(1))
    panel = pmod(xxhash64("source"), n_panels)

    def replicate_to_tiles(df: DataFrame, *columns: Column | str) -> DataFrame:
        replicated = df.filter("n_sources > 1").withColumn(
            "facing", explode(sequence(lit(0), n_panels - 1))
        )
        tile = least(panel, "facing") * n_panels + greatest(panel, "facing")
        return replicated.select(*GROUP, tile.alias("tile"), "stripe", *columns)

    source_stripes = sources.withColumn(
        "stripe", explode(sequence(lit(0), n_stripes - 1))
    )
    is_diagonal = (panel == col("facing")).alias("one_panel")
    headers = replicate_to_tiles(
        source_stripes,
        col("unseen").alias("p"),
        panel.alias("panel"),
        is_diagonal,
        "n_terms",
    )
    cells = replicate_to_tiles(
        probs.withColumn("stripe", pmod(xxhash64("term"), n_stripes)), "p", "term"
    )
    tiles = headers.unionByName(cells, allowMissingColumns=True).groupBy(
        "lang", "tile", "stripe"
    )
    sums = tiles.applyInArrow(
        lambda tile: _compare(tile),
        "lang string, source string, item string, value long",
    )
    return sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial sums. Stripe 0 adds an all-unseen baseline, which each stripe corrects for its terms."""
    is_cell = tile["term"].is_valid().to_numpy()
    headers = tile.filter(~is_cell)
    cells = tile.filter(is_cell)
    unseen = headers["p"].to_numpy()
    panel = headers["panel"].to_numpy()
    sources = pa.concat_arrays(
        [*headers["source"].chunks, *cells["source"].chunks]
    ).dictionary_encode()
    terms = cells["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    probs[sources.indices.to_numpy()[len(headers) :], terms.indices.to_numpy()] = cells[
        "p"
    ].to_numpy()

    header = headers.slice(0, 1).to_pylist()[0]
    sums = np.stack(
        [
            _triangular_discrimination(source_probs, probs).sum(axis=1)
            for source_probs in probs
        ]
    )
    sums += _triangular_discrimination(unseen[:, None], unseen) * (
        header["n_terms"] * (header["stripe"] == 0) - probs.shape[1]
    )
    left, right = np.nonzero(
        ~np.eye(len(panel), dtype=bool)
        if header["one_panel"]
        else panel[:, None] != panel
    )
    pairs = (
        headers.select(GROUP)
        .take(left)
        .append_column("item", headers["source"].take(right))
    )
    return pairs.append_column("value", [sums[left, right]])
