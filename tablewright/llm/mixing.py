"""Mix data sources according to target weights, using only DataFrame functions.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from its documents in
hash order, up to an exact token cutoff. Only ids and sizes are sorted to find the cutoff; the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    when,
    xxhash64,
)

from tablewright.llm.columns import pack_columns, unpack_columns, sanitized_text
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import (
    ascending,
    cut_aggregate_into_ranges,
    cut_into_ranges,
    add_row_ids,
    add_running_totals,
)
from tablewright.workspace import stash, materialize_result

_BLANK = r"[\x20\x09-\x0D]"
_NOT_BLANK = r"[^\x20\x09-\x0D]"


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(f"{_NOT_BLANK}+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin from ``cycle``, in code point order, nulls last."""
    sources = add_row_ids(
        docs.select("source").distinct(), [ascending("source")], "place"
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 2.0,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the tokens ``taken`` from each row across all epochs.

    The budget is ``fraction`` times the total token count, split across sources by ``weights``. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Each source
    contributes exactly its target, rounded to a whole token.

    ``token_count`` gives each row's size and defaults to its word count; null and negative values count as 0. A null
    source is treated like any other. Sources without a positive weight contribute nothing. Rows with the same source,
    ``doc_id`` and size are treated identically: if they tie at the cutoff, the remaining tokens are split evenly among
    them, rounded down. Existing columns with the output names are overwritten.
    """
    tokens = greatest(
        (word_count() if token_count is None else token_count).cast("long"), lit(0)
    )
    packed = pack_columns(docs, source=col("source"), size=tokens, doc_id=col("doc_id"))
    packed = packed.withColumn("key", xxhash64(lit(seed), "doc_id", "size"))

    def compute_cutoffs() -> DataFrame:
        key_sizes = packed.groupBy("source", "key").agg(
            F.sum("size").alias("size"), count("*").alias("ties")
        )
        key_sizes = stash(key_sizes, "sizes")
        return _compute_epoch_cutoffs(
            key_sizes, _compute_source_targets(key_sizes, weights, fraction, max_epochs)
        )

    cutoffs = materialize_result(docs.sparkSession, compute_cutoffs, "cuts")
    last_epoch = when(col("key") < col("cut_key"), col("size"))
    last_epoch = last_epoch.when(
        col("key") == col("cut_key"), least("cut_tokens", "size")
    ).otherwise(0)
    plan = lookup(packed, cutoffs, "source", "left", nulls_match=True)
    plan = plan.withColumn("taken", col("epochs") * col("size") + last_epoch)
    return unpack_columns(plan, "size", "source_size", "target", "taken")


def _compute_source_targets(
    key_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token ``target`` and split it into full ``epochs`` and a ``remainder``."""
    valid = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    valid = valid.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(valid, col("source").eqNullSafe(col("weighted")), "left")
    sources = stash(
        sources.withColumn("most", col("source_size") * float(max_epochs)), "sources"
    )
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in this order. For each source, assume all earlier ones are capped and
    # compute the tokens per unit weight for the rest. A wrong assumption underestimates, so the maximum is correct.
    order = [col("most") / col("weight"), col("source")]
    totals = add_running_totals(
        cut_aggregate_into_ranges(sources.filter("weight > 0"), order),
        order,
        ["most", "weight"],
    )
    remaining_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    tokens_per_weight = (
        totals.agg(F.max((budget - col("most_before")) / remaining_weight)).first()[0]
        or 0.0
    )

    target = least("most", tokens_per_weight * coalesce("weight", lit(0.0)))
    targets = sources.withColumn("target", target).withColumn(
        "budget", F.round("target").cast("long")
    )
    epoch_exprs = [
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    ]
    return targets.selectExpr("source", "source_size", "target", *epoch_exprs)


def _compute_epoch_cutoffs(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Extend ``targets`` with the cutoff key of each source's partial epoch and the tokens per row at that key."""
    remainders = targets.filter("remainder > 0").select("source", "remainder")
    group_cols = ["source", "remainder"]
    ranged = cut_into_ranges(
        lookup(key_sizes, remainders, "source", nulls_match=True), ["key"], group_cols
    )
    contains_cutoff = "size_before < remainder AND remainder <= size_before + size"
    cutoffs = add_running_totals(ranged, ["key"], ["size"], group_cols, contains_cutoff)
    cutoffs = cutoffs.selectExpr(
        "source AS cut",
        "key AS cut_key",
        "(remainder - size_before) DIV ties AS cut_tokens",
    )
    return targets.join(cutoffs, col("source").eqNullSafe(col("cut")), "left").drop(
        "cut", "remainder"
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a word-based ``plan_mix`` result to one row per document and 1-based ``epoch``, with the words ``taken``.

    At a source's cutoff, ``text`` is truncated after the last word taken. Documents with no words taken are dropped.
    """
    packed = pack_columns(
        plan.filter("taken > 0"), text=col("text"), size=col("size"), taken=col("taken")
    )
    packed = packed.withColumn(
        "epoch", explode(sequence(lit(1), expr("int((taken + size - 1) DIV size)")))
    )
    packed = packed.withColumn(
        "taken", least("size", col("taken") - (col("epoch") - 1) * col("size"))
    )
    prefix_pattern = format_string(f"^(?:{_BLANK}*+{_NOT_BLANK}++){{%d}}+", "taken")
    text = when(
        col("taken") < col("size"), regexp_substr("text", prefix_pattern)
    ).otherwise(col("text"))
    return unpack_columns(packed.withColumn("text", text), "text", "epoch", "taken")
