"""Queries that run each corpus operator with its production settings on a full table from a Parquet folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewright.llm.decontamination import ContaminationDetector
from tablewright.llm.divergence import compute_source_divergence
from tablewright.llm.licenses import COMMON_NOTICES, scan_licenses
from tablewright.llm.mixing import assign_cyclic_weights, plan_mix
from tablewright.llm.neighbours import search_by_dimension
from tablewright.llm.personal_data import find_personal_data
from tablewright.llm.quality import fit_quality
from tablewright.llm.repeats import remove_repeats, find_shared_passages
from tablewright.llm.similarity_join import ChosenPathJoin
from tablewright.llm.toxicity import ToxicityModel, fit_toxicity
from tablewright.llm.training import in_fold
from tablewright.llm.warc import records_to_pages, write_warc
from tablewright.llm.warc_members import normalise_archives, read_index, read_records
from tablewright.sources.tables import read_table
from tablewright.workspace import make_scratch_path, repartition_for_parallelism, step

# (remainder, divisor) pairs that select the documents whose labels are held out for evaluation.
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (0, 5)
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
BASIC_PERSONAL_DATA = ("email", "ip", "card", "phone")
QUERY_SPACING = 100


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~in_fold(*hold_out))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, score_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    predicted = (col(score_col) >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*hold_out).alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a model on the documents in ``folder`` that have a toxicity label and are not held out."""
    return fit_toxicity(
        _read_documents(spark, folder),
        labels=_read_training_labels(spark, folder, "toxic", TOXICITY_HOLD_OUT),
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` for 1.5 times the word count, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the number of matches and the closest one."""
    return (
        ContaminationDetector(read_table(spark, folder, "benchmark"))
        .mark_contaminated(_read_documents(spark, folder))
        .drop("text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    mix_plan = standard_mix(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, predicted label and hold-out flag."""
    model = fit_quality(
        _read_documents(spark, folder),
        labels=_read_training_labels(spark, folder, "quality", QUALITY_HOLD_OUT),
    )
    return _select_predictions(
        model.score(repartition_for_parallelism(_read_documents(spark, folder))),
        "quality",
        QUALITY_HOLD_OUT,
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and best score. ``base`` columns cover exact matches of common notices."""

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(notices_col)["label"])), ",")

    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    base = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(common_phrases),
    )
    scanned = scan_licenses(
        repartition_for_parallelism(_read_documents(spark, folder))
    ).withColumn("base", base)
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.8 Jaccard similarity on five-word shingles."""
    return ChosenPathJoin().classes(_read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1, predicted label and hold-out flag."""
    scored = toxicity_model(spark, folder).score(
        repartition_for_parallelism(_read_documents(spark, folder))
    )
    return _select_predictions(scored, "toxicity", TOXICITY_HOLD_OUT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing all repeated 400-byte substrings, and a checksum of what remains.

    A passage of over 50 short words can fall below that threshold, so the result also counts the words in such
    passages that are shared with another document.
    """
    docs = _read_documents(spark, folder)
    shared = (
        find_shared_passages(docs)
        .groupBy("doc_id")
        .agg(expr("sum(end - start)").alias("n_shared_words"))
    )
    removal_stats = remove_repeats(docs).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    joined = removal_stats.join(
        shared, removal_stats.doc_id.eqNullSafe(shared.doc_id), "left"
    ).drop(shared.doc_id)
    return joined.fillna(0, "n_shared_words").withColumn(
        "has_shared_passage", col("n_shared_words") > 0
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a checksum of those of the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(
        repartition_for_parallelism(_read_documents(spark, folder))
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PERSONAL_DATA
        ],
        sha2(format_spans(filter_spans(*BASIC_PERSONAL_DATA)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest other embeddings for every hundredth one, with Euclidean distance as ``score``."""
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = search_by_dimension(
        embeddings, embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, normalise to indexed archives with one member per record, and read the metadata back."""
    indexed_path = make_scratch_path(spark, "archives")
    with step(spark):
        raw_path = make_scratch_path(spark, "streams")
        write_warc(read_table(spark, folder, "pages"), raw_path)
        if (
            corrupt := normalise_archives(spark, raw_path, indexed_path)
            .filter("error IS NOT NULL")
            .first()
        ):
            raise OSError(f"{corrupt.source} is damaged {corrupt.error}")
    return records_to_pages(read_records(read_index(spark, indexed_path))).drop(
        "url", "payload"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's vocabulary divergence from the others in its language and its ten most distinctive terms."""
    return compute_source_divergence(read_table(spark, folder, "documents"))
