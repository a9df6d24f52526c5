"""From raw documents to a training mix: no toxic text, near copies, benchmark items or personal data.

Each stage takes a session, the documents that the stage before it kept, and a folder of Parquet tables with the
``documents``, ``labels`` and ``benchmark``. Run it as ``python corpus_pipeline.py TABLES OUTPUT``.

Every stage reads texts of any length whole, judges a repeated row like its twin unless it says otherwise, passes
further columns through whatever their names, and gives no rows for none. Only the last adds columns, replacing any of
the same name.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewright.llm.decontamination import ContaminationDetector
from tablewright.llm.mixing import apply_mix_plan
from tablewright.llm.personal_data import mask_personal_data
from tablewright.llm.queries import standard_mix, toxicity_model
from tablewright.llm.similarity_join import ChosenPathJoin
from tablewright.session import build_session
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the ``labels`` table.

    Nothing is dropped if there are no toxic labels. Null or empty text provides no evidence for either class.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with no words or no ID are kept."""
    return ChosenPathJoin().drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Rows with null or empty text are kept."""
    return ContaminationDetector(
        read_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by tags such as ``[EMAIL]``. Every row stays, and a null text stays null."""
    return _refresh_char_count(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix, returning one row per document and ``epoch``.

    Each source is capped at its budget. Documents with no words are dropped.
    """
    return _refresh_char_count(apply_mix_plan(standard_mix(docs)))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_spans),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
