"""Streaming respondent deduplication and column profiling for incoming survey files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.cells import present, to_number
from tablewright.operators.cleaning import dedup_by_key
from tablewright.operators.columns import get_string_columns
from tablewright.operators.reshape import fill_missing_column_stats, melt
from tablewright.plans.survey.sleep import parse_sleep_answers
from tablewright.plans.survey.source import RESPONDENT_KEY, read_survey_table
from tablewright.sources.csv_files import LINE_NO_COLUMN
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.keyed_table import KeyedTable
from tablewright.streaming.runner import replay, start


def get_respondents_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``track_respondents``."""
    schema = (
        "line_no bigint, surveyyr string, id bigint, gender string, age double, sleephrsnight double, "
        "daysmenthlthbad double, n_seen bigint"
    )
    return KeyedTable(spark, f"{output}/respondents", schema, RESPONDENT_KEY)


def track_respondents(
    spark: SparkSession, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and count rows by respondent, keeping the lowest ``line_no`` regardless of arrival order."""
    deduped_df = dedup_by_key(
        parse_sleep_answers(inbox.stream(spark)),
        RESPONDENT_KEY,
        LINE_NO_COLUMN,
        count_as="n_seen",
    )
    return start(deduped_df, get_respondents_table(spark, output).upsert, output, every)


def get_profile_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``profile_columns``."""
    schema = (
        "column_name string, n_rows bigint, n_missing bigint, n_numbers bigint, mean double, std double, "
        "min_value double, max_value double"
    )
    return KeyedTable(spark, f"{output}/profile", schema, ["column_name"])


def profile_columns(
    spark: SparkSession, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each string column's missing value count and summary statistics for its numeric values."""
    stream_df = inbox.stream(spark)
    value_col = col("value")
    melted_df = melt(stream_df, get_string_columns(stream_df)).select(
        "column_name",
        present(value_col).isNull().alias("missing"),
        to_number(value_col).alias("number"),
    )
    min_value = F.min("number")
    max_value = F.max("number")
    profile_df = melted_df.groupBy("column_name").agg(
        count("*").alias("n_rows"),
        count_if("missing").alias("n_missing"),
        count("number").alias("n_numbers"),
        avg("number").alias("mean"),
        (stddev_samp("number") * (min_value < max_value).cast("int")).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
    return start(profile_df, get_profile_table(spark, output).upsert, output, every)


def stream_survey_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the survey as a file stream and return the deduplicated respondents."""
    output = replay(
        read_survey_table(spark, data_dir), partial(track_respondents, spark)
    )
    return get_respondents_table(spark, output).read()


def stream_survey_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the survey as a file stream and return the final column profile."""
    survey_df = read_survey_table(spark, data_dir)
    output = replay(survey_df, partial(profile_columns, spark))
    count_columns = ["n_rows", "n_missing", "n_numbers"]
    return fill_missing_column_stats(
        get_profile_table(spark, output).read(),
        get_string_columns(survey_df),
        zero=count_columns,
    )
