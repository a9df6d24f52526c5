"""Convert XML book catalogs as they arrive, processing each file exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.documents import get_accepted_records, get_rejected_files
from tablewright.plans.conversion.books import FIELDS, parse_catalogs
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.json_files import read_json, write_json
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.tables import read_table
from tablewright.sources.text_files import read_empty_documents
from tablewright.streaming.runner import replay, start
from tablewright.workspace import stash, run_concurrently


def get_files_table(spark: SparkSession, output: str, id_type: str) -> KeyedTable:
    """Return the table of processed files. For rejected files, ``error`` holds the reason."""
    return KeyedTable(
        spark, f"{output}/files", f"file_id {id_type}, error string", ["file_id"]
    )


def convert_catalogs(
    spark: SparkSession, inbox: LandingZone, output: str, every: str | None = None
) -> StreamingQuery:
    """Convert a stream of (``file_id``, ``body``) rows to JSON Lines, one directory per batch in ``output/books``.

    Malformed files are quarantined in full under ``output/rejected``, using the same layout.
    """
    stream_df = inbox.stream(spark)
    files_table = get_files_table(spark, output, dict(stream_df.dtypes)["file_id"])

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if inbox.file_format == "binaryFile":
            empty_files_df = read_empty_documents(spark, inbox.folder).join(
                files_table.read(before=batch_id), "file_id", "left_anti"
            )
            files_df = files_df.unionByName(stash(empty_files_df, "empty"))
        parsed_df = stash(parse_catalogs(files_df), "books")
        rejected_df = files_df.join(get_rejected_files(parsed_df), "file_id")
        run_concurrently(
            spark,
            lambda: write_json(
                get_accepted_records(parsed_df), f"{output}/books/batch={batch_id}"
            ),
            lambda: write_json(rejected_df, f"{output}/rejected/batch={batch_id}"),
        )
        files_table.upsert(parsed_df.filter("coalesce(record_no, 1) = 1"), batch_id)

    return start(stream_df, process_batch, output, every)


def get_conversion_status(
    spark: SparkSession, output: str, id_type: str = "bigint"
) -> DataFrame:
    """Return each processed file's ``status``, number of books written, and number of books missing a field."""
    is_incomplete = array_contains(array(*FIELDS), "")
    fields_ddl = ", ".join(f"{name} string" for name in FIELDS)
    books_df = read_json(spark, f"{output}/books", f"file_id {id_type}, {fields_ddl}")
    counts_df = books_df.groupBy("file_id").agg(
        count("*").alias("n_books"), count_if(is_incomplete).alias("n_incomplete")
    )
    files_df = get_files_table(spark, output, id_type).read()
    status_df = files_df.selectExpr(
        "file_id", "nvl2(error, 'rejected', 'converted') AS status"
    )
    return status_df.join(counts_df, "file_id", "left").fillna(
        0, ["n_books", "n_incomplete"]
    )


def stream_books_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the catalogs as micro-batches and return the conversion status of each file."""
    output = replay(
        read_table(spark, data_dir, "book_files"), partial(convert_catalogs, spark)
    )
    return get_conversion_status(spark, output)
