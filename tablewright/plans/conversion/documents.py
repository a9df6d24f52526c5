"""Convert JSON and XML documents of any size to CSV, inferring the columns separately for each document."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    map_keys,
    nullif,
    pmod,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tablewright.operators.aggregates import collect_ordered
from tablewright.operators.documents import get_accepted_records, get_rejected_files
from tablewright.operators.joins import lookup
from tablewright.operators.json_records import leaves_view, parse_json_files
from tablewright.operators.reshape import union_by_name
from tablewright.operators.xml_records import extract_xml_leaves
from tablewright.session import MAX_SHUFFLE_PARTITIONS
from tablewright.sources import filesystem
from tablewright.sources.csv_files import csv_field, write_csv
from tablewright.sources.file_ranges import COMPRESSED_FILE_PATTERN
from tablewright.sources.text_files import list_documents
from tablewright.workspace import write_with_metrics, stash, run_concurrently

logger = logging.getLogger(__name__)

RECORDS_PER_FILE = 100_000


def convert_documents(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    row_tag: str = "row",
    envelope: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Replace ``records.csv`` and ``rejected.csv`` in ``output`` from ``.json`` and ``.xml`` files, compressed or not.

    The records are the objects of a JSON array, at the top or under ``envelope``, or the XML elements ``row_tag``. Each
    accepted document gets the folder ``records.csv/document=NAME`` of headed files, which in name order hold its
    records in their order. Nested values become dotted columns, in order of first appearance, and every value stays as
    it was written. An ill-formed document, or a file of another type, is reported and gives no records.

    Returns the rows of ``split_documents`` with each record's ``leaves``. An absent source is an error, and so are two
    files of one name.
    """
    filesystem.require_paths(spark, *sources)
    files = stash(
        union_by_name(list_documents(spark, source) for source in sources).distinct(),
        "files",
    )
    if duplicate := files.groupBy(_file_name()).count().filter("count > 1").first():
        raise ValueError(f"Several documents are named {duplicate[0]}")

    extension = lower(
        substring_index(regexp_replace("file_id", COMPRESSED_FILE_PATTERN, ""), ".", -1)
    )
    parsed_dfs = run_concurrently(
        spark,
        lambda: parse_json_files(
            files.filter(extension == "json"), envelope, {"leaves": leaves_view()}
        ),
        lambda: extract_xml_leaves(files.filter(extension == "xml"), row_tag),
    )
    unsupported_files = files.filter(~extension.isin("json", "xml")).selectExpr(
        "file_id", "'neither JSON nor XML' AS error"
    )
    parsed = union_by_name([*parsed_dfs, unsupported_files])

    def write_rejected(rejected_files: DataFrame) -> None:
        write_csv(rejected_files, f"{output}/rejected.csv")

    _write_records(
        get_accepted_records(parsed), f"{output}/records.csv", records_per_file
    )
    if n_rejected := write_with_metrics(
        get_rejected_files(parsed), write_rejected, n=count("*")
    )[1]["n"]:
        logger.warning("%d documents were rejected; see rejected.csv", n_rejected)
    return parsed


def _file_name() -> Column:
    return substring_index("file_id", "/", -1)


def _infer_document_layouts(records: DataFrame) -> DataFrame:
    """Return ``columns``, in order of first appearance, and ``n_records`` for each document with at least one column."""
    schemas = records.groupBy("file_id", map_keys("leaves").alias("paths"))
    schemas = schemas.agg(
        F.min("record_no").alias("first"), F.max("record_no").alias("last")
    )
    paths = schemas.select(
        "file_id", "first", "last", posexplode_outer("paths").alias("place", "path")
    )
    paths = paths.groupBy("file_id", "path")
    paths = paths.agg(
        F.min(struct("first", "place")).alias("seen"), F.max("last").alias("last")
    )
    columns = collect_ordered(
        col("path"), ["seen"], where=col("path").isNotNull()
    ).alias("columns")
    return (
        paths.groupBy("file_id")
        .agg(columns, F.max("last").alias("n_records"))
        .filter("size(columns) > 0")
    )


def _assign_partition(n_partitions: int, records_per_file: int) -> Column:
    """Assign a document's output files, in order, to a contiguous partition range offset by a hash of its name."""
    range_size = f"least(n_files, {n_partitions})"
    start = pmod(xxhash64(_file_name()), expr(f"{n_partitions} - {range_size} + 1"))
    return (
        start
        + expr(f"(record_no - 1) DIV {records_per_file} * {range_size} DIV n_files")
    ).cast("int")


def _write_records(records: DataFrame, path: str, records_per_file: int) -> None:
    """Write all documents as CSV in a single write, prepending the header to each output file's first record.

    Each partition holds complete output files. Partition ids are computed from the documents' record counts, which
    avoids materializing and sampling the lines for range partitioning.
    """
    layouts = _infer_document_layouts(records).withColumn(
        "n_files", ceil(col("n_records") / records_per_file)
    )
    layouts, totals = write_with_metrics(
        layouts, stash, records=F.sum("n_records"), files=F.sum("n_files")
    )
    min_files = math.ceil((totals["records"] or 0) / records_per_file)
    target_partitions = max(
        min_files, records.sparkSession._jconf.numShufflePartitions()
    )
    n_partitions = min(target_partitions, totals["files"] or 1, MAX_SHUFFLE_PARTITIONS)

    def format_csv_line(values: Column) -> Column:
        # CSV readers skip blank lines, so quote the field if it is empty and the only one in the row.
        return coalesce(
            nullif(array_join(transform(values, csv_field), ",", ""), lit("")),
            lit('""'),
        )

    header = when(
        (col("record_no") - 1) % records_per_file == 0, format_csv_line(col("columns"))
    )
    data_line = format_csv_line(transform("columns", lambda name: col("leaves")[name]))
    df = lookup(records, layouts, "file_id").withColumn(
        "task", _assign_partition(n_partitions, records_per_file)
    )
    df = df.select(
        _file_name().alias("document"),
        "record_no",
        "task",
        concat_ws("\n", header, data_line).alias("line"),
    )
    partitioned_df = df.repartitionById(n_partitions, "task").drop("task")
    writer = (
        partitioned_df.sortWithinPartitions("document", "record_no")
        .drop("record_no")
        .write.partitionBy("document")
    )
    writer.options(
        maxRecordsPerFile=records_per_file, partitionOverwriteMode="static"
    ).mode("overwrite").text(path)
