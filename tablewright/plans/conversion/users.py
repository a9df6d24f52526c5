"""Convert nested JSON user files to flattened CSV, JSON with selected fields, and XML with full records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode_outer,
    forall,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    when,
)

from tablewright.operators.documents import get_accepted_records, get_rejected_files
from tablewright.operators.joins import lookup
from tablewright.operators.json_records import (
    View,
    fields_view,
    leaves_view,
    number_paths,
    explode_leaves,
    parse_json_files,
    strip_indentation,
    xml_view,
)
from tablewright.operators.nested import flatten, select_nested
from tablewright.sources.csv_files import (
    build_sparse_csv_lines,
    write_csv,
    write_csv_lines,
)
from tablewright.sources.formats import MultiFormatExporter
from tablewright.sources.json_files import parse_json_records
from tablewright.sources.tables import read_table
from tablewright.sources.xml_files import INDENT, write_xml_elements
from tablewright.workspace import (
    make_scratch_path,
    repartition_for_parallelism,
    stash,
    run_concurrently,
)

ENVELOPE, RECORD = "users", "user"
RECORD_KEY = ("file_id", "record_no")

# Nested schema of the fields selected for the JSON output.
SHAPE = """
    id bigint, name string, username string, email string, phone string, website string,
    address struct<street string, suite string, city string, zipcode string, geo struct<lat string, lng string>>,
    company struct<name string, catchPhrase string, bs string>
"""
CONTACT_SHAPE = "id bigint, name string, email string, address struct<city string>, company struct<name string>"


def _parse_users(files: DataFrame, views: Mapping[str, View]) -> DataFrame:
    return stash(parse_json_files(files, ENVELOPE, views), "users")


def convert_users(files: DataFrame, output: str) -> DataFrame:
    """Replace the six ``users`` exports and ``rejected.csv`` in ``output``, and return the selected fields, flat.

    ``files`` holds or names the JSON documents, as for ``split_documents``. Each is parsed once for all outputs.
    """
    parsed = _parse_users(
        files,
        {
            "fields": fields_view(SHAPE),
            "leaves": leaves_view(),
            "xml": xml_view(RECORD, INDENT),
        },
    )
    records = get_accepted_records(parsed)
    exporter = MultiFormatExporter(output, ENVELOPE, RECORD)
    indented_xml = concat(lit(INDENT), "xml")
    compact_xml = strip_indentation(col("xml"))

    def write_flattened_csv() -> None:
        paths = number_paths(records, "leaves")
        lines = stash(
            build_sparse_csv_lines(
                explode_leaves(records, "leaves", paths), RECORD_KEY, paths.count()
            ),
            "lines",
        )
        write_csv_lines(lines, exporter.path("csv"), paths)
        write_csv_lines(lines, exporter.path("csv", compact=True))

    run_concurrently(
        files.sparkSession,
        lambda: write_csv(get_rejected_files(parsed), f"{output}/rejected.csv"),
        write_flattened_csv,
        lambda: exporter.write_json(records.select("fields.*")),
        lambda: write_xml_elements(
            records.select(indented_xml), exporter.path("xml"), ENVELOPE
        ),
        lambda: write_xml_elements(
            records.select(compact_xml), exporter.path("xml", compact=True), ENVELOPE
        ),
    )
    return records.select("file_id", "record_no", "fields.*").selectExpr(
        "* EXCEPT (address, company)",
        "address.* EXCEPT (geo)",
        "address.geo.*",
        "company.name AS company_name",
        "company.catchPhrase AS catch_phrase",
        "company.bs",
    )


def flatten_users(files: DataFrame, output: str) -> DataFrame:
    """Overwrite ``users.csv`` in ``output`` with one column per distinct leaf path, and return one row per leaf."""
    records = get_accepted_records(_parse_users(files, {"leaves": leaves_view()}))
    paths = number_paths(records, "leaves")
    leaves = explode_leaves(records, "leaves", paths)
    write_csv_lines(
        build_sparse_csv_lines(leaves, RECORD_KEY, paths.count()),
        f"{output}/users.csv",
        paths,
    )
    return leaves.filter("path IS NOT NULL")


def write_users_xml(files: DataFrame, output: str) -> DataFrame:
    """Overwrite ``users.xml`` in ``output`` with the full records, and return each record's XML element."""
    records = get_accepted_records(_parse_users(files, {"xml": xml_view(RECORD)}))
    write_xml_elements(records.select("xml"), f"{output}/users.xml", ENVELOPE)
    # Text content is escaped, so every "<" not followed by "/" starts an element.
    return records.select(
        "file_id",
        "record_no",
        regexp_count("xml", lit("<[^/]")).alias("n_elements"),
        "xml",
    )


def build_contact_sheet(files: DataFrame) -> DataFrame:
    """Return each user's name, email, city and company as flat columns, skipping files without an array of objects."""
    records = repartition_for_parallelism(files).select(
        parse_json_records(col("body").cast("string"), ENVELOPE, SHAPE).alias("users")
    )
    all_objects = forall("users", lambda user: user.isNotNull())
    return flatten(
        select_nested(
            records.select(inline(when(all_objects, col("users")))), CONTACT_SHAPE
        )
    )


def audit_rejected_files(files: DataFrame) -> DataFrame:
    """Return each rejected file with its ``error`` and the number of user ids recoverable from its raw text.

    ``n_users_lost`` counts the ids not found in any accepted file. Files with lost users are worth requesting again;
    the others are corrupt duplicates or contain no recoverable ids.
    """
    parsed = _parse_users(files, {"fields": fields_view("id bigint")})
    accepted_ids = stash(
        get_accepted_records(parsed)
        .select("fields.id", lit(True).alias("found"))
        .distinct(),
        "ids",
    )
    id_matches = regexp_extract_all(
        col("body").cast("string"), lit(r'"id"\s*:\s*(-?\d{1,18})\s*[,}]'), 1
    )
    rejected_df = files.join(get_rejected_files(parsed), "file_id")
    rejected_df = rejected_df.select(
        "file_id",
        "error",
        explode_outer(array_distinct(id_matches.cast("array<long>"))).alias("id"),
    )
    by_file = lookup(stash(rejected_df, "ids"), accepted_ids, "id", "left").groupBy(
        "file_id", "error"
    )
    return by_file.agg(
        count("id").alias("n_users"),
        (count("id") - count("found")).alias("n_users_lost"),
    )


def users_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the user files to CSV, JSON and XML in a scratch directory, and return the fifteen selected fields."""
    return convert_users(
        read_table(spark, data_dir, "user_files"), make_scratch_path(spark, "users")
    )


def users_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the user files to a scratch CSV without a fixed schema, and return every leaf with its path."""
    return flatten_users(
        read_table(spark, data_dir, "user_files"), make_scratch_path(spark, "users")
    )


def users_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user records as XML to a scratch directory, and return each record's XML element."""
    return write_users_xml(
        read_table(spark, data_dir, "user_files"), make_scratch_path(spark, "users")
    )


def users_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected user files, each with its rejection reason and number of lost users."""
    return audit_rejected_files(read_table(spark, data_dir, "user_files"))


def users_contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat contact list of all users, parsed with Spark's built-in JSON parser."""
    return build_contact_sheet(read_table(spark, data_dir, "user_files"))
