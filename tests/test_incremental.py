"""Streaming and incremental merges: late rows are included, and a restart neither loses nor duplicates data."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans.complaints.incremental import IncrementalStarSchema
from tablewright.plans.debt.tables import PAID_STATUS, SCHEMAS, DebtTables
from tablewright.sources import filesystem
from tablewright.sources.deliveries import LandingZone
from tablewright.streaming import books, complaints, status_log, survey
from tests.support import assert_same_rows, file_traffic, read_part_files, values

PAID, SUED, OTHER = 1, 2, 3


def _make_date(day, month=1):
    return date(2020, month, day)


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure just before a version of the given table is committed."""
    original_touch = filesystem.touch

    def inject_failure(table):
        def failing_touch(spark, path):
            if f"/{table}/" not in path:
                return original_touch(spark, path)
            monkeypatch.setattr(filesystem, "touch", original_touch)
            raise OSError("a stop that is made up for the test")

        monkeypatch.setattr(filesystem, "touch", failing_touch)

    return inject_failure


@pytest.fixture
def run_with_a_stop(frame, tmp_path, stop_at):
    """Stream two batches, fail during the second, restart the query and return its output directory."""

    def run(
        job, context, table, schema, first_batch, second_batch, file_format="parquet"
    ):
        landing_zone = LandingZone(str(tmp_path / "inbox"), schema, file_format)
        output = str(tmp_path / "out")

        def ingest_batch(rows):
            frame(schema, *rows).coalesce(1).write.save(
                landing_zone.folder, file_format, mode="append", header=True
            )
            job(context, landing_zone, output).awaitTermination()

        ingest_batch(first_batch)
        stop_at(table)
        with pytest.raises(StreamingQueryException, match="made up"):
            ingest_batch(second_batch)
        job(context, landing_zone, output).awaitTermination()
        return output

    return run


@pytest.fixture
def tables(frame):
    statuses = [
        (PAID, PAID_STATUS, "CERRADO"),
        (SUED, "x", "PROCESO JUDICIAL"),
        (OTHER, None, None),
    ]
    cases = [
        (1, 0, 0, 0, 10, None, _make_date(1), True),
        (2, 0, 0, 0, 10, _make_date(5), _make_date(1), None),
    ]
    rows = {
        "estados": statuses,
        "procesos": [*cases, (3, 0, 0, 0, 99, _make_date(1), None, None)],
        "empresas": [(10, "a")],
    }
    return DebtTables(lambda name: frame(SCHEMAS[name], *rows[name]))


EARLY_LOG = [
    (1, PAID, _make_date(21)),
    (1, OTHER, _make_date(21)),
    (3, PAID, _make_date(2)),
    (None, SUED, _make_date(1)),
    (1, 77, _make_date(30)),
]
LATE_LOG = [
    (1, PAID, _make_date(11)),
    (1, PAID, _make_date(11)),
    (2, PAID, _make_date(1)),
    (2, SUED, None),
    (2, SUED, _make_date(1, 2)),
]


def test_case_status(spark, tables, run_with_a_stop):
    output = run_with_a_stop(
        status_log.track_cases,
        tables,
        "cases",
        SCHEMAS["bitacora"],
        EARLY_LOG,
        LATE_LOG,
    )
    expected = [
        (1, 4, True, False, _make_date(11), _make_date(21), OTHER),
        (2, 3, True, True, _make_date(1), _make_date(1, 2), SUED),
        (3, 1, True, False, _make_date(2), _make_date(2), PAID),
    ]
    assert_same_rows(status_log.get_cases_table(spark, output).read(), expected)


def test_late_arriving_payment_corrects_mean_closing_time(
    spark, tables, run_with_a_stop
):
    job = status_log.track_closing_times
    output = run_with_a_stop(
        job, tables, "agencies", SCHEMAS["bitacora"], EARLY_LOG, LATE_LOG
    )
    assert_same_rows(
        status_log.get_closing_times(spark, output), [(10, 2, (10 - 4) / 2)]
    )


def test_counts_distinct_cases_per_month_across_batches(spark, tables, run_with_a_stop):
    output = run_with_a_stop(
        status_log.count_by_month,
        tables,
        "months",
        SCHEMAS["bitacora"],
        EARLY_LOG,
        LATE_LOG,
    )
    expected = [
        (_make_date(1), "CERRADO", 5, 3),
        (_make_date(1), "PROCESO JUDICIAL", 1, 0),
        (_make_date(1, 2), "PROCESO JUDICIAL", 1, 1),
    ]
    assert_same_rows(status_log.get_monthly_table(spark, output).read(), expected)


def test_complaint_counts(spark, run_with_a_stop):
    schema = "product_name string, submitted_via string"
    first = [("a", "x"), ("b", "x")]
    second = [("a", "x")] * 2
    output = run_with_a_stop(
        complaints.count_complaints,
        spark,
        "counts",
        schema,
        first,
        [*second, ("NA", "x")],
        "csv",
    )
    assert_same_rows(
        complaints.get_counts_table(spark, output).read(),
        [("a", "x", 3), ("b", "x", 1)],
    )


def test_keeps_earliest_respondent_row_when_it_arrives_late(spark, run_with_a_stop):
    schema = "line_no bigint, surveyyr string, id bigint, gender string, age string, sleephrsnight string"
    first = [(9, "NA", None, "f", "30", "7", "1")]
    second = [(2, None, None, None, "x", " 8", "0")]
    job = survey.track_respondents
    output = run_with_a_stop(
        job, spark, "respondents", f"{schema}, daysmenthlthbad string", first, second
    )
    assert_same_rows(
        survey.get_respondents_table(spark, output).read(),
        [(2, None, None, None, None, 8.0, 0.0, 2)],
    )


def test_column_profile_accumulates_across_batches(spark, run_with_a_stop):
    output = run_with_a_stop(
        survey.profile_columns, spark, "profile", "x string", ["1", "NA"], ["3", "word"]
    )
    assert_same_rows(
        survey.get_profile_table(spark, output).read(),
        [("x", 4, 1, 2, 2.0, 2**0.5, 1.0, 3.0)],
    )


def test_each_catalog_is_converted_exactly_once(spark, run_with_a_stop):
    # Synthetic catalogs, one of them deliberately truncated.
    first = [(1, "<c><book/><book/></c>")]
    second = [(2, "<c><book/>"), (3, "<c/>"), (4, "<book/>")]
    output = run_with_a_stop(
        books.convert_catalogs,
        spark,
        "files",
        "file_id bigint, body string",
        first,
        second,
    )
    expected = [
        (1, "converted", 2, 2),
        (2, "rejected", 0, 0),
        (3, "converted", 0, 0),
        (4, "converted", 1, 1),
    ]
    assert_same_rows(books.get_conversion_status(spark, output), expected)
    rejected = json.loads(
        "".join(read_part_files(Path(output) / "rejected" / "batch=1"))
    )
    assert (rejected["file_id"], rejected["body"]) == second[0]


@pytest.mark.parametrize("stopped_table", ["fact", "counts"])
def test_merge_keeps_surrogate_keys_and_latest_records(
    spark, frame, tmp_path, stop_at, stopped_table
):
    schema = "line_no bigint, complaint_id string, product string, submitted_via string, date_received string"
    first_df = frame(
        schema,
        (1, "7", "b", "web", "d1"),
        (2, None, "a", "web", "d2"),
        (3, "8", "b", "web", "d3"),
    )
    second_df = frame(
        schema,
        (4, "7", "c", "web", "d4"),
        (5, "7", "a", "web", None),
        (6, "8", None, "fax", "d6"),
    )
    star_schema = IncrementalStarSchema(spark, str(tmp_path))
    star_schema.merge(first_df, 1)
    stop_at(stopped_table)
    with pytest.raises(OSError, match="made up"):
        star_schema.merge(second_df, 2)
    with pytest.raises(ValueError, match="Delivery 2 was stopped"):
        star_schema.merge(first_df, 3)
    for batch_df, batch_id in [(second_df, 2), (second_df, 2), (first_df, 3)]:
        star_schema.merge(batch_df, batch_id)

    assert_same_rows(
        star_schema.fact.read(), [("7", 5, 2, 1, None), ("8", 6, None, 2, "d6")]
    )
    assert_same_rows(star_schema.named_counts(), [(2, "a", 1, "web", 1)])
    assert values(
        star_schema.dimensions.read().filter("dimension = 'product'").orderBy("id")
    ) == ["b", "a", "c"]
    assert values(star_schema.set_aside.read(), "line_no") == [2]


def test_merges_out_of_order_batches(spark, frame, tmp_path):
    schema = "line_no bigint, complaint_id string, product string, submitted_via string, date_received string"
    for batch_id in (1, 3, 2, 1):
        rows = [
            (10 * batch_id, "shared", f"p{batch_id}", "web", None),
            (10 * batch_id + 1, f"own{batch_id}", "p", "web", None),
        ]
        IncrementalStarSchema(spark, str(tmp_path)).merge(
            frame(schema, *rows), batch_id
        )
    fact_df = (
        IncrementalStarSchema(spark, str(tmp_path))
        .fact.read()
        .select("complaint_id", "line_no")
    )
    assert_same_rows(
        fact_df, [("shared", 30), ("own1", 11), ("own2", 21), ("own3", 31)]
    )


def test_merge_io_scales_with_batch_size_not_table_size(spark, tmp_path):
    def make_complaints(ids_df, batch_id):
        exprs = (
            "concat('p', id % 3) AS product",
            "'web' AS submitted_via",
            "sha2(string(id), 256) AS date_received",
        )
        return ids_df.selectExpr(
            f"id + {batch_id * 10**7} AS line_no", "string(id) AS complaint_id", *exprs
        )

    star_schema = IncrementalStarSchema(spark, str(tmp_path))
    first_new_id = 4 * 10**6
    batch_io_stats = []
    star_schema.merge(make_complaints(spark.range(10**6, first_new_id), 0), 0)
    table_bytes = filesystem.get_total_bytes(spark, star_schema.fact.path)
    for batch_id in range(1, 41):
        upsert_id_expr = f"IF(id = 0, {10**6 + batch_id * 70_001}, {first_new_id + 100 * batch_id} + id) AS id"
        with file_traffic(spark) as io_stats:
            star_schema.merge(
                make_complaints(
                    spark.range(0, 100, 1, 1).selectExpr(upsert_id_expr), batch_id
                ),
                batch_id,
            )
        batch_io_stats.append(io_stats)
    # Looking up an updated complaint reads its row group, one of the table's thirty.
    assert (
        max(stats["read"] for stats in batch_io_stats) < table_bytes / 10
        and max(stats["written"] for stats in batch_io_stats) < table_bytes / 500
    )
    assert (
        sum(values(star_schema.counts.read()))
        == star_schema.fact.read().count()
        == 3 * 10**6 + 40 * 99
    )


def test_empty_catalog_is_rejected_exactly_once(spark, tmp_path):
    landing_zone = LandingZone.of_documents(str(tmp_path / "inbox"))
    output = str(tmp_path / "out")
    (tmp_path / "inbox").mkdir()
    for name, text in {"a.xml": "", "b.xml": "<book/>"}.items():
        (tmp_path / "inbox" / name).write_text(text)
        books.convert_catalogs(spark, landing_zone, output).awaitTermination()
    status_df = books.get_conversion_status(spark, output, "string").orderBy("file_id")
    assert values(status_df, "status") == ["rejected", "converted"]
    assert spark.read.json(f"{output}/rejected").count() == 1
