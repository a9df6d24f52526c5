"""Tests for readers and writers: compatibility with other tools and lossless round trips."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc

from tablewright.sources import csv_files, filesystem, json_files, text_files, xml_files
from tablewright.sources.keyed_table import KeyedTable, cluster_by_numeric_range
from tablewright.sources.tables import Warehouse, read_table
from tablewright.workspace import make_scratch_path, settings, step
from tests.support import assert_same_rows, file_traffic, read_part_files, values


def _generate_edge_case_texts(alphabet, count=400):
    """Generate short random strings from ``alphabet`` to exercise a format's special characters."""
    rng = random.Random(8)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_csv_round_trips_edge_case_strings(spark, frame, out):
    texts = [
        *_generate_edge_case_texts('"\\,\n\r\t\x00 #aé😀', count=3000),
        "",
        None,
        "x" * 200_000,
    ]
    df = frame(
        "a string, id int, b string",
        *[(text, row_id, text) for row_id, text in enumerate(texts)],
    )
    csv_files.write_csv(df, out, keep_empty=True)
    assert_same_rows(csv_files.read_csv_typed(spark, out, df.schema), df.collect())


def test_csv_output_is_readable_by_stdlib_parser(frame, out):
    texts = _generate_edge_case_texts('"\\,\n\r aé')
    csv_files.write_csv(
        frame("id int, a string", *enumerate(texts)),
        out,
        header=False,
        columns=["a", "id"],
    )
    records = [
        record
        for part in read_part_files(out)
        for record in csv.reader(io.StringIO(part, newline=""))
    ]
    assert_same_rows(
        records, [(text, str(row_id)) for row_id, text in enumerate(texts)]
    )


def test_reads_csv_as_strings_or_with_numeric_inference(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b"\xef\xbb\xbfzip,x,note\r\n007,1.5,NA\r\n010,N/A,na\r\n")
    assert_same_rows(
        csv_files.read_csv_text(spark, str(path)),
        [("007", "1.5", None), ("010", None, "na")],
    )
    assert_same_rows(
        csv_files.read_csv(spark, str(path)), [(7.0, 1.5, None), (10.0, None, "na")]
    )
    assert csv_files.read_csv_text(
        spark, str(path), ["x", "gone", "zip"], strict=False
    ).columns == ["x", "zip"]
    with pytest.raises(ValueError, match="gone, lost"):
        csv_files.read_csv_text(spark, str(path), ["x", "gone", "lost"])
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv_text(spark, str(tmp_path / "absent.csv"))


def test_records_are_numbered_consecutively_across_files_and_splits(
    spark, tmp_path, at_any_size
):
    for name, numbers in {
        "b": range(31, 900),
        "a": range(1, 31),
        "c": range(900, 905),
    }.items():
        (tmp_path / f"{name}.csv").write_text("n\n" + "\n".join(map(str, numbers)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_files.read_csv_text(spark, str(tmp_path), first_line=1)
        assert_same_rows(df, [(number, str(number)) for number in range(1, 905)])


def test_sorted_csv_is_globally_ordered_across_part_files(spark, out, as_if_large):
    csv_files.write_sorted_csv(spark.range(300).repartition(4), out, [desc("id")])
    assert len(read_part_files(out)) > 1
    assert [
        int(line) for part in read_part_files(out) for line in part.split()[1:]
    ] == list(range(299, -1, -1))


@pytest.mark.parametrize("layout", json_files.LAYOUTS)
def test_json_has_explicit_nulls_and_exact_decimals(spark, frame, out, layout):
    schema = "name string, amount decimal(20,6), day date, parts array<struct<price decimal(5,2)>>"
    populated_row = (
        "ñ\n",
        Decimal("12345678901234.000001"),
        date(2020, 1, 2),
        [{"price": Decimal("5.90")}],
    )
    df = frame(schema, populated_row, (None, None, None, None))
    json_files.write_json(df.coalesce(1), out, layout)
    (text,) = read_part_files(out)
    records = (
        list(map(json.loads, text.splitlines()))
        if layout == "lines"
        else json.loads(text)
    )
    expected = {
        "name": "ñ\n",
        "amount": "12345678901234.000001",
        "day": "2020-01-02",
        "parts": [{"price": "5.90"}],
    }
    assert records == [expected, dict.fromkeys(expected)]
    assert "ñ" in text and ("\n  " in text) == (layout == "indented")
    assert_same_rows(json_files.read_json(spark, out, schema, layout), df.collect())


@pytest.mark.parametrize("size", [0, 1, 50])
def test_json_part_files_are_arrays_and_preserve_order(spark, out, size):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        json_files.write_json(
            spark.range(100, numPartitions=6).filter(col("id") < size), out, "compact"
        )
    assert read_part_files(out)
    assert [
        record["id"] for part in read_part_files(out) for record in json.loads(part)
    ] == list(range(size))


@pytest.mark.parametrize(("size", "expected"), [(6, [3, 3]), (10, [3, 3, 3, 1])])
def test_records_per_file_splits_partition_into_valid_documents(
    spark, out, size, expected
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        df = spark.range(size, numPartitions=1).selectExpr("string(id)")
        text_files.write_with_header_footer(df, out, "[", "]", ",", records_per_file=3)
    documents = list(map(json.loads, read_part_files(out)))
    assert list(map(len, documents)) == expected and sum(documents, []) == list(
        range(size)
    )


def test_reads_json_records_from_array_or_envelope(spark, tmp_path):
    (tmp_path / "a.json").write_text(' [{"id": 1},\n {"id": 2}]')
    (tmp_path / "b.json").write_text('{"page": 1, "users": [{"id": 3}]}')
    assert sorted(
        values(json_files.read_json_records(spark, str(tmp_path), "users", "id int"))
    ) == [1, 2, 3]
    (tmp_path / "c.json").write_text('{"members": []}')
    with pytest.raises(PySparkException, match="c.json"):
        json_files.read_json_records(spark, str(tmp_path), "users", "id int").collect()


@pytest.mark.parametrize("indented", [True, False])
def test_xml_round_trips_representable_strings(spark, frame, out, indented):
    texts = [
        *_generate_edge_case_texts("<>&\"' \n\r\t]aé😀"),
        "</row>",
        "<!--",
        "<![CDATA[",
        None,
    ]
    df = frame("id int, _text string", *enumerate(texts))
    xml_files.write_xml(df, out, "rows", "row", indented=indented)
    assert_same_rows(
        xml_files.read_xml_records(spark, out, "row", df.schema), df.collect()
    )
    elements = [
        row for part in read_part_files(out) for row in ElementTree.fromstring(part)
    ]
    assert_same_rows(
        [(int(row[0].text), row[1].text) for row in elements], df.collect()
    )


def test_xml_nests_structs_and_arrays(frame, out):
    df = frame(
        "`a b` string, tags array<string>, geo struct<lat string>",
        ("x\x00", ["p", "q"], {"lat": None}),
    )
    xml_files.write_xml(
        df.coalesce(1), out, "rows", "row", tags={"a b": "name"}, indented=False
    )
    (row,) = ElementTree.fromstring(read_part_files(out)[0])
    expected = "<name>x\N{REPLACEMENT CHARACTER}</name><tags><item>p</item><item>q</item></tags><geo><lat /></geo>"
    assert (
        ElementTree.tostring(row, encoding="unicode").strip()
        == f"<row>{expected}</row>"
    )


def test_reads_nested_xml_values_as_strings(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        '<c><shelf><book id="1"><price>5.90</price></book></shelf></c>'
    )
    (book,) = xml_files.read_xml_records(spark, str(tmp_path), "book").collect()
    assert book.asDict() == {"@id": "1", "price": "5.90"}


def test_write_text_overwrites_single_file_on_rerun(frame, tmp_path):
    path = tmp_path / "reports" / "report.txt"
    for last_line in ("a longer line", "días"):
        text_files.write_text(
            frame("seq int, text string", (2, last_line), (1, "first")),
            str(path),
            "text",
            ["seq"],
        )
    assert path.read_text(encoding="utf-8") == "first\ndías\n"


def test_warehouse_replace_overwrites_stale_output_and_keeps_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "things.parquet").mkdir()
    (tmp_path / "things.parquet" / "part-0.parquet").write_text(
        "made-up remains of a stopped run"
    )
    (tmp_path / "notes.txt").write_text("kept")
    warehouse = Warehouse(spark, "replacing", str(tmp_path))
    assert warehouse.table_names() == []
    for row_count in (5, 2):
        warehouse.replace("things", spark.range(row_count))
    assert warehouse.table_names() == ["things"]
    assert (
        spark.table("replacing.things").count()
        == read_table(spark, str(tmp_path), "things").count()
        == 2
    )
    assert (tmp_path / "notes.txt").exists()


def test_upserts_are_idempotent_and_compacted(spark, frame, out):
    schema = "k int, v string"
    table = KeyedTable(spark, out, schema, ["k"], max_versions=2)
    assert table.read().isEmpty() and table.last_version() is None
    table.upsert(frame(schema, (1, "a"), (None, "b")), 0)
    for _ in range(2):
        table.upsert(frame(schema, (1, None), (2, "c")), 1)
    assert_same_rows(table.upsert(frame(schema, (None, "d")), 2), [(None, "d")])
    assert_same_rows(table.read(), [(1, None), (2, "c"), (None, "d")])
    assert all("version=2" in name for name in table.read().inputFiles())
    assert_same_rows(table.read(before=1), [(1, "a"), (None, "b")])
    assert_same_rows(table.read(before=2, matching=frame("k int", 2, 2)), [(2, "c")])


def test_version_without_commit_marker_is_ignored(spark, frame, out):
    table = KeyedTable(spark, out, "k int, n bigint", ["k"])
    table.add(frame("k int, n bigint", (1, 2), (2, 1)), 0)
    frame("k int, n bigint", (9, 9)).write.parquet(f"{out}/version=1")
    assert table.last_version() == 0
    table.add(frame("k int, n bigint", (1, 1), (2, -1)), 1)
    assert_same_rows(table.read(), [(1, 3)])


def test_lookup_prunes_row_groups_by_key(spark, frame, out):
    table = KeyedTable(
        spark,
        out,
        "k bigint, v bigint, note string",
        ["k"],
        cluster=cluster_by_numeric_range("k"),
    )
    for version, step in enumerate((2, 10**5)):
        df = spark.range(0, 4 * 10**6, step).selectExpr(
            "id AS k", f"{version}L AS v", "md5(string(id)) AS note"
        )
        table.upsert(df, version)
    table.upsert(frame(table.schema), 2)
    total_bytes = filesystem.get_total_bytes(spark, out)

    def measure_scan_ratio(keys_df, expected):
        with file_traffic(spark) as io_metrics:
            assert (
                sorted(
                    row[:2] for row in table.read(matching=keys_df.toDF("k")).collect()
                )
                == expected
            )
        return io_metrics["read"] / total_bytes

    assert (
        0.02
        < measure_scan_ratio(
            frame("k bigint", 3 * 10**6, 99 * 10**6, None), [(3 * 10**6, 1)]
        )
        < 0.15
    )
    # Absent keys across all clusters read only Bloom filters; key sets too large to list read only their cluster.
    assert measure_scan_ratio(spark.range(1, 4 * 10**6, 50_000), []) < 0.2
    assert (
        measure_scan_ratio(spark.range(2, 4_000), [(k, 0) for k in range(2, 4_000, 2)])
        < 0.15
    )
    assert (
        table.read().count() == 2 * 10**6
        and table.read(matching=frame("k bigint")).isEmpty()
    )


def test_compaction_merges_small_versions_without_rewriting_large_version(
    spark, frame, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "k bigint, v bigint", ["k"], max_versions=3
    )
    table.upsert(spark.range(50_000).selectExpr("id AS k", "0L AS v"), 0)
    for version in (1, 2, 3, 3, 4, 5):
        table.upsert(frame(table.schema, (version, version), (0, version)), version)
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "3", "4", "5"]
    assert {name.split("/")[-2] for name in table.read().inputFiles()} == {
        "version=0",
        "version=5",
    }
    assert_same_rows(
        table.read().filter("v > 0"), [(0, 5), *((n, n) for n in range(1, 6))]
    )


def test_writer_deletes_only_its_own_superseded_versions(spark, frame, tmp_path):
    increment_df = frame("k int, n bigint", (1, 1))
    KeyedTable(spark, str(tmp_path), "k int, n bigint", ["k"]).add(increment_df, 0)
    table = KeyedTable(spark, str(tmp_path), "k int, n bigint", ["k"])
    for version in (1, 2, 3, 3):
        table.add(increment_df, version)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
        "version=3",
    ]
    assert_same_rows(table.read(), [(1, 4)])


def test_reads_empty_files_as_documents_with_null_body(spark, tmp_path):
    for name, text in {"full 1+1 é.xml": "<a/>", "empty 100%.xml": ""}.items():
        (tmp_path / name).write_text(text)
    expected = [
        (f"file:{tmp_path}/full 1+1 é.xml", b"<a/>"),
        (f"file:{tmp_path}/empty 100%.xml", None),
    ]
    assert_same_rows(text_files.read_documents(spark, str(tmp_path)), expected)


def test_sparse_csv_lines_support_millions_of_fields(frame):
    rows = [(1, 2_000_000, "z"), (1, 1, 'a"'), (1, 3, None), (2, None, None)]
    cells_df = frame("record int, column_no int, value string", *rows)
    lines = values(csv_files.build_sparse_csv_lines(cells_df, ["record"], 2_000_001))
    assert sorted(lines) == ['"a"""' + "," * 1_999_999 + "z,", "," * 2_000_000]


@pytest.mark.parametrize("layout", json_files.LAYOUTS)
def test_paged_json_is_serialized_in_parallel_and_written_as_one_record_per_key(
    spark, frame, out, as_if_large, layout
):
    n_pages = {1: 1, 2: 300, 3: 2, 4: 1, 5: 40}
    rows = [
        (key, page, n, [f"{page}\0,", "]"])
        for key, n in n_pages.items()
        for page in range(n, 0, -1)
    ]
    with step(spark):
        json_files.write_paged_json(
            frame("k long, page int, n_pages int, list array<string>", *rows),
            out,
            "k",
            layout,
        )
        scratch_dir = make_scratch_path(spark, "any").rpartition("/")[0]
        assert (
            len(filesystem.glob_paths(spark, f"{scratch_dir}/pages-*/k=2/part-*")) >= 6
        )
    parse = (
        (lambda text: map(json.loads, text.splitlines()))
        if layout == "lines"
        else json.loads
    )
    expected = [
        {"k": k, "list": [x for p in range(1, n + 1) for x in (f"{p}\0,", "]")]}
        for k, n in n_pages.items()
    ]
    assert [
        record for text in read_part_files(out) for record in parse(text)
    ] == expected
