"""Tests for reading corrupt files, large files and Hadoop-only filesystems. All files are synthetic."""

import gzip
import json
import uuid

import pyarrow as pa
import pytest

from tablewright.operators.documents import (
    get_accepted_records,
    get_rejected_files,
    split_documents,
)
from tablewright.operators.json_stream import JsonRecords
from tablewright.operators.xml_stream import XmlRecords
from tablewright.sources.csv_files import read_csv_text
from tablewright.sources.csv_records import UnreadableCsvError
from tablewright.sources.file_ranges import list_files, read_chunks
from tablewright.sources.sql_dump import MalformedDumpError, SqlDump
from tablewright.sources.text_files import list_documents
from tablewright.workspace import settings
from tests.support import assert_same_rows, values

RAW_JSON_RECORDS = JsonRecords(None, {"text": "string"}, lambda _, text: {"text": text})
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def compress(data, extension):
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, CODECS[extension]) as stream:
        stream.write(data)
    return sink.getvalue().to_pybytes()


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path``, using a mount table defined only in the Hadoop configuration."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_decompression_failure_rejects_entire_document_without_affecting_others(
    spark, tmp_path
):
    data = json.dumps([{"n": n, "filler": "x" * 1_000} for n in range(3_000)]).encode()
    for extension in CODECS:
        (tmp_path / f"whole.{extension}").write_bytes(
            compress(b'[{"n": 1}]', extension)
        )
        (tmp_path / f"cut.{extension}").write_bytes(compress(data, extension)[:-20])
        (tmp_path / f"plain.{extension}").write_bytes(b'[{"n": 2}]')
    df = split_documents(list_documents(spark, str(tmp_path)), RAW_JSON_RECORDS)
    assert values(get_accepted_records(df), "text") == ['{"n": 1}'] * len(CODECS)
    errors_by_file = {
        file.rpartition("/")[2]: error
        for file, error in get_rejected_files(df).collect()
    }
    assert errors_by_file.keys() == {
        f"{name}.{extension}" for name in ("cut", "plain") for extension in CODECS
    }
    assert all("damaged" in error for error in errors_by_file.values())


@pytest.mark.parametrize(
    ("read", "error"),
    [(read_csv_text, UnreadableCsvError), (SqlDump.open, MalformedDumpError)],
)
def test_truncated_file_fails_fast_with_file_name_in_error(
    spark, tmp_path, read, error
):
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"a,b\n1,2\n")[:-4])
    with pytest.raises(
        error, match="cut.gz cannot be read: the compressed data is damaged"
    ):
        read(spark, str(tmp_path))


def test_filesystem_error_is_not_reported_as_corruption(tmp_path):
    with pytest.raises(OSError, match="absent.gz"):
        list(read_chunks(str(tmp_path / "absent.gz")))


@pytest.mark.parametrize("is_json", [True, False], ids=["json", "xml"])
def test_large_records_do_not_accumulate_in_task_memory(spark, tmp_path, is_json):
    class TrackedStr(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def parse_record(*_):
        TrackedStr.alive += 1
        return {"text": TrackedStr(), "held": TrackedStr.alive}

    fields = {"text": "string", "held": "int"}
    filler = "x" * 200_000
    record_format = (
        JsonRecords(None, fields, parse_record)
        if is_json
        else XmlRecords("row", fields, parse_record)
    )
    text = (
        json.dumps([{"a": filler}] * 200)
        if is_json
        else "<all>" + f"<row>{filler}</row>" * 200 + "</all>"
    )
    (tmp_path / "long.gz").write_bytes(gzip.compress(text.encode(), 1))
    live_counts = values(
        split_documents(list_documents(spark, str(tmp_path)), record_format), "held"
    )
    assert len(live_counts) == 200 and max(live_counts) <= 10


def test_directly_accessible_files_are_read_in_place(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("a\n")
    assert list_files(spark, f"{tmp_path}/*.{{csv,txt}}").collect() == [
        (f"file:{tmp_path}/a b.csv", 2)
    ]


def test_csv_on_hadoop_only_filesystem_preserves_bytes_and_row_order(
    spark, tmp_path, mounted
):
    input_dir = tmp_path / "_in box"
    input_dir.mkdir()
    (input_dir / "1 é%.csv").write_bytes(
        ("a,b\r" + 'José,"x\ny"\r' * 100).encode("latin-1")
    )
    (input_dir / "2.csv.gz").write_bytes(gzip.compress(b"b,a\nlast,row"))
    (input_dir / "3.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = read_csv_text(
            spark,
            f"{mounted}/{input_dir.name}/*.csv*",
            first_line=1,
            encoding="latin-1",
        )
    assert_same_rows(
        df, [*[(n, "José", "x\ny") for n in range(1, 101)], (101, "row", "last")]
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_reads_documents_from_hadoop_only_filesystem(spark, tmp_path, mounted):
    (tmp_path / "empty.json").touch()
    assert list_files(spark, mounted).isEmpty()
    (tmp_path / "a.json").write_text('[{"n": 1.50}]')
    df = split_documents(list_documents(spark, mounted), RAW_JSON_RECORDS)
    ((file, _, text),) = get_accepted_records(df).collect()
    assert file.endswith("/data/a.json") and text == '{"n": 1.50}'
    assert values(get_rejected_files(df), "file_id") == [f"{mounted}/empty.json"]
