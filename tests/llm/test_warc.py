"""Tests for writing, normalising and reading WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.llm.queries import warc_round_trip
from tablewright.llm.sql import WARC_ROUND_TRIP
from tablewright.llm.warc import records_to_pages, write_warc
from tablewright.llm.warc_members import normalise_archives, read_index, read_records
from tests.support import assert_same_rows, assert_same_table, run_duckdb_query, values

SCHEMA = "page_id long, url string, html string, payload string, content string, original string"
RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00é😀\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", "same"),
    (3, "http://a.example/3", "same"),
    (3, "http://a.example/3", "same"),
    (None, None, "same"),
    (7, "http://a.example/\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (8, "http://a.example/ñ", None),
    (9, "", ""),
    (10, None, "long " * 700_000),
    (11, None, "long " * 700_000),
    (None, None, "alone"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(kind, content, *extra_headers):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"WARC-Type: {kind}",
            *extra_headers,
            f"content-length: {len(content)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


@pytest.fixture
def normalised(spark, tmp_path):
    def write_and_normalise(**archives):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, data in archives.items():
            (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
        report_df = normalise_archives(
            spark, str(tmp_path / "in"), str(tmp_path / "out put")
        )
        return report_df, read_index(spark, str(tmp_path / "out put"))

    return write_and_normalise


@pytest.mark.parametrize(
    ("min_bytes", "originals"),
    [
        (0, [3, None, None, 3, None, None, 8, None, 10, None]),
        (5, [None] * 8 + [10, None]),
    ],
)
def test_edge_case_pages_round_trip_exactly(
    spark, frame, tmp_path, normalised, at_any_size, min_bytes, originals
):
    write_warc(
        frame(SCHEMA, *[(*page, "x", "y", "z") for page in PAGES]),
        str(tmp_path / "in"),
        min_bytes,
    )
    records_df = read_records(normalised()[1])
    expected = []
    for (page_id, url, html), original_id in zip(PAGES, originals):
        payload = (html or "").encode()
        target_uri = "about:blank" if url is None else url.replace("\r\n", "%0D%0A")
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                digest(html),
                record_type,
                original_id,
                target_uri,
                stored_payload,
            )
        )
    assert_same_rows(records_to_pages(records_df), expected)

    headers = values(records_df, "headers")
    responses = {
        header["warc-record-id"]: header
        for header in headers
        if header["warc-type"] == "response"
    }
    for header in (header for header in headers if header["warc-type"] == "revisit"):
        assert (
            responses[header["warc-refers-to"]]["warc-payload-digest"]
            == header["warc-payload-digest"]
        )


def test_each_record_becomes_one_gzip_member_at_its_indexed_offset(
    normalised, tmp_path
):
    rng = random.Random(1)
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", rng.randbytes(3 << 20), "Note: two\r\n\tlines"),
    ]
    records += [
        make_warc_record("resource", rng.randbytes(n), f"WARC-Target-URI: urn:n:{n}")
        for n in range(300)
    ]
    normalised(whole=gzip.compress(b"".join(records)))
    report_df, index_df = normalised()

    (archive,) = report_df.collect()
    data = Path(archive.file.removeprefix("file:")).read_bytes()
    assert archive.n_records == len(records) and gzip.decompress(data) == b"".join(
        records
    )
    entries = index_df.orderBy("offset").collect()
    assert [
        zlib.decompress(data[row.offset :][: row.length], 31) for row in entries
    ] == records
    assert (
        sum(row.length for row in entries) == len(data)
        and len(list((tmp_path / "out put").iterdir())) == 2
    )

    selected = read_records(
        index_df.filter(
            "url IN ('urn:n:7', 'urn:n:8', 'urn:n:200') OR length > 1000000"
        )
    ).collect()
    assert sorted(len(row.payload) for row in selected) == [7, 8, 200, 3 << 20]
    assert [row.headers["note"] for row in selected if "note" in row.headers] == [
        "two lines"
    ]
    assert (
        read_records(index_df).selectExpr("spark_partition_id()").distinct().count() > 1
    )


def test_corrupt_archive_is_reported_and_leaves_no_output_file(normalised, tmp_path):
    valid_record = make_warc_record("resource", b"abc" * 1000)
    valid_archive = gzip.compress(valid_record * 3)
    report_df, index_df = normalised(
        good=gzip.compress(valid_record) * 2,
        none=gzip.compress(b""),
        cut=valid_archive[:-12],
        checksum=valid_archive[:-8] + bytes(8),
        plain=valid_record,
        short=gzip.compress(valid_record[:-9]),
        junk=gzip.compress(valid_record + b"junk"),
        unmeasured=gzip.compress(b"WARC/1.0\r\n\r\n\r\n\r\n"),
    )
    record_counts = {
        Path(row.source).name.split(".")[0]: row.n_records
        for row in report_df.collect()
        if not row.error
    }
    assert record_counts == {"good": 2, "none": 0} and report_df.count() == 8
    assert index_df.count() == 2 and len(list((tmp_path / "out put").iterdir())) == 4


def test_preserves_payloads_of_nonconforming_archives_and_http_messages(normalised):
    chunked_header = (
        b"HTTP/1.1 200 OK\r\nServer: s\r\nTransfer-Encoding: Chunked\r\n\r\n"
    )
    messages = {
        b"HTTP/1.0 200 OK\nServer: s\n\npage\r\n\r\nmore": ("s", b"page\r\n\r\nmore"),
        b"HTTP/1.0 200 OK\r\nServer: two\n lines\n\r\n\npage": ("two lines", b"\npage"),
        b"HTTP/1.1 304 Not Modified\r\nServer: s\r\n": ("s", b""),
        b"POST /form HTTP/1.1\r\nServer: s\r\n\r\na=1": ("s", b"a=1"),
        b"<p>Server: no head\r\n\r\nat all": (
            None,
            b"<p>Server: no head\r\n\r\nat all",
        ),
        chunked_header
        + b"4\r\n0\r\n.\r\nA;x=y\r\n0123456789\r\n0\r\nTrailer: t\r\n\r\n": (
            "s",
            b"0\r\n.0123456789",
        ),
        chunked_header
        + b"bad\nweather, joined already": ("s", b"bad\nweather, joined already"),
        chunked_header + b"9\r\nbroken": ("s", b"9\r\nbroken"),
    }
    records = [
        make_warc_record("response", message, "Content-Type: application/http")
        for message in messages
    ]
    report_df, index_df = normalised(
        untidy=gzip.compress(b"\r\n".join([b"", *records, b"\n"]))
    )
    assert values(report_df, "n_records") == [len(messages)]
    result_df = (
        read_records(index_df)
        .orderBy("offset")
        .selectExpr("http_headers['server']", "payload")
    )
    assert result_df.collect() == list(messages.values())


def test_round_trip_matches_sql_on_sample_edge_case_and_empty_input(
    spark, frame, data_dir, tmp_path
):
    for name, rows in {"odd": PAGES, "empty": []}.items():
        (tmp_path / name).mkdir()
        pages = frame("page_id long, url string, html string", *rows).toArrow()
        pq.write_table(pages, tmp_path / name / "pages.parquet")
    for folder in (data_dir, str(tmp_path / "odd"), str(tmp_path / "empty")):
        assert_same_table(
            warc_round_trip(spark, folder).toArrow(),
            run_duckdb_query(WARC_ROUND_TRIP, folder),
        )
