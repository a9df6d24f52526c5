"""Conversion between web pages and WARC 1.1 records, with payload deduplication.

Records are built with column expressions and written with Spark's gzip codec, which compresses each file as a single
stream. ``warc_members.py`` rewrites these archives to support random access by record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tablewright.operators.joins import lookup
from tablewright.workspace import repartition_for_parallelism, stash, step

# Constants defined by the WARC 1.1 standard (ISO 28500).
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BLANK_LINE = "\r\n\r\n"

# The base32 alphabets of Spark's ``conv`` and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in upper-case base32, per WARC convention. Ten hex digits map to eight in base32."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), _CONV_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> None:
    """Overwrite ``folder`` with gzip WARC files, one per task, built from ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a ``response``, and the others become ``revisit`` records that
    reference it and omit the payload. Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.

    Every row produces one record regardless of size, and other columns are ignored. Duplicate rows with the smallest
    id are all responses, and null ids sort last. A null URL is written as ``about:blank``, and line breaks in URLs are
    percent-encoded.
    """
    payload = coalesce(col("html").cast("string"), lit(""))
    content_hash = when(
        octet_length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))
    )
    df = repartition_for_parallelism(pages.select("page_id", "url", "html"))
    df = df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    with step(pages.sparkSession):
        hash_counts = df.groupBy("content").agg(
            F.min("page_id").alias("original"), count("*").alias("n")
        )
        originals = stash(hash_counts.filter("n > 1").drop("n"), "originals")
        records = lookup(df, originals, "content", "left").select(_build_record(date))
        writer = records.write.mode("overwrite").option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer.text(folder, compression="gzip", lineSep=BLANK_LINE)


def _build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block: ``first_line``, one line per non-null field, and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id and reruns are byte-identical."""
    name_hash = md5(
        concat_ws(":", page_id, coalesce(F.hex("content"), sha2("payload", 256)))
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(date: str) -> Column:
    page_id = col("page_id")
    payload = col("payload")
    original_id = when(~col("original").eqNullSafe(page_id), col("original"))
    is_revisit = original_id.isNotNull()
    url = replace(
        replace(col("url").cast("string"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length(payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, "").otherwise(payload)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(url, lit(UNKNOWN_URL)),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original_id)),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_build_header(VERSION, warc_fields), http_header, body)


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert the response and revisit records from ``read_records`` into page rows.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and ``payload``.
    Size and digest are computed from a response's payload. A revisit has no payload, so they come from its headers.
    """
    headers = col("headers")
    payload = col("payload")
    record_type = headers["warc-type"]
    is_response = record_type == "response"
    declared_bytes = col("http_headers")["content-length"].try_cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.filter(record_type.isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        when(is_response, length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, payload_digest(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        record_type.alias("record_type"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(is_response, payload).alias("payload"),
    )
