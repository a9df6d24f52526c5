"""Tests for bucketed tables and restoring them from SQL dumps. All dumps, including corrupt ones, are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tablewright.plans.debt import agencies, cases, sql
from tablewright.sources.sql_dump import SqlDump
from tablewright.sources.tables import BucketSpec, Warehouse, read_bucketed_table
from tablewright.workspace import settings
from tests.support import assert_same_rows, values

DUMP = r"""--
-- CREATE TABLE commented (a integer);
SET client_encoding = 'UTF8';
CREATE TABLE public.things (
    id integer NOT NULL,
    "Odd, ""name" character varying(9) DEFAULT 'a,(b'::character varying,
    amount numeric(20,6),
    exact numeric,
    seen timestamp(3) without time zone,
    day date,
    fine boolean,
    raw bytea,
    tags integer[],
    later bigint GENERATED ALWAYS AS (greatest(id, 1)) STORED,
    CONSTRAINT positive CHECK ((id > 0))
);
ALTER TABLE public.things OWNER TO someone;
CREATE TABLE audit.notes (note text);
CREATE TABLE public.unfilled (id bigint);

COPY public.things (amount, id, "Odd, ""name", exact, seen, day, fine, raw, tags) FROM stdin;
-0.500000|1| a\tb\\n\r\n |1e400|2020-01-02 03:04:05.678|2020-01-02|t|\\x00ff|{1,2}
\N|2|\\N|\N|\N|\N|f|\N|\N
\N|2||\N|\N|\N|\N|\N|\N
\.

COPY audit.notes (note) FROM stdin;
""".replace("|", "\t")
NOTES = [
    "COPY public.things (id) FROM stdin;",
    "",
    r"\.",
    "CREATE TABLE public.fake (a date);",
    "é😀",
] * 30
DUMP += "".join(note.replace("\\", "\\\\") + "\n" for note in NOTES) + "\\.\n-- done"


def find_scan_paths(df, table_name):
    """Return the ancestor node names for each scan of ``table_name`` in the physical plan, nearest first."""

    def walk(node, ancestors):
        children = [node.children().apply(i) for i in range(node.children().size())]
        if (
            not children
            and f"{table_name}.parquet"
            in node.relation().location().rootPaths().toString()
        ):
            yield ancestors
        for child in children:
            yield from walk(child, [node.nodeName(), *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def test_replacing_table_without_buckets_clears_bucket_spec(spark, tmp_path):
    warehouse = Warehouse(spark, "rebucketed", str(tmp_path))
    warehouse.replace("numbers", spark.range(9), BucketSpec("id", 3))
    assert values(
        read_bucketed_table(spark, str(tmp_path), "numbers").filter("id = 4")
    ) == [4]
    warehouse.replace("numbers", spark.range(5))
    assert BucketSpec.of_table(spark, str(tmp_path), "numbers") is None
    assert read_bucketed_table(spark, str(tmp_path), "numbers").count() == 5


@pytest.mark.parametrize("form", ["splits", "pieces", "compressed"])
def test_sql_dump_reader_preserves_types_and_values(spark, tmp_path, form):
    lines = DUMP.encode().splitlines(keepends=True)
    files = {
        "splits": {"dump.sql": b"".join(lines)},
        "pieces": {
            f"{start:03}.sql": b"".join(lines[start : start + 21])
            for start in range(0, len(lines), 21)
        },
        "compressed": {
            "dump.sql.gz": gzip.compress(b"".join(lines).replace(b"\n", b"\r\n"))
        },
    }
    for name, data in files[form].items():
        (tmp_path / name).write_bytes(data)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        dump = SqlDump.open(spark, str(tmp_path))
    assert list(dump.tables) == ["things", "audit_notes", "unfilled"]
    assert sorted(values(dump.read("audit_notes"))) == sorted(NOTES)
    things_df = dump.read("things")
    assert things_df.dtypes[:3] == [
        ("id", "int"),
        ('Odd, "name', "string"),
        ("amount", "decimal(20,6)"),
    ]
    first_row = (
        1,
        " a\tb\\n\r\n ",
        Decimal("-0.5"),
        "1e400",
        datetime(2020, 1, 2, 3, 4, 5, 678_000),
        date(2020, 1, 2),
    )
    other_rows = [(2, r"\N", *[None] * 4, False, *[None] * 3), (2, "", *[None] * 8)]
    assert_same_rows(
        things_df, [(*first_row, True, b"\x00\xff", "{1,2}", None), *other_rows]
    )
