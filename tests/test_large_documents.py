"""Streaming and split parsing of large documents. All inputs, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random
import tracemalloc
from collections import Counter
from itertools import chain, repeat
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import workspace
from tablewright.cli import main
from tablewright.operators import documents
from tablewright.operators.documents import (
    get_accepted_records,
    get_rejected_files,
    split_documents,
)
from tablewright.operators.json_stream import JsonRecords
from tablewright.operators.xml_stream import XmlRecords
from tablewright.plans.conversion.documents import convert_documents
from tablewright.sources.text_files import list_documents
from tests.support import (
    assert_same_rows,
    file_traffic,
    read_part_files,
    read_report,
    values,
)

RAW_JSON_RECORDS = JsonRecords(
    "rows", {"text": "string"}, lambda _, text: {"text": text}
)
NUMBERED_XML_RECORDS = XmlRecords(
    "row", {"text": "string"}, lambda record: {"text": record.get("n")}
)

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
VALUES = st.recursive(
    SCALARS | st.text('a"\\,{}[]é😀'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["rows", "b"]), children),
    max_leaves=8,
)
RECORDS = st.lists(st.dictionaries(st.text("ab"), VALUES, max_size=3), max_size=4)


def split_into_chunks(data, size):
    """Split ``data`` into chunks of ``size`` bytes, after an initial 4-byte chunk for encoding detection."""
    return [
        data[:4],
        *(data[start : start + size] for start in range(4, len(data), size)),
    ]


def parse_record_texts(kind, chunks):
    """Return the text of each accepted record, or None if the document is rejected."""
    texts = []
    try:
        for record in kind.records(chunks):
            texts = [] if record is None else [*texts, record["text"]]
    except ValueError:
        return None
    return texts


def reference_json_records(data):
    try:
        document = json.loads(data)
    except ValueError:
        return None
    records = document.get("rows") if isinstance(document, dict) else document
    return (
        records
        if isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        else None
    )


@settings(deadline=None, max_examples=400)
@given(
    RECORDS
    | VALUES
    | st.fixed_dictionaries({"a": VALUES, "rows": RECORDS, "z": VALUES}),
    st.sampled_from([None, 1]),
    st.sampled_from(["utf-8", "utf-8-sig", "utf-16"]),
    st.integers(1, 9),
    st.none() | st.integers(0, 80),
)
def test_streaming_json_parser_matches_json_loads(
    document, indent, encoding, size, drop_index
):
    text = json.dumps(document, indent=indent, ensure_ascii=size % 2 == 0)
    data = (
        text if drop_index is None else text[:drop_index] + text[drop_index + 1 :]
    ).encode(encoding)
    texts = parse_record_texts(RAW_JSON_RECORDS, split_into_chunks(data, size))
    assert (texts and list(map(json.loads, texts))) == reference_json_records(data)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_streaming_xml_parser_yields_nested_records_in_document_order(size):
    data = b'<a><!-- <row n="0"/> --><row n="1"><b><row n="2"/></b></row><s><t><row n="3"/></t><row n="4"/></s><c/></a>'
    assert parse_record_texts(NUMBERED_XML_RECORDS, split_into_chunks(data, size)) == [
        "1",
        "2",
        "3",
        "4",
    ]
    assert (
        parse_record_texts(NUMBERED_XML_RECORDS, split_into_chunks(data[:-2], size))
        is None
    )
    assert parse_record_texts(
        NUMBERED_XML_RECORDS,
        split_into_chunks(b'<ROW n="1"><row n="2"/><row n="3"/></ROW>', size),
    ) == ["1"]


@pytest.mark.parametrize(
    ("kind", "opening", "record", "closing"),
    [
        (
            RAW_JSON_RECORDS,
            b'{"rows": [',
            b'{"a": 1.50, "b": "%s"},' % (b"x" * 2000),
            b"{}]}",
        ),
        (
            NUMBERED_XML_RECORDS,
            b"<all><shelf>",
            b'<row n="1"><b>%s</b></row>' % (b"x" * 2000),
            b"<row/></shelf></all>",
        ),
    ],
    ids=["json", "xml"],
)
def test_parses_100_mb_with_peak_memory_under_2_mb(kind, opening, record, closing):
    tracemalloc.start()
    n_records = sum(
        1 for _ in kind.records(chain([opening], repeat(record * 50, 1_000), [closing]))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 50_001 and peak_bytes < 2_000_000


@pytest.fixture
def in_pieces(spark, tmp_path, monkeypatch):
    """Parse files in 1,500-byte splits. Return rows keyed by file name and each attempt's split count per file."""
    attempts = []

    def counting_stash(rows, label="rows"):
        materialized_df = workspace.stash(rows, label)
        if label == "pieces":
            attempts.append(
                Counter(
                    file.rpartition("/")[2] for file in values(materialized_df, "file")
                )
            )
        return materialized_df

    def parse_in_splits(kind, **files):
        for name, text in files.items():
            (tmp_path / name).write_bytes(text.encode())
        monkeypatch.setattr(documents, "stash", counting_stash)
        with workspace.settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
            parsed_df = split_documents(list_documents(spark, str(tmp_path)), kind)
        return (
            parsed_df.selectExpr(
                "substring_index(file_id, '/', -1) AS file_id", "* EXCEPT (file_id)"
            ),
            attempts,
        )

    return parse_in_splits


def test_split_json_matches_full_parse_despite_false_record_boundaries(in_pieces):
    json_records = [
        f'{{"n": {n}.0, "é": [{{"a": 1}}, {{}}], "s": "}},{{"}}' for n in range(150)
    ]
    array = f"[{', '.join(json_records)}]"
    false_boundary_records = [
        *json_records[:40],
        f'{{"inner": {array}}}',
        f'{{"s": "{"{}," * 900}"}}',
        *json_records[:40],
    ]
    accepted = {
        "array": (array, json_records),
        "enveloped": (
            f'\ufeff {{"others": {array}, "rows": {array}, "n": 1}}',
            json_records,
        ),
        "misleading": (f"[{','.join(false_boundary_records)}]", false_boundary_records),
        "repeated": (
            f'{{"rows": {array}, "rows": [{", ".join(json_records[:90])}]}}',
            json_records[:90],
        ),
        "recordless": ("[]", []),
    }
    malformed = {
        "cut": array[:5000],
        "gap": array.replace('"n": 99.0,', '"n": 99.0'),
        "empty": "",
    }
    malformed |= {"stray": array.replace(json_records[70], "7"), "twice": array * 2}
    parsed_df, attempts = in_pieces(
        RAW_JSON_RECORDS,
        **malformed,
        **{name: text for name, (text, _) in accepted.items()},
    )
    expected = [
        (name, *record)
        for name, (_, records) in accepted.items()
        for record in enumerate(records, 1)
    ]
    assert_same_rows(get_accepted_records(parsed_df), expected)
    assert sorted(values(get_rejected_files(parsed_df), "file_id")) == sorted(malformed)
    assert_same_rows(
        parsed_df.filter("file_id = 'recordless'"), [("recordless", None, None, None)]
    )
    assert attempts[0]["array"] >= 4 and "misleading" in attempts[1]
    assert not {"array", "cut", "gap", "stray"} & attempts[1].keys()


def test_split_xml_matches_full_parse_despite_false_record_boundaries(in_pieces):
    xml_records = "".join(
        f'<row n="{n}&u;"><p:b>é &amp; text</p:b></row>' for n in range(150)
    )
    opening = '<!DOCTYPE all [<!ENTITY u "th">]><all xmlns:p="urn:p"><title>x</title>'
    closing = "</all>"
    bodies = {
        "flat": xml_records,
        "shelves": f"<shelf>{xml_records[: xml_records.index('<row n=\"9&')]}</shelf>"
        * 15,
        "misleading": f'{xml_records[:900].rpartition("<row")[0]}<!-- {xml_records} --><row n="outer">{xml_records}</row><row n="last"/>',
    }
    accepted = {name: opening + body + closing for name, body in bodies.items()}
    malformed = {
        "cut": accepted["flat"][:5000],
        "unbalanced": accepted["flat"].replace('"99&u;"><p:b>', '"99">'),
    }
    parsed_df, attempts = in_pieces(NUMBERED_XML_RECORDS, **accepted, **malformed)
    expected = [
        (name, record_no, record.get("n"))
        for name, text in accepted.items()
        for record_no, record in enumerate(ElementTree.fromstring(text).iter("row"), 1)
    ]
    assert_same_rows(get_accepted_records(parsed_df), expected)
    assert sorted(values(get_rejected_files(parsed_df), "file_id")) == sorted(malformed)
    assert min(attempts[0]["flat"], attempts[0]["shelves"]) >= 4 and list(
        attempts[1]
    ) == ["misleading"]


def test_converts_each_document_to_csv_with_its_own_header(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "stale.json").write_text('[{"a": 1}]')
    assert main(["convert-documents", str(source / "stale.json"), str(output)]) == 0
    (source / "stale.json").write_text('[{"a": 1}')
    records = [{"n": n} for n in range(5)]
    (source / "many.json.gz").write_bytes(
        gzip.compress(json.dumps({"rows": records}).encode())
    )
    (source / "a.json").write_text(
        '[{"z": 40.000000, "y": null}, {"x": {"k": [-0.50, "a,\\"b\\"\\n"]}, "z": 1E3}]'
    )
    (source / "b.xml").write_text(
        '<r><row id="1"><t> 5.90 </t><u>a</u><u/></row><row><v k="x">w</v></row></r>'
    )
    (source / "notes.txt").write_text("[]")
    convert_documents(
        spark, [str(source)], str(output), envelope="rows", records_per_file=2
    )

    def read_csv_parts(name):
        return [
            list(csv.reader(io.StringIO(text)))
            for text in read_part_files(output / "records.csv" / f"document={name}")
        ]

    header = ["z", "y", "x.k.0", "x.k.1"]
    assert read_csv_parts("a.json") == [
        [header, ["40.000000", "", "", ""], ["1E3", "", "-0.50", 'a,"b"\n']]
    ]
    header = ["@id", "t", "u.0", "u.1", "v.@k", "v.#text"]
    assert read_csv_parts("b.xml") == [
        [header, ["1", " 5.90 ", "a", "", "", ""], ["", "", "", "", "x", "w"]]
    ]
    assert read_csv_parts("many.json.gz") == [
        [["n"], ["0"], ["1"]],
        [["n"], ["2"], ["3"]],
        [["n"], ["4"]],
    ]
    assert read_csv_parts("stale.json") == []
    assert sorted(
        read_report(output / "rejected.csv").file_id.str.split("/").str[-1]
    ) == ["notes.txt", "stale.json"]
    with pytest.raises(FileNotFoundError, match="absent.xml"):
        convert_documents(spark, [str(source), str(source / "absent.xml")], str(output))


def test_conversion_preserves_order_without_staging_csv_lines(spark, tmp_path):
    source, rng = tmp_path / "in", random.Random(1)
    source.mkdir()
    record_counts = {"long.json": 2_050, "exact.json": 300, "short.json": 1}
    texts_by_file = {
        name: [rng.randbytes(500).hex() for _ in range(count)]
        for name, count in record_counts.items()
    }
    for name, texts in texts_by_file.items():
        (source / name).write_text(json.dumps([{"t": text} for text in texts]))
    with file_traffic(spark) as io_stats:
        convert_documents(
            spark, [str(source)], str(tmp_path / "out"), records_per_file=100
        )
    for name, texts in texts_by_file.items():
        parts = [
            text.split()
            for text in read_part_files(
                tmp_path / "out" / "records.csv" / f"document={name}"
            )
        ]
        assert parts == [
            ["t", *texts[start : start + 100]] for start in range(0, len(texts), 100)
        ]
    # The data is written only twice: once as parsed records and once as CSV.
    assert io_stats["written"] < 2.5 * 1_000 * sum(record_counts.values())


def test_handles_empty_records_and_documents(spark, tmp_path, at_any_size):
    source = tmp_path / "in"
    output = tmp_path / "out" / "records.csv"
    source.mkdir()
    for name, text in {
        "blank.json": "[{}, {}]",
        "none.json": "[]",
        "cut.json": "[{}",
        "empty.xml": "",
    }.items():
        (source / name).write_text(text)
    convert_documents(spark, [str(source)], str(output.parent))
    assert not list(output.glob("document=*"))
    (source / "gaps.json").write_text(
        '[{}, {"a": null}, {"a": 1}, {"a": 1}, {}, {}, {}]'
    )
    convert_documents(spark, [str(source)], str(output.parent), records_per_file=2)
    assert [partition_dir.name for partition_dir in output.glob("document=*")] == [
        "document=gaps.json"
    ]
    assert read_part_files(output / "document=gaps.json") == [
        'a\n""\n""\n',
        "a\n1\n1\n",
        'a\n""\n""\n',
        'a\n""\n',
    ]
