"""Tests for nested records and document converters. All documents, including the malformed ones, are synthetic."""

import csv
import io
import json
from xml.dom import minidom
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest

from tablewright.operators.documents import get_accepted_records, get_rejected_files
from tablewright.operators.nested import flatten, select_nested
from tablewright.plans.conversion import books, users
from tablewright.streaming.books import stream_books_convert
from tests.support import assert_same_rows, read_part_files, read_report, values

USER_PATHS = "id name username email phone website address.street address.suite address.city address.zipcode".split()
USER_PATHS += "address.geo.lat address.geo.lng company.name company.catchPhrase company.bs".split()


@pytest.fixture
def files(frame):
    return lambda *bodies: frame("file_id bigint, body string", *enumerate(bodies, 1))


def _read_documents(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet").itertuples(index=False)


def test_missing_parent_becomes_struct_of_nulls(frame):
    df = frame(
        "id int, extra int, address struct<city string>",
        (1, 0, {"city": "x"}),
        (2, 0, None),
    )
    result_df = select_nested(
        df, "id bigint, address struct<city string, geo struct<lat string>>"
    )
    assert result_df.collect() == [(1, ("x", (None,))), (2, (None, (None,)))]


def test_flatten_expands_nested_columns_to_sorted_paths(frame):
    schema = "z struct<b int>, a array<int>, none array<int>, deep array<struct<xs array<int>>>"
    flat_df = flatten(
        frame(
            schema,
            ({"b": 1}, list(range(11)), [], [{"xs": [7]}]),
            (None, None, None, None),
        )
    )
    assert flat_df.columns[:4] == ["a.0", "a.1", "a.10", "a.2"] and flat_df.columns[
        11:
    ] == ["deep.0.xs.0", "z.b"]
    assert [row[-2:] for row in flat_df.collect()] == [(7, 1), (None, None)]


def test_flatten_users_preserves_number_literals_and_keeps_last_duplicate_key(
    files, tmp_path
):
    body = '[{"n": 1.10, "e": -1E+2, "t": true, "o": null, "x": {}, "y": [],'
    body += ' "k": 1, "k": [[2]], "a.b": 1, "a": {"b": ""}}]'
    leaves_df = users.flatten_users(
        files(body, r'[{"N": "\ud800é"}, {}]'), str(tmp_path)
    ).orderBy("column_no")
    expected = [
        ("N", "\N{REPLACEMENT CHARACTER}é"),
        ("a.b", ""),
        ("e", "-1E+2"),
        ("k.0.0", "2"),
        ("n", "1.10"),
    ]
    assert leaves_df.select("path", "value").collect() == [
        *expected,
        ("o", None),
        ("t", "True"),
    ]
    assert read_report(tmp_path / "users.csv").shape == (3, 7)


def test_convert_users_writes_all_formats_and_rejects_malformed_files(files, tmp_path):
    valid_body = r'{"users": [{"id": 7, "name": "", "phone": 5, "address": "\n ", "tags": ["a<", null]},'
    valid_body += r' {"id": 1.0, "Name": "b,\n\""}]}'
    malformed = [
        None,
        "",
        '[{"id": 1}',
        '{"members": []}',
        '[{"id": 1}, 2]',
        '[{"id": NaN}]',
        "[] []",
        "[" * 100_000,
    ]
    for _ in range(2):
        converted_df = users.convert_users(
            files(valid_body, "[]", *malformed), str(tmp_path)
        )
    assert_same_rows(converted_df, [(1, 1, 7, "", *[None] * 13), (1, 2, *[None] * 15)])
    assert sorted(read_report(tmp_path / "rejected.csv").file_id) == list(range(3, 11))

    header = ["Name", "address", "id", "name", "phone", "tags.0", "tags.1"]
    rows = [["", "\n ", "7", "", "5", "a<", ""], ['b,\n"', "", "1.0", "", "", "", ""]]
    for name, expected in {"users.csv": [header, *rows], "users.min.csv": rows}.items():
        assert (
            list(
                csv.reader(io.StringIO(max(read_part_files(tmp_path / name), key=len)))
            )
            == expected
        )
    for name in ("users", "users.min"):
        records = [
            record
            for part in read_part_files(tmp_path / f"{name}.json")
            for record in json.loads(part)
        ]
        assert [record["address"]["geo"] for record in records] == [
            {"lat": None, "lng": None}
        ] * 2
        roots = [
            ElementTree.fromstring(part)
            for part in read_part_files(tmp_path / f"{name}.xml")
        ]
        assert {root.tag for root in roots} == {"users"}
        assert [address.text for root in roots for address in root.iter("address")] == [
            "\n "
        ]
        assert [
            item.text for root in roots for item in root.findall("user/tags/item")
        ] == ["a<", None]


def _reference_users(folder):
    """Return the accepted records as (file_id, record_no, record) tuples, and the rejected file IDs."""
    accepted, rejected = [], []
    for file_id, body in _read_documents(folder, "user_files"):
        try:
            document = json.loads(body)
            records = document["users"] if isinstance(document, dict) else document
        except (TypeError, ValueError, KeyError):
            records = None
        if type(records) is list and {type(record) for record in records} <= {dict}:
            accepted += [
                (file_id, record_no, record)
                for record_no, record in enumerate(records, 1)
            ]
        else:
            rejected.append(file_id)
    return accepted, rejected


def _reference_leaf_values(record):
    pending, leaves = list(record.items()), {}
    for path, value in pending:
        if isinstance(value, (dict, list)):
            members = value if isinstance(value, dict) else dict(enumerate(value))
            pending += [(f"{path}.{key}", member) for key, member in members.items()]
        else:
            leaves[path] = value
    return leaves


def _assert_element_matches(element, value):
    if isinstance(value, (dict, list)):
        members = (
            list(value.items())
            if isinstance(value, dict)
            else [("item", entry) for entry in value]
        )
        assert element.text is None and [child.tag for child in element] == [
            tag for tag, _ in members
        ]
        for child, (_, member) in zip(element, members):
            _assert_element_matches(child, member)
    else:
        assert (element.text or "") == ("" if value is None else str(value))


def test_sample_users_match_reference_implementation(spark, larger_data_dir):
    accepted, rejected = _reference_users(larger_data_dir)
    flattened = [
        (file_id, record_no, _reference_leaf_values(record))
        for file_id, record_no, record in accepted
    ]
    assert sorted(
        values(users.users_rejected_files(spark, larger_data_dir), "file_id")
    ) == sorted(rejected)
    expected_users = [
        (file_id, record_no, *map(leaves.get, USER_PATHS))
        for file_id, record_no, leaves in flattened
    ]
    assert_same_rows(users.users_convert(spark, larger_data_dir), expected_users)
    contact_columns = ["address.city", "company.name", "email", "id", "name"]
    contacts_df = users.users_contact_sheet(spark, larger_data_dir)
    assert contacts_df.columns == contact_columns
    assert_same_rows(
        contacts_df,
        [list(map(leaves.get, contact_columns)) for _, _, leaves in flattened],
    )

    paths = sorted({path for _, _, leaves in flattened for path in leaves})
    expected_leaves = [
        (
            file_id,
            record_no,
            path,
            paths.index(path) + 1,
            None if value is None else str(value),
        )
        for file_id, record_no, leaves in flattened
        for path, value in leaves.items()
    ]
    assert_same_rows(users.users_flatten(spark, larger_data_dir), expected_leaves)

    xml_rows = {
        (row.file_id, row.record_no): row
        for row in users.users_to_xml(spark, larger_data_dir).collect()
    }
    assert len(xml_rows) == len(accepted)
    for file_id, record_no, record in accepted:
        element = ElementTree.fromstring(xml_rows[file_id, record_no].xml)
        _assert_element_matches(element, record)
        assert xml_rows[file_id, record_no].n_elements == len(list(element.iter()))


def test_rejected_file_audit_counts_lost_users(files):
    # The files are synthetic; two of them are truncated.
    audit_df = users.audit_rejected_files(
        files('[{"id": 1}]', '[{"id": 1}, {"id": 2, "na', '[{"id": 1},', None)
    ).drop("error")
    assert_same_rows(audit_df, [(2, 2, 1), (3, 1, 0), (4, 0, 0)])


def test_book_field_lookup_precedence(files):
    catalog = """<catalog><!-- <book id="no"/> -->
      <shelf><book id=" 1 "><id>2</id><TITULO> a &amp; <![CDATA[<b>]]> <i>c</i>d</TITULO><title>late</title>
        <price/><details><price>9</price><AUTOR>x</AUTOR><genero>g2</genero><genre>g1</genre></details></book></shelf>
      <book id=""><Id>3</Id><price>5.90</price></book><Book id="4"/>
    </catalog>"""
    single_book = '<BOOK id="5"><book id="6"/></BOOK>'
    parsed_df = books.parse_catalogs(
        files(catalog, single_book, "<catalog/>", "<a><book/>", None)
    )
    expected = [
        (1, 1, " 1 ", "a & <b>", "", "g1", "", ""),
        (1, 2, "3", "", "", "", "5.90", ""),
        (2, 1, "5", "", "", "", "", ""),
    ]
    assert_same_rows(get_accepted_records(parsed_df), expected)
    assert sorted(values(get_rejected_files(parsed_df), "file_id")) == [4, 5]


def test_convert_books_writes_display_names_and_valid_xml_tags(files, tmp_path):
    books.convert_books(files('<book id="1"><título>Ñu</título></book>'), str(tmp_path))
    assert (
        "Id,Título,Autor,Género,Precio,Fecha de publicación\n1,Ñu,,,,\n"
        in read_part_files(tmp_path / "books.csv")
    )
    assert "".join(read_part_files(tmp_path / "books.min.csv")) == "1,Ñu,,,,\n"
    for name in ("books", "books.min"):
        (record,) = [
            record
            for part in read_part_files(tmp_path / f"{name}.json")
            for record in json.loads(part)
        ]
        assert (record["Título"], record["Fecha de publicación"]) == ("Ñu", "")
        (book,) = [
            book
            for part in read_part_files(tmp_path / f"{name}.xml")
            for book in ElementTree.fromstring(part)
        ]
        assert [child.tag for child in book] == [
            "id",
            "title",
            "author",
            "genre",
            "price",
            "publish_date",
        ]


def _reference_field_text(book, tags):
    child_matches = [
        node
        for node in book.childNodes
        if node.nodeName.lower() in [tag.lower() for tag in tags]
    ]
    matches = child_matches + [
        node for tag in tags for node in book.getElementsByTagName(tag)
    ]
    return (
        "".join(text_node.data for text_node in matches[0].childNodes).strip()
        if matches
        else ""
    )


def test_sample_books_match_reference_implementation(spark, larger_data_dir):
    expected_records, expected_statuses = [], []
    for file_id, body in _read_documents(larger_data_dir, "book_files"):
        try:
            book_nodes, status = (
                minidom.parseString(body or "").getElementsByTagName("book"),
                "converted",
            )
        except ExpatError:
            book_nodes, status = [], "rejected"
        rows = [
            [_reference_field_text(book, field.tags) for field in books.FIELDS.values()]
            for book in book_nodes
        ]
        rows = [
            [book.getAttribute("id") or row[0], *row[1:]]
            for book, row in zip(book_nodes, rows)
        ]
        expected_records += [
            (file_id, record_no, *row) for record_no, row in enumerate(rows, 1)
        ]
        expected_statuses.append(
            (file_id, status, len(rows), sum("" in row for row in rows))
        )
    assert_same_rows(books.books_convert(spark, larger_data_dir), expected_records)
    assert_same_rows(stream_books_convert(spark, larger_data_dir), expected_statuses)
