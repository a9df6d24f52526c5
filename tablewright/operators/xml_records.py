"""Extract fields from XML documents whose tags vary in spelling, case and depth.

Spark's XML reader merges a record's children by name, losing their order, and cannot distinguish a well-formed document
from a malformed one with some intact records. Both matter here, so the standard library parser runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any, NamedTuple
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tablewright.functions.text import WHITE_SPACE
from tablewright.operators.documents import split_documents
from tablewright.operators.json_records import leaves_view
from tablewright.operators.xml_stream import XmlRecords


class XmlField(NamedTuple):
    """The candidate ``tags`` and optional ``attribute`` from which a field is read."""

    tags: Sequence[str]
    attribute: str | None = None


def extract_xml_fields(
    files_df: DataFrame, row_tag: str, fields: Mapping[str, XmlField]
) -> DataFrame:
    """Parse XML records with ``split_documents``, producing one string column per field.

    If the root matches ``row_tag`` case-insensitively, it is the only record. Otherwise, every exact match is a record.
    Each field resolves to, in order of precedence: its attribute, verbatim, if non-empty; the first direct child
    matching any of its tags case-insensitively; the first descendant exactly matching its first tag, then its second,
    and so on. An element's value is its trimmed leading text. Missing fields default to an empty string.
    """
    tag_aliases = {
        name: {tag.lower() for tag in field.tags} for name, field in fields.items()
    }

    def parse_record(record: ElementTree.Element) -> dict[str, str]:
        children = [(child.tag.lower(), child) for child in record]
        values = {}
        for name, field in fields.items():
            direct_matches = (
                child for tag, child in children if tag in tag_aliases[name]
            )
            nested_matches = (
                element
                for tag in field.tags
                for child in record
                for element in child.iter(tag)
            )
            texts = (
                (element.text or "").strip(WHITE_SPACE)
                for element in chain(direct_matches, nested_matches)
            )
            values[name] = record.attrib.get(field.attribute) or next(texts, "")
        return values

    return split_documents(
        files_df, XmlRecords(row_tag, dict.fromkeys(fields, "string"), parse_record)
    )


def extract_xml_leaves(files_df: DataFrame, row_tag: str) -> DataFrame:
    """Parse XML records with ``split_documents``, flattening each into a ``leaves`` map of paths to untrimmed text.

    Paths are dot-separated tags, such as ``details.price``. Repeated tags are indexed from 0, attributes use ``@NAME``,
    and the leading text of an element with attributes or children uses ``#text``. Empty elements are null.
    """
    view = leaves_view()

    def parse_record(record: ElementTree.Element) -> dict[str, Any]:
        members = _element_to_dict(record)
        return {
            "leaves": view.derive(
                {"#text": members} if isinstance(members, str) else members or {}
            )
        }

    return split_documents(
        files_df, XmlRecords(row_tag, {"leaves": view.data_type}, parse_record)
    )


def _element_to_dict(element: ElementTree.Element) -> dict[str, Any] | str | None:
    if not len(element) and not element.keys():
        return element.text
    members = {f"@{name}": [value] for name, value in element.items()}
    if element.text and not (len(element) and element.text.isspace()):
        members["#text"] = [element.text]
    for child in element:
        members.setdefault(child.tag, []).append(_element_to_dict(child))
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in members.items()
    }
