"""Record extraction from JSON documents with no common schema.

Spark's JSON reader requires one type per key, and its variant type normalizes numbers and rejects duplicate keys. To
preserve each value as written, records are decoded one at a time on the executors with the standard library parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import repeat
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, map_keys, regexp_replace
from pyspark.sql.types import DataType, LongType, StringType, StructType

from tablewright.functions.markup import (
    REPLACEMENT_CHARACTER,
    xml_name,
    escape_xml_text,
)
from tablewright.operators.documents import split_documents
from tablewright.operators.joins import lookup
from tablewright.operators.json_stream import JsonRecords, RawNumber
from tablewright.operators.ordering import add_row_ids

_INTEGER_PATTERN = re.compile(r"-?\d{1,19}")
_SURROGATE_PATTERN = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")


class View(NamedTuple):
    """A derived column: its data type and the function that computes its value from a record."""

    data_type: str
    derive: Callable[[dict[str, Any]], Any]


def parse_json_files(
    files: DataFrame, envelope: str | None, views: Mapping[str, View]
) -> DataFrame:
    """Split JSON files into records using ``split_documents``, with one column per view.

    Each document must be an array of objects, or an object with such an array under the key ``envelope``; anything else
    is rejected. For duplicate keys, the last value is used.
    """

    def derive_columns(record: dict[str, Any], _: str) -> dict[str, Any]:
        return {name: view.derive(record) for name, view in views.items()}

    return split_documents(
        files,
        JsonRecords(
            envelope,
            {name: view.data_type for name, view in views.items()},
            derive_columns,
        ),
    )


def _scalar_text(value: str | bool | None) -> str | None:
    """Convert a scalar to a string, replacing unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    if isinstance(value, str):
        return (
            value
            if value.isascii()
            else _SURROGATE_PATTERN.sub(REPLACEMENT_CHARACTER, value)
        )
    return None if value is None else str(value)


def fields_view(schema_ddl: str) -> View:
    """Build a view of the string and integer fields in a nested schema. Missing or mistyped values are null."""
    return View(
        f"struct<{schema_ddl}>", _build_converter(StructType.fromDDL(schema_ddl))
    )


def _build_converter(wanted: DataType) -> Callable[[Any], Any]:
    if isinstance(wanted, StructType):
        return partial(
            _as_struct,
            [(field.name, _build_converter(field.dataType)) for field in wanted],
        )
    if isinstance(wanted, (StringType, LongType)):
        return _as_string if isinstance(wanted, StringType) else _as_integer
    raise TypeError(
        f"A shape holds structs, strings and bigints, not {wanted.simpleString()}"
    )


def _as_struct(
    readers: Sequence[tuple[str, Callable[[Any], Any]]], value: Any
) -> dict[str, Any]:
    fields = value if isinstance(value, dict) else {}
    return {name: convert(fields.get(name)) for name, convert in readers}


def _as_string(value: Any) -> str | None:
    return _scalar_text(value) if type(value) is str else None


def _as_integer(value: Any) -> int | None:
    is_integer = isinstance(value, RawNumber) and _INTEGER_PATTERN.fullmatch(value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def leaves_view() -> View:
    """Build a view that flattens a record to strings and nulls keyed by path, e.g. ``address.geo.lat``, ``tags.0``."""
    return View(
        "map<string,string>",
        lambda record: list(_collect_leaves(record, "", {}).items()),
    )


def _collect_leaves(
    container: dict | list, prefix: str, leaves: dict[str, str | None]
) -> dict[str, str | None]:
    for key, value in (
        container.items() if isinstance(container, dict) else enumerate(container)
    ):
        if isinstance(value, (dict, list)):
            _collect_leaves(value, f"{prefix}{key}.", leaves)
        else:
            leaves[_scalar_text(f"{prefix}{key}")] = _scalar_text(value)
    return leaves


def xml_view(tag: str, indent: str = "") -> View:
    """Build a view that serializes a record as an XML element, with a child per key and an ``item`` per array entry."""
    return View(
        "string",
        partial(
            _render_xml_element,
            tag=tag,
            margin="\n" + indent if indent else "",
            indent=indent,
        ),
    )


def strip_indentation(element: Column) -> Column:
    """Remove the indentation from ``xml_view`` output. Line breaks in text content are escaped and so are preserved."""
    return regexp_replace(element, r"\n\s*", "")


def _render_xml_element(value: Any, tag: str, margin: str, indent: str) -> str:
    if not isinstance(value, (dict, list)):
        content = escape_xml_text(_scalar_text(value) or "")
    else:
        child_margin = margin + indent
        children = (
            value.items() if isinstance(value, dict) else zip(repeat("item"), value)
        )
        elements = [
            _render_xml_element(child, xml_name(key), child_margin, indent)
            for key, child in children
        ]
        content = (
            f"{child_margin}{child_margin.join(elements)}{margin}" if elements else ""
        )
    return f"<{tag}>{content}</{tag}>" if content else f"<{tag}/>"


def number_paths(records: DataFrame, leaves_col: str) -> DataFrame:
    """Return each distinct ``path`` in a ``leaves_view`` column, numbered in code-point order as ``column_no``."""
    paths_df = records.select(explode(map_keys(leaves_col)).alias("path")).distinct()
    return add_row_ids(paths_df, ["path"], "column_no").withColumn(
        "column_no", col("column_no").cast("int")
    )


def explode_leaves(records: DataFrame, leaves_col: str, paths: DataFrame) -> DataFrame:
    """Return one row per leaf with its ``column_no`` from ``number_paths``.

    A record with no leaves produces one row with a null ``path``, ``column_no`` and ``value``.
    """
    cells_df = records.select(
        "file_id", "record_no", explode_outer(leaves_col).alias("path", "value")
    )
    return lookup(cells_df, paths, "path", "left").select(
        "file_id", "record_no", "path", "column_no", "value"
    )
