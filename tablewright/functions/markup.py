"""Sanitize names and values for JSON and XML output."""

from __future__ import annotations

import re
from collections.abc import Callable
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

# These characters are illegal in XML even when escaped, so they are replaced with U+FFFD.
ILLEGAL_XML_CHARACTERS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
REPLACEMENT_CHARACTER = "\ufffd"

_ASCII_XML_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*")
_NEEDS_ESCAPE = re.compile(rf"[&<>\r\n]|{ILLEGAL_XML_CHARACTERS}")
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}


def xml_name(name: str) -> str:
    """Return ``name`` if it is a valid XML tag; otherwise hex-escape its unsafe characters, as in ``a_x0020_b``."""
    if _ASCII_XML_NAME.fullmatch(name) or _is_valid_xml_tag(name):
        return name
    return (
        re.sub(
            r"^[^A-Za-z_]|[^A-Za-z0-9_.-]",
            lambda found: f"_x{ord(found[0]):04X}_",
            name,
        )
        or "_"
    )


def _is_valid_xml_tag(name: str) -> bool:
    try:
        return ElementTree.fromstring(f"<{name}/>").tag == name
    except (ElementTree.ParseError, UnicodeError):
        return False


def escape_xml_text(text: str) -> str:
    """Escape ``text`` as a single line that round-trips through an XML parser. Illegal characters are replaced."""
    return _NEEDS_ESCAPE.sub(_escape_match, text)


def _escape_match(found: re.Match[str]) -> str:
    return _ESCAPES.get(found[0], REPLACEMENT_CHARACTER)


def json_safe(value: Column, data_type: DataType) -> Column:
    """Recursively cast decimals in ``value`` to strings, so that JSON readers do not lose precision."""
    if isinstance(data_type, DecimalType):
        return value.cast("string")
    if "decimal(" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: json_safe(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, map_value: json_safe(map_value, data_type.valueType)
        )
    return _map_fields(value, data_type, json_safe, str)


def xml_safe(value: Column, data_type: DataType) -> Column:
    """Recursively sanitize field names and strings for XML, wrapping each array as repeated ``item`` elements."""
    if isinstance(data_type, StringType):
        return regexp_replace(value, ILLEGAL_XML_CHARACTERS, REPLACEMENT_CHARACTER)
    if isinstance(data_type, ArrayType):
        items = transform(
            value, lambda element: xml_safe(element, data_type.elementType)
        )
        return when(value.isNotNull(), struct(items.alias("item")))
    if isinstance(data_type, StructType):
        return _map_fields(value, data_type, xml_safe, xml_name)
    return value


def _map_fields(
    value: Column,
    schema: StructType,
    convert: Callable[[Column, DataType], Column],
    rename: Callable[[str], str],
) -> Column:
    fields = [
        convert(value[field.name], field.dataType).alias(rename(field.name))
        for field in schema
    ]
    return when(value.isNotNull(), struct(*fields))
