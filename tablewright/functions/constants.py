"""Embed small lists and dictionaries in column expressions as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, from_json, lit, try_element_at


def constant_array(values: Iterable[str | int], element_type: str) -> Column:
    """Build a typed, possibly empty array column from a single literal rather than one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_values(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``, which may be a literal or a column."""
    if not mapping:
        return lit(default)
    lookup = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(lookup, key), lit(default))
