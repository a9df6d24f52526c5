"""Quote, normalize and deduplicate column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

# Symbols that ``standard_name`` spells out, and punctuation that it treats as word separators.
SYMBOL_REPLACEMENTS = {"%": "pct", "#": "num"}
WORD_SEPARATORS = "/\\(),;:.-"

_STANDARD_TRANSLATION = str.maketrans(
    {**SYMBOL_REPLACEMENTS, **dict.fromkeys(WORD_SEPARATORS, " ")}
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def standard_name(header: str) -> str:
    """Convert a header to snake_case: ``Body Fat (%)`` becomes ``body_fat_pct``."""
    return "_".join(header.translate(_STANDARD_TRANSLATION).lower().split())


def safe_name(header: str) -> str:
    """Sanitize a header to a non-empty, alphanumeric snake_case name: ``Body Fat (%)`` becomes ``body_fat``."""
    return "_".join(re.findall(r"[^\W_]+", header.lower())) or "col"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case, by giving each duplicate the lowest unused suffix (``_2``, ``_3``, ...)."""
    last_suffix: dict[str, int] = {}
    unique_names = []
    for name in names:
        candidate, base_name = name, name.lower()
        while candidate.lower() in last_suffix:
            last_suffix[base_name] += 1
            candidate = f"{name}_{last_suffix[base_name]}"
        last_suffix[candidate.lower()] = 1
        unique_names.append(candidate)
    return unique_names
