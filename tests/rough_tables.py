"""A harsher copy of the sample tables. All the damage done here is made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "procesos",
    "componentes",
    "bitacora",
    "datosloc",
    "empresas",
    "zonas",
    "catalogos",
    "estados",
    "health_survey",
    "complaints",
    "user_files",
    "book_files",
)
LOOKUP_TABLES = ("empresas", "zonas", "catalogos", "estados")

EDGE_CASE_TEXTS = (
    "",
    " ",
    " x ",
    'a "b", c\\',
    "<a&b>]]>",
    "two\nlines",
    "tab\t",
    "ñandú 😀",
    "#1",
    "null",
    "%s",
    "007",
)

# Columns to skew (one hot value in a third of the rows), followed by columns that receive edge-case strings.
SKEWED_COLUMNS = {
    "procesos": ("acreedor", "deudorpos", "receptor"),
    "componentes": ("proceso", "monto"),
    "bitacora": ("proceso",),
    "health_survey": ("id",),
    "complaints": ("complaint_id", "company"),
}
TEXT_COLUMNS = {
    "datosloc": ("nombre",),
    "empresas": ("notas_conf",),
    "catalogos": ("nombre_es",),
    "health_survey": ("gender", "education", "depressed"),
    "complaints": ("product_name", "issue", "narrative"),
}


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 5) -> None:
    """Copy every table, injecting skew, edge-case strings, nulls and duplicates.

    The first column stays non-null and unique, as it is the primary key of every table except the ``bitacora`` log.
    """
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        primary_key = None if name == "bitacora" else table.column_names[0]
        nullable_columns = [
            column
            for column in table.column_names
            if column not in (primary_key, "catalogo")
        ]
        hot_values = {
            column: table[column].drop_null()[3].as_py()
            for column in SKEWED_COLUMNS.get(name, ())
        }
        for row in rows:
            row.update(
                {
                    column: value
                    for column, value in hot_values.items()
                    if rng.random() < 1 / 3
                }
            )
            for column in TEXT_COLUMNS.get(name, ()):
                row[column] = (
                    rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.15 else row[column]
                )
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.015}
            )
        if name not in LOOKUP_TABLES:
            duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
            for new_id, row in enumerate(duplicates if primary_key else [], 10**9):
                row[primary_key] = new_id
            rows += duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
