"""Helpers for comparing results and computing expected results without Spark."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.workspace import settings

MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"]


def run_duckdb_query(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    def to_sort_key(cell: Any) -> str:
        return f"{cell + 0.0:.9g}" if isinstance(cell, float) else repr(cell)

    return sorted(map(tuple, rows), key=lambda row: [to_sort_key(cell) for cell in row])


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(
    actual: pa.Table, expected: tuple[list[str], list[tuple]]
) -> None:
    """Assert that ``actual`` has the same column names and rows as a ``run_duckdb_query`` result."""
    names, rows = expected
    assert actual.column_names == names, f"{actual.column_names} instead of {names}"
    assert_same_rows(zip(*(column.to_pylist() for column in actual.columns)), rows)


def values(df: DataFrame, column: str | None = None) -> list[Any]:
    """Collect one column of ``df`` (the last by default) into a list, preserving row order."""
    return [row[column] if column else row[-1] for row in df.collect()]


def read_part_files(path: str | Path) -> list[str]:
    """Return the contents of each part file in an output directory, sorted by file name."""
    return [part.read_bytes().decode() for part in sorted(Path(path).glob("part-*"))]


def read_report(path: str | Path) -> pd.DataFrame:
    """Read CSV part files with header rows into one pandas DataFrame."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(path).glob("part-*"))],
        ignore_index=True,
    )


def read_raw_table(folder: str, table_name: str) -> pd.DataFrame:
    """Read a raw text table sorted by ``line_no``, replacing missing-value markers with ``None``."""
    df = (
        pd.read_parquet(f"{folder}/{table_name}.parquet")
        .sort_values("line_no")
        .set_index("line_no")
    )
    return df.where(~df.isin(MISSING_MARKERS), None)


def plain_number(cell: str | None) -> float | None:
    """Parse ``cell`` as a finite float, returning ``None`` if it is invalid."""
    text = re.sub(r"^[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", cell or "")
    number_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if number_match and math.isfinite(float(text)) else None


def plain_flag(cell: str | None) -> bool | None:
    """Parse a yes/no token as a boolean, returning ``None`` if it is not recognized."""
    boolean_tokens = dict.fromkeys("yes y true si sí 1".split(), True) | dict.fromkeys(
        "no n false 0".split(), False
    )
    return boolean_tokens.get((cell or "").lower())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def file_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Measure file bytes ``read`` and ``written`` by Spark, excluding shuffles. The dict is populated on exit."""

    def get_io_totals() -> dict[str, int]:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return {
            "read": counters.getLong("bytesRead"),
            "written": counters.getLong("bytesWritten"),
        }

    baseline, metrics = get_io_totals(), {}
    # Disable vectored reads because they bypass the counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield metrics
    metrics.update(
        {name: total - baseline[name] for name, total in get_io_totals().items()}
    )


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Measure shuffle bytes ``written`` within the block. The dict is populated on exit."""

    def get_shuffle_write_bytes() -> int:
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline, metrics = get_shuffle_write_bytes(), {}
    yield metrics
    metrics["written"] = get_shuffle_write_bytes() - baseline
