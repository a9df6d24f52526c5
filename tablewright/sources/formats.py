"""Export a table as CSV, JSON and XML, each in a human-readable and a compact variant."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.csv_files import read_csv_typed, write_csv
from tablewright.sources.json_files import read_json, write_json
from tablewright.sources.xml_files import read_xml_records, write_xml
from tablewright.workspace import run_concurrently


@dataclass(frozen=True)
class MultiFormatExporter:
    """Writes and reads six exports in ``folder``: ``NAME.csv``, ``NAME.min.csv``, ``NAME.json`` and so on.

    Compact CSV has no header, and compact JSON and XML have no indentation. ``name`` is also the XML root tag.
    """

    folder: str
    name: str
    row_tag: str

    def path(self, extension: str, compact: bool = False) -> str:
        """Return the output path for a format and variant."""
        return f"{self.folder}/{self.name}{'.min' if compact else ''}.{extension}"

    def write(self, df: DataFrame, tags: Mapping[str, str] | None = None) -> None:
        """Overwrite all six exports. ``df`` is evaluated six times, so it should be read directly from storage."""
        run_concurrently(
            df.sparkSession,
            lambda: write_csv(df, self.path("csv")),
            lambda: write_csv(df, self.path("csv", compact=True), header=False),
            lambda: self.write_json(df),
            lambda: write_xml(df, self.path("xml"), self.name, self.row_tag, tags),
            lambda: write_xml(
                df,
                self.path("xml", compact=True),
                self.name,
                self.row_tag,
                tags,
                indented=False,
            ),
        )

    def write_json(self, df: DataFrame) -> None:
        """Overwrite both JSON exports."""
        run_concurrently(
            df.sparkSession,
            lambda: write_json(df, self.path("json"), "indented"),
            lambda: write_json(df, self.path("json", compact=True), "compact"),
        )

    def read(self, spark: SparkSession, schema: StructType) -> dict[str, DataFrame]:
        """Read back each export of a flat table, keyed by names such as ``csv`` and ``csv_compact``."""
        return {
            "csv": read_csv_typed(spark, self.path("csv"), schema),
            "csv_compact": read_csv_typed(
                spark, self.path("csv", compact=True), schema, header=False
            ),
            "json": read_json(spark, self.path("json"), schema, "indented"),
            "json_compact": read_json(
                spark, self.path("json", compact=True), schema, "compact"
            ),
            "xml": read_xml_records(spark, self.path("xml"), self.row_tag, schema),
            "xml_compact": read_xml_records(
                spark, self.path("xml", compact=True), self.row_tag, schema
            ),
        }
