"""Export a flat table in every supported format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.operators.reshape import union_by_name
from tablewright.sources.formats import MultiFormatExporter
from tablewright.sources.tables import read_table
from tablewright.workspace import make_scratch_path


def export_table(
    df: DataFrame, output: str, name: str, row_tag: str = "row"
) -> DataFrame:
    """Overwrite the six exports of ``df`` in ``output``, then read them back as a union tagged by ``export_name``."""
    exporter = MultiFormatExporter(output, name, row_tag)
    exporter.write(df)
    exports = exporter.read(df.sparkSession, df.schema)
    return union_by_name(
        export_df.select(lit(export_name).alias("export_name"), "*")
        for export_name, export_df in exports.items()
    )


def export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the creditors and debtors in six formats to a scratch directory, and return the exported rows."""
    return export_table(
        read_table(spark, data_dir, "datosloc"),
        make_scratch_path(spark, "export"),
        "parties",
        "party",
    )
