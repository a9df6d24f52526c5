"""Read and write UTF-8 XML with one element per row. Every part file is a complete document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_xml
from pyspark.sql.types import StringType, StructType

from tablewright.functions.markup import xml_name, xml_safe
from tablewright.functions.names import column
from tablewright.operators.aggregates import collect_ordered
from tablewright.sources import filesystem
from tablewright.sources.text_files import write_with_header_footer, write_text

DECLARATION = 'version="1.0" encoding="UTF-8"'
INDENT = "  "

# Spark's default attribute prefix, "_", can collide with column names. No XML tag can start with "@" or "#".
ATTRIBUTE = "@"
FIELD_OPTIONS = {
    "attributePrefix": ATTRIBUTE,
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
}


def write_xml(
    df: DataFrame,
    path: str,
    root_tag: str,
    row_tag: str,
    tags: Mapping[str, str] | None = None,
    indented: bool = True,
) -> None:
    """Overwrite ``path`` with XML files that have one child element per column, optionally renamed by ``tags``.

    Structs become nested elements, arrays become repeated ``item`` elements, and nulls become empty elements.
    """
    children = [
        xml_safe(column(field.name), field.dataType).alias(
            xml_name((tags or {}).get(field.name, field.name))
        )
        for field in df.schema
    ]
    write_options = {
        "rootTag": root_tag,
        "rowTag": row_tag,
        "declaration": DECLARATION,
        "indent": INDENT if indented else "",
    }
    df.select(children).write.mode("overwrite").options(
        **FIELD_OPTIONS, **write_options, nullValue=""
    ).xml(path)


def write_xml_elements(elements_df: DataFrame, path: str, root_tag: str) -> None:
    """Overwrite ``path`` with a single-column DataFrame of serialized elements, wrapping each file in ``root_tag``."""
    write_with_header_footer(
        elements_df, path, f"<?xml {DECLARATION}?>\n<{root_tag}>", f"</{root_tag}>"
    )


def read_xml_records(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read one row per ``row_tag`` element at any depth, with attributes as ``@name`` and empty elements as null.

    Without a ``schema``, all values are read as strings, so ``5.90`` keeps its trailing zero.
    """
    filesystem.require_paths(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.options(
        **FIELD_OPTIONS,
        rowTag=row_tag,
        inferSchema=False,
        nullValue="",
        mode="FAILFAST",
    ).xml(path)


def write_grouped_xml(
    report_df: DataFrame,
    path: str,
    root_tag: str,
    parent: tuple[str, Mapping[str, str]],
    child: tuple[str, Mapping[str, str]],
) -> None:
    """Overwrite the single file ``path`` with a small report: one parent element per group and one child per row.

    ``parent`` and ``child`` each specify a tag and a mapping of attribute names to columns. Elements are ordered by
    ``seq``, and nulls are written as empty strings.
    """

    def build_attributes(columns: Mapping[str, str]) -> Column:
        values = {
            key: coalesce(column(name).cast("string"), lit(""))
            for key, name in columns.items()
        }
        return struct(
            *[
                xml_safe(value, StringType()).alias(ATTRIBUTE + key)
                for key, value in values.items()
            ]
        )

    (parent_tag, parent_columns), (child_tag, child_columns) = parent, child
    grouped_df = report_df.groupBy(
        build_attributes(parent_columns).alias("parent")
    ).agg(
        F.min("seq").alias("first"),
        collect_ordered(build_attributes(child_columns), ["seq"]).alias("children"),
    )
    parents = collect_ordered(
        col("parent").withField(child_tag, col("children")), ["first"]
    )
    root = to_xml(
        struct(parents.alias(parent_tag)),
        {**FIELD_OPTIONS, "rowTag": root_tag, "indent": INDENT},
    )
    write_text(
        grouped_df.agg(concat(lit(f"<?xml {DECLARATION}?>\n"), root).alias("text")),
        path,
        "text",
    )
