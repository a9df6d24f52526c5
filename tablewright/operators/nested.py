"""Select and flatten nested columns with a known schema. For schemaless JSON, see ``parse_json_records``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from tablewright.functions.names import column


def select_nested(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Project ``df`` onto a nested ``schema``.

    Missing fields become null. A missing or null parent struct becomes a struct of nulls.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(
        _conform_to_schema(struct("*"), df.schema, target_schema).alias("_record")
    ).select("_record.*")


def _conform_to_schema(
    col: Column, source_type: DataType | None, wanted: DataType
) -> Column:
    if not isinstance(wanted, StructType):
        return col.try_cast(wanted)
    types = (
        {field.name: field.dataType for field in source_type}
        if isinstance(source_type, StructType)
        else {}
    )
    fields = [
        _conform_to_schema(
            col[field.name] if field.name in types else lit(None),
            types.get(field.name),
            field.dataType,
        )
        for field in wanted
    ]
    return struct(*[field.alias(name) for name, field in zip(wanted.names, fields)])


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs and arrays into one column per leaf field, sorted by name.

    Struct fields are named ``a.b``, and array elements ``a.0``, ``a.1`` and so on. Each array expands to its maximum
    length across all rows, which requires one scan per level of array nesting.
    """
    leaves = []
    for field in df.schema:
        leaves += _flatten_structs(
            field.name, column(field.name), field.dataType, separator
        )
    while arrays := [leaf for leaf in leaves if isinstance(leaf[2], ArrayType)]:
        max_lengths = df.agg(
            *[F.max(array_size(col)) for _, col, _ in arrays]
        ).collect()[0]
        leaves = [leaf for leaf in leaves if not isinstance(leaf[2], ArrayType)]
        for (path, col, array_type), max_length in zip(arrays, max_lengths):
            for i in range(max_length or 0):
                leaves += _flatten_structs(
                    f"{path}{separator}{i}",
                    get(col, i),
                    array_type.elementType,
                    separator,
                )
    return df.select(
        [col.alias(path) for path, col, _ in sorted(leaves, key=lambda leaf: leaf[0])]
    )


def _flatten_structs(
    path: str, col: Column, data_type: DataType, separator: str
) -> Iterator[tuple[str, Column, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_structs(
                f"{path}{separator}{field.name}",
                col[field.name],
                field.dataType,
                separator,
            )
    else:
        yield path, col, data_type
