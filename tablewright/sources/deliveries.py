"""Landing zones for incoming files, and helpers to replay a stored table unchanged as such files for a backfill."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewright.functions.names import column, quoted, safe_name
from tablewright.sources import filesystem
from tablewright.sources.csv_files import READ_OPTIONS, write_csv
from tablewright.sources.text_files import DOCUMENT_COLUMNS, BINARY_FILE_SCHEMA
from tablewright.workspace import (
    make_scratch_path,
    repartition_for_parallelism,
    estimate_parallelism,
)

REPLAY_BATCHES = 3


def _rows_per_file(df: DataFrame, n_files: int) -> int:
    return math.ceil(df.count() / n_files) if n_files > 1 else 0


def stage_csv(df: DataFrame) -> str:
    """Write ``df`` to a scratch folder as CSV files with headers, and return that folder."""
    folder = make_scratch_path(df.sparkSession, "delivery")
    write_csv(repartition_for_parallelism(df), folder, keep_empty=True)
    return folder


@dataclass(frozen=True)
class LandingZone:
    """A folder of incoming Parquet files, CSV files with headers or documents, with a file limit per micro-batch."""

    folder: str
    schema: StructType | str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    @classmethod
    def of_documents(
        cls, folder: str, files_per_batch: int | None = None
    ) -> LandingZone:
        """Create a landing zone that reads each file whole, as ``read_documents`` does."""
        return cls(folder, BINARY_FILE_SCHEMA, "binaryFile", files_per_batch)

    @classmethod
    def replaying(
        cls,
        df: DataFrame,
        file_format: str = "parquet",
        n_batches: int = REPLAY_BATCHES,
    ) -> LandingZone:
        """Create a scratch landing zone that replays all of ``df`` over several micro-batches."""
        spark = df.sparkSession
        folder = make_scratch_path(spark, "inbox")
        rows_per_file = _rows_per_file(
            df, n_batches * estimate_parallelism(df, share=1 / n_batches)
        )
        if file_format == "csv":
            write_csv(df, folder, rows_per_file=rows_per_file)
        else:
            df.write.format(file_format).save(folder, maxRecordsPerFile=rows_per_file)
        n_files = len(filesystem.glob_paths(spark, f"{folder}/part-*"))
        return cls(folder, df.schema, file_format, math.ceil(n_files / n_batches))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read incoming files as a stream. CSV columns are matched by SQL-safe name, regardless of their order."""
        reader = spark.readStream.format(self.file_format)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "csv":
            schema = (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            )
            return _read_csv_stream(reader, self.folder, schema)
        df = reader.schema(self.schema).load(self.folder)
        return (
            df.selectExpr(*DOCUMENT_COLUMNS) if self.file_format == "binaryFile" else df
        )


def _read_csv_stream(
    reader: DataStreamReader, folder: str, schema: StructType
) -> DataFrame:
    """Stream CSV files, padding short records. Extra fields or a header that differs from ``schema`` fail the query."""
    names = schema.names
    expected_names = list(map(safe_name, schema.names))

    def align_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indices_by_file = {}
        for batch in batches:
            for file in pc.unique(batch["file"]).to_pylist():
                rows = batch.filter(pc.equal(batch["file"], file)).drop_columns("file")
                if rows.columns[-1].null_count < len(rows):
                    raise ValueError(f"{file} has more than {len(names)} fields")
                if file not in indices_by_file:
                    header, rows = [
                        safe_name(values[0].as_py() or "")
                        for values in rows.columns[:-1]
                    ], rows.slice(1)
                    if sorted(header) != sorted(expected_names):
                        raise ValueError(
                            f"{file} has the columns {header} instead of {expected_names}"
                        )
                    indices_by_file[file] = [
                        header.index(name) for name in expected_names
                    ]
                yield rows.select(indices_by_file[file]).rename_columns(names)

    positional_schema = ", ".join(
        f"field_{index} string" for index in range(len(names) + 1)
    )
    raw_df = (
        reader.schema(positional_schema)
        .options(**READ_OPTIONS | {"mode": "PERMISSIVE"})
        .load(folder)
    )
    strings_df = raw_df.selectExpr("_metadata.file_path AS file", "*")
    strings_df = strings_df.mapInArrow(
        align_columns, ", ".join(f"{quoted(name)} string" for name in names)
    )
    return strings_df.select(
        [column(field.name).cast(field.dataType) for field in schema]
    )
