"""Helpers for running streaming queries. Micro-batches are written by batch ID, so retries are idempotent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.session import sized_shuffles
from tablewright.sources.deliveries import LandingZone
from tablewright.workspace import get_input_bytes, make_scratch_path, step


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``, checkpointing under ``output``.

    ``trigger_interval``, such as ``"1 minute"``, sets how often to poll for files. By default the query processes the
    available files and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with step(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/progress"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def replay(
    df: DataFrame,
    job: Callable[[LandingZone, str], StreamingQuery],
    file_format: str = "parquet",
) -> str:
    """Replay a stored table through a streaming ``job`` in several micro-batches and return the scratch output path."""
    output = make_scratch_path(df.sparkSession, "replay")
    with sized_shuffles(df.sparkSession, get_input_bytes(df)):
        job(LandingZone.replaying(df, file_format), output).awaitTermination()
    return output
