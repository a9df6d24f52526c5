"""Utilities for materializing intermediate results, estimating their size and managing parallelism."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablewright.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Below this on-disk input size, a task's launch overhead exceeds its run time.
MIN_TASK_BYTES = 128 * 1024
# A shuffle is only worth its cost if it increases parallelism by at least this factor.
MIN_PARALLELISM_GAIN = 4

_run_dirs: dict[tuple[str, str | None], str] = {}
_run_dirs_lock = threading.Lock()
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application or enclosing ``step`` ends."""
    return f"{_step_dir.get() or _get_run_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate in a long-running stream."""
    with filesystem.temporary_folder(
        spark, make_scratch_path(spark, "step")
    ) as scratch_dir:
        token = _step_dir.set(scratch_dir)
        try:
            yield
        finally:
            _step_dir.reset(token)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files as soon as it finishes. Intended for loops that materialize every iteration."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _get_run_dir(spark: SparkSession) -> str:
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    run_key = (spark.sparkContext.applicationId, shared)
    with _run_dirs_lock:
        if run_key not in _run_dirs:
            _run_dirs[run_key] = _make_run_dir(spark, shared)
    return _run_dirs[run_key]


def _make_run_dir(spark: SparkSession, shared: str | None) -> str:
    if not shared and not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    parent_dir = shared.rstrip("/") if shared else f"file:{tempfile.gettempdir()}"
    run_dir = f"{parent_dir}/tablewright-{uuid.uuid4().hex}"
    filesystem.make_application_temp_folder(spark, run_dir)
    return run_dir


def stash(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory and read it back.

    The result is computed once, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def rolling_stash(
    spark: SparkSession, label: str = "rows"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stash`` variant for loops. Each result is deleted once the next is written, and the last on exit."""
    with filesystem.temporary_folder(
        spark, make_scratch_path(spark, label)
    ) as parent_dir, ExitStack() as cleanup_stack:

        def materialize(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                result_dir = cleanup_stack.enter_context(
                    filesystem.temporary_folder(
                        spark, f"{parent_dir}/{uuid.uuid4().hex}"
                    )
                )
                rows.write.parquet(f"{result_dir}/rows")
            return spark.read.schema(rows.schema).parquet(f"{result_dir}/rows")

        yield materialize


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], Any], **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Return the result of ``write(rows)`` and aggregate metrics observed during the write, without an extra pass.

    ``write`` must run one action and add no shuffle: Spark only deduplicates retried tasks' metrics in a job's final stage.
    """
    observation = Observation()
    result = write(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result, observation.get


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str = "result"
) -> DataFrame:
    """Materialize the result of ``compute`` like ``stash``, then delete the intermediate results it wrote."""
    path = make_scratch_path(spark, label)
    with step(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size scaled to the selected columns, or an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of all sources in the query plan of ``rows``."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without transferring their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a Parquet scan with only filters and projections, so column pruning applies."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def ensure_columnar(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so repeated reads are cheap, unless it is already a Parquet scan."""
    return rows if is_parquet_scan(rows) else stash(rows)


def estimate_parallelism(rows: DataFrame, share: float = 1.0) -> int:
    """Estimate the useful task count for the fraction ``share`` of ``rows``, capped at the default parallelism."""
    num_tasks = (
        int(share * min(estimate_size_bytes(rows), get_input_bytes(rows)))
        // MIN_TASK_BYTES
    )
    return max(min(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), 1)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with few scan tasks so that expensive per-row work can use idle cores.

    Inputs with enough parallelism are returned unchanged, so this never shuffles large tables.
    """
    spark = rows.sparkSession
    target_partitions = estimate_parallelism(rows)
    input_bytes = get_input_bytes(rows)
    scan_tasks = max(
        count_input_files(rows), input_bytes // spark._jconf.filesMaxPartitionBytes(), 1
    )
    if (
        target_partitions >= MIN_PARALLELISM_GAIN * scan_tasks
        and input_bytes > spark._jconf.filesOpenCostInBytes()
        and is_parquet_scan(rows)
    ):
        # Spark splits these files, but only splits where a row group starts are non-empty. Counting them reads no columns.
        scan_tasks = rows.select(spark_partition_id()).distinct().count()
    return (
        rows.repartition(target_partitions)
        if target_partitions >= MIN_PARALLELISM_GAIN * scan_tasks
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
