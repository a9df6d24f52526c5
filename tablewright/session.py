"""SparkSession setup tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablewright.workspace import is_local, settings

# These settings do not affect results; the jobs work with any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each bucket is written as one sorted file, so joins can skip both the sort and the shuffle.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streams retain a state row per case or respondent indefinitely; the default store would keep them on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen easily exceeds on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs repeat the same few stages many times; these settings let them reuse compiled, JIT-warmed code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed input expands severalfold in a shuffle; this size keeps each partition small enough for a task to sort.
INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000
# Default initial shuffle partition count on a cluster. AQE coalesces small partitions.
CLUSTER_PARTITIONS = 8_192

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str = "tablewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    configured_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) or spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if not configured_partitions and not is_local(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, CLUSTER_PARTITIONS)
    return spark


@contextmanager
def sized_shuffles(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count based on ``input_bytes``, unless it is already configured."""
    num_partitions = max(
        input_bytes // INPUT_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    overrides = dict.fromkeys(
        [_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY],
        str(min(num_partitions, MAX_SHUFFLE_PARTITIONS)),
    )
    with settings(
        spark, {} if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) else overrides
    ):
        yield
