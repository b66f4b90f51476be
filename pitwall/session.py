"""Spark session configuration and helpers for materializing intermediate tables to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from itertools import cycle
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Spark skips skew join optimization when a later window would reuse the join's partitioning. One race can hold a
# large share of the feed, so splitting skewed partitions is always worth the extra shuffle. The plans rely on this,
# and it is the only setting that reading a table applies to the session (if unset).
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# General tuning for sessions from ``build_session``. These settings affect query plans, never results.
SQL_DEFAULTS = {
    **SKEW_DEFAULTS,
    # 1 MB of compressed race data takes seconds to process, too much for a single task while other cores are idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Exported files are about 10 KB each. At the default open cost of 4 MB per file, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
}

# Spark estimates table sizes from file sizes, but the feed's tables are many times larger in memory. Trust the static
# estimate only for tiny tables; larger ones are broadcast only based on runtime shuffle statistics. If the session
# already sets either threshold, neither default is applied.
BROADCAST_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Without this, a cached table keeps every shuffle partition, however small, and each read runs one task per partition.
CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Spark sizes tasks by compressed bytes, but race data is 10-50x larger in a sort or a hash table.
SMALL_TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Config key and default value for the target number of rows per task.
TASK_ROWS_CONF = "spark.pitwall.taskRows"
DEFAULT_TASK_ROWS = 1 << 20

APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site adds several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pitwall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``."""
    conf = {**APPLICATION_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for unset planner settings. Local sessions also default to one shuffle partition per core."""
    _set_missing_conf(spark, SQL_DEFAULTS)
    if all(spark.conf.get(key, None) is None for key in BROADCAST_DEFAULTS):
        _set_missing_conf(spark, BROADCAST_DEFAULTS)
    if _is_local(spark):
        _set_missing_conf(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force adaptive query execution (AQE) to split skewed joins, unless the session already sets this option."""
    _set_missing_conf(spark, SKEW_DEFAULTS)


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _set_missing_conf(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    added_keys = _set_missing_conf(spark, defaults)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to process ``rows`` rows at the per-task target set by ``TASK_ROWS_CONF``."""
    return ceil(rows / int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def limit_task_size(
    source: DataFrame, row_multiplier: int = 1
) -> AbstractContextManager[None]:
    """Bound task size inside a ``with`` block by scaling the number of tasks with the size of ``source``.

    AQE coalesces partitions but does not split them, so shuffles must start with enough partitions. This triggers a
    count of ``source``, which is multiplied by ``row_multiplier`` to estimate the number of rows processed.
    """
    spark = source.sparkSession
    partition_counts = (
        source.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    rows = sum(count for _, count in partition_counts.collect()) * row_multiplier
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_task_count(spark, rows)
    )
    return temporary_defaults(
        spark, {**SMALL_TASK_DEFAULTS, INITIAL_PARTITIONS_CONF: str(num_partitions)}
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to all executors.

    If the setting is missing, a local session falls back to a temporary directory. A cluster session raises
    ``RuntimeError``, because files on a node's local disk would be lost with that node.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@cache
def _get_local_scratch_root() -> str:
    # The checkpoint directory setting cannot be changed on a running session, so the path is cached here.
    return tempfile.mkdtemp(prefix="pitwall-")


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream joins are also planned from the
    table's size on disk instead of an estimate whose error has compounded through the plan.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, buckets: int | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucket the table by ``key`` so Spark knows its partitioning.

    The default is one bucket per shuffle partition, so joins and windows on the key need no shuffle. Bucketing metadata
    requires a catalog, so the table is registered under a unique name and dropped as soon as it has been loaded.
    """
    spark = rows.sparkSession
    unique_name = f"pitwall_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Renaming the key back on read drops its table qualifier, so a union sees two such tables as identically partitioned.
    writer = rows.withColumnRenamed(key, unique_name).write.bucketBy(
        buckets, unique_name
    )
    writer.saveAsTable(
        unique_name, format="parquet", path=new_scratch_path(spark, label)
    )
    try:
        return spark.table(unique_name).withColumnRenamed(unique_name, key)
    finally:
        spark.sql(f"DROP TABLE {unique_name}")


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate ``metrics`` during the write, avoiding a separate job."""
    return store_with_totals(
        rows, new_scratch_path(rows.sparkSession, label), **metrics
    )


def store_with_totals(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Overwrite the Parquet table at ``path`` and return it with the ``metrics`` observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


class IterationState:
    """Double-buffered state for iterative algorithms, alternating between two scratch tables.

    Each iteration may read only the previous iteration's output, because older outputs are overwritten.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._paths = cycle([new_scratch_path(spark, label) for _ in range(2)])

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but overwrite the output from two iterations ago."""
        path = next(self._paths)
        rows.write.parquet(path, mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store_with_totals(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, but overwrite the output from two iterations ago."""
        return store_with_totals(rows, next(self._paths), **metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Cached blocks lost with an executor are recomputed."""
    with temporary_defaults(rows.sparkSession, CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
