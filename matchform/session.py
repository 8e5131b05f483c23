"""Spark session configuration and helpers for choosing task parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streams whose state never expires: RocksDB stores it on disk instead of on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Kept small because stored data is compressed and these stages do far more work per row than a scan.
_STORED_BYTES_PER_TASK = 8 * 2**20

# Approximate maximum number of rows that a task should hold in a sort or a hash table.
ROWS_PER_TASK_SETTING = "spark.matchform.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_CORE = 20_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under `spark-submit`, which supplies the master URL."""
    builder = SparkSession.builder.appName("matchform").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession, min_tasks: int = 0) -> int:
    """Return the default parallelism capped at the shuffle partition count, or `min_tasks` if that is larger."""
    return max(
        min_tasks,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def estimate_tasks_for_table(df: DataFrame) -> int:
    """Estimate the task count for heavy work on `df`: at least one per core, capped at the shuffle partition count.

    Adaptive query execution sizes partitions by bytes alone, and would coalesce a small but costly stage to one task.
    """
    spark = df.sparkSession
    return min(
        get_parallelism(spark, estimate_size_bytes(df) // _STORED_BYTES_PER_TASK),
        get_shuffle_partitions(spark),
    )


def estimate_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to hold `row_count` rows in memory.

    The task count grows with the row count, even beyond the shuffle partition count, so rows per task stay bounded.
    """
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        1 + row_count // max_rows_per_task,
        min(get_parallelism(spark), row_count // _MIN_ROWS_PER_CORE),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` in bytes, which it also uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
