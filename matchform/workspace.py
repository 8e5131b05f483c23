"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Everything stored here outlives the executor that wrote it, so losing a machine costs only its running tasks.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from matchform.functions.sql import to_aliased_columns

_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = _create_app_temp_dir(context, f"file:{tempfile.gettempdir()}")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when the process or an enclosing `temporary_scratch` exits."""
    path = f"{_create_app_temp_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _temporary_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables this thread creates inside the block and delete them on exit."""
    paths: list[str] = []
    reset_token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(reset_token)
        for path in paths:
            _delete_path(spark.sparkContext, path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so a reused result is computed only once.

    This truncates lineage like a checkpoint, but also supports pruning and gives Spark accurate size statistics
    for join planning.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, prefix)
    with temporary_scratch(spark):
        return _write_and_read_back(compute(), path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and evaluate the aggregate expressions in `metrics` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *to_aliased_columns(metrics)), prefix
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, prefix, {"rows": "count(*)"}
    )
    return materialized_df, metrics["rows"]


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _create_app_temp_dir(context: SparkContext, parent: str) -> str:
    """Create a per-application directory under `parent` and register it for deletion at process exit."""
    temp_dir = f"{parent.rstrip('/')}/matchform-{uuid.uuid4().hex}"
    path = context._jvm.org.apache.hadoop.fs.Path(temp_dir)
    file_system = path.getFileSystem(context._jsc.hadoopConfiguration())
    file_system.mkdirs(path)

    @atexit.register
    def delete_temp_dir() -> None:
        with suppress(Py4JError, OSError):
            file_system.delete(path, True)

    return temp_dir


def _delete_path(context: SparkContext, scratch_path: str) -> None:
    path = context._jvm.org.apache.hadoop.fs.Path(scratch_path)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
