"""Materialization of intermediate results and concurrent execution of independent steps.

Everything is written under the shared directory set by `spark.checkpoint.dir`, so that no data is
lost when an executor fails.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import is_local
from parcelscope.sources.files import HadoopPath

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="parcelscope-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/parcelscope/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read the result back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _materialize_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "step")
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function for iterative algorithms whose files are deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _materialize_parquet(
            spark, rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        hadoop_path = HadoopPath(spark, scratch_dir)
        hadoop_path.file_system.delete(hadoop_path.path, True)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to all items in a thread pool, so small Spark jobs do not leave cores idle.

    Waits for every call to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently. See `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


def _materialize_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
