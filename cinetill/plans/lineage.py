"""Materialize intermediate results so that they are computed once and survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cinetill.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("made_here")
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{configured_dir.rstrip('/')}/cinetill-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="cinetill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that the enclosing ``temporary_results`` block will clean up."""
    path = new_shared_path(spark, prefix)
    _scoped_temp_dirs.get([]).append(path)
    return path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows to shared storage and read them back, in their own session or in ``spark``.

    Unlike an RDD checkpoint, Parquet allows column pruning and exposes the actual data size, which
    Spark uses to choose between broadcast and shuffle joins.
    """
    spark = spark or rows.sparkSession
    path = new_temp_path(spark, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames returned by ``materialize``; ignore other inputs."""
    for df in dfs:
        if df is not None and (path := _materialized_dirs.pop(df, None)):
            _delete_path(df.sparkSession, path)


def supersede(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Materialize ``rows``, then delete the materialized ``sources`` they were computed from."""
    materialized_df = materialize(rows)
    delete_materialized(*sources)
    return materialized_df


def repartition_like(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Coalesce to the partition count of ``reference_df``, or the default parallelism if higher.

    This limits the number of tasks and output files. Intermediate tables in iterative algorithms
    are often far smaller than the data that the job's shuffle partition count was tuned for.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(reference_df.rdd.getNumPartitions(), parallelism))


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the directories that ``materialize`` created inside the block.

    Yields a function that materializes a DataFrame and retains it beyond the block.
    """
    scope_paths = []
    parent_paths = _scoped_temp_dirs.get([])

    def retain(rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        parent_paths.append(scope_paths.pop())
        return materialized_df

    token = _scoped_temp_dirs.set(scope_paths)
    try:
        yield retain
    finally:
        _scoped_temp_dirs.reset(token)
        for path in scope_paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
