"""Scratch storage for intermediate results. Uses the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from itemlake.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch directory, which is created lazily and deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _app_scratch_dirs:
        scratch_dir = f"{scratch_root.rstrip('/')}/itemlake-{uuid4().hex}"
        SharedPath(spark, scratch_dir).make_temporary_folder()
        _app_scratch_dirs[cache_key] = scratch_dir
    return f"{_app_scratch_dirs[cache_key]}/{name}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and supports column pruning, so
    each pass of an iterative job gets a join strategy suited to the remaining data.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, Row]:
    """Call :func:`materialize` and return the result with a row of the named aggregates computed on it."""
    # Avoid Observation: in Spark 4.1, a session that has used one can no longer serialise a freshly fitted model.
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(
            *(expr.alias(name) for name, expr in measures.items())
        ).collect()[0],
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            SharedPath(df.sparkSession, path).remove_folder()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
