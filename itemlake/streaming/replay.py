"""Helpers for streaming Parquet directories and replaying historical data through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from itemlake.scratch import scratch_path
from itemlake.sources.files import SharedPath

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream.

    If ``bytes_per_batch`` is set, a backlog is processed oldest file first in batches of at most that size (or a single
    larger file), so a failure repeats only one batch. Rows that must be processed together must then share a file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader
        if bytes_per_batch is None
        else reader.option("maxBytesPerTrigger", bytes_per_batch)
    ).parquet(path)


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay ``df`` unchanged through a streaming job, in batches that cover ascending ranges of ``order_col``.

    This backfills the job's tables. The job runs as it would under a scheduler: ``start_query`` is called after each
    batch lands, and the query resumes from its checkpoint, processes the new files and stops.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    bounds = (
        df.agg(
            F.percentile_approx(
                order_col, [i / num_batches for i in range(1, num_batches)]
            )
        ).first()[0]
        or []
    )
    batch_id_col = sum(
        ((F.col(order_col) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    df.withColumn("delivery", batch_id_col).write.partitionBy("delivery").parquet(
        f"{replay_dir}/waiting"
    )
    SharedPath(spark, f"{replay_dir}/inbox").make_folder()
    for batch_id in range(num_batches):
        staged_path = SharedPath(spark, f"{replay_dir}/waiting/delivery={batch_id}")
        if staged_path.exists():
            staged_path.move_to(SharedPath(spark, f"{replay_dir}/inbox/{batch_id}"))
            start_query(
                read_parquet_stream(spark, f"{replay_dir}/inbox", df.schema)
            ).awaitTermination()
