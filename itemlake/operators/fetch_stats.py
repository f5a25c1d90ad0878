"""Fetch metrics derived from the response log: throughput, failures and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.numbers import (
    CHUNK_SIZE,
    chunk_start,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from itemlake.functions.payloads import response_status
from itemlake.operators.ordering import (
    with_running_aggregates,
    slice_by_sample,
    slice_by_value,
)
from itemlake.operators.skew import distinct_for_join
from itemlake.schemas import RESPONSE_ORDER
from itemlake.scratch import materialize

MINUTE = timedelta(minutes=1)


def select_deduplicated(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``response_id`` and ``columns``, then deduplicate. Projecting first avoids shuffling payloads."""
    return responses.select("response_id", *columns).distinct()


def throughput_by_chunk(
    responses: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute outcome counts, elapsed time and items per minute for each id chunk, including retries."""
    return (
        _outcomes(responses, chunk_size)
        .groupBy("start_id")
        .agg(*_throughput_aggregates())
    )


def throughput_by_worker(
    responses: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute throughput metrics and the number of distinct chunks requested for each worker."""
    n_chunks = F.count_distinct("start_id").alias("n_chunks")
    return (
        _outcomes(responses, chunk_size, "worker_id")
        .groupBy("worker_id")
        .agg(n_chunks, *_throughput_aggregates())
    )


def failure_recoveries(responses: DataFrame) -> DataFrame:
    """Match each failed request to the next successful one for the same id, if any, and compute the wait time."""
    failed_ids = distinct_for_join(
        responses.filter(F.col("error").isNotNull()).select("request_id")
    )
    attempts = select_deduplicated(
        responses, "request_id", "error", "finished_at"
    ).join(failed_ids, "request_id")
    success = F.when(F.col("error").isNull(), F.struct(*RESPONSE_ORDER))
    sliced = slice_by_sample(attempts, "request_id", *RESPONSE_ORDER)
    return (
        with_running_aggregates(
            sliced,
            ["request_id"],
            RESPONSE_ORDER,
            {"recovery": (F.min, success)},
            descending=True,
        )
        .filter(F.col("error").isNotNull())
        .select(
            "response_id",
            "request_id",
            "error",
            F.col("recovery.response_id").alias("recovered_by"),
            seconds_between(F.col("finished_at"), F.col("recovery.finished_at")).alias(
                "wait_seconds"
            ),
        )
    )


def outages(responses: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive minutes that each have an error rate of at least 50%."""
    minute = F.col("minute")
    is_failed = F.col("error").isNotNull()
    bucketed = responses.withColumn(
        "minute", time_bucket_index(F.col("finished_at"), MINUTE)
    )
    outage_minutes = materialize(
        select_deduplicated(bucketed, minute, is_failed.alias("failed"))
        .groupBy(minute)
        .agg(F.count("*").alias("n_responses"), F.count_if("failed").alias("n_errors"))
        .filter(2 * F.col("n_errors") >= F.col("n_responses"))
    )
    # Gaps and islands: the minute minus the number of preceding outage minutes is constant within a run.
    numbered = with_running_aggregates(
        slice_by_value(outage_minutes, "minute"),
        [],
        ["minute"],
        {"n_earlier": (F.sum, F.lit(1))},
    )
    runs = materialize(
        numbered.withColumn("run", minute - F.coalesce("n_earlier", F.lit(0)))
    )
    failures = (
        bucketed.filter(is_failed)
        .select(minute, "request_id")
        .distinct()
        .join(runs, "minute")
    )
    affected_id_counts = failures.groupBy("run").agg(
        F.count_distinct("request_id").alias("n_ids")
    )
    intervals = runs.groupBy("run").agg(
        time_bucket_start(F.min(minute), MINUTE).alias("outage_start"),
        time_bucket_start(F.max(minute) + 1, MINUTE).alias("outage_end"),
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_errors").alias("n_errors"),
    )
    return intervals.join(affected_id_counts, "run").drop("run")


def _outcomes(responses: DataFrame, chunk_size: int, *extra_cols: str) -> DataFrame:
    start_id = chunk_start(F.col("request_id"), chunk_size).alias("start_id")
    return select_deduplicated(
        responses,
        start_id,
        response_status().alias("status"),
        "started_at",
        "finished_at",
        *extra_cols
    )


def _throughput_aggregates() -> list[Column]:
    status = F.col("status")
    n_items = F.count_if(status == "ok")
    seconds = seconds_between(F.min("started_at"), F.max("finished_at"))
    return [
        n_items.alias("n_items"),
        F.count_if(status == "empty").alias("n_empty"),
        F.count_if(status == "error").alias("n_errors"),
        seconds.alias("seconds"),
        F.when(seconds > 0, 60 * n_items / seconds)
        .otherwise(0.0)
        .alias("items_per_min"),
    ]
