"""Live views of a running download, from a stream of its responses in any order.

No response is too late to count. Copies are therefore recognised in tables of the lake, of which a batch opens only
the buckets that it touches, rather than in a state store that could never forget anything.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from itemlake.functions.items import SECONDS_PER_DAY
from itemlake.functions.numbers import (
    CHUNK_SIZE,
    chunk_start,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    to_micros,
)
from itemlake.functions.payloads import response_status
from itemlake.jobs.derive import add_to_totals
from itemlake.jobs.download import STALE_AFTER
from itemlake.schemas import DOUBLE, FLAG, LONG, TEXT, TIMESTAMP, schema
from itemlake.sources.commit import CommitMarker
from itemlake.sources.lake import Lake
from itemlake.sources.table import Table
from itemlake.streaming.batches import start_job

HEALTH_WINDOW = timedelta(minutes=5)

_SEEN_RESPONSE_SCHEMA = schema(finished_at=TIMESTAMP, response_id=LONG)


def fetch_health_table(lake: Lake) -> Table:
    counts = schema(window_start=TIMESTAMP, n_ok=LONG, n_empty=LONG, n_errors=LONG)
    return _day_partitioned_table(
        lake,
        "fetch_health",
        schema(counts, error_rate=DOUBLE, items_per_min=DOUBLE),
        ["window_start"],
    )


def chunk_progress_table(lake: Lake) -> Table:
    columns = schema(
        start_id=LONG, n_answered=LONG, n_failing=LONG, completed_at=TIMESTAMP
    )
    return lake.table_by_id("chunk_progress", columns)


def worker_runs_table(lake: Lake) -> Table:
    columns = schema(
        worker_id=LONG,
        run_start=TIMESTAMP,
        run_end=TIMESTAMP,
        n_responses=LONG,
        n_errors=LONG,
    )
    return lake.table("worker_runs", columns)


def track_fetch_health(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep the outcomes, the error rate and the items per minute of every five-minute window in ``fetch_health``."""
    health = fetch_health_table(lake)
    seen = _day_partitioned_table(
        lake,
        "fetch_health_seen",
        schema(_SEEN_RESPONSE_SCHEMA, status=TEXT),
        _SEEN_RESPONSE_SCHEMA.names,
    )
    statuses = {"n_ok": "ok", "n_empty": "empty", "n_errors": "error"}

    def write(batch: DataFrame, mark: CommitMarker) -> None:
        new = seen.append(seen.absent(batch).distinct(), mark)
        counts = (
            F.count_if(F.col("status") == status).alias(name)
            for name, status in statuses.items()
        )
        add_to_totals(
            health,
            new.groupBy(_slot(HEALTH_WINDOW).alias("window_start")).agg(*counts),
            mark,
            error_rate=F.expr("sum(n_errors) / sum(n_ok + n_empty + n_errors)"),
            items_per_min=F.sum("n_ok") / (HEALTH_WINDOW / timedelta(minutes=1)),
        )

    outcomes = responses.select(
        *_SEEN_RESPONSE_SCHEMA.names, response_status().alias("status")
    )
    return start_job(outcomes, lake, "fetch_health", write, every)


def track_worker_runs(
    responses: DataFrame,
    lake: Lake,
    every: str | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> StreamingQuery:
    """Keep ``worker_runs``: each worker's activity, split wherever it paused for more than ``stale_after``.

    A session window would send all of a worker's responses to one task. Instead they are summed up in slots of
    that length, within which no run can end, and these are joined to the runs so far.
    """
    runs = worker_runs_table(lake)
    seen = _day_partitioned_table(
        lake,
        "worker_runs_seen",
        schema(_SEEN_RESPONSE_SCHEMA, worker_id=LONG, failed=FLAG),
        _SEEN_RESPONSE_SCHEMA.names,
    )

    def write(batch: DataFrame, mark: CommitMarker) -> None:
        new = seen.append(seen.absent(batch).distinct(), mark)
        slots = new.groupBy("worker_id", _slot(stale_after)).agg(
            F.min("finished_at").alias("run_start"),
            F.max("finished_at").alias("run_end"),
            F.count("*").alias("n_responses"),
            F.count_if("failed").alias("n_errors"),
        )
        runs.replace(
            _merge_runs(
                runs.read().union(slots.select(runs.columns.names)), stale_after
            ),
            mark,
        )

    activity = responses.select(
        *_SEEN_RESPONSE_SCHEMA.names,
        "worker_id",
        F.col("error").isNotNull().alias("failed"),
    )
    return start_job(activity, lake, "worker_runs", write, every)


def track_chunk_progress(
    responses: DataFrame, lake: Lake, every: str | None = None, size: int = CHUNK_SIZE
) -> StreamingQuery:
    """Keep ``chunk_progress``: per chunk, the answered ids, those that have only failed, and when it was completed.

    Each batch appends what it learned per id to ``id_answers``; only the chunks that it touched are counted again.
    """
    progress = chunk_progress_table(lake)
    answers = lake.table_by_id(
        "id_answers", schema(start_id=LONG, request_id=LONG, answered_at=TIMESTAMP)
    )

    def earliest_answers(rows: DataFrame) -> DataFrame:
        return rows.groupBy("start_id", "request_id").agg(
            F.min("answered_at").alias("answered_at")
        )

    def write(batch: DataFrame, mark: CommitMarker) -> None:
        news = answers.append(earliest_answers(batch), mark)
        touched = answers.read_matching(news)
        n_answered = F.count("answered_at")
        chunks = (
            earliest_answers(touched)
            .groupBy("start_id")
            .agg(
                n_answered.alias("n_answered"),
                (F.count("*") - n_answered).alias("n_failing"),
                F.when(n_answered == size, F.max("answered_at")).alias("completed_at"),
            )
        )
        progress.upsert(chunks, mark)

    attempts = responses.select(
        chunk_start(F.col("request_id"), size).alias("start_id"),
        "request_id",
        F.when(F.col("error").isNull(), F.col("finished_at")).alias("answered_at"),
    )
    return start_job(attempts, lake, "chunk_progress", write, every)


def _day_partitioned_table(
    lake: Lake, name: str, columns: StructType, key: list[str]
) -> Table:
    """A table whose key begins with an instant, laid out in days."""
    return lake.table(
        name, columns, key, place=f"unix_seconds({key[0]})", bucket_size=SECONDS_PER_DAY
    )


def _slot(length: timedelta) -> Column:
    return time_bucket_start(time_bucket_index(F.col("finished_at"), length), length)


def _merge_runs(runs: DataFrame, stale_after: timedelta) -> DataFrame:
    in_order = Window.partitionBy("worker_id").orderBy("run_start")
    active_until = F.max("run_end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "resumes",
            micros_between(active_until, F.col("run_start")) > to_micros(stale_after),
        )
        .withColumn("run", F.count_if("resumes").over(in_order))
        .groupBy("worker_id", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_errors").alias("n_errors"),
        )
    )
