"""Idempotent micro-batch writes from a stream to lake tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from itemlake.sources.commit import CommitMarker
from itemlake.sources.lake import Lake

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_job(
    df: DataFrame,
    lake: Lake,
    name: str,
    write_fn: Callable[[DataFrame, CommitMarker], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` on each micro-batch, with a commit marker that lets tables detect replays.

    Progress is checkpointed to the lake's ``checkpoints/NAME`` after ``write_fn`` returns, and restarts resume there.
    ``every`` is the trigger interval, e.g. ``"30 seconds"``. If omitted, the query processes available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batch ids from a new checkpoint are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        write_fn(batch_df, CommitMarker(f"{name}-{query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", lake.path(f"checkpoints/{name}")).start()
