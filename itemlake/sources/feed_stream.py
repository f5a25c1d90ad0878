"""Structured Streaming source for a live feed. The offset is the last requested id."""

import sys
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from itemlake.schemas import RESPONSE_SCHEMA
from itemlake.sources.http_client import FeedClient, generate_run_key
from itemlake.sources.live_feed import LiveFeed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FeedStreamReader(DataSourceStreamReader):
    """Reads the next ``ids_per_batch`` ids (all if unset) per micro-batch, up to the feed's max id or ``last_id``."""

    def __init__(
        self,
        client: FeedClient,
        after_id: int,
        last_id: int | None,
        ids_per_task: int,
        ids_per_batch: int | None = None,
    ):
        self.client = client
        self.after_id = after_id
        self.last_id = last_id
        self.ids_per_task = ids_per_task
        self.ids_per_batch = ids_per_batch
        self.offset = None
        self.run_key = generate_run_key()

    def initialOffset(self) -> dict:
        return {"id": self.after_id}

    def latestOffset(self) -> dict:
        """Return the next batch's end offset. A feed outage raises at startup; later it leaves the offset unchanged."""
        max_id = self.client.max_id()
        if max_id is not None:
            current_id = self.offset or self.after_id
            batch_end = current_id + self.ids_per_batch if self.ids_per_batch else None
            self.offset = max(
                current_id,
                min(
                    end for end in (max_id, self.last_id, batch_end) if end is not None
                ),
            )
        if self.offset is None:
            raise ConnectionError(f"{self.client.base_url} did not tell its maximum id")
        return {"id": self.offset}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # A batch replayed after a restart may end beyond this reader's configured starting offset.
        self.offset = max(self.offset or self.after_id, end["id"])
        ids = range(start["id"] + 1, end["id"] + 1)
        start_indices = range(0, max(len(ids), 1), self.ids_per_task)
        return [
            InputPartition(ids[index : index + self.ids_per_task])
            for index in start_indices
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.client.fetch(partition.value, self.run_key)


def read_feed_stream(
    feed: LiveFeed,
    after_id: int = 0,
    last_id: int | None = None,
    ids_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of the responses for ids greater than ``after_id``, as they become available.

    ``after_id`` only sets the initial offset; a restarted query resumes from its checkpoint. Spark does not expose
    the checkpointed offset to the source, so with ``ids_per_batch`` a restart must pass the last processed id as
    ``after_id``.
    """
    reader = FeedStreamReader(
        feed.client, after_id, last_id, feed.ids_per_task, ids_per_batch
    )
    source_name = f"item_feed_{uuid4().hex}"

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return RESPONSE_SCHEMA

        def streamReader(self, schema: StructType) -> FeedStreamReader:
            return reader

    feed.spark.dataSource.register(FeedSource)
    return feed.spark.readStream.format(source_name).load()
