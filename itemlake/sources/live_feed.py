"""Feed implementation that sends HTTP requests from the executors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from itemlake.operators.ranges import expand_ranges
from itemlake.schemas import RESPONSE_SCHEMA
from itemlake.sources.feed import FeedUnavailable, IdSpan, without
from itemlake.sources.http_client import FeedClient, generate_run_key

IDS_PER_TASK = 10_000


@dataclass(frozen=True)
class LiveFeed:
    """Distributes requests across tasks of about ``ids_per_task`` ids, which limits refetching after executor loss."""

    spark: SparkSession
    client: FeedClient
    ids_per_task: int = IDS_PER_TASK

    def span(self) -> IdSpan:
        max_id = self.client.max_id()
        if max_id is None:
            raise FeedUnavailable(f"{self.client.base_url} did not tell its maximum id")
        return IdSpan(1, max_id)

    def fetch_span(self, span: IdSpan, skip: DataFrame | None = None) -> DataFrame:
        return self._request(without(self.spark.range(span.first, span.last + 1), skip))

    def fetch_ranges(
        self, ranges: DataFrame, skip: DataFrame | None = None
    ) -> DataFrame:
        return self.fetch_ids(without(expand_ranges(ranges), skip))

    def fetch_ids(self, ids: DataFrame) -> DataFrame:
        return self._request(ids.select("id").dropna().distinct())

    def earliest_finishes(self, span: IdSpan, size: int) -> dict[int, int]:
        return {}

    def _request(self, ids: DataFrame) -> DataFrame:
        client = self.client
        run_key = generate_run_key()
        n_partitions = max(-(-ids.count() // self.ids_per_task), 1)

        def fetch_partition(batches):
            return client.fetch(
                (item_id for batch in batches for item_id in batch["id"].to_pylist()),
                run_key,
            )

        return ids.repartition(n_partitions, "id").mapInArrow(
            fetch_partition, RESPONSE_SCHEMA
        )
