"""Data lake layout: a root directory containing one forum's item table and all derived data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itemlake.schemas import ITEM_SCHEMA, RESPONSE_SCHEMA, RESPONSE_ORDER, TEXT, schema
from itemlake.sources.table import Table

IDS_PER_BUCKET = 1_000_000

ACCEPTED, QUARANTINE = "accepted", "quarantine"
FETCH_LOG_SCHEMA = schema(
    RESPONSE_SCHEMA, job=TEXT, item=ITEM_SCHEMA, reason=TEXT, shelf=TEXT
)


class Lake:
    """Provides access to the tables under ``root``.

    ``items`` has one row per id. ``fetch_log`` stores every raw response, bucketed by requested id and partitioned
    by ``shelf``: ``accepted`` (with the parsed item) or ``quarantine``. A single write therefore logs a batch and
    quarantines its rejected responses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.items = self.table_by_id("items", ITEM_SCHEMA)
        self.fetch_log = self.table(
            "fetch_log",
            FETCH_LOG_SCHEMA,
            place="request_id",
            bucket_size=IDS_PER_BUCKET,
            partition_by=["shelf"],
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, columns: StructType, key: Sequence[str] = (), **layout: object
    ) -> Table:
        return Table(self.spark, self.path(name), columns, key, **layout)

    def table_by_id(self, name: str, columns: StructType) -> Table:
        """Return a table keyed by its first column, an item id, and bucketed by id range."""
        return self.table(name, columns, columns.names[:1], bucket_size=IDS_PER_BUCKET)

    def quarantine(self) -> DataFrame:
        """Return quarantined responses with their raw payload and rejection reason, deduplicated by response id."""
        return (
            self.fetch_log.read()
            .filter(F.col("shelf") == QUARANTINE)
            .drop("item")
            .dropDuplicates(["response_id"])
        )

    def empty_answers(self) -> DataFrame:
        """Return the empty responses, which indicate that the requested item does not exist."""
        return self.fetch_log.read().filter(is_empty_response())

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report table ``name`` with ``df`` and read it back."""
        report_table = self.table(f"reports/{name}", schema(df.schema))
        report_table.replace(df)
        return report_table.read()


def is_empty_response() -> Column:
    return (F.col("shelf") == QUARANTINE) & (F.col("reason") == "empty")


def extract_logged_items(fetch_log_df: DataFrame) -> DataFrame:
    """Return the parsed items from accepted fetch log rows, with their request id and response ordering columns."""
    return fetch_log_df.filter(F.col("shelf") == ACCEPTED).select(
        "item.*", "request_id", *RESPONSE_ORDER
    )
