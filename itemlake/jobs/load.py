"""Load items into a lake from sources other than a feed: worker batches, dumps and legacy databases."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators import admission, changes, normalize
from itemlake.schemas import ITEM_SCHEMA, LONG, TEXT, schema
from itemlake.scratch import materialize
from itemlake.sources.lake import ACCEPTED, QUARANTINE, Lake

log = logging.getLogger(__name__)


class BatchesRejected(RuntimeError):
    """Some batches violated the primary key. The rest were stored, and ``outcomes`` has one row per batch."""

    def __init__(self, message: str, outcomes: DataFrame):
        super().__init__(message)
        self.outcomes = outcomes


@dataclass(frozen=True)
class LoadResult:
    added: DataFrame
    rejects: DataFrame


def append_new_items(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Insert the first record received for each new id and return the added rows. Existing rows are never updated."""
    return lake.items.append(
        changes.first_arrivals(lake.items.absent(incoming.dropna(subset="id")))
    )


def append_batches(
    lake: Lake, incoming: DataFrame, raise_on_reject: bool = True
) -> DataFrame:
    """Append each batch atomically, enforcing the primary key, and return the outcome of each batch.

    All batches are validated before anything is written. The outcomes are published as the ``batch_outcomes`` report.
    Rejected batches raise :class:`BatchesRejected`, or are logged as an error if ``raise_on_reject`` is false.
    """
    is_accepted = F.col("outcome") == admission.ACCEPTED
    stored = lake.items.read_matching(incoming)
    outcomes = lake.publish_report(
        "batch_outcomes", admission.validate_batches(incoming, stored)
    )
    lake.items.append(
        changes.first_arrivals(
            incoming.join(outcomes.filter(is_accepted), "batch_id", "left_semi")
        )
    )
    if reject_counts := dict(
        outcomes.filter(~is_accepted).groupBy("outcome").count().collect()
    ):
        message = f"rejected batches: {reject_counts}; each is listed in {lake.path('reports/batch_outcomes')}"
        if raise_on_reject:
            raise BatchesRejected(message, outcomes)
        log.error(message)
    return outcomes


def refresh_items(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Upsert the last record received for each id and return the changed ids with their ``action``.

    Only changed rows are written, and the existing rows remain visible until the write completes.
    """
    stored = lake.items.read_near(incoming)
    changed_items = materialize(
        changes.find_changed_snapshots(changes.last_arrivals(incoming), stored)
    )
    lake.items.upsert(changed_items)
    return changed_items.select("id", "action")


def load_json_lines(lake: Lake, folder: str) -> LoadResult:
    """Insert new items from a folder of JSON Lines files.

    Files have no arrival order, so ids are deduplicated by keeping the line that sorts first. Lines that yield no
    item are deduplicated and written to the ``rejected_lines`` table with the rejection reason.
    """
    lines = normalize.validate_payloads(lake.spark.read.text(folder).toDF("payload"))
    is_valid = F.col("reason").isNull()
    deduped = materialize(
        lines.groupBy(
            "reason",
            F.when(is_valid, F.col("item.id")).alias("id"),
            F.when(~is_valid, F.col("payload")),
        )
        .agg(F.min("payload").alias("payload"))
        .select("reason", "id", "payload")
    )
    rejected_lines = lake.table(
        "rejected_lines", schema(payload=TEXT, reason=TEXT), ["payload"]
    )
    rejected_lines.insert_absent(deduped.filter(~is_valid))
    return LoadResult(
        lake.items.append(
            normalize.parse_valid_payloads(lake.items.absent(deduped.filter(is_valid)))
        ),
        rejected_lines.read(),
    )


def merge_sql_rows(lake: Lake, rows: DataFrame) -> LoadResult:
    """Insert new rows from an SQL item table with ``kids`` as text, and normalize all empty ``kids`` lists to null.

    If ``kids`` cannot be decoded, the row is inserted without it and the raw text is saved to ``undecodable_kids``.
    """
    new_rows = materialize(lake.items.absent(rows))
    undecodable = lake.table("undecodable_kids", schema(id=LONG, kids=TEXT), ["id"])
    undecodable.insert_absent(normalize.undecodable_kids(new_rows))
    empty_kids_rows = lake.items.read().filter(F.size("kids") == 0)
    if not empty_kids_rows.isEmpty():
        lake.items.upsert(empty_kids_rows.withColumn("kids", F.lit(None)))
    return LoadResult(
        lake.items.append(normalize.from_sql_rows(new_rows)), undecodable.read()
    )


def split_responses(lake: Lake, responses: DataFrame) -> LoadResult:
    """Write each response either as a typed item or as a reject with its reason and raw payload.

    Both outputs are partitions of the ``validated_responses`` table, which is overwritten in a single write.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = normalize.validate_responses(
        normalize.distinct_responses(responses)
    ).withColumns(
        {
            "item": F.when(~is_rejected, F.col("item")),
            "payload": F.when(is_rejected, F.col("payload")),
            "shelf": F.when(is_rejected, QUARANTINE).otherwise(ACCEPTED),
        }
    )
    lineage_schema = schema(response_id=LONG, request_id=LONG)
    error_schema = schema(reason=TEXT, payload=TEXT, error=TEXT)
    table_schema = schema(lineage_schema, error_schema, ITEM_SCHEMA, shelf=TEXT)
    table = lake.table("validated_responses", table_schema, partition_by=["shelf"])
    table.replace(validated.select("*", "item.*"))
    return LoadResult(
        table.read()
        .filter(F.col("shelf") == ACCEPTED)
        .select(*lineage_schema.names, *ITEM_SCHEMA.names),
        table.read()
        .filter(F.col("shelf") == QUARANTINE)
        .select(*lineage_schema.names, *error_schema.names),
    )
