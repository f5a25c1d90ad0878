"""Change detection for item snapshots: across arrivals, across fetches, and between the store and the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import null_if_empty
from itemlake.operators.keys import first_per_key, last_per_key
from itemlake.operators.normalize import (
    distinct_responses,
    extract_valid_items,
    parse_valid_payloads,
    with_default_flags,
)
from itemlake.operators.ordering import with_running_aggregates, slice_by_sample
from itemlake.schemas import ITEM_COLUMNS, RESPONSE_ORDER
from itemlake.scratch import materialize


def first_arrivals(incoming: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the lowest ``arrival_id``; rows with a null id are dropped."""
    return first_per_key(
        incoming.filter(F.col("id").isNotNull()), ["id"], ["arrival_id"]
    )


def last_arrivals(incoming: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the highest ``arrival_id``; rows with a null id are dropped."""
    return last_per_key(
        incoming.filter(F.col("id").isNotNull()), ["id"], ["arrival_id"]
    )


def find_changed_snapshots(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the snapshots (one per id) that would change the store, with ``action`` ``inserted`` or ``updated``."""
    joined = snapshots.select(*ITEM_COLUMNS).join(
        stored.select("id", _item_struct().alias("stored")), "id", "left"
    )
    action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    return joined.filter(~_item_struct().eqNullSafe(F.col("stored"))).select(
        *ITEM_COLUMNS, action.alias("action")
    )


def store_drift(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the store with the feed's latest valid responses and return the differences per id.

    A null flag is treated as false, and an empty ``kids`` array as null.
    """

    def normalize_for_diff(df: DataFrame, alias: str) -> DataFrame:
        normalized = with_default_flags(df).withColumn(
            "kids", null_if_empty(F.col("kids"))
        )
        return normalized.select("id", _item_struct().alias(alias))

    latest = last_per_key(
        extract_valid_items(responses, *RESPONSE_ORDER), ["id"], RESPONSE_ORDER
    )
    stored, feed = F.col("stored"), F.col("feed")
    kind = (
        F.when(feed.isNull(), "only_stored")
        .when(stored.isNull(), "only_feed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when(~stored[name].eqNullSafe(feed[name]), name)
        for name in sorted(ITEM_COLUMNS)
    )
    return (
        normalize_for_diff(items, "stored")
        .join(normalize_for_diff(latest, "feed"), "id", "full")
        .filter(~stored.eqNullSafe(feed))
        .select(
            "id",
            kind.alias("kind"),
            F.when(kind == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            (feed["score"].cast("long") - stored["score"]).alias("score_change"),
        )
    )


def version_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: a ``version``, validity period and item columns per run of equal valid responses.

    Changes are detected by comparing item hashes, so only one payload per version is shuffled and parsed again.
    """
    digest = F.unhex(F.sha2(F.to_json(_item_struct()), 256)).alias("digest")
    runs = _find_digest_runs(
        extract_valid_items(responses, *RESPONSE_ORDER)
        .select("id", *RESPONSE_ORDER, digest)
        .distinct()
    )
    payloads = distinct_responses(
        responses.filter(F.col("error").isNull()).select("response_id", "payload")
    )
    return parse_valid_payloads(
        payloads.join(runs, "response_id"),
        "version",
        "valid_from",
        "valid_to",
        "n_responses",
    )


def _find_digest_runs(fetches: DataFrame) -> DataFrame:
    """Group each id's consecutive fetches with the same digest, keeping one representative ``response_id`` per run."""
    sliced = slice_by_sample(fetches, "id", *RESPONSE_ORDER)
    next_fetch = {"next": (F.min, F.struct(*RESPONSE_ORDER, "digest"))}
    valid_to = F.when(
        F.col("digest") != F.col("next.digest"), F.col("next.finished_at")
    )
    marked = with_running_aggregates(
        sliced, ["id"], RESPONSE_ORDER, next_fetch, descending=True
    ).withColumn("valid_to", valid_to)
    ended_runs = {"n_ended": (F.sum, F.col("valid_to").isNotNull().cast("int"))}
    numbered = with_running_aggregates(
        materialize(marked.drop("digest", "next")), ["id"], RESPONSE_ORDER, ended_runs
    )
    return numbered.groupBy("id", F.expr("int(ifnull(n_ended, 0) + 1) AS version")).agg(
        F.min("finished_at").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.count("*").alias("n_responses"),
        F.min("response_id").alias("response_id"),
    )


def _item_struct() -> Column:
    return F.struct(*ITEM_COLUMNS)
