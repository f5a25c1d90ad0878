"""Conversion of raw payloads and SQL rows to typed items, and of items back to SQL rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.evaluation import with_pushdown_barrier
from itemlake.functions.items import null_if_empty
from itemlake.functions.payloads import (
    is_empty_body,
    parse_id_list,
    parse_item,
    response_status,
    top_level_keys,
)
from itemlake.schemas import FEED_KEYS


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``; rows that share one are exact duplicates."""
    return responses.dropDuplicates(["response_id"])


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``item`` and a rejection ``reason``, which is null for valid responses.

    The reason is the first that applies: ``error`` (the request failed, regardless of its body), ``empty`` (no such
    item), ``corrupt`` (not a single JSON object, or a value of the wrong type) or ``no_id``.
    """
    return _parse_and_validate(responses, response_status())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Like :func:`validate_responses`, for a ``payload`` without request metadata, such as a line of a dump file."""
    return _parse_and_validate(
        payloads, F.when(is_empty_body(), "empty").otherwise("ok")
    )


def extract_valid_items(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the item columns of each valid response, followed by the response's ``extra_cols``."""
    return (
        validate_responses(responses)
        .filter(F.col("reason").isNull())
        .select("item.*", *extra_cols)
    )


def parse_valid_payloads(valid_payloads: DataFrame, *extra_cols: str) -> DataFrame:
    """Like :func:`extract_valid_items`, for rows whose ``payload`` has already been validated."""
    return valid_payloads.withColumn(
        "item", with_pushdown_barrier(parse_item())
    ).select("item.*", *extra_cols)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``ok`` response into item columns. Corrupt payloads are preserved in ``corrupt_record`` instead."""
    payloads = distinct_responses(
        responses.filter(response_status() == "ok").select("response_id", "payload")
    )
    corrupt_record = F.when(F.col("reason") == "corrupt", F.col("payload"))
    return validate_payloads(payloads).select(
        "response_id", "item.*", corrupt_record.alias("corrupt_record")
    )


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response with its ``status``. The payload is null unless the status is ``ok``."""
    payload = F.when(F.col("status") == "ok", F.col("payload")).alias("payload")
    outcomes = responses.withColumn("status", response_status())
    return outcomes.select("response_id", "request_id", "status", payload, "error")


def count_payload_keys(responses: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key by JSON type, and flag whether the key is in the item schema.

    If a payload contains duplicate keys, only the last value is counted.
    """
    successful = responses.filter(F.col("error").isNull())
    payload_keys = successful.select(
        "response_id", "request_id", top_level_keys().alias("keys")
    ).distinct()
    has_later_duplicate = F.expr(
        "array_contains(slice(names, offset + 2, size(names)), key.json_key)"
    )
    return (
        payload_keys.selectExpr("request_id", "keys", "keys.json_key AS names")
        .withColumn("has_repeats", F.size(F.array_distinct("names")) < F.size("names"))
        .select("*", F.posexplode_outer("keys").alias("offset", "key"))
        .filter(
            F.col("key").isNotNull() & ~(F.col("has_repeats") & has_later_duplicate)
        )
        .groupBy("key.json_key", "key.json_type")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("request_id").alias("n_ids"),
        )
        .withColumn("known", F.col("json_key").isin(*FEED_KEYS.values()))
    )


def with_default_flags(items: DataFrame) -> DataFrame:
    """Fill null ``deleted`` and ``dead`` flags with false."""
    return items.fillna(False, ["deleted", "dead"])


def with_kids_text(items: DataFrame) -> DataFrame:
    """Serialize ``kids`` as compact JSON for consumers that do not support arrays."""
    return items.withColumn("kids", F.to_json("kids"))


def to_sql_rows(items: DataFrame) -> DataFrame:
    return with_kids_text(items.withColumn("kids", null_if_empty(F.col("kids"))))


def from_sql_rows(sql_rows: DataFrame) -> DataFrame:
    """Parse the ``kids`` JSON string. Empty arrays and values that are not integer arrays become null."""
    return sql_rows.withColumn("kids", parse_id_list("kids")).withColumn(
        "kids", null_if_empty(F.col("kids"))
    )


def undecodable_kids(sql_rows: DataFrame) -> DataFrame:
    """Return the ``id`` and raw ``kids`` string of rows that :func:`from_sql_rows` cannot parse."""
    return sql_rows.filter(
        F.col("kids").isNotNull() & parse_id_list("kids").isNull()
    ).select("id", "kids")


def _parse_and_validate(df: DataFrame, status: Column) -> DataFrame:
    has_body = F.col("body_status") == "ok"
    reason = (
        F.when(~has_body, F.col("body_status"))
        .when(F.col("item").isNull(), "corrupt")
        .when(F.col("item.id").isNull(), "no_id")
    )
    return (
        df.withColumn("body_status", status)
        .withColumn("item", with_pushdown_barrier(F.when(has_body, parse_item())))
        .withColumn("reason", reason)
        .drop("body_status")
    )
