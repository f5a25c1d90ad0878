"""Validates write batches against a primary key constraint, as if each were applied atomically and in order."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.operators.ordering import with_running_aggregates, slice_by_sample
from itemlake.operators.reply_graph import connected_components
from itemlake.scratch import materialize, materialize_measured, release

ACCEPTED = "accepted"

# Number of (batch_id, id) rows of one conflict group that a task resolves at a time, rounded up to a batch boundary.
CLAIMS_PER_RANGE = 1_000_000
# While unresolved rows exceed one range, a parallel pass must resolve this fraction of them to justify another.
WORTHWHILE_SHARE = 0.1


def validate_batches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``outcome``, ``n_rows`` and ``n_written`` per ``batch_id``; ``incoming`` may contain duplicate rows.

    The outcome is the first that applies: ``null_id``, ``duplicate_in_batch``, ``already_stored`` (in the store or
    in an earlier accepted batch) and ``accepted``. A rejected batch does not block later batches.
    """
    rows = materialize(incoming.select("arrival_id", "batch_id", "id").distinct())
    store_conflicts = rows.join(stored.select("id"), "id", "left_semi").select(
        "batch_id", F.lit(True).alias("clashes")
    )
    rejection_reason = (
        F.when(F.col("n_with_id") < F.col("n_rows"), "null_id")
        .when(F.col("n_ids") < F.col("n_rows"), "duplicate_in_batch")
        .when(F.col("clashes"), "already_stored")
    )
    batches = materialize(
        rows.groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("id").alias("n_with_id"),
            F.count_distinct("id").alias("n_ids"),
        )
        .join(store_conflicts.distinct(), "batch_id", "left")
        .select("batch_id", rejection_reason.alias("flaw"), "n_rows")
    )
    batch_keys = rows.join(
        batches.filter(F.col("flaw").isNull()), "batch_id", "left_semi"
    ).select("batch_id", "id")
    batch_conflicts = _find_conflicting_batches(batch_keys).withColumn(
        "outrun", F.lit("already_stored")
    )
    outcome = F.coalesce("flaw", "outrun", F.lit(ACCEPTED))
    n_written = F.when(outcome == ACCEPTED, F.col("n_rows")).otherwise(0)
    return batches.join(batch_conflicts, "batch_id", "left").select(
        "batch_id", outcome.alias("outcome"), "n_rows", n_written.alias("n_written")
    )


def _find_conflicting_batches(batch_keys: DataFrame) -> DataFrame:
    """Return the batches that share an id with an earlier accepted batch.

    Each parallel pass accepts every batch that is the earliest for all its ids and rejects those that conflict with
    it. When a pass resolves too few rows, the remaining batches form dependency chains that more parallelism cannot
    speed up. These are resolved sequentially, with each conflict group processed independently.
    """
    rejected = [batch_keys.select("batch_id").limit(0)]
    n_previous = None
    while True:
        id_stats = batch_keys.groupBy("id").agg(
            F.min("batch_id").alias("earliest"), F.count("*").alias("n_claims")
        )
        shared_ids, metrics = materialize_measured(
            id_stats.filter(F.col("n_claims") > 1), n_open=F.sum("n_claims")
        )
        if not metrics["n_open"]:
            return reduce(DataFrame.union, rejected)
        batch_keys = materialize(batch_keys.join(shared_ids, "id"))
        min_resolved_share = (
            WORTHWHILE_SHARE if metrics["n_open"] > CLAIMS_PER_RANGE else 0.5
        )
        if (
            n_previous
            and n_previous - metrics["n_open"] < min_resolved_share * n_previous
        ):
            return reduce(DataFrame.union, rejected).union(_outrun_in_order(batch_keys))
        earliest_per_batch = batch_keys.groupBy("batch_id").agg(
            F.min("earliest").alias("earliest")
        )
        accepted = earliest_per_batch.filter(
            F.col("earliest") == F.col("batch_id")
        ).select("batch_id")
        accepted_ids = batch_keys.join(
            materialize(accepted), "batch_id", "left_semi"
        ).selectExpr("id", "batch_id AS owner")
        conflicts = batch_keys.join(accepted_ids, "id").filter(
            F.col("batch_id") != F.col("owner")
        )
        rejected.append(materialize(conflicts.select("batch_id").distinct()))
        batch_keys = batch_keys.join(rejected[-1], "batch_id", "left_anti").select(
            "batch_id", "id"
        )
        n_previous = metrics["n_open"]


def _outrun_in_order(batch_keys: DataFrame) -> DataFrame:
    """Return the rejected batches, resolving ascending ``batch_id`` ranges of all conflict groups in parallel.

    A task keeps only the accepted ids of one range of one group in memory. Those that also appear in a later range
    are materialized, and each range is joined against them first.
    """

    def resolve_conflicts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, accepted_in_group = None, set()
        for record_batch in record_batches:
            rejected_mask = []
            for group, ids in zip(
                record_batch["group"].to_pylist(), record_batch["ids"].to_pylist()
            ):
                if group != current_group:
                    current_group, accepted_in_group = group, set()
                rejected_mask.append(not accepted_in_group.isdisjoint(ids))
                accepted_in_group.update(() if rejected_mask[-1] else ids)
            yield record_batch.select(["batch_id"]).filter(rejected_mask)

    ranged_keys, n_ranges = _assign_ranges(batch_keys)
    rejected = []
    accepted_ids = ranged_keys.select("id", "last_range").limit(0)
    for range_index in range(n_ranges):
        current = ranged_keys.filter(F.col("range") == range_index)
        blocked = (
            current.join(accepted_ids, "id", "left_semi").select("batch_id").distinct()
        )
        candidates = current.join(blocked, "batch_id", "left_anti")
        batches = candidates.groupBy("group", "batch_id").agg(
            F.collect_list("id").alias("ids")
        )
        sorted_batches = batches.repartition("group").sortWithinPartitions(
            "group", "batch_id"
        )
        rejected.append(
            materialize(
                blocked.union(
                    sorted_batches.mapInArrow(resolve_conflicts, "batch_id long")
                )
            )
        )
        if range_index + 1 < n_ranges:
            new_ids = current.join(rejected[-1], "batch_id", "left_anti").select(
                accepted_ids.columns
            )
            previous = accepted_ids
            accepted_ids = materialize(
                accepted_ids.union(new_ids).filter(F.col("last_range") > range_index)
            )
            release(previous)
    release(ranged_keys, accepted_ids)
    return reduce(DataFrame.union, rejected)


def _assign_ranges(batch_keys: DataFrame) -> tuple[DataFrame, int]:
    """Add each row's conflict ``group``, ``range`` within it and id's ``last_range``; also return the range count."""
    edges = (
        batch_keys.filter("earliest < batch_id")
        .selectExpr("earliest AS low", "batch_id AS high")
        .distinct()
    )
    groups = connected_components(edges).toDF("batch_id", "group")
    sizes = slice_by_sample(
        batch_keys.groupBy("batch_id").count().join(groups, "batch_id"),
        "group",
        "batch_id",
    )
    running_totals = with_running_aggregates(
        sizes, ["group"], ["batch_id"], {"n_earlier": (F.sum, F.col("count"))}
    )
    batches, metrics = materialize_measured(
        running_totals.selectExpr(
            "batch_id",
            "group",
            f"zeroifnull(n_earlier) DIV {CLAIMS_PER_RANGE} AS range",
        ),
        last_range=F.max("range"),
    )
    ranged_keys = batch_keys.select("batch_id", "id").join(batches, "batch_id")
    last_ranges = ranged_keys.groupBy("id").agg(F.max("range").alias("last_range"))
    # Sort by range to enable file skipping when reading a single range.
    ranged_keys = ranged_keys.join(last_ranges, "id").orderBy("range", "batch_id")
    return materialize(ranged_keys), metrics["last_range"] + 1
