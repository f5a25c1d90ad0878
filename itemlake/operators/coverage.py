"""Completeness checks for the store, based on the data rather than on job status.

An id is *accounted for* if it is stored or the feed reported that no such item exists. Pass ``responses=None``
to count stored ids only, so that ids with an empty response are treated as missing.

Ids are packed into 64-bit bitmap words before the shuffle, which deduplicates them and cuts its size by up to 64x.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemlake.functions.numbers import (
    CHUNK_SIZE,
    chunk_start,
    bitmap_bit_mask,
    bitmap_word_index,
)
from itemlake.functions.payloads import is_empty_body
from itemlake.operators.keys import filter_new_keys
from itemlake.operators.normalize import distinct_responses, validate_responses
from itemlake.operators.ordering import with_running_aggregates, slice_by_value
from itemlake.operators.ranges import gaps
from itemlake.scratch import materialize

_KINDS = ("stored", "accounted")


def resume_point(items: DataFrame) -> DataFrame:
    """Return one row with ``next_id``: the highest stored id plus one, or 1 for an empty store."""
    return items.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id"))


def missing_ranges(
    items: DataFrame, first_id: int, last_id: int, responses: DataFrame | None = None
) -> DataFrame:
    """Return the maximal contiguous id ranges from ``first_id`` to ``last_id`` that still need to be fetched."""
    return gaps(_accounted_ids(items, responses), first_id, last_id)


def chunk_coverage(
    items: DataFrame,
    first_id: int,
    last_id: int,
    responses: DataFrame | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return expected, stored and missing id counts and a status for each chunk from ``first_id`` to ``last_id``."""
    chunks = items.sparkSession.range(first_id, last_id + 1, chunk_size).toDF(
        "start_id"
    )
    expected = _chunk_length(last_id, chunk_size)
    accounted = F.col("accounted")
    status = (
        F.when(accounted == expected, "completed")
        .when(accounted == 0, "pending")
        .otherwise("in_progress")
    )
    return (
        chunks.join(
            _count_per_chunk(
                _accounted_ids(items, responses), first_id, last_id, chunk_size
            ),
            "start_id",
            "left",
        )
        .fillna(0)
        .select(
            "start_id",
            (F.col("start_id") + expected - 1).alias("end_id"),
            expected.alias("expected"),
            "stored",
            (expected - accounted).alias("missing"),
            status.alias("status"),
        )
    )


def overall_progress(
    items: DataFrame,
    first_id: int,
    last_id: int,
    responses: DataFrame | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Summarize :func:`chunk_coverage` in one row; ``percent`` is null when the id range is empty."""
    n_ids = max(last_id - first_id + 1, 0)
    totals = _count_per_chunk(
        _accounted_ids(items, responses), first_id, last_id, chunk_size
    ).agg(
        F.lit((n_ids + chunk_size - 1) // chunk_size)
        .cast("long")
        .alias("total_chunks"),
        F.count_if(F.col("accounted") == _chunk_length(last_id, chunk_size)).alias(
            "completed_chunks"
        ),
        (n_ids - F.coalesce(F.sum("accounted"), F.lit(0))).alias("remaining_ids"),
    )
    # Use decimal arithmetic so that halfway values round exactly.
    percent = F.try_divide(
        F.col("completed_chunks").cast("decimal(19)") * 100, "total_chunks"
    )
    return totals.select(
        "total_chunks",
        "completed_chunks",
        F.round(percent, 2).cast("double").alias("percent"),
        "remaining_ids",
    )


def audit_jobs(
    jobs: DataFrame, items: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Check each job's id range against the data; ``silent_loss`` flags completed jobs with missing ids.

    A range's count is the difference of two prefix sums, so long or overlapping ranges cost no more than
    short ones.
    """
    boundaries = jobs.select(
        F.col("id").alias("job_id"),
        "status",
        F.greatest(F.col("end_id") - F.col("start_id") + 1, F.lit(0)).alias("expected"),
        F.inline(
            F.array(
                _bitmap_boundary("start_id", inclusive=False, sign=-1),
                _bitmap_boundary("end_id", inclusive=True, sign=1),
            )
        ),
    )
    # Every boundary needs a bitmap word to join to, even if that word has no accounted ids.
    bitmaps = _build_bitmaps(
        _accounted_ids(items, responses).union(
            boundaries.selectExpr("word * 64", "false", "false")
        )
    )
    aggregates = {f"{kind}_before": (F.sum, F.bit_count(kind)) for kind in _KINDS}
    prefix_sums = with_running_aggregates(
        slice_by_value(materialize(bitmaps), "word"), [], ["word"], aggregates
    ).fillna(0)

    def count_in_range(kind: str) -> Column:
        prefix_count = F.col(f"{kind}_before") + F.bit_count(
            F.col(kind).bitwiseAND(F.col("mask"))
        )
        return F.sum(
            F.when(F.col("expected") > 0, F.col("sign") * prefix_count).otherwise(0)
        )

    return (
        boundaries.join(prefix_sums, "word")
        .groupBy("job_id", "status", "expected")
        .agg(
            count_in_range("stored").alias("stored"),
            (F.col("expected") - count_in_range("accounted")).alias("missing"),
        )
        .withColumn(
            "silent_loss", (F.col("status") == "completed") & (F.col("missing") > 0)
        )
    )


def find_missing_items(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requested ids that are not accounted for, with a ``cause`` based on their most successful attempt.

    The cause is ``not_written`` (a valid response is in the log, so no refetch is needed), ``misdirected`` (the feed
    returned a different item), ``unusable`` (a corrupt body, or one without an id) or ``failed``.
    """
    unstored_responses = filter_new_keys(
        responses, items.selectExpr("id AS request_id"), ["request_id"]
    )
    attempts = validate_responses(distinct_responses(unstored_responses))
    cause = F.expr("""
        CASE WHEN any(reason IS NULL AND item.id = request_id) THEN 'not_written'
             WHEN any(reason IS NULL) THEN 'misdirected'
             WHEN any(reason <> 'error') THEN 'unusable'
             ELSE 'failed' END""")
    return (
        attempts.groupBy(F.col("request_id").alias("id"))
        .agg(
            cause.alias("cause"),
            F.count("*").alias("n_attempts"),
            F.max("finished_at").alias("last_attempt_at"),
            F.count_if(F.col("reason") == "empty").alias("n_empty"),
        )
        .filter(F.col("n_empty") == 0)
        .drop("n_empty")
    )


def _accounted_ids(items: DataFrame, responses: DataFrame | None) -> DataFrame:
    stored = items.selectExpr("id", "true AS stored", "true AS accounted")
    if responses is None:
        return stored
    empty_responses = responses.filter(F.col("error").isNull() & is_empty_body())
    return stored.union(empty_responses.selectExpr("request_id", "false", "true"))


def _count_per_chunk(
    ids: DataFrame, first_id: int, last_id: int, chunk_size: int
) -> DataFrame:
    """Count the ``stored`` and ``accounted`` ids in each non-empty chunk."""
    chunked = ids.filter(F.col("id").between(first_id, last_id)).withColumn(
        "start_id", chunk_start(F.col("id"), chunk_size, first_id)
    )
    return (
        _build_bitmaps(chunked, "start_id")
        .groupBy("start_id")
        .agg(*(F.sum(F.bit_count(kind)).alias(kind) for kind in _KINDS))
    )


def _chunk_length(last_id: int, chunk_size: int) -> Column:
    return F.least(last_id - F.col("start_id") + 1, F.lit(chunk_size))


def _build_bitmaps(ids: DataFrame, *group_cols: str) -> DataFrame:
    """Build bitmaps of the ``stored`` and ``accounted`` ids for each ``word``."""
    bitmaps = (
        F.bit_or(F.when(F.col(kind), bitmap_bit_mask("id")).otherwise(0)).alias(kind)
        for kind in _KINDS
    )
    return ids.groupBy(*group_cols, bitmap_word_index("id")).agg(*bitmaps)


def _bitmap_boundary(column: str, inclusive: bool, sign: int) -> Column:
    """Return an id's word index, the mask of lower ids in that word (plus itself if ``inclusive``), and ``sign``."""
    mask = F.expr(f"~shiftleft({-2 if inclusive else -1}L, int({column} & 63))")
    return F.struct(
        bitmap_word_index(column), mask.alias("mask"), F.lit(sign).alias("sign")
    )
