"""Incremental analytics over a stream of parsed items.

The state of these jobs grows with the forum, so it is kept in lake tables bucketed by id rather than in Spark's
state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemlake.functions.items import is_post, is_visible
from itemlake.jobs.derive import add_to_totals, update_term_counts
from itemlake.operators.changes import first_arrivals, last_arrivals
from itemlake.schemas import FLAG, INT, LONG, TEXT, schema
from itemlake.sources.commit import CommitMarker
from itemlake.sources.lake import Lake
from itemlake.sources.table import Table
from itemlake.streaming.batches import start_job

AUTHOR_BUCKETS = 32


def track_term_counts(
    incoming: DataFrame, lake: Lake, key_terms: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``term_counts`` from the first record received for each id.

    These records are stored in ``counted_items`` to prevent double counting and to backfill terms added later.
    """
    counted_schema = schema(
        id=LONG, time=LONG, title=TEXT, text=TEXT, deleted=FLAG, dead=FLAG
    )
    counted_table = lake.table_by_id("counted_items", counted_schema)

    def write_batch(batch_df: DataFrame, _: CommitMarker) -> None:
        counted_table.insert_absent(first_arrivals(batch_df))
        update_term_counts(lake, counted_table, key_terms)

    return start_job(
        incoming.select("arrival_id", *counted_table.columns.names),
        lake,
        "term_counts",
        write_batch,
        every,
    )


def author_scores(lake: Lake) -> DataFrame:
    """Return the totals maintained by :func:`track_author_scores` for authors with at least one visible post."""
    return _author_scores_table(lake).read().filter(F.col("n_posts") > 0)


def track_author_scores(
    incoming: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each author's total score as posts are re-scored, marked dead or deleted, in any arrival order.

    ``post_credits`` stores the author and score of each item's latest version. A newer version retracts that
    contribution and adds its own, so the cost of a batch does not depend on how many posts an author has.
    """
    credits_table = lake.table_by_id(
        "post_credits", schema(id=LONG, arrival_id=LONG, author=TEXT, score=INT)
    )

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        old_df = credits_table.read_matching(batch_df).select(
            "id", F.struct("arrival_id", "author", "score").alias("old")
        )
        is_newer = F.col("old").isNull() | (
            F.col("arrival_id") > F.col("old.arrival_id")
        )
        updates_df = last_arrivals(batch_df).join(old_df, "id", "left").filter(is_newer)
        deltas_df = (
            updates_df.selectExpr(
                "stack(2, author, score, 1L, old.author, old.score, -1L) AS (author, score, sign)"
            )
            .filter(F.col("author").isNotNull())
            .groupBy("author")
            .agg(
                F.sum(F.col("sign") * F.col("score")).alias("total_score"),
                F.sum("sign").alias("n_posts"),
            )
        )
        # Write totals first: after a failure between the writes, the replay skips them and still reads the old credits.
        add_to_totals(_author_scores_table(lake), deltas_df, marker)
        credits_table.upsert(updates_df, marker)

    author_col = F.when(is_post() & is_visible(), F.col("author")).alias("author")
    return start_job(
        incoming.select("id", "arrival_id", author_col, "score"),
        lake,
        "author_scores",
        write_batch,
        every,
    )


def reply_pairs_table(lake: Lake) -> Table:
    pairs_schema = schema(
        reply_id=LONG,
        parent_id=LONG,
        reply_author=TEXT,
        parent_author=TEXT,
        delay_seconds=LONG,
    )
    return lake.table("reply_pairs", pairs_schema)


def pair_replies(
    incoming: DataFrame, lake: Lake, stored: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join each new item to its parent and append the pair to ``reply_pairs``, however late the parent arrives.

    ``known_items`` is seeded with ``stored``, the items that predate the stream. ``earlier_replies`` persists streamed
    replies across restarts, keyed by parent. Each pair is emitted by the batch containing the later of its two items,
    using a lookup in one of these tables.
    """
    pairs_table = reply_pairs_table(lake)
    known_table = lake.table_by_id(
        "known_items", schema(id=LONG, parent=LONG, author=TEXT, time=LONG)
    )
    replies_table = lake.table_by_id(
        "earlier_replies", schema(parent=LONG, id=LONG, author=TEXT, time=LONG)
    )
    # Pre-existing items are only used as parents.
    known_table.append(
        stored.withColumn("parent", F.lit(None)), CommitMarker("stored", 0)
    )

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        new_df = known_table.insert_absent(first_arrivals(batch_df), marker)
        parents_df = known_table.read_near(new_df.selectExpr("parent AS id"))
        pending_df = replies_table.read_near(new_df.selectExpr("id AS parent"))
        pairs_table.append(
            _join_replies_to_parents(new_df, parents_df).union(
                _join_replies_to_parents(pending_df, new_df)
            ),
            marker,
        )
        replies_table.append(new_df.filter(F.col("parent").isNotNull()), marker)

    return start_job(
        incoming.select("arrival_id", *known_table.columns.names),
        lake,
        "reply_pairs",
        write_batch,
        every,
    )


def _author_scores_table(lake: Lake) -> Table:
    scores_schema = schema(author=TEXT, total_score=LONG, n_posts=LONG)
    return lake.table(
        "author_scores",
        scores_schema,
        ["author"],
        place="crc32(author)",
        bucket_size=2**32 // AUTHOR_BUCKETS,
    )


def _join_replies_to_parents(replies_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    return (
        replies_df.selectExpr(
            "id AS reply_id",
            "parent AS parent_id",
            "author AS reply_author",
            "time AS reply_time",
        )
        .join(
            parents_df.selectExpr(
                "id AS parent_id", "author AS parent_author", "time AS parent_time"
            ),
            "parent_id",
        )
        .withColumn("delay_seconds", F.try_subtract("reply_time", "parent_time"))
    )
