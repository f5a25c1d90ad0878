"""Thread reconstruction from the ``parent`` links of stored items, including deleted and dead items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.items import is_visible
from itemlake.operators import forest
from itemlake.operators.links import listed_links
from itemlake.operators.ordering import with_running_aggregates, slice_by_sample
from itemlake.scratch import materialize

DISCUSSION_TYPES = ("story", "poll")


def thread_roots(items: DataFrame) -> DataFrame:
    """Resolve each item's ``root_id``, ``depth`` and ``state``.

    The state is ``rooted``, ``orphaned`` if the root's parent is not stored, or ``cyclic`` if the parent chain leads
    into a cycle, in which case the root and depth are null.
    """
    nodes = _stored_links(items).select(
        "id",
        "up",
        F.lit(1).alias("depth"),
        F.when(F.col("parent").isNull(), "rooted").otherwise("orphaned").alias("state"),
    )
    resolved = forest.find_roots(nodes, weights=["depth"], inherit=["state"])
    return resolved.withColumnRenamed("root", "root_id").fillna("cyclic", ["state"])


def recount_descendants(items: DataFrame) -> DataFrame:
    """Count each item's stored and visible descendants; ``gap`` is the feed's count minus the visible count."""
    visible_flag = is_visible().cast("long")
    nodes = items.select(
        "id",
        F.col("parent").alias("up"),
        F.lit(1).alias("n_all"),
        visible_flag.alias("n_visible"),
    )
    subtree_counts = items.join(
        forest.subtree_sums(nodes, ["n_all", "n_visible"]), "id"
    )
    n_visible = F.col("n_visible") - visible_flag
    return subtree_counts.select(
        "id",
        (F.col("n_all") - 1).alias("n_below"),
        n_visible.alias("n_visible"),
        (F.col("descendants") - n_visible).alias("gap"),
    )


def summarize_threads(items: DataFrame) -> DataFrame:
    """Compute reply count, maximum depth and width, participant count and lifetime for each story and poll thread."""
    replies = (
        thread_roots(items)
        .filter(F.col("depth") > 0)
        .join(items.select("id", "author", "time"), "id")
    )
    # Grouping sets aggregate by depth and by author in one pass; the per-author rows have a null depth.
    grouped = replies.groupingSets(
        [["root_id", "depth"], ["root_id", "author"]], "root_id", "depth", "author"
    ).agg(F.count("*").alias("n"), F.max("time").alias("last_time"))
    width = F.when(F.col("depth").isNotNull(), F.col("n"))
    thread_stats = grouped.groupBy("root_id").agg(
        F.sum(width).alias("n_replies"),
        F.max("depth").alias("max_depth"),
        F.max(width).alias("max_width"),
        F.count("author").alias("n_participants"),
        F.max("last_time").alias("last_time"),
    )
    roots = items.filter(
        F.col("type").isin(*DISCUSSION_TYPES) & F.col("parent").isNull()
    )
    metric_cols = ["n_replies", "max_depth", "max_width", "n_participants"]
    return (
        roots.select(F.col("id").alias("root_id"), "time")
        .join(thread_stats, "root_id", "left")
        .fillna(0, metric_cols)
        .select(
            "root_id",
            *metric_cols,
            F.try_subtract("last_time", "time").alias("lifetime_seconds")
        )
    )


def outline_threads(items: DataFrame, watched_ids: DataFrame) -> DataFrame:
    """Return each watched item's subtree, with every node's ``depth`` and pre-order ``position``.

    Siblings follow their parent's ``kids`` order, with unlisted ones last by id. An item's position is its parent's
    plus one plus the subtree sizes of its preceding siblings, so no thread is sorted or traversed as a whole.
    """
    members = materialize(_thread_members(items, watched_ids))
    # Build a separate tree per watched item, which also breaks any cycle through that item.
    nodes = members.select(
        F.struct("watched_id", "id").alias("id"),
        F.when(
            F.col("id") != F.col("watched_id"),
            F.struct("watched_id", F.col("up").alias("id")),
        ).alias("up"),
        F.col("place").isNull().alias("unlisted"),
        "place",
    )
    subtree_sizes = nodes.join(
        forest.subtree_sums(nodes.withColumn("size", F.lit(1)), ["size"]), "id"
    )
    order_by = ["unlisted", "place", "id"]
    siblings = with_running_aggregates(
        slice_by_sample(subtree_sizes, "up", *order_by),
        ["up"],
        order_by,
        {"skipped": (F.sum, F.col("size"))},
    )
    offsets = siblings.select(
        "id",
        "up",
        F.lit(1).alias("depth"),
        (F.coalesce("skipped", F.lit(0)) + 1).alias("position"),
    )
    return forest.find_roots(offsets, weights=["depth", "position"]).select(
        "id.watched_id", "id.id", "depth", "position"
    )


def _thread_members(items: DataFrame, watched_ids: DataFrame) -> DataFrame:
    """Return one row per watched item and subtree node, with its parent (``up``) and ``kids`` position (``place``)."""
    watched = watched_ids.toDF("id").distinct().withColumn("watched", F.lit(True))
    # Detach watched items from their parents, so each item's root is its nearest watched ancestor.
    links = _stored_links(items).join(watched, "id", "left")
    detached = links.withColumn("up", F.when(F.col("watched").isNull(), F.col("up")))
    members = (
        forest.find_roots(detached, inherit=["watched"])
        .filter("watched")
        .selectExpr("id", "root AS nearest")
    )
    nodes = materialize(members.join(items.selectExpr("id", "parent AS up"), "id"))
    # The watched items form their own forest, which gives each item's remaining watched ancestors.
    parent_lookup = nodes.select(
        F.col("id").alias("up"), F.col("nearest").alias("next_watched")
    )
    watched_nodes = nodes.filter(F.col("id") == F.col("nearest")).join(
        parent_lookup, "up", "left"
    )
    watched_ancestors = forest.ancestor_pairs(
        watched_nodes.select("id", F.col("next_watched").alias("up"))
    )
    sibling_positions = listed_links(items).selectExpr(
        "parent_id AS up", "child_id AS id", "position AS place"
    )
    return (
        nodes.join(sibling_positions, ["up", "id"], "left")
        .join(
            watched_ancestors.selectExpr("id AS nearest", "ancestor AS watched_id"),
            "nearest",
        )
        .select("watched_id", "id", "up", "place")
    )


def _stored_links(items: DataFrame) -> DataFrame:
    """Return ``id``, ``parent`` and ``up``, which is the parent id if the parent is stored and null otherwise."""
    stored_ids = items.select(F.col("id").alias("up"))
    replies = items.select("id", "parent").filter(F.col("parent").isNotNull())
    roots = items.select("id", "parent", F.col("parent").alias("up")).filter(
        F.col("parent").isNull()
    )
    return replies.join(stored_ids, F.col("parent") == F.col("up"), "left").union(roots)
