"""DuckDB reference SQL for the thread and reply graph queries."""

from itemlake.plans.common_sql import PARENT_CHAINS, IS_VISIBLE, YEAR

THREAD_ROOTS = f"""
WITH RECURSIVE {PARENT_CHAINS}
SELECT id, root_id, depth, coalesce(state, 'cyclic') AS state FROM forum_items LEFT JOIN chains USING (id)
"""

THREAD_SUMMARY = f"""
WITH RECURSIVE {PARENT_CHAINS},
replies AS (
    SELECT root_id, depth, author, time, count(*) OVER (PARTITION BY root_id, depth) AS width
    FROM chains JOIN forum_items USING (id) WHERE depth > 0
)
SELECT root.id AS root_id, count(depth) AS n_replies, coalesce(max(depth), 0) AS max_depth,
    coalesce(max(width), 0) AS max_width, count(DISTINCT replies.author) AS n_participants,
    max(replies.time) - root.time AS lifetime_seconds
FROM forum_items AS root LEFT JOIN replies ON replies.root_id = root.id
WHERE type IN ('story', 'poll') AND parent IS NULL GROUP BY root.id, root.time
"""

THREAD_OUTLINE = """
WITH RECURSIVE outline AS (
    SELECT id AS watched_id, id, kids, 0 AS depth, []::BIGINT[] AS path
    FROM forum_items WHERE id IN (SELECT item_id FROM watched_ids)
    UNION ALL
    SELECT watched_id, child.id, child.kids, depth + 1,
        path || [coalesce(list_position(outline.kids, child.id), 2147483647), child.id]
    FROM outline JOIN forum_items AS child ON child.parent = outline.id AND child.id <> watched_id
)
SELECT watched_id, id, depth, row_number() OVER (PARTITION BY watched_id ORDER BY path) - 1 AS position FROM outline
"""

DESCENDANT_RECOUNT = f"""
WITH RECURSIVE below AS (
    SELECT id AS reply_id, {IS_VISIBLE} AS visible, parent AS id FROM forum_items
    UNION
    SELECT reply_id, visible, parent FROM below JOIN forum_items USING (id)
)
SELECT item.id, count(reply_id) AS n_below, count(*) FILTER (visible) AS n_visible, descendants - n_visible AS gap
FROM forum_items AS item LEFT JOIN below ON below.id = item.id AND reply_id <> item.id GROUP BY item.id, descendants
"""

FIRST_REPLY_DELAY = f"""
WITH stories AS (
    SELECT {YEAR} AS year, (
        SELECT min(reply.time) FROM forum_items AS reply
        WHERE reply.type = 'comment' AND reply.parent = story.id AND reply.time >= story.time
    ) - time AS delay
    FROM forum_items AS story WHERE type = 'story' AND time IS NOT NULL AND {IS_VISIBLE}
)
SELECT year, count(*) AS n_stories, count(delay) AS n_answered, count(*) FILTER (delay <= 3600) AS n_within_hour,
    median(delay::DOUBLE) AS median_delay
FROM stories GROUP BY ALL
"""

REPLY_GRAPH = """
WITH edges AS (
    SELECT reply.author AS from_author, above.author AS to_author, count(*) AS n_replies,
        min(reply.time) AS first_time, max(reply.time) AS last_time
    FROM forum_items AS reply JOIN forum_items AS above ON reply.parent = above.id AND reply.author <> above.author
    GROUP BY ALL
)
SELECT edges.*, coalesce(back.n_replies, 0) AS n_back
FROM edges LEFT JOIN edges AS back ON back.from_author = edges.to_author AND back.to_author = edges.from_author
"""

USER_CIRCLES = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({REPLY_GRAPH}) WHERE n_back > 0),
reached AS (
    SELECT from_author AS author, from_author AS other FROM links
    UNION
    SELECT author, to_author FROM reached JOIN links ON from_author = other
)
SELECT author, min(other) AS circle, count(*) AS circle_size FROM reached GROUP BY ALL
"""
