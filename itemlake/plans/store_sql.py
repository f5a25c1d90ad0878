"""DuckDB reference SQL for the item store queries."""

from itemlake.plans.common_sql import ITEM_OUT

STORY_CHILDREN = f"SELECT {ITEM_OUT} FROM forum_items WHERE id IN (SELECT unnest(kids) FROM forum_items WHERE id = 363)"

CHILDREN_BY_KIDS = f"""
SELECT {ITEM_OUT} FROM forum_items
WHERE id IN (SELECT unnest(kids) FROM forum_items WHERE id IN (SELECT item_id FROM watched_ids))
"""

CHILDREN_BY_PARENT = f"SELECT {ITEM_OUT} FROM forum_items WHERE parent IN (SELECT item_id FROM watched_ids)"

LOOKUP_ITEMS = f"""
SELECT {ITEM_OUT}, kids IS NOT NULL AS has_kids FROM forum_items WHERE id IN (SELECT item_id FROM watched_ids)
"""

CHILD_EDGES = """
SELECT id AS parent_id, (generate_subscripts(kids, 1) - 1)::INT AS position, unnest(kids) AS child_id FROM forum_items
"""

DEFAULT_FLAGS = f"""
SELECT * REPLACE (deleted IS TRUE AS deleted, dead IS TRUE AS dead) FROM (SELECT {ITEM_OUT} FROM forum_items)
"""

NEXT_ITEMS = f"""
SELECT {ITEM_OUT}, row_number() OVER (ORDER BY id)::INT AS position FROM forum_items WHERE id > 6 ORDER BY id LIMIT 500
"""

READ_ITEMS = f"""
SELECT {ITEM_OUT} FROM forum_items
WHERE id >= (SELECT min(id) + (max(id) - min(id)) // 4 FROM forum_items)
  AND id <= (SELECT min(id) + (max(id) - min(id)) // 2 FROM forum_items)
"""

LINK_AUDIT = f"""
WITH listed AS (SELECT parent_id, child_id, count(*) AS n FROM ({CHILD_EDGES}) WHERE child_id IS NOT NULL GROUP BY ALL),
links AS (SELECT parent_id, child_id FROM listed UNION SELECT parent, id FROM forum_items WHERE parent IS NOT NULL)
SELECT parent_id, child_id,
    CASE WHEN child.id IS NULL THEN 'child_missing' WHEN above.id IS NULL THEN 'parent_missing'
         WHEN child.parent IS DISTINCT FROM parent_id THEN 'other_parent'
         WHEN n IS NULL THEN 'not_listed' WHEN n > 1 THEN 'listed_twice' END AS problem
FROM links LEFT JOIN listed USING (parent_id, child_id)
LEFT JOIN forum_items AS child ON child.id = child_id
LEFT JOIN forum_items AS above ON above.id = parent_id
WHERE problem IS NOT NULL
"""

REBUILD_KIDS = f"""
WITH kept AS (
    SELECT parent_id, child_id, min(position) AS position
    FROM ({CHILD_EDGES}) LEFT JOIN forum_items ON id = child_id
    WHERE child_id IS NOT NULL AND (id IS NULL OR parent = parent_id) GROUP BY ALL
),
appended AS (SELECT parent, id, NULL FROM forum_items ANTI JOIN kept ON parent = parent_id AND id = child_id),
lists AS (
    SELECT parent_id AS id, list(child_id ORDER BY position NULLS LAST, child_id) AS repaired, count(position) AS n_kept
    FROM (FROM kept UNION ALL FROM appended) GROUP BY ALL
)
SELECT id, to_json(repaired)::VARCHAR AS kids, coalesce(len(repaired) - n_kept, 0) AS n_added,
    coalesce(len(forum_items.kids), 0) - coalesce(n_kept, 0) AS n_removed
FROM forum_items LEFT JOIN lists USING (id)
"""


def _escape_column(column: str) -> str:
    for char_code, replacement in {
        0: "",
        92: r"\\",
        9: r"\t",
        10: r"\n",
        13: r"\r",
    }.items():
        column = f"replace({column}, chr({char_code}), '{replacement}')"
    return column


EXPORT_SQL_DUMP = rf"""
SELECT id, array_to_string([coalesce(field, '\N') FOR field IN [
    id::VARCHAR, {_escape_column("type")}, {_escape_column("author")}, time::VARCHAR, {_escape_column("text")}, {_escape_column("url")},
    {_escape_column("title")}, score::VARCHAR, descendants::VARCHAR, parent::VARCHAR,
    if(len(kids) > 0, to_json(kids)::VARCHAR, NULL), left(deleted::VARCHAR, 1), left(dead::VARCHAR, 1)
]], chr(9)) AS line
FROM forum_items
"""
