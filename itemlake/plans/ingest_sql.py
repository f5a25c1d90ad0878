"""DuckDB reference SQL for the parsing, download and load queries."""

from itemlake.plans.common_sql import (
    DECODED_LEGACY,
    FIRST_ARRIVALS,
    GOOD_RESPONSES,
    IS_POST,
    IS_VISIBLE,
    ITEM,
    ITEM_OUT,
    LANGUAGE_PHRASES,
    LAST_ARRIVALS,
    RESPONSES,
    STORE_WITH_ADDED,
    YEAR,
    added_items_cte,
    mentions,
)

_EARLIEST_PER_ID = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY finished_at, response_id) = 1"
)

FETCH_ITEMS = f"""
WITH {RESPONSES}
SELECT request_id, status, if(status = 'ok', payload, NULL) AS payload, error FROM responses
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at, response_id) = 1
"""

PARSE_ITEMS = f"""
WITH {GOOD_RESPONSES}
SELECT response_id, {ITEM_OUT}, if(reason = 'corrupt', payload, NULL) AS corrupt_record FROM parsed WHERE status = 'ok'
"""

VALID_ITEMS = f"WITH {GOOD_RESPONSES} SELECT response_id, request_id, reason, id AS item_id FROM parsed"

BULK_DOWNLOAD = f"WITH {GOOD_RESPONSES} SELECT {ITEM_OUT} FROM good {_EARLIEST_PER_ID}"

RESUME_DOWNLOAD = f"""
WITH {GOOD_RESPONSES},
open_jobs AS (
    SELECT start_id, end_id FROM job_chunks
    WHERE status = 'pending'
       OR status = 'in_progress' AND updated_at < (SELECT max(updated_at) FROM job_chunks) - INTERVAL 15 MINUTE
),
{added_items_cte("EXISTS (FROM open_jobs WHERE request_id BETWEEN start_id AND end_id)")}
{STORE_WITH_ADDED}
"""

RELOAD_ITEMS = f"""
WITH {GOOD_RESPONSES},
answers AS (
    FROM parsed QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at DESC, response_id DESC) = 1
)
SELECT {ITEM_OUT} FROM answers WHERE reason IS NULL {_EARLIEST_PER_ID}
"""

CATCH_UP_DOWNLOAD = f"""
WITH {GOOD_RESPONSES}, {added_items_cte("request_id > (SELECT coalesce(max(id), 0) FROM forum_items)")}
SELECT {ITEM_OUT} FROM added
"""

BACKFILL_GAPS = f"""
WITH {GOOD_RESPONSES},
holes AS (SELECT unnest(range(1, max(id) + 1)) AS id FROM forum_items EXCEPT SELECT id FROM forum_items),
{added_items_cte("request_id IN (FROM holes)")}
SELECT {ITEM_OUT} FROM added
"""

FEED_TO_REPORTS = f"""
WITH {GOOD_RESPONSES},
items AS (SELECT {ITEM}, {YEAR} AS year FROM (FROM good {_EARLIEST_PER_ID}) WHERE time IS NOT NULL AND {IS_VISIBLE}),
{mentions("items", LANGUAGE_PHRASES)},
languages AS (SELECT year, language, count(DISTINCT id) AS n FROM mentions GROUP BY ALL),
authors AS (SELECT year, author, sum(score) AS n FROM items WHERE {IS_POST} AND author IS NOT NULL GROUP BY ALL)
FROM (SELECT year, count(*) AS n_items FROM items GROUP BY ALL)
LEFT JOIN (SELECT year, first(language ORDER BY n DESC, language) AS top_language FROM languages GROUP BY ALL)
    USING (year)
LEFT JOIN (SELECT year, first(id ORDER BY score DESC, id) AS top_post_id FROM items WHERE {IS_POST} GROUP BY ALL)
    USING (year)
LEFT JOIN (SELECT year, first(author ORDER BY n DESC, author) AS top_author FROM authors GROUP BY ALL) USING (year)
"""

FIRST_PER_ID = (
    f"WITH {FIRST_ARRIVALS} SELECT arrival_id, batch_id, {ITEM_OUT} FROM first_arrivals"
)

NEW_ITEMS = f"{FIRST_PER_ID} ANTI JOIN forum_items USING (id)"

APPEND_NEW_ITEMS = (
    f"WITH {FIRST_ARRIVALS}, added AS (FROM new_items) {STORE_WITH_ADDED}"
)

REFRESH_ITEMS = f"""
WITH {LAST_ARRIVALS}, differing AS (FROM last_arrivals EXCEPT FROM forum_items)
SELECT {ITEM_OUT}, if(id IN (SELECT id FROM forum_items), 'updated', 'inserted') AS action FROM differing
UNION ALL
SELECT {ITEM_OUT}, 'unchanged' FROM forum_items ANTI JOIN differing USING (id)
"""

MERGE_LEGACY_STORE = f"""
WITH {DECODED_LEGACY}
SELECT {ITEM_OUT}, 'store' AS origin FROM (SELECT * REPLACE (if(len(kids) > 0, kids, NULL) AS kids) FROM forum_items)
UNION ALL
SELECT {ITEM_OUT}, 'legacy' FROM legacy ANTI JOIN forum_items USING (id)
"""

QUEUED_DOWNLOAD = f"""
WITH {GOOD_RESPONSES},
answers AS (FROM parsed QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at, response_id) = 1),
stored AS (SELECT id, min(request_id) AS request_id FROM answers WHERE reason IS NULL GROUP BY id),
starts AS (
    SELECT unnest(range(min(request_id), max(request_id) + 1, 1000)) AS start_id, max(request_id) AS last_id
    FROM responses
),
jobs AS (
    SELECT start_id, least(start_id + 999, last_id) AS end_id, ntile(2) OVER (ORDER BY start_id) = 1 AS early
    FROM starts
)
SELECT start_id, end_id, if(early, 'completed', 'pending') AS status_at_stop,
    (SELECT count(*) FROM answers WHERE reason IS NULL AND request_id BETWEEN start_id AND end_id) AS n_good,
    (SELECT count(*) FROM stored
     WHERE id BETWEEN start_id AND end_id AND request_id <= (SELECT max(end_id) FROM jobs WHERE early)
    ) AS stored_at_stop,
    (SELECT count(*) FROM stored WHERE id BETWEEN start_id AND end_id) AS stored_at_end
FROM jobs
"""

DOWNLOAD_TO_SQL = f"""
WITH {GOOD_RESPONSES},
halfway AS (SELECT min(request_id) + ((max(request_id) - min(request_id)) // 2000 + 1) * 1000 AS stop_id FROM responses)
SELECT {ITEM_OUT}, request_id < stop_id AS at_stop FROM good, halfway
QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id, finished_at, response_id) = 1
"""

DOWNLOAD_THREADS = f"""
WITH RECURSIVE {GOOD_RESPONSES},
answers AS MATERIALIZED (SELECT {ITEM} FROM good WHERE id = request_id {_EARLIEST_PER_ID}),
reached(id, depth) USING KEY (id) AS (
    SELECT DISTINCT item_id, 0 FROM watched_ids WHERE item_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT kid, depth + 1 FROM (SELECT unnest(kids) AS kid, depth FROM reached JOIN answers USING (id))
    WHERE kid NOT IN (SELECT id FROM recurring.reached)
)
SELECT {ITEM_OUT}, depth FROM answers JOIN reached USING (id)
"""
