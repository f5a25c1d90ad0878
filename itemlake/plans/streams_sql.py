"""DuckDB queries for the expected final output of the streaming jobs, independent of micro-batch boundaries."""

from itemlake.plans.common_sql import (
    CHUNK,
    FIRST_ARRIVALS,
    GOOD_RESPONSES,
    IS_POST,
    IS_VISIBLE,
    ITEM_OUT,
    LAST_ARRIVALS,
    MONTH,
    RESPONSES,
    STORE_WITH_ADDED,
    TERM_PHRASES,
    added_items_cte,
    mentions,
)

STREAM_ITEMS = f"""
WITH {RESPONSES}
SELECT response_id, request_id, status, if(status = 'ok', payload, NULL) AS payload, error FROM responses
WHERE request_id > (SELECT coalesce(max(id), 0) FROM forum_items)
"""

STREAM_TO_TABLE = f"""
WITH {GOOD_RESPONSES}, {added_items_cte(order="request_id, finished_at, response_id")} {STORE_WITH_ADDED}
"""

STREAM_REFRESH_ITEMS = f"""
WITH {GOOD_RESPONSES}
SELECT {ITEM_OUT}, finished_at AS fetched_at FROM good
QUALIFY row_number() OVER (PARTITION BY id ORDER BY finished_at DESC, response_id DESC) = 1
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSES}
SELECT to_timestamp(floor(epoch_us(finished_at) / 3e8) * 300) AS window_start, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'empty') AS n_empty, count(error) AS n_errors, n_errors / count(*) AS error_rate,
    n_ok / 5 AS items_per_min
FROM responses GROUP BY window_start
"""

STREAM_CHUNK_PROGRESS = f"""
WITH ids AS (SELECT request_id, min(finished_at) FILTER (error IS NULL) AS answered_at FROM feed_responses GROUP BY ALL)
SELECT {CHUNK} AS start_id, count(answered_at) AS n_answered, count(*) - n_answered AS n_failing,
    CASE WHEN n_answered = 1000 THEN max(answered_at) END AS completed_at
FROM ids GROUP BY start_id
"""

STREAM_WORKER_SESSIONS = f"""
WITH {RESPONSES},
marked AS (
    SELECT *, finished_at > lag(finished_at) OVER (PARTITION BY worker_id ORDER BY finished_at) + INTERVAL 15 MINUTE
        AS resumes
    FROM responses
),
numbered AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY worker_id ORDER BY finished_at) AS run FROM marked)
SELECT worker_id, min(finished_at) AS run_start, max(finished_at) AS run_end, count(*) AS n_responses,
    count(error) AS n_errors
FROM numbered GROUP BY worker_id, run
"""

STREAM_TERM_COUNTS = f"""
WITH {FIRST_ARRIVALS}, {mentions("first_arrivals", TERM_PHRASES)}
SELECT {MONTH} AS period, label AS term, count(*) AS n_mentions, count(DISTINCT id) AS n_items
FROM mentions WHERE time IS NOT NULL AND {IS_VISIBLE} GROUP BY ALL
"""

STREAM_USER_SCORES = f"""
WITH {LAST_ARRIVALS}
SELECT author, sum(score)::BIGINT AS total_score, count(*) AS n_posts
FROM last_arrivals WHERE {IS_POST} AND author IS NOT NULL GROUP BY ALL
"""

STREAM_REPLY_PAIRS = f"""
WITH {FIRST_ARRIVALS}
SELECT reply.id AS reply_id, known.id AS parent_id, reply.author AS reply_author, known.author AS parent_author,
    reply.time - known.time AS delay_seconds
FROM new_items AS reply JOIN (FROM forum_items UNION ALL FROM new_items) AS known ON known.id = reply.parent
"""
