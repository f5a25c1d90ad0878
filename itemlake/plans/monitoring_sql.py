"""DuckDB reference SQL for the coverage, throughput, failure and change queries."""

from itemlake.plans.common_sql import CHUNK, GOOD_RESPONSES, ITEM, PARSE, RESPONSES

# The "ids" CTE lists every id in the feed's range, flagged with is_stored and is_accounted (stored or returned empty).
_IDS = f"""{RESPONSES},
    accounted AS (SELECT id FROM forum_items UNION SELECT request_id FROM responses WHERE status = 'empty'),
    ids AS (
        SELECT *, id IN (SELECT id FROM forum_items) AS is_stored, id IN (FROM accounted) AS is_accounted
        FROM (SELECT min(request_id) AS lo, unnest(range(lo, max(request_id) + 1)) AS id FROM feed_responses)
    )"""

_THROUGHPUT = """
    count(*) FILTER (status = 'ok') AS n_items,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'error') AS n_errors,
    (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS seconds,
    if(seconds > 0, 60 * n_items / seconds, 0) AS items_per_min"""

_NORMALIZED_COLUMNS = "* REPLACE (deleted IS TRUE AS deleted, dead IS TRUE AS dead, if(len(kids) > 0, kids, NULL) AS kids)"
_CHANGED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)"
    for name in sorted(ITEM.split(", "))
)

RESUME_POINT = "SELECT coalesce(max(id), 0) + 1 AS next_id FROM forum_items"

MISSING_RANGES = f"""
WITH {_IDS}
SELECT min(id) AS start_id, max(id) AS end_id, count(*) AS n_ids
FROM (SELECT id, id - row_number() OVER (ORDER BY id) AS run FROM ids WHERE NOT is_accounted) GROUP BY run
"""

CHUNK_COVERAGE = f"""
WITH {_IDS}
SELECT min(id) AS start_id, max(id) AS end_id, count(*) AS expected, count(*) FILTER (is_stored) AS stored,
    count(*) FILTER (NOT is_accounted) AS missing,
    CASE missing WHEN 0 THEN 'completed' WHEN expected THEN 'pending' ELSE 'in_progress' END AS status
FROM ids GROUP BY (id - lo) // 1000
"""

INGEST_PROGRESS = f"""
SELECT count(*) AS total_chunks, count(*) FILTER (status = 'completed') AS completed_chunks,
    ((20000 * completed_chunks + total_chunks) // nullif(2 * total_chunks, 0)) / 100 AS percent,
    coalesce(sum(missing), 0)::BIGINT AS remaining_ids
FROM ({CHUNK_COVERAGE})
"""

COMPLETED_CHUNK_AUDIT = f"""
WITH {_IDS},
counted AS (
    SELECT id AS job_id, status, greatest(end_id - start_id + 1, 0) AS expected,
        (SELECT count(*) FROM forum_items WHERE id BETWEEN start_id AND end_id) AS stored,
        expected - (SELECT count(*) FROM accounted WHERE id BETWEEN start_id AND end_id) AS missing
    FROM job_chunks
)
SELECT *, status = 'completed' AND missing > 0 AS silent_loss FROM counted
"""

LOST_ITEMS = f"""
WITH {_IDS}, {PARSE},
graded AS (
    SELECT *,
        CASE WHEN id = request_id THEN 1 WHEN id <> request_id THEN 2 WHEN status = 'ok' THEN 3 ELSE 4 END AS grade
    FROM parsed WHERE request_id NOT IN (FROM accounted)
)
SELECT request_id AS id, ['not_written', 'misdirected', 'unusable', 'failed'][min(grade)] AS cause,
    count(*) AS n_attempts, max(finished_at) AS last_attempt_at
FROM graded GROUP BY request_id
"""

INGEST_THROUGHPUT = f"WITH {RESPONSES} SELECT {CHUNK} AS start_id, {_THROUGHPUT} FROM responses GROUP BY start_id"

WORKER_THROUGHPUT = f"""
WITH {RESPONSES} SELECT worker_id, count(DISTINCT {CHUNK}) AS n_chunks, {_THROUGHPUT} FROM responses GROUP BY worker_id
"""

FAILURE_RECOVERY = f"""
WITH {RESPONSES}
SELECT response_id, request_id, error,
    lead(if(error IS NULL, response_id, NULL) IGNORE NULLS) OVER attempts AS recovered_by,
    (epoch_us(lead(if(error IS NULL, finished_at, NULL) IGNORE NULLS) OVER attempts) - epoch_us(finished_at)) / 1e6
        AS wait_seconds
FROM responses WINDOW attempts AS (PARTITION BY request_id ORDER BY finished_at, response_id)
QUALIFY error IS NOT NULL
"""

FEED_OUTAGES = f"""
WITH {RESPONSES},
timed AS (SELECT *, floor(epoch_us(finished_at) / 6e7)::BIGINT AS slot FROM responses),
bad AS (SELECT slot, slot - row_number() OVER (ORDER BY slot) AS run FROM timed
        GROUP BY slot HAVING 2 * count(error) >= count(*))
SELECT to_timestamp(min(slot) * 60) AS outage_start, to_timestamp((max(slot) + 1) * 60) AS outage_end,
    count(*) AS n_responses, count(error) AS n_errors, count(DISTINCT request_id) FILTER (error IS NOT NULL) AS n_ids
FROM timed JOIN bad USING (slot) GROUP BY run
"""

PAYLOAD_KEY_CENSUS = f"""
WITH {RESPONSES},
bodies AS (SELECT *, CASE WHEN error IS NULL AND json_valid(payload) THEN payload::JSON END AS body FROM responses),
members AS (SELECT request_id, body, unnest(list_distinct(json_keys(body))) AS json_key FROM bodies),
typed AS (SELECT request_id, json_key, lower(json_type(body, '/' || json_key)) AS kind FROM members)
SELECT json_key,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
        AS json_type,
    count(*) AS n_responses, count(DISTINCT request_id) AS n_ids,
    json_key IN string_split('{ITEM.replace("author", "by")}', ', ') AS known
FROM typed GROUP BY ALL
"""

STORE_DRIFT = f"""
WITH {GOOD_RESPONSES},
s AS (SELECT {_NORMALIZED_COLUMNS} FROM forum_items),
f AS (SELECT {_NORMALIZED_COLUMNS} FROM good
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY finished_at DESC, response_id DESC) = 1)
SELECT id, CASE WHEN f.id IS NULL THEN 'only_stored' WHEN s.id IS NULL THEN 'only_feed' ELSE 'changed' END AS kind,
    if(kind = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    f.score::BIGINT - s.score AS score_change
FROM s FULL JOIN f USING (id) WHERE changed_columns IS DISTINCT FROM ''
"""

ITEM_VERSION_HISTORY = f"""
WITH {GOOD_RESPONSES},
marked AS (
    SELECT *, ({ITEM}) IS DISTINCT FROM lag(({ITEM})) OVER (PARTITION BY id ORDER BY finished_at, response_id) AS begins
    FROM good
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY finished_at, response_id)::INT AS version FROM marked
)
SELECT id, version, min(finished_at) AS valid_from,
    lead(min(finished_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS n_responses, title, score, deleted, dead
FROM numbered GROUP BY id, version, title, score, deleted, dead
"""

HOURLY_LATENCIES = f"""
WITH {RESPONSES}
SELECT to_timestamp(floor(epoch_us(finished_at) / 36e8) * 3600), list(epoch_us(finished_at) - epoch_us(started_at))
FROM responses GROUP BY ALL
"""
