"""DuckDB equivalents of the key term and language queries."""

from itemlake.plans.common_sql import (
    PARENT_CHAINS,
    FIRST_ARRIVALS,
    IS_POST,
    IS_VISIBLE,
    ITEM_TOKENS,
    LANGUAGE_PHRASES,
    MONTH,
    TERM_PHRASES,
    YEAR,
    mentions,
)

_VISIBLE_ITEMS_CTE = f"visible AS (SELECT *, {YEAR} AS year, {MONTH} AS period FROM forum_items WHERE {IS_VISIBLE})"

# The "spoken" CTE has one row per visible item and language; "yearly" has one row per year and language.
_LANGUAGE_MENTIONS_CTE = f"""{_VISIBLE_ITEMS_CTE}, {mentions("visible", LANGUAGE_PHRASES)},
    spoken AS (SELECT DISTINCT * EXCLUDE (place) FROM mentions),
    yearly AS (
        SELECT year, language, count(*) AS n_items, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
        FROM spoken WHERE year IS NOT NULL GROUP BY year, language
    )"""

TERM_FREQUENCY = f"""
WITH {_VISIBLE_ITEMS_CTE}, {mentions("visible", TERM_PHRASES)},
totals AS (SELECT period, count(*) AS total_items FROM visible WHERE period IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(label) FROM phrases)) AS label FROM totals)
SELECT period, label AS term, count(id) AS n_mentions, count(DISTINCT id) AS n_items, total_items,
    n_items / total_items AS frequency
FROM grid LEFT JOIN mentions USING (period, label) GROUP BY period, label, total_items
"""

TERM_BURSTS = f"""
WITH monthly AS ({TERM_FREQUENCY}),
compared AS (
    SELECT now.period, term, now.n_items, now.total_items,
        (sum(past.n_items)::DOUBLE + 0.5) / (sum(past.total_items) + 1) AS usual
    FROM monthly AS now JOIN monthly AS past USING (term)
    WHERE past.period >= now.period - INTERVAL 12 MONTH AND past.period < now.period GROUP BY ALL
)
SELECT period, term, n_items, usual * total_items AS expected_items,
    (n_items - expected_items) / sqrt(expected_items * (1 - usual)) AS surprise
FROM compared WHERE surprise >= 3 AND n_items >= 5
"""

RISING_TERMS = f"""
WITH {_VISIBLE_ITEMS_CTE},
volumes AS (SELECT year, count(*) AS volume FROM visible GROUP BY ALL),
counts AS (
    SELECT year, token, count(*) AS n_items
    FROM (SELECT year, unnest(list_distinct({ITEM_TOKENS})) AS token FROM visible) GROUP BY ALL
),
compared AS (
    SELECT year, token, n_items, coalesce(earlier, 0) AS prev_items, n_items / (prev_items + 1) AS ratio,
        ratio * prev_volume / volume AS growth
    FROM counts JOIN volumes USING (year)
    JOIN (SELECT year + 1 AS year, volume AS prev_volume FROM volumes) USING (year)
    LEFT JOIN (SELECT year + 1 AS year, token, n_items AS earlier FROM counts) USING (year, token)
    WHERE n_items >= 5
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY ratio DESC, token)::INT AS rank,
    token, n_items, prev_items, growth
FROM compared QUALIFY rank <= 20
"""

PHRASE_COUNTS = f"""
WITH {_VISIBLE_ITEMS_CTE}, texts AS (SELECT {ITEM_TOKENS} AS words FROM visible)
SELECT phrase, count(*) AS n
FROM (
    SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS phrase FROM texts
) GROUP BY ALL
"""

VOCABULARY_UPDATE = f"""
WITH {FIRST_ARRIVALS}
SELECT period, token, count(*) AS n_mentions, count(DISTINCT id) AS n_items
FROM (
    SELECT id, {MONTH} AS period, unnest({ITEM_TOKENS}) AS token
    FROM (FROM forum_items UNION ALL FROM new_items) WHERE time IS NOT NULL AND {IS_VISIBLE}
) GROUP BY ALL
"""

SEARCH_ITEMS = f"""
WITH texts AS (SELECT id, {ITEM_TOKENS} AS words FROM forum_items WHERE {IS_VISIBLE}),
corpus AS (SELECT count(*) AS n_items, avg(len(words)) AS mean_length FROM texts),
wanted AS (SELECT DISTINCT label AS term, phrase, unnest(phrase) AS token FROM ({TERM_PHRASES})),
held AS (
    SELECT term, id, list_has_all(words, phrase) AS has_all, len(words) AS length,
        len(list_filter(words, lambda word: word = token)) AS f, count(*) OVER (PARTITION BY term, token) AS n
    FROM wanted JOIN texts ON list_contains(words, token)
),
matches AS (
    SELECT term, id,
        sum(ln(1 + (n_items - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))
            AS relevance
    FROM held, corpus WHERE has_all GROUP BY term, id
)
SELECT term, id, row_number() OVER (PARTITION BY term ORDER BY round(relevance, 6) DESC, id)::INT AS rank, relevance,
    count(*) OVER (PARTITION BY term) AS n_matches
FROM matches QUALIFY rank <= 20
"""

LANGUAGE_POPULARITY = f"""
WITH {_LANGUAGE_MENTIONS_CTE}
SELECT make_date(year, 1, 1) AS period, language, n_items, share,
    rank() OVER (PARTITION BY year ORDER BY n_items DESC)::INT AS rank,
    CASE WHEN year - 1 IN (SELECT year FROM yearly) THEN share - coalesce(earlier, 0) END AS share_change
FROM yearly LEFT JOIN (SELECT year + 1 AS year, language, share AS earlier FROM yearly) USING (year, language)
"""

LANGUAGE_SHARE_FORECAST = f"""
WITH {_LANGUAGE_MENTIONS_CTE},
weights AS (SELECT year, sum(n_items) AS w FROM yearly GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT language) FROM yearly)) AS language FROM weights),
points AS (SELECT language, year AS x, coalesce(share, 0) AS y, w FROM grid LEFT JOIN yearly USING (year, language)),
means AS (SELECT language, sum(w * x) / sum(w) AS mean_x, sum(w * y) / sum(w) AS mean_y FROM points GROUP BY ALL)
SELECT language,
    CASE WHEN count(*) > 1 THEN sum(w * (x - mean_x) * (y - mean_y)) / sum(w * (x - mean_x) ** 2) END AS slope,
    CASE WHEN count(*) > 1 THEN least(greatest(mean_y + slope * (max(x) + 1 - mean_x), 0), 1) END AS forecast
FROM points JOIN means USING (language) GROUP BY language, mean_x, mean_y
"""

LANGUAGE_CO_MENTIONS = f"""
WITH {_LANGUAGE_MENTIONS_CTE}, sized AS (SELECT id, language, count(*) OVER (PARTITION BY language) AS n FROM spoken)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS n_items,
    n_items / (a.n + b.n - n_items) AS jaccard
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.language < b.language GROUP BY a.language, b.language, a.n, b.n
"""

LANGUAGE_POST_SCORES = f"""
WITH {_LANGUAGE_MENTIONS_CTE}
SELECT language, type, count(*) AS n_posts, sum(score)::BIGINT AS total_score, median(score::DOUBLE) AS median_score,
    n_posts / n_of_type AS share_of_type
FROM spoken JOIN (SELECT type, count(*) AS n_of_type FROM visible WHERE {IS_POST} GROUP BY ALL) USING (type)
WHERE {IS_POST} GROUP BY language, type, n_of_type
"""

LANGUAGE_SWITCHES = f"""
WITH {_LANGUAGE_MENTIONS_CTE},
main AS (
    SELECT author, year, language FROM spoken GROUP BY author, year, language
    QUALIFY row_number() OVER (PARTITION BY author, year ORDER BY count(*) DESC, language) = 1
)
SELECT later.year, earlier.language AS from_language, later.language AS to_language, count(*) AS n_authors
FROM main AS earlier JOIN main AS later ON later.author = earlier.author AND later.year = earlier.year + 1 GROUP BY ALL
"""

LANGUAGE_THREAD_REACH = f"""
WITH RECURSIVE {PARENT_CHAINS}, {_LANGUAGE_MENTIONS_CTE},
threads AS (SELECT root_id, language, bool_or(id = root_id) AS in_root FROM spoken JOIN chains USING (id) GROUP BY ALL)
SELECT {YEAR} AS year, language, count(*) AS n_threads, count(*) FILTER (NOT in_root) AS n_replies_only
FROM threads JOIN forum_items ON id = root_id WHERE time IS NOT NULL GROUP BY ALL
"""

LANGUAGE_AUDIENCES = f"""
WITH {_LANGUAGE_MENTIONS_CTE} SELECT language, list(DISTINCT author) AS authors FROM spoken WHERE author IS NOT NULL GROUP BY ALL
"""
