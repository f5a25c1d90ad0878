"""DuckDB reference SQL for the post, host and author queries."""

from itemlake.plans.common_sql import IS_POST, IS_VISIBLE, MONTH, YEAR

_HOST_EXPR = r"nullif(regexp_extract(lower(url), '^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)', 1), '')"
_POSTS_CTE = f"posts AS (SELECT *, {YEAR} AS year, {_HOST_EXPR} AS host FROM forum_items WHERE {IS_POST})"

_CATEGORIZED_CTE = f"""{_POSTS_CTE},
    categorized AS (
        SELECT *, coalesce((
            SELECT arg_min(category, rule_id) FROM category_rules WHERE CASE field
                WHEN 'title' THEN starts_with(lower(title), lower(pattern))
                WHEN 'type' THEN lower(type) = lower(pattern)
                WHEN 'host' THEN host = lower(pattern) OR ends_with(host, '.' || lower(pattern)) END
        ), type) AS category
        FROM posts
    )"""

_YEARLY_SCORES_CTE = f"""{_POSTS_CTE},
    yearly AS (
        SELECT year, author, sum(score)::BIGINT AS points FROM posts
        WHERE year IS NOT NULL AND author IS NOT NULL GROUP BY ALL
    )"""

TOP_POSTS = f"""
SELECT id, row_number() OVER (ORDER BY score DESC, id)::INT AS rank, type, author, title, url, score
FROM forum_items WHERE {IS_POST} QUALIFY rank <= 100
"""

TOP_POSTS_BY_MONTH = f"""
SELECT {MONTH} AS period, row_number() OVER (PARTITION BY period ORDER BY score DESC, id)::INT AS rank,
    id, type, author, title, url, score
FROM forum_items WHERE {IS_POST} AND time IS NOT NULL QUALIFY rank <= 10
"""

TOP_POST_CATEGORIES = f"""
WITH {_CATEGORIZED_CTE}
SELECT category, count(*) AS n_posts, count(*) / sum(count(*)) OVER () AS share, sum(score)::BIGINT AS total_score,
    avg(score) AS avg_score, sum(coalesce(descendants, 0))::BIGINT AS total_descendants
FROM (FROM categorized ORDER BY score DESC, id LIMIT 100) GROUP BY category
"""

CATEGORY_TRENDS = f"""
WITH {_CATEGORIZED_CTE},
placed AS (
    SELECT year, category, count(*) OVER (PARTITION BY year) AS in_year,
        row_number() OVER (PARTITION BY year ORDER BY score DESC, id) AS place
    FROM categorized WHERE year IS NOT NULL
)
SELECT year, category, count(*) AS n_posts, count(*) FILTER (place <= ceil(in_year / 10)) AS n_top,
    (n_top / n_posts) / (ceil(in_year / 10) / in_year) AS lift
FROM placed GROUP BY year, category, in_year
"""

HOST_LEADERBOARD = f"""
WITH {_POSTS_CTE}
SELECT host, rank() OVER (ORDER BY sum(score) DESC) AS rank, count(*) AS n_posts, count(DISTINCT author) AS n_authors,
    sum(score)::BIGINT AS total_score, first(id ORDER BY score DESC, id) AS best_post_id
FROM posts WHERE host IS NOT NULL GROUP BY host
"""

USER_INFLUENCE = f"""
SELECT author, row_number() OVER (ORDER BY sum(score) DESC, author)::INT AS rank, sum(score)::BIGINT AS total_score,
    count(*) AS n_posts, max(score) AS best_score
FROM forum_items WHERE {IS_POST} AND author IS NOT NULL GROUP BY author QUALIFY rank <= 100
"""

USER_INFLUENCE_BY_YEAR = f"""
WITH {_YEARLY_SCORES_CTE}, years AS (SELECT DISTINCT year FROM yearly)
SELECT years.year, row_number() OVER (PARTITION BY years.year ORDER BY sum(points) DESC, author)::INT AS rank, author,
    sum(points)::BIGINT AS cumulative_score, sum(if(yearly.year = years.year, points, 0))::BIGINT AS year_score
FROM years JOIN yearly ON yearly.year <= years.year GROUP BY years.year, author QUALIFY rank <= 100
"""

INFLUENCE_CONCENTRATION = f"""
WITH {_YEARLY_SCORES_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY points) AS i, count(*) OVER (PARTITION BY year) AS n
    FROM yearly
)
SELECT year, n AS n_authors, sum(points)::BIGINT AS total_score,
    CASE WHEN total_score > 0 THEN sum(points) FILTER (i > n - ceil(n / 100)) / total_score END AS top_share,
    CASE WHEN total_score > 0 THEN sum((2 * i - n - 1) * points) / (n * total_score) END AS gini
FROM placed GROUP BY year, n
"""

USER_PROFILES = f"""
WITH signed AS (
    SELECT *, if({IS_POST}, score, NULL) AS points FROM forum_items WHERE author IS NOT NULL AND {IS_VISIBLE}
),
placed AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY points DESC NULLS LAST) AS place FROM signed)
SELECT author, count(*) AS n_items, count(*) FILTER (type = 'comment') AS n_comments, count(points) AS n_posts,
    coalesce(sum(points), 0)::BIGINT AS total_score, min(time) AS first_time, max(time) AS last_time,
    (count(*) FILTER (points >= place))::INT AS h_index, rank() OVER (ORDER BY total_score DESC) AS rank
FROM placed GROUP BY author
"""

AUTHOR_COHORTS = f"""
WITH active AS (SELECT DISTINCT author, {YEAR} AS year FROM forum_items WHERE author IS NOT NULL AND time IS NOT NULL),
members AS (SELECT author, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS size
            FROM active GROUP BY author)
SELECT cohort_year, year AS active_year, count(*) AS n_authors, n_authors / size AS retention
FROM active JOIN members USING (author) GROUP BY cohort_year, year, size
"""

ACTIVITY_BY_MONTH = f"""
SELECT {MONTH} AS period, coalesce(type, 'unknown') AS type, count(*) AS n_items,
    count(*) FILTER (deleted) AS n_deleted, count(*) FILTER (dead) AS n_dead, count(DISTINCT author) AS n_authors
FROM forum_items WHERE time IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_AUTHORS = f"""
WITH signed AS (
    SELECT author, {MONTH} AS day FROM forum_items WHERE author IS NOT NULL AND time IS NOT NULL AND {IS_VISIBLE}
)
SELECT grain, period, count(*) AS n_items, count(DISTINCT author) AS n_authors
FROM (
    SELECT author, unnest(['month', 'year', 'all']) AS grain,
        unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
    FROM signed
) GROUP BY ALL
"""

YEARLY_POST_SCORES = f"WITH {_POSTS_CTE} SELECT year, type, list(score) FROM posts WHERE year IS NOT NULL GROUP BY ALL"
