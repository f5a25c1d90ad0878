"""SQL fragments shared by the DuckDB queries. The upper-case CTE constants belong in a ``WITH`` clause."""

ITEM = "id, type, author, time, text, url, title, score, descendants, parent, kids, deleted, dead"
ITEM_OUT = ITEM.replace("kids", "to_json(kids)::VARCHAR AS kids")

IS_VISIBLE = "deleted IS NOT TRUE AND dead IS NOT TRUE"
IS_POST = f"type IN ('story', 'job', 'poll') AND score IS NOT NULL AND {IS_VISIBLE}"
YEAR = "year(make_timestamp(time * 1000000))::INT"
MONTH = "date_trunc('month', make_timestamp(time * 1000000))::DATE"
CHUNK = "(request_id - ((request_id - 1) % 1000 + 1000) % 1000)"

STATUS = r"""CASE WHEN error IS NOT NULL THEN 'error'
    WHEN payload IS NULL OR regexp_full_match(payload, '\s*(null|\{\s*\})?\s*') THEN 'empty' ELSE 'ok' END"""

RESPONSES = f"responses AS (SELECT DISTINCT *, {STATUS} AS status FROM feed_responses)"


def tokens(text: str) -> str:
    cleaned = f"lower(regexp_replace({text}, '<[^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g'))"
    return f"regexp_extract_all({cleaned}, '[a-z0-9]+[+#]*')"


ITEM_TOKENS = tokens("concat(title, ' ', text)")


def _fits_integer(value: str, sql_type: str) -> str:
    return f"""(coalesce(json_type({value}), 'NULL') = 'NULL'
        OR json_type({value}) IN ('BIGINT', 'UBIGINT') AND try_cast({value}::VARCHAR AS {sql_type}) IS NOT NULL)"""


def _fits_id_list(value: str) -> str:
    invalid_ids = f"list_filter(json_extract({value}, '$[*]'), lambda kid: NOT {_fits_integer('kid', 'BIGINT')})"
    return f"(json_type({value}) = 'ARRAY' AND len({invalid_ids}) = 0)"


_INTEGER_KEYS = {
    "id": "BIGINT",
    "time": "BIGINT",
    "parent": "BIGINT",
    "score": "INT",
    "descendants": "INT",
}
_WELL_TYPED = " AND ".join(
    [
        *(
            _fits_integer(f"(body -> '{key}')", sql_type)
            for key, sql_type in _INTEGER_KEYS.items()
        ),
        *(
            f"coalesce(json_type(body -> '{key}'), 'NULL') IN ('NULL', 'BOOLEAN')"
            for key in ("deleted", "dead")
        ),
        "(coalesce(json_type(body -> 'kids'), 'NULL') = 'NULL' OR "
        + _fits_id_list("(body -> 'kids')")
        + ")",
    ]
)

# Requires the "responses" CTE. "parsed" adds the item columns and a rejection reason; "good" keeps the valid rows.
PARSE = f"""
    bodies AS (SELECT *, CASE WHEN status = 'ok' AND json_valid(payload) THEN payload::JSON END AS body FROM responses),
    objects AS (SELECT *, CASE WHEN json_type(body) = 'OBJECT' AND {_WELL_TYPED} THEN body END AS item FROM bodies),
    parsed AS (
        SELECT * EXCLUDE (body, item),
            (item ->> 'id')::BIGINT AS id, item ->> 'type' AS type, item ->> 'by' AS author,
            (item ->> 'time')::BIGINT AS time, item ->> 'text' AS text, item ->> 'url' AS url,
            item ->> 'title' AS title, (item ->> 'score')::INT AS score, (item ->> 'descendants')::INT AS descendants,
            (item ->> 'parent')::BIGINT AS parent, nullif((item -> 'kids')::BIGINT[], []) AS kids,
            (item ->> 'deleted')::BOOLEAN AS deleted, (item ->> 'dead')::BOOLEAN AS dead,
            CASE WHEN status <> 'ok' THEN status WHEN item IS NULL THEN 'corrupt' WHEN id IS NULL THEN 'no_id' END
                AS reason
        FROM objects
    ),
    good AS (SELECT * FROM parsed WHERE reason IS NULL)"""

GOOD_RESPONSES = f"{RESPONSES}, {PARSE}"

DECODED_LEGACY = f"""
    legacy_lists AS (SELECT *, CASE WHEN json_valid(kids) THEN kids::JSON END AS list FROM legacy_items),
    legacy AS (
        SELECT * EXCLUDE (list) REPLACE (
            CASE WHEN {_fits_id_list("list")} AND kids NOT LIKE '%null%' THEN nullif(list::BIGINT[], []) END AS kids)
        FROM legacy_lists
    )"""

FIRST_ARRIVALS = f"""
    first_arrivals AS (
        SELECT * FROM incoming_items WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1
    ),
    new_items AS (SELECT {ITEM} FROM first_arrivals ANTI JOIN forum_items USING (id))"""

LAST_ARRIVALS = f"""
    last_arrivals AS (
        SELECT {ITEM} FROM incoming_items WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id DESC) = 1
    )"""

# Requires WITH RECURSIVE. Items whose parent chain leads into a cycle are excluded.
PARENT_CHAINS = """
    chains AS (
        SELECT id, id AS root_id, 0 AS depth, if(parent IS NULL, 'rooted', 'orphaned') AS state
        FROM forum_items WHERE parent IS NULL OR parent NOT IN (SELECT id FROM forum_items)
        UNION ALL
        SELECT item.id, root_id, depth + 1, state FROM chains JOIN forum_items AS item ON item.parent = chains.id
    )"""


def mentions(items_table: str, dictionary_sql: str) -> str:
    """Build the ``mentions`` CTE: one item row per occurrence of a dictionary ``phrase``, with the phrase's label."""
    return f"""
    phrases AS (SELECT DISTINCT * FROM ({dictionary_sql}) WHERE len(phrase) > 0),
    tokenised AS (SELECT *, {ITEM_TOKENS} AS words FROM {items_table}),
    mentions AS (
        SELECT * EXCLUDE (words, phrase), unnest(list_filter(
            range(1, len(words) + 1), lambda start: words[start:start + len(phrase) - 1] = phrase)) AS place
        FROM tokenised JOIN phrases ON list_contains(words, phrase[1])
    )"""


TERM_PHRASES = f"SELECT {tokens('term')} AS phrase, array_to_string(phrase, ' ') AS label FROM key_terms"
LANGUAGE_PHRASES = f"SELECT {tokens('alias')} AS phrase, language FROM language_aliases WHERE language IS NOT NULL"


def added_items_cte(
    condition: str = "true", order: str = "finished_at, response_id"
) -> str:
    """Build the ``added`` CTE: the first valid response matching ``condition`` for each id not already stored."""
    return f"""
    added AS (
        SELECT {ITEM} FROM good WHERE ({condition}) AND id NOT IN (SELECT id FROM forum_items)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1
    )"""


STORE_WITH_ADDED = f"SELECT {ITEM_OUT}, false AS added FROM forum_items UNION ALL SELECT {ITEM_OUT}, true FROM added"
