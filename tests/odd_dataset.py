"""A small edge-case dataset of nulls, ties, duplicates, cycles and extreme values, within the tables' constraints.

All content, including the malformed payloads, is synthetic test data.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from itemlake.schemas import FEED_KEYS
from itemlake.sources.dataset import TABLES
from tests.builders import timestamp_at

IDS = [*range(-3, 130), *range(360, 366), *range(995, 1005), 262_143, 262_144, 262_146]
AUTHORS = [
    "ann",
    "ann",
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "",
    " ",
    "zoë",
    "～",
    "\U0001f600",
    None,
]
TYPES = [
    "story",
    "story",
    "comment",
    "comment",
    "comment",
    "job",
    "poll",
    "Story",
    "unknown",
    None,
]
NEW_YEAR_2019 = 1_546_300_800
TIMES = [
    None,
    0,
    -1,
    NEW_YEAR_2019 - 1,
    *(NEW_YEAR_2019 + s for s in (0, 0, 3600, 3601, 40_000_000, 100_000_000)),
]
SCORES = [None, -5, 0, 1, 2, 2, 3, 10, 10, 50, 2**31 - 1, -(2**31)]
WORDS = [
    "Rust",
    "rust",
    "trust",
    "C",
    "c++",
    "C#",
    "C/C++",
    "very",
    "very",
    "Open",
    "source",
    "java",
    "JavaScript",
]
WORDS += [
    "<a href='java'>",
    "&amp;",
    "<",
    ">",
    "\n",
    "café",
    "Kotlin",
    "node.js",
    "go",
    "Go",
    "R",
    "\0",
]
URLS = [
    None,
    "",
    "nonsense",
    " http://a.example",
    "HTTPS://WWW.A.example/x",
    "http://me@sub.a.example:80?q",
]
URLS += ["http://nota.example", "https://b.test#top", "http://www./", "ftp://a.example"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    " null ",
    "{}",
    "{ }",
    "[]",
    "7",
    '"text"',
    "<html>",
    '{"id":1',
]
MALFORMED_PAYLOADS += [
    '[{"id":1}]',
    '{"id":"7"}',
    '{"id":1.0}',
    '{"id":null}',
    '{"ID":5}',
    '{"id":2} x',
]
MALFORMED_PAYLOADS += [
    '{"id":2}{"id":3}',
    "{'id':4}",
    '{"id":5,"score":2147483648}',
    '{"id":6,"dead":"yes"}',
]
MALFORMED_PAYLOADS += ['{"id":7,"kids":"8"}', '{"id":8,"kids":[1.5]}']
MALFORMED_KIDS = [
    "NaN",
    "null",
    "[]",
    "",
    "[1, 2",
    '["3"]',
    "[1.5]",
    "[1, null]",
    "[4] 5",
    "7",
    "[9223372036854775808]",
]

KEY_TERMS = [
    "rust",
    " RUST ",
    "very very",
    "open-source",
    "open",
    "c++",
    "café",
    "unused",
    "?",
    "",
    None,
]
ALIASES = [
    ("rust", "Rust"),
    ("Rust", "Rust"),
    ("c", "C"),
    ("c++", "C++"),
    ("c/c++", "C"),
    ("c/c++", "C++"),
]
ALIASES += [
    ("java", "Java"),
    ("node.js", "js"),
    ("kotlin", "Kotlin"),
    ("++", "None"),
    (None, "Perl"),
    ("very", None),
]
RULES = [
    (5, "site", "host", "A.example"),
    (6, "never", "host", "sub.a.example"),
    (-1, "ask", "title", "Rust "),
    (7, "work", "type", "JOB"),
    (2, "wild", "title", "%"),
    (3, "odd", "author", "ann"),
    (9, "c", "title", "c"),
]


def make_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored_items = [
        _random_item(rng, item_id) for item_id in {*rng.sample(IDS[:-1], 110), 363}
    ]
    for item in stored_items:
        reply_ids = [
            reply["id"] for reply in stored_items if reply["parent"] == item["id"]
        ]
        if reply_ids and rng.random() < 0.7:
            item["kids"] = rng.choices(reply_ids, k=len(reply_ids)) + (
                item["kids"] or []
            )
    incoming_ids = [*IDS, *range(500, 620), None]
    incoming_items = [
        {"arrival_id": i, "batch_id": rng.randrange(70)}
        | _random_item(rng, rng.choice(incoming_ids))
        for i in range(160)
    ]
    return {
        "key_terms": [{"term": term} for term in KEY_TERMS],
        "language_aliases": [
            {"alias": alias, "language": language} for alias, language in ALIASES
        ],
        "category_rules": [
            dict(zip(TABLES["category_rules"].names, rule)) for rule in RULES
        ],
        "forum_items": stored_items,
        "incoming_items": _with_duplicates(rng, incoming_items),
        "feed_responses": _with_duplicates(
            rng, [_response(rng, i, stored_items) for i in range(400)]
        ),
        "legacy_items": [
            _random_legacy_row(rng, item_id) for item_id in rng.sample(IDS, 80)
        ],
        "job_chunks": [_random_job_chunk(rng, chunk_id) for chunk_id in range(30)],
        "watched_ids": [
            {"item_id": item_id}
            for item_id in rng.choices([*IDS, None, None, 9999], k=50)
        ],
        "post_labels": [
            {"item_id": i, "topic": rng.choice(["a", "b", "", None])}
            for i in rng.choices(IDS, k=200)
        ],
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_item(rng: Random, item_id: int | None) -> dict:
    def random_text(word_limit: int) -> str | None:
        return (
            " ".join(rng.choices(WORDS, k=rng.randrange(word_limit)))
            if rng.random() < 0.8
            else None
        )

    nearby_id = (item_id or 0) + rng.choice([-3, -2, -1, -1, -1, 0, 1, 2])
    return {
        "id": item_id,
        "type": rng.choice(TYPES),
        "author": rng.choice(AUTHORS),
        "time": rng.choice(TIMES),
        "text": random_text(25),
        "url": rng.choice(URLS),
        "title": random_text(4),
        "score": rng.choice(SCORES),
        "descendants": rng.choice([None, 0, 3, -(2**31)]),
        "parent": rng.choice(
            [None, None, 363, nearby_id, nearby_id, nearby_id, nearby_id, nearby_id]
        ),
        "kids": rng.choice(
            [None, None, [], [nearby_id, None, nearby_id], rng.sample(IDS, 2)]
        ),
        "deleted": rng.choice([None] * 8 + [False, True]),
        "dead": rng.choice([None] * 8 + [False, True]),
    }


def _response(rng: Random, response_id: int, stored_items: list[dict]) -> dict:
    item = rng.choice(
        [
            rng.choice(stored_items),
            _random_item(rng, rng.choice(IDS)),
            {"id": 1, "score": response_id // 7 % 2},
        ]
    )
    body = {
        FEED_KEYS[name]: value
        for name, value in item.items()
        if value is not None or rng.random() < 0.2
    }
    body |= rng.choice([{}, {}, {}, {"by": 17}, {"extra": {"id": "x"}}, {"Score": 1.5}])
    finished_at = timestamp_at(
        minutes=rng.choice([0, 1, 2, 3, 5, 20, 35, 51, 52, 90]),
        microseconds=rng.choice([0, 0, 1, -1]),
    )
    failure_rate = 0.6 if finished_at.minute in (1, 2, 5) else 0.1
    return {
        "response_id": response_id,
        "request_id": item["id"] if rng.random() < 0.9 else rng.choice(IDS),
        "payload": (
            json.dumps(body, indent=rng.choice([None, 1]))
            if response_id % 4
            else rng.choice(MALFORMED_PAYLOADS)
        ),
        "error": rng.choice(["timeout", ""]) if rng.random() < failure_rate else None,
        "worker_id": rng.choice([0, 0, 0, 1, 2, rng.randrange(40)]),
        "started_at": rng.choice([finished_at, timestamp_at(minutes=4)]),
        "finished_at": finished_at,
    }


def _random_legacy_row(rng: Random, item_id: int) -> dict:
    return _random_item(rng, item_id) | {
        "kids": rng.choice([None, "[12, 9, 12]", " [-1]", *MALFORMED_KIDS])
    }


def _random_job_chunk(rng: Random, chunk_id: int) -> dict:
    start_id = rng.choice(IDS)
    return {
        "id": chunk_id,
        "start_id": start_id,
        "end_id": start_id
        + rng.choice([-70, -1, 0, 1, 3, 3, 15, 16, 2**62 if start_id > 100 else 5]),
        "status": rng.choice(
            ["pending", "in_progress", "in_progress", "completed", "completed", "lost"]
        ),
        "updated_at": rng.choice(
            [
                None,
                timestamp_at(minutes=15),
                timestamp_at(minutes=0),
                timestamp_at(microseconds=-1),
            ]
        ),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
