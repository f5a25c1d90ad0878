"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order. A duplicate name keeps its first position and its last type."""
    base_columns = {
        field.name: field.dataType for base in base_schemas for field in base
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_columns | columns).items()
        ]
    )


ITEM_SCHEMA = schema(
    id=LONG,
    type=TEXT,
    author=TEXT,
    time=LONG,
    text=TEXT,
    url=TEXT,
    title=TEXT,
    score=INT,
    descendants=INT,
    parent=LONG,
    kids=ArrayType(LONG),
    deleted=FLAG,
    dead=FLAG,
)
ITEM_COLUMNS = tuple(ITEM_SCHEMA.names)

# Maps each item column to its JSON key in the feed payload.
FEED_KEYS = {name: name for name in ITEM_COLUMNS} | {"author": "by"}

# SQL databases store the kids array as a JSON string.
SQL_ITEM_SCHEMA = schema(ITEM_SCHEMA, kids=TEXT)

INCOMING_ITEM_SCHEMA = schema(schema(arrival_id=LONG, batch_id=LONG), ITEM_SCHEMA)

RESPONSE_SCHEMA = schema(
    response_id=LONG,
    request_id=LONG,
    payload=TEXT,
    error=TEXT,
    worker_id=LONG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)

# Responses are ordered by arrival time, with response_id as the tiebreaker.
RESPONSE_ORDER = ("finished_at", "response_id")
# Jobs that process ids in ascending order sort by the requested id first.
REQUEST_ORDER = ("request_id", *RESPONSE_ORDER)

ID_RANGE_SCHEMA = schema(start_id=LONG, end_id=LONG)
JOB_CHUNK_SCHEMA = schema(
    schema(id=LONG),
    ID_RANGE_SCHEMA,
    status=TEXT,
    worker_id=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
WATCHED_ID_SCHEMA = schema(item_id=LONG)
POST_LABEL_SCHEMA = schema(item_id=LONG, topic=TEXT)
MENTION_LABEL_SCHEMA = schema(item_id=LONG, word=TEXT, occurrence=INT, is_language=FLAG)
KEY_TERM_SCHEMA = schema(term=TEXT)
LANGUAGE_ALIAS_SCHEMA = schema(alias=TEXT, language=TEXT)
CATEGORY_RULE_SCHEMA = schema(rule_id=LONG, category=TEXT, field=TEXT, pattern=TEXT)
