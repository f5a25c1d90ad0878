"""Helpers for building small test DataFrames from Python values. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemlake import schemas

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def items(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.ITEM_SCHEMA, list(rows))


def make_incoming_items(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create incoming items, by default in a single batch with sequential arrival ids."""
    records = [
        {"arrival_id": arrival_id, "batch_id": 1} | row
        for arrival_id, row in enumerate(rows, start=1)
    ]
    return make_df(spark, schemas.INCOMING_ITEM_SCHEMA, records)


def make_ok_response(request_id: int, **fields: object) -> dict:
    """Create a successful response whose payload contains the requested id and ``fields``."""
    return {
        "request_id": request_id,
        "payload": json.dumps({"id": request_id} | fields),
    }


def responses(spark: SparkSession, *rows: dict, first_number: int = 1) -> DataFrame:
    """Create responses, by default with sequential ids and finish times one second apart."""
    records = [
        {
            "response_id": i,
            "worker_id": 0,
            "started_at": START_TIME,
            "finished_at": timestamp_at(seconds=i),
        }
        | row
        for i, row in enumerate(rows, start=first_number)
    ]
    return make_df(spark, schemas.RESPONSE_SCHEMA, records)


def timestamp_at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) sorted with nulls first, as scalars if one column is given, else as tuples."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def corrupt_bucket(table_path: str, bucket: int) -> None:
    """Overwrite a bucket's Parquet files with invalid data so that reading any of them fails."""
    files = list(Path(table_path).glob(f"**/bucket={bucket}/**/*.parquet"))
    assert files
    for file in files:
        file.write_text("spoilt on purpose")
