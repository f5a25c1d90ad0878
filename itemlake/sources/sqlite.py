"""SQLite-backed item table. Spark tasks open the database file directly, so remote executors need no database server.

The file must be on a shared filesystem that supports file locking and is mounted at the same path on every node.
"""

import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from itemlake.schemas import LONG, SQL_ITEM_SCHEMA, TEXT
from itemlake.scratch import scratch_path
from itemlake.sources.files import SharedPath
from itemlake.sources.jdbc import (
    INSERT_BATCH_SIZE,
    SqlItemTable,
    embedded_database,
    table_definition,
)

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_PREFIX = "sqlite:"
LOCK_TIMEOUT_SECONDS = 600


class SqliteItemTable(SqlItemTable):
    """An item table whose ``url`` has the form ``sqlite:<file path>``.

    SQLite allows one writer at a time. Tasks hold the lock for only one batch, so reads and writes can interleave.
    """

    def read_rows(self) -> DataFrame:
        """Read all rows in parallel, partitioned by rowid range to avoid skew from gaps in the ids."""
        with _connect(self._file) as conn:
            bounds_sql = f"SELECT (SELECT MIN(rowid) FROM {self.name}), (SELECT MAX(rowid) FROM {self.name})"
            min_rowid, max_rowid = (
                bound or 0 for bound in conn.execute(bounds_sql).fetchone()
            )
        stride = (max_rowid - min_rowid) // self.connections + 1
        ranges = [
            (start, min(start + stride - 1, max_rowid))
            for start in range(min_rowid, max_rowid + 1, stride)
        ]
        return self._scan(SQL_ITEM_SCHEMA.fields, "rowid", ranges)

    def insert_rows(self, df: DataFrame, batch_size: int = INSERT_BATCH_SIZE) -> None:
        """Insert rows with one transaction per batch. Existing ids are skipped, so task retries are idempotent."""
        db_path = self._file
        params = ", ".join("?" * len(df.columns))
        sql = f"INSERT INTO {self.name} ({self._listed(df.columns)}) VALUES ({params}) ON CONFLICT (id) DO NOTHING"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect(db_path) as conn:
                for batch in batches:
                    for offset in range(0, batch.num_rows, batch_size):
                        columns = [
                            column.to_pylist()
                            for column in batch.slice(offset, batch_size).columns
                        ]
                        with conn:
                            conn.executemany(sql, zip(*columns))
            yield from ()

        # Replace invalid UTF-8 bytes with U+FFFD to match JDBC behaviour.
        utf8_cols = {
            field.name: F.make_valid_utf8(field.name)
            for field in df.schema
            if field.dataType == TEXT
        }
        # Co-locate adjacent ids so each batch rewrites only a few pages of the primary key index.
        clustered_df = df.withColumns(utf8_cols).repartition(
            self.connections, F.expr(f"id DIV {batch_size}")
        )
        clustered_df.sortWithinPartitions("id").mapInArrow(
            write_partition, "id long"
        ).write.format("noop").mode("append").save()

    def create_if_absent(self) -> None:
        """Create the file and table if missing. Nothing else creates them, so a task that cannot see the file fails."""
        with _connect(self._file, mode="rwc") as conn:
            conn.execute(
                table_definition(
                    f"IF NOT EXISTS {self.name}", "sqlite", self.author_column
                )
            )

    @property
    def _file(self) -> Path:
        return Path(self.url.removeprefix(URL_PREFIX)).absolute()

    def _listed(self, column_names: list[str]) -> str:
        # Quote with backticks: SQLite treats an unknown double-quoted identifier as a string literal.
        return ", ".join(f"`{self._column(name)}`" for name in column_names)

    def _ids_in(self, ranges: list[tuple[int, int]]) -> DataFrame:
        return self._scan([SQL_ITEM_SCHEMA["id"]], "id", ranges)

    def _scan(
        self, fields: list[StructField], key: str, ranges: list[tuple[int, int]]
    ) -> DataFrame:
        """Read ``fields`` from the rows whose unique ``key`` falls in one of the inclusive ``ranges``."""
        db_schema = StructType(
            [
                StructField(field.name, TEXT if field.dataType == TEXT else LONG)
                for field in fields
            ]
        )
        db_path = self._file
        arrow_schema = to_arrow_schema(db_schema)
        page_sql = (
            f"SELECT {key}, {self._listed(db_schema.names)} FROM {self.name} "
            f"WHERE {key} BETWEEN ? AND ? ORDER BY {key} LIMIT {INSERT_BATCH_SIZE}"
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect(db_path) as conn:
                for start, end in (
                    bounds.values() for batch in batches for bounds in batch.to_pylist()
                ):
                    while start <= end and (
                        page := conn.execute(page_sql, (start, end)).fetchall()
                    ):
                        keys, *columns = zip(*page)
                        yield pa.record_batch(columns, schema=arrow_schema)
                        start = keys[-1] + 1

        # Use an RDD so Spark treats the size as unknown. A small table of ranges would make it broadcast the scan.
        ranges_rdd = self.spark.sparkContext.parallelize(
            ranges, min(len(ranges), self.connections)
        )
        df = self.spark.createDataFrame(ranges_rdd, "first long, last long").mapInArrow(
            read_partition, db_schema
        )
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))


def get_table_class(url: str) -> type[SqlItemTable]:
    """Return the table class for an ``sqlite:`` or JDBC URL."""
    return SqliteItemTable if url.startswith(URL_PREFIX) else SqlItemTable


def create_scratch_database(spark: SparkSession) -> str:
    """Return the URL of a new embedded database in the shared scratch directory, which is removed on application exit.

    SQLite cannot open files on HDFS or object storage. In that case this falls back to an in-memory database, which
    requires a local master.
    """
    uri = urlparse(SharedPath(spark, scratch_path(spark, "items")).uri())
    return (
        f"{URL_PREFIX}{unquote(uri.path)}.db"
        if uri.scheme == "file"
        else embedded_database(spark)
    )


def _connect(db_path: Path, mode: str = "rw") -> closing[sqlite3.Connection]:
    """Open a connection with the default rollback journal, because WAL mode only works on a single host."""
    uri = f"{db_path.as_uri()}?mode={mode}"
    return closing(
        sqlite3.connect(
            uri, timeout=LOCK_TIMEOUT_SECONDS, isolation_level="IMMEDIATE", uri=True
        )
    )
