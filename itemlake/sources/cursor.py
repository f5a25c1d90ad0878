"""Cursors that persist a reader's last processed id in a text file."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from itemlake.sources.files import SharedPath


def read_cursor(spark: SparkSession, path: str) -> int:
    """Return the saved id, or 0 if it is missing or unreadable. Restarting at 0 reprocesses data but skips nothing."""
    cursor_file = SharedPath(spark, path)
    try:
        return int(cursor_file.read_text()) if cursor_file.exists() else 0
    except (Py4JJavaError, ValueError):
        return 0


def save_cursor(spark: SparkSession, path: str, last_id: int) -> None:
    SharedPath(spark, path).replace_text(f"{last_id}\n")
