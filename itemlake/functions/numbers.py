"""Exact integer arithmetic on ids and timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 1000


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Unlike ``/``, this stays exact beyond 2**53."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def chunk_start(
    item_id: Column, chunk_size: int = CHUNK_SIZE, first_id: int = 1
) -> Column:
    """Return the first id of the chunk containing ``item_id``, with chunks aligned to ``first_id``."""
    return item_id - F.pmod(item_id - first_id, F.lit(chunk_size))


def bitmap_word_index(id_col: str) -> Column:
    """Return the index of the 64-bit bitmap word containing the id, aliased as ``word``."""
    return F.shiftright(id_col, 6).alias("word")


def bitmap_bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return F.expr(f"shiftleft(1L, int({id_col} & 63))")


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 1e6


def time_bucket_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, counting buckets of ``duration`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def time_bucket_start(bucket_index: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(bucket_index * to_micros(duration))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
