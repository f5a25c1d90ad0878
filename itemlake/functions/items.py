"""Column expressions used by reports for item visibility, posts, link hosts and time periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_TYPES = ("story", "job", "poll")
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Capture the host after the scheme, optional credentials and optional "www." prefix.
_HOST = r"^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"


def is_visible() -> Column:
    """Check that the item was not deleted by its author or removed by moderation. Null flags count as false."""
    return ~F.col("deleted").eqNullSafe(True) & ~F.col("dead").eqNullSafe(True)


def is_post(types: tuple[str, ...] = POST_TYPES) -> Column:
    """Check that the item has one of the top-level post ``types`` and a non-null score."""
    return F.col("type").isin(*types) & F.col("score").isNotNull()


def null_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def link_host() -> Column:
    """Extract the lowercase host of an HTTP(S) URL without ``www.``; null for any other URL, even a malformed one."""
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit(""))


def utc_date() -> Column:
    """Return the item's UTC date, using epoch arithmetic to stay independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.col("time") / SECONDS_PER_DAY).try_cast("int")
    )


def utc_period(grain: str) -> Column:
    """Truncate the item's UTC date to ``week``, ``month``, ``quarter`` or ``year``, aliased as ``period``."""
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown period: {grain}")
    return F.trunc(utc_date(), grain).alias("period")


def utc_year() -> Column:
    return F.year(utc_date()).alias("year")
