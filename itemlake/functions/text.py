"""Tokenizer shared by all text reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match an HTML tag, or an unclosed "<" with the remaining text captured in group 1. Consuming the remainder once
# avoids rescanning to the end of the text for every unclosed "<".
_TAG = "<(?:[^>]*+>|([^>]*+))"
_ENTITY = "&#?[A-Za-z0-9]+;"

# Include trailing "+" and "#" so that c, c++ and c# are distinct tokens.
TOKEN = "[a-z0-9]+[+#]*"


def strip_markup(text: Column) -> Column:
    """Replace HTML tags and entities with spaces so that link targets do not count as mentions."""
    return F.regexp_replace(F.regexp_replace(text, _TAG, " $1"), _ENTITY, " ")


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(strip_markup(text)), F.lit(TOKEN), 0)


def item_text() -> Column:
    """Concatenate the item's title and full body."""
    return F.concat_ws(" ", "title", "text")


def item_tokens() -> Column:
    return tokens(item_text())


def item_cased_tokens() -> Column:
    """Return the item's tokens in their original case."""
    return F.regexp_extract_all(strip_markup(item_text()), F.lit(f"(?i){TOKEN}"), 0)


def letter_case(token: Column) -> Column:
    return F.when(token != F.lower(token), "#capitalised").otherwise("#lower case")
