"""Strict parsing of the feed's JSON payloads. Functions take the name of the column containing the JSON string."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemlake.schemas import FEED_KEYS, FLAG, ITEM_SCHEMA, TEXT, schema

_SENTINEL = secrets.randbits(63)
_SENTINEL_KEY = f"key{_SENTINEL}"

_PAYLOAD_SCHEMA = schema(
    **{FEED_KEYS[field.name]: field.dataType for field in ITEM_SCHEMA},
    **{_SENTINEL_KEY: FLAG},
)
_TEXT_KEYS = "|".join(field.name for field in _PAYLOAD_SCHEMA if field.dataType == TEXT)
_NUMBER_AS_TEXT = (
    rf'("(?:{_TEXT_KEYS})"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_EMPTY_BODY_PATTERN = r"\A\s*+(?:null|\{\s*+\})?\s*+\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def is_empty_body(payload_col: str = "payload") -> Column:
    """Check whether the body is missing, blank, ``null`` or ``{}``, all of which mean the item does not exist."""
    # Empty bodies have no colon. Items have one in their first few bytes, so the check short-circuits the regex.
    return F.expr(
        f"{payload_col} IS NULL OR NOT contains({payload_col}, ':') AND {payload_col} RLIKE r'{_EMPTY_BODY_PATTERN}'"
    )


def response_status() -> Column:
    """Return ``error`` for a failed request, ``empty`` for a nonexistent item, else ``ok`` (even if malformed)."""
    return (
        F.when(F.col("error").isNotNull(), "error")
        .when(is_empty_body(), "empty")
        .otherwise("ok")
    )


def parse_item(payload_col: str = "payload") -> Column:
    """Parse the payload into an item struct; null unless it is a single JSON object matching the item's field types."""
    field_exprs = {name: f"value.{key}" for name, key in FEED_KEYS.items()}
    field_exprs["kids"] = "if(size(value.kids) > 0, value.kids, NULL)"
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in field_exprs.items()
    )
    # Quote numbers in string fields first, or Spark would normalize them (e.g. 1.50 to 1.5).
    quoted_json = f"""regexp_replace({payload_col}, r'{_NUMBER_AS_TEXT}', '$1"$2"')"""
    sentinel_args = f'{{"{_SENTINEL_KEY}":true}}', f"{{second}}.{_SENTINEL_KEY}"
    return _parse_strict_json(
        quoted_json,
        _PAYLOAD_SCHEMA.simpleString(),
        *sentinel_args,
        f"struct({struct_fields})",
    )


def parse_id_list(json_col: str) -> Column:
    """Parse a JSON array of 64-bit integers, returning null for any other input."""
    sentinel_args = f"[{_SENTINEL}]", f"get({{second}}, 0) = {_SENTINEL}"
    result_expr = "if(forall(value, element -> element IS NOT NULL), value, NULL)"
    return _parse_strict_json(json_col, "array<bigint>", *sentinel_args, result_expr)


def top_level_keys(payload_col: str = "payload") -> Column:
    """Return a JSON object's ``(json_key, json_type)`` pairs in order, including duplicates; null for other input.

    Spark can only read mixed-type values as strings, which makes ``5`` and ``"5"`` indistinguishable. Every string,
    including keys, is therefore prefixed with ``s`` so that the first character identifies the type.
    """
    prefixed_json = f"""regexp_replace({payload_col}, r'{_JSON_STRING}', '"s$1"')"""
    result_expr = """transform(map_entries(value), member -> struct(
        substr(member.key, 2) AS json_key,
        CASE left(ifnull(member.value, 'null'), 1)
            WHEN 's' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
        END AS json_type))"""
    sentinel_args = (
        f'{{"{_SENTINEL_KEY}":true}}',
        f"map_contains_key({{second}}, '{_SENTINEL_KEY}')",
    )
    return _parse_strict_json(
        prefixed_json, "map<string, string>", *sentinel_args, result_expr
    )


def _parse_strict_json(
    json_expr: str, data_type: str, sentinel: str, sentinel_check: str, result_expr: str
) -> Column:
    """Parse ``json_expr`` as ``value`` and evaluate ``result_expr``; null unless the input is one non-null JSON value.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array with ``sentinel`` as
    its second element (``{second}`` in ``sentinel_check``). Trailing content either invalidates the document or
    displaces the sentinel. A payload cannot forge the sentinel or the array's key, as both are random.
    """
    wrapped_json = f"""concat('{{"{_SENTINEL_KEY}":[', {json_expr}, ',{sentinel}]}}')"""
    wrapper_schema = f"{_SENTINEL_KEY} array<{data_type}>, malformed string"
    parsed_expr = f"from_json({wrapped_json}, '{wrapper_schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'malformed'))"
    is_valid = f"parsed.malformed IS NULL AND {sentinel_check.format(second=f'get(parsed.{_SENTINEL_KEY}, 1)')}"
    value_expr = _let(
        "parsed", parsed_expr, f"if({is_valid}, parsed.{_SENTINEL_KEY}[0], NULL)"
    )
    return F.expr(_let("value", value_expr, f"if(value IS NULL, NULL, {result_expr})"))


def _let(name: str, value_expr: str, body_expr: str) -> str:
    """Build SQL that evaluates ``value_expr`` once and binds it to ``name`` within ``body_expr``."""
    return f"transform(array({value_expr}), {name} -> {body_expr})[0]"
