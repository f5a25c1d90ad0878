import json

from itemlake import schemas
from itemlake.operators import normalize
from tests.builders import make_df, items, responses, values

# All payloads, including the corrupt ones, are synthetic test data.
PAYLOADS_BY_REASON = {
    None: [
        '{"id":1}',
        ' {\n"id" : 1 }\r\n',
        '{"id":1,"kids":[],"dead":null}',
        '{"id":1,"by":5,"Score":"x","parts":[{"id":"x"}]}',
        '{"id":1,"malformed":"x","closed":false,"envelope":[]}',
        '{"id":-9223372036854775808,"score":2147483647}',
    ],
    "empty": [None, "", " \t\n", "null", " null\n", "{}", " { } "],
    "no_id": ['{"type":"story"}', '{"id":null}', '{"ID":1}', '{"unknown":{}}'],
    "corrupt": [
        *(
            '{"id":"7"}',
            '{"id":1.0}',
            '{"id":1e3}',
            '{"id":01}',
            '{"id":9223372036854775808}',
            '{"time":"x"}',
        ),
        *(
            '{"id":1,"score":2147483648}',
            '{"id":1,"score":""}',
            '{"id":1,"dead":"true"}',
            '{"id":1,"dead":0}',
        ),
        *(
            '{"id":1,"kids":5}',
            '{"id":1,"kids":["2"]}',
            '{"id":1,"kids":[[2]]}',
            '{"id":1,"kids":{}}',
        ),
        *(
            '{"id":1',
            '{"id":1,}',
            "{'id':1}",
            '{"id":1,"x":NaN}',
            '{"id":1,"x":"a\nb"}',
            "<html>",
            "nullnull",
        ),
        *(
            '{"id":1} x',
            '{"id":1}{"id":2}',
            '{"id":1},{"id":2}',
            '{"id":1},null]} x',
            '{"id":1}],"x":[2',
        ),
        *(
            '{"id":1},{"id":2}],"x":[0',
            '{"id":1},null],"closed":true} junk',
            '0],"envelope":[{"id":1}',
        ),
        *('[{"id":1}]', '{"id":1,"by":01}', "[]", "5", '"text"', '""', "true"),
    ],
}


def test_payloads_get_expected_rejection_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    }
    validated_df = normalize.validate_responses(
        responses(spark, *({"payload": payload} for payload in expected))
    )
    assert dict(values(validated_df, "payload", "reason")) == expected


def test_failed_request_is_error_regardless_of_payload(spark):
    failed_df = responses(
        spark,
        {"payload": '{"id":1}', "error": "HTTP 503"},
        {"payload": None, "error": ""},
    )
    assert (
        values(normalize.validate_responses(failed_df), "reason", "item")
        == [("error", None)] * 2
    )


def test_item_round_trips_through_json(spark):
    item = {
        "id": 2**62 + 1,
        "type": "story",
        "time": -1,
        "text": 'a\0"b"\\\n\U0001f600 &amp; <i>',
        "url": "",
        "title": "é",
    }
    item |= {
        "score": -3,
        "descendants": 0,
        "parent": 4,
        "kids": [9, 2, 9],
        "deleted": False,
        "dead": True,
    }
    parsed_df = normalize.extract_valid_items(
        responses(spark, {"payload": json.dumps(item | {"by": "Zoë", "extra": 1})})
    )
    assert parsed_df.collect() == items(spark, item | {"author": "Zoë"}).collect()


def test_empty_kids_become_null_and_numeric_author_becomes_string(spark):
    parsed_df = normalize.extract_valid_items(
        responses(spark, {"payload": '{"id":1,"kids":[],"by":42}'})
    )
    assert values(parsed_df, "kids", "author") == [(None, "42")]


def test_numbers_in_string_fields_keep_original_formatting(spark):
    payload = r'{"id":1,"by":1.50,"title" : -1e3,"url":0.12345678901234567890123,"text":"say \"by\":1.50"}'
    parsed_df = normalize.extract_valid_items(responses(spark, {"payload": payload}))
    assert values(parsed_df, "author", "title", "url") == [
        ("1.50", "-1e3", "0.12345678901234567890123")
    ]
    assert values(parsed_df, "text") == ['say "by":1.50']


def test_corrupt_payload_is_not_partially_parsed(spark):
    payload = '{"id":1,"by":"ann","score":"x"}'
    parsed_df = normalize.parse_responses(responses(spark, {"payload": payload}))
    assert values(parsed_df, "id", "author", "corrupt_record") == [
        (None, None, payload)
    ]


def test_count_payload_keys_detects_types_and_keeps_last_duplicate_key(spark):
    payload = r'{"id":"5","a":1,"a":[1],"":"","b\"c":"\\","d":{"x":1,"x":2},"e":null,"f":"null","g":false,"h":-1e999}'
    key_counts_df = normalize.count_payload_keys(
        responses(
            spark, {"request_id": 1, "payload": payload}, {"payload": payload + "x"}
        )
    )
    assert values(key_counts_df, "n_responses") == [1] * 9
    assert dict(values(key_counts_df, "json_key", "json_type")) == {
        "id": "string",
        "a": "array",
        "": "string",
        'b"c': "string",
        "d": "object",
        "e": "null",
        "f": "string",
        "g": "boolean",
        "h": "number",
    }


def test_count_payload_keys_handles_long_escaped_string(spark):
    key_counts_df = normalize.count_payload_keys(
        responses(spark, {"payload": json.dumps({"text": 'a"\\' * 200_000})})
    )
    assert values(key_counts_df, "json_key", "json_type", "known") == [
        ("text", "string", True)
    ]


def test_kids_string_is_undecodable_only_if_not_an_integer_array(spark):
    raw_kids = [
        "[2, 1, 2]",
        "[]",
        None,
        "NaN",
        "[1",
        "[1, null]",
        "[1] 2",
        '[1],[2]],"x":[0',
    ]
    sql_rows_df = make_df(
        spark,
        schemas.SQL_ITEM_SCHEMA,
        [{"id": item_id, "kids": text} for item_id, text in enumerate(raw_kids)],
    )
    assert values(
        normalize.from_sql_rows(sql_rows_df).dropna(subset="kids"), "id", "kids"
    ) == [(0, [2, 1, 2])]
    assert values(normalize.undecodable_kids(sql_rows_df), "id") == [3, 4, 5, 6, 7]
