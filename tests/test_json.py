"""Which texts count as JSON, compared with Python's parser, and strictly typed fields."""

import json

from playrec.functions.json import is_json, is_json_null, is_json_object, string_field

TEXTS = [
    '{"a":1} trailing', '{"a":1,"a":2}', ' {"a":[1,{"b":null}]} ', "[1,2]", "1,2", "1],[2", "null", " null\n", "nul", '"x"', "{'a':1}", '{"a":1', "", "  ",
    '{"a":1}{"b":2}', '{"a" 1}', "<html>", "{}", '{"a":"\\u12"}', '{"a":1}]', '{"a":1}}', "[1],[2]", '1,"b":2', '{"x":{"a":1,"a":2}}', "-1.5e3", '{"a":01}', None,
]


def parsed(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, 0


def test_json_texts(spark):
    rows = spark.createDataFrame([(text,) for text in TEXTS], "t string")
    for row in rows.select("t", is_json("t").alias("json"), is_json_object("t").alias("object"), is_json_null("t").alias("null")).collect():
        good, value = parsed(row.t)
        assert (row.json, row.object, row.null) == (good, isinstance(value, dict), value is None), row.t


def test_a_string_field_holds_a_string(spark):
    rows = spark.createDataFrame([('{"id":123}',), ('{"id":"123"}',), ('{"id":["1"]}',), ('{"id":null}',), ("{}",), (None,)], "t string")
    assert [row[0] for row in rows.select(string_field("t", "id")).collect()] == [None, "123", None, None, None, None]
