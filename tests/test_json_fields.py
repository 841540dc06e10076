"""Strict one-object-per-line JSON parsing agrees with Python's strict JSON reader."""

import json

from gavel.functions.json_fields import with_json_fields

# Made-up lines covering valid objects and many kinds of broken or non-object text.
LINES = [
    '{"a":"x","b":"y"}', '  {"a":"x"}  ', "", "   ", "[]", '[{"a":"x"}]', "42", "null", '"s"', "true",
    '{"a":"x"} junk', '{"a":"x"}{"a":"z"}', '{"a":', "<html>", "{'a':'x'}", '{"a":NaN}', '{"a":1719812277}',
    '{"a":{"k": "v", "n": [1, 2.50]}}', '{"a":null}', '{"a":"\\u0041b"}', '{"a":"x",}', "{}",
    '{"a":"x"}]{"b":"y"}', '{"a":"x"}, "b": "y"', '{"a":"x"}}', '{"a":"x"}, {"a":"z"}', '\t{"a":"x"}\r\n',
    '{"a":"tab\there"}', '{"a":"x"} // c', '{"a":"x"}  ,', "\x0c{\"a\":\"x\"}", '{"a":true}', '{"b":"q"}',
    '{"a":[1,{"q":null}]}', '{"a":"x"}\x00', '{"a":1.50}',
]


def _python_fields(line):
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None
    if not isinstance(value, dict):
        return False, None
    a = value.get("a")
    if a is None or isinstance(a, str):
        return True, a
    return True, json.dumps(a, separators=(",", ":"))


def test_matches_strict_python_reader(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i INT, line STRING")
    got = with_json_fields(df, ["a"], flag="ok")
    assert got.count() == len(LINES)
    for row in got.collect():
        assert (row.ok, row.a) == _python_fields(LINES[row.i]), LINES[row.i]


def test_null_line_is_not_an_object(spark):
    df = spark.createDataFrame([(None,)], "line STRING")
    assert with_json_fields(df, ["a"], flag="ok").collect() == [(None, False)]
