"""Tests for strict JSON parsing in Spark against Python's parser. All inputs, valid or malformed, are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode
from pyspark.sql.types import DateType, StructType

from loadwright.functions.json_text import (
    json_type_of,
    extract_member_texts,
    parse_object_members,
    strict_from_json,
    parse_json_value,
)
from loadwright.operators.json_documents import infer_member_types
from tests.helpers import row_multiset, create_df

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"{}"',
    "[]",
    "[{}]",
    "{",
    '{"a":',
    '{"a":1',
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    '{"a":01}',
    '{"a":+1}',
    '{"a":.5}',
    '{"a":1.}',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":True}',
    '{"a":"\t"}',
    r'{"a":"\q"}',
    r'{"a":"\u12"}',
    r'{"a":"\"}',
    r'{"other":{"deep":["\q"]}}',
    '{"a":1} x',
    '{"a":1}}',
    "{}{}",
    "{},{}",
    "{}]",
    "{}]}",
    '{},{"closing":0}]}',
    '{}],"values":[{}',
    '{"a":1} // note',
    "\ufeff{}",
    "{}\x0b",
    "{}\x00",
]
SCALARS = [
    "0",
    "-0",
    "7",
    "-12",
    "1.50",
    "1e3",
    "-2.5E-7",
    "1e999",
    "9223372036854775808",
    "true",
    "false",
    "null",
    '""',
    '" "',
    '"5"',
    '"true"',
    '"a,]}:b"',
    r'"\\"',
    r'"\\\""',
    r'"\" x"',
    r'"\u0022 \\u0022"',
    r'"{\"id\":1}"',
    '"é💶"',
    r'"line\nbreak"',
]
NAMES = [
    '"a"',
    '"b"',
    '"A"',
    '""',
    '" a"',
    r'"\u0061"',
    r'"q\""',
    '"closing"',
    '"values"',
    '"x:y,"',
]


def random_json(rng: random.Random, depth: int, must_be_object: bool = False) -> str:
    def whitespace() -> str:
        return rng.choice(["", "", " ", "\n\t "])

    if not must_be_object and (depth == 0 or rng.random() < 0.6):
        return rng.choice(SCALARS)
    values = [
        whitespace() + random_json(rng, depth - 1) + whitespace()
        for _ in range(rng.randrange(5))
    ]
    if must_be_object or rng.random() < 0.5:
        return (
            "{"
            + ",".join(
                f"{whitespace()}{rng.choice(NAMES)}{whitespace()}:{value}"
                for value in values
            )
            + whitespace()
            + "}"
        )
    return "[" + ",".join(values) + "]"


def corrupt_text(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(['"', "\\", ",", "}", "]", " ", ""])
        + text[pos + rng.randrange(2) :]
    )


def python_member_texts(text: str) -> dict[str, str | None] | None:
    """Map each key to its decoded string, None or raw JSON. Return None unless text is one strict JSON object."""
    decoder = json.JSONDecoder(parse_int=Decimal, parse_constant=int)
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except ValueError:
        return None
    members, pos = {}, 0
    while (pos := text.find('"', pos)) >= 0:
        name, pos = decoder.raw_decode(text, pos)
        start = len(text) - len(text[pos:].lstrip(": \t\r\n"))
        value, pos = decoder.raw_decode(text, start)
        members[name] = (
            value if value is None or isinstance(value, str) else text[start:pos]
        )
    return members


def evaluate(spark, texts, expression) -> list:
    rows = (
        create_df(spark, "n int, text string", enumerate(texts))
        .select("n", expression)
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row.n)]


def spark_member_texts(spark, texts) -> list:
    return evaluate(
        spark,
        texts,
        extract_member_texts(parse_object_members(col("text")), col("text")),
    )


def test_invalid_json_objects_parse_to_null(spark):
    expected = [None] * len(INVALID_JSON_OBJECTS)
    assert spark_member_texts(spark, INVALID_JSON_OBJECTS) == expected
    assert (
        evaluate(
            spark,
            INVALID_JSON_OBJECTS,
            strict_from_json(col("text"), StructType.fromDDL("a string")),
        )
        == expected
    )


def test_members_match_python_parser_on_random_and_corrupted_json(spark):
    rng = random.Random(7)
    valid_texts = [
        " " * (n % 2) + random_json(rng, depth=5, must_be_object=True)
        for n in range(1500)
    ]
    texts = valid_texts + [corrupt_text(rng, text) for text in valid_texts]
    for text, actual in zip(texts, spark_member_texts(spark, texts), strict=True):
        assert actual == python_member_texts(text), text


def test_preserves_long_and_deeply_nested_values(spark):
    nested_json = "[ " * 300 + "1.0" + " ]" * 300
    long_text = 'x"\\é' * 200_000
    (actual,) = spark_member_texts(
        spark,
        [f'{{"deep": {nested_json}, "long": {json.dumps(long_text)}, "last": 2.50}}'],
    )
    assert actual == {"deep": nested_json, "long": long_text, "last": "2.50"}


def test_detects_json_value_types(spark):
    text = r'{"a": "5", "b": 5, "c": "true", "d": true, "e": "{}", "f": {}, "g": [], "h": null, "i": ""}'
    members_df = create_df(spark, "text string", [(text,)]).select(
        explode(parse_object_members(col("text")))
    )
    json_types = [
        json_type
        for _, json_type in sorted(
            members_df.select("key", json_type_of(col("value"))).collect()
        )
    ]
    assert json_types == [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        None,
        "string",
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    schema = StructType.fromDDL(
        "s string, n bigint, x double, b boolean, o struct<s: string>, l array<string>"
    )
    cases = {
        '{"s": " a ", "n": -5, "x": 2, "b": false, "o": {"s": "", "t": 1}, "l": ["a", 1, null, ["b"]]}': (
            " a ",
            -5,
            2.0,
            False,
            ("",),
            ["a", None, None, None],
        ),
        r'{"s": 5, "n": "5", "x": "2", "b": "true", "o": "{\"s\": \"a\"}", "l": "[]"}': (
            None,
        )
        * 6,
        '{"S": "a", "n": 5.0, "x": -1e999, "b": 1, "o": [{}], "l": {}}': (
            None,
            None,
            float("-inf"),
            None,
            None,
            None,
        ),
        '{"n": 9223372036854775808, "x": 0.1, "o": {"s": "a", "s": "b"}, "l": []}': (
            None,
            None,
            0.1,
            None,
            ("b",),
            [],
        ),
        '{"s": "a", "s": null, "n": 1, "n": 5e0, "l": ["a"], "l": 3}': (None,) * 6,
    }
    assert evaluate(spark, cases, strict_from_json(col("text"), schema)) == list(
        cases.values()
    )


def test_rejects_type_without_json_equivalent(spark):
    with pytest.raises(TypeError, match="date"):
        parse_json_value(col("value"), DateType())


def test_single_mismatched_value_widens_inferred_type(spark):
    texts = [
        '{"whole": 1, "wide": 1, "part": 1, "mixed": 1, "flag": true, "inner": {}, "list": [], "void": null}',
        '{"whole": "x", "whole": -2, "wide": 9223372036854775808, "part": 1.0, "mixed": "1", "flag": null}',
        '{"whole": "cut off',
    ]
    assert row_multiset(
        infer_member_types(create_df(spark, "text string", zip(texts)), "text")
    ) == row_multiset(
        [
            ("whole", "bigint", 2, 0),
            ("wide", "double", 2, 0),
            ("part", "double", 2, 0),
            ("mixed", "string", 2, 0),
            ("flag", "boolean", 2, 1),
            ("inner", "struct", 1, 0),
            ("list", "array", 1, 0),
            ("void", "string", 1, 1),
        ]
    )
