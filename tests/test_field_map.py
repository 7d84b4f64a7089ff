"""Tests for field mappings and casting to declared types."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from loadwright import Field, FieldMap, SpecError
from loadwright.functions.declared_types import parse_column, parse_value
from loadwright.operators.typed_rows import declared_schema, cast_to_declared_types
from tests.helpers import row_multiset, create_df

# (input text, date pattern, expected value) per declared type. An expected value of None marks invalid input.
CONVERSION_CASES = {
    "TEXT": [(" a ", None, " a "), ("", None, "")],
    "INTEGER": [
        (" +007 ", None, 7),
        ("-9223372036854775808", None, -(2**63)),
        *(
            (text, None, None)
            for text in [
                "9223372036854775808",
                "12.0",
                "1e3",
                "1_0",
                "٣",
                "5\n",
                "\t5",
                "",
                "-",
            ]
        ),
    ],
    "NUMERIC": [
        (" -0.25", None, Decimal("-0.25")),
        ("+3", None, 3),
        *(
            (text, None, None)
            for text in ["1e3", ".5", "5.", "NaN", "Infinity", "12d", "1,5", ""]
        ),
    ],
    "DATE": [
        (" 29/02/2024 ", "DD/MM/YYYY", date(2024, 2, 29)),
        ("20250131", "YYYYMMDD", date(2025, 1, 31)),
        ("01*31 (2025)", "MM*DD (YYYY)", date(2025, 1, 31)),
        ("29/02/2025", "DD/MM/YYYY", None),
        ("1/1/2025", "DD/MM/YYYY", None),
        ("31-01-2025", "DD.MM.YYYY", None),
        ("31/01/2025 x", "DD/MM/YYYY", None),
        ("01/01/0000", "DD/MM/YYYY", None),
        ("01/01/01/2025", "DD/DD/MM/YYYY", None),
        ("2025-01", "YYYY-MM", None),
        ("2025-01-31", "yyyy-MM-dd", None),
        ("2025-01-31", None, None),
    ],
}


@pytest.fixture
def source(spark):
    return create_df(
        spark, "id bigint, Name string, extra int", [(1, " a ", 5), (None, None, None)]
    )


def test_mapping_with_renames_selects_only_loaded_fields(source):
    field_map = FieldMap(
        [
            Field("NAME", "holder"),
            Field("id + 1", "next"),
            Field("id", "row_no", auto_increment=True),
        ]
    )
    mapped_df = field_map.apply(source)
    assert mapped_df.dtypes == [("holder", "string"), ("next", "bigint")]
    assert row_multiset(mapped_df) == row_multiset([(" a ", 2), (None, None)])


@pytest.mark.parametrize(
    "fields",
    [[], [Field("ID", "id", auto_increment=True), Field("name", "NAME", "INTEGER")]],
)
def test_mapping_without_renames_is_passthrough(source, fields):
    assert FieldMap(fields).apply(source).schema == source.schema
    assert FieldMap(fields).wrap("SELECT 1") == "SELECT 1"


def test_renamed_auto_increment_field_triggers_projection(source):
    field_map = FieldMap(
        [Field("id", "row_no", auto_increment=True), Field("extra", "extra")]
    )
    assert field_map.apply(source).columns == ["extra"]


def test_keys_exclude_auto_increment_fields():
    assert FieldMap(
        [Field("n", "sk", auto_increment=True, key=True), Field("c", "code", key=True)]
    ).keys == ["code"]


def test_rejects_mapping_with_only_auto_increment_fields():
    with pytest.raises(SpecError, match="auto-increment"):
        FieldMap([Field("id", "row_no", auto_increment=True)]).select_list()


def test_delete_conditions_use_only_key_fields_with_parameters():
    field_map = FieldMap(
        [Field("d", "day", "DATE"), Field("n", "number", "INTEGER"), Field("t", "text")]
    )
    parameters = {"day": "01-31-2025", "format": "MM-DD-YYYY", "text": "x"}
    assert field_map.keyed_by("day", "number").delete_conditions(parameters) == [
        ("day", date(2025, 1, 31))
    ]
    with pytest.raises(SpecError, match="no condition"):
        field_map.keyed_by("number").delete_conditions(parameters)
    with pytest.raises(SpecError, match="no target column d"):
        field_map.keyed_by("d")


@pytest.mark.parametrize("declared", CONVERSION_CASES)
def test_parse_value_is_strict(declared):
    for text, pattern, expected in CONVERSION_CASES[declared]:
        if expected is None:
            with pytest.raises(SpecError, match="can't be read"):
                parse_value(text, declared, pattern)
        else:
            assert parse_value(text, declared, pattern) == expected


@pytest.mark.parametrize("declared", CONVERSION_CASES)
def test_parse_column_follows_same_rules_as_parse_value(spark, declared):
    input_df = create_df(
        spark,
        "text string, pattern string",
        [case[:2] for case in CONVERSION_CASES[declared]],
    )
    parsed_df = input_df.withColumn(
        "value", parse_column(col("text"), declared, col("pattern"), "bigint")
    )
    assert row_multiset(parsed_df) == row_multiset(CONVERSION_CASES[declared])


def test_cast_splits_source_into_typed_and_rejected_rows(spark):
    rows = [
        (1, " 5", "31/01/2025"),
        (2, " ", None),
        (3, "2147483648", "31/02/2025 "),
        (4, "1", "soon"),
    ]
    field_map = FieldMap(
        [Field("qty", "quantity", "INTEGER"), Field("issued", "issued_on", "DATE")]
    )
    result = cast_to_declared_types(
        create_df(spark, "n int, qty string, issued string", rows),
        field_map,
        "DD/MM/YYYY",
        ["n"],
    )
    assert row_multiset(result.typed) == row_multiset(
        [(1, 5, date(2025, 1, 31)), (2, None, None)]
    )
    assert row_multiset(result.rejected) == row_multiset(rows[2:])
    assert row_multiset(result.faults) == row_multiset(
        [
            (3, "qty", "INTEGER", "2147483648"),
            (3, "issued", "DATE", "31/02/2025 "),
            (4, "issued", "DATE", "soon"),
        ]
    )


def test_declared_schema_excludes_auto_increment_fields(spark):
    field_map = FieldMap(
        [
            Field("a", "a", "NUMERIC"),
            Field("b", "b", "INTEGER", auto_increment=True),
            Field("c", "c d"),
        ]
    )
    assert declared_schema(field_map).simpleString() == "struct<a:double,c d:string>"


def test_rejects_unknown_type(source):
    field_map = FieldMap([Field("id", "id", "integer", key=True)])
    with pytest.raises(SpecError, match="unknown type"):
        cast_to_declared_types(source, field_map, "", [])
    with pytest.raises(SpecError, match="unknown type"):
        field_map.delete_conditions({"id": "1"})
