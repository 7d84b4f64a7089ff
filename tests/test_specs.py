"""Tests for the parsing rules shared by single specs and tables of specs. All specs, valid or not, are synthetic."""

import random

import pytest

from loadwright import Field, Mode, Profile, SpecError, Split
from loadwright.plans.spec import JobSpec, Step
from tests.helpers import spec, step
from tests.made_up_tables import generate_spec

EDGE_CASE_SPEC = r"""
    {"0-source": "gone", "process_id": 7.50, "0-source": "lake", "0-t\u0061rget": "warehouse", "0-id": "",
     "0-query": "SELECT \"a\\\" FROM b", "0-target-table": 1E2, "0-pre-query-0": "x", "0-pre-query-0": null,
     "0-field-k": {"id": "k", "targetField": "k", "type": "INTEGER", "autoIncr": false, "isPk": 1, "isPk": true},
     "0-parameter-k": -0, "0-parameter-list": [1,  {"a" : 2.0}], "0-parameter-a-field-b": false, "0-parameter-": "",
     "1-source": "null ", "1-target": "lake", "1-post-query-0": 5, "02-source": "lake", "2-target": "lake",
     "1-parameter-half": "a\ud800b 💶"}
"""


def parse_single_step(*fields: Field, **members: object) -> Step:
    (parsed_step,) = JobSpec.parse(
        spec(step("t", "SELECT 1", *fields, **members))
    ).steps()
    return parsed_step


@pytest.mark.parametrize(
    "text",
    [None, "", "[]", "{'process_id': 1}", '{"process_id": NaN}', '{"process_id": 1} x'],
)
def test_parse_requires_single_valid_json_object(text):
    with pytest.raises(SpecError, match="not one JSON object"):
        JobSpec.parse(text)


def test_process_id_is_required_but_may_be_empty():
    assert JobSpec.parse(spec(process_id="")).process_id == "1"
    with pytest.raises(SpecError, match="process_id"):
        JobSpec.parse(spec(process_id=None))


def test_parse_preserves_raw_values_and_uses_last_duplicate_key():
    parsed = JobSpec.parse(EDGE_CASE_SPEC)
    first, second = parsed.steps()
    assert (parsed.process_id, first.source, first.target) == (
        "7.50",
        "lake",
        "warehouse",
    )
    assert first.members.text("parameter-list") == '[1,  {"a" : 2.0}]'
    assert (first.statements("pre"), second.statements("post")) == ([], ["5"])


@pytest.mark.parametrize("switched_off", [None, "", "null", "NuLL"])
def test_step_parsing_stops_at_first_missing_source_or_target(switched_off):
    valid_step = step("t", "SELECT 1")
    for endpoint in ("source", "target"):
        assert (
            len(
                JobSpec.parse(
                    spec(valid_step, valid_step | {endpoint: switched_off}, valid_step)
                ).steps()
            )
            == 1
        )


def test_statement_parsing_stops_at_first_missing_or_empty_entry():
    parsed_step = parse_single_step(
        pre_query_0="a",
        pre_query_1=" ",
        pre_query_2="",
        pre_query_3="b",
        post_query_1="c",
    )
    assert (parsed_step.statements("pre"), parsed_step.statements("post")) == (
        ["a", " "],
        [],
    )


@pytest.mark.parametrize(
    ("jdbc_class", "table", "mode"),
    [
        ("com.mysql.cj.jdbc.Driver", "mart.t", Mode.APPEND),
        ("org.postgresql.Driver", "t", Mode.REPLACE),
        ("example.postgresql.over.mysql", "mart.t", Mode.APPEND),
        ("example.MySQL", "t", Mode.APPEND),
    ],
)
def test_target_dialect_determines_table_name_and_default_mode(jdbc_class, table, mode):
    target = Profile("p", "url", jdbc_class, database="mart")
    load = parse_single_step().load(target)
    assert (load.table, load.mode) == (table, mode)
    assert parse_single_step(mode="overwrite").load(target).mode == Mode.OVERWRITE


@pytest.mark.parametrize(
    ("members", "complaint"),
    [
        ({"mode": "merge"}, "unknown mode"),
        ({"mode": "upsert"}, "key field"),
        ({"order_by": "seq"}, "makes no sense"),
        ({"target_table": ""}, "0-target-table"),
        ({"field_x": {"id": "x"}}, "0-field-x"),
    ],
)
def test_invalid_step_raises_descriptive_error(members, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_single_step(**members).load(Profile("p", "lake"))


def test_split_uses_step_settings_and_falls_back_to_source_profile():
    key_field = Field("a", "b", key=True)
    source = Profile("p", "url", connections=3)
    assert (
        parse_single_step(key_field).split(Profile("p", "url", parallel_reads=False))
        is None
    )
    assert parse_single_step(key_field).split(source) == Split(["b"], 3, is_fixed=False)
    assert parse_single_step(key_field, split_by="x, y").split(source) == Split(
        ["x", "y"], 3
    )


@pytest.mark.parametrize("mode", ["", "nightly", "append"])
def test_step_mode_is_ignored_when_profile_disables_spec_modes(mode):
    target = Profile("p", "lake", "org.postgresql.Driver", spec_modes=False)
    assert parse_single_step(mode=mode).load(target).mode == Mode.REPLACE


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    return [
        EDGE_CASE_SPEC,
        spec(*[step("t", "SELECT 1")] * 12),
        "{",
        *(generate_spec(rng) for _ in range(400)),
    ]
