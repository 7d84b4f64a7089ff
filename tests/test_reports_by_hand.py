"""Synthetic records and hand-computed expected results for the spec, lineage and log reports."""

from datetime import date, datetime

import pytest

from loadwright import Field
from loadwright.folders import Folder
from loadwright.jobs import log, specs
from loadwright.operators.control_records import JOB_KEY_PREFIX
from loadwright.sources import journal
from tests.helpers import row_multiset, record, spec, step


def at(second: int) -> datetime:
    return datetime(2025, 1, 1, 0, 0, second)


PROFILES = [
    ("lake", "x", None),
    ("pg", "postgresql", "d"),
    ("my", "com.mysql.Driver", "mart"),
    ("off", None, "d"),
]
KEYS = (
    Field("d", "day", "DATE", key=True),
    Field("n", "n", "INTEGER", key=True),
    Field("s", "sk", "INTEGER", True),
)
RELOAD_SPEC = spec(
    step(
        "b",
        "SELECT * FROM A JOIN x.c ON 1",
        *KEYS,
        target="pg",
        mode="nightly",
        pre_query_0="p0",
        pre_query_2="p2",
    )
    | {
        "parameter-day": "31/01/2025",
        "parameter-format": "DD/MM/YYYY",
        "parameter-n": 1.5,
    },
    step(
        "A",
        "select 1 from b, (select 2 from B)",
        target="my",
        mode="",
        post_query_0="q0",
    ),
    {"source": "NULL"},
    process_id="",
)
INVALID_SPEC = spec(
    step("t", "", target="pg", mode="append", field_x=1),
    step("", "SELECT 1", target="off", mode="append"),
)
RECORDS = [
    *[record(1, RELOAD_SPEC, sent=at(1))] * 2,
    record(2, INVALID_SPEC, f"{JOB_KEY_PREFIX}-2", sent=at(2)),
    record(3, "{"),
    record(4, RELOAD_SPEC, key="other"),
]
LINES = [
    ("1", "step 0: fetched 9 rows", at(0)),
    *[("1", "run started", at(4))] * 2,
    ("1", "step 0: fetched 5 rows", at(5)),
    ("1", "step 1: fetched 0 rows", at(6)),
    ("1", "run succeeded", at(7)),
    ("1", "run failed: code 12\nline 2", at(7)),
    ("1", "run started", at(20)),
    ("2", "run failed: code 345", at(9)),
    ("2", "step 0: fetched 5 rows ", at(9)),
]

# The first column of the spec reports is the record's partition, which is omitted here.
EXPECTED = {
    specs.headers: [
        (1, True, "1", "test", 2),
        (2, True, "7", "test", 2),
        (3, False, None, None, None),
    ],
    specs.steps: [
        (1, 0, "lake", "pg", "SELECT * FROM A JOIN x.c ON 1", "b"),
        (1, 1, "lake", "my", "select 1 from b, (select 2 from B)", "A"),
        (2, 0, "lake", "pg", "", "t"),
        (2, 1, "lake", "off", "SELECT 1", ""),
    ],
    specs.fields: [
        (1, 0, "day", True, "d", "day", "DATE", False, True),
        (1, 0, "n", True, "n", "n", "INTEGER", False, True),
        (1, 0, "sk", True, "s", "sk", "INTEGER", True, False),
        (2, 0, "x", False, *[None] * 5),
    ],
    specs.parameters: [
        (1, 0, "day", "31/01/2025"),
        (1, 0, "format", "DD/MM/YYYY"),
        (1, 0, "n", "1.5"),
    ],
    specs.statements: [(1, 0, "pre", 0, "p0", 1), (1, 1, "post", 0, "q0", 2)],
    specs.faults: [
        (1, 0, "bad_parameter"),
        (2, 0, "no_query"),
        (2, 0, "bad_field"),
        (2, 0, "no_delete_condition"),
        (2, 1, "unknown_profile"),
        (2, 1, "no_target_table"),
        (3, None, "unreadable"),
    ],
    specs.output_columns: [
        (1, 0, True, "d AS day, n AS n", "day date, n int", "day, n"),
        *(
            (offset, step_index, False, None, "", "")
            for offset, step_index in [(1, 1), (2, 0), (2, 1)]
        ),
    ],
    specs.delete_conditions: [
        (1, 0, "day", "day", "DATE", True, None, None, None, date(2025, 1, 31)),
        (1, 0, "n", "n", "INTEGER", False, *[None] * 4),
    ],
    specs.routing: [
        (1, 0, "pg", "postgre", "replace", "b"),
        (1, 1, "my", "mysql", "append", "mart.A"),
        (2, 0, "pg", "postgre", "replace", "t"),
        (2, 1, "off", None, None, None),
    ],
    specs.unreachable_members: [
        (1, "0-pre-query-2", "inactive_statement"),
        (1, "2-source", "inactive_step"),
    ],
    specs.lineage: [
        ("a", "b", 1, 1, at(1)),
        ("x.c", "b", 1, 1, at(1)),
        ("b", "a", 1, 1, at(1)),
    ],
    specs.downstream_tables: [
        *[("a", "b", 1), ("b", "a", 1), ("x.c", "b", 1)],
        *[("a", "a", 2), ("b", "b", 2), ("x.c", "a", 2)],
    ],
    log.pickups: [(1, "1", at(4), 3, False), (2, "7", None, None, True)],
    log.runs: [
        ("1", at(4), at(7), "failed", 3, 5, 5),
        ("1", at(20), None, "unfinished", None, 1, 0),
    ],
    log.step_volumes: [
        (at(0).date(), 0, 2, 0, 14, 9, 1),
        (at(0).date(), 1, 1, 1, 0, 0, 1),
    ],
    log.failure_causes: [("code #", 2, 2, at(7), at(9))],
}


def test_journal_compacts_only_its_own_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FILES_PER_MERGE", 5)
    journal.Journal(Folder(spark, str(tmp_path)), "n int").append([{"n": -1}])
    (existing_file,) = tmp_path.glob("*.parquet")
    second_journal = journal.Journal(Folder(spark, str(tmp_path)), "n int")
    for i in range(30):
        second_journal.append([{"n": i}])
    assert row_multiset(second_journal.read()) == row_multiset(
        (i,) for i in range(-1, 30)
    )
    assert existing_file.exists() and len(list(tmp_path.glob("*.parquet"))) == 11
