"""Small tables with the ledger schemas, sampled from edge-case values. All rows, valid or invalid, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from loadwright import Field
from loadwright.jobs.invoices import CSV_SCHEMA
from loadwright.jobs.ledger import BALANCE_MAP, POSTING_MAP, build_daily_totals_query
from loadwright.operators.control_records import JOB_KEY_PREFIX, RECORD_SCHEMA
from tests.helpers import record, spec, step

PROFILES = [
    ("lake", "example.oracle.Thin", None),
    ("mart", "example.mysql.Connector", "mart_db"),
    ("warehouse", "example.postgresql.Connector", "warehouse_db"),
    ("bridge", "example.postgresql.over.mysql", "bridge_db"),
    ("nameless", "example.mysql.Connector", None),
    ("retired", None, "retired_db"),
]

_ACCOUNTS = [1, 1, 1, 1, 2, 3, 4, -5, 2**62, None]
_AMOUNTS = [
    Decimal("0.00"),
    Decimal("-0.01"),
    Decimal("12.50"),
    Decimal("9999999999999.99"),
    None,
]
_BRANCHES = ["B01", "B01", "B02", "b01", " B01 ", "", "é", None]
_CURRENCIES = ["EUR", "EUR", "USD", "EUR ", "usd", "", None]
_DAYS = [date(2025, 1, 31)] * 3 + [
    date(2025, 2, 1),
    date(2025, 2, 28),
    date(2025, 3, 31),
    date(2099, 12, 31),
    None,
]
_LONG_TEXT = "#x" * 20_000
_TEXTS = [
    "plain",
    "",
    " ",
    "NULL",
    'a, "b"',
    "it's",
    "c:\\dir\\",
    '\\"',
    "a\nb\r\nc\rd",
    "\té💶",
    _LONG_TEXT,
    None,
]
# The second timestamp falls in a daylight saving time gap in Central Europe.
_TIMES = [
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 2, 1),
    None,
]


def _random_row(rng: random.Random, *pools: list) -> tuple:
    return tuple(rng.choice(pool) for pool in pools)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows and add skew by repeating the first row to make up about a third of the result."""
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_postings(rng: random.Random) -> dict:
    rates = [0.25, 0.25, 0.0, float("nan"), None]
    statuses = ["POSTED", "PENDING", "VOID", "void", None]
    pools = (
        _ACCOUNTS,
        _BRANCHES,
        [1, 1, 2, 3, None],
        _DAYS,
        _AMOUNTS,
        _CURRENCIES,
        rates,
        statuses,
        _TIMES,
    )
    journal = [
        (txn, version, *_random_row(rng, *pools))
        for txn in range(160)
        for version in range(1, 2 + txn % 3)
    ]
    journal.append((999, 1, 6, None, None, None, None, None, None, "PENDING", None))
    loaded_rows = [row for row in journal if row[-1] != _TIMES[1]]
    stale_rows = [(txn, 1, *rng.choice(loaded_rows)[2:]) for txn in range(0, 200, 9)]
    balances = [
        _random_row(rng, _ACCOUNTS, _DAYS, _CURRENCIES, [0, 3], _AMOUNTS, _TEXTS)
        for _ in range(60)
    ]
    return {
        "src_postings": (
            """txn_id bigint, version_no int, acct_id bigint, branch_cd string, ledger_no int, book_dt date,
            amt decimal(15,2), ccy string, tax_rate double, status_cd string, changed_ts timestamp_ntz, memo string""",
            _with_duplicates(rng, [(*row, rng.choice(_TEXTS)) for row in journal]),
        ),
        "dw_postings": (
            """posting_id bigint, revision int, account_id bigint, branch_code string, ledger int, booked_on date,
            amount decimal(15,2), currency string, tax_rate double, status_code string, changed_at timestamp_ntz,
            load_note string""",
            _with_duplicates(
                rng,
                [(*row, rng.choice(_TEXTS)) for row in loaded_rows[:180] + stale_rows],
            ),
        ),
        "dw_balances": (
            """account_id bigint, booked_on date, currency string, posting_count bigint, total_amount decimal(25,2),
            review_note string""",
            _with_duplicates(rng, [(1, _DAYS[0], "EUR", 1, None, "kept"), *balances]),
        ),
        "branches": (
            "branch_cd string, branch_nm string, region_cd string",
            [("B01", "One", "N"), ("", "None", None)],
        ),
    }


def _generate_accounts(rng: random.Random) -> dict:
    segments = ["RETAIL", "retail", None]
    timestamps = [
        datetime(2025, 1, 1) + timedelta(hours=hours) for hours in range(12)
    ] + _TIMES
    pools = (
        _ACCOUNTS,
        _TEXTS,
        segments,
        _BRANCHES[1:3],
        [1, None],
        _AMOUNTS[3:],
        timestamps,
    )
    changes = [_random_row(rng, *pools) for _ in range(90)]
    changes += [
        (None,) * 7,
        (*(None,) * 6, timestamps[0]),
        (None, "", *(None,) * 5),
        (6, *(None,) * 6),
    ]
    parents = {1: None, 2: 1, 3: 2, 7: 7, 8: 9, 9: 8, 10: 9, 11: 404, 12: 11, 20: 3} | {
        n + 1: n for n in range(20, 40)
    }
    target_rows = [(6, 1, *(None,) * 6)] + [
        (
            account,
            account * 3,
            *_random_row(rng, _TEXTS, segments, _BRANCHES),
            parent,
            *_random_row(rng, _AMOUNTS, _TEXTS),
        )
        for account, parent in parents.items()
    ]
    return {
        "src_accounts": (
            """extract_seq bigint, acct_id bigint, holder_nm string, segment_cd string, branch_cd string,
            parent_acct_id bigint, credit_lim decimal(15,2), changed_ts timestamp_ntz""",
            [(seq, *change) for seq, change in enumerate(changes)],
        ),
        "dw_accounts": (
            """account_id bigint, account_sk bigint, holder_name string, segment_code string, branch_code string,
            parent_account_id bigint, credit_limit decimal(15,2), steward_note string""",
            target_rows,
        ),
    }


def _generate_documents(rng: random.Random) -> dict:
    counts = ["7", " +007 ", "-2147483648", "2147483648", "12.0", "٣", "5\n", "", None]
    numbers = ["1.50", "-3", " 0.1", "1e3", ".5", "NaN", " ", None]
    dates = [
        "31/01/2025",
        " 29/02/2024",
        "29/02/2025",
        "1/1/2025",
        "2025-01-31",
        "",
        None,
    ]
    invoice_rows = [
        (None,) * 6,
        *(
            _random_row(rng, _TEXTS, counts, numbers, dates, _BRANCHES, _TEXTS)
            for _ in range(120)
        ),
    ]
    field_pools = {
        "ref": [*_TEXTS, 5],
        "account": [1, -(2**63), 2**63, 1.0, "1", None],
        "amount": [2, 0.1, -1e20, "2"],
        "urgent": [True, False, "true", 0],
        "payer": [{"name": "Zoë", "zone": 1}, {}, [], "x"],
        "invoices": [["a", 1, None, ["b"]], [], "a", {}],
        "note": _TEXTS,
    }
    payments = [
        {
            name: rng.choice(pool)
            for name, pool in field_pools.items()
            if rng.random() < 0.8
        }
        for _ in range(60)
    ]
    bodies = [json.dumps(payment, indent=rng.choice([None, 1])) for payment in payments]
    bodies += [None, "", " ", "[]", "{}{}", '{"ref": "cut', "{'ref': 'a'}", bodies[0]]
    return {
        "src_invoices": (
            CSV_SCHEMA,
            [(seq, *row) for seq, row in enumerate(invoice_rows)],
        ),
        "src_payments": ("doc_seq bigint, body string", list(enumerate(bodies))),
    }


def generate_spec(rng: random.Random) -> str:
    """Generate a job spec with a random mix of valid and invalid values."""
    profiles = (
        [name for name, _, _ in PROFILES] * 3
        + ["warehouse"] * 9
        + ["unknown", "NuLL", "", None]
    )
    tables = ["a", "B", "c.d", "e_1", "f", "", None]
    param_values = [5, 0.25, " 7 ", "", "31/01/2025", "30/02/2025", "x", True, None]
    types = ["TEXT", "INTEGER", "NUMERIC", "DATE", "DATE", "text"]
    key_flags = [True] * 6 + [False, "yes"]

    def generate_step() -> dict:
        source, target, table, from_table, join_table = _random_row(
            rng, profiles, profiles, tables, tables[:5], tables[:5]
        )
        queries = [
            f"SELECT * FROM {from_table}",
            f'select "x_from y" from\n{from_table} JOIN {join_table}',
        ] * 3 + ["", None]
        fields = [
            Field(
                rng.choice([name, name.upper(), "x"]),
                name,
                *_random_row(rng, types, [False, True], key_flags),
            )
            for name in rng.sample(["k", "day", "a-b", "Z"], rng.randrange(4))
        ]
        options = {
            f"parameter-{name}": rng.choice(param_values)
            for name in ("k", "day", "unused")
        }
        options["parameter-format"] = rng.choice(
            ["DD/MM/YYYY", "DD/MM/YYYY", "YYYYMMDD", None]
        )
        for phase in ("pre", "post"):
            for index in [*range(rng.choice([0, 2, 12])), "01"]:
                options[f"{phase}-query-{index}"] = rng.choice(
                    ["DELETE FROM a", " call b()", " "] * 6 + ["", None]
                )
        return (
            step(table, rng.choice(queries), *fields, source=source, target=target)
            | options
        )

    steps = (generate_step() for _ in range(rng.choice([0, 1, 1, 2, 3, 12])))
    spec_json = spec(
        *steps, process_id=rng.choice(["", "1", 2, "3", "never run", None])
    )
    return spec_json.replace('"0-id"', '"0-ID"') if rng.random() < 0.1 else spec_json


def _generate_queue() -> tuple[str, list[tuple]]:
    reload_day = step(
        "dw_postings",
        "SELECT * FROM src_postings WHERE book_dt = DATE '2025-02-01'",
        *POSTING_MAP.keyed_by("booked_on").fields,
        target="warehouse",
        parameter_booked_on="01.02.2025",
        parameter_format="DD.MM.YYYY",
        post_query_0="UPDATE dw_postings SET load_note = 'it''s new, where = 1' WHERE amount IS NULL",
    )
    stage_totals = step(
        "totals",
        build_daily_totals_query("ccy = 'USD'"),
        *BALANCE_MAP.fields,
        target="mart",
    )
    publish_totals = step(
        "dw_balances",
        "SELECT * FROM totals",
        pre_query_0="DELETE FROM dw_balances WHERE currency <> 'EUR'",
    )
    delete_postings = step(
        "dw_balances",
        "SELECT * FROM dw_balances",
        post_query_0="DELETE FROM dw_postings",
    )
    payloads = [
        spec(reload_day),
        spec(
            stage_totals,
            step("totals", "SELECT * FROM nowhere"),
            delete_postings,
            process_id="",
        ),
        None,
        spec(delete_postings)[:-1],
        spec(delete_postings | {"target": "warehouse"}),
        spec(delete_postings | {"target": "nameless"}),
        spec(delete_postings | {"source": "retired"}),
        spec(delete_postings | {"source": "Null"}, delete_postings),
        spec(
            publish_totals,
            step("dw_balances", "SELECT * FROM totals WHERE 1 = 0", target="warehouse"),
            process_id=8,
        ),
    ]
    non_job_records = [
        record(1, spec(delete_postings), key=None),
        record(3, spec(delete_postings), key=JOB_KEY_PREFIX.upper()),
    ]
    return RECORD_SCHEMA, non_job_records + [
        record(2 * index, payload) for index, payload in enumerate(payloads)
    ]
