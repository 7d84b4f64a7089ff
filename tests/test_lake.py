"""Tests for Parquet tables in the Spark catalog: SQL statements, partitions, auto-increment and file preservation."""

import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loadwright import Field, FieldMap, Lake, Load, Mode, SettingsError, TableError
from loadwright.sources.lake.table import LakeTable
from tests.helpers import (
    row_multiset,
    data_files,
    create_df,
    session_settings,
    write_parquet,
)

SCHEMA = "id int, name string"
ROWS = [(1, "a"), (2, "where, set"), (3, None)]


@pytest.fixture
def given(lake, tmp_path) -> Path:
    """Attach a Parquet directory as table ``t`` and return its path."""
    write_parquet(tmp_path / "given" / "rows.parquet", SCHEMA, ROWS)
    lake.attach("t", str(tmp_path / "given"))
    return tmp_path / "given"


@pytest.mark.parametrize(
    ("statement", "after"),
    [
        ("DELETE FROM mart_db.t WHERE name <> 'where, set'", ROWS[1:]),
        (
            "DELETE FROM t x WHERE EXISTS (SELECT 1 FROM t y WHERE y.id = x.id + 1)",
            ROWS[2:],
        ),
        ("DELETE FROM t WHERE name NOT IN (SELECT name FROM t WHERE id > 1)", ROWS),
        ("DELETE FROM t", []),
        (
            "UPDATE t SET NAME = 'mart_db.t', id = t.id * 10 WHERE name IS NULL",
            [*ROWS[:2], (30, "mart_db.t")],
        ),
        (
            "UPDATE t SET id = (SELECT max(id) FROM t WHERE id < 3), name = NULL",
            [(2, None)] * 3,
        ),
        (
            "INSERT INTO t (name) SELECT 'it''s' FROM t WHERE id = 1;",
            [*ROWS, (None, "it's")],
        ),
        ("INSERT INTO t VALUES (4, NULL), (5, 'e')", [*ROWS, (4, None), (5, "e")]),
        (
            "DELETE FROM t mart_db WHERE mart_db.id IN (SELECT min(id) FROM mart_db.t)",
            ROWS[1:],
        ),
        ("INSERT OVERWRITE t VALUES (9, 'z')", [(9, "z")]),
        (
            "FROM VALUES (9, 'z') INSERT INTO TABLE mart_db.`t` SELECT *",
            [*ROWS, (9, "z")],
        ),
        ("ALTER TABLE t ADD COLUMN note string", [(*row, None) for row in ROWS]),
    ],
)
def test_statement_updates_table_without_modifying_attached_files(
    lake, given, statement, after
):
    files_before = data_files(given)
    lake.execute(statement)
    assert row_multiset(lake.read("t")) == row_multiset(after)
    assert data_files(given) == files_before


@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM nowhere",
        "UPDATE t SET colour = 1",
        "UPDATE t SET id = colour WHERE false",
        "INSERT OVERWRITE IDENTIFIER('t') VALUES (9, 'z')",
    ],
)
def test_invalid_statement_leaves_table_unchanged(lake, given, statement):
    with pytest.raises((AnalysisException, TableError)):
        lake.execute(statement)
    assert row_multiset(lake.read("t")) == row_multiset(ROWS)


def test_query_is_read_only(spark, lake, given):
    with pytest.raises(AnalysisException):
        lake.query("DROP TABLE t")
    assert row_multiset(lake.query("SELECT * FROM t; -- all rows")) == row_multiset(
        ROWS
    )
    assert spark.catalog.currentDatabase() == "default"


def test_non_parquet_table_accepts_statements_but_rejects_loads(spark, lake):
    lake.execute(f"CREATE TABLE other ({SCHEMA}) USING json")
    lake.execute("INSERT INTO other VALUES (1, 'a')")
    with pytest.raises(TableError, match="not a Parquet table"):
        Load("other").from_rows(create_df(spark, SCHEMA, ROWS), lake)
    assert row_multiset(lake.read("other")) == row_multiset(ROWS[:1])


def test_changes_rewrite_only_affected_partitions(spark, lake):
    schema = "id int, day date, name string"
    day = date(2025, 1, 31)
    rows = [
        (1, day, "a/b=c%20 'é'\\"),
        (2, day, None),
        (3, None, "null"),
        (4, day, "kept"),
    ]
    lake.execute(f"CREATE TABLE t ({schema}) USING parquet PARTITIONED BY (day, name)")
    Load("t").from_rows(create_df(spark, schema, rows), lake)
    (unchanged_file,) = (
        path for path in lake.read("t").inputFiles() if "name=kept" in path
    )

    lake.execute("UPDATE t SET id = -id WHERE id < 4")
    lake.execute("UPDATE t SET name = 'kept' WHERE id = -2")
    upsert = Load("t", Mode.UPSERT, FieldMap([Field("id", "id", key=True)]))
    upsert.from_rows(
        create_df(spark, schema, [(-3, day, None), (5, day, "kept")]), lake
    )

    updated_rows = [(-1, *rows[0][1:]), (-2, day, "kept"), (-3, day, None)]
    assert row_multiset(lake.read("t")) == row_multiset(
        [*updated_rows, rows[3], (5, day, "kept")]
    )
    assert unchanged_file in lake.read("t").inputFiles()


def test_upsert_without_partition_column_writes_one_file_per_partition(
    spark, lake, many_partitions
):
    lake.execute(
        "CREATE TABLE t (id bigint, name string, part int) USING parquet PARTITIONED BY (part)"
    )
    Load("t").from_rows(spark.range(300).selectExpr("id", "id % 10 AS part"), lake)
    upsert = Load("t", Mode.UPSERT, FieldMap([Field("id", "id", key=True)]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert.from_rows(spark.range(301).selectExpr("id", "'new' AS name"), lake)
    assert row_multiset(lake.read("t")) == row_multiset(
        [*((n, "new", n % 10) for n in range(300)), (300, "new", None)]
    )
    assert len(lake.read("t").inputFiles()) == 11


def test_rewrite_includes_externally_added_files(lake, tmp_path):
    write_parquet(tmp_path / "shared" / "first.parquet", SCHEMA, ROWS[:2])
    lake.execute(
        f"CREATE TABLE t ({SCHEMA}) USING parquet LOCATION '{tmp_path}/shared'"
    )
    assert lake.read("t").count() == 2
    write_parquet(tmp_path / "shared" / "second.parquet", SCHEMA, ROWS[2:])
    lake.execute("DELETE FROM t WHERE id = 1")
    assert row_multiset(lake.read("t")) == row_multiset(ROWS[1:])


def test_lake_removes_only_its_own_stale_directories(spark, lake, tmp_path):
    lake.save("t", create_df(spark, SCHEMA, ROWS).coalesce(1))
    files_before = data_files(tmp_path)
    second_lake = Lake(spark, lake.database, str(tmp_path / "lake"))
    for i in range(4):
        previous_df = second_lake.read("t")
        second_lake.save("t", create_df(spark, SCHEMA, [(i, "new")]))
    assert row_multiset(previous_df) == row_multiset([(2, "new")])
    assert files_before.items() <= data_files(tmp_path).items()
    assert len(data_files(tmp_path)) == len(files_before) + 2


def test_auto_increment_continues_from_existing_maximum(spark, lake, tmp_path):
    write_parquet(tmp_path / "given.parquet", "sk int, n bigint", [(40, -1)])
    lake.attach("t", str(tmp_path / "given.parquet"), auto_increment="SK")
    for _ in range(2):
        Load("t").from_rows(spark.range(0, 50, numPartitions=7).toDF("n"), lake)
    assert sorted(row.sk for row in lake.read("t").collect()) == list(range(40, 141))


@pytest.mark.parametrize("partitioned_by", [[], ["name"]])
def test_upsert_assigns_surrogate_keys_only_to_inserted_rows(
    spark, lake, partitioned_by
):
    lake.table("t").ensure(
        create_df(spark, f"sk int, {SCHEMA}", []).schema,
        partitioned_by,
        auto_increment="sk",
    )
    upsert = Load("t", Mode.UPSERT, FieldMap([Field("id", "id", key=True)]))
    for rows in ([(1, "old")], [(2, "added"), (1, "changed")]):
        upsert.from_rows(create_df(spark, SCHEMA, rows).coalesce(1), lake)
    assert row_multiset(lake.read("t")) == row_multiset(
        [(1, 1, "changed"), (2, 2, "added")]
    )


def test_rejects_existing_lake_missing_from_catalog(spark, lake, tmp_path):
    lake.save("t", create_df(spark, SCHEMA, ROWS))
    with pytest.raises(SettingsError, match="lasting metastore"):
        Lake(spark, f"{lake.database}_forgotten", str(tmp_path / "lake"))


def test_query_includes_externally_added_files_after_short_delay(lake, tmp_path):
    write_parquet(tmp_path / "shared" / "first.parquet", SCHEMA, ROWS[:2])
    lake.execute(
        f"CREATE TABLE t ({SCHEMA}) USING parquet LOCATION '{tmp_path}/shared'"
    )
    assert lake.query("SELECT * FROM t").count() == 2
    write_parquet(tmp_path / "shared" / "second.parquet", SCHEMA, ROWS[2:])
    time.sleep(1.1)
    assert row_multiset(lake.query("SELECT * FROM t")) == row_multiset(ROWS)


def test_rejects_invalid_table_name(lake):
    with pytest.raises(TableError, match="not a table name"):
        lake.table("../elsewhere")


def test_dropping_attached_table_preserves_its_files(lake, given):
    files_before = data_files(given)
    lake.execute("DROP TABLE t")
    assert not lake.exists("t") and data_files(given) == files_before


def test_attached_table_preserves_partitioning_and_copies_only_modified_partitions(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "url-tokens"
    for part in range(1, 5):
        write_parquet(
            source_dir / f"p=0{part}" / "rows.parquet", "id int", [(part,), (-part,)]
        )
    files_before = data_files(source_dir)
    lake.attach("t", str(source_dir))
    lake.execute("DELETE FROM t WHERE p = 1 OR id = -2")
    lake.execute("INSERT INTO t VALUES (30, 3), (50, 5)")
    expected_rows = [(2, 2), (3, 3), (-3, 3), (30, 3), (4, 4), (-4, 4), (50, 5)]
    assert row_multiset(lake.read("t")) == row_multiset(expected_rows)
    assert [
        path.rsplit("/", 2)[1]
        for path in lake.read("t").inputFiles()
        if source_dir.name in path
    ] == ["p=04"]

    lake.execute("INSERT INTO t PARTITION (p = 4) VALUES (40)")
    assert row_multiset(lake.read("t")) == row_multiset([*expected_rows, (40, 4)])
    assert data_files(source_dir) == files_before


@pytest.mark.parametrize(
    ("first_write", "after"),
    [
        ("DELETE FROM by_id WHERE id = 1", ROWS[1:]),
        ("INSERT INTO by_id (id) VALUES (1)", [*ROWS, (1, None)]),
        ("TRUNCATE TABLE by_id", []),
    ],
)
def test_first_write_applies_requested_partitioning(lake, given, first_write, after):
    lake.attach("by_id", str(given / "rows.parquet"), partitioned_by=["ID"])
    lake.once("first", lambda store: store.execute(first_write))
    unchanged_files = {
        path for path in lake.read("by_id").inputFiles() if "id=2" not in path
    }
    lake.execute("UPDATE by_id SET name = name WHERE id = 2")
    lake.execute("INSERT INTO by_id (id) VALUES (7)")
    assert row_multiset(lake.read("by_id").select("id", "name")) == row_multiset(
        [*after, (7, None)]
    )
    assert unchanged_files <= set(lake.read("by_id").inputFiles()) and all(
        "/id=" in path for path in unchanged_files
    )


def test_rejects_empty_string_partition_value(spark, lake):
    lake.execute(f"CREATE TABLE t ({SCHEMA}) USING parquet PARTITIONED BY (name)")
    Load("t").from_rows(create_df(spark, SCHEMA, ROWS), lake)
    upsert = Load("t", Mode.UPSERT, FieldMap([Field("name", "name", key=True)]))
    for load in (Load("t"), upsert):
        with pytest.raises(Exception, match="can't hold empty text"):
            load.from_rows(create_df(spark, SCHEMA, [(4, "d"), (5, "")]), lake)
    with pytest.raises(Exception, match="can't hold empty text"):
        lake.execute("UPDATE t SET name = '' WHERE id = 1")
    assert row_multiset(lake.read("t")) == row_multiset(ROWS)


def test_consecutive_statements_are_batched_into_one_rewrite_unless_one_fails(
    lake, given, monkeypatch
):
    writes, original_write = [], LakeTable._write
    monkeypatch.setattr(
        LakeTable,
        "_write",
        lambda table, df: writes.append(df) or original_write(table, df),
    )
    batchable_dml = [
        "UPDATE t SET id = id + 1",
        "DELETE FROM t WHERE id = 2",
        "UPDATE t SET name = 'x' WHERE id = 4",
    ]
    assert (
        lake.execute_leading(
            [*batchable_dml, "DELETE FROM t WHERE id = (SELECT min(id) FROM t)"]
        )
        == 3
    )
    assert len(writes) == 1
    assert (
        lake.execute_leading(
            ["DELETE FROM t WHERE id = 3", "UPDATE t SET id = 1 / (id - 4)"]
        )
        == 1
    )
    assert row_multiset(lake.read("t")) == row_multiset([(4, "x")])


def test_compaction_rewrites_only_partitions_with_many_small_files(spark, lake):
    lake.execute(
        "CREATE TABLE t (id bigint, part int) USING parquet PARTITIONED BY (part)"
    )
    for i in range(4):
        Load("t").from_rows(
            create_df(spark, "id bigint, part int", [(i, min(i, 1))]), lake
        )
    (unchanged_file,) = (
        path for path in lake.read("t").inputFiles() if "part=0" in path
    )
    lake.table("t").compact(small_files=2)
    assert row_multiset(lake.read("t")) == row_multiset(
        [(0, 0), (1, 1), (2, 1), (3, 1)]
    )
    assert (
        len(lake.read("t").inputFiles()) == 2
        and unchanged_file in lake.read("t").inputFiles()
    )


def test_incremental_load_prunes_earlier_date_partitions(spark, lake, tmp_path):
    schema = "id int, changed timestamp_ntz"
    timestamps = [datetime(2025, 1, day, hour) for day in (1, 2, 3) for hour in (8, 9)]
    for i, timestamp in enumerate(timestamps):
        write_parquet(
            tmp_path / "source" / f"day={timestamp.date()}" / f"{i}.parquet",
            schema,
            [(i, timestamp)],
        )
    lake.attach("source", str(tmp_path / "source"))
    lake.save("t", create_df(spark, schema, [(2, timestamps[2])]))
    # Corrupt this file so that the load fails if its partition is not pruned.
    (tmp_path / "source" / "day=2025-01-01" / "0.parquet").write_text("not Parquet")
    fields = FieldMap([Field("id + 0", "id"), Field("changed", "changed")])
    Load("t", fields=fields, newer_than="changed", change_day="day").from_query(
        lake, "SELECT * FROM source", lake
    )
    assert row_multiset(lake.read("t")) == row_multiset(list(enumerate(timestamps))[2:])


def test_unpartitioned_table_joins_once_and_skips_rewrite_when_filter_matches_no_rows(
    spark, lake, given
):
    def count_join_executions(action) -> int:
        list_executions = (
            spark._jsparkSession.sharedState().statusStore().executionsList
        )
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        last_id = list_executions().last().executionId()
        action()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent_executions = list_executions().takeRight(50)
        runs = (recent_executions.apply(i) for i in range(recent_executions.size()))
        return sum(
            run.executionId() > last_id and "Join" in run.physicalPlanDescription()
            for run in runs
        )

    lake.execute("UPDATE t SET name = 'x' WHERE id > 3")
    assert all(given.name in path for path in lake.read("t").inputFiles())
    assert (
        count_join_executions(
            lambda: lake.execute(
                "DELETE FROM t a WHERE EXISTS (SELECT 1 FROM t WHERE id = a.id + 2)"
            )
        )
        == 1
    )
    replace_slices = Load(
        "t", Mode.REPLACE_SLICES, FieldMap([Field("id", "id", key=True)])
    )
    assert (
        count_join_executions(
            lambda: replace_slices.from_rows(
                create_df(spark, SCHEMA, [(2, "new")]), lake
            )
        )
        == 1
    )
    assert row_multiset(lake.read("t")) == row_multiset([(2, "new"), ROWS[2]])
