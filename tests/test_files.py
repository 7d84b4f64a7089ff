"""Tests for file I/O (CSV, JSON Lines and partitioned Parquet) and loader-managed directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loadwright import SettingsError
from loadwright.folders import Folder, ManagedFolder
from loadwright.scratch import Scratch, shared_folder
from loadwright.sources.files import read_csv, write_csv, write_slices
from tests.helpers import row_multiset, data_files, create_df

SCHEMA = "n int, text string"


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb\r\nc\r",
        "\t",
        "#",
        "NULL",
        "﻿é💶\0",
        "x" * 300_000,
    ]
    rows = list(enumerate(texts))
    write_csv(
        create_df(spark, SCHEMA, [*rows, (None, None), (-1, "")]).coalesce(1),
        str(tmp_path / "csv"),
        rows_per_file=5,
    )
    assert len(list(tmp_path.glob("csv/*.csv"))) == 3
    assert row_multiset(read_csv(spark, str(tmp_path / "csv"), SCHEMA)) == row_multiset(
        [*rows, (None, None), (-1, None)]
    )


@pytest.mark.parametrize(
    "content", ["text,n\n1,2\n", "n,text\none,a\n", "n,text\n1,a,b\n"]
)
def test_rejects_csv_with_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_validates_csv_header_for_unselected_columns(spark, tmp_path):
    (tmp_path / "file.csv").write_text("n,other\n1,a\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), SCHEMA).select("n").collect()


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    write_slices(
        create_df(spark, SCHEMA, [(1, "kept"), (2, "reloaded")]), str(tmp_path), "text"
    )
    files_before = data_files(tmp_path / "text=kept")
    for rows in ([(3, "reloaded")], []):
        write_slices(create_df(spark, SCHEMA, rows), str(tmp_path), "text")
    assert row_multiset(spark.read.parquet(str(tmp_path))) == row_multiset(
        [(1, "kept"), (3, "reloaded")]
    )
    assert data_files(tmp_path / "text=kept") == files_before != {}


def test_folder_write_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new folder"))
    folder.write("note", b"first")
    with pytest.raises(FileExistsError):
        folder.write("note", b"second")
    assert (list(folder.names()), folder.read("note")) == (["note"], b"first")


def test_managed_folder_does_not_delete_external_paths(spark, tmp_path):
    parent = Folder(spark, str(tmp_path))
    with ManagedFolder(parent, "own").create() as managed:
        sibling = Folder(spark, f"{managed.path}-neighbour").create()
        for folder in (parent, sibling, managed / ".."):
            managed.remove_if_inside(folder)
    assert [path.name for path in tmp_path.iterdir()] == [Path(sibling.path).name]


def test_scratch_tables_are_stored_in_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark, "trial") as scratch:
        assert scratch.keep(spark.range(3)).row_count == 3
        assert list(checkpoint_dir.glob("trial-*/*/*.parquet"))
    assert not list(checkpoint_dir.glob("trial-*"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
