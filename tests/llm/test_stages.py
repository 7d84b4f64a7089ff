"""Test sequential stage execution: cleanup of intermediate output and resuming after a failure."""

import pytest

from loadwright import SettingsError
from loadwright.folders import Folder
from loadwright.llm.stages import resume_stages, run_stages
from loadwright.scratch import Scratch
from tests.helpers import row_multiset


def without_multiples(of: int):
    def stage(spark, docs, tables):
        return Scratch(spark).keep(docs).rows.where(f"id % {of} != 0")

    return f"without_{of}", stage


def failing(spark, docs, tables):
    return docs.where("assert_true(id < 0, 'cut off') IS NULL")


STAGES = list(map(without_multiples, (2, 3, 5)))
EXPECTED_ROWS = [(1,), (7,), (11,)]


def test_only_final_stage_output_remains_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "loadwright.scratch.shared_folder", lambda spark: Folder(spark, str(tmp_path))
    )
    assert row_multiset(run_stages(STAGES, spark.range(12), "tables")) == row_multiset(
        EXPECTED_ROWS
    )
    assert [path.name.partition("-")[0] for path in tmp_path.iterdir()] == ["without_5"]


def test_resumes_from_failed_stage(spark, tmp_path):
    with pytest.raises(Exception, match="cut off"):
        resume_stages(
            [STAGES[0], ("without_3", failing)],
            spark.range(12),
            "tables",
            str(tmp_path),
        )
    results = resume_stages(
        [("without_2", failing), *STAGES[1:]], spark.range(12), "tables", str(tmp_path)
    )
    assert [result.row_count for result in results] == [6, 4, 3]
    assert row_multiset(spark.read.parquet(results[-1].path)) == row_multiset(
        EXPECTED_ROWS
    )


@pytest.mark.parametrize(
    ("stages", "tables"), [(STAGES[:2], "other tables"), (STAGES[1:2], "tables")]
)
def test_resume_rejects_output_from_different_input(spark, tmp_path, stages, tables):
    assert (
        resume_stages(STAGES[:2], spark.range(0), "tables", str(tmp_path))[-1].row_count
        == 0
    )
    with pytest.raises(SettingsError, match="was run on"):
        resume_stages(stages, spark.range(0), tables, str(tmp_path))
