"""Tests for the CLI and its settings."""

import json
from pathlib import Path

import pytest

from loadwright import Settings, SettingsError
from loadwright.operators.control_records import RECORD_SCHEMA
from tests.helpers import record, spec, step, write_parquet

EXAMPLES = Path(__file__).parents[1] / "examples"
SOUND = spec(step("t", "SELECT 1 AS id"))
FAULTY = spec(step("t", "", source="unknown"))


def write_json(path: Path, data: dict) -> str:
    path.write_text(json.dumps(data))
    return str(path)


@pytest.fixture
def records(spark, tmp_path) -> str:
    write_parquet(
        tmp_path / "topic" / "0.parquet",
        RECORD_SCHEMA,
        [record(1, FAULTY), record(2, SOUND)],
    )
    return str(tmp_path / "topic")


def test_profiles_load_from_settings_and_omit_secrets_from_repr():
    # These are dummy credentials.
    config = {
        "url": "jdbc:example://host?password=secret",
        "driver-class-name": "example.mysql",
        "password": "secret",
    }
    config |= {"connections": 3, "option.fetchsize": 50, "username": None}
    (profile,) = Settings(
        {f"my.mart.datasource.{name}": value for name, value in config.items()}
    ).profiles()
    assert (profile.name, profile.family) == ("my.mart", "mysql")
    assert profile.login == {"password": "secret", "fetchsize": "50"}
    assert (
        profile.spark_options["numPartitions"],
        profile.spark_options["fetchsize"],
    ) == ("3", "50")
    assert "secret" not in repr(profile)


@pytest.mark.parametrize("value", [0, -1, "soon", "nan", "inf"])
def test_numeric_setting_must_be_positive(value):
    with pytest.raises(SettingsError, match="positive number"):
        Settings({"poll.duration.mns": value}).number("poll.duration.mns", 1.0)


def test_settings_file_must_be_a_json_object(tmp_path):
    (tmp_path / "list.json").write_text("[]")
    with pytest.raises(SettingsError, match="list.json"):
        Settings.from_files(str(tmp_path / "list.json"))
