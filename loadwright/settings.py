"""Settings loaded from flat JSON objects with dotted keys. See the README for the supported keys."""

import json
import math
from collections.abc import Mapping
from contextlib import suppress
from pathlib import Path
from typing import Self

from loadwright.errors import SettingsError
from loadwright.sources.profiles import DEFAULT_CONNECTIONS, LAKE_URL, Profile

_DATASOURCE_INFIX = ".datasource."


class Settings:
    """Key-value settings stored as strings. Null values are treated as missing."""

    def __init__(self, values: Mapping[str, object]):
        self._values = {
            key: value if isinstance(value, str) else json.dumps(value)
            for key, value in values.items()
            if value is not None
        }

    @classmethod
    def from_files(cls, *paths: str) -> Self:
        """Load and merge JSON files. Later files override earlier ones."""
        merged = {}
        for path in paths:
            try:
                merged = {
                    **merged,
                    **json.loads(Path(path).read_text(encoding="utf-8")),
                }
            except (OSError, ValueError, TypeError) as error:
                raise SettingsError(
                    f"can't read {path} as a JSON object: {error}"
                ) from error
        return cls(merged)

    def get(self, key: str, default: str | None = None) -> str | None:
        """Return a setting, or ``default`` if it is missing or empty."""
        return self._values.get(key) or default

    def require(self, key: str) -> str:
        """Return a setting, raising ``SettingsError`` if it is missing or empty."""
        if value := self.get(key):
            return value
        raise SettingsError(f"the setting {key} is missing")

    def number[N: (int, float)](self, key: str, default: N) -> N:
        """A positive number of the same type as its ``default``."""
        raw_value = self.get(key, str(default))
        with suppress(ValueError):
            if 0 < (value := type(default)(raw_value)) < math.inf:
                return value
        raise SettingsError(
            f"the setting {key} must be a positive number, not {raw_value!r}"
        )

    def names(self, key: str) -> list[str]:
        """Parse a setting as a comma-separated list. Return an empty list if it is missing."""
        return [part.strip() for part in self.get(key, "").split(",") if part.strip()]

    def is_on(self, key: str, default: bool = False) -> bool:
        """Return whether a boolean setting is true."""
        return self.get(key, str(default)).lower() == "true"

    def under(self, prefix: str) -> dict[str, str]:
        """Return the settings whose keys start with ``prefix``, with the prefix stripped."""
        return {
            key.removeprefix(prefix): value
            for key, value in self._values.items()
            if key.startswith(prefix)
        }

    def spark_settings(self) -> dict[str, str]:
        """Return the ``spark.*`` settings for the Spark session."""
        return {
            key: value
            for key, value in self._values.items()
            if key.startswith("spark.")
        }

    def profiles(self) -> list[Profile]:
        """Build the connection profiles from the ``<profile>.datasource.*`` settings."""
        names = dict.fromkeys(
            key.partition(_DATASOURCE_INFIX)[0]
            for key in self._values
            if _DATASOURCE_INFIX in key
        )
        return [self._profile(name) for name in names]

    def _profile(self, name: str) -> Profile:
        prefix = name + _DATASOURCE_INFIX
        url = self.require(prefix + "url")
        get_driver_class = self.get if url == LAKE_URL else self.require
        return Profile(
            name=name,
            url=url,
            driver_class=get_driver_class(prefix + "driver-class-name"),
            user=self.get(prefix + "username"),
            password=self.get(prefix + "password"),
            database=self._values.get(prefix + "database"),
            stated_family=self.get(prefix + "family"),
            connections=self.number(prefix + "connections", DEFAULT_CONNECTIONS),
            parallel_reads=self.is_on(prefix + "parallel-reads", default=True),
            insert_only=self.is_on(prefix + "insert-only"),
            spec_modes=self.is_on("spec.modes", default=True),
            options=self.under(prefix + "option."),
            client_options=self.under(prefix + "client-option."),
        )
