"""Resolve connection profile names to stores."""

from collections.abc import Iterable

from loadwright.errors import SpecError
from loadwright.sources.jdbc import Database
from loadwright.sources.lake import Lake
from loadwright.sources.profiles import LAKE_URL, Profile
from loadwright.sources.store import Store


class Connections:
    """A registry of connection profiles and their stores. Profiles with the URL ``lake`` share the given lake."""

    def __init__(self, profiles: Iterable[Profile], lake: Lake):
        self._profiles = {profile.name: profile for profile in profiles}
        self._stores = {
            name: _create_store(profile, lake)
            for name, profile in self._profiles.items()
        }

    def profile(self, name: str) -> Profile:
        """Look up a profile by exact name, raising ``SpecError`` if it is unknown."""
        if name not in self._profiles:
            raise SpecError(f"unknown connection profile {name!r}")
        return self._profiles[name]

    def store(self, name: str) -> Store:
        """Return the store for the named profile."""
        return self._stores[self.profile(name).name]


def _create_store(profile: Profile, lake: Lake) -> Store:
    if profile.url == LAKE_URL:
        return lake
    return Database(lake.spark, profile, lake.receipts if profile.insert_only else None)
