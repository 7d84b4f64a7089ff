"""Parse a single job spec for execution. See ``operators.spec_tables`` for parsing tables of specs.

A spec is a flat JSON object. The members of step N are prefixed with ``N-``; the README lists them.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass
from decimal import Decimal
from itertools import count, takewhile
from typing import Any, NamedTuple, NoReturn, Self

from loadwright.errors import SpecError
from loadwright.operators.field_map import Field, FieldMap
from loadwright.operators.spec_grammar import (
    DEFAULT_PROCESS_ID,
    FIELD_MEMBERS,
    REPLACING_FAMILY,
    DISABLED_PATTERN,
)
from loadwright.plans.load import Load, Mode
from loadwright.sources.profiles import Profile
from loadwright.sources.store import Split

_NAME_PREFIX_PATTERN = re.compile(r'\s*[{,]\s*(?=")')
_VALUE_PREFIX_PATTERN = re.compile(r"\s*:\s*")


class Member(NamedTuple):
    """A JSON member's decoded value and its text: the decoded string, or the raw JSON for other types."""

    value: Any
    text: str


@dataclass(frozen=True)
class Members:
    """The non-null members of a spec, optionally scoped to a name prefix."""

    by_name: Mapping[str, Member]
    prefix: str = ""

    def text(self, name: str) -> str | None:
        """Return a member's text, or None if it is missing."""
        return self.by_name[name].text if name in self.by_name else None

    def required(self, name: str) -> str:
        """Return a member's text, raising ``SpecError`` if it is missing or empty."""
        if text := self.text(name):
            return text
        raise SpecError(f"member {self.prefix}{name} is missing or empty")

    def under(self, prefix: str) -> "Members":
        """Return the members whose names start with ``prefix``, with the prefix stripped."""
        matching = {
            name.removeprefix(prefix): m
            for name, m in self.by_name.items()
            if name.startswith(prefix)
        }
        return Members(matching, self.prefix + prefix)


@dataclass(frozen=True)
class Step:
    """An active step: pre statements, one load and post statements. Members are validated on access."""

    number: int
    members: Members

    @property
    def source(self) -> str:
        """The name of the source profile."""
        return self.members.required("source")

    @property
    def target(self) -> str:
        """The name of the target profile, which is also used for the pre and post statements."""
        return self.members.required("target")

    @property
    def query(self) -> str:
        """The SQL query to run against the source."""
        return self.members.required("query")

    @property
    def fields(self) -> FieldMap:
        """The field mappings, in spec order."""
        fields = self.members.under("field-")
        return FieldMap(
            [
                _parse_field(fields.prefix + name, member.value)
                for name, member in fields.by_name.items()
            ]
        )

    def split(self, source: Profile) -> Split | None:
        """Return the partitioning for parallel reads, if any. Use ``split-by`` if set, else prefer the key columns."""
        if split_by := self.members.text("split-by"):
            return Split(
                [name.strip() for name in split_by.split(",")], source.connections
            )
        return (
            Split(self.fields.keys, source.connections, is_fixed=False)
            if source.parallel_reads
            else None
        )

    def statements(self, phase: str) -> list[str]:
        """Return the 'pre' or 'post' statements from index 0, stopping at the first missing or empty one."""
        return list(
            takewhile(
                bool, (self.members.text(f"{phase}-query-{index}") for index in count())
            )
        )

    def load(self, target: Profile) -> Load:
        """Build the step's load. The target's family sets the default mode, which the spec can override if allowed."""
        default_mode = (
            Mode.REPLACE if target.family == REPLACING_FAMILY else Mode.APPEND
        )
        if (
            mode := target.spec_modes and self.members.text("mode") or default_mode
        ) not in Mode:
            raise SpecError(f"unknown mode {mode!r}; expected one of {', '.join(Mode)}")
        if target.insert_only and mode not in (Mode.APPEND, Mode.INSERT_MISSING):
            raise SpecError(
                f"profile {target.name} may only insert, which isn't enough for mode {mode}"
            )
        parameters = self.members.under("parameter-")
        return Load(
            table=target.full_name(self.members.required("target-table")),
            mode=Mode(mode),
            fields=self.fields,
            parameters={
                name: member.text for name, member in parameters.by_name.items()
            },
            order_by=self.members.text("order-by"),
            version=self.members.text("version"),
            newer_than=self.members.text("newer-than"),
            change_day=self.members.text("change-day"),
        )


@dataclass(frozen=True)
class JobSpec:
    """A parsed spec with a process ID. Its other members have not been validated yet."""

    process_id: str
    members: Members

    @classmethod
    def parse(cls, spec_json: str | None) -> Self:
        """Parse exactly one strict JSON object. Duplicate keys keep the last value; nulls are treated as missing."""
        try:
            decoder = json.JSONDecoder(
                parse_int=Decimal, parse_constant=_reject_constant
            )
            if not isinstance(decoder.decode(spec_json or ""), dict):
                raise ValueError("it is another kind of value")
            raw_members = dict(_iter_raw_members(spec_json, decoder))
        except (ValueError, RecursionError) as error:
            raise SpecError(f"the spec is not one JSON object: {error}") from error
        members = Members(
            {
                name: member
                for name, member in raw_members.items()
                if member.value is not None
            }
        )
        if (process_id := members.text("process_id")) is None:
            raise SpecError("member process_id is missing")
        return cls(process_id or DEFAULT_PROCESS_ID, members)

    def steps(self) -> list[Step]:
        """Return the steps from index 0, stopping at the first whose source or target is missing, empty or 'null'."""
        steps = list(
            takewhile(
                _is_active, (Step(n, self.members.under(f"{n}-")) for n in count())
            )
        )
        if steps and self.members.text("0-id") is None:
            raise SpecError("member 0-id, the job's name, is missing")
        return steps


def fields_to_members(
    step: int, field_map: FieldMap
) -> dict[str, dict[str, str | bool]]:
    """Convert a field map to spec members, for building specs programmatically."""
    return {
        f"{step}-field-{field.target}": dict(
            zip(FIELD_MEMBERS, astuple(field), strict=True)
        )
        for field in field_map.fields
    }


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _iter_raw_members(
    text: str, decoder: json.JSONDecoder
) -> Iterator[tuple[str, Member]]:
    pos = 0
    while prefix_match := _NAME_PREFIX_PATTERN.match(text, pos):
        name, pos = decoder.raw_decode(text, prefix_match.end())
        start = _VALUE_PREFIX_PATTERN.match(text, pos).end()
        value, pos = decoder.raw_decode(text, start)
        yield _replace_lone_surrogates(name), Member(
            value,
            (
                _replace_lone_surrogates(value)
                if isinstance(value, str)
                else text[start:pos]
            ),
        )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with '?', as Spark does. JSON allows them, but they can't be logged or transmitted."""
    return text.encode(errors="replace").decode()


def _is_active(step: Step) -> bool:
    return not any(
        re.fullmatch(DISABLED_PATTERN, step.members.text(key) or "")
        for key in ("source", "target")
    )


def _parse_field(name: str, value: Any) -> Field:
    if isinstance(value, dict) and all(
        isinstance(value.get(key), type_) for key, type_ in FIELD_MEMBERS.items()
    ):
        return Field(
            *(
                _replace_lone_surrogates(value[key]) if type_ is str else value[key]
                for key, type_ in FIELD_MEMBERS.items()
            )
        )
    raise SpecError(
        f"member {name} needs the strings id, targetField and type and the booleans autoIncr and isPk"
    )
