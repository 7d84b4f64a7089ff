"""SQL text helpers that use position-preserving masking so regexes can match clauses safely."""

import re
from collections.abc import Callable, Iterable

_QUOTED_IDENTIFIER_PATTERN = r"`[^`]*`"
_QUOTED_OR_COMMENT_PATTERN = re.compile(
    rf"""(?P<name>{_QUOTED_IDENTIFIER_PATTERN})|(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|--[^\n]*|/\*.*?\*/""",
    re.DOTALL,
)
_LEADING_IDENTIFIER_PATTERN = re.compile(r"(?<![\w.`])`?(\w+)`?(?P<next>\.`?(\w*))?")
_NEW_TABLE_PREFIX_PATTERN = re.compile(r"\b(TABLE|VIEW|EXISTS|TO)\s+\Z", re.IGNORECASE)


def mask_literals(sql: str) -> str:
    """Mask string literals with '#' and comments with spaces."""
    return _QUOTED_OR_COMMENT_PATTERN.sub(
        lambda match: match["name"]
        or ("#" if match["string"] else " ") * len(match[0]),
        sql,
    )


def mask_nested_sql(sql: str) -> str:
    """Like ``mask_literals``, but also mask text inside parentheses with '#' and quoted identifiers with '_'."""
    depth, masked_chars = 0, []
    for character in re.sub(
        _QUOTED_IDENTIFIER_PATTERN,
        lambda match: "_" * len(match[0]),
        mask_literals(sql),
    ):
        depth -= character == ")"
        masked_chars.append("#" if depth > 0 else character)
        depth += character == "("
    return "".join(masked_chars)


def split_list(sql: str) -> list[str]:
    """Split on top-level commas, preserving each item's original text."""
    return [
        sql[slice(*match.span())]
        for match in re.finditer("[^,]+", mask_nested_sql(sql))
    ]


def strip_terminator(sql: str) -> str:
    """Remove a trailing semicolon so the statement can be used as a subquery."""
    masked_sql = mask_literals(sql).rstrip()
    return sql[: len(masked_sql) - 1] if masked_sql.endswith(";") else sql


def replace_qualifier(
    sql: str, old_names: Iterable[str], new_name: str, is_table: Callable[[str], bool]
) -> str:
    """Replace table qualifiers matching ``old_names`` (case-insensitive) with ``new_name``.

    A name that also appears on its own may be a table alias. In that case it is only treated as a
    database name when it precedes a table that exists or is being defined.
    """
    masked_sql = mask_literals(sql)
    old_qualifiers = {name.lower() for name in old_names}
    matches = [
        match
        for match in _LEADING_IDENTIFIER_PATTERN.finditer(masked_sql)
        if match[1].lower() in old_qualifiers
    ]
    possible_aliases = {match[1].lower() for match in matches if not match["next"]}
    for match in reversed([match for match in matches if match[3]]):
        if (
            match[1].lower() not in possible_aliases
            or _NEW_TABLE_PREFIX_PATTERN.search(masked_sql, 0, match.start())
            or is_table(match[3])
        ):
            sql = sql[: match.start()] + new_name + sql[match.start("next") :]
    return sql
