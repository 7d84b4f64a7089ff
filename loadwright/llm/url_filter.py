"""URL allowlists and blocklists, implemented as a sort-merge range join using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and all keys with a given prefix form one
interval in sort order. These intervals are nested or disjoint, so rules and URLs are sorted together and matched
by a sweep line with a stack of open intervals. The first pass finds the rule hosts that match each URL, and the
second finds the longest matching path for each of those. Neither side is broadcast, so lists can be any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)

from loadwright.functions.columns import column
from loadwright.llm.skew import attach
from loadwright.operators.ordered import OrderedRows
from loadwright.scratch import Scratch

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    scratch: Scratch,
    default: str = "allow",
    key: str = "page_id",
    url: str = "url",
    output: str = "judgement",
) -> DataFrame:
    """Add an ``output`` struct column with the host, path, rule and verdict of each ``url``.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains (ASCII
    case-insensitive) if its path is a prefix of the URL's path. Precedence goes to the longest combined host
    and path, then the longer host, then block over allow. If no rule matches, the rule is null and the
    verdict is ``default``. Rules with a null host or verdict are ignored, and a null path is treated as empty.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path continues up to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. All rows are returned, including duplicates.
    ``key`` is only used to mitigate skew from frequent URLs and may be null. An existing ``output`` column is
    replaced. Either table may be empty. The result can be read as long as ``scratch`` exists.
    """
    host, path = (
        regexp_extract(coalesce(column(url), lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    original_row = struct(
        *(column(name) for name in pages.columns if name.lower() != output.lower())
    )
    parsed_df = pages.select(
        original_row.alias("own"),
        column(key).alias("key"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    urls_df = scratch.keep(parsed_df.select("host", "path").distinct()).rows

    valid_rules_df = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host_key = _reverse_host_key(col("host"))
    rule = concat("host", "path")
    precedence = struct(
        length(rule),
        length("host"),
        col("verdict") == "block",
        "verdict",
        rule.alias("rule"),
    )

    host_prefixes_df = valid_rules_df.select(
        host_key.alias("prefix"), host_key.alias("value")
    )
    host_matches_df = _match_prefixes(
        urls_df.withColumn("point", host_key), host_prefixes_df, scratch
    )
    candidates_df = host_matches_df.select(
        "host", "path", explode("stack").alias("listed_host")
    )
    path_prefixes_df = valid_rules_df.select(
        concat(host_key, lit("/"), "path").alias("prefix"), precedence.alias("value")
    )
    points_df = candidates_df.select(
        "host", "path", concat("listed_host", lit("/"), "path").alias("point")
    )
    best_matches_df = (
        _match_prefixes(points_df, path_prefixes_df, scratch)
        .groupBy("host", "path")
        .agg(F.max(array_max("stack")).alias("winner"))
    )

    joined_df = attach(
        parsed_df, scratch.keep(best_matches_df).rows, ["host", "path"], "key", "left"
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return joined_df.select(
        "own.*", struct("host", "path", "winner.rule", verdict).alias(output)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``. The trailing dot prevents matches on a partial label."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _match_prefixes(
    points: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows whose point matches a prefix, with a stack of the matching values, shortest prefix first.

    The stack height is the number of intervals opened minus the number closed. Slot n holds the interval
    most recently opened at height n. The sorted events are split into evenly sized chunks, and each chunk's
    stack is carried over to the next.
    """
    # 0xFF never occurs in UTF-8, so appending it to a prefix gives an upper bound for all strings with that prefix.
    bounds_df = (
        prefixes.groupBy(col("prefix").cast("binary").alias("prefix"))
        .agg(F.max("value").alias("value"))
        .selectExpr(
            "stack(2, prefix, 1, value, concat(prefix, X'FF'), -1, NULL) AS (at, step, value)"
        )
    )
    bounds_df = (
        OrderedRows.of(bounds_df, [], ["at"], scratch)
        .with_running_total("height", col("step"))
        .rows
    )
    bounds_df, _, metrics = scratch.keep(
        bounds_df.drop("step"), height=coalesce(F.max("height"), lit(1))
    )

    events_df = bounds_df.withColumn("is_point", lit(False)).unionByName(
        points.withColumns(
            {"at": col("point").cast("binary"), "is_point": lit(True)}
        ).drop("point"),
        allowMissingColumns=True,
    )
    passthrough_cols = [name for name in points.columns if name != "point"]
    stack_slots = {
        f"place_{n}": when(col("height") == n, col("value"))
        for n in range(1, metrics["height"] + 1)
    }
    sweep = OrderedRows.of(
        events_df, [], ["at", "is_point", *passthrough_cols], scratch
    )
    sweep = sweep.with_previous_values(
        {"open": col("height"), **stack_slots}
    ).rows.where("is_point AND open > 0")
    return sweep.select(
        *passthrough_cols,
        F.slice(array(*stack_slots), 1, col("open").cast("int")).alias("stack"),
    )
