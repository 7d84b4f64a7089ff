r"""Strict JSON parsing with column expressions.

``from_json`` alone is too permissive for hand-edited input: it ignores trailing content after the
first value, and it can't distinguish the number 5 from the string "5". Both are fixed by inserting a
space after every quote before parsing, so that ``{"a":"5","b":5}`` is parsed as
``{" a" :" 5" ," b" :5}``:

* Outside a string the space is ignored; inside, it acts as a marker that identifies strings.
* Every key in the input gets the marker. So if an unmarked sentinel key appended to the input is
  found at the expected position, the input was exactly one value.

In this module, a *JSON value* is the resulting marked text, or null for a JSON null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    btrim,
    concat,
    exists,
    from_json,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from loadwright.functions.columns import bind_once

_STRING_MARKER = " "
# The parser's default limits would reject valid JSON with long numbers, long strings or deep nesting.
_NO_LIMIT_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_OPTIONS = {
    **_NO_LIMIT_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# The first character of a JSON value determines its type. Any other prefix indicates a number.
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
# Non-string values that have only one JSON representation.
_CANONICAL_LITERAL_PATTERN = r"\A(-?[1-9][0-9]*|true|false)\z"
# Matches anything that could be a numeric member value other than a plain integer.
_FLOAT_PATTERN = r":\s*+(-?[0-9]++[.eE][0-9.eE+-]++|-0)"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\]}}]'
_NEXT_DELIMITER_PATTERN = rf'\G(?:\A\s*+|(?:[^"\[\]{{}},:]++|{_STRING_PATTERN}|{_FLAT_CONTAINER_PATTERN})*+)[\[\]{{}},:]'


def strict_from_json(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct of ``schema``, or null unless it is exactly one valid JSON object.

    Keys must match exactly, and the last value of a duplicate key wins. A member that is missing, null
    or of the wrong JSON type yields null for that field only.
    """
    return bind_once(
        _parse_single_object(text, _to_string_schema(schema)),
        lambda members: _to_typed_struct(members, schema),
    )


def parse_object_members(text: Column) -> Column:
    """Parse ``text`` into a map from key to JSON value, or null unless it is exactly one valid JSON object.

    The last value of a duplicate key wins.
    """
    return bind_once(
        _parse_marked_members(text),
        lambda members: _last_value_by_name(map_keys(members), map_values(members)),
    )


def extract_member_texts(members: Column, text: Column) -> Column:
    """Convert a subset of ``parse_object_members(text)`` to text: decoded strings, or raw JSON for other types.

    Spark normalizes 1.50 to 1.5 and [1, 2] to [1,2]. In the rare cases where that may have happened,
    the values are extracted directly from the source text.
    """

    def extract_from_source(raw_values: Column) -> Column:
        return transform_values(
            members, lambda name, value: _extract_text(value, raw_values[name])
        )

    def is_reformatted(number: Column) -> Column:
        return number.try_cast("double").cast("string") != number

    def may_differ_from_source(value: Column) -> Column:
        has_reformatted_numbers = exists(
            regexp_extract_all(text, lit(_FLOAT_PATTERN), 1), is_reformatted
        )
        is_exact = value.startswith(_STRING_MARKER) | value.rlike(
            _CANONICAL_LITERAL_PATTERN
        )
        return ~is_exact & (
            value.startswith("{") | value.startswith("[") | has_reformatted_numbers
        )

    raw_texts = _last_value_by_name(
        map_keys(_parse_marked_members(text)), _extract_raw_values(text)
    )
    parsed_texts = transform_values(
        members, lambda name, value: _extract_text(value, value)
    )
    return when(
        exists(map_values(members), may_differ_from_source),
        bind_once(raw_texts, extract_from_source),
    ).otherwise(parsed_texts)


def json_type_of(value: Column) -> Column:
    """Return the type of a JSON value: string, number, boolean, object or array, or null for a JSON null."""
    json_type = when(value.isNull(), None)
    for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def parse_json_value(value: Column, data_type: DataType) -> Column:
    """Parse a JSON value as ``data_type`` without coercion, returning null on a type mismatch.

    A bigint must have no decimal point or exponent and must fit in 64 bits.
    """
    match data_type:
        case StringType():
            return _extract_string(value)
        case BooleanType():
            return when(value == "true", True).when(value == "false", False)
        case LongType():
            return when(value.rlike(r"\A-?[0-9]+\z"), value).try_cast("bigint")
        case DoubleType():
            # The parser returns a number that overflows a double as "Infinity", including the quotes.
            return when(json_type_of(value) == "number", btrim(value, lit('"'))).cast(
                "double"
            )
        case ArrayType():
            elements = from_json(
                when(value.startswith("["), value), "array<string>", _NO_LIMIT_OPTIONS
            )
            return transform(
                elements,
                lambda element: parse_json_value(element, data_type.elementType),
            )
        case StructType():
            parsed = from_json(
                when(value.startswith("{"), value),
                _to_string_schema(data_type),
                _NO_LIMIT_OPTIONS,
            )
            return bind_once(
                parsed, lambda members: _to_typed_struct(members, data_type)
            )
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def parse_json_objects(values: Column, schema: StructType) -> Column:
    """Parse an array of JSON values as structs, like ``parse_json_value`` but in a single ``from_json`` call."""
    objects = transform(
        values, lambda value: when(value.startswith("{"), value).otherwise("null")
    )
    json_array = concat(lit("["), array_join(objects, ","), lit("]"))
    parsed = from_json(
        json_array, ArrayType(_to_string_schema(schema)), _NO_LIMIT_OPTIONS
    )
    return transform(parsed, lambda members: _to_typed_struct(members, schema))


def _strip_marker(marked: Column) -> Column:
    return substr(marked, lit(len(_STRING_MARKER) + 1))


def _extract_string(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), _strip_marker(value))


def _extract_text(value: Column, json_text: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), _strip_marker(value)).when(
        value.isNotNull(), json_text
    )


def _mark_strings(text: Column) -> Column:
    """Add the marker after each string delimiter, first rewriting escaped backslashes and quotes as Unicode escapes."""
    escaped = text
    for character in ("\\", '"'):
        escaped = replace(
            escaped, lit(f"\\{character}"), lit(f"\\u{ord(character):04x}")
        )
    return replace(
        when(text.contains('\\"'), escaped).otherwise(text),
        lit('"'),
        lit(f'"{_STRING_MARKER}'),
    )


def _parse_single_object(text: Column, object_type: DataType) -> Column:
    """Parse ``text`` into a map or struct of JSON values with marked keys, or null unless it is exactly one object."""
    wrapped = concat(lit('{"values":['), _mark_strings(text), lit(',{"closing":0}]}'))
    schema = StructType().add("values", ArrayType(object_type)).add("broken", "string")

    def unwrap_if_valid(parsed: Column) -> Column:
        sentinel = get(parsed["values"], 1)["closing"]
        return when(
            parsed["broken"].isNull() & sentinel.isNotNull(), parsed["values"][0]
        )

    return bind_once(from_json(wrapped, schema, _STRICT_OPTIONS), unwrap_if_valid)


def _parse_marked_members(text: Column) -> Column:
    """Parse ``text`` into a map with marked keys. Spark preserves member order and duplicate keys."""
    return _parse_single_object(text, MapType(StringType(), StringType()))


def _to_string_schema(schema: StructType) -> StructType:
    names = [*(_STRING_MARKER + name for name in schema.names), "closing"]
    return StructType([StructField(name, StringType()) for name in names])


def _to_typed_struct(members: Column, schema: StructType) -> Column:
    fields = (
        parse_json_value(members[_STRING_MARKER + field.name], field.dataType).alias(
            field.name
        )
        for field in schema
    )
    return when(members.isNotNull(), struct(*fields))


def _last_value_by_name(marked_names: Column, values: Column) -> Column:
    """Build a map from each unmarked key to its last value."""

    def build_deduplicated_map(names: Column) -> Column:
        entries = arrays_zip(names, reverse(values))
        return map_from_entries(
            F.filter(
                entries, lambda _, index: array_position(names, names[index]) > index
            )
        )

    def build_map(names: Column) -> Column:
        all_unique = size(array_distinct(names)) == size(names)
        return when(all_unique, map_from_arrays(names, values)).otherwise(
            bind_once(reverse(names), build_deduplicated_map)
        )

    return bind_once(transform(marked_names, _strip_marker), build_map)


def _extract_raw_values(text: Column) -> Column:
    """Extract the source text of each top-level value in a valid JSON object.

    The text is split after each bracket, comma and colon that isn't inside a string or an innermost
    container. The tokens between a top-level colon and the next top-level comma form one value.
    """

    def make_state(depth: Column, buffer: Column, completed_values: Column) -> Column:
        return struct(
            depth.alias("depth"), buffer.alias("begun"), completed_values.alias("found")
        )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        completed_values = state["found"]
        buffer = concat(state["begun"], token)
        is_opening = token.endswith("{") | token.endswith("[")
        is_closing = token.endswith("}") | token.endswith("]")
        inner_depth = depth + is_opening.cast("int")
        return make_state(
            inner_depth - is_closing.cast("int"),
            when(inner_depth > 1, buffer).otherwise(""),
            when(
                (depth == 1) & (is_closing | token.endswith(",")),
                array_append(completed_values, buffer),
            ).otherwise(completed_values),
        )

    tokens = regexp_extract_all(text, lit(_NEXT_DELIMITER_PATTERN), 0)
    values = aggregate(
        tokens,
        make_state(lit(0), lit(""), array().cast("array<string>")),
        consume_token,
    )["found"]
    return transform(
        values, lambda value: btrim(left(value, length(value) - 1), lit(" \t\r\n"))
    )
