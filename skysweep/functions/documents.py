"""Strict JSON parsing that requires valid UTF-8, standard syntax and no trailing content."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    crc32,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

from skysweep.functions import ColumnOrName, as_column

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def _text(document: ColumnOrName) -> Column:
    return as_column(document).cast("string")


def _parse_json_strict(
    document: ColumnOrName, element_type: str, get_checksum: Callable[[Column], Column]
) -> Column:
    """Parse a document into a single-element array.

    The result is empty unless there is exactly one JSON value, and null for invalid UTF-8.

    Spark's parser ignores everything after the first value. To detect trailing content, the text
    is wrapped in an array and followed by a sentinel element containing its checksum. The parser
    only reaches the sentinel if the text ends where its value ends.
    """
    text = _text(document)
    checksum = crc32(document).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
    valid_pairs = F.filter(
        array(from_json(wrapped, f"array<{element_type}>", _STANDARD_JSON)),
        lambda pair: (size(pair) == 2) & (get_checksum(get(pair, 1)) == checksum),
    )
    return when(is_valid_utf8(text), transform(valid_pairs, lambda pair: pair[0]))


def extract_string_fields(document: ColumnOrName, keys: dict[str, str]) -> Column:
    """Return a generator expression that yields one row with a column per entry in ``keys``.

    Each column holds the value of its top-level key if the document is a single JSON object and
    the value is a non-empty string, and null otherwise. Dots in keys are treated literally. For
    duplicate keys, the last value is used.
    """

    def non_empty_string(value: Column) -> Column:
        text = when(schema_of_variant(value) == "STRING", value.cast("string"))
        return when(text != "", text)

    def select_fields(parsed_values: Column) -> Column:
        value = get(parsed_values, 0)
        return struct(
            *(non_empty_string(value[key]).alias(name) for name, key in keys.items())
        )

    fields_ddl = "".join(f"`{key}`: variant, " for key in keys.values())
    parsed = _parse_json_strict(
        document, f"struct<{fields_ddl}seal: string>", lambda s: s["seal"]
    )
    return inline(transform(array(parsed), select_fields))


def json_error_reason(document: ColumnOrName) -> Column:
    """Return the reason a document is not a single JSON object, or null if it is valid."""
    text = _text(document)
    parsed = _parse_json_strict(
        document, "string", lambda s: split_part(s, lit('"'), lit(4))
    )
    return (
        when(text.isNull(), "missing")
        .when(~is_valid_utf8(text), "bad_utf8")
        .when(size(parsed) == 0, "bad_json")
        .when(~text.rlike(r"\A\s*+\{"), "not_object")
    )


def json_field_types(document: ColumnOrName) -> Column:
    """Return the ``json_key`` and ``kind`` of each distinct top-level field of a valid JSON object.

    Parsing as a map of strings would make ``"5"`` and ``5`` indistinguishable, so every string
    literal is first prefixed with a marker character.
    """

    def infer_field_type(key: Column, value: Column) -> Column:
        first_char = substring(value, 1, 1)
        json_type = (
            when(value.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(substr(key, lit(2)).alias("json_key"), json_type.alias("kind"))

    def keep_last_per_key(entries: Column) -> Column:
        sorted_entries = sort_array(
            transform(entries, lambda e, i: struct(e["key"], i.alias("at"), e["value"]))
        )
        return transform(
            array(sorted_entries),
            lambda arr: F.filter(
                arr, lambda e, i: ~e["key"].eqNullSafe(get(arr, i + 1)["key"])
            ),
        )[0]

    prefixed = regexp_replace(
        as_column(document).cast("string"), _STRING_LITERAL, '"s$1"'
    )
    entries = map_entries(from_json(prefixed, "map<string, string>", _STANDARD_JSON))
    return transform(
        keep_last_per_key(entries), lambda e: infer_field_type(e["key"], e["value"])
    )
