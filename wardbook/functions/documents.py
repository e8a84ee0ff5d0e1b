"""Column expressions for reading, building and updating JSON documents.

Documents are stored as strings so that malformed ones are preserved when copied. `with_parsed_json`
parses the string into a variant once per row, and the `json_*` functions extract paths from that
column. A path is a dot-separated list of keys such as `vitals.heart_rate_bpm`; the empty path is
the document root.

Three cases are distinguished throughout: a value, a JSON null, and a missing path. In a malformed
document, every path is missing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sequence,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

# Name of the parsed document column exposed by `Database.documents`.
BODY = "body"

# Randomised to avoid collisions with keys in real documents.
_SENTINEL_KEY = f"seal_{secrets.token_hex(6)}"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Matches valid JSON up to and including the next number, which is captured in group 2.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'

# JSON grammar (RFC 8259). Strings are tokenised as S and all other values as V.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_CONTAINER_PATTERN = r"\[(?:[SV](?:,[SV])*+)?\]|\{(?:S:[SV](?:,S:[SV])*+)?\}"


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, prunable: bool = False
) -> DataFrame:
    """Parse the JSON in `input_col` into `output_col`, which is null for invalid JSON.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array and followed by a sentinel, which ends up as the second element only if the
    input was exactly one value. The array is kept because unwrapping it would copy the document.
    JSON nested about 1,000 levels deep exceeds the parser's limit and also yields null.

    With `prunable`, the column costs nothing if unused, but filtering on it repeats the parse.
    """
    wrapped = concat(lit("["), input_col, lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    has_sentinel = isnotnull(
        try_variant_get(output_col, f"$[1].{_SENTINEL_KEY}", "variant")
    )
    validated = when(has_sentinel, col(output_col))
    # A generator blocks predicate pushdown, which would otherwise repeat the parse for every path.
    validated = validated if prunable else explode(array(validated))
    return df.withColumn(output_col, try_parse_json(wrapped)).withColumn(
        output_col, validated
    )


def is_valid_json(input_col: str) -> Column:
    """Check whether a string is exactly one JSON value, with no limit on nesting depth.

    Repeatedly collapses the innermost arrays and objects until a single token remains. This is
    slow and intended as a fallback for input that Spark's parser rejects.
    """
    tokens = regexp_replace(translate(input_col, "SV", "??"), _STRING_PATTERN, "S")
    tokens = translate(regexp_replace(tokens, _SCALAR_PATTERN, "V"), " \t\r\n", "")
    passes = sequence(lit(0), regexp_count(tokens, lit(r"[\[{]")))

    def collapse_containers(acc: Column, _: Column) -> Column:
        # Once nothing can be collapsed, two characters are enough to rule out a single value.
        truncated = when(~acc.rlike(_CONTAINER_PATTERN), substring(acc, 1, 2))
        return truncated.otherwise(regexp_replace(acc, _CONTAINER_PATTERN, "V"))

    return aggregate(passes, tokens, collapse_containers).isin("S", "V")


def json_as(parsed_col: str, path: str, data_type: str) -> Column:
    """Cast the value at `path` to a Spark type; null for JSON null or if the cast fails."""
    return try_variant_get(parsed_col, f"$[0].{path}" if path else "$[0]", data_type)


def json_value(parsed_col: str, path: str = "") -> Column:
    """Extract the value at `path` as a variant; SQL null only if the path is missing."""
    return json_as(parsed_col, path, "variant")


def json_has(parsed_col: str, path: str) -> Column:
    """Check whether `path` exists, even if its value is JSON null."""
    return json_value(parsed_col, path).isNotNull()


def json_scalar(parsed_col: str, path: str) -> Column:
    """Extract `path` as text: strings unquoted, other values as JSON, and null for JSON null."""
    return _restore_decimal_point(
        json_as(parsed_col, path, "string"), json_value(parsed_col, path)
    )


def variant_to_text(value: Column) -> Column:
    """Convert an already extracted variant to text, using the same rules as `json_scalar`."""
    return _restore_decimal_point(value.cast("string"), value)


def json_text(parsed_col: str, path: str) -> Column:
    """Like `json_scalar`, but JSON null becomes the string `null`; only a missing path is null."""
    return coalesce(
        json_scalar(parsed_col, path), when(json_has(parsed_col, path), "null")
    )


def json_digits(parsed_col: str, path: str, most: int = 9) -> Column:
    """Extract `path` as an integer if it is one to `most` digits, quoted or not; else null."""
    text = json_as(parsed_col, path, "string")
    is_integer = text.rlike(rf"\A[0-9]{{1,{most}}}\z") & ~_is_fractional_type(
        json_value(parsed_col, path)
    )
    return when(is_integer, text.cast("int"))


def _is_fractional_type(value: Column) -> Column:
    """Check for a decimal variant. 72.0 is rendered as 72, so only the type distinguishes them."""
    return schema_of_variant(value).startswith("DECIMAL")


def _restore_decimal_point(text: Column, value: Column) -> Column:
    needs_decimal_point = text.rlike(r"\A-?[0-9]{1,18}\z") & _is_fractional_type(value)
    return concat(text, when(needs_decimal_point, ".0").otherwise(""))


def json_is_object(parsed_col: str, path: str = "") -> Column:
    """Check whether the value at `path` is an object; never null."""
    return json_as(parsed_col, path, "struct<>").isNotNull()


def json_members(parsed_col: str, path: str = "") -> Column:
    """Extract the object at `path` as a map of variants; null if it is not an object."""
    return json_as(parsed_col, path, "map<string,variant>")


def json_length(parsed_col: str, path: str) -> Column:
    """Count the array elements or object keys at `path`; 1 for a scalar, null if missing."""
    return coalesce(
        array_size(json_as(parsed_col, path, "array<variant>")),
        array_size(map_keys(json_members(parsed_col, path))),
        when(json_has(parsed_col, path), 1),
    )


def json_strings(parsed_col: str, path: str) -> Column:
    """Extract the distinct strings from the array at `path`; null if it is not an array."""
    strings = F.filter(json_as(parsed_col, path, "array<variant>"), is_string)
    return array_distinct(strings.cast("array<string>"))


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number. Numeric strings do not count."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def json_object(**members: Column) -> Column:
    """Build a JSON object string. Structs, arrays and variants nest; null becomes JSON null."""
    return as_json(struct(*(value.alias(key) for key, value in members.items())))


def json_embed(document: Column, key: str, raw_json: Column) -> Column:
    """Append `raw_json`, which must be valid, verbatim under `key` to a non-empty `json_object`."""
    unclosed = regexp_replace(document, r"\}\z", "")
    return concat(
        unclosed, lit(f',"{key}":'), coalesce(raw_json, lit("null")), lit("}")
    )


def as_json(value: Column | str) -> Column:
    """Serialise a struct, array, map or variant to JSON, keeping null fields."""
    return to_json(value, _KEEP_NULLS_OPTIONS)


def parse_members_lossless(document: Column | str) -> Column:
    """Parse a valid JSON object into a map for `json_set`, preserving numbers exactly as written.

    Variants round long numbers and reformat others, so numbers become sentinel-prefixed strings.
    """
    encoded = try_parse_json(
        regexp_replace(document, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL_KEY}$2"')
    )
    return try_variant_get(encoded, "$", "map<string,variant>")


def json_set(document: Column | str, updates: Column) -> Column:
    """Upsert `updates` (a map of variants) into the top level of a JSON object string.

    Other values are preserved, including the exact digits of numbers. Key order and escaping may
    change.
    """
    existing = parse_members_lossless(document)
    unchanged = map_filter(existing, lambda key, _: ~map_contains_key(updates, key))
    return regexp_replace(
        as_json(map_concat(unchanged, updates)), f'"{_SENTINEL_KEY}([^"]*)"', "$1"
    )
