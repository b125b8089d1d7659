"""Strict parsing of JSON signal documents.

A parsed object maps each top-level key to its value's JSON `type` and `text`. In `text`, strings
are unescaped, nulls stay null, and all other values are serialized as JSON.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from crosswake.functions.clock import as_column

# The parser's default limits would reject large but valid documents as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING_LITERAL + r'|[\[\]{}]|[^"\[\]{}]++'
# Spark parses values of any nesting depth, but cannot return them as text beyond this depth.
_MAX_TEXT_DEPTH = 1000
# Matches exactly yyyy-MM-ddTHH:mm:ss, with up to six fractional digits.
_ISO_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_json_fields(body: Column | str) -> Column:
    """Parse `body` into a field map, or return null unless it is exactly one JSON object.

    Values are parsed as text, which makes 1 and "1" indistinguishable. A second parse of the
    `blank_json_strings` output recovers the types by position. Duplicate keys keep their last
    value, and values may be nested to any depth.
    """
    body = as_column(body)
    may_exceed_depth = regexp_count(body, lit(r"[\[{]")) >= _MAX_TEXT_DEPTH
    fallback_fields = when(
        may_exceed_depth,
        _let(_split_at_nested_values(body), _parse_fields_from_fragments),
    )
    return coalesce(_parse_typed_fields(body, body), fallback_fields)


def serialize_json_fields(fields: Column | str) -> Column:
    """Serialize a parsed field map back to a JSON object."""

    def serialize_member(entry: Column) -> Column:
        text = entry.value.text
        value = when(entry.value.type == "string", _quote_json_string(text)).otherwise(
            text
        )
        return concat(
            _quote_json_string(entry.key), lit(":"), coalesce(value, lit("null"))
        )

    members = array_join(transform(map_entries(fields), serialize_member), ",")
    return concat(lit("{"), members, lit("}"))


def get_field_text(fields: Column | str, name: str, json_type: str) -> Column:
    """Return a field's text if it matches `json_type`, else null. "integer" is a number subtype."""
    field = try_element_at(fields, lit(name))
    if json_type == "integer":
        return when(
            (field.type == "number") & field.text.rlike(r"\A-?\d+\z"), field.text
        )
    return when(field.type == json_type, field.text)


def blank_json_strings(json: Column | str) -> Column:
    """Replace every string literal in valid JSON with an empty string."""
    return regexp_replace(json, _STRING_LITERAL, '""')


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO timestamp as TIMESTAMP_NTZ, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once however often `fn` references it."""
    return transform(array(value), lambda x: fn(x))[0]


def _parse_typed_fields(body: Column, type_template: Column) -> Column:
    """Parse the fields of `body`, taking each type from the same position in `type_template`."""

    def attach_types(raw_fields: Column) -> Column:
        shapes = map_values(
            from_json(
                blank_json_strings(type_template),
                "map<string,string>",
                STRICT_JSON_OPTIONS,
            )
        )
        entries = zip_with(map_entries(raw_fields), shapes, _typed_entry)
        return when(
            raw_fields.isNotNull(), map_from_entries(_let(entries, _deduplicate_keys))
        )

    return _let(_parse_single_object(body), attach_types)


def _split_at_nested_values(body: Column) -> Column:
    """Split `body` into fragments, with its directly nested arrays and objects at odd indices."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        end = acc.end + length(token)
        split_offsets = (
            when((acc.depth == 1) & (depth == 2), array_append(acc.cuts, acc.end))
            .when((acc.depth == 2) & (depth == 1), array_append(acc.cuts, end))
            .otherwise(acc.cuts)
        )
        return struct(
            depth.alias("depth"), end.alias("end"), split_offsets.alias("cuts")
        )

    def extract_fragments(acc: Column) -> Column:
        ends = array_append(F.slice(acc.cuts, 2, size(acc.cuts)), length(body))
        return zip_with(
            acc.cuts, ends, lambda start, end: body.substr(start + 1, end - start)
        )

    initial_state = expr("named_struct('depth', 0, 'end', 0, 'cuts', array(0))")
    return aggregate(
        regexp_extract_all(body, lit(_TOKEN), 0),
        initial_state,
        consume_token,
        extract_fragments,
    )


def _parse_fields_from_fragments(pieces: Column) -> Column:
    """Parse fields from fragments. Nested values are only validated, then parsed as strings."""

    def join_fragments(rewrite_nested: Callable[[Column], Column]) -> Column:
        def rewrite_fragment(fragment: Column, index: Column) -> Column:
            return when(index % 2 == 1, rewrite_nested(fragment)).otherwise(fragment)

        return array_join(transform(pieces, rewrite_fragment), "")

    def is_malformed(fragment: Column, index: Column) -> Column:
        probe = concat(lit('{"skipped":'), fragment, lit(',"reached":true}'))
        sentinel = from_json(probe, "reached boolean", STRICT_JSON_OPTIONS).reached
        return (index % 2 == 1) & sentinel.isNull()

    type_template = join_fragments(
        lambda value: when(value.startswith("["), "[]").otherwise("{}")
    )
    return when(
        size(F.filter(pieces, is_malformed)) == 0,
        _parse_typed_fields(join_fragments(_quote_json_string), type_template),
    )


def _parse_single_object(body: Column) -> Column:
    """Parse one JSON object into a string map, keeping duplicate keys; null on trailing content.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect it,
    the body is parsed as an array element followed by a sentinel derived from the body's hash.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',{"'), sentinel, lit('":0}]'))

    def get_first_if_complete(values: Column) -> Column:
        is_complete = (size(values) == 2) & (
            get(map_keys(get(values, 1)), 0) == sentinel
        )
        return when(is_complete, get(values, 0))

    return _let(
        from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS),
        get_first_if_complete,
    )


def _typed_entry(entry: Column, shape: Column) -> Column:
    json_type = (
        when(shape.isNull(), "null")
        .when(shape == "", "string")
        .when(shape.isin("true", "false"), "boolean")
        .when(shape.startswith("["), "array")
        .when(shape.startswith("{"), "object")
        .otherwise("number")
    )
    value = struct(json_type.alias("type"), entry.value.alias("text"))
    return struct(entry.key.alias("key"), value.alias("value"))


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries.key

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry.key)

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _quote_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))
