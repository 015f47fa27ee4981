"""Strict reading of JSON text that comes from outside."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    length,
    lit,
    nullif,
    schema_of_variant,
    size,
    transform,
    translate,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def extract_json_fields(text: Column, fields: str) -> Column:
    """Expand to one column per entry of `fields`, a list such as ``"a: bigint, b: float"``.

    A field that is missing or of another type is null and leaves the others intact. All fields
    are null unless the text is exactly one well-formed JSON object.

    This is a generator, which keeps later filters from being pushed below it, where each of them
    would parse the text again.
    """
    return inline(parse_single_object(text, fields))


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one well-formed JSON object. Never null."""
    return parse_single_object(text, "id: bigint")[0].isNotNull()


def extract_json_string(value: Column, path: str = "$") -> Column:
    """The string at `path` of a variant; null if a number, list or anything else stands there."""
    found = try_variant_get(value, path, "variant")
    return when(schema_of_variant(found) == "STRING", found.cast("string"))


def append_integer_field(document: Column, name: str, value: Column) -> Column:
    """A well-formed JSON object on one line, with an integer field added after all the others.

    The text is spliced rather than parsed, so nested, null and unknown fields stay as they are.
    """
    opening = btrim(translate(document, "\r\n\t", "   "))
    members = btrim(opening.substr(lit(2), length(opening) - 2))
    added = concat(lit(f'"{name}":'), value.cast("string"))
    return concat(lit("{"), concat_ws(",", nullif(members, lit("")), added), lit("}"))


def parse_single_object(text: Column, fields: str) -> Column:
    """An array of one element: the parsed object, or null.

    ``from_json`` ignores whatever follows the first value. Parsing the text as the first of two
    list elements makes it read to the end. The second holds a mark that no text can know, so a
    text that closes the list itself is found out.
    """
    listed = concat(lit("["), text, lit(f',{{"end_mark":"{_END_SENTINEL}"}}]'))
    parsed = from_json(
        listed, f"array<struct<{fields}, end_mark: string>>", _STRICT_JSON_OPTIONS
    )

    def first_of_two(values: Column) -> Column:
        is_whole = (size(values) == 2) & (get(values, 1)["end_mark"] == _END_SENTINEL)
        return when(is_whole, values[0].dropFields("end_mark"))

    return transform(array(parsed), first_of_two)
