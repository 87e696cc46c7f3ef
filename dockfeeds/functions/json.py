"""Column expressions for reading feed JSON with strict rules and for typing its text values.

Every JSON value is first read as text through ``from_json(.., 'map<string,string>')``: Spark keeps
key order, keeps the difference between a missing key and a JSON ``null`` (present key, NULL
value), and writes nested objects and arrays back as compact JSON text. Scalars keep their
JSON text, except strings, which lose their quotes. Where a string must not pass for another value,
``value_json`` and ``item_texts`` give its quotes back, and typed fields are read with their type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import JSON_OPTIONS

# Text that starts with a JSON object, allowing JSON white space before it.
STARTS_WITH_OBJECT = r"^[ \t\r\n]*\{"
# An optionally signed run of decimal digits: the only id text that names a station.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A JSON number.
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A JSON integer.
JSON_INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)\z"

# The start of text that a string shares with other JSON values.
NOT_ONLY_STRING = r"^(?:[\[{]|-?[0-9]|true\z|false\z|null\z)"
# A string among the items of a compact JSON array.
STRING_ITEM = r'[\[,]"(?:[^"\\]|\\.)*"[,\]]'

# ISO-8601 instants with an offset (+HH:MM or Z), optionally with fractional seconds.
ISO_INSTANT_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",)


def text_map(text: Column) -> Column:
    """Parse JSON object text into an ordered ``map<string,string>``; NULL if not an object."""
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def text_array(text: Column) -> Column:
    """Parse JSON array text into ``array<string>``, one element text per item."""
    return F.from_json(text, "array<string>", JSON_OPTIONS)


def map_array(text: Column) -> Column:
    """Parse a JSON array whose items are all objects or null; NULL if any item is not."""
    return F.from_json(text, "array<map<string,string>>", JSON_OPTIONS)


def has_key(m: Column, key: str) -> Column:
    """True when the object had the key, whatever its value (JSON null included)."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def value_text(m: Column, key: str) -> Column:
    """Text of a value as it appears in merged records: JSON null reads ``null``; missing is NULL."""
    return F.when(has_key(m, key), F.coalesce(m[key], F.lit("null")))


def quoted(text: Column) -> Column:
    """Text as a JSON string, with quotes and escapes."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def unquoted(json_text: Column) -> Column:
    """What a JSON string holds; other JSON text as it is."""
    return text_array(F.concat(F.lit("["), json_text, F.lit("]")))[0]


def value_json(text: Column, value: Column, key: str) -> Column:
    """Compact JSON text of the value that the object ``text`` has under ``key``; NULL for a NULL value.

    ``value`` is the value as a ``map<string,string>`` holds it. The object is read again only if a string
    under some ``key`` might be meant.
    """
    def reads_as(kind: str) -> Column:
        return F.from_json(text, f"`{key}` {kind}", JSON_OPTIONS)[key].isNotNull()

    other = (
        F.when(~value.rlike(NOT_ONLY_STRING), False)
        .when(~text.rlike(f'"{key}"[ \\t\\r\\n]*:[ \\t\\r\\n]*"'), True)
        .when(value.startswith("["), reads_as("array<string>"))
        .when(value.startswith("{"), reads_as("map<string,string>"))
        .when(value.isin("true", "false"), reads_as("boolean"))
        .when(value.rlike(NUMBER_TEXT), reads_as("double"))
        .otherwise(False)
    )
    return F.when(other, value).when(value.isNotNull(), quoted(value))


def item_texts(array: Column) -> Column:
    """Compact JSON text of every item of a compact JSON array, ``'null'`` for null items."""
    items = F.transform(text_array(array), lambda t: F.coalesce(t, F.lit("null")))
    kinds = F.when(array.rlike(STRING_ITEM), F.try_parse_json(array).cast("array<variant>"))
    with_quotes = F.zip_with(
        text_array(array), kinds,
        lambda t, v: F.when(F.schema_of_variant(v) == "STRING", quoted(t)).otherwise(F.coalesce(t, F.lit("null"))),
    )
    return F.coalesce(with_quotes, items)


def is_object_text(text: Column) -> Column:
    """Value text written back by the parser for a JSON object."""
    return text.startswith("{")


def is_array_text(text: Column) -> Column:
    return text.startswith("[")


def to_int_key(text: Column) -> Column:
    """A 32-bit station key from id text: an optional sign and decimal digits, in range; else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """An integer from JSON integer text; NULL for decimals, strings of other shape and null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """A double from JSON number text, exactly as written; NULL for anything else."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def to_bool(text: Column) -> Column:
    """A boolean from JSON ``true`` or ``false``; NULL for anything else."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def to_instant(text: Column) -> Column:
    """An ISO-8601 instant with offset or ``Z`` as a timestamp; NULL when it does not parse."""
    parsed = [F.try_to_timestamp(text, F.lit(p)) for p in ISO_INSTANT_PATTERNS]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
