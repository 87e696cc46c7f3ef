"""Field names, output schemas and parser options shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

AVAILABILITY = "availability"
STATIONS = "stations"
FEEDS = (AVAILABILITY, STATIONS)

# Table of stored files for each feed.
FILE_TABLES = {AVAILABILITY: "avail_files", STATIONS: "station_files"}

# Nested object that each feed's entries carry and that the parser lifts into flat columns.
NESTED_FIELD = {AVAILABILITY: "availability", STATIONS: "center"}

# Entry fields each feed's schema defines; anything else is an unknown field.
KNOWN_ENTRY_FIELDS = {
    AVAILABILITY: ("id", "availability"),
    STATIONS: ("id", "in_service", "title", "subtitle", "number_of_locks", "center", "bounds"),
}

# Entry fields removed before records are merged (the nested objects that were flattened).
PRUNED_ENTRY_FIELDS = {AVAILABILITY: ("id", "availability"), STATIONS: ("id", "center", "bounds")}

# The eleven fields of a merged record, in output order.
MERGED_FIELDS = (
    "id",
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    "station_center_lat",
    "station_center_lon",
    "availability_bikes",
    "availability_locks",
    "availability_overflow_capacity",
    "updated_at",
)

AVAILABILITY_FIELDS = ("availability_bikes", "availability_locks", "availability_overflow_capacity")
METADATA_FIELDS = (
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    "station_center_lat",
    "station_center_lon",
)

# Typed output table.
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("in_service", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("number_of_locks", T.LongType()),
        T.StructField("station_center_lat", T.DoubleType()),
        T.StructField("station_center_lon", T.DoubleType()),
        T.StructField("availability_bikes", T.LongType()),
        T.StructField("availability_locks", T.LongType()),
        T.StructField("availability_overflow_capacity", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

OUTPUT_DDL = (
    "id BIGINT NOT NULL, in_service BOOLEAN, title STRING, subtitle STRING, number_of_locks BIGINT, "
    "station_center_lat DOUBLE, station_center_lon DOUBLE, availability_bikes BIGINT, "
    "availability_locks BIGINT, availability_overflow_capacity BOOLEAN, updated_at TIMESTAMP"
)

# Strict JSON: no single quotes, no NaN or Infinity, no comments, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Reasons a document ends early, and those that fail the job unless quarantine is chosen.
CUT_REASONS = (
    "null_entry",
    "missing_id",
    "null_nested",
    "empty_updated_at",
    "bad_id",
    "not_object",
    "nested_not_object",
)
FATAL_REASONS = ("empty_updated_at", "bad_id", "not_object", "nested_not_object")

# Document verdicts, in the order they are checked.
LINE_VERDICTS = ("not_json", "no_stations", "no_updated_at", "keep")

EARTH_RADIUS_M = 6371008.8
