"""Stored feed files as lines, and their capture stamps.

A collector stores each fetched payload as ``.../<feed>/YYYY-MM-DD-HHMMSS-<name>.txt``; the stamp
is the fetch time in UTC. The jobs treat a file body as lines split at ``\\n`` with a ``\\r`` just
before it removed, so files written with ``\\r\\n`` read the same as those written with ``\\n``.
"""

from __future__ import annotations

import re
from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import AVAILABILITY, STATIONS

STAMP_FORMAT = "yyyy-MM-dd-HHmmss"
STAMP_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6})-"
# Period prefixes a selection accepts: a year, a month, a day or an hour of the stamp.
PERIOD_PATTERN = re.compile(r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(-[0-9]{2})?)?)?$")


def file_name(path: Column) -> Column:
    """Last segment of a stored path."""
    return F.substring_index(path, "/", -1)


def path_stamp(path: Column) -> Column:
    """Capture time from the file name's leading stamp, as a UTC timestamp; NULL if invalid."""
    stamp = F.regexp_extract(file_name(path), STAMP_PREFIX, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)))


def scan_lines(files: DataFrame, keep: tuple[str, ...] = ("network", "path")) -> DataFrame:
    """One row per line of each file: ``file_id``, the kept file columns, ``line_no``, ``value``.

    Bodies are split at ``\\n``, dropping one ``\\r`` before it; there is no line after a final break. Runs inside
    the scan's tasks; no line leaves the partition of its file.
    """
    cols = ["file_id", *keep]
    pieces = files.select(*cols, F.split("body", "\n", -1).alias("_pieces"))
    lines = pieces.select(*cols, F.size("_pieces").alias("_n"), F.posexplode_outer("_pieces").alias("_pos", "value"))
    broken, value = F.col("_pos") < F.col("_n") - 1, F.col("value")
    return lines.where(broken | (value != "")).select(
        *cols,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.when(broken & value.endswith("\r"), F.left(value, F.char_length(value) - 1)).otherwise(value).alias("value"),
    )


def validate_period(period: str) -> str:
    """Check a stamp prefix: ``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD`` or ``YYYY-MM-DD-HH``."""
    if not isinstance(period, str) or not PERIOD_PATTERN.match(period):
        raise ValueError(
            f"period {period!r} must be YYYY, YYYY-MM, YYYY-MM-DD or YYYY-MM-DD-HH"
        )
    return period


def period_dates(period: str) -> tuple[date, date]:
    """First and last date of a period; ValueError for one that no calendar has."""
    parts = [int(x) for x in validate_period(period).split("-")][:3]
    year, month, day = (parts + [0, 0])[:3]
    first = date(year, month or 1, day or 1)
    if day:
        return first, first
    return first, date(year, month or 12, monthrange(year, month or 12)[1])


FEED_FOLDERS = {AVAILABILITY: "availability", STATIONS: "stations"}


def select_snapshots(
    files: DataFrame, feed: str, period: str, network: str | None = None
) -> DataFrame:
    """Files whose name stamp falls in ``period``; the stamp, not ``modified_at``, decides.

    ``feed`` names which folder the files come from and is checked, not used to filter.
    """
    if feed not in FEED_FOLDERS:
        raise ValueError(f"unknown feed {feed!r}")
    validate_period(period)
    name = file_name(F.col("path"))
    selected = files
    if network is not None:
        # Equality on a plain column reaches the Parquet scan as a pushed filter.
        selected = selected.where(F.col("network") == network)
    captured = path_stamp(F.col("path"))
    # In a stamp, minutes follow the hour without a dash.
    prefix = period if len(period) == len("YYYY-MM-DD-HH") else period + "-"
    return selected.where(name.startswith(prefix) & captured.isNotNull()).withColumn(
        "captured_at", captured
    )


# DuckDB statement of the line scan over both feeds' file tables, used to check the Spark job.
SCAN_FEED_LINES_SQL = """
WITH files AS (
    SELECT file_id, path, body FROM avail_files
    UNION ALL
    SELECT file_id, path, body FROM station_files
), pieces AS (
    SELECT file_id, path, string_split(body, chr(10)) AS parts FROM files
), numbered AS (
    SELECT file_id, path, len(parts) AS n, unnest(parts) AS piece, generate_subscripts(parts, 1) AS line_no
    FROM pieces
)
SELECT file_id, path, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN line_no < n THEN regexp_replace(piece, chr(13) || '$', '') ELSE piece END AS value
FROM numbered
WHERE NOT (line_no = n AND piece = '')
"""

# DuckDB statement of the snapshot selection for the year 2020 over both feeds.
SELECT_SNAPSHOTS_SQL = """
WITH files AS (
    SELECT file_id, network, path FROM avail_files
    UNION ALL
    SELECT file_id, network, path FROM station_files
), named AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name FROM files
), stamped AS (
    SELECT *, try_strptime(regexp_extract(name, '^([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6})-', 1), '%Y-%m-%d-%H%M%S')
           AS captured_at
    FROM named
)
SELECT file_id, network, path, captured_at FROM stamped
WHERE starts_with(name, '2020-') AND captured_at IS NOT NULL
"""
