"""Publish observations as plain CSV files, one per network and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.enrich import lookup_join
from . import sinks

HEADER = "station_id,title,bikes,locks,updated_at\n"


def csv_field(value: Column) -> Column:
    """A value as CSV text: quoted only where it holds a comma, quote or line break; null is empty."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\n\r]'), quoted).otherwise(text)


def daily_csv_export(obs: DataFrame, meta: DataFrame, folder: str) -> DataFrame:
    """Write ``<network>/<day>.csv`` files under ``folder``; one row per file with its length and SHA-256.

    Days are UTC dates of the observations, which stand in order of time and station. ``meta`` gives the titles,
    one record per station; stations without one have an empty title.
    """
    named = lookup_join(obs, meta.select("station_key", "title"), "station_key", "left")
    time = F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [csv_field(f) for f in (F.col("station_key"), F.col("title"), F.col("bikes"), F.col("locks"), time)]
    lines = named.select(
        F.concat("network", F.lit("/"), F.to_date("updated_at").cast("string"), F.lit(".csv")).alias("name"),
        "updated_at",
        "station_key",
        F.concat(F.concat_ws(",", *fields), F.lit("\n")).alias("text"),
    )
    written = sinks.write_named_files(lines, folder, ["updated_at", "station_key"], header=HEADER)
    return written.select(
        F.regexp_extract("name", r"(?s)^(.*)/", 1).alias("network"),
        F.to_date(F.regexp_extract("name", r"([^/]*)\.csv$", 1)).alias("day"),
        "n_rows", "size_bytes", "sha256",
    )
