"""The collector's payloads: name checks, archive names, the archive manifest and fetch health."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import json as J
from ..schema import AVAILABILITY, STATIONS
from . import sequence as SQ

# Extensions the archive accepts, compared case-insensitively.
ALLOWED_EXTENSIONS = ("txt", "json")
# White space that splitting a name on white space removes, once the name is plain ASCII.
ASCII_SPACE = "[ \t\n\r\u000b\u000c\u001c-\u001f]"
NAME_STAMP_FORMAT = "yyyy-MM-dd-HHmmss"


def unique_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id; repeated log records are identical copies."""
    return fetches.dropDuplicates(["fetch_id"])


def has_allowed_extension(name: Column) -> Column:
    """A dot in the name, and the text after the last dot is ``txt`` or ``json`` in any case."""
    suffix = F.lower(F.substring_index(name, ".", -1))
    return F.coalesce(name.contains(".") & suffix.isin(*ALLOWED_EXTENSIONS), F.lit(False))


def fold_ascii(text: str | None) -> str | None:
    """Compatibility-decompose and keep only ASCII: ``é`` becomes ``e``, ``ø`` disappears."""
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.StringType())
def ascii_folded(names: pd.Series) -> pd.Series:
    return names.map(fold_ascii)


def secure_name(name: Column) -> Column:
    """A storage-safe name: ASCII only, ``/`` and white-space runs become ``_``, other symbols
    removed, and no leading or trailing ``.`` or ``_``."""
    s = ascii_folded(name)
    s = F.regexp_replace(s, "/", " ")
    s = F.regexp_replace(s, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")
    s = F.regexp_replace(s, f"{ASCII_SPACE}+", "_")
    s = F.regexp_replace(s, "[^A-Za-z0-9_.-]", "")
    return F.regexp_replace(s, "^[._]+|[._]+$", "")


def filter_extensions(fetches: DataFrame) -> DataFrame:
    """Per logged fetch: whether its requested name passes the extension check."""
    return fetches.select("fetch_id", "requested_name", has_allowed_extension(F.col("requested_name")).alias("accepted"))


def timestamped_name(fetches: DataFrame) -> DataFrame:
    """Per fetch with an accepted name: the archive name, fetch time prefixed, or why not."""
    ok = fetches.where(has_allowed_extension(F.col("requested_name")))
    return ok.select("fetch_id", "requested_name", *_stored_name(F.col("requested_name"), F.col("fetched_at")))


def _stored_name(requested: Column, fetched_at: Column) -> list[Column]:
    safe = secure_name(requested)
    has_dot = safe.contains(".")
    base = F.regexp_extract(safe, r"^(.*)\.([^.]*)$", 1)
    ext = F.regexp_extract(safe, r"^(.*)\.([^.]*)$", 2)
    stamp = F.date_format(fetched_at, NAME_STAMP_FORMAT)
    stored = F.when(has_dot, F.concat(stamp, F.lit("-"), base, F.lit("."), ext))
    reason = F.when(~has_dot, F.lit("no_extension"))
    return [stored.alias("stored_name"), reason.alias("reason")]


def archive_manifest(fetches: DataFrame) -> DataFrame:
    """One manifest row per fetch: feed, archive name, capture date, accepted and reason."""
    f = unique_fetches(fetches)
    allowed = has_allowed_extension(F.col("requested_name"))
    stored, reason = _stored_name(F.col("requested_name"), F.col("fetched_at"))
    f = f.select(
        "*",
        F.when(allowed, stored).alias("stored_name"),
        F.when(~allowed, F.lit("bad_extension")).otherwise(reason).alias("reason"),
    )
    name = F.lower("stored_name")
    feed = (
        F.when(name.contains("avail"), F.lit(AVAILABILITY))
        .when(name.contains("station"), F.lit(STATIONS))
        .otherwise(F.lit("other"))
    )
    return f.select(
        "fetch_id",
        "network",
        feed.alias("feed"),
        "stored_name",
        F.to_date("fetched_at").alias("capture_date"),
        F.col("stored_name").isNotNull().alias("accepted"),
        "reason",
        "fetched_at",
        "content_type",
        "http_status",
        "body",
    )


MANIFEST_COLUMNS = ("fetch_id", "network", "feed", "stored_name", "capture_date", "accepted", "reason")


def write_archive(manifest: DataFrame, path: str) -> None:
    """Append accepted payloads, bodies unchanged, partitioned by feed and capture date."""
    accepted = manifest.where(F.col("accepted")).select(
        "fetch_id", "network", "stored_name", "fetched_at", "content_type", "http_status", "body", "feed", "capture_date"
    )
    accepted.write.mode("append").partitionBy("feed", "capture_date").parquet(path)


def archived_files(archive: DataFrame, feed: str) -> DataFrame:
    """Archived payloads of one feed as stored files: the fetch id and archive name stand in
    for file id and path, so the feed parser and its ordering rules apply unchanged."""
    a = archive.where(F.col("feed") == feed)
    return a.select(
        F.col("fetch_id").alias("file_id"),
        "network",
        F.col("stored_name").alias("path"),
        F.col("fetched_at").alias("modified_at"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        "body",
    )


def first_line_parses(body: Column) -> Column:
    first = F.regexp_replace(F.substring_index(body, "\n", 1), "\r$", "")
    return F.coalesce(first.rlike(J.STARTS_WITH_OBJECT) & J.text_map(first).isNotNull(), F.lit(False))


def fetch_status_summary(fetches: DataFrame) -> DataFrame:
    """Daily fetch outcomes per network and HTTP status, and how many payloads were usable."""
    f = unique_fetches(fetches)
    status = F.coalesce(F.col("http_status").cast("string"), F.lit("none"))
    f = f.select(
        "network",
        F.to_date("fetched_at").alias("day"),
        status.alias("status"),
        has_allowed_extension(F.col("requested_name")).alias("_ok_name"),
        first_line_parses(F.col("body")).alias("_parsed"),
        F.octet_length("body").alias("_bytes"),
    )
    return f.groupBy("network", "day", "status").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("_ok_name"), 1)).alias("n_accepted_names"),
        F.count(F.when(F.col("_parsed"), 1)).alias("n_parsed"),
        F.sum("_bytes").cast("bigint").alias("total_body_bytes"),
    )


def payload_repeats(fetches: DataFrame) -> DataFrame:
    """Successful fetches whose body repeats the network's previous successful body exactly."""
    f = unique_fetches(fetches).where(F.col("http_status") == 200)
    f = f.select(
        "fetch_id", "network", "fetched_at",
        F.sha2(F.col("body"), 256).alias("_sha"), F.octet_length("body").alias("_len"),
    )
    paired = SQ.with_previous(f, ["network"], ["fetched_at", "fetch_id"], ["_sha", "_len"], F.to_date("fetched_at"))
    same = (F.col("_sha") == F.col("prev__sha")) & (F.col("_len") == F.col("prev__len"))
    rep = paired.where(F.col("prev_fetch_id").isNotNull() & same)
    return rep.select(
        "fetch_id",
        "network",
        "fetched_at",
        F.col("prev_fetch_id").alias("previous_fetch_id"),
        F.floor((F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("seconds_since_previous"),
    )


# DuckDB statement of the extension check over the fetch log, used to check the Spark job.
FILTER_EXTENSIONS_SQL = """
SELECT fetch_id, requested_name,
       coalesce(contains(requested_name, '.')
                AND lower(regexp_extract(requested_name, '[^.]*$')) IN ('txt', 'json'), false) AS accepted
FROM fetches
"""
