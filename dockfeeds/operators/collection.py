"""Health of the collection itself: file timing, stalls, staleness, repeats and input quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..schema import AVAILABILITY, KNOWN_ENTRY_FIELDS
from ..session import checkpointed
from ..sources.files import path_stamp, scan_lines
from . import parse as P
from . import sequence as SQ

# Stand-in day for rows without a valid stamp, ordered before every real day.
NO_STAMP_DAY = "1900-01-01"


def _stamp_day(col: str = "stamp"):
    return F.coalesce(F.to_date(F.col(col)), F.lit(NO_STAMP_DAY).cast("date"))


def stamped_documents(lines: DataFrame, feed: str = AVAILABILITY, exact_envelope: bool = False) -> DataFrame:
    """Parsed documents with the path stamp of their file."""
    docs = P.documents(lines, feed, exact_envelope=exact_envelope)
    return docs.withColumn("stamp", path_stamp(F.col("path")))


def stalled_feed_runs(docs: DataFrame) -> DataFrame:
    """Runs of two or more consecutive accepted documents of a network with the same updated_at."""
    d = P.keep_where(docs, (F.col("verdict") == "keep") & F.col("updated_at_text").isNotNull())
    d = d.select("network", "file_id", "line_no", "stamp", "updated_at_text")
    order = ["stamp", "file_id", "line_no"]
    day = _stamp_day()
    paired = SQ.with_previous(d, ["network"], order, ["updated_at_text"], day)
    paired = paired.withColumn(
        "_start",
        F.col("prev_updated_at_text").isNull() | (F.col("prev_updated_at_text") != F.col("updated_at_text")),
    )
    runs = SQ.number_runs(paired, ["network"], order, "_start", day)
    agg = runs.groupBy("network", "run_no").agg(
        F.first("updated_at_text").alias("updated_at_text"),
        F.min("stamp").alias("first_fetch"),
        F.max("stamp").alias("last_fetch"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    return agg.where(F.col("n_docs") >= 2).select("network", "updated_at_text", "first_fetch", "last_fetch", "n_docs")


def stall_share_daily(docs: DataFrame) -> DataFrame:
    """Share of a network's accepted documents per day that repeat the previous one's ``updated_at``.

    Files without a valid stamp are left out; the previous document may be of an earlier day.
    """
    d = P.keep_where(docs, (F.col("verdict") == "keep") & F.col("updated_at_text").isNotNull() & F.col("stamp").isNotNull())
    d = d.select("network", "file_id", "line_no", "stamp", "updated_at_text")
    paired = SQ.with_previous(d, ["network"], ["stamp", "file_id", "line_no"], ["updated_at_text"], F.to_date("stamp"))
    repeats = F.count(F.when(F.col("prev_updated_at_text") == F.col("updated_at_text"), 1))
    return paired.groupBy("network", F.to_date("stamp").alias("day")).agg(
        F.count("*").alias("n_docs"), repeats.alias("n_repeats"), (repeats / F.count("*")).alias("stall_share")
    )


def archive_daily_report(networks: DataFrame, files: dict[str, DataFrame], late_seconds: int = 3600) -> DataFrame:
    """What arrived and what was lost, for every network on every day that any file was fetched.

    ``files`` holds both feeds' stored files. Files count on the day of their fetch stamp; those without a valid
    one are left out. ``silent_days`` counts the days since the network's last availability file: 0 if one
    arrived on the day, NULL if none has arrived yet.
    """
    counted = []
    for feed, stored in files.items():
        own = feed == AVAILABILITY
        stamped = stored.withColumn("stamp", path_stamp(F.col("path"))).where(F.col("stamp").isNotNull())
        one, none = F.lit(1), F.lit(0)
        counted.append(stamped.select(
            "network", F.to_date("stamp").alias("day"),
            (one if own else none).alias("n_availability_files"),
            (none if own else one).alias("n_station_files"),
            F.when(_later_than("modified_at", "stamp", late_seconds), one).otherwise(none).alias("n_late_files"),
            *[none.alias(c) for c in ("n_documents", "n_observations", "n_rejects")],
        ))
        docs = P.documents(scan_lines(stamped), feed)
        accepted = F.when(F.col("verdict") == "keep", one).otherwise(none)
        counted.append(docs.select(
            "network", F.to_date(path_stamp(F.col("path"))).alias("day"),
            *[none.alias(c) for c in ("n_availability_files", "n_station_files", "n_late_files")],
            (accepted if own else none).alias("n_documents"),
            (F.size("kept") if own else none).alias("n_observations"),
            F.when((accepted == 0) | F.col("cut_pos").isNotNull(), one).otherwise(none).alias("n_rejects"),
        ))
    counts = [c for c in counted[0].columns if c.startswith("n_")]
    daily = checkpointed(
        reduce(DataFrame.unionByName, counted).groupBy("network", "day").agg(*[F.sum(c).alias(c) for c in counts])
    )
    # One entry for each calendar day of the archive.
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    everyone = networks.select("network", F.lit(True).alias("listed"))
    for stored in files.values():
        everyone = everyone.unionByName(stored.select("network", F.lit(False).alias("listed")))
    grid = everyone.groupBy("network").agg(F.max("listed").alias("listed")).select(
        "*", F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("day")
    )
    so_far = Window.partitionBy("network").orderBy("day")
    latest = F.max(F.when(F.col("n_availability_files") > 0, F.col("day"))).over(so_far)
    return grid.join(daily, ["network", "day"], "left").select(
        "network", "day", "listed",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.datediff("day", latest).alias("silent_days"),
    )


def collection_gaps(files: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct file stamps of a network further apart than the threshold."""
    stamps = (
        files.select("network", path_stamp(F.col("path")).alias("stamp"))
        .where(F.col("stamp").isNotNull())
        .distinct()
    )
    paired = SQ.with_previous(stamps, ["network"], ["stamp"], [], F.to_date("stamp"))
    gap = F.unix_seconds("stamp") - F.unix_seconds("prev_stamp")
    out = paired.where(F.col("prev_stamp").isNotNull() & (gap > threshold_seconds))
    return out.select(
        "network", F.col("prev_stamp").alias("gap_start"), F.col("stamp").alias("gap_end"), gap.alias("gap_seconds")
    )


def feed_lag_stats(docs: DataFrame) -> DataFrame:
    """Seconds between fetch stamp and document time, per network and stamp day."""
    d = P.keep_where(docs, (F.col("verdict") == "keep") & F.col("updated_at").isNotNull() & F.col("stamp").isNotNull())
    lag = F.floor((F.unix_micros("stamp") - F.unix_micros("updated_at")) / F.lit(1_000_000)).cast("bigint")
    d = d.select("network", F.to_date("stamp").alias("day"), lag.alias("lag"))
    return d.groupBy("network", "day").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("lag").alias("min_lag"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("median_lag"),
        F.max("lag").alias("max_lag"),
        (F.count(F.when(F.col("lag") > 3600, 1)) / F.count(F.lit(1))).alias("share_over_hour"),
    )


def _later_than(time: str, since: str, seconds: int) -> Column:
    """Whether ``time`` is more than ``seconds`` after ``since``, to the microsecond."""
    return F.unix_micros(time) - F.unix_micros(since) > seconds * 1_000_000


def late_arriving_files(files: DataFrame, feed: str, threshold_seconds: int = 3600) -> DataFrame:
    """Files written long after their fetch stamp, and files whose name has no valid stamp."""
    stamp = path_stamp(F.col("path"))
    f = files.select(
        F.lit(feed).alias("feed"), "file_id", "network", stamp.alias("stamp"), "modified_at"
    ).withColumn("delay_seconds", F.unix_seconds("modified_at") - F.unix_seconds("stamp"))
    return f.where(F.col("stamp").isNull() | _later_than("modified_at", "stamp", threshold_seconds))


def files_per_hour(files: DataFrame, feed: str, late_seconds: int = 3600) -> DataFrame:
    """Files, bytes and late files per network and stamp hour (NULL hour for unstamped files)."""
    stamp = path_stamp(F.col("path"))
    f = files.select("network", "size_bytes", "modified_at", stamp.alias("stamp"))
    late = _later_than("modified_at", "stamp", late_seconds)
    return f.groupBy(F.lit(feed).alias("feed"), "network", F.date_trunc("hour", "stamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("bigint").alias("n_bytes"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def duplicate_documents(lines: DataFrame) -> DataFrame:
    """Document texts stored on two or more lines, grouped by their SHA-256."""
    env = P.keep_where(P.envelope(lines), F.col("parsed"))
    text = F.regexp_replace(F.col("value"), "\r$", "")
    d = env.select("network", "file_id", "line_no", F.sha2(text, 256).alias("doc_sha256"))
    agg = d.groupBy("doc_sha256").agg(
        F.min_by(F.struct("network", "file_id", "line_no"), F.struct("file_id", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("file_id").alias("n_files"),
    )
    return agg.where(F.col("n_copies") >= 2).select(
        "doc_sha256",
        F.col("_first.network").alias("network"),
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.line_no").alias("first_line_no"),
        "n_copies",
        "n_files",
    )


def updated_at_shape(ut):
    """Shape of an ``updated_at`` JSON text: missing, null, lists, offset or Z strings, others."""
    return (
        F.when(ut.isNull(), F.lit("missing"))
        .when(ut == "null", F.lit("null"))
        .when(ut == "[]", F.lit("empty_list"))
        .when(J.is_array_text(ut), F.lit("list"))
        .when(~ut.startswith('"'), F.lit("other_type"))
        .when(ut.rlike(r'[+-][0-9]{2}:[0-9]{2}"$'), F.lit("offset"))
        .when(ut.endswith('Z"'), F.lit("zulu"))
        .otherwise(F.lit("other_string"))
    )


def updated_at_format_audit(docs: DataFrame) -> DataFrame:
    """Shapes of updated_at in usable availability documents (and those lacking it), per network."""
    d = P.keep_where(docs, F.col("verdict").isin("keep", "no_updated_at"))
    d = d.select("network", updated_at_shape(F.col("updated_at_json")).alias("shape"), "updated_at_text", "updated_at")
    return d.groupBy("network", "shape").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("updated_at_text").isNotNull() & F.col("updated_at").isNull(), 1)).alias("n_unparsed"),
    )


def schema_drift_fields(rows: DataFrame, feed: str) -> DataFrame:
    """Entry fields outside the feed's schema, per network and ISO week of the file stamp."""
    known = list(KNOWN_ENTRY_FIELDS[feed])
    fields = F.filter(F.map_keys("e"), lambda k: ~k.isin(*known))
    r = rows.select(
        "network", "file_id", path_stamp(F.col("path")).alias("stamp"), F.explode_outer(fields).alias("field")
    ).where(F.col("field").isNotNull())
    r = r.withColumn("week", F.to_date(F.date_trunc("week", "stamp")))
    return r.groupBy(F.lit(feed).alias("feed"), "network", "week", "field").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("file_id").alias("n_files"),
        F.min("stamp").alias("first_seen"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Daily counts of dropped lines and cut documents per feed, network and reason."""
    r = rejects.withColumn("day", F.to_date(path_stamp(F.col("path"))))
    return r.groupBy("feed", "network", "day", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("file_id").alias("n_files"),
        F.count(F.when(F.col("fatal"), 1)).alias("n_fatal"),
    )


_STAMPED_FILES = """
WITH files AS (
    SELECT 'availability' AS feed, file_id, network, path, modified_at, size_bytes FROM avail_files
    UNION ALL
    SELECT 'stations' AS feed, file_id, network, path, modified_at, size_bytes FROM station_files
), stamped AS (
    SELECT *, try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'),
                                          '^([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{6})-', 1),
                           '%Y-%m-%d-%H%M%S') AS stamp
    FROM files
)
"""

# DuckDB statement of the late-file listing (threshold one hour), used to check the Spark job.
LATE_ARRIVING_FILES_SQL = _STAMPED_FILES + """
SELECT feed, file_id, network, stamp, modified_at,
       epoch_us(modified_at) // 1000000 - epoch_us(stamp) // 1000000 AS delay_seconds
FROM stamped
WHERE stamp IS NULL OR epoch_us(modified_at) - epoch_us(stamp) > 3600000000
"""

# DuckDB statement of files, bytes and late files per feed, network and stamp hour.
FILES_PER_HOUR_SQL = _STAMPED_FILES + """
SELECT feed, network, date_trunc('hour', stamp) AS hour, count(*) AS n_files, sum(size_bytes) AS n_bytes,
       count(*) FILTER (WHERE epoch_us(modified_at) - epoch_us(stamp) > 3600000000) AS n_late
FROM stamped
GROUP BY ALL
"""

# DuckDB statement of collection gaps over one hour between consecutive availability stamps.
COLLECTION_GAPS_SQL = _STAMPED_FILES + """
, distinct_stamps AS (
    SELECT DISTINCT network, stamp FROM stamped WHERE feed = 'availability' AND stamp IS NOT NULL
), paired AS (
    SELECT network, stamp, lag(stamp) OVER (PARTITION BY network ORDER BY stamp) AS prev FROM distinct_stamps
)
SELECT network, prev AS gap_start, stamp AS gap_end,
       epoch_us(stamp) // 1000000 - epoch_us(prev) // 1000000 AS gap_seconds
FROM paired
WHERE prev IS NOT NULL AND epoch_us(stamp) // 1000000 - epoch_us(prev) // 1000000 > 3600
"""
