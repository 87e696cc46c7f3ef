"""One metadata record per station, attached to every availability observation.

``first_metadata`` keeps the earliest listed record of each station (by path, then file, line and
position) with a partial aggregate, so the shuffle carries at most one row per station and map
task however many snapshots were read. ``left_lookup_join`` attaches it to observations: the
lookup side is materialised in the shared checkpoint folder, counted, and broadcast only when the
count is under a limit; beyond it the join shuffles on the key and adaptive execution splits hot
keys. Observations are never multiplied or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..schema import METADATA_FIELDS
from ..session import checkpointed

# Lookup tables up to this many rows are broadcast; each row is a few hundred bytes.
MAX_BROADCAST_ROWS = 250_000

META_RECORD_COLUMNS = (
    "station_key",
    "file_id",
    "path",
    "line_no",
    "pos",
    "id_text",
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    "station_center_lat",
    "station_center_lon",
)


def first_metadata(meta: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The earliest record of each station: smallest (path, file_id, line_no, pos), kept whole."""
    cols = [c for c in META_RECORD_COLUMNS if c != "station_key"] + [c for c in extra if c in meta.columns]
    order = F.struct("path", "file_id", "line_no", "pos")
    best = F.min_by(F.struct(*cols), order).alias("_r")
    return (
        meta.where(F.col("station_key").isNotNull())
        .groupBy("station_key")
        .agg(best)
        .select("station_key", *[F.col("_r")[c].alias(c) for c in cols])
    )


def latest_metadata(meta: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The latest record of each station: greatest (path, file_id, line_no, pos), kept whole."""
    cols = [c for c in META_RECORD_COLUMNS if c != "station_key"] + [c for c in extra if c in meta.columns]
    order = F.struct("path", "file_id", "line_no", "pos")
    best = F.max_by(F.struct(*cols), order).alias("_r")
    return (
        meta.where(F.col("station_key").isNotNull())
        .groupBy("station_key")
        .agg(best)
        .select("station_key", *[F.col("_r")[c].alias(c) for c in cols])
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` to a keyed lookup table, broadcasting it only when its row count allows.

    The lookup side is checkpointed first, which cuts its lineage and makes the count cheap.
    """
    right = checkpointed(right)
    if right.count() <= max_broadcast_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...]) -> DataFrame:
    """All columns renamed with ``prefix`` except those in ``keep``."""
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def left_lookup_join(
    availability: DataFrame, meta_one: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Every availability row with the columns of its station's one record, prefixed ``meta_``.

    Keys compare as numbers, so id text ``0003012`` matches ``3012``. Keys without an
    observation give no row; an observation without metadata keeps NULL ``meta_`` columns.
    """
    right = prefixed(meta_one, "meta_", ("station_key",))
    return lookup_join(availability, right, "station_key", "left", max_broadcast_rows)


def to_table_row(joined: DataFrame, *extra: Column) -> DataFrame:
    """The fixed eleven columns, typed, after the lineage; a NULL id fails the job.

    ``extra`` columns of the joined row come last.
    """
    key = F.col("station_key").cast("bigint")
    id_col = F.when(key.isNull(), F.raise_error(F.lit("output row without a station id"))).otherwise(key)
    return joined.select(
        "file_id",
        "line_no",
        "pos",
        id_col.alias("id"),
        *[F.col("meta_" + c).alias(c) for c in METADATA_FIELDS],
        "availability_bikes",
        "availability_locks",
        "availability_overflow_capacity",
        "updated_at",
        *extra,
    )


def overlay_merge(joined: DataFrame) -> DataFrame:
    """The merged record of each observation as text: eleven fields plus unknown extras.

    Needs the availability row's ``e``, ``av``, ``id_text`` and ``updated_at_text`` and the
    metadata record's ``meta_e``, ``meta_center`` and ``meta_id_text``.
    """
    fields = R.merged_fields(
        avail_e=F.col("e"),
        avail_av=F.col("av"),
        avail_id=F.col("id_text"),
        updated_at_text=F.col("updated_at_text"),
        meta_matched=F.col("meta_file_id").isNotNull(),
        meta_e=F.col("meta_e"),
        meta_center=F.col("meta_center"),
        meta_id=F.col("meta_id_text"),
    )
    return joined.select(
        "file_id",
        "line_no",
        "pos",
        *[v.alias(k) for k, v in fields.items()],
    )


def cogroup_by_station(availability: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per station key in either feed: record counts and the sorted record ids of each feed.

    The lists of record ids are part of the output, so a key's row grows with its history; counts
    are computed with partial aggregation.
    """
    def refs(df: DataFrame, feed: str) -> DataFrame:
        return df.where(F.col("station_key").isNotNull()).select(
            "station_key", F.lit(feed).alias("feed"), F.struct("file_id", "line_no", "pos").alias("ref")
        )

    both = refs(availability, "a").unionByName(refs(metadata, "m"))

    def joined(feed: str) -> Column:
        items = F.sort_array(F.collect_list(F.when(F.col("feed") == feed, F.col("ref"))))
        texts = F.transform(
            items,
            lambda r: F.concat_ws(":", r["file_id"].cast("string"), r["line_no"].cast("string"), r["pos"].cast("string")),
        )
        return F.array_join(texts, ",")

    return both.groupBy("station_key").agg(
        F.count(F.when(F.col("feed") == "a", 1)).alias("n_availability"),
        F.count(F.when(F.col("feed") == "m", 1)).alias("n_metadata"),
        joined("a").alias("availability_refs"),
        joined("m").alias("metadata_refs"),
    )


def keyed_line(rows: DataFrame, feed: str) -> DataFrame:
    """Each parsed record rendered ``KV{key, {k=v, ...}}`` as the stage dumps show it."""
    if feed == "availability":
        record = R.keyed_availability_record(F.col("e"), F.col("av"), F.col("updated_at_text"))
    else:
        record = R.keyed_metadata_record(F.col("e"), F.col("center"))
    line = F.concat(F.lit("KV{"), F.col("station_key").cast("string"), F.lit(", "), R.render(record), F.lit("}"))
    return rows.select("file_id", "line_no", "pos", line.alias("line"))


def metadata_lookup(meta_rows: DataFrame) -> DataFrame:
    """``first_metadata`` with the record's field map and center, as the merge needs them.

    ``center`` and ``bounds`` never reach a merged record, so they leave the field map before
    the shuffle; outline rings are most of a stations feed's bytes.
    """
    slim = meta_rows.withColumn("e", F.map_filter("e", lambda k, v: ~k.isin("center", "bounds")))
    return first_metadata(slim, extra=("e", "center"))


__all__ = [
    "cogroup_by_station",
    "first_metadata",
    "keyed_line",
    "latest_metadata",
    "left_lookup_join",
    "lookup_join",
    "metadata_lookup",
    "overlay_merge",
    "to_table_row",
]
