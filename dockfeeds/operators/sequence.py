"""Ordered-sequence steps (previous row, runs, trailing time windows) that scale with hot keys.

A window partitioned by a station or network alone puts that key's whole history into one task;
a hub network can hold a large share of all rows. These helpers partition by key *and* day, then
stitch the day boundaries with a small per-(key, day) table, so no task holds more than one key's
day and results equal those of the unbucketed window. The boundary table derives from the same
windowed frame and joins back on the frame's own partitioning, so the input is read and
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _cols(names):
    return [F.col(c) for c in names]


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
    place: str | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``order + carry``: the previous row of the same key.

    With ``place``, a column of that name also numbers the rows of each key and bucket from 1.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` (usually the day of the first order
    column) must not decrease along that order. The per-(key, day) boundary table is grouped from the
    dealt rows, without sorting them again where ``order`` and ``carry`` have values of fixed length.
    """
    fields = list(dict.fromkeys(order + carry))
    df = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    wf = df.select("*", F.lag(F.struct(*_cols(fields))).over(w).alias("_prev"))
    if place:
        wf = wf.withColumn(place, F.row_number().over(w))
    latest = F.col(order[0]) if len(order) == 1 else F.struct(*_cols(order))
    # A column each, since structs can't be grouped by hash.
    last = df.groupBy(*keys, "_bucket").agg(
        *[(F.max(c) if [c] == order else F.max_by(c, latest)).alias(f"_last_{c}") for c in fields]
    )
    last = last.select(*keys, "_bucket", F.struct(*[F.col(f"_last_{c}").alias(c) for c in fields]).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev_bucket"))
    joined = wf.join(boundary, keys + ["_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    return joined.select(
        *[c for c in joined.columns if c not in ("_prev", "_prev_bucket", "_bucket")],
        *[prev[c].alias(prefix + c) for c in fields],
    )


def number_runs(
    df: DataFrame, keys: list[str], order: list[str], starts: str, bucket: Column, name: str = "run_no"
) -> DataFrame:
    """Add ``run_no``: how many rows flagged in ``starts`` came at or before this row, per key."""
    return running_total(df, keys, order, F.col(starts).cast("int"), bucket, name)


def running_total(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one, by ``order`` without ties."""
    df = df.withColumn("_bucket", bucket).withColumn("_start", value)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wf = df.select("*", F.sum("_start").over(upto).alias("_in_bucket"), F.sum("_start").over(whole).alias("_total"))
    totals = wf.groupBy(*keys, "_bucket").agg(F.max("_total").alias("_total"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    joined = wf.drop("_total").join(offsets, keys + ["_bucket"], "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("bigint")).drop(
        "_bucket", "_start", "_in_bucket", "_offset"
    )


def trailing_window(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    span_seconds: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Aggregates over each key's rows with time in ``(t - span, t]``, for every row at ``t``.

    Rows are bucketed by day; rows in the last ``span`` of a day are also emitted into the next
    day's bucket as context (one generator, one pass), so each bucket holds everything its rows'
    windows need.
    """
    t = F.unix_micros(F.col(time_col))
    day = F.to_date(F.col(time_col))
    next_day = F.date_add(day, 1)
    in_tail = t > F.unix_micros(F.to_timestamp(next_day)) - span_seconds * 1_000_000
    buckets = F.when(in_tail, F.array(day, next_day)).otherwise(F.array(day))
    both = df.select("*", F.explode_outer(buckets).alias("_bucket")).withColumn("_own", F.col("_bucket") == day)
    both = both.withColumn("_t", t)
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t").rangeBetween(-(span_seconds * 1_000_000 - 1), 0)
    out = both.select("*", *[agg.over(w).alias(name) for name, agg in aggregates.items()])
    return out.where(F.col("_own")).drop("_bucket", "_own", "_t")


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    payload: list[str],
    name: str = "asof",
) -> DataFrame:
    """Add struct ``name``: the ``right`` row of the same key with the latest ``right_time`` at or
    before each left row's ``left_time`` (NULL when none).

    Left and right rows are merged and swept in (key, day) buckets; the record in force when a
    bucket starts comes from a small per-(key, day) table, so no task holds a key's whole history.
    """
    lcols = left.columns
    empty_l = F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType)
    empty_r = F.lit(None).cast(right.select(F.struct(*payload)).schema[0].dataType)
    u = left.select(
        *keys, F.col(left_time).alias("_t"), F.lit(1).alias("_kind"), F.struct(*lcols).alias("_l"), empty_r.alias("_v")
    ).unionByName(
        right.select(
            *keys, F.col(right_time).alias("_t"), F.lit(0).alias("_kind"), empty_l.alias("_l"), F.struct(*payload).alias("_v")
        )
    )
    u = u.withColumn("_bucket", F.to_date("_t"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = u.select(*keys, "_bucket", "_kind", "_l", F.last("_v", ignorenulls=True).over(w).alias("_in"))
    rows = swept.where(F.col("_kind") == 1)
    starts = rows.select(*keys, "_bucket").distinct().select(*keys, "_bucket", F.lit(0).alias("_k2"), empty_r.alias("_lastv"))
    per_bucket = right.groupBy(*keys, F.to_date(right_time).alias("_bucket")).agg(
        F.max_by(F.struct(*payload), F.col(right_time)).alias("_lastv")
    ).select(*keys, "_bucket", F.lit(1).alias("_k2"), "_lastv")
    wb = Window.partitionBy(*keys).orderBy("_bucket", "_k2").rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        starts.unionByName(per_bucket)
        .select(*keys, "_bucket", "_k2", F.last("_lastv", ignorenulls=True).over(wb).alias("_carry"))
        .where(F.col("_k2") == 0)
        .drop("_k2")
    )
    joined = rows.join(carry, keys + ["_bucket"], "left")
    return joined.select(*[F.col("_l")[c].alias(c) for c in lcols], F.coalesce("_in", "_carry").alias(name))
