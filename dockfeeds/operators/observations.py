"""Analytics over observations: one row per station and feed timestamp, and what derives from it.

``distinct_observations`` removes repeats (stalled feeds, copied files, duplicate entries) with a
partial aggregate, so a hot (station, timestamp) pair never reaches one task whole. Everything
else here is a grouping, a rollup, a ranking window over small per-station groups, or an
ordered-sequence step from :mod:`.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import sequence as SQ
from .enrich import latest_metadata, lookup_join
from .parse import keep_where


def _valid(bikes: Column, locks: Column) -> Column:
    return F.coalesce(bikes.isNotNull() & locks.isNotNull() & (bikes >= 0) & (locks >= 0), F.lit(False))


def distinct_observations(avail: DataFrame) -> DataFrame:
    """One row per (station_key, updated_at): the copy with the smallest (file, line, pos)."""
    rows = keep_where(avail, F.col("updated_at").isNotNull())
    pick = F.min_by(
        F.struct(
            F.col("network"),
            F.col("availability_bikes").alias("bikes"),
            F.col("availability_locks").alias("locks"),
            F.col("availability_overflow_capacity").alias("overflow"),
        ),
        F.struct("file_id", "line_no", "pos"),
    )
    out = rows.groupBy("station_key", "updated_at").agg(pick.alias("_o"), F.count(F.lit(1)).alias("n_copies"))
    return out.select(
        "station_key",
        "updated_at",
        F.col("_o.network").alias("network"),
        F.col("_o.bikes").alias("bikes"),
        F.col("_o.locks").alias("locks"),
        F.col("_o.overflow").alias("overflow"),
        _valid(F.col("_o.bikes"), F.col("_o.locks")).alias("valid"),
        "n_copies",
    )


def valid_observations(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("valid"))


def station_network(obs: DataFrame) -> DataFrame:
    """Each station's network: that of its latest observation."""
    # By network first: times are grouped by hash, whereas names would need a sort of all observations.
    latest = obs.groupBy("station_key", "network").agg(F.max("updated_at").alias("updated_at"))
    return latest.groupBy("station_key").agg(F.max_by("network", "updated_at").alias("network"))


def latest_station_status(obs: DataFrame, meta: DataFrame, as_of=None) -> DataFrame:
    """Each station's latest observation, with name and position from its latest listing."""
    if as_of is not None:
        obs = obs.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    latest = obs.groupBy("station_key").agg(
        F.max_by(F.struct("network", "updated_at", "bikes", "locks", "valid"), "updated_at").alias("_o")
    )
    latest = latest.select("station_key", *[F.col("_o." + c).alias(c) for c in ("network", "updated_at", "bikes", "locks", "valid")])
    info = latest_metadata(meta).select("station_key", "title", "in_service", "station_center_lat", "station_center_lon")
    return lookup_join(latest, info, "station_key", "left").select(
        "station_key", "network", "updated_at", "bikes", "locks", "valid",
        "title", "in_service", "station_center_lat", "station_center_lon",
    )


def station_hourly_occupancy(obs: DataFrame) -> DataFrame:
    """Hourly bikes and free locks per station over valid observations."""
    v = valid_observations(obs).withColumn("hour", F.date_trunc("hour", "updated_at"))
    total = F.sum(F.col("bikes") + F.col("locks"))
    return v.groupBy("station_key", "hour").agg(
        F.max_by("network", "updated_at").alias("network"),
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("bikes").alias("avg_bikes"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.avg("locks").alias("avg_locks"),
        F.when(total != 0, F.sum("bikes") / total).alias("fill_ratio"),
    )


def network_snapshot_totals(obs: DataFrame) -> DataFrame:
    """Per network and feed timestamp: stations reporting, offline, bikes, locks, empty, full."""
    valid = F.col("valid")
    return obs.groupBy("network", "updated_at").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count(F.when(~valid, 1)).alias("n_offline"),
        F.coalesce(F.sum(F.when(valid, F.col("bikes"))), F.lit(0)).cast("bigint").alias("total_bikes"),
        F.coalesce(F.sum(F.when(valid, F.col("locks"))), F.lit(0)).cast("bigint").alias("total_locks"),
        F.count(F.when(valid & (F.col("bikes") == 0), 1)).alias("n_empty"),
        F.count(F.when(valid & (F.col("locks") == 0), 1)).alias("n_full"),
    )


def network_daily_summary(obs: DataFrame, networks: DataFrame) -> DataFrame:
    """Daily health per network: snapshots, stations, observations, empty and offline shares."""
    valid = F.col("valid")
    n_valid = F.count(F.when(valid, 1))
    daily = obs.withColumn("day", F.to_date("updated_at")).groupBy("network", "day").agg(
        F.countDistinct("updated_at").alias("n_snapshots"),
        F.countDistinct("station_key").alias("n_stations"),
        F.count(F.lit(1)).alias("n_obs"),
        F.when(n_valid > 0, F.count(F.when(valid & (F.col("bikes") == 0), 1)) / n_valid).alias("empty_share"),
        (F.count(F.when(~valid, 1)) / F.count(F.lit(1))).alias("offline_share"),
        F.avg(F.when(valid, F.col("bikes"))).alias("avg_bikes"),
    )
    # The network list is fixed in size, so broadcasting it is safe at any scale.
    names = F.broadcast(networks.select("network", F.trim("operator_name").alias("operator_name")))
    return daily.join(names, "network", "left").select(
        "network", "day", "operator_name", "n_snapshots", "n_stations", "n_obs",
        "empty_share", "offline_share", "avg_bikes",
    )


def availability_changes(obs: DataFrame) -> DataFrame:
    """Change in bikes between consecutive valid observations of each station."""
    v = valid_observations(obs).select("station_key", "updated_at", "bikes")
    paired = SQ.with_previous(v, ["station_key"], ["updated_at"], ["bikes"], F.to_date("updated_at"))
    paired = paired.where(F.col("prev_updated_at").isNotNull())
    return paired.select(
        "station_key",
        "updated_at",
        "prev_updated_at",
        "bikes",
        "prev_bikes",
        (F.col("bikes") - F.col("prev_bikes")).alias("delta"),
        (F.unix_seconds("updated_at") - F.unix_seconds("prev_updated_at")).alias("gap_seconds"),
    )


def inferred_checkouts_daily(changes: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Bikes taken and returned per station and day, from changes over short gaps."""
    c = changes.where(F.col("gap_seconds") <= max_gap).withColumn("day", F.to_date("updated_at"))
    d = F.col("delta")
    return c.groupBy("station_key", "day").agg(
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("n_changes"),
    )


def empty_full_episodes(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive valid observations in which a station stayed empty or full."""
    # A number, since names can't be grouped by hash: 1 is empty, 2 full and 0 neither.
    state = F.when(F.col("bikes") == 0, 1).when(F.col("locks") == 0, 2).otherwise(0)
    day = F.to_date("updated_at")
    v = valid_observations(obs).select("station_key", "updated_at", state.alias("state"))
    paired = SQ.with_previous(v, ["station_key"], ["updated_at"], ["state"], day, place="place")
    # Only the observations that begin a run go on; what lies between follows from their places and times.
    starts = paired.where(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state"))).withColumn("day", day)
    days = v.groupBy("station_key", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("last"))
    station = Window.partitionBy("station_key")
    earlier = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "station_key", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("n").over(station).alias("n_all"), F.max("last").over(station).alias("last_of_all"),
    )
    starts = starts.join(days, ["station_key", "day"]).withColumn("place", F.col("n_before") + F.col("place"))
    following = station.orderBy("updated_at")
    runs = starts.select(
        "station_key",
        "state",
        F.col("updated_at").alias("started_at"),
        F.coalesce(F.lead("prev_updated_at").over(following), "last_of_all").alias("last_seen_at"),
        F.lead("updated_at").over(following).alias("ended_at"),
        (F.coalesce(F.lead("place").over(following), F.col("n_all") + 1) - F.col("place")).alias("n_obs"),
    )
    named = F.when(F.col("state") == 1, F.lit("empty")).otherwise(F.lit("full"))
    return runs.where(F.col("state") != 0).withColumn("state", named)


def bikes_rolling_mean(obs: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Mean bikes over each station's valid observations in the trailing hour, at every one."""
    v = valid_observations(obs).select("station_key", "updated_at", "bikes")
    out = SQ.trailing_window(
        v, ["station_key"], "updated_at", span_seconds,
        {"n_in_window": F.count(F.lit(1)), "rolling_mean_bikes": F.avg("bikes")},
    )
    return out.select("station_key", "updated_at", "bikes", "n_in_window", "rolling_mean_bikes")


def _station_days(obs: DataFrame) -> DataFrame:
    v = valid_observations(obs).withColumn("day", F.to_date("updated_at"))
    return v.groupBy("station_key", "day").agg(
        F.avg("bikes").alias("avg_bikes"), F.max_by("network", "updated_at").alias("network")
    )


def daily_station_rank(obs: DataFrame) -> DataFrame:
    """Dense rank of stations by average bikes within each network and day."""
    sd = _station_days(obs)
    w = Window.partitionBy("network", "day")
    return sd.select(
        "network",
        "day",
        "station_key",
        "avg_bikes",
        F.dense_rank().over(w.orderBy(F.desc("avg_bikes"))).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).alias("n_stations"),
    )


def occupancy_cube(obs: DataFrame) -> DataFrame:
    """Average bikes by network, ISO weekday and UTC hour with every rollup subtotal."""
    v = valid_observations(obs).select(
        "network",
        (F.weekday("updated_at") + 1).cast("int").alias("weekday"),
        F.hour("updated_at").cast("int").alias("hour"),
        "bikes",
    )
    agg = v.rollup("network", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("bikes").alias("avg_bikes"),
        (F.lit(3) - F.grouping("network") - F.grouping("weekday") - F.grouping("hour")).cast("int").alias("level"),
    )
    return agg.select("network", "weekday", "hour", "level", "n_obs", "avg_bikes")


def _iso_week(ts: Column) -> Column:
    return F.to_date(F.date_trunc("week", ts))


def weekly_station_counts(obs: DataFrame) -> DataFrame:
    """Stations reporting per network and ISO week, with how many first or last appear then."""
    sw = obs.select("network", "station_key", _iso_week(F.col("updated_at")).alias("week")).distinct()
    life = obs.groupBy("station_key").agg(
        _iso_week(F.min("updated_at")).alias("first_week"), _iso_week(F.max("updated_at")).alias("last_week")
    )
    joined = lookup_join(sw, life, "station_key", "left")
    return joined.groupBy("network", "week").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count(F.when(F.col("first_week") == F.col("week"), 1)).alias("n_new"),
        F.count(F.when(F.col("last_week") == F.col("week"), 1)).alias("n_last"),
    )


def offline_stations_daily(obs: DataFrame) -> DataFrame:
    """Per station and day with the offline marker (-1 bikes and locks): how often and when."""
    off = (F.col("bikes") == -1) & (F.col("locks") == -1)
    off = F.coalesce(off, F.lit(False))
    d = obs.withColumn("day", F.to_date("updated_at")).groupBy("station_key", "day").agg(
        F.max_by("network", "updated_at").alias("network"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(off, 1)).alias("n_offline"),
        F.min(F.when(off, F.col("updated_at"))).alias("first_offline_at"),
        F.max(F.when(off, F.col("updated_at"))).alias("last_offline_at"),
    )
    return d.where(F.col("n_offline") > 0)


def hour_of_week_profile(obs: DataFrame, networks: DataFrame) -> DataFrame:
    """Bikes per station for each local hour of the week (Monday 00h = 0 to Sunday 23h = 167)."""
    # The network list is fixed in size, so broadcasting it is safe at any scale.
    zones = F.broadcast(networks.select("network", "time_zone"))
    v = valid_observations(obs).join(zones, "network", "left")
    local = F.from_utc_timestamp(F.col("updated_at"), F.coalesce(F.col("time_zone"), F.lit("UTC")))
    how = (F.weekday(local) * 24 + F.hour(local)).cast("int")
    return v.withColumn("hour_of_week", how).groupBy("station_key", "hour_of_week").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("bikes").alias("avg_bikes"),
        (F.count(F.when(F.col("bikes") == 0, 1)) / F.count(F.lit(1))).alias("empty_share"),
    )


def station_movement(checkouts: DataFrame) -> DataFrame:
    return checkouts.groupBy("station_key").agg(
        F.sum(F.col("departures") + F.col("arrivals")).cast("bigint").alias("movement")
    )


def busiest_stations_topk(obs: DataFrame, checkouts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations of each network with the most movement, ties to the smaller key."""
    moved = lookup_join(station_movement(checkouts), station_network(obs), "station_key", "left")
    w = Window.partitionBy("network").orderBy(F.desc("movement"), "station_key")
    ranked = moved.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("network", "rank", "station_key", "movement")


def approx_busiest_stations(checkouts: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` stations by movement across all networks.

    Movement is summed with partial aggregation and the top ``k`` taken with a bounded
    per-task heap (``TakeOrderedAndProject``), so no task holds more than ``k`` candidates; the
    estimates are exact totals.
    """
    moved = station_movement(checkouts)
    top = moved.orderBy(F.desc("movement"), "station_key").limit(k)
    w = Window.orderBy(F.desc("movement"), "station_key")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_key", F.col("movement").alias("est_movement"))


def rebalancing_candidates(obs: DataFrame, min_share: float = 0.5, min_obs: int = 20) -> DataFrame:
    """Stations often empty or full at the same UTC hour of day."""
    v = valid_observations(obs).withColumn("hour_of_day", F.hour("updated_at").cast("int"))
    n = F.count(F.lit(1))
    stats = v.groupBy("station_key", "hour_of_day").agg(
        n.alias("n_obs"),
        (F.count(F.when(F.col("bikes") == 0, 1)) / n).alias("empty_share"),
        (F.count(F.when(F.col("locks") == 0, 1)) / n).alias("full_share"),
    )
    picked = stats.where(
        (F.col("n_obs") >= min_obs) & ((F.col("empty_share") >= min_share) | (F.col("full_share") >= min_share))
    )
    need = F.when(F.col("empty_share") >= F.col("full_share"), F.lit("add_bikes")).otherwise(F.lit("remove_bikes"))
    out = lookup_join(picked, station_network(obs), "station_key", "left")
    return out.select("station_key", "hour_of_day", "network", "n_obs", "empty_share", "full_share", need.alias("need"))


def approx_distinct_stations_daily(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting stations per network and day."""
    v = valid_observations(obs).withColumn("day", F.to_date("updated_at"))
    return v.groupBy("network", "day").agg(F.approx_count_distinct("station_key", rsd).alias("approx_stations"))


def approx_bikes_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of bikes per network and day (mergeable sketch)."""
    v = valid_observations(obs).withColumn("day", F.to_date("updated_at"))
    q = F.percentile_approx("bikes", [0.5, 0.9], accuracy)
    out = v.groupBy("network", "day").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q"))
    return out.select(
        "network", "day", "n_obs",
        F.col("_q")[0].cast("bigint").alias("p50_bikes"), F.col("_q")[1].cast("bigint").alias("p90_bikes"),
    )


def empty_minutes_daily(obs: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Time-weighted emptiness per station and day.

    Each valid observation holds until the station's next valid one, for at most
    ``max_gap_seconds`` (longer silences count as unknown, not empty). The held time goes to
    the day the observation was taken.
    """
    v = valid_observations(obs).select("station_key", "updated_at", "bikes")
    paired = SQ.with_previous(v, ["station_key"], ["updated_at"], ["bikes"], F.to_date("updated_at"))
    held = F.least(
        F.lit(max_gap_seconds).cast("double"),
        (F.unix_micros("updated_at") - F.unix_micros("prev_updated_at")) / F.lit(1e6),
    )
    spans = paired.where(F.col("prev_updated_at").isNotNull()).select(
        "station_key", F.to_date("prev_updated_at").alias("day"), (held / 60).alias("minutes"),
        (F.col("prev_bikes") == 0).alias("was_empty"),
    )
    daily = spans.groupBy("station_key", "day").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.sum(F.when(F.col("was_empty"), F.col("minutes")).otherwise(F.lit(0.0))).alias("empty_minutes"),
        F.sum("minutes").alias("covered_minutes"),
    )
    return daily.withColumn(
        "empty_share", F.when(F.col("covered_minutes") > 0, F.col("empty_minutes") / F.col("covered_minutes"))
    )


def lost_checkouts_daily(changes: DataFrame, max_gap: int = 3600) -> DataFrame:
    """Trips lost per station and day because the station stood empty.

    While a station is empty, bikes would have left it at its usual rate for the hour of day: bikes
    taken per second in the intervals of that hour that began with a bike. Without such intervals its
    rate over all hours stands in; without any, the loss is unknown (NULL). Intervals longer than
    ``max_gap`` seconds are left out; the others count on the day and hour in which they begin.
    """
    empty = F.col("prev_bikes") == 0
    seconds, taken = F.col("gap_seconds"), F.greatest(-F.col("delta"), F.lit(0))
    hours = changes.where(seconds <= max_gap).groupBy(
        "station_key", F.to_date("prev_updated_at").alias("day"), F.hour("prev_updated_at").alias("hour")
    ).agg(
        F.sum(seconds).alias("seconds"),
        F.coalesce(F.sum(F.when(empty, seconds)), F.lit(0)).alias("empty_seconds"),
        F.count(F.when(empty, 1)).alias("n_empty"),
        F.coalesce(F.sum(F.when(~empty, taken)), F.lit(0)).alias("taken"),
    )

    def rate(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        stocked = F.sum(F.col("seconds") - F.col("empty_seconds")).over(over)
        return F.when(stocked > 0, F.sum("taken").over(over) / stocked)

    rated = hours.withColumn("rate", F.coalesce(rate("station_key", "hour"), rate("station_key")))
    unknown = F.count(F.when((F.col("n_empty") > 0) & F.col("rate").isNull(), 1)) > 0
    lost = F.sum(F.when(F.col("n_empty") > 0, F.col("rate") * F.col("empty_seconds")).otherwise(0.0))
    return rated.groupBy("station_key", "day").agg(
        F.sum("seconds").alias("observed_seconds"),
        F.sum("empty_seconds").alias("empty_seconds"),
        F.when(~unknown, lost).alias("lost_checkouts"),
    )
