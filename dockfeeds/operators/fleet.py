"""How many bikes a network owns, and how many of them are out at its busiest moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import sequence as SQ
from .observations import valid_observations


def fleet_in_use_daily(obs: DataFrame, networks: DataFrame, hours: int = 24) -> DataFrame:
    """Per network and local day: most bikes standing at once, and how many fewer stood at the lowest moment.

    A station keeps the bikes of its latest valid observation for up to ``hours``, so one that is missing from a
    snapshot still counts. Standing bikes are a running total of each network's changes: a new observation
    replaces the one before, and one that no other follows in time expires. Changes are summed per moment
    first, and totals run within a day and are carried over, so no task holds a network's whole history.
    Networks that are not listed use UTC.
    """
    v = valid_observations(obs).select("network", "station_key", "updated_at", "bikes")
    paired = SQ.with_previous(v, ["network", "station_key"], ["updated_at"], ["bikes"], F.to_date("updated_at"))
    expiry = lambda time: F.timestamp_micros(F.unix_micros(time) + hours * 3_600_000_000 + 1)
    change = lambda time, bikes, seen: F.struct(time.alias("at"), bikes.alias("change"), F.lit(seen).alias("seen"))
    expired = F.col("prev_updated_at").isNotNull() & (F.col("updated_at") >= expiry(F.col("prev_updated_at")))
    replaced = F.when(expired, 0).otherwise(F.coalesce("prev_bikes", F.lit(0)))
    arrivals = F.array(change(F.col("updated_at"), F.col("bikes") - replaced, True))
    expiries = F.array(change(expiry(F.col("prev_updated_at")), -F.col("prev_bikes"), False))
    changes = paired.select("network", F.inline(F.when(expired, F.concat(arrivals, expiries)).otherwise(arrivals)))
    last = v.groupBy("network", "station_key").agg(F.max("updated_at").alias("at"), F.max_by("bikes", "updated_at").alias("bikes"))
    ends = last.select("network", expiry(F.col("at")).alias("at"), (-F.col("bikes")).alias("change"), F.lit(False).alias("seen"))
    moments = changes.unionByName(ends).groupBy("network", "at").agg(
        F.sum("change").alias("change"), F.max("seen").alias("seen")
    )
    standing = SQ.running_total(moments, ["network"], ["at"], F.col("change"), F.to_date("at"), "standing")
    # The network list is fixed in size, so broadcasting it is safe at any scale.
    zones = F.broadcast(networks.select("network", "time_zone"))
    local = F.from_utc_timestamp("at", F.coalesce("time_zone", F.lit("UTC")))
    return (
        standing.where("seen")
        .join(zones, "network", "left")
        .groupBy("network", F.to_date(local).alias("day"))
        .agg(
            F.max("standing").alias("fleet"),
            (F.max("standing") - F.min("standing")).alias("peak_in_use"),
            F.min_by("at", F.struct("standing", "at")).alias("peak_at"),
        )
    )
