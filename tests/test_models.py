"""Held-out quality of the next-hour models, and sanity of zones and usage types."""

import numpy as np
import pandas as pd
import pytest

from dockfeeds import jobs


def _auc(y, p):
    ranks = pd.Series(p).rank().values
    pos = np.asarray(y) == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.fixture(scope="module")
def base(data_dir):
    return data_dir + "/sf0.01"


def test_empty_next_hour_auc(spark, base):
    scored = jobs.empty_next_hour_model(spark, base).toPandas()
    assert len(scored) > 0 and scored.p_empty.between(0, 1).all()
    assert scored.label.nunique() == 2
    assert _auc(scored.label.values, scored.p_empty.values) >= 0.70


def test_forecast_not_worse_than_persistence(spark, base):
    f = jobs.bikes_next_hour_forecast(spark, base).toPandas()
    obs = jobs.distinct_observations(spark, base).select("station_key", "updated_at", "bikes").toPandas()
    m = f.merge(obs, on=["station_key", "updated_at"])
    assert len(m) == len(f) and (f.forecast >= 0).all()
    assert np.abs(m.forecast - m.actual).mean() <= np.abs(m.bikes - m.actual).mean() + 1e-9


def _hav(lat1, lon1, lat2, lon2):
    import math

    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_zones_assign_each_station_to_its_nearest_centroid(spark, base):
    zones = jobs.station_kmeans_clusters(spark, base, k=4).toPandas()
    where = jobs.first_metadata(spark, base).select("station_key", "station_center_lat", "station_center_lon").toPandas()
    zones = zones.merge(where, on="station_key")
    cents = zones.groupby(["network", "cluster"])[["centroid_lat", "centroid_lon"]].first().reset_index()
    for r in zones.sample(min(200, len(zones)), random_state=0).itertuples():
        c = cents[cents.network == r.network]
        best = min(_hav(r.station_center_lat, r.station_center_lon, x.centroid_lat, x.centroid_lon) for x in c.itertuples())
        assert r.distance_m <= best + 1e-6
    assert zones.groupby("network").cluster.nunique().max() <= 4


def test_usage_types(spark, base):
    prof = jobs.station_usage_profiles(spark, base).toPandas()
    assert set(prof.usage_type.dropna()) <= {"commuter_source", "commuter_sink", "leisure", "steady"}
