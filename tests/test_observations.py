"""Observation analytics over the odd-rows archive against pandas over the plain-Python parse."""

import datetime as dt
import math

import pandas as pd
import pytest

import plain_rules as O
from dockfeeds.operators import feeds as FD
from dockfeeds.operators import observations as OB
from dockfeeds.sources import archive
from dockfeeds.sources.files import scan_lines


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    base = data_dir + "/odd"
    files = archive.availability_files(spark, base)
    raw = files.select("file_id", "network", "body").collect()
    net = {r.file_id: r.network for r in raw}
    rows = O.availability_rows([(r.file_id, r.body) for r in raw])
    df = pd.DataFrame(rows, columns=["file_id", "line_no", "pos", "station_key", "id_text", "bikes", "locks", "overflow", "ut_text", "updated_at"])
    df["network"] = df.file_id.map(net)
    spark_rows = FD.availability_rows(scan_lines(files))
    return df, spark_rows


def _expected_obs(df):
    d = df[df.updated_at.notna()].sort_values(["file_id", "line_no", "pos"])
    first = d.drop_duplicates(["station_key", "updated_at"], keep="first")
    n = d.groupby(["station_key", "updated_at"]).size().rename("n_copies").reset_index()
    obs = first.merge(n, on=["station_key", "updated_at"])
    obs["valid"] = obs.bikes.notna() & obs.locks.notna() & (obs.bikes >= 0) & (obs.locks >= 0)
    return obs


def _ts(x):
    return pd.Timestamp(x).to_pydatetime().replace(tzinfo=None)


def test_distinct_observations(odd):
    df, rows = odd
    want = _expected_obs(df)
    got = OB.distinct_observations(rows).toPandas()
    assert len(got) == len(want)
    merged = want.merge(got, on=["station_key", "updated_at"], suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    assert (merged.n_copies_w == merged.n_copies_g).all()
    assert (merged.valid_w == merged.valid_g).all()
    assert (merged.network_w == merged.network_g).all()


def test_network_snapshot_totals(odd):
    df, rows = odd
    obs = _expected_obs(df)
    obs["vb"] = obs.bikes.where(obs.valid, 0)
    want = obs.groupby(["network", "updated_at"]).agg(n=("station_key", "size"), tb=("vb", "sum")).reset_index()
    got = OB.network_snapshot_totals(OB.distinct_observations(rows)).toPandas()
    m = want.merge(got, on=["network", "updated_at"])
    assert len(m) == len(want) == len(got)
    assert (m.n == m.n_stations).all() and (m.tb == m.total_bikes).all()


def test_availability_changes_and_episodes(odd):
    df, rows = odd
    obs = _expected_obs(df)
    v = obs[obs.valid].sort_values(["station_key", "updated_at"])
    v["prev"] = v.groupby("station_key").bikes.shift()
    want = v[v.prev.notna()]
    spark_obs = OB.distinct_observations(rows)
    got = OB.availability_changes(spark_obs).toPandas()
    assert len(got) == len(want)
    m = want.merge(got, on=["station_key", "updated_at"])
    assert ((m.bikes_x - m.prev) == m.delta).all()
    # Episodes: runs of equal non-normal state.
    v["state"] = ["empty" if b == 0 else ("full" if l == 0 else "normal") for b, l in zip(v.bikes, v.locks)]
    episodes = 0
    for _, g in v.groupby("station_key"):
        prev = None
        for s in g.state:
            if s != prev and s != "normal":
                episodes += 1
            prev = s
    assert OB.empty_full_episodes(spark_obs).count() == episodes


def test_rolling_mean_and_quantiles(odd):
    df, rows = odd
    obs = _expected_obs(df)
    v = obs[obs.valid]
    spark_obs = OB.distinct_observations(rows)
    got = OB.bikes_rolling_mean(spark_obs).toPandas().sample(200, random_state=1)
    for r in got.itertuples():
        g = v[(v.station_key == r.station_key) & (v.updated_at > _ts(r.updated_at) - dt.timedelta(hours=1)) & (v.updated_at <= _ts(r.updated_at))]
        assert r.n_in_window == len(g) and math.isclose(r.rolling_mean_bikes, g.bikes.mean())
    q = OB.approx_bikes_quantiles(spark_obs).toPandas()
    v = v.assign(day=v.updated_at.dt.date)
    for r in q.itertuples():
        vals = sorted(v[(v.network == r.network) & (v.day == r.day)].bikes)
        n = len(vals)
        assert n == r.n_obs
        for qq, got_v in ((0.5, r.p50_bikes), (0.9, r.p90_bikes)):
            target = math.ceil(qq * n)
            ok = [vals[i - 1] for i in range(max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n)) + 1)]
            assert got_v in ok


def test_empty_minutes_daily(odd):
    df, rows = odd
    obs = _expected_obs(df)
    v = obs[obs.valid].sort_values(["station_key", "updated_at"])
    want = {}
    for key, g in v.groupby("station_key"):
        ts, bikes = list(g.updated_at), list(g.bikes)
        for i in range(1, len(ts)):
            held = min(1800.0, (ts[i] - ts[i - 1]).total_seconds()) / 60
            k = (key, ts[i - 1].date())
            e, c = want.get(k, (0.0, 0.0))
            want[k] = (e + (held if bikes[i - 1] == 0 else 0.0), c + held)
    got = {(r.station_key, r.day): (r.empty_minutes, r.covered_minutes) for r in OB.empty_minutes_daily(OB.distinct_observations(rows)).collect()}
    assert set(got) == set(want)
    for k, (e, c) in want.items():
        assert math.isclose(got[k][0], e, abs_tol=1e-6) and math.isclose(got[k][1], c, abs_tol=1e-6)


def _observations(spark, rows):
    """Observations of one station from (day, hour, bikes, locks)."""
    values = [(7, dt.datetime(2020, 9, d, h), "n", bikes, locks, True) for d, h, bikes, locks in rows]
    return spark.createDataFrame(values, "station_key int, updated_at timestamp, network string, bikes long, locks long, valid boolean")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_episodes_over_several_days(spark):
    at = lambda d, h: dt.datetime(2020, 9, d, h)
    obs = _observations(spark, [(1, 22, 3, 3), (1, 23, 0, 6), (2, 1, 0, 6), (4, 5, 0, 6), (4, 6, 6, 0), (5, 7, 1, 5), (6, 0, 0, 6), (7, 0, 0, 6)])
    episodes = OB.empty_full_episodes(obs)
    got = [tuple(r) for r in episodes.orderBy("started_at").collect()]
    assert got == [
        (7, "empty", at(1, 23), at(4, 5), at(4, 6), 3),
        (7, "full", at(4, 6), at(4, 6), at(5, 7), 1),
        (7, "empty", at(6, 0), at(7, 0), None, 2),
    ]
    # Grouping by sorting would sort all observations once more.
    assert "SortAggregate" not in _plan(episodes)


def test_network_of_a_station_groups_observations_by_hash(spark):
    networks = OB.station_network(_observations(spark, [(1, 22, 3, 3), (2, 1, 0, 6)]))
    assert [tuple(r) for r in networks.collect()] == [(7, "n")]
    assert "HashAggregate(keys=[station_key" in _plan(networks)
