"""Archive upkeep and exports on invented files and observations, against plain statements of them."""

import datetime as dt
import hashlib
import json
import random
from zoneinfo import ZoneInfo

from conftest import files_df

from dockfeeds.operators import feeds as FD
from dockfeeds.operators.fleet import fleet_in_use_daily
from dockfeeds.operators.observations import distinct_observations
from dockfeeds.plans.backfill import backfill_collection_gaps
from dockfeeds.plans.open_data import daily_csv_export
from dockfeeds.plans.prune import prune_archive
from dockfeeds.sources.files import scan_lines

OBS = "station_key int, updated_at timestamp, network string, bikes bigint, locks bigint, valid boolean"
START = dt.datetime(2020, 9, 1)


def document(time, **bikes):
    """An availability document of made-up stations, ``s1=4`` being four bikes at station 1."""
    stations = [{"id": int(k[1:]), "availability": {"bikes": b, "locks": 1}} for k, b in bikes.items()]
    return json.dumps({"stations": stations, "updated_at": time}) + "\n"


def observations(spark, files):
    return distinct_observations(FD.availability_rows(scan_lines(files, keep=("network", "path"))))


def test_fleet_in_use(spark):
    rng = random.Random(8)
    rows = {}
    for network in ("a", "b", "unlisted"):
        moments = [START + dt.timedelta(minutes=rng.randrange(5 * 1440)) for _ in range(30)]
        moments += [moments[0] + dt.timedelta(hours=24), moments[1] + dt.timedelta(hours=24, seconds=1)]
        for t in moments:
            for station in rng.sample(range(6), 3):
                bikes = rng.randrange(9) if rng.random() < 0.9 else -1
                rows[network, station, t] = bikes
    first = {"a": 0, "b": 100, "unlisted": 200}
    obs = [(first[n] + s, t, n, b, b, b >= 0) for (n, s, t), b in rows.items()]
    zones = {"a": "America/New_York", "b": "Europe/Oslo"}
    want = {}
    valid = {k: b for k, b in rows.items() if b >= 0}
    for network in ("a", "b", "unlisted"):
        for t in sorted({t for n, _, t in valid if n == network}):
            standing = 0
            for station in range(6):
                seen = [(u, b) for (n, s, u), b in valid.items() if (n, s) == (network, station) and u <= t]
                if seen and t - max(seen)[0] <= dt.timedelta(hours=24):
                    standing += max(seen)[1]
            day = t.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(zones.get(network, "UTC"))).date()
            want.setdefault((network, day), []).append((standing, t))
    listed = spark.createDataFrame(list(zones.items()), "network string, time_zone string")
    got = fleet_in_use_daily(spark.createDataFrame(obs, OBS), listed).collect()
    assert {(r.network, r.day): (r.fleet, r.peak_in_use, r.peak_at) for r in got} == {
        k: (max(v)[0], max(v)[0] - min(v)[0], min(v)[1]) for k, v in want.items()
    }


def test_daily_csv_files(spark, tmp_path):
    late = START.replace(hour=23, minute=59, second=59, microsecond=900000)
    obs = [(10, START, "a", 1, 2, True), (9, START, "a", -1, -1, False), (9, late, "a", None, 3, False), (7, late, "b/c", 0, 0, True)]
    titles = spark.createDataFrame([(9, 'The "old", mill'), (10, " é ")], "station_key int, title string")
    rows = daily_csv_export(spark.createDataFrame(obs, OBS), titles, str(tmp_path)).collect()
    head = "station_id,title,bikes,locks,updated_at\n"
    want = {
        "a": head + '9,"The ""old"", mill",-1,-1,2020-09-01T00:00:00Z\n10, é ,1,2,2020-09-01T00:00:00Z\n'
        '9,"The ""old"", mill",,3,2020-09-01T23:59:59Z\n',
        "b/c": head + "7,,0,0,2020-09-01T23:59:59Z\n",
    }
    assert {r.network: (r.day, r.n_rows, r.size_bytes, r.sha256) for r in rows} == {
        n: (START.date(), t.count("\n") - 1, len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for n, t in want.items()
    }
    assert all((tmp_path / n / "2020-09-01.csv").read_bytes() == t.encode() for n, t in want.items())


def test_pruned_archive_keeps_every_observation(spark, tmp_path):
    one = document("2020-09-01T08:00:00Z", s1=4, s2=5)
    bodies = [one, one, "<html>Error</html>", document("2020-09-01T08:00:00Z", s1=9, s3=1), document("soon", s1=1), "",
              document("2020-09-01T09:00:00Z", s1=2) + one]
    files = files_df(spark, bodies)
    report = {r.file_id: (r.n_observations, r.kept) for r in prune_archive(files, f"{tmp_path}/new").collect()}
    assert report == {1: (2, True), 2: (0, False), 3: (0, False), 4: (1, True), 5: (0, True), 6: (0, False), 7: (1, True)}
    pruned = spark.read.parquet(f"{tmp_path}/new")
    assert sorted(map(tuple, pruned.collect())) == sorted(tuple(r) for r in files.collect() if r.file_id in (1, 4, 5, 7))
    assert all(r.kept for r in prune_archive(pruned, f"{tmp_path}/again").collect())


def test_backfill_recovers_observations_once(spark, tmp_path):
    files = files_df(spark, [("2020-09-01-080000-availability.txt", document("2020-09-01T08:00:00Z", s1=1)),
                             ("2020-09-01-120000-availability.txt", document("2020-09-01T12:00:00Z", s1=2))])
    at = lambda hour, *rest: dt.datetime(2020, 9, 1, hour, *rest)
    payloads = [
        (1, at(10), "availability.txt", document("2020-09-01T10:00:00Z", s1=3, s2=4)),
        (1, at(10), "availability.txt", document("2020-09-01T10:00:00Z", s1=3, s2=4)),
        (2, at(10, 30), "availability.txt", document("2020-09-01T10:00:00Z", s1=8, s3=-1)),
        (3, at(8, 0, 0, 500000), "availability.txt", document("2020-09-01T07:00:00Z", s1=8)),
        (4, at(11), "availability.txt", document("2020-09-01T08:00:00Z", s1=8)),
        (5, at(11), "availability.csv", document("2020-09-01T10:50:00Z", s1=8)),
        (6, at(13), "availability.txt", document("2020-09-01T13:00:00Z", s1=8)),
    ]
    fetches = spark.createDataFrame(
        [(i, "net-1", t, name, "text/plain", 200, body) for i, t, name, body in payloads],
        "fetch_id long, network string, fetched_at timestamp, requested_name string, content_type string, http_status int, body string",
    )
    found = backfill_collection_gaps(files, observations(spark, files), fetches, f"{tmp_path}/more").collect()
    assert sorted((r.station_key, r.updated_at, r.bikes, r.fetch_id, r.gap_start) for r in found) == [
        (1, at(10), 3, 1, at(8)), (2, at(10), 4, 1, at(8)), (3, at(10), -1, 2, at(8))
    ]
    added = spark.read.parquet(f"{tmp_path}/more")
    assert sorted(r.body for r in added.collect()) == sorted(payloads[i][3] for i in (0, 2, 4))
    whole = files.unionByName(added)
    assert backfill_collection_gaps(whole, observations(spark, whole), fetches, f"{tmp_path}/none").count() == 0
    assert spark.read.schema(added.schema).parquet(f"{tmp_path}/none").count() == 0
