"""Daily reports and plans on invented observations and files, against plain statements of them."""

import datetime as dt
import json
import math
import random

import pytest
from conftest import files_df

from dockfeeds.operators import collection as CO
from dockfeeds.operators import observations as OB
from dockfeeds.operators.rebalancing import rebalancing_plan
from dockfeeds.schema import EARTH_RADIUS_M
from dockfeeds.sources.files import scan_lines

OBS = "station_key int, updated_at timestamp, network string, bikes bigint, locks bigint, valid boolean"
META = "station_key int, station_center_lat double, station_center_lon double"
NOON = dt.datetime(2020, 9, 1, 12)


def one_move_at_a_time(stations, places):
    """The nearest pair of a station with spare bikes and one in need, again and again."""
    spare = {k: b - (b + l) // 2 for k, b, l in stations if k in places}

    def meters(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in places[k]] for k in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    moves = []
    while pairs := [(meters(a, b), a, b) for a in spare for b in spare if spare[a] > 0 > spare[b]]:
        d, a, b = min(pairs)
        n = min(spare[a], -spare[b])
        spare[a], spare[b] = spare[a] - n, spare[b] + n
        moves.append((a, b, n, round(d, 4)))
    return moves


def test_rebalancing_settles_the_nearest_pair_first(spark):
    rng = random.Random(4)
    obs, places, want = [], {}, {}
    for n in range(6):
        stations = [(100 * n + i, rng.randrange(20), rng.randrange(20)) for i in range(rng.choice([1, 2, 25]))]
        # A coarse grid makes many equal distances.
        places |= {k: (59 + rng.randrange(5) / 100, 10 + rng.randrange(5) / 100) for k, _, _ in stations if rng.random() < 0.9}
        obs += [(k, NOON, f"n{n}", b, l, True) for k, b, l in stations]
        obs += [(k, NOON - dt.timedelta(hours=1), f"n{n}", 30, 0, True) for k, _, _ in stations]
        want[f"n{n}"] = one_move_at_a_time(stations, places)
    obs += [(1000, NOON, "off", -1, -1, False), (1000, NOON - dt.timedelta(hours=1), "off", 9, 0, True)]
    meta = spark.createDataFrame([(k, *p) for k, p in places.items()] + [(1000, 1.0, 1.0)], META)
    got = {}
    for r in rebalancing_plan(spark.createDataFrame(obs, OBS), meta).orderBy("network", "move_no").collect():
        moves = got.setdefault(r.network, [])
        moves.append((r.from_key, r.to_key, r.bikes, round(r.distance_m, 4)))
        assert r.move_no == len(moves)
    assert got == {n: m for n, m in want.items() if m}


def test_lost_checkouts(spark):
    changes = []

    def interval(station, hour, bikes, delta, seconds, day=1):
        start = dt.datetime(2020, 9, day, hour)
        changes.append((station, start + dt.timedelta(seconds=seconds), start, bikes + delta, bikes, delta, seconds))

    interval(1, 8, 5, -3, 600, day=1)
    interval(1, 8, 5, 2, 600, day=2)
    interval(1, 8, 0, 0, 1200, day=3)  # rate of its hour: 3 bikes in 1200 s
    interval(1, 9, 0, 4, 600, day=3)  # no other interval at nine: the same rate over all hours
    interval(1, 10, 0, 0, 3601, day=4)  # too long to count
    interval(2, 8, 0, 0, 600)  # never seen with a bike
    interval(3, 8, 4, -1, 600)  # never empty
    columns = "station_key int, updated_at timestamp, prev_updated_at timestamp, bikes bigint, prev_bikes bigint, delta bigint, gap_seconds bigint"
    out = OB.lost_checkouts_daily(spark.createDataFrame(changes, columns))
    got = {(r.station_key, r.day.day): (r.observed_seconds, r.empty_seconds, r.lost_checkouts) for r in out.collect()}
    assert got == {(1, 1): (600, 0, 0), (1, 2): (600, 0, 0), (1, 3): (1800, 1800, 4.5), (2, 1): (600, 600, None), (3, 1): (600, 0, 0)}


def test_daily_report(spark):
    good = '{"stations":[{"id":1},{"id":2}],"updated_at":"2020-09-01T08:00:00Z"}'
    cut = good.replace('{"id":2}', "null")
    day = lambda d: dt.datetime(2020, 9, d, 8)
    files = lambda rows: spark.createDataFrame(
        [(i, n, f"f/{p}-x.txt", at, 1, body) for i, (n, p, at, body) in enumerate(rows)],
        "file_id bigint, network string, path string, modified_at timestamp, size_bytes bigint, body string",
    )
    avail = files([
        ("a", "2020-09-01-080000", day(1), good + "\nbroken\n" + cut),
        ("a", "2020-09-01-080000", day(2), ""),  # late and empty
        ("a", "nostamp", day(2), good),
        ("unlisted", "2020-09-03-080000", day(3), good),
    ])
    stations = files([("silent", "2020-09-02-080000", day(2), "broken")])
    networks = spark.createDataFrame([("a",), ("silent",), ("never",)], "network string")
    out = CO.archive_daily_report(networks, {"availability": avail, "stations": stations})
    got = {(r.network, r.day.day): tuple(r)[2:] for r in out.collect()}
    assert len(got) == 4 * 3
    assert got["a", 1] == (True, 2, 0, 1, 2, 3, 2, 0)
    assert got["a", 3] == (True, 0, 0, 0, 0, 0, 0, 2)
    assert got["silent", 2] == (True, 0, 1, 0, 0, 0, 1, None)
    assert got["never", 3] == (True, 0, 0, 0, 0, 0, 0, None)
    assert got["unlisted", 2] == (False, 0, 0, 0, 0, 0, 0, None) and got["unlisted", 3][-1] == 0


@pytest.mark.parametrize("texts,repeats", [("AABBA", {1: (3, 1), 2: (2, 1)}), ("AAAAA", {1: (3, 2), 2: (2, 2)})])
def test_stall_share(spark, texts, repeats):
    doc = '{"stations":[{"id":1}],"updated_at":"%s"}'
    files = [(f"2020-09-0{1 + i // 3}-08000{i}-a.txt", doc % t) for i, t in enumerate(texts)]
    out = CO.stall_share_daily(CO.stamped_documents(scan_lines(files_df(spark, files + [("nostamp.txt", doc % "A")]))))
    assert {r.day.day: (r.n_docs, r.n_repeats) for r in out.collect()} == repeats
    assert all(r.stall_share == r.n_repeats / r.n_docs for r in out.collect())
