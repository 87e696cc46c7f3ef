"""Day-bucketed sequence steps against plain Python over the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dockfeeds.operators import sequence as SQ


def _rows(seed=3, keys=3, n=120):
    rnd = random.Random(seed)
    start = dt.datetime(2020, 9, 1, 22, 0, 0)
    rows = []
    for k in range(keys):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 7, 20, 55, 61, 130]))
            rows.append((k, t, rnd.randint(0, 5)))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, t timestamp, v int")


def test_with_previous_crosses_days(spark):
    rows = _rows()
    got = {
        (r.k, r.t): (r.prev_t, r.prev_v)
        for r in SQ.with_previous(_df(spark, rows), ["k"], ["t"], ["v"], F.to_date("t")).collect()
    }
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        prev = (None, None)
        for t, v in seq:
            want[(k, t)] = prev
            prev = (t, v)
    assert got == want


def test_number_runs(spark):
    rows = _rows(seed=5)
    df = _df(spark, rows).withColumn("s", F.col("v") >= 4)
    got = {(r.k, r.t): r.run_no for r in SQ.number_runs(df, ["k"], ["t"], "s", F.to_date("t")).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        c = 0
        for t, v in sorted((t, v) for kk, t, v in rows if kk == k):
            c += v >= 4
            want[(k, t)] = c
    assert got == want


def test_trailing_window(spark):
    rows = _rows(seed=7)
    out = SQ.trailing_window(_df(spark, rows), ["k"], "t", 3600, {"n": F.count(F.lit(1)), "s": F.sum("v")})
    got = {(r.k, r.t): (r.n, r.s) for r in out.collect()}
    for (k, t), (n, s) in got.items():
        window = [v for kk, tt, v in rows if kk == k and t - dt.timedelta(seconds=3600) < tt <= t]
        assert (n, s) == (len(window), sum(window))
    assert len(got) == len(rows)


def test_asof_latest(spark):
    rows = _rows(seed=11, n=60)
    rnd = random.Random(1)
    versions = []
    for k in range(3):
        t = dt.datetime(2020, 9, 1, 23, 30)
        for i in range(8):
            t += dt.timedelta(hours=rnd.choice([1, 5, 26]))
            versions.append((k, t, f"v{k}-{i}"))
    left = _df(spark, rows)
    right = spark.createDataFrame(versions, "k int, vt timestamp, name string")
    out = SQ.asof_latest(left, right, ["k"], "t", "vt", ["name"], "hit")
    got = {(r.k, r.t): (r.hit.name if r.hit else None) for r in out.collect()}
    for k, t, _ in rows:
        cands = [(vt, n) for kk, vt, n in versions if kk == k and vt <= t]
        assert got[(k, t)] == (max(cands)[1] if cands else None)
