"""The Spark jobs against their DuckDB statements over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pytest

from dockfeeds import jobs
from dockfeeds.operators import collection as CO
from dockfeeds.operators import fetches as FE
from dockfeeds.sources import files as FS

CASES = {
    "scan_feed_lines": FS.SCAN_FEED_LINES_SQL,
    "select_snapshots": FS.SELECT_SNAPSHOTS_SQL,
    "late_arriving_files": CO.LATE_ARRIVING_FILES_SQL,
    "files_per_hour": CO.FILES_PER_HOUR_SQL,
    "collection_gaps": CO.COLLECTION_GAPS_SQL,
    "filter_extensions": FE.FILTER_EXTENSIONS_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("avail_files", "station_files", "fetches", "networks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    cols, want = _duck(base, CASES[name])
    got_df = getattr(jobs, name)(spark, base)
    got = got_df.select(*cols).collect()
    key = lambda r: tuple(str(_norm(x)) for x in r)
    assert sorted(map(key, got)) == sorted(map(key, want))
