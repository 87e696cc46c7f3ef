"""Physical plans: parsing stays in the scan's stage, in the JVM, and the lookup join broadcasts."""

from conftest import files_df

from dockfeeds.operators import enrich as E
from dockfeeds.operators import feeds as FD
from dockfeeds.sources.files import scan_lines

UT = '"updated_at":"2024-01-01T08:00:00+00:00"'


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_has_no_shuffle_and_no_python(spark):
    lines = scan_lines(files_df(spark, ['{"stations":[{"id":1}],' + UT + "}"]))
    plan = _plan(FD.availability_rows(lines).select(*FD.AVAILABILITY_COLUMNS))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_lookup_join_broadcasts_small_metadata(spark):
    avail = FD.availability_rows(scan_lines(files_df(spark, ['{"stations":[{"id":1}],' + UT + "}"])))
    meta = FD.metadata_rows(scan_lines(files_df(spark, ['{"stations":[{"id":1,"title":"x"}]}'], feed="stations", start_id=9)))
    joined = E.left_lookup_join(avail, E.metadata_lookup(meta))
    plan = _plan(E.to_table_row(joined))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_lookup_join_shuffles_beyond_the_row_limit(spark):
    avail = FD.availability_rows(scan_lines(files_df(spark, ['{"stations":[{"id":1}],' + UT + "}"])))
    meta = FD.metadata_rows(scan_lines(files_df(spark, ['{"stations":[{"id":1,"title":"x"}]}'], feed="stations", start_id=9)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = E.left_lookup_join(avail, E.metadata_lookup(meta), max_broadcast_rows=0)
        rows = E.to_table_row(joined).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.id, r.title) for r in rows] == [(1, "x")]
