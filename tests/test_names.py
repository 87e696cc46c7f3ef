"""Extension checks and archive names for collector payloads."""

import datetime as dt

from dockfeeds.operators import fetches as FE


def _fetches(spark, names, when=dt.datetime(2024, 1, 1, 8, 0, 0)):
    rows = [(i, "net-1", n, "text/plain", 200, when, "{}") for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "fetch_id bigint, network string, requested_name string, content_type string, "
        "http_status int, fetched_at timestamp, body string"
    )


def test_extension_filter(spark):
    names = ["a.TXT", "a.json", "Café status.Json", ".txt", "txt", "a.", "a.txt.gz", "availability.txt ", "x.JSON"]
    got = {r.requested_name: r.accepted for r in FE.filter_extensions(_fetches(spark, names)).collect()}
    assert got == {
        "a.TXT": True, "a.json": True, "Café status.Json": True, ".txt": True, "txt": False,
        "a.": False, "a.txt.gz": False, "availability.txt ": False, "x.JSON": True,
    }


def test_archive_names(spark):
    names = ["../my file.txt", "Café status.Json", ".txt", "a\\b\\c.txt", "  spaced   name .txt", "Sjøkanten.txt"]
    got = {r.requested_name: (r.stored_name, r.reason) for r in FE.timestamped_name(_fetches(spark, names)).collect()}
    assert got["../my file.txt"] == ("2024-01-01-080000-my_file.txt", None)
    assert got["Café status.Json"] == ("2024-01-01-080000-Cafe_status.Json", None)
    assert got[".txt"] == (None, "no_extension")
    assert got["a\\b\\c.txt"] == ("2024-01-01-080000-abc.txt", None)
    assert got["  spaced   name .txt"] == ("2024-01-01-080000-spaced_name_.txt", None)
    assert got["Sjøkanten.txt"] == ("2024-01-01-080000-Sjkanten.txt", None)


def test_manifest_collapses_logged_copies_and_keeps_same_names(spark):
    names = ["availability.txt", "availability.txt", "stations.json", "dump.txt.gz"]
    df = _fetches(spark, names)
    df = df.unionByName(df.where("fetch_id = 0"))
    manifest = {r.fetch_id: r for r in FE.archive_manifest(df).collect()}
    assert sorted(manifest) == [0, 1, 2, 3]
    assert manifest[0].stored_name == manifest[1].stored_name and manifest[0].feed == "availability"
    assert manifest[2].feed == "stations" and manifest[3].reason == "bad_extension" and not manifest[3].accepted


def test_feed_of_a_rejected_name_is_other(spark):
    manifest = FE.archive_manifest(_fetches(spark, ["stations.", "availability.gz", "stations.txt"])).collect()
    assert {r.fetch_id: r.feed for r in manifest} == {0: "other", 1: "other", 2: "stations"}
