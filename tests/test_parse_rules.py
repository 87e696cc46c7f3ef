"""Each validity rule of the feed parser, on small invented documents, plus a check against a
plain-Python statement of the rules over the whole odd-rows archive."""

import pytest
from conftest import files_df

import plain_rules as O
from dockfeeds.functions import json as J
from dockfeeds.operators import feeds as FD
from dockfeeds.operators import parse as P
from dockfeeds.sources import archive
from dockfeeds.sources.files import scan_lines

UT = '"updated_at":"2024-01-01T08:00:00+00:00"'


def doc(stations, ut=UT):
    body = '{"stations":' + stations
    return body + ("," + ut if ut else "") + "}"


def keys(spark, feed, line, on_fatal="quarantine"):
    lines = scan_lines(files_df(spark, [line], feed=feed))
    fn = FD.availability_rows if feed == "availability" else FD.metadata_rows
    return [r.station_key for r in fn(lines, on_fatal).orderBy("pos").collect()]


NESTED = {"availability": "availability", "stations": "center"}

CASES = [
    # (stations value or whole line, expected availability keys, expected stations keys)
    ('{"stations":[{"id":1}],' + UT, [], []),  # cut short
    ("", [], []),
    ("null", [], []),
    ('[{"stations":[{"id":1}]}]', [], []),
    ("{'stations':[{'id':1}]," + UT.replace('"', "'") + "}", [], []),
    (doc('[{"id":1}]') + " " + doc('[{"id":2}]'), [1], [1]),
    ('{"updated_at":"2024-01-01T08:00:00+00:00"}', [], []),
    (doc("null"), [], []),
    (doc("[]"), [], []),
    (doc('{"id":1}'), [1], [1]),
    (doc('[{"id":1},null,{"id":2}]'), [1], [1, 2]),
    (doc('[{"id":1},{},{"id":2}]'), [1], [1]),
    (doc('[{"id":1},{"id":2,"N":null},{"id":3}]'), [1], [1]),
    (doc('[{"id":1,"N":{}}]'), [1], [1]),
    (doc('[{"id":"007"}]'), [7], [7]),
    (doc('[{"id":1},{},{"id":"abc"}]'), [1], [1]),
    (doc('[{"id":1},{"id":1}]'), [1, 1], [1, 1]),
    (doc('[{"id":1}]', ut=""), [], [1]),
    (doc('[{"id":1}]', ut='"updated_at":null'), [], [1]),
    (doc('[{"id":1}]', ut='"updated_at":["2024-01-01T08:00:00Z","x"]'), [1], [1]),
    (doc('[{"id":1}]', ut='"updated_at":[]'), [], [1]),
]


@pytest.mark.parametrize("line,avail,stations", CASES)
def test_rules(spark, line, avail, stations):
    assert keys(spark, "availability", line.replace('"N"', '"availability"')) == avail
    assert keys(spark, "stations", line.replace('"N"', '"center"')) == stations


FATAL = [
    doc('[{"id":1,"N":5}]'),
    doc('[{"id":1},5]'),
    doc('[{"id":"abc"}]'),
    doc('[{"id":1.0}]'),
    doc('[{"id":" 7"}]'),
    doc('[{"id":2147483648}]'),
]


@pytest.mark.parametrize("line", FATAL)
def test_fatal_entries_fail_unless_quarantined(spark, line):
    for feed in ("availability", "stations"):
        text = line.replace('"N"', '"' + NESTED[feed] + '"')
        with pytest.raises(Exception, match="fatal"):
            keys(spark, feed, text, on_fatal="fail")
        quarantined = keys(spark, feed, text)
        assert quarantined in ([], [1])


def test_empty_updated_at_is_fatal_only_for_availability(spark):
    line = doc('[{"id":1}]', ut='"updated_at":[]')
    with pytest.raises(Exception, match="fatal"):
        keys(spark, "availability", line, on_fatal="fail")
    assert keys(spark, "stations", line, on_fatal="fail") == [1]


def test_fatal_after_a_cut_is_never_reached(spark):
    line = doc('[{"id":1},{},{"id":"abc"}]')
    assert keys(spark, "availability", line, on_fatal="fail") == [1]


def test_stations_pos_counts_skipped_nulls(spark):
    lines = scan_lines(files_df(spark, [doc('[null,{"id":4},null,{"id":5}]')], feed="stations"))
    assert [(r.station_key, r.pos) for r in FD.metadata_rows(lines).orderBy("pos").collect()] == [(4, 1), (5, 3)]


def test_crlf_and_trailing_newline(spark):
    body = doc('[{"id":1}]') + "\r\n\r\n" + doc('[{"id":2}]') + "\n"
    lines = scan_lines(files_df(spark, [body]))
    got = [(r.line_no, r.value) for r in lines.orderBy("line_no").collect()]
    assert [n for n, _ in got] == [1, 2, 3] and got[1][1] == "" and not got[0][1].endswith("\r")


def test_reject_report_accounts_for_lines(spark):
    bodies = [doc('[{"id":1},null,{"id":2}]') + "\n" + "<html>error</html>\n" + doc("[]")]
    lines = scan_lines(files_df(spark, bodies))
    report = {(r.line_no, r.reason, r.pos, r.raw) for r in FD.reject_report(lines, "availability").collect()}
    assert report == {(1, "null_entry", 1, "null"), (2, "not_json", None, "<html>error</html>"), (3, "no_stations", None, doc("[]"))}


def _compare_with_plain_rules(spark, base, feed):
    files = archive.feed_files(spark, base, feed)
    bodies = [(r.file_id, r.body) for r in files.select("file_id", "body").collect()]
    if feed == "availability":
        got = FD.availability_rows(scan_lines(files)).select(*FD.AVAILABILITY_COLUMNS).collect()
        want = O.availability_rows(bodies)
    else:
        got = FD.metadata_rows(scan_lines(files)).select(*FD.METADATA_COLUMNS).collect()
        want = O.metadata_rows(bodies)
    norm = lambda rows: sorted(tuple(str(x) for x in r) for r in rows)
    assert norm(got) == norm(want)
    cuts = P.documents(scan_lines(files), feed).select("file_id", "line_no", "verdict", "cut_pos", "cut_reason")
    got_cuts = sorted(tuple(str(x) for x in r) for r in cuts.collect())
    want_cuts = sorted(tuple(str(x) for x in r[:5]) for r in O.document_cuts(bodies, feed))
    assert got_cuts == want_cuts


@pytest.mark.parametrize("feed", ["availability", "stations"])
def test_matches_plain_python_rules_on_odd_archive(spark, data_dir, feed):
    _compare_with_plain_rules(spark, data_dir + "/odd", feed)


def test_an_id_ending_in_a_newline_names_no_station(spark):
    # Made up for the test.
    ids = spark.createDataFrame([("7",), ("+7",), ("7\n",), ("7 ",), ("",), (None,)], "id string")
    assert [r[0] for r in ids.select(J.to_int_key(ids["id"])).collect()] == [7, 7, None, None, None, None]
