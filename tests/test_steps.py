"""Single parsing steps and collection views on small invented inputs."""

import datetime as dt
import hashlib

from conftest import files_df

from dockfeeds.operators import collection as CO
from dockfeeds.operators import enrich as E
from dockfeeds.operators import feeds as FD
from dockfeeds.operators import fetches as FE
from dockfeeds.sources.files import scan_lines

UT = '"updated_at":"2024-01-01T08:00:00+00:00"'


def _lines(spark, bodies, feed="availability", start_id=1):
    return scan_lines(files_df(spark, bodies, feed=feed, start_id=start_id))


def test_envelope_and_wrapping(spark):
    lines = _lines(spark, ['{"stations":{"id":1},"updated_at":null}', '{"stations":[],' + UT + '} junk', "[1]", "null"])
    env = {r.file_id: r for r in FD.parse_envelope(lines).collect()}
    assert env[1].parsed and env[1].stations_json == '{"id":1}' and env[1].updated_at_json == "null"
    assert env[2].parsed and env[2].stations_json == "[]"
    assert not env[3].parsed and not env[4].parsed and env[3].stations_json is None
    wrapped = {r.file_id: (r.wrapped, r.n_entries) for r in FD.wrap_single_value(lines).collect()}
    assert wrapped == {1: (True, 1), 2: (False, 0)}


def test_entry_kinds_ids_and_nested_states(spark):
    line = '{"stations":[{"id":"0003012","availability":{"bikes":null,"locks":4}},null,5,{"id":1.0,"availability":{}},{"availability":null},{"id":7}],' + UT + "}"
    lines = _lines(spark, [line])
    kinds = [(r.pos, r.kind, r.entry_json) for r in FD.explode_stations(lines).orderBy("pos").collect()]
    assert [k for _, k, _ in kinds] == ["object", "null", "other", "object", "object", "object"]
    assert kinds[1][2] == "null" and kinds[0][2] == '{"id":"0003012","availability":{"bikes":null,"locks":4}}'
    ids = {r.pos: (r.id_text, r.station_key, r.id_state) for r in FD.key_by_station(lines).collect()}
    assert ids == {0: ("0003012", 3012, "ok"), 3: ("1.0", None, "invalid"), 4: (None, None, "missing"), 5: ("7", 7, "ok")}
    av = {r.pos: r for r in FD.flatten_availability(lines).collect()}
    assert av[0].availability_state == "object" and av[0].bikes_text == "null" and av[0].availability_bikes is None
    assert av[0].locks_text == "4" and av[0].availability_locks == 4 and av[0].overflow_text is None
    assert av[3].availability_state == "object" and av[3].bikes_text is None
    assert av[4].availability_state == "null" and av[5].availability_state == "missing"


def test_updated_at_states_and_cuts(spark):
    bodies = [
        '{"stations":[{"id":1}],"updated_at":["2024-01-01T08:00:00Z","x"]}',
        '{"stations":[{"id":1}],"updated_at":[]}',
        '{"stations":[{"id":1},null,{"id":2}],"updated_at":"2024-01-01T08:00:00+02:00"}',
    ]
    lines = _lines(spark, bodies)
    st = {r.file_id: (r.state, r.n_values, r.updated_at_text, r.updated_at) for r in FD.stamp_updated_at(lines).collect()}
    assert st[1] == ("list", 2, "2024-01-01T08:00:00Z", dt.datetime(2024, 1, 1, 8, 0))
    assert st[2][:3] == ("empty_list", 0, None)
    assert st[3][3] == dt.datetime(2024, 1, 1, 6, 0)
    cuts = {r.file_id: (r.cut_pos, r.cut_reason, r.fatal, r.n_kept) for r in FD.truncate_at_bad_entry(lines, "availability").collect()}
    assert cuts == {1: (None, None, None, 1), 2: (0, "empty_updated_at", True, 0), 3: (1, "null_entry", False, 1)}


def test_stations_nulls_skipped_and_fields_pruned(spark):
    line = '{"stations":[null,{"id":4,"in_service":true,"title":"A","center":{"latitude":1},"bounds":[],"is_virtual_station":false},null]}'
    lines = _lines(spark, [line], feed="stations")
    (skip,) = FD.skip_null_entries(lines).collect()
    assert (skip.n_entries, skip.n_null, skip.n_after_skip) == (3, 2, 1)
    (pruned,) = FD.prune_nested(FD.metadata_rows(lines), "stations").collect()
    assert pruned.other_fields == "in_service,title,is_virtual_station" and pruned.n_other == 3
    (c,) = FD.flatten_center(lines).collect()
    assert c.center_state == "object" and c.station_center_lat == 1.0 and c.station_center_lon is None


def test_cogroup_lists_sorted_refs(spark):
    avail = FD.availability_rows(_lines(spark, ['{"stations":[{"id":5},{"id":5}],' + UT + "}"] * 2))
    meta = FD.metadata_rows(_lines(spark, ['{"stations":[{"id":5},{"id":6}]}'], feed="stations", start_id=20))
    got = {r.station_key: r for r in E.cogroup_by_station(avail, meta).collect()}
    assert got[5].availability_refs == "1:1:0,1:1:1,2:1:0,2:1:1" and got[5].metadata_refs == "20:1:0"
    assert got[6].n_availability == 0 and got[6].availability_refs == "" and got[6].n_metadata == 1


def test_duplicates_and_schema_drift(spark):
    doc = '{"stations":[{"id":1,"is_renting":true}],' + UT + "}"
    lines = _lines(spark, [doc + "\r\n" + doc, doc])
    (dup,) = CO.duplicate_documents(lines).collect()
    assert dup.n_copies == 3 and dup.n_files == 2 and dup.first_file_id == 1 and dup.first_line_no == 1
    assert dup.doc_sha256 == hashlib.sha256(doc.encode()).hexdigest()
    drift = CO.schema_drift_fields(FD.availability_rows(lines), "availability").collect()
    assert [(d.field, d.n_entries, d.n_files) for d in drift] == [("is_renting", 3, 2)]


def test_updated_at_shapes(spark):
    shapes = ['"2024-01-01T08:00:00+00:00"', '"2024-01-01T08:00:00Z"', "[]", '["a"]', "null", "5", '"yesterday"']
    bodies = ['{"stations":[{"id":1}],"updated_at":%s}' % s for s in shapes] + ['{"stations":[{"id":1}]}']
    docs = CO.stamped_documents(_lines(spark, bodies), exact_envelope=True)
    got = {r.shape: (r.n_docs, r.n_unparsed) for r in CO.updated_at_format_audit(docs).collect()}
    assert got == {
        "offset": (1, 0), "zulu": (1, 0), "empty_list": (1, 0), "list": (1, 1), "null": (1, 0),
        "other_type": (1, 1), "other_string": (1, 1), "missing": (1, 0),
    }


def test_payload_repeats_and_fetch_summary(spark):
    t0 = dt.datetime(2020, 9, 1, 8, 0, 0)
    rows = [
        (1, "n", "availability.txt", None, 200, t0, '{"stations":[]}'),
        (2, "n", "availability.txt", None, 200, t0 + dt.timedelta(seconds=10), '{"stations":[]}'),
        (3, "n", "availability.txt", None, 503, t0 + dt.timedelta(seconds=20), "<html>busy</html>"),
        (4, "n", "availability.txt", None, 200, t0 + dt.timedelta(seconds=30), '{"stations":[]}'),
        (4, "n", "availability.txt", None, 200, t0 + dt.timedelta(seconds=30), '{"stations":[]}'),
    ]
    df = spark.createDataFrame(rows, "fetch_id bigint, network string, requested_name string, content_type string, http_status int, fetched_at timestamp, body string")
    reps = sorted((r.fetch_id, r.previous_fetch_id, r.seconds_since_previous) for r in FE.payload_repeats(df).collect())
    assert reps == [(2, 1, 10), (4, 2, 20)]
    summary = {r.status: (r.n_fetches, r.n_parsed) for r in FE.fetch_status_summary(df).collect()}
    assert summary == {"200": (3, 3), "503": (1, 0)}
