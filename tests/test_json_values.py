"""JSON strings stay distinct from the values that they look like. All lines are made up for the test."""

from conftest import files_df

from dockfeeds.operators import feeds as FD
from dockfeeds.sources.files import scan_lines

UT = '"updated_at":"2024-01-01T08:00:00+00:00"'


def _rows(df, *columns):
    return [tuple(r) for r in df.orderBy("file_id", *[c for c in ("pos",) if c in df.columns]).select(*columns).collect()]


def test_envelope_and_document_checks(spark):
    values = ['"null"', "null", '"[]"', "[]", '"12"', "12", '"true"', '"a\\"b"', '["x"]']
    lines = scan_lines(files_df(spark, ['{"stations":[{"id":1}],"updated_at":%s}' % v for v in values]))
    assert [v for v, in _rows(FD.parse_envelope(lines), "updated_at_json")] == values
    verdicts = [v for v, in _rows(FD.drop_bad_documents(lines, "availability"), "verdict")]
    assert verdicts == ["keep", "no_updated_at"] + ["keep"] * 7
    stamps = _rows(FD.stamp_updated_at(lines), "state", "updated_at_text")
    assert stamps == [("string", "null"), ("string", "[]"), ("empty_list", None), ("string", "12"), ("string", "12"), ("string", "true"), ("string", "a\"b"), ("list", "x")]


def test_entries(spark):
    entries = ['"abc"', '{"id":3,"b":1,"a":"x"}', '"5"', "5", "null", '"null"', '"{\\"id\\":1}"', '["s"]']
    lines = scan_lines(files_df(spark, ['{"stations":[%s],%s}' % (",".join(entries), UT), '{"stations":"[1]",%s}' % UT]))
    found = _rows(FD.explode_stations(lines), "entry_json", "kind")
    assert [e for e, _ in found] == entries + ['"[1]"']
    assert [k for _, k in found] == ["other", "object", "other", "other", "null", "other", "other", "other", "other"]
    assert _rows(FD.reject_report(lines, "availability"), "reason", "raw") == [("not_object", '"abc"'), ("not_object", '"[1]"')]


def test_typed_fields(spark):
    avail = '{"stations":[{"id":1,"availability":{"bikes":"5","locks":3,"overflow_capacity":"true"}},{"id":2,"availability":{"bikes":5.0}}],%s}'
    lines = scan_lines(files_df(spark, [avail % UT]))
    typed = ("availability_bikes", "availability_locks", "availability_overflow_capacity")
    for rows in (FD.flatten_availability(lines), FD.availability_rows(lines)):
        assert _rows(rows, *typed) == [(None, 3, None), (None, None, None)]
    meta = '{"stations":[null,{"id":1,"number_of_locks":"5","in_service":"true","center":{"latitude":"1.5","longitude":2}},{"id":"2","number_of_locks":6,"in_service":true}]}'
    rows = FD.metadata_rows(scan_lines(files_df(spark, [meta], feed="stations")))
    assert _rows(rows, "station_key", "number_of_locks", "in_service", "station_center_lat", "station_center_lon") == [
        (1, None, None, None, 2.0), (2, 6, True, None, None),
    ]
