"""The typed reading of plain availability documents against the full rules."""

from pyspark.sql import functions as F

from dockfeeds.operators import feeds as FD
from dockfeeds.sources.files import scan_lines

ENTRY = '{"id":7,"availability":{"bikes":1,"locks":2,"overflow_capacity":false}}'
TIME = '"updated_at":"2020-09-10T18:46:19+00:00"'
# Made up for the test: what feeds may hold besides plain documents.
STATIONS = [
    f"[{ENTRY},{ENTRY}]", ENTRY, f"[{ENTRY},null,{ENTRY}]", "[]", "null", f'[{ENTRY},{{"id":null}}]', f'[{ENTRY},{{"id":"x"}},{ENTRY}]',
    '[{"id":1,"id":2,"availability":{"bikes":3}}]', '[{"id":"0012"}]', '[{"id":1,"availability":{"bikes":"3","locks":2}}]',
    '[{"id":1,"availability":null}]', '[{"id":1,"availability":{"bikes":1},"availability":{"bikes":2}}]',
    '[{"id":-0,"availability":{"bikes":4}}]', '[{"id":"12","availability":{"bikes":4}}]',
    '[{"\\u0069d":5,"availability":{"bikes":4}}]', '[{"id":99999999999,"availability":{}}]', "[7]",
]
LINES = [f'{{"stations":{s},{TIME}}}' for s in STATIONS] + [
    f'{{"stations":[{ENTRY}]}}', f'{{"stations":[{ENTRY}],"updated_at":[]}}', f'{{"stations":[{ENTRY}],"updated_at":["2020-09-10T18:46:19Z"]}}',
    f'{{"stations":[{ENTRY}],{TIME}}} and more', f'{{"stations":[{ENTRY}', f'{{"\\u0073tations":[{ENTRY}],{TIME}}}', "{", "", "text",
]


def _files(spark, bodies):
    rows = [(i, "n", f"p{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, network string, path string, body string")


def test_values_equal_those_of_the_full_rules(spark):
    lines = scan_lines(_files(spark, LINES))
    values = FD.availability_values(lines)
    expected = FD.availability_rows(lines).select(*values.columns)
    assert sorted(map(str, values.collect())) == sorted(map(str, expected.collect()))
    assert values.count() > 10
    assert FD._plain_documents(lines).where("_plain is not null").select("file_id").first().file_id == 0


def test_stored_lines_give_the_same_values_and_rejects_without_a_second_parse(spark):
    lines = scan_lines(_files(spark, LINES))
    stored = FD.stored_availability_lines(lines)
    assert stored.where("_plain is not null and value is not null").count() == 0
    for read in (FD.availability_values, lambda rows: FD.reject_report(rows, "availability")):
        assert sorted(map(str, read(stored).collect())) == sorted(map(str, read(lines).collect()))


def test_lines_end_at_both_kinds_of_break(spark):
    bodies = ["", "\n", "a\r\nb\r", "a\n\n", "\r\r\nx\n\r\n", "é\r\n", None]
    found = scan_lines(_files(spark, bodies)).groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))).value.alias("lines")
    )
    assert {r.file_id: r.lines for r in found.collect()} == {1: [""], 2: ["a", "b\r"], 3: ["a", ""], 4: ["\r", "x", ""], 5: ["é"]}
