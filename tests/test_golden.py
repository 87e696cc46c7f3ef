"""The worked example of the text format: two feeds, three observations, one line each."""

from conftest import files_df
from dockfeeds.operators import enrich as E

AVAIL = (
    '{"stations":[{"id":1,"availability":{"bikes":3,"locks":7,"overflow_capacity":false}},'
    '{"id":2,"availability":{"bikes":-1,"locks":-1,"overflow_capacity":false}},{"id":3,"note":"new"}],'
    '"updated_at":"2024-01-01T08:00:00+00:00","refresh_rate":10.0}'
)
META = (
    '{"stations":[{"id":1,"in_service":true,"title":"Sjøkanten","subtitle":"north gate","number_of_locks":12,'
    '"center":{"latitude":59.5,"longitude":10.25},"bounds":[]},null,{"id":3,"in_service":false,"title":"Depot",'
    '"subtitle":null,"number_of_locks":4},{"id":9,"title":"Unused"}]}'
)

EXPECTED = {
    "{id=1, in_service=true, title=Sjøkanten, subtitle=north gate, number_of_locks=12, station_center_lat=59.5, "
    "station_center_lon=10.25, availability_bikes=3, availability_locks=7, availability_overflow_capacity=false, "
    "updated_at=2024-01-01T08:00:00+00:00}",
    "{id=2, in_service=, title=, subtitle=, number_of_locks=, station_center_lat=, station_center_lon=, "
    "availability_bikes=-1, availability_locks=-1, availability_overflow_capacity=false, "
    "updated_at=2024-01-01T08:00:00+00:00}",
    "{id=3, in_service=false, title=Depot, subtitle=null, number_of_locks=4, station_center_lat=, "
    "station_center_lon=, availability_bikes=, availability_locks=, availability_overflow_capacity=, "
    "updated_at=2024-01-01T08:00:00+00:00, note=new}",
}


def test_keyed_availability_line(spark):
    from dockfeeds.operators import feeds as FD
    from dockfeeds.sources.files import scan_lines

    rows = FD.availability_rows(scan_lines(files_df(spark, [AVAIL])))
    got = {r.line for r in E.keyed_line(rows, "availability").collect()}
    assert (
        "KV{1, {id=1, availability_bikes=3, availability_locks=7, availability_overflow_capacity=false, "
        "updated_at=2024-01-01T08:00:00+00:00}}"
    ) in got
