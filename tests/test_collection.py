"""Lateness of stored files, on made-up files."""

import datetime as dt

from dockfeeds.operators import collection as C


def test_a_file_is_late_from_the_first_moment_past_the_hour(spark):
    at = lambda micros: dt.datetime(2024, 1, 1, 9, 0, 0, micros)
    rows = [
        (1, "net-1", "a/2024-01-01-080000-availability.txt", at(0), 10),
        (2, "net-1", "a/2024-01-01-080000-availability.txt", at(400_000), 20),
        (3, "net-1", "a/availability.txt", at(0), 30),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, network string, path string, modified_at timestamp, size_bytes bigint")
    late = {r.file_id: r.delay_seconds for r in C.late_arriving_files(files, "availability").collect()}
    assert late == {2: 3600, 3: None}
    hours = {r.hour: (r.n_files, r.n_bytes, r.n_late) for r in C.files_per_hour(files, "availability").collect()}
    assert hours == {dt.datetime(2024, 1, 1, 8): (2, 30, 1), None: (1, 30, 0)}
