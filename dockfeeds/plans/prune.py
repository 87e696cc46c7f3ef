"""Copy an archive without the availability files that add no observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.feeds import availability_values
from ..operators.observations import distinct_observations
from ..session import checkpointed
from ..sources.archive import spread
from ..sources.files import scan_lines


def _entries(files: DataFrame) -> DataFrame:
    return checkpointed(
        availability_values(scan_lines(spread(files), keep=("network", "path"))).select(
            "file_id", "line_no", "pos", "network", "station_key", "updated_at",
            "availability_bikes", "availability_locks", "availability_overflow_capacity",
        )
    )


def file_contributions(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Each file with the number of observations taken from it, and whether it is ``kept``.

    Of an observation's copies the one with the smallest file, line and position counts. Files that hold an entry
    without a time stay too, since nothing tells whether another file repeats it.
    """
    first = entries.where("updated_at is not null").groupBy("station_key", "updated_at").agg(F.min("file_id").alias("file_id"))
    used = first.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    untimed = entries.where("updated_at is null").select("file_id", F.lit(0).cast("long").alias("n")).distinct()
    found = used.unionByName(untimed).groupBy("file_id").agg(F.sum("n").alias("n"))
    return files.select("file_id", "network", "size_bytes").join(found, "file_id", "left").select(
        "file_id", "network", "size_bytes", F.coalesce("n", F.lit(0)).alias("n_observations"), F.col("n").isNotNull().alias("kept")
    )


def prune_archive(files: DataFrame, path: str) -> DataFrame:
    """Write the files worth keeping to a new table at ``path``, all columns unchanged; returns ``file_contributions``.

    The old archive stays as it is. The new one is read back and parsed, and the job fails unless it gives the
    same observations.
    """
    entries = _entries(files)
    report = checkpointed(file_contributions(files, entries))
    files.join(report.where("kept").select("file_id"), "file_id", "left_semi").select(*files.columns).write.parquet(path)
    before = distinct_observations(entries).drop("n_copies")
    after = distinct_observations(_entries(files.sparkSession.read.parquet(path))).drop("n_copies")
    if before.count() != after.count() or not before.exceptAll(after).isEmpty():
        raise RuntimeError(f"the pruned archive at {path} does not give the same observations; keep the old one")
    return report
