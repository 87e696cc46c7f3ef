"""Fill holes in the archive from the payloads that the collector logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import sequence as SQ
from ..operators.collection import collection_gaps
from ..operators.feeds import availability_values
from ..operators.fetches import archive_manifest, archived_files
from ..operators.parse import keep_where
from ..schema import AVAILABILITY
from ..session import checkpointed
from ..sources.files import scan_lines


def payloads_in_gaps(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Accepted availability payloads fetched inside a collection gap of their network, with its ``gap_start``.

    A network's gaps don't overlap, so the latest one that began before a payload is the only one that can hold it.
    """
    manifest = archive_manifest(fetches).where(F.col("accepted") & (F.col("feed") == AVAILABILITY))
    times = manifest.select("fetch_id", "network", F.date_trunc("second", "fetched_at").alias("second"))
    gaps = collection_gaps(files)
    placed = SQ.asof_latest(times, gaps, ["network"], "second", "gap_start", ["gap_start", "gap_end"], "gap")
    inside = placed.where("second > gap.gap_start and second < gap.gap_end").select("fetch_id", "gap.gap_start")
    return manifest.join(inside, "fetch_id")


def backfill_collection_gaps(files: DataFrame, obs: DataFrame, fetches: DataFrame, path: str) -> DataFrame:
    """Append the payloads in gaps to the file table at ``path``; returns the observations that they recover.

    ``obs`` are the archive's observations so far. Payloads keep their body and archive name; their file ids are
    hashes, apart from those of collected files. As their times become file stamps, a second run over the archive
    and its additions finds nothing left inside a gap.
    """
    used = checkpointed(payloads_in_gaps(files, fetches))
    stored = archived_files(used, AVAILABILITY)
    hashed = F.xxhash64("path", F.col("file_id")).alias("file_id")
    stored.select(hashed, *[c for c in stored.columns if c != "file_id"]).write.mode("append").parquet(path)
    rows = keep_where(availability_values(scan_lines(stored, keep=("network", "path"))), F.col("updated_at").isNotNull())
    first = F.min_by(
        F.struct("network", F.col("availability_bikes").alias("bikes"), F.col("availability_locks").alias("locks"), F.col("file_id").alias("fetch_id")),
        F.struct("file_id", "line_no", "pos"),
    )
    keys = ["station_key", "updated_at"]
    recovered = rows.groupBy(*keys).agg(first.alias("o")).join(obs.select(*keys), keys, "left_anti").select(*keys, "o.*")
    return recovered.join(used.select("fetch_id", "gap_start"), "fetch_id").select(
        *keys, "network", "bikes", "locks", "fetch_id", "gap_start"
    )
