"""Named jobs over an archive folder: each reads the archive tables under ``base_dir`` and returns
one result DataFrame.

``base_dir`` holds ``avail_files``, ``station_files``, ``fetches`` and ``networks`` as Parquet
(``<base_dir>/<name>.parquet``). Jobs that write (sinks, archives, state) put their output in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``) and return what the
written output reads back as.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import collection as CO
from .operators import enrich as E
from .operators import fetches as FE
from .operators import fleet as FL
from .operators import geo as GE
from .operators import models as MO
from .operators import observations as OB
from .operators import rebalancing as RB
from .operators import stations as ST
from .operators import feeds as FD
from .operators import parse as P
from .plans import backfill as BF
from .plans import enrichment as EN
from .plans import gbfs as GB
from .plans import open_data as OD
from .plans import outputs as OU
from .plans import prune as PR
from .plans import sinks
from .schema import AVAILABILITY, STATIONS
from .session import checkpointed, new_work_dir
from .sources import archive as A
from .sources import compact as CP
from .sources import files as FS


def _lines(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    return FS.scan_lines(A.feed_files(spark, base_dir, feed))


def _both(fn, spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-feed job over both feeds; file ids never collide, so keys stay unique."""
    return fn(spark, base_dir, AVAILABILITY).unionByName(fn(spark, base_dir, STATIONS))


def availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted availability rows (quarantine mode) with lineage and network."""
    return FD.availability_rows(_lines(spark, base_dir, AVAILABILITY))


def availability_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """``availability`` without the entries' field maps, which is faster to read."""
    return FD.availability_values(_lines(spark, base_dir, AVAILABILITY))


def metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted stations-feed rows (quarantine mode) with lineage and network."""
    return FD.metadata_rows(_lines(spark, base_dir, STATIONS))


# ---------------------------------------------------------------- parsing steps


def station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per accepted availability entry."""
    return availability_values(spark, base_dir).select(*FD.AVAILABILITY_COLUMNS)


def station_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per accepted stations-feed entry."""
    return metadata(spark, base_dir).select(*FD.METADATA_COLUMNS)


def scan_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every stored file of both feeds, with file and line number."""
    return _both(
        lambda s, b, f: FS.scan_lines(A.feed_files(s, b, f), keep=("path",)).select(
            "file_id", "path", "line_no", "value"
        ),
        spark,
        base_dir,
    )


def select_snapshots(spark: SparkSession, base_dir: str, period: str = "2020") -> DataFrame:
    """Files of both feeds whose name stamp falls in ``period`` (a year by default)."""
    return _both(
        lambda s, b, f: FS.select_snapshots(A.feed_files(s, b, f), f, period).select(
            "file_id", "network", "path", "captured_at"
        ),
        spark,
        base_dir,
    )


def parse_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.parse_envelope(_lines(s, b, f)), spark, base_dir)


def wrap_single_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.wrap_single_value(_lines(s, b, f)), spark, base_dir)


def explode_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.explode_stations(_lines(s, b, f)), spark, base_dir)


def key_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.key_by_station(_lines(s, b, f)), spark, base_dir)


def flatten_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.flatten_availability(_lines(spark, base_dir, AVAILABILITY))


def stamp_updated_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.stamp_updated_at(_lines(spark, base_dir, AVAILABILITY))


def flatten_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.flatten_center(_lines(spark, base_dir, STATIONS))


def prune_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.prune_nested(availability(spark, base_dir), AVAILABILITY).unionByName(
        FD.prune_nested(metadata(spark, base_dir), STATIONS)
    )


def drop_bad_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.drop_bad_documents(_lines(s, b, f), f), spark, base_dir)


def skip_null_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.skip_null_entries(_lines(spark, base_dir, STATIONS))


def truncate_at_bad_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: FD.truncate_at_bad_entry(_lines(s, b, f), f), spark, base_dir)


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropped lines and cut documents of both feeds, also written as a table."""
    report = _both(lambda s, b, f: FD.reject_report(_lines(s, b, f), f), spark, base_dir)
    path = new_work_dir(spark, "rejects")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- join and merge


def first_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.first_metadata(metadata(spark, base_dir))


def _joined_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.left_lookup_join(availability_values(spark, base_dir), E.metadata_lookup(metadata(spark, base_dir)))


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.left_lookup_join(availability(spark, base_dir), E.metadata_lookup(metadata(spark, base_dir)))


def left_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return _joined_values(spark, base_dir).select(
        "file_id", "line_no", "pos", "station_key", "meta_file_id", "meta_line_no", "meta_pos"
    )


def to_table_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.to_table_row(_joined_values(spark, base_dir))


def cogroup_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.cogroup_by_station(availability(spark, base_dir), metadata(spark, base_dir))


def overlay_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.overlay_merge(_joined(spark, base_dir))


def format_record(spark: SparkSession, base_dir: str) -> DataFrame:
    from .functions.records import merged_line

    return overlay_merge(spark, base_dir).select("file_id", "line_no", "pos", merged_line().alias("line"))


def format_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.keyed_line(availability(spark, base_dir), AVAILABILITY).unionByName(
        E.keyed_line(metadata(spark, base_dir), STATIONS)
    )


# ---------------------------------------------------------------- the whole job


def _files(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return A.availability_files(spark, base_dir), A.station_files(spark, base_dir)


def enriched_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job in quarantine mode to the text sink; returns the typed rows with lineage."""
    work = new_work_dir(spark, "enriched_availability")
    avail, stations = _files(spark, base_dir)
    result = EN.run(
        avail, stations, "files", output_path=work + "/out", rejects_path=work + "/rejects",
        on_fatal=P.QUARANTINE,
    )
    return result.enrichment.rows


def enriched_availability_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job to the text sink; returns the folder read back as lines."""
    work = new_work_dir(spark, "enriched_text")
    avail, stations = _files(spark, base_dir)
    result = EN.run(
        avail, stations, "FILES", output_path=work + "/out", rejects_path=work + "/rejects",
        on_fatal=P.QUARANTINE,
    )
    return sinks.read_text(spark, result.output)


def enriched_availability_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job to a fresh table; returns the table read back."""
    work = new_work_dir(spark, "enriched_table")
    avail, stations = _files(spark, base_dir)
    database = "dockfeeds_" + work.rsplit("-", 1)[-1]
    result = EN.run(
        avail, stations, "table", database=database, table="enriched_availability",
        table_location=work + "/warehouse", rejects_path=work + "/rejects", on_fatal=P.QUARANTINE,
    )
    return spark.table(result.output)


def write_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged record lines written to a fresh folder and read back."""
    path = new_work_dir(spark, "lines")
    sinks.write_text(format_record(spark, base_dir), path)
    return sinks.read_text(spark, path)


# ---------------------------------------------------------------- observations



def distinct_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.distinct_observations(availability_values(spark, base_dir))


def _obs(spark, base_dir):
    return OB.distinct_observations(availability_values(spark, base_dir))


def _stored_obs(spark, base_dir):
    """Observations for jobs that read them more than once; the archive is parsed once."""
    return checkpointed(_obs(spark, base_dir))


def latest_station_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.latest_station_status(_obs(spark, base_dir), metadata(spark, base_dir))


def station_hourly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.station_hourly_occupancy(_obs(spark, base_dir))


def network_snapshot_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.network_snapshot_totals(_obs(spark, base_dir))


def network_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.network_daily_summary(_obs(spark, base_dir), A.networks(spark, base_dir))


def availability_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.availability_changes(_stored_obs(spark, base_dir))


def inferred_checkouts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.inferred_checkouts_daily(availability_changes(spark, base_dir))


def empty_full_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.empty_full_episodes(_stored_obs(spark, base_dir))


def bikes_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.bikes_rolling_mean(_obs(spark, base_dir))


def daily_station_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.daily_station_rank(_obs(spark, base_dir))


def occupancy_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.occupancy_cube(_obs(spark, base_dir))


def weekly_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.weekly_station_counts(_stored_obs(spark, base_dir))


def offline_stations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.offline_stations_daily(_obs(spark, base_dir))


def hour_of_week_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.hour_of_week_profile(_obs(spark, base_dir), A.networks(spark, base_dir))


def busiest_stations_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    obs = _stored_obs(spark, base_dir)
    return OB.busiest_stations_topk(obs, OB.inferred_checkouts_daily(OB.availability_changes(obs)), k)


def approx_busiest_stations(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return OB.approx_busiest_stations(inferred_checkouts_daily(spark, base_dir), k)


def rebalancing_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.rebalancing_candidates(_stored_obs(spark, base_dir))


def lost_checkouts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips lost per station and day because the station stood empty."""
    return OB.lost_checkouts_daily(availability_changes(spark, base_dir))


def gbfs_status_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot as a GBFS document, also written as text files of one document per line."""
    documents = checkpointed(GB.status_documents(_obs(spark, base_dir)))
    GB.write_status(documents, new_work_dir(spark, "gbfs"))
    return documents


def approx_distinct_stations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.approx_distinct_stations_daily(_obs(spark, base_dir))


def approx_bikes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return OB.approx_bikes_quantiles(_obs(spark, base_dir))


# ---------------------------------------------------------------- stations


def station_metadata_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.station_metadata_history(metadata(spark, base_dir))


def network_capacity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed locks and in-service stations per network and day."""
    return ST.network_capacity_daily(metadata(spark, base_dir))


def station_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.station_renames(station_metadata_history(spark, base_dir))


def asof_enriched_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.asof_enriched_availability(availability(spark, base_dir), station_metadata_history(spark, base_dir))


def capacity_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.capacity_mismatch(asof_enriched_availability(spark, base_dir))


def out_of_service_with_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.out_of_service_with_bikes(asof_enriched_availability(spark, base_dir))


def unmatched_availability_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.unmatched_availability_ids(availability(spark, base_dir), metadata(spark, base_dir))


def metadata_only_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.metadata_only_stations(availability(spark, base_dir), metadata(spark, base_dir))


def station_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.station_lifecycle(availability(spark, base_dir), metadata(spark, base_dir))


def id_format_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.id_format_variants(availability(spark, base_dir), metadata(spark, base_dir))


def station_title_lookup(spark: SparkSession, base_dir: str, query: str = "") -> DataFrame:
    """Titles matching ``query`` (every title for the empty query)."""
    return ST.station_title_lookup(metadata(spark, base_dir), query)


def metadata_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.metadata_coverage_daily(_joined_values(spark, base_dir))


# ---------------------------------------------------------------- collection health


def _stamped_docs(spark, base_dir, feed=AVAILABILITY, exact_envelope=False):
    return CO.stamped_documents(_lines(spark, base_dir, feed), feed, exact_envelope)


def stalled_feed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.stalled_feed_runs(_stamped_docs(spark, base_dir))


def collection_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    return CO.collection_gaps(A.availability_files(spark, base_dir), threshold_seconds)


def feed_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.feed_lag_stats(_stamped_docs(spark, base_dir))


def late_arriving_files(spark: SparkSession, base_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    return _both(lambda s, b, f: CO.late_arriving_files(A.feed_files(s, b, f), f, threshold_seconds), spark, base_dir)


def files_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: CO.files_per_hour(A.feed_files(s, b, f), f), spark, base_dir)


def stall_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.stall_share_daily(_stamped_docs(spark, base_dir))


def archive_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network and day what arrived, what was lost, and how long the network has been silent."""
    return CO.archive_daily_report(
        A.networks(spark, base_dir), {feed: A.feed_files(spark, base_dir, feed) for feed in (AVAILABILITY, STATIONS)}
    )


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _both(lambda s, b, f: CO.duplicate_documents(_lines(s, b, f)), spark, base_dir)


def updated_at_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.updated_at_format_audit(_stamped_docs(spark, base_dir, exact_envelope=True))


def schema_drift_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.schema_drift_fields(availability(spark, base_dir), AVAILABILITY).unionByName(
        CO.schema_drift_fields(metadata(spark, base_dir), STATIONS)
    )


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rejects = _both(
        lambda s, b, f: FD.rejects_from_documents(P.documents(_lines(s, b, f), f), f, with_network=True),
        spark,
        base_dir,
    )
    return CO.reject_summary(rejects)


# ---------------------------------------------------------------- collector payloads


def filter_extensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.filter_extensions(A.fetches(spark, base_dir))


def timestamped_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.timestamped_name(A.fetches(spark, base_dir))


def fetch_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.fetch_status_summary(A.fetches(spark, base_dir))


def payload_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.payload_repeats(A.fetches(spark, base_dir))


def archive_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive accepted payloads into a fresh folder; return the manifest."""
    manifest = FE.archive_manifest(A.fetches(spark, base_dir))
    path = new_work_dir(spark, "archive")
    FE.write_archive(manifest, path)
    return manifest.select(*FE.MANIFEST_COLUMNS)


def enrich_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the fetch log, then enrich the archived availability with archived metadata."""
    work = new_work_dir(spark, "from_archive")
    manifest = FE.archive_manifest(A.fetches(spark, base_dir))
    FE.write_archive(manifest, work + "/archive")
    stored = spark.read.parquet(work + "/archive")
    avail = FE.archived_files(stored, AVAILABILITY)
    stations = FE.archived_files(stored, STATIONS)
    result = EN.run(
        avail, stations, "files", output_path=work + "/out", rejects_path=work + "/rejects", on_fatal=P.QUARANTINE
    )
    return result.enrichment.rows.withColumnRenamed("file_id", "fetch_id")


# ---------------------------------------------------------------- outputs, compaction, periods



def route_output(spark: SparkSession, base_dir: str, formats: tuple[str, ...] = ("files", "TABLE")) -> DataFrame:
    """Run the job once per format name, each into its one sink; one summary row per run."""
    work = new_work_dir(spark, "routed")
    avail, stations = _files(spark, base_dir)
    database = "dockfeeds_" + work.rsplit("-", 1)[-1]
    routed = [
        OU.route_output(avail, stations, fmt, f"{work}/out-{i}", database, f"routed_{i}", f"{work}/warehouse")
        for i, fmt in enumerate(formats)
    ]
    return OU.routed_summary(spark, routed)


def dump_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three stage folders and return their lines with the stage name."""
    paths = OU.dump_stages(availability(spark, base_dir), metadata(spark, base_dir), new_work_dir(spark, "stages"))
    return OU.read_stages(spark, paths)


def compact_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split both feeds' files into compact documents and write them as text files named ``...-out.txt``."""
    files = A.feed_files(spark, base_dir, AVAILABILITY).unionByName(A.feed_files(spark, base_dir, STATIONS))
    parsed = checkpointed(CP.with_documents(files).drop("body"))
    compacted = CP.compacted_files(parsed).select(F.col("path").alias("name"), "file_id", F.col("body").alias("text"))
    sinks.write_named_files(compacted, new_work_dir(spark, "compacted"), ["file_id"])
    return CP.compact_documents(parsed).select("file_id", "doc_no", "doc", "error")


def prune_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the availability archive without files that add nothing; one row per file."""
    return PR.prune_archive(A.table(spark, base_dir, "avail_files"), new_work_dir(spark, "pruned"))


def daily_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each network's observations as one CSV file a day; one row per file."""
    return OD.daily_csv_export(_obs(spark, base_dir), _meta_one(spark, base_dir), new_work_dir(spark, "open-data"))


def backfill_collection_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations recovered from logged payloads, which are stored as additions to the archive."""
    return BF.backfill_collection_gaps(
        A.availability_files(spark, base_dir), _stored_obs(spark, base_dir), A.fetches(spark, base_dir), new_work_dir(spark, "additions")
    )


def fleet_in_use_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each network's fleet per day, and the bikes out at its busiest moment."""
    return FL.fleet_in_use_daily(_stored_obs(spark, base_dir), A.networks(spark, base_dir))


def pack_small_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite both feeds' files as one partitioned line table and read it back."""
    path = new_work_dir(spark, "packed")
    lines = _both(lambda s, b, f: CP.packed_lines(A.feed_files(s, b, f), f), spark, base_dir)
    CP.write_packed(lines, path)
    return spark.read.parquet(path).select("feed", "network", "capture_date", "file_id", "path", "line_no", "value")


# ---------------------------------------------------------------- geometry and models


def _meta_one(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.first_metadata(metadata(spark, base_dir), extra=("network", "e"))


def station_nearest_neighbors(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return GE.station_nearest_neighbors(_meta_one(spark, base_dir), k)


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truck moves that bring each network's stations back to half full."""
    return RB.rebalancing_plan(_stored_obs(spark, base_dir), _meta_one(spark, base_dir))


def station_proximity_components(spark: SparkSession, base_dir: str, meters: float = 300.0) -> DataFrame:
    return GE.station_proximity_components(_meta_one(spark, base_dir), meters)


def station_kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return GE.station_kmeans_clusters(_meta_one(spark, base_dir), k)


def empty_station_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return GE.empty_station_alternatives(_stored_obs(spark, base_dir), _meta_one(spark, base_dir))


def station_bounds_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return GE.station_bounds_area(_meta_one(spark, base_dir))


def empty_next_hour_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.empty_next_hour_model(_stored_obs(spark, base_dir))


def bikes_next_hour_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.bikes_next_hour_forecast(_stored_obs(spark, base_dir))


def station_usage_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return MO.station_usage_profiles(_obs(spark, base_dir), A.networks(spark, base_dir))


def empty_minutes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes per station and day spent with no bikes, weighted by time between observations."""
    return OB.empty_minutes_daily(_stored_obs(spark, base_dir))
