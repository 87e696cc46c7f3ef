"""Reading the archive tables: stored feed files, the collector's fetch log and the network list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import AVAILABILITY, FILE_TABLES, STATIONS

FILE_COLUMNS = ("file_id", "network", "path", "modified_at", "size_bytes", "body")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the archive, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has fewer partitions than the cluster has cores.

    A small table of large text rows can sit in one Parquet row group, which Spark cannot split,
    so its whole parse would run in one task. Hashing such a table on ``file_id`` costs one
    shuffle of a small input; a scan that is already wide is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "file_id")
    return df


def feed_files(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Stored files of one feed: ``file_id, network, path, modified_at, size_bytes, body``."""
    if feed not in FILE_TABLES:
        raise ValueError(f"unknown feed {feed!r}; expected {AVAILABILITY!r} or {STATIONS!r}")
    return spread(table(spark, base_dir, FILE_TABLES[feed]).select(*FILE_COLUMNS))


def availability_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_files(spark, base_dir, AVAILABILITY)


def station_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_files(spark, base_dir, STATIONS)


def fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collector's fetch log; a fetch can be logged more than once as identical rows."""
    return table(spark, base_dir, "fetches")


def networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per network: names, time zone and advertised refresh rate."""
    return table(spark, base_dir, "networks")
