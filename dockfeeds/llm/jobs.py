"""Named corpus jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .benchmark_leaks import find_leaks
from .host_rules import apply_quality_rules
from .html_text import extract_main_text
from .near_duplicates import near_duplicates
from .packing import pack_sequences
from .quality import score_quality, train_quality_model
from .repeated_lines import drop_repeated_lines
from .shards import balanced_shards
from .tokens import token_pieces
from .warc import merge_index, read_records, with_revisits, write_archives


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's line counts and the digest of its text without lines that ten documents share."""
    out = drop_repeated_lines(_table(spark, base_dir, "documents"), min_documents=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the base rules and its host's verdict."""
    out = apply_quality_rules(_table(spark, base_dir, "documents"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "failure_rate",
    )


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal bytes, in order of their ids."""
    sized = _table(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, "size", ["doc_id"], n_shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of being good text; a fifth of all ids is held out of training."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, base_dir, "documents"), tokenizer_file())
    # Packing needs lengths only, so ids travel as their checksum.
    slim = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_sequences(slim).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it stands."""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their word pairs."""
    out = near_duplicates(_table(spark, base_dir, "documents"), shingle_words=2, percent=80)
    return out.select("doc_id", "n_shingles", "component_id", "kept")


def tokenizer_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from web archives, with repeated payloads stored once.

    Pages carry no capture time; their ids, as seconds after a fixed instant, stand for it.
    """
    captures = _table(spark, base_dir, "pages").select(
        F.col("page_id").alias("capture_id"),
        "url",
        F.timestamp_seconds(F.col("page_id") + 1_577_836_800).alias("captured_at"),
        F.col("html").cast("binary").alias("payload"),
    )
    marked = with_revisits(captures, min_bytes=1000).withColumns(
        {c: F.col(c).cast("string") for c in ("capture_id", "refers_to")}
    )
    index = merge_index(write_archives(marked, f"{shared_uri(spark)}/archives-{uuid.uuid4().hex[:12]}"))
    return read_records(index).select(
        F.col("capture_id").cast("long").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def shared_uri(spark: SparkSession) -> str:
    """The session's shared folder as a URI; a plain path is one on this machine."""
    base = shared_dir(spark)
    return base if ":" in base else f"file://{base}"
