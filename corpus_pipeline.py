"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, base_dir) and returns what it keeps. Its result is written as Parquet
and read again as the next stage's documents, so no stage repeats the work of those before it.

Documents need ``doc_id`` and ``text``. Other columns pass through all stages but the last as they are, whatever
their names; only ``n_chars``, where there is one, follows the text. A null text is an empty text, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockfeeds.llm.benchmark_leaks import without_leaks
from dockfeeds.llm.common import stored
from dockfeeds.llm.jobs import tokenizer_file
from dockfeeds.llm.near_duplicates import without_near_duplicates
from dockfeeds.llm.packing import pack_sequences
from dockfeeds.llm.quality import score_quality, train_quality_model
from dockfeeds.llm.repeated_lines import drop_repeated_lines
from dockfeeds.llm.tokens import token_pieces

MIN_QUALITY = 0.3


def _keeping_columns(docs: DataFrame, made: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``docs``, whose own columns keep their values where the step makes ones of these names."""
    away = {c: f"{c} of the document" for c in made if c in docs.columns}
    done = step(docs.withColumnsRenamed(away))
    return done.drop(*away).withColumnsRenamed({v: k for k, v in away.items()}).select(*[f"`{c}`" for c in docs.columns])


def good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are likely enough to be good text, as the labelled ones are."""
    model = train_quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return _keeping_columns(docs, ("score",), lambda d: score_quality(d, model).where(F.col("score") >= MIN_QUALITY))


def own_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    kept = _keeping_columns(docs, ("n_lines", "n_dropped"), drop_repeated_lines)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 2048 tokens."""
    return pack_sequences(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("good_text", good_text),
    ("own_lines", own_lines),
    ("distinct_documents", distinct_documents),
    ("clean_of_benchmark", clean_of_benchmark),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
