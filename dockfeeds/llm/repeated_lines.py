"""Drop lines that many documents share: menus, licences, disclaimers and other boilerplate."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE_SPACE


def line_key(line: Column) -> Column:
    """The form in which lines are compared: white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_documents`` documents.

    Texts are split at ``\\n``; lines with a key shorter than ``min_chars`` always stay. Adds
    ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of those names.

    Lines are exploded and hashed (128 bits), a key's documents are counted after removing repeats
    within a document, and the verdicts go back to their document as flags in line order. Only
    hashes and positions are shuffled for that; texts move once, and only where the flags are too
    many to broadcast. A line found in a third of all documents is one row per map task when counted
    and a splittable join key afterwards.

    Defined cases: a null text counts as one empty line and comes back as an empty text. Rows that
    repeat an id are one document for the count, and each keeps its own row. Rows without an id
    count as one document per distinct text.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    lines = (
        rows.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .withColumn("key", line_key(F.col("line")))
        .select(
            "id", "text_hash", "pos",
            F.when(F.char_length("key") >= max(min_chars, 1), F.xxhash64("key")).alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
        )
    )
    frequent = (
        lines.where("h1 is not null")
        .select("h1", "h2", "id", F.when(F.col("id").isNull(), F.col("text_hash")).alias("unnamed"))
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", F.lit(True).alias("repeated"))
    )
    flags = (
        lines.join(frequent, ["h1", "h2"], "left")
        .groupBy("id", "text_hash")
        .agg(
            F.sort_array(F.collect_set(F.struct("pos", F.col("repeated").isNotNull().alias("drop")))).alias("flags"),
            F.max("repeated").alias("any"),
        )
        .where("any")
        .select(F.col("id").alias("flag_id"), F.col("text_hash").alias("flag_hash"), "flags")
    )
    joined = rows.join(
        flags, F.col("id").eqNullSafe(F.col("flag_id")) & (F.col("text_hash") == F.col("flag_hash")), "left"
    )
    split = F.split("text", "\n", -1)
    kept = F.filter(split, lambda line, i: ~F.col("flags")[i]["drop"])
    n_lines = F.size(split).cast("long")
    made = {
        text_col: F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "n_lines": n_lines,
        "n_dropped": F.when(F.col("flags").isNull(), F.lit(0).cast("long")).otherwise(
            F.size(F.filter("flags", lambda f: f["drop"])).cast("long")
        ),
    }
    old = [made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    return joined.select(*old, *[v.alias(k) for k, v in made.items() if k not in docs.columns])
