"""Short fingerprints of texts that differ in few bits when the texts differ little, and their search.

Every term of a text, a word with the word after it, votes on each of 128 bits with its hash, as
often as it occurs. A bit is set if most votes are for it. To find fingerprints that differ in few bits,
both sides are split into blocks: two fingerprints with at most ``radius`` different bits agree in all
but ``radius`` blocks, so a table for each choice of agreeing blocks finds every match.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE_SPACE, stored

BITS = 128
# One long counts the votes on two bits, 32 places apart; a text has fewer than 2^31 terms.
HALF = 32
TWO_FIELDS = 1 | 1 << HALF
# A bucket of a block table is held in lists of about this many fingerprints.
LIST_SIZE = 1000


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint``, two longs, for every distinct id and text of ``df``.

    Words are lower-cased and separated by white space; the last word is a term of its own. Equal
    texts have equal fingerprints. Null texts count as empty, and all texts without words have one
    fingerprint. Repeated rows give one row; rows without an id stay.
    """
    text = F.btrim(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WHITE_SPACE))
    words = df.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.split(text, r"[\x20\x09-\x0D]+").alias("w")
    )
    terms = words.select("id", "text_hash", F.inline(F.arrays_zip("w", F.slice("w", 2, F.size("w")))).alias("word", "after"))
    hashed = terms.select("id", "text_hash", F.xxhash64("word", "after").alias("h0")).withColumn("h1", F.xxhash64("h0"))
    votes = hashed.groupBy("id", "text_hash").agg(
        F.count("*").alias("n"),
        *[
            F.sum(F.shiftright(h, bit).bitwiseAND(F.lit(TWO_FIELDS))).alias(f"{h}_{bit}")
            for h in ("h0", "h1") for bit in range(HALF)
        ],
    )

    def decided(h: str) -> Column:
        low = [F.col(f"{h}_{bit}").bitwiseAND(F.lit((1 << HALF) - 1)) for bit in range(HALF)]
        high = [F.shiftright(f"{h}_{bit}", HALF) for bit in range(HALF)]
        bits = [F.shiftleft((2 * count > F.col("n")).cast("long"), bit) for bit, count in enumerate(low + high)]
        return reduce(Column.bitwiseOR, bits)

    return votes.select(F.col("id").alias(id_col), F.array(decided("h0"), decided("h1")).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in (0, 1)]))


def different_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about a half for unlike ones."""
    return 1 - different_bits(a, b) / BITS


def block_keys(fingerprint: Column, radius: int, equal_blocks: int = 1) -> Column:
    """One key for each block table: its number and the bits of the blocks that it compares.

    More ``equal_blocks`` make more tables with longer keys, which pays for larger inputs.
    """
    n = radius + equal_blocks
    edges = [64 * i * 2 // n for i in range(n + 1)]

    def bits(start: int, end: int) -> Column:
        """Bits ``start`` to ``end`` of the fingerprint, which may lie in both longs."""
        parts = []
        for i in (0, 1):
            low, high = max(start, 64 * i) - 64 * i, min(end, 64 * i + 64) - 64 * i
            if low < high:
                mask = (1 << (high - low)) - 1 if high - low < 64 else -1
                parts.append(F.shiftrightunsigned(fingerprint[i], low).bitwiseAND(F.lit(mask)))
        return F.xxhash64(*parts) if len(parts) > 1 else parts[0]

    blocks = [bits(a, b) for a, b in zip(edges, edges[1:])]
    return F.array(
        *[
            F.struct(F.lit(t).alias("table"), F.xxhash64(*[blocks[i] for i in chosen]).alias("key"))
            for t, chosen in enumerate(combinations(range(n), equal_blocks))
        ]
    )


def count_near(prints: DataFrame, queries: DataFrame, radius: int = 3, equal_blocks: int = 1) -> DataFrame:
    """``fingerprint`` and ``n_near`` for every distinct fingerprint of ``queries``: how many rows of
    ``prints`` have a fingerprint that differs from it in at most ``radius`` bits, equal ones included.

    Equal fingerprints are searched once and counted as often as they occur. A crowded bucket is split
    into lists of bounded length, so it costs no row for each pair. Null fingerprints match nothing.
    """
    known = stored(prints.where("fingerprint is not null").groupBy("fingerprint").count(), "distinct-fingerprints")
    asked = stored(queries.where("fingerprint is not null").select("fingerprint").distinct(), "asked-fingerprints")

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(block_keys(F.col("fingerprint"), radius, equal_blocks)))

    asked_keys = keyed(asked)
    buckets = keyed(known).join(asked_keys.select("table", "key").distinct(), ["table", "key"], "left_semi")
    sizes = buckets.groupBy("table", "key").agg(F.ceil(F.count("*") / LIST_SIZE).alias("lists"))
    lists = (
        buckets.join(sizes, ["table", "key"])
        .groupBy("table", "key", F.pmod(F.xxhash64("fingerprint", "table"), "lists").alias("list"))
        .agg(F.collect_list(F.struct("fingerprint", "count")).alias("members"))
    )
    found = asked_keys.withColumnRenamed("fingerprint", "query").join(lists, ["table", "key"])

    def first_shared(member: Column) -> Column:
        """True in the first table that finds the pair, so that it counts once."""
        mine, its = (block_keys(f, radius, equal_blocks) for f in (F.col("query"), member["fingerprint"]))
        return F.array_position(F.zip_with(mine, its, lambda a, b: a["key"] == b["key"]), True) == F.col("table") + 1

    near = F.filter(
        "members", lambda m: (different_bits(F.col("query"), m["fingerprint"]) <= radius) & first_shared(m)
    )
    total = F.aggregate(near, F.lit(0).cast("long"), lambda n, m: n + m["count"])
    counts = found.groupBy("query").agg(F.sum(total).alias("n_near"))
    return asked.join(counts.withColumnRenamed("query", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    )
