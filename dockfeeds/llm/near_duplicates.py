"""Groups of near-identical documents by MinHash, Bayesian pruning and exact comparison."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from .common import in_small_batches, mix, stored, word_hashes

# 60 bands of 8 hashes miss two documents of similarity 0.8 once in 60,000 pairs, and more alike ones
# far less often. Two of similarity 0.3 meet by chance once in 250 pairs.
BANDS, BAND_HASHES = 60, 8
# Signatures are compared this many hashes at a time.
BATCH = 24
# Rows of a bucket or group that one task compares with as many others.
BLOCK_ROWS = 4096

_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(1, 2**32, BANDS * BAND_HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = _draw.integers(1, 2**63, BAND_HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    joined = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(joined + np.uint64(size)))


def fewest_matches(similarity: float, miss: float, hashes: int) -> int:
    """The least count of equal hashes that keeps a pair in the race after ``hashes`` of them.

    With every similarity equally likely beforehand, the chance that a pair with m equal hashes
    reaches ``similarity`` is that of at most m successes in one more trial than ``hashes``.
    """
    chance, n = 0.0, hashes + 1
    for m in range(hashes + 1):
        chance += math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if chance >= miss:
            return m
    return hashes


def _steps(similarity: float, miss: float) -> list[tuple[int, int]]:
    return [(n, fewest_matches(similarity, miss, n)) for n in range(BATCH, BANDS * BAND_HASHES + 1, BATCH)]


def _survivors(one: np.ndarray, many: np.ndarray, steps: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``many`` of the signatures that stay in the race against ``one``, and their equal hashes."""
    left, equal, done = np.arange(len(many)), np.zeros(len(many), np.int64), 0
    for n, least in steps:
        equal = equal + (many[left, done:n] == one[done:n]).sum(axis=1)
        alive = equal >= least
        left, equal, done = left[alive], equal[alive], n
    return left, equal


def sketch(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: shingle count, a fingerprint of its set, band buckets and signature.

    The signature keeps one byte of each hash: two that differ look equal once in 256 times, which can only
    keep a pair in the race for longer.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    schema = T.StructType([source.schema[0], source.schema[2], *T._parse_datatype_string(
        "n_shingles long, node binary, buckets array<long>, signature binary").fields])

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, counts, buckets, signatures = [], [], [], []
            for words in word_hashes(batch["text"]):
                shingles = shingle_set(words, shingle_words)
                counts.append(len(shingles))
                nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                values = (shingles >> np.uint64(32)).astype(np.uint32)
                least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
                for at in range(0, len(values), 1024):
                    least = np.minimum(least, np.multiply.outer(_FACTORS, values[at : at + 1024]).min(axis=1))
                bands = (least.reshape(BANDS, BAND_HASHES) * _BAND_FACTORS).sum(axis=1)
                buckets.append(mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                signatures.append(least.astype(np.uint8).tobytes())
            yield pd.DataFrame({
                "id": batch["id"], "text_key": batch["text_key"], "n_shingles": counts, "node": nodes,
                "buckets": buckets, "signature": signatures,
            })

    return in_small_batches(source).mapInPandas(work, schema)


def _overlaps(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _confirmed(pairs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int, miss: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are alike enough; most others end at a few hashes."""
    steps = _steps(percent / 100, miss)
    side = lambda k: nodes.select(F.col("node").alias(k), F.col("signature").alias(f"{k}_sig"), F.col("text").alias(f"{k}_text"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_sig", "b_sig", "a_text", "b_text")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            links = []
            for a, b, a_sig, b_sig, a_text, b_text in batch.itertuples(index=False, name=None):
                one, other = np.frombuffer(a_sig, np.uint8), np.frombuffer(b_sig, np.uint8)
                if not len(_survivors(one, other[None], steps)[0]):
                    continue
                if a != last:
                    last, known = a, shingle_set(next(word_hashes([a_text])), shingle_words)
                if _overlaps(known, shingle_set(next(word_hashes([b_text])), shingle_words), percent):
                    links.append((a, b))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return in_small_batches(both).mapInPandas(check, "a binary, b binary")


def _meetings(visitors: DataFrame, hosts: DataFrame, key: str, details: DataFrame, meet) -> DataFrame:
    """Links that ``meet`` finds between the visitors and the hosts of each key, both in blocks.

    A task holds at most about ``BLOCK_ROWS`` rows of either side, however many a key has. Both sides are
    dealt out as stored tables of nodes, and get the ``details`` of their nodes last.
    """
    count = lambda rows, name: rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    blocks = stored(count(visitors, "v_blocks").join(count(hosts, "h_blocks"), key), "meeting-blocks")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = []
    for rows, v, h in ((visitors, own("v_blocks"), every("h_blocks")), (hosts, every("v_blocks"), own("h_blocks"))):
        placed = rows.join(blocks, key).select("*", v.alias("v")).select("*", h.alias("h")).drop("v_blocks", "h_blocks")
        placed = placed.join(details, "node")
        # New names for each side, since both may come from one table.
        placed = placed.toDF(*[f"{c}{len(sides)}" if c in (key, "v", "h") else c for c in placed.columns])
        sides.append(placed.groupBy(*[f"{k}{len(sides)}" for k in (key, "v", "h")]))
    return sides[0].cogroup(sides[1]).applyInPandas(meet, "a binary, b binary").distinct()


def _nearest_apart(members: DataFrame, labels: DataFrame, nodes: DataFrame, percent: int, miss: float) -> DataFrame:
    """For documents apart from their bucket's centre, the two nearest members of each other group there.

    Nearest means most equal hashes, among those that pass the signature test. All members of groups
    of one or two documents are thereby covered.
    """
    known = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    centres = known.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"),
        F.max(F.when(F.col("node") == F.col("centre"), F.col("label"))).alias("centre_label"),
        F.min("label").alias("low"), F.max("label").alias("high"),
    ).where("size > 2 and low != high")
    rows = known.join(centres.select("bucket", "centre_label"), "bucket").where("node != centre")
    rows = stored(rows.select("bucket", "node", "label", "centre_label"), "mixed-buckets")
    steps = _steps(percent / 100, miss)

    def meet(apart: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        if len(apart) and len(others):
            many = np.frombuffer(b"".join(others["signature"]), np.uint8).reshape(len(others), -1)
            names, groups = others["node"].tolist(), others["label"].tolist()
            for node, label, signature in zip(apart["node"], apart["label"], apart["signature"]):
                alive, equal = _survivors(np.frombuffer(signature, np.uint8), many, steps)
                taken: Counter = Counter()
                for i in alive[np.argsort(-equal, kind="stable")]:
                    if groups[i] != label and taken[groups[i]] < 2:
                        taken[groups[i]] += 1
                        pairs.append((min(node, names[i]), max(node, names[i])))
        return pd.DataFrame(pairs, columns=["a", "b"])

    return _meetings(rows.where("label != centre_label"), rows, "bucket", nodes.select("node", "signature"), meet)


def _links_to_groups(
    members: DataFrame, labels: DataFrame, nodes: DataFrame, shingle_words: int, percent: int, miss: float
) -> DataFrame:
    """Links between groups of three or more and the other documents that share a bucket with them.

    Such a document visits the whole group and is compared in place, signatures first and full sets
    after, until one member proves alike enough.
    """
    large = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where("size > 2").select("label")
    known = members.join(labels, "node", "left")
    groups = known.join(large, "label").select("bucket", F.col("label").alias("visited")).distinct()
    visits = known.join(groups, "bucket").where(~F.col("label").eqNullSafe(F.col("visited")))
    visitors = stored(visits.select("node", "visited").distinct(), "group-visitors")
    hosts = labels.join(large, "label").withColumnRenamed("label", "visited")
    steps = _steps(percent / 100, miss)

    def meet(guests: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(guests) and len(group):
            many = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
            sets = [shingle_set(w, shingle_words) for w in word_hashes(group["text"])]
            for node, signature, words in zip(guests["node"], guests["signature"], word_hashes(guests["text"])):
                alive, equal = _survivors(np.frombuffer(signature, np.uint8), many, steps)
                own = shingle_set(words, shingle_words)
                for i in alive[np.argsort(-equal, kind="stable")]:
                    if _overlaps(own, sets[i], percent):
                        links.append((node, group["node"].iloc[i]))
                        break
        return pd.DataFrame(links, columns=["a", "b"])

    return _meetings(visitors, hosts, "visited", nodes, meet)


def _labels(links: DataFrame) -> DataFrame:
    """The group of every linked node, stored since several steps read it."""
    return stored(connected_components(links).toDF("node", "label"), "group-labels")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-word shingles overlap by ``percent`` or more.

    Words are separated by white space and compared with A-Z lower-cased; overlap is the shared part of
    the union. Returns the id column, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is the row's own
    id), one row per input row.

    Documents with equal sets become one node. Nodes that share a MinHash band fall into a bucket; a
    bucket's members are compared with its centre, the node that shares most buckets overall, so a
    group of any size costs one comparison per member. Members that stay apart from the centre's group
    then meet their nearest neighbours in the bucket, and after that whole groups they share one with. A comparison goes through the signatures in batches and stops
    once the chance of reaching ``percent`` falls below ``miss``; survivors are confirmed on full sets.

    Defined cases: texts without words have no shingles and are linked with nothing; shorter texts are
    one shingle. Rows without an id are linked but never name a group: their ``component_id`` is null
    where no member has an id, and then all are kept.
    """
    sketches = stored(sketch(docs, shingle_words, id_col, text_col), "sketches")
    placed = sketches.where("node is not null").select("node", F.explode("buckets").alias("bucket"))
    # Fixed-width hashes of the nodes tell whether a bucket has several, and aggregate without a sort.
    seen = placed.select("bucket", F.xxhash64("node").alias("seen"))
    shared = seen.groupBy("bucket").agg(F.min("seen").alias("low"), F.max("seen").alias("high")).where("low != high")
    shared_members = stored(placed.join(shared.select("bucket"), "bucket").distinct(), "bucket-members")
    sizes = shared_members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    weights = shared_members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("weight"))
    centres = shared_members.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    members = stored(shared_members.join(centres, "bucket"), "bucket-centres")

    named = sketches.select("node", "signature", F.struct("id", "text_key").alias("source"))
    chosen = named.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min("source").alias("source"), F.min("signature").alias("signature")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = texts.join(
        chosen.select("node", "signature", F.col("source.id").alias("of"), F.col("source.text_key").alias("key")),
        F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")),
    )
    nodes = stored(found.select("node", "signature", "text").dropDuplicates(["node"]), "bucket-nodes")

    near_centre = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(near_centre, nodes, shingle_words, percent, miss), "links")
    labels = _labels(links)
    apart = stored(_nearest_apart(members, labels, nodes, percent, miss), "nearest-apart")
    if not apart.isEmpty():
        links = stored(links.unionByName(_confirmed(apart, nodes, shingle_words, percent, miss)), "links")
        labels = _labels(links)
    rest = stored(_links_to_groups(members, labels, nodes, shingle_words, percent, miss), "links-to-groups")
    if not rest.isEmpty():
        labels = _labels(links.unionByName(rest))

    grouped = sketches.select("id", "text_key", "n_shingles", "node").join(labels, "node", "left")
    grouped = stored(grouped.withColumn("label", F.coalesce("label", "node")).drop("node"), "grouped-documents")
    names = grouped.where("label is not null").groupBy("label").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return grouped.join(names, "label", "left").select(
        F.col("id").alias(id_col), "text_key", "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of ``near_duplicates``: the one with the smallest id.

    Rows that repeat an id and a text count as one document and leave one row.
    """
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("kept")
    kept = kept.select(F.col(id_col).alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text_col).alias("key"),
                       F.col(id_col).alias("id"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
