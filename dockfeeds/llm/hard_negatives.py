"""Hard negatives: vectors of other labels that score almost as high with an anchor as its own label does.

Scores are exact integer inner products. A block of candidates is packed into one wide integer for each
dimension, every candidate's component in a field of its own, raised so that none is negative. One
multiplication by an anchor's component then multiplies the whole block, and the sum over the dimensions
holds every candidate's score in its field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import in_small_batches, stored
from .vectors import is_usable, matrix

POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = POSITIVE + ", negative_id long, negative_score long"


class PackedBlock:
    """Candidates as one wide integer for each dimension; ``reach`` bounds all components' absolute values."""

    def __init__(self, candidates: np.ndarray, reach: int):
        self.count, self.reach = len(candidates), reach
        self.field = field_type(candidates.shape[1], reach)
        raised = (candidates + reach).astype(self.field)
        self.wide = [int.from_bytes(column.tobytes(), "little") for column in raised.T]
        # What raising the components adds to a score, but for the anchor's own part.
        self.added = reach * candidates.sum(axis=1, dtype=np.int64)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """The inner product of ``anchor`` with every candidate."""
        total = sum(wide * x for wide, x in zip(self.wide, (anchor + self.reach).tolist()))
        fields = np.frombuffer(total.to_bytes(self.count * self.field.itemsize, "little"), self.field)
        own = self.reach * int(anchor.sum()) + len(anchor) * self.reach**2
        return fields.astype(np.int64) - self.added - own


def field_type(dimensions: int, reach: int) -> np.dtype:
    """The narrowest field that holds a sum of raised products; ValueError if 63 bits don't."""
    most = dimensions * (2 * reach) ** 2
    if most >= 2**63:
        raise ValueError(f"scores of {dimensions} components up to {reach} need more than 63 bits; lower the scale")
    return np.dtype("<u4" if most < 2**32 else "<u8")


def first_by_score(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _ranked(df: DataFrame, by: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    anchors_at_once: int = 20_000,
) -> DataFrame:
    """The hardest negatives of each anchor and positive, as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Anchors are the rows that meet ``is_anchor``. An anchor's positives are the ``n_positives`` rows of
    its label with other ids that score highest; a positive's negatives are the ``n_negatives`` highest
    among rows of other labels that score at most as high as the positive and at least
    ``least_percent`` percent of it. Ties go to the smaller id. ``rank`` counts from 1.

    Components are compared as whole multiples of ``1 / scale``, rounded down. Rows with a null id or
    label, or a vector that is null, empty or not finite, take no part. Several anchor rows with one id are one
    anchor, the least by label and vector; other repeated rows are candidates each. All vectors must have one length.

    Every anchor meets every row. Anchors are sent to the executors ``anchors_at_once`` at a time, and
    the rows are read where they lie, so a hot label or many copies of one vector shift no work.
    """
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = stored(
        df.where(is_usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.xxhash64(F.col(label_col).cast("string")).alias("label"),
            vector.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "scaled-vectors",
    )
    largest, dimensions, fewest = rows.agg(
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.max(F.size("vector")), F.min(F.size("vector"))
    ).first()
    if dimensions != fewest:
        raise ValueError(f"the vectors in {vector_col} differ in length")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    parts = max(1, -(-anchors.count() // anchors_at_once))
    found = [
        stored(_negatives(rows, chunk, int(largest or 0), n_positives, n_negatives, least_percent), "hard-negatives")
        for chunk in (anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i) for i in range(parts))
    ]
    out = found[0]
    for part in found[1:]:
        out = out.unionAll(part)
    return out


def _negatives(
    rows: DataFrame, anchors: DataFrame, reach: int, n_positives: int, n_negatives: int, least_percent: int
) -> DataFrame:
    """``hard_negatives`` of one chunk of anchors."""
    context = rows.sparkSession.sparkContext
    held = anchors.toPandas()
    ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
    vectors = np.stack(held["vector"].to_list()) if len(held) else np.zeros((0, 1), np.int64)
    sent = context.broadcast((ids, labels, vectors))
    scan = in_small_batches(rows.select("id", "label", "vector"))

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        for batch in batches:
            row_ids, row_labels = (batch.column(i).to_numpy() for i in (0, 1))
            components = matrix(batch.column(2)) if batch.num_rows else None
            out = []
            for label in np.intersect1d(row_labels, labels):
                own = np.flatnonzero(row_labels == label)
                block = PackedBlock(components[own], reach)
                for a in np.flatnonzero(labels == label):
                    scores, others = block.scores(vectors[a]), np.flatnonzero(row_ids[own] != ids[a])
                    best = others[first_by_score(scores[others], row_ids[own][others], n_positives)]
                    out += [(ids[a], row_ids[own[i]], scores[i]) for i in best]
            yield _batch(out, POSITIVE)

    close = _ranked(scan.mapInArrow(positives, POSITIVE), ["anchor_id"], "positive_score", "positive_id", n_positives)
    # At most ``n_positives`` for each anchor of the chunk; a repeated row can be a positive twice.
    pairs = close.drop("rank").distinct().toPandas()
    place = pd.Series(range(len(ids)), index=ids)
    sent_pairs = context.broadcast(
        {int(place[a]): list(zip(g["positive_id"], g["positive_score"].map(int))) for a, g in pairs.groupby("anchor_id")}
    )

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        for batch in batches:
            row_ids, row_labels = (batch.column(i).to_numpy() for i in (0, 1))
            block = PackedBlock(matrix(batch.column(2)), reach) if batch.num_rows else None
            out = []
            for a, own in sent_pairs.value.items() if block else ():
                scores = block.scores(vectors[a])
                least = min(-(-least_percent * score // 100) for _, score in own)
                near = np.flatnonzero((scores >= least) & (row_labels != labels[a]))
                for positive, score in own:
                    fit = near[(scores[near] <= score) & (scores[near] >= -(-least_percent * score // 100))]
                    best = fit[first_by_score(scores[fit], row_ids[fit], n_negatives)]
                    out += [(ids[a], positive, score, row_ids[i], scores[i]) for i in best]
            yield _batch(out, NEGATIVE)

    found = scan.mapInArrow(negatives, NEGATIVE)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
