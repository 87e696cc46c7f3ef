"""Quality scores of texts by how well dictionaries of good and of bad text compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_small_batches

LEVEL = 3
# The dictionary of a label without samples.
NO_TEXT = b"\n" * 8


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0

    def differences(self, texts) -> np.ndarray:
        """How many bytes fewer each text takes with the good dictionary than with the bad, per byte."""
        compressors = [_compressor(d) for d in (self.good, self.bad)]
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if data := (text or "").encode("utf-8", "replace"):
                good, bad = (len(c.compress(data)) for c in compressors)
                out[i] = (bad - good) / len(data)
        return out

    def probabilities(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.intercept, -40, 40)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:].ljust(8, b"\n")


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the likeliest logistic curve, with a weak pull to 0, by Newton steps."""
    scale = x.std() or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -40, 40)))
        slope = features.T @ (p - y) + 0.01 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    return float(weights[0] / scale), float(weights[1])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    block_chars: int = 4096,
    dictionary_bytes: int = 256 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on at most ``max_documents`` labelled documents of each label (0 and 1).

    The sample is drawn by a hash of the id, so it is the same in every run. Half of it, in one block
    of at most ``block_chars`` per document, trains the two dictionaries; whole texts of the other half
    fit the calibration. Only dictionaries and size differences reach the driver. Null labels, ids and texts
    are left out. With no rows of a label its dictionary is empty and scores rest on the other's.
    """
    draw = F.xxhash64(F.lit("quality sample"), "id")
    ranked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .dropDuplicates(["id"])
    )
    # At most max_documents rows per label, so the broadcast below is small by construction.
    sample = ranked.where("label = 1").orderBy(draw, "id").limit(max_documents).unionByName(
        ranked.where("label = 0").orderBy(draw, "id").limit(max_documents)
    ).withColumn("half", F.pmod(F.xxhash64(F.lit("quality half"), "id"), F.lit(2)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text != ''")
    labelled = texts.join(F.broadcast(sample), "id")
    # Any block of a long text may serve, not only its first.
    blocks = F.ceil(F.char_length("text") / block_chars)
    nth = F.pmod(F.xxhash64(F.lit("quality block"), "id"), blocks)
    cut = labelled.where("half = 0").select(
        "label", F.substring(F.col("text"), (nth * block_chars + 1).cast("int"), F.lit(block_chars)).alias("block")
    )

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        samples = sorted(b.encode("utf-8", "replace") for b in rows["block"])
        return pd.DataFrame({"label": rows["label"].iloc[:1], "dictionary": [_dictionary(samples, dictionary_bytes)]})

    trained = cut.groupBy("label").applyInPandas(train, "label int, dictionary binary").collect()
    dictionaries = {r["label"]: bytes(r["dictionary"]) for r in trained}
    model = QualityModel(dictionaries.get(1, NO_TEXT), dictionaries.get(0, NO_TEXT))
    measured = labelled.where("half = 1").select("label", _measure(labelled, model, calibrated=False)("text"))
    rows = measured.toDF("label", "difference").toPandas()
    if rows["label"].nunique() < 2:
        return model
    slope, intercept = _logistic(rows["difference"].to_numpy(), rows["label"].to_numpy(float))
    return QualityModel(model.good, model.bad, slope, intercept)


def _measure(docs: DataFrame, model: QualityModel, calibrated: bool):
    """A column function from texts to their size differences or their probabilities."""
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = shared.value.differences(texts)
            yield pd.Series(shared.value.probabilities(found) if calibrated else found)

    return measure


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, replacing a column of that name.

    Whole texts are compressed, in place and without a shuffle. Null and empty texts have no size
    difference and take the score at which the curve crosses zero difference.
    """
    return docs.withColumn("score", _measure(docs, model, calibrated=True)(F.col(text_col)))
