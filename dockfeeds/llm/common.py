"""Helpers the corpus jobs share: stored intermediate tables and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from ..session import new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# One pass of word hashing handles about this many bytes of text, or one longer document.
CHUNK_BYTES = 1 << 20
# Spark hands rows to Python in batches of about this many bytes, or one longer row.
BATCH_BYTES = 4 << 20

# Bytes that separate words: white space, or also ASCII punctuation.
WHITE_GAPS = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE.encode(), np.uint8))
PUNCTUATION_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on an executor's disk.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, once its session is set to hand rows to Python a few MB at a time.

    Spark's usual limit of ten thousand rows says nothing about bytes, and a worker holds several
    copies of a batch of texts.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def _powers_of_base(n: int, inverse: bool) -> np.ndarray:
    if len(_powers[inverse]) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps)
    return _powers[inverse][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash_chunk(texts: list[bytes], gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(gaps[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of_base(len(data), False), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of_base(len(data), True)[starts])
    cuts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, cuts)


def word_hash_chunks(
    texts: Iterable[str | None], gaps: np.ndarray = WHITE_GAPS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of the texts' words with A-Z lower-cased, a chunk of texts at a time.

    Each chunk is (hashes, bounds); text ``i`` of the chunk has ``hashes[bounds[i]:bounds[i + 1]]``. No
    text gives no words. Words are runs of bytes outside ``gaps``; a word's hash is a polynomial over
    its bytes, read off running sums, so a chunk takes a few array passes and no step per word.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield _hash_chunk(chunk, gaps)
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield _hash_chunk(chunk, gaps)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, words being separated by white space; see ``word_hash_chunks``."""
    for hashes, bounds in word_hash_chunks(texts):
        yield from np.split(hashes, bounds[1:-1])
