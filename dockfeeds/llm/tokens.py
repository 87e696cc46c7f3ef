"""Byte-level BPE token ids of texts, from a public tokenizer's JSON file."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import in_small_batches

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[int, tiktoken.Encoding] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes to id from a byte-level BPE tokenizer's JSON file, without its special tokens.

    Raises ValueError unless ids grow with the order of the merges, which encoding relies on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_file}: token ids do not follow the order of the merges")
    letters = _byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}


def read_special_tokens(tokenizer_file: str) -> dict[str, int]:
    """Special tokens by name, such as the end of a text, from a tokenizer's JSON file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}


def encoder(vocabulary: dict[bytes, int], special: dict[str, int] | None = None) -> Callable[[str], list[int]]:
    """A function from a text to its ids; names of ``special`` tokens in a text get those tokens' ids."""
    special = special or {}
    key = id(vocabulary)
    if key not in _encodings:
        _encodings.clear()
        _encodings[key] = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special
        )
    encoding = _encodings[key]

    def encode(text: str) -> list[int]:
        if any(name in text for name in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Columns: the id column, ``piece`` (from 0), ``start`` (ids before the piece), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit ids). Only longer documents are cut; all their
    pieces are full but the first, which may be shorter. A null text has no ids but ``end_id``.
    Each input row gives its own pieces, also when ids repeat.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    special = read_special_tokens(tokenizer_file)
    source = docs.select(id_col, text_col)
    schema = T.StructType(
        [
            source.schema[0],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value, special)
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((key, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
                size += len(ids)
                if size > 2_000_000:
                    yield _frame(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _frame(rows, schema)

    return in_small_batches(source).mapInPandas(cut, schema)


def _frame(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=schema.names)
    if isinstance(schema[0].dataType, T.LongType):
        frame[schema.names[0]] = frame[schema.names[0]].astype("Int64")
    return frame
