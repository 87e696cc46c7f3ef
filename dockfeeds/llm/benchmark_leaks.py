"""Find passages of benchmark items in documents, also where a few words were changed."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import PUNCTUATION_GAPS, in_small_batches, mix, stored, word_hash_chunks

# Items whose lengths differ by less than this factor share a window size.
SIZE_STEP = 1.25
# Slots of the two filters that every task gets: at most this many numbers, however many items there are.
FILTER_SLOTS = 1 << 22
# Edits push the walks of a long window apart, so beyond this many words repetitions grow with its length.
STEADY_WORDS = 100
# Keys held at once while windows are embedded.
KEYS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Search:
    """How windows are embedded and sampled; the same for items and documents.

    Items under ``min_words`` words have classes of their own, the negative of their length.
    """

    max_edits: float
    repetitions: int
    sampled: int
    min_words: int

    def size_class(self, n: int) -> int:
        if n < self.min_words:
            return -n
        return int(math.log(n / self.min_words, SIZE_STEP) + 1e-9)

    def window(self, size_class: int) -> int:
        """Words in the windows of a class: the length of its shortest item."""
        return math.ceil(self.min_words * SIZE_STEP**size_class - 1e-6)

    def edits(self, size_class: int) -> int:
        """Edits allowed in the longest item of a class."""
        return int(self.max_edits * self.window(size_class + 1))

    def tries(self, size_class: int) -> int:
        """Repetitions for the windows of a class."""
        return math.ceil(self.repetitions * max(1.0, self.window(size_class) / STEADY_WORDS))

    def keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size_class: int) -> np.ndarray:
        """One key per repetition (columns) for the window from each start to its end.

        Each repetition walks the window at random: a step reads the word it stands on, and the
        word's own random bit for that step says whether to go on to the next word. Equal words thus
        bring walks together again after an insertion, deletion or change, and edit distance becomes
        the share of steps that differ. The words at a few sampled steps make the key.
        """
        steps, tries = int(1.6 * self.window(size_class)), self.tries(size_class)
        draw = np.random.default_rng([size_class, self.sampled])
        factors = draw.integers(1, 2**63, (steps, tries), dtype=np.uint64) | np.uint64(1)
        order = draw.random((steps, tries)).argsort(axis=0)
        chosen = order < self.sampled
        at = np.repeat(starts[:, None], tries, axis=1)
        key = np.repeat(np.arange(tries, dtype=np.uint64)[None] + np.uint64(size_class * 10_000), len(starts), axis=0)
        for step in range(steps):
            word = np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
            if (now := chosen[step]).any():
                key[:, now] = mix(key[:, now] * np.uint64(0x9E3779B97F4A7C15) + word[:, now])
            at += ((word * factors[step]) >> np.uint64(63)).astype(np.int64)
        return key.view(np.int64)


def _items(benchmark: DataFrame, search: Search, item_col: str, text_col: str) -> DataFrame:
    """Each item's words and keys; items without words are left out."""
    source = benchmark.select(F.col(item_col).alias("item_id"), F.lower(F.col(text_col)).alias("text"))
    fields = [T.StructField("item_words", T.BinaryType()), T.StructField("size_class", T.IntegerType()),
              T.StructField("keys", T.ArrayType(T.LongType()))]
    schema = T.StructType([source.schema[0], *fields])

    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, i = [], 0
            for words, bounds in word_hash_chunks(batch["text"], PUNCTUATION_GAPS):
                for a, b in zip(bounds, bounds[1:]):
                    if b > a:
                        c = search.size_class(b - a)
                        if c < 0:
                            keys = whole_keys(words[a:b], b - a)
                        else:
                            keys = search.keys(words, np.array([a]), np.array([a + search.window(c)]), c)[0]
                        rows.append((batch["item_id"].iloc[i], words[a:b].tobytes(), c, keys))
                    i += 1
            if rows:
                yield pd.DataFrame(rows, columns=schema.names)

    return stored(source.mapInPandas(embed, schema), "benchmark-items")


def _slots(values: DataFrame) -> np.ndarray:
    """A fixed-size filter that has every value's slot set; Spark sends it as words of 64 slots."""
    slot = F.pmod(F.col("value"), F.lit(FILTER_SLOTS))
    bits = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")
    filled = values.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(bits)
    words = np.zeros(FILTER_SLOTS // 64, "<i8")
    for r in filled.collect():
        words[r["at"]] = r["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def _slot(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.int64, copy=False) & (FILTER_SLOTS - 1)).astype(np.int64)


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next; one fewer than there are words."""
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]).view(np.int64)


def whole_keys(words: np.ndarray, n: int) -> np.ndarray:
    """A key for each stretch of ``n`` words, made of all of them."""
    key = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(key)])
    return key.view(np.int64)


def _short_windows(words, bounds, known_keys, n: int):
    """``_windows`` for items of ``n`` words, too few to allow for edits: the first of equal ones in each text."""
    if len(words) < n:
        return
    keys = whole_keys(words, n)
    hit = np.flatnonzero(known_keys[_slot(keys)])
    text = np.searchsorted(bounds, hit, side="right") - 1
    inside = hit + n <= bounds[text + 1]
    hit, text = hit[inside], text[inside]
    for row in np.unique(np.stack([text, keys[hit]]), axis=1, return_index=True)[1]:
        a, t = hit[row], text[row]
        yield t, a - bounds[t], words[a : a + n], keys[a : a + 1]


def _windows(words, bounds, known, known_keys, search: Search, classes: list[int]):
    """(text, first word, window end, keys) of windows that may hold an item.

    An edit makes at most two new pairs of neighbouring words. A passage within ``e`` edits of an item
    thus has at most ``2 e`` pairs that no item has; other windows are passed over without being
    embedded.
    """
    foreign = ~known[_slot(word_pairs(words))]
    count = np.concatenate([[0], np.cumsum(foreign)])
    begins = np.arange(len(words))
    text_of = np.searchsorted(bounds, begins, side="right") - 1
    ends = bounds[text_of + 1]
    for c in classes:
        if c < 0:
            yield from _short_windows(words, bounds, known_keys, -c)
            continue
        size, edits = search.window(c), search.edits(c)
        stop = np.minimum(begins + size, ends)
        may = np.flatnonzero((count[stop - 1] - count[begins] <= 2 * edits) & (stop - begins >= size - edits))
        reach = search.window(c + 1) + 2 * edits
        step = max(1, KEYS_AT_ONCE // search.tries(c))
        for part in (may[i : i + step] for i in range(0, len(may), step)):
            keys = search.keys(words, part, stop[part], c)
            hit = known_keys[_slot(keys)]
            for row in np.flatnonzero(hit.any(axis=1)):
                a, t = part[row], text_of[part[row]]
                yield t, a - bounds[t], words[a : min(a + reach, ends[a])], keys[row][hit[row]]


def fewest_edits(item: np.ndarray, window: np.ndarray, most: int) -> tuple[int, int] | None:
    """Edit distance in words from ``item`` to the nearest prefix of ``window``, and that prefix's length.

    None if it is over ``most``. Of equally near prefixes the shortest counts.
    """
    n = len(item)
    if len(window) >= n and np.array_equal(item, window[:n]):
        return 0, n
    a, b = item.tolist(), window[: n + most].tolist()
    # How many words of the item each diagonal (place in the window less place in the item) gets through.
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        before, reached = reached, {}
        for d in range(-edits, edits + 1):
            i = max(before.get(d, -1) + 1, before.get(d - 1, -1), before.get(d + 1, -1) + 1) if edits else 0
            i = min(i, n, len(b) - d)
            if i < 0 or i + d < 0:
                continue
            while i < n and i + d < len(b) and a[i] == b[i + d]:
                i += 1
            if i == n:
                return edits, n + d
            reached[d] = i
    return None


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.1,
    repetitions: int = 24,
    sampled: int = 3,
    min_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, give or take a few words.

    A document holds an item if some stretch of its words is within ``max_edits`` times the item's
    length in word insertions, deletions and changes; case and punctuation don't count. Returns the
    id columns, ``first_word``, ``n_words`` and ``edits`` of the nearest stretch, one row per pair.

    Windows as long as the items start at every word of every text. Each is embedded by random walks
    that turn edit distance into Hamming distance, and a few sampled steps of each walk make a key;
    windows and items that share a key are compared exactly. More ``repetitions`` of the walk, each with its key,
    find more: 24 for windows of up to 100 words, and in proportion to the length beyond, find 98 % of passages or more
    at one edit in ten words, and every exact copy. Tasks get two filters of fixed
    size, so only windows with a key that some item may have leave them; matching is a join.

    Items under ``min_words`` words are found where a document holds exactly their words.

    Defined cases: null items, items without words and null or empty texts match nothing;
    rows that repeat an id are searched each and reported together; null ids are reported as null.
    """
    search = Search(max_edits, repetitions, sampled, min_words)
    items = _items(benchmark, search, item_col, item_text_col)
    classes = sorted(r["size_class"] for r in items.select("size_class").distinct().collect())
    filters = docs.sparkSession.sparkContext.broadcast(
        (_slots(_item_pairs(items)), _slots(items.select(F.explode("keys").alias("value"))))
    )
    source = docs.select(F.col(id_col).alias("found_in"), F.lower(F.col(text_col)).alias("text"))
    schema = T.StructType(
        [source.schema[0], T.StructField("first_word", T.LongType()), T.StructField("window", T.BinaryType()),
         T.StructField("keys", T.ArrayType(T.LongType()))]
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, known_keys = filters.value
        for batch in batches:
            done, rows = 0, []
            for hashes, bounds in word_hash_chunks(batch["text"], PUNCTUATION_GAPS):
                if len(hashes):
                    for t, first, window, keys in _windows(hashes, bounds, known, known_keys, search, classes):
                        rows.append((batch["found_in"].iloc[done + t], first, window.tobytes(), keys))
                done += len(bounds) - 1
            if rows:
                yield pd.DataFrame(rows, columns=schema.names)

    candidates = (
        in_small_batches(source).mapInPandas(scan, schema)
        .select("found_in", "first_word", "window", F.explode("keys").alias("key"))
        .join(items.select("item_id", "item_words", F.explode("keys").alias("key")), "key")
        .drop("key")
        .distinct()
    )

    @F.pandas_udf("edits int, n_words int")
    def compare(item: pd.Series, window: pd.Series) -> pd.DataFrame:
        found = []
        for a, b in zip(item, window):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            found.append(fewest_edits(a, b, int(max_edits * len(a))) or (None, None))
        return pd.DataFrame(found, columns=["edits", "n_words"]).astype("Int32")

    matches = candidates.withColumn("match", compare("item_words", "window")).where("match.edits is not null")
    best = matches.groupBy("found_in", "item_id").agg(
        F.min(F.struct("match.edits", "first_word", "match.n_words")).alias("best")
    )
    return best.select(
        F.col("found_in").alias(id_col), F.col("item_id").alias(item_col),
        "best.first_word", "best.n_words", "best.edits",
    )


def _item_pairs(items: DataFrame) -> DataFrame:
    """The hash of every pair of neighbouring words of every item as ``value``."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["item_words"]:
                yield pd.DataFrame({"value": word_pairs(np.frombuffer(packed, np.uint64))})

    return items.select("item_words").mapInPandas(unpack, "value long")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item; rows without an id stay."""
    leaks = stored(find_leaks(docs, benchmark, id_col=id_col, **options).select(id_col).distinct(), "leaking-documents")
    return docs.join(leaks, id_col, "left_anti")
