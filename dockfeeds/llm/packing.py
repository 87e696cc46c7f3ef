"""Pack token pieces into as few fixed-size training sequences as possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored


class _Index:
    """Sets of members by number, with the smallest number in use from a given one on."""

    def __init__(self):
        self.members: dict[int, set[int]] = defaultdict(set)
        self.used = 0  # bit n is set while number n has members

    def add(self, number: int, member: int) -> None:
        self.members[number].add(member)
        self.used |= 1 << number

    def discard(self, number: int, member: int) -> None:
        self.members[number].discard(member)
        if not self.members[number]:
            self.used &= ~(1 << number)

    def from_(self, number: int, below: int | None = None) -> Iterator[int]:
        """Members by rising number, from ``number`` on and under ``below``."""
        while rest := self.used >> number:
            number += (rest & -rest).bit_length() - 1
            if below is not None and number >= below:
                return
            yield from self.members[number]
            number += 1


class _Bins:
    """Bins of one group of pieces, with an index of where a piece of some length would fit.

    ``reach`` of a piece is its own length plus its bin's free space: what could stand in its place.
    Full bins can't gain, so only underfull ones are in the indexes.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths = lengths.tolist()
        self.capacity = capacity
        self.items: list[set[int]] = []
        self.free: list[int] = []
        self.by_free, self.by_reach = _Index(), _Index()
        self.bin_of = [-1] * len(self.lengths)

    def replace(self, b: int, out: list[int], new: list[int]) -> None:
        """Take pieces ``out`` from bin ``b`` and put pieces ``new`` in."""
        self.hide(b)
        for i in out:
            self.items[b].discard(i)
            self.free[b] += self.lengths[i]
        for i in new:
            self.items[b].add(i)
            self.free[b] -= self.lengths[i]
            self.bin_of[i] = b
        if self.items[b] and self.free[b]:
            self.by_free.add(self.free[b], b)
            for i in self.items[b]:
                self.by_reach.add(self.lengths[i] + self.free[b], i)

    def hide(self, b: int) -> None:
        """Take bin ``b`` out of the indexes."""
        self.by_free.discard(self.free[b], b)
        for i in self.items[b]:
            self.by_reach.discard(self.lengths[i] + self.free[b], i)

    def open(self) -> int:
        self.items.append(set())
        self.free.append(self.capacity)
        return len(self.items) - 1

    def fitting(self, length: int) -> int | None:
        """The fullest bin in the indexes with room for ``length``."""
        return next(self.by_free.from_(length), None)

    def exchange(self, length: int) -> int | None:
        """A shorter piece in the indexes whose place holds ``length``, leaving the least room."""
        if length > self.capacity:
            return None
        # A shorter piece reaches no further than its bin's free space beyond ``length``.
        most = length + self.by_free.used.bit_length()
        return next((i for i in self.by_reach.from_(length, most) if self.lengths[i] < length), None)

    def lighten(self, b: int) -> bool:
        """Make another bin fuller at the cost of bin ``b``; false if no move, swap or pair does.

        The other bin is at least as full, so each success raises the sum of squared fills.
        """
        self.hide(b)
        mine = sorted(self.items[b], key=lambda i: (-self.lengths[i], i))
        for i in mine:
            if (to := self.fitting(self.lengths[i])) is not None:
                self.replace(b, [i], [])
                self.replace(to, [], [i])
                return True
        for i in mine:
            if (other := self.exchange(self.lengths[i])) is not None:
                self._swap(b, [i], other)
                return True
        for n, i in enumerate(mine):
            for j in mine[n + 1 :]:
                if (other := self.exchange(self.lengths[i] + self.lengths[j])) is not None:
                    self._swap(b, [i, j], other)
                    return True
        return False

    def _swap(self, b: int, mine: list[int], other: int) -> None:
        to = self.bin_of[other]
        self.replace(b, mine, [])
        self.replace(to, [other], mine)
        self.replace(b, [], [other])


def _best_fit(bins: _Bins) -> None:
    """Put each piece, longest first, into the fullest bin with room."""
    for i in np.argsort([-n for n in bins.lengths], kind="stable").tolist():
        to = bins.fitting(bins.lengths[i])
        bins.replace(bins.open() if to is None else to, [], [i])


def _fill_in_turn(bins: _Bins) -> None:
    """Fill one bin after another: the longest piece left, then one or two that fill the rest best."""
    left: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(bins.lengths):
        left[n].append(i)
    used = sum(1 << n for n in left)

    def longest(most: int) -> int:
        """The longest length left up to ``most``, or 0."""
        return max(0, (used & ((1 << most + 1) - 1)).bit_length() - 1) if most > 0 else 0

    while used:
        room, chosen = bins.capacity, []
        best = (longest(room),)
        while best[0]:
            for n in filter(None, best):
                chosen.append(left[n].pop())
                room -= n
                if not left[n]:
                    used &= ~(1 << n)
            best, n = (0,), longest(room)
            while n and 2 * n > sum(best) < room:
                second = longest(min(room - n, n if len(left[n]) > 1 else n - 1))
                best = max(best, (n, second), key=sum)
                n = longest(n - 1)
        bins.replace(bins.open(), [], chosen)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset in it for each length, by best fit and then local search.

    Pieces go, longest first, to the fullest bin with room. Then the emptiest bin is emptied: its
    pieces move to other bins, or one or two of them change places with one shorter piece, each time
    making the other bin fuller. The search ends at the first bin that it can't empty, or once
    the bins are as few as the tokens can fill. If they aren't, the search also starts from bins that
    were filled in turn, which suits lengths of which only certain threes or fours fit, and the better result counts.
    """
    least = -(-int(lengths.sum()) // capacity)
    best = None
    for fill in (_best_fit, _fill_in_turn):
        bins = _Bins(lengths, capacity)
        fill(bins)
        emptiest = sorted(range(len(bins.items)), key=lambda b: (-bins.free[b], b))
        # No arrangement takes fewer bins than the tokens fill, so there may be none or few to empty.
        for b in emptiest[: len(bins.items) - least]:
            while bins.items[b] and bins.free[b] and bins.lighten(b):
                pass
            if bins.items[b]:
                break
        count = sum(map(bool, bins.items))
        if best is None or count < best[0]:
            best = count, bins
        if count <= least:
            break
    bins = best[1]
    offsets = np.zeros(len(lengths), np.int64)
    for items in bins.items:
        place = 0
        for i in sorted(items):
            offsets[i] = place
            place += bins.lengths[i]
    return np.array(bins.bin_of, np.int64), offsets


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, length_col: str = "length", group_rows: int = 8192
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens.

    Pieces are dealt at random into groups of about ``group_rows``, which bounds a task's memory at
    any input size; each group is packed on its own (see ``pack_lengths``) and leaves about one
    sequence underfull. All columns of ``pieces`` are carried along; columns named ``sequence_id`` or
    ``offset`` are replaced. Lengths must lie between 1 and ``capacity``. Repeated rows are packed
    each; an empty table gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")), "pieces")
    groups = max(1, -(-rows.count() // group_rows))
    dealt = rows.select(
        F.pmod(F.xxhash64(*[f"row.`{c}`" for c in names]), F.lit(groups)).alias("group"),
        *[F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(names)],
    )
    length = f"c{names.index(length_col)}"
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*dealt.schema.fields[1:], *added])

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(frame[length].to_numpy(), capacity)
        group = int(frame["group"].iloc[0])
        return frame.drop(columns="group").assign(sequence_id=(group << 32) + bins, offset=offsets)

    packed = dealt.groupBy("group").applyInPandas(pack, schema)
    return packed.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "sequence_id", "offset")
