"""Packing of lengths that only fit in threes, and special tokens inside texts."""

import numpy as np
import pytest

pytest.importorskip("dockfeeds.llm")

from tokenizers import Tokenizer

from dockfeeds.llm.jobs import tokenizer_file
from dockfeeds.llm.packing import pack_lengths
from dockfeeds.llm.tokens import encoder, read_special_tokens, read_vocabulary


@pytest.mark.parametrize("seed", [0, 1])
def test_lengths_that_fit_in_threes(seed):
    lengths = np.random.default_rng(seed).integers(600, 760, 8193)
    bins, offsets = pack_lengths(lengths, 2048)
    assert np.bincount(bins, lengths).max() <= 2048 and len(set(bins.tolist())) < 2800
    for b in np.unique(bins)[:50]:
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


def test_special_tokens_in_texts():
    path = tokenizer_file()
    reference, encode = Tokenizer.from_file(path), encoder(read_vocabulary(path), read_special_tokens(path))
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n y", "<|endoftext |>", "plain", ""):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids
