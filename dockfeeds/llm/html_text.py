"""Main text of web pages: flat text blocks judged by their own and their neighbours' words and links."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_small_batches

# Elements that end the text block before them; all others are inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main "
    "menu nav ol option p pre search section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
# Elements whose content is never text of the page.
UNSEEN_TAGS = "script|style|noscript|template|svg|math|object|canvas|iframe|textarea|select|title"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that hold something other than the article.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset search".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author banner breadcrumb breadcrumbs byline comment comments "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login menu meta modal nav navbar "
    "navigation newsletter notice pagination pager popup privacy promo promoted recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
TEXT_TAGS = frozenset(("article", "main"))
# Those of them that never surround the article, and whose own articles are teasers or replies.
OTHER_TAGS = ASIDE_TAGS - {"form", "fieldset"}
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising comment comments disqus promo promoted recommended related replies reply "
    "sponsor sponsored".split()
)
# Open elements that a start tag ends, as their end tags may be left out; lists and tables keep what is around them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
KEEPS_OPEN = frozenset("ul ol dl menu table button".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN_TAGS})\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)|[^<]+|<""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names such as "has-sidebar" tell what is elsewhere on the page.
_LAYOUT_NAME = re.compile(r"(?<![^\s])(?:has|no|with|without)[-_]\S*")
# Names such as "search-tip" or "author-note" are about something, not made of it.
_TOPIC_NAME = re.compile(r"(?<![^\s])(?:author|login|menu|search|share|sharing|social|tags)[-_](?:guide|note|quote|story|tip)s?(?![^\s])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A small labelled table of blocks: page, where the block stands, words, linked words, and whether it is
# main text. "text" is inside an article or main element, "aside" inside an element of another purpose,
# "plain" inside neither; rows of a page are in page order.
LABELLED_BLOCKS = """
news aside 1 1 0 | news aside 2 2 0 | news aside 1 1 0 | news aside 9 0 0 | news text 8 0 1 | news text 41 0 1
news text 3 0 1 | news text 67 2 1 | news text 25 0 1 | news aside 14 0 0 | news text 52 1 1 | news aside 30 4 0
blog aside 2 2 0 | blog aside 24 0 0 | blog text 5 0 1 | blog text 1 0 1 | blog text 110 6 1 | blog text 12 12 1
blog text 2 0 1 | blog text 33 0 1 | blog aside 45 0 0 | blog aside 60 1 0 | blog aside 7 3 0
old plain 1 1 0 | old plain 2 2 0 | old plain 3 3 0 | old plain 7 0 1 | old plain 48 0 1 | old plain 75 3 1
old plain 29 0 1 | old plain 4 4 0 | old plain 6 5 0
shop aside 3 3 0 | shop aside 40 2 0 | shop text 4 0 1 | shop text 18 0 1 | shop text 9 0 1 | shop aside 12 12 0
wiki plain 2 2 0 | wiki plain 1 1 0 | wiki plain 35 6 1 | wiki plain 88 14 1 | wiki plain 19 2 1 | wiki plain 3 3 0
forum aside 6 6 0 | forum text 11 0 1 | forum text 2 0 1 | forum aside 38 0 0 | forum aside 71 2 0 | forum aside 1 0 0
note plain 1 1 0 | note plain 16 0 1 | note plain 22 0 1 | note plain 2 2 0 | note aside 10 1 0
guide plain 2 2 0 | guide plain 3 3 0 | guide plain 4 0 1 | guide plain 31 0 1 | guide plain 2 0 1 | guide plain 6 0 1
guide plain 3 0 1 | guide plain 9 1 1 | guide plain 52 2 1 | guide plain 5 0 1 | guide plain 2 2 0 | guide plain 1 1 0
table plain 1 1 0 | table plain 2 0 1 | table plain 1 0 1 | table plain 3 0 1 | table plain 1 0 1 | table plain 12 0 1
table plain 4 4 0 | table plain 3 0 0 | table plain 2 2 0 | memo plain 2 0 1 | memo plain 5 0 1 | memo plain 3 0 1
stall plain 2 2 0 | stall plain 2 0 0 | stall plain 1 1 0 | stall plain 3 0 1 | stall plain 14 0 1 | stall plain 3 3 0
line plain 4 0 1 | word plain 1 0 1 | list text 3 3 1 | list text 20 0 1 | list text 4 4 1 | list text 2 2 1 | list text 1 1 1
essay plain 3 3 0 | essay plain 40 18 1 | essay plain 24 12 1 | essay plain 60 40 1 | essay plain 18 7 1 | essay plain 2 2 0
index text 2 2 1 | index text 3 0 1 | index text 3 3 1 | index text 2 0 1 | index text 1 1 1 | index text 40 0 1 | index text 2 2 1
digest plain 3 3 0 | digest plain 21 0 1 | digest plain 2 2 0 | digest plain 9 0 1 | digest plain 3 3 0 | digest plain 34 1 1
digest plain 2 2 0 | digest plain 12 0 1 | digest plain 1 1 0
letter plain 2 2 0 | letter plain 26 0 1 | letter plain 2 0 1 | letter plain 3 3 0 | thanks plain 8 0 1 | thanks plain 1 0 1
thanks plain 2 2 0 | thanks plain 1 1 0 | poem plain 6 0 1 | poem plain 3 0 1 | poem plain 2 2 0 | tour plain 30 30 1
tour plain 22 20 1 | tour plain 17 17 1 | menu plain 2 2 0 | menu plain 1 0 0 | menu plain 3 3 0
trip plain 3 3 0 | trip plain 2 0 1 | trip plain 33 0 1 | diary plain 2 2 0 | diary plain 1 0 1 | diary plain 9 0 1
recipe plain 4 4 0 | recipe plain 3 0 1 | recipe plain 5 0 1 | plan plain 1 1 0 | plan plain 2 0 0 | plan plain 1 1 0
tools plain 2 0 1 | tools plain 2 0 1 | tools plain 2 2 0 | times plain 1 0 1 | times plain 1 0 1 | times plain 3 3 0
mega aside 20 20 0 | mega plain 2 0 1 | mega plain 30 0 1 | mega aside 64 60 0
links aside 35 35 0 | links text 2 0 1 | links text 30 0 1 | links aside 150 150 0 | sizes plain 3 0 1 | sizes plain 3 0 1 | sizes plain 1 1 0 | months plain 4 0 1 | months plain 1 0 1 | months plain 2 2 0
"""
PLACES = {"text": 0, "plain": 1, "aside": 2}


@dataclass(frozen=True)
class Block:
    text: str
    words: int
    linked: int
    place: int


@dataclass(frozen=True)
class _Scope:
    """What the open elements say about text in them: whether an article or main element is around it, the
    innermost aside element, the innermost one inside that article, how many hold other texts, and whether
    the innermost one is the article's own header."""

    in_text: bool = False
    aside: int = -1
    aside_in_text: int = -1
    others: int = 0
    own_header: bool = False


def text_blocks(page: str | None) -> list[Block]:
    """The page's non-empty text blocks in order, with white space collapsed and references decoded."""
    found: list[tuple[str, int, int, _Scope]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, _Scope]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)
    asides: list[tuple[_Scope, bool]] = []
    links = 0

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            anchor = len(html.unescape(" ".join(linked)).split())
            scope = open_tags[-1][1] if open_tags else _Scope()
            found.append((" ".join(words), len(words), min(anchor, len(words)), scope))
        parts.clear()
        linked.clear()

    def end_from(place: int) -> None:
        while len(open_tags) > place:
            places[open_tags.pop()[0]].pop()

    def end_implied(tag: str) -> None:
        kept = max((places[t][-1] for t in KEEPS_OPEN if places[t]), default=-1)
        ended = [places[t] for t in ("p", *ENDED_BY.get(tag, ())) if places[t] and places[t][-1] > kept]
        if ended:
            end_from(min(at[bisect_right(at, kept)] for at in ended))

    for token in _TOKEN.finditer(page or ""):
        text = token[0]
        if token[3] is None:
            if text[0] != "<" or len(text) == 1:
                parts.append(text)
                if links:
                    linked.append(text)
            elif token[1]:
                close()
            continue
        tag = token[3].lower()
        if tag in BLOCK_TAGS:
            close()
            if not token[2] and tag != "button":
                end_implied(tag)
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if token[2] else 1
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and tag != "span":
            continue
        if not token[2]:
            scope = open_tags[-1][1] if open_tags else _Scope()
            kind, other = _kind(tag, token[4])
            if kind == PLACES["aside"]:
                own = tag == "header" and scope.in_text and scope.aside_in_text < 0
                asides.append((scope, other and not own))
                scope = _Scope(scope.in_text, len(asides) - 1, len(asides) - 1, scope.others + asides[-1][1], own)
            elif kind == PLACES["text"] or tag in HEADINGS and scope.own_header:
                scope = _Scope(True, scope.aside, -1, scope.others)
            places[tag].append(len(open_tags))
            open_tags.append((tag, scope))
        elif places[tag]:
            end_from(places[tag][-1])
    close()
    return _placed(found, asides)


def _placed(found: list[tuple[str, int, int, _Scope]], asides: list[tuple[_Scope, bool]]) -> list[Block]:
    """The blocks with their places, judged by the innermost article, main or aside element.

    Articles inside comments or teasers count only on pages without another article. A form or named
    element around most of the article, or of a page without one, is a wrapper and says nothing.
    """
    fewest = min((s.others for *_, s in found if s.in_text and s.aside_in_text < 0), default=None)
    if fewest is None:
        fewest = min((s.others for *_, s in found if s.in_text), default=None)
    own = [s.in_text and s.others <= fewest if fewest is not None else True for *_, s in found]
    held = [0] * len(asides)
    for (_, words, _, scope), counts in zip(found, own):
        if counts and scope.aside >= 0:
            held[scope.aside] += words
    for i in range(len(asides) - 1, -1, -1):
        if asides[i][0].aside >= 0:
            held[asides[i][0].aside] += held[i]
    half = sum(words for (_, words, *_), counts in zip(found, own) if counts) / 2
    apart: list[bool] = []
    for (outer, other), words in zip(asides, held):
        apart.append(other or words <= half or outer.aside_in_text >= 0 and apart[outer.aside_in_text])
    blocks = []
    for text, words, anchor, scope in found:
        teaser = scope.in_text and fewest is not None and scope.others > fewest
        aside = teaser or scope.aside_in_text >= 0 and apart[scope.aside_in_text]
        blocks.append(Block(text, words, anchor, PLACES["aside" if aside else "text" if scope.in_text else "plain"]))
    return blocks


def _kind(tag: str, attributes: str) -> tuple[int, bool]:
    """What an element says about the text in it, see ``PLACES``, and whether it holds other texts than the article."""
    if tag in TEXT_TAGS:
        return PLACES["text"], False
    values = (
        _TOPIC_NAME.sub(" ", _LAYOUT_NAME.sub(" ", (m[1] or m[2] or m[3] or "").lower())) for m in _NAMES.finditer(attributes)
    )
    names = {w for value in values for w in re.split(r"[^a-z]+", value)} if tag not in ("body", "html") else set()
    if tag in ASIDE_TAGS or names & ASIDE_WORDS:
        return PLACES["aside"], tag in OTHER_TAGS or bool(names & OTHER_WORDS)
    return PLACES["plain"], False


def block_features(words: np.ndarray, linked: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One row per block: place, then words and link density of the block, the one before and the next."""
    density = linked / np.maximum(words, 1)
    pad = lambda x: np.concatenate([[0], x, [0]])
    w, d = pad(words), pad(density)
    return np.column_stack([place, w[1:-1], d[1:-1], w[:-2], d[:-2], w[2:], d[2:]])


def fit_tree(x: np.ndarray, y: np.ndarray, min_rows: int = 2, depth: int = 6):
    """A decision tree as (feature, threshold, below, above) or a leaf's share of label 1, by Gini gain."""
    mean = float(y.mean())
    best = None
    if depth and len(y) >= 2 * min_rows and 0 < mean < 1:
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for t in (values[1:] + values[:-1]) / 2:
                low = x[:, f] < t
                n = low.sum()
                if min(n, len(y) - n) >= min_rows:
                    impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
                    if best is None or impurity < best[0] - 1e-9:
                        best = (impurity, f, float(t), low)
    if best is None:
        return mean
    _, f, t, low = best
    return f, t, fit_tree(x[low], y[low], min_rows, depth - 1), fit_tree(x[~low], y[~low], min_rows, depth - 1)


def is_main(tree, row) -> bool:
    """The tree's verdict on one row of features."""
    while isinstance(tree, tuple):
        f, t, below, above = tree
        tree = below if row[f] < t else above
    return tree > 0.5


@lru_cache(1)
def main_text_tree():
    """The tree trained on ``LABELLED_BLOCKS``."""
    rows = [r.split() for r in re.split(r"[|\n]", LABELLED_BLOCKS) if r.strip()]
    features, labels = [], []
    for page in dict.fromkeys(r[0] for r in rows):
        own = [r for r in rows if r[0] == page]
        numbers = np.array([(int(r[2]), int(r[3]), PLACES[r[1]]) for r in own], float)
        features.append(block_features(*numbers.T))
        labels += [int(r[4]) for r in own]
    return fit_tree(np.concatenate(features), np.array(labels, float))


def main_text(page: str | None) -> str:
    """The page's main blocks in page order, two newlines between them."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    tree = main_text_tree()
    numbers = np.array([(b.words, b.linked, b.place) for b in blocks], float)
    return "\n\n".join(b.text for b, row in zip(blocks, block_features(*numbers.T).tolist()) if is_main(tree, row))


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out_col``, replacing a column of that name.

    Whole pages are read in place, one row at a time and without a shuffle. Null and empty pages, and
    pages without main text, give an empty text. Unclosed elements and comments run to the page's end.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return in_small_batches(pages).withColumn(out_col, extract(F.col(html_col)))
