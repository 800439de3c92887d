"""Main-text extraction from web pages by the ratios of their tag paths.

Every block of text lies at the end of a path of tags.  Paths of main text gather long blocks
with punctuation, those of menus and links gather short ones without.  Both ratios are smoothed
along the page, fused, and compared with the best path's; the parts of the page that hold the
paths above the threshold are the main text.  Navigation, footers and forms never take part, nor
do parts whose names say that they are something else (adverts, comments), unless they are
wrappers around the page's article or around all that could be one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
NOT_TEXT = frozenset("head nav footer header aside form button select dialog menu".split())
#: Words in a class, id or role that mark a part as something other than main text.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo disqus replies".split()
)
#: Share of a page's text that its article has at least.
LEAST_ARTICLE = 0.1
#: Elements that a new one of the same kind ends.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>""",
    re.S,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？、]")


@dataclass
class Block:
    """A run of text between block tags, its tag path and the parts of the page around it.

    ``named_other`` are those parts, outermost first, whose names mark them as not main text.
    """

    path: str
    within: tuple[int, ...]
    named_other: tuple[int, ...]
    text: str


def _named_other(attributes: str) -> bool:
    for names in _NAMES.findall(attributes):
        if not OTHER_NAMES.isdisjoint(_WORD.findall("".join(names).lower())):
            return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without those in tags that never hold main text."""
    blocks: list[Block] = []
    # Name and number of each open element, whether to leave it out, and if its names say so.
    stack: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    at = number = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text and not (stack and stack[-1][2]):
            outer = [s for s in stack if s[0] not in INLINE]
            other = tuple(s[1] for s in stack if s[3])
            blocks.append(Block("/".join(s[0] for s in outer), tuple(s[1] for s in outer), other, text))

    while tag := _TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if tag[1]:
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in RAW and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            continue
        if name in ENDS_ITSELF:
            open_ones = [i for i, s in enumerate(stack) if s[0] == name]
            if open_ones and all(s[0] in INLINE for s in stack[open_ones[-1] + 1 :]):
                del stack[open_ones[-1] :]
        number += 1
        left_out = (bool(stack) and stack[-1][2]) or name in NOT_TEXT
        stack.append((name, number, left_out, name not in ("html", "body") and _named_other(tag[3])))
    parts.append(html[at:])
    close_block()
    return blocks


def _article_wrappers(blocks: list[Block]) -> set[int]:
    """The article with the most text, or else such a ``main`` element, and all parts around it.

    One with less than ``LEAST_ARTICLE`` of the page's text is a teaser or a comment.
    """
    least = LEAST_ARTICLE * sum(len(b.text) for b in blocks)
    for name in ("article", "main"):
        sizes: dict[tuple[int, ...], int] = defaultdict(int)
        for block in blocks:
            for i, part in enumerate(block.path.split("/")):
                if part == name:
                    sizes[block.within[: i + 1]] += len(block.text)
        if sizes and max(sizes.values()) >= least:
            return set(max(sizes, key=sizes.__getitem__))
    return set()


def without_other_parts(blocks: list[Block], threshold: float) -> list[Block]:
    """Blocks without those in parts whose names mark them as something else.

    The names of a part don't count if it holds the page's article or, on a page without one, if
    nothing outside comes near its best block.  Outer parts are decided before those within them.
    """
    if not any(b.named_other for b in blocks):
        return blocks
    score = {id(b): len(b.text) * (1 + len(_PUNCTUATION.findall(b.text))) for b in blocks}
    wrappers = _article_wrappers(blocks)
    kept, open_ones, depth = set(), blocks, 0
    best = 0
    while open_ones:
        free = [b for b in open_ones if len(b.named_other) == depth]
        kept.update(map(id, free))
        best = max([best, *(score[id(b)] for b in free)])
        inner: dict[int, list[Block]] = defaultdict(list)
        for block in open_ones:
            if len(block.named_other) > depth:
                inner[block.named_other[depth]].append(block)
        open_ones = [
            b
            for part, own in inner.items()
            if (part in wrappers if wrappers else best < threshold * max(score[id(b)] for b in own))
            for b in own
        ]
        depth += 1
    return [b for b in blocks if id(b) in kept]


def path_scores(blocks: list[Block], width: int = 1) -> dict[str, float]:
    """Fused ratio of each path: text length and punctuation per block, smoothed over the page."""
    texts: dict[str, list[Block]] = defaultdict(list)
    for block in blocks:
        texts[block.path].append(block)
    length = {p: sum(len(b.text) for b in own) / len(own) for p, own in texts.items()}
    marks = {p: sum(len(_PUNCTUATION.findall(b.text)) for b in own) / len(own) for p, own in texts.items()}
    window = np.array([0.5**abs(k) for k in range(-width, width + 1)])
    weight = np.convolve(np.ones(len(blocks)), window)[width:-width]
    smooth = [
        np.convolve([ratio[b.path] for b in blocks], window)[width:-width] / weight
        for ratio in (length, marks)
    ]
    fused = smooth[0] * (1 + smooth[1])
    scores: dict[str, list[float]] = defaultdict(list)
    for block, score in zip(blocks, fused):
        scores[block.path].append(score)
    return {path: float(np.mean(own)) for path, own in scores.items()}


def main_text(html: str, threshold: float = 0.3) -> str:
    """Main text of a page: its blocks, with an empty line between them."""
    blocks = without_other_parts(text_blocks(html), threshold)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = threshold * max(scores.values())
    chosen = {b.within[:-1] for b in blocks if scores[b.path] >= least}
    return "\n\n".join(
        b.text for b in blocks if any(b.within[: len(part)] == part for part in chosen)
    )


def extract_main_text(pages: DataFrame, html_col: str = "html", threshold: float = 0.3) -> DataFrame:
    """Add ``main_text`` to every page.

    It is empty for null and empty pages and for those without text.  White space within a block
    becomes one space.  Repeated rows are each extracted; other columns pass through, and one
    named ``main_text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", threshold) for h in column.to_pylist()], pa.string())

    return pages.withColumn("main_text", extract.asNondeterministic()(F.col(html_col).cast("string")))
