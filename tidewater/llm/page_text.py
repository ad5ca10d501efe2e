"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A page is read as a sequence of leaf blocks: texts between block-level tags. Each block has
features of the tags and classes above it and of its text. The field weighs them together
with the label of the block before, so a short line amid an article stays with the article.
It is trained on labelled pages by the exact likelihood and decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.labelled_pages import MAIN, OTHER, labelled_pages

PAGES = 400

#: Elements of raw text that is no text of the page; without an end tag they reach to its end.
HIDDEN = "script|style|title|noscript|textarea|iframe"

#: Elements with tags inside, whose text is none of the page either. Without an end tag they hide nothing.
HIDDEN_TREES = frozenset("template select svg object".split())
#: Attributes; a tag or a quote that never closes reaches to the page's end, so each character is read once.
ATTRIBUTES = r"(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">]++)*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
PART = re.compile(r"[a-z]+")

#: Tags that mark up words inside a block, and tags that never have content.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: An opening tag closes open ones of its own group.
SIBLINGS = {"p": "p", "li": "li", "td": "cell", "th": "cell", "tr": "row", "dt": "term", "dd": "term", "option": "option"}


class Block:
    __slots__ = ("above", "last", "linked", "text")

    def __init__(self, text: str, above: frozenset[str], last: str, linked: int):
        self.text, self.above, self.last, self.linked = text, above, last, linked


class Open(NamedTuple):
    """An open element: the names on the way to it, its nearest tag of the page, and what to return to after a hidden tree."""

    tag: str
    above: frozenset[str]
    last: str
    before: tuple | None = None


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """Blocks with text, in page order. ``above`` has the different tags and class names above each.

    Time and memory follow the page's length, however deep its elements nest or how many stay
    open, if ``known`` bounds the names; others are left out.
    """
    found: list[Block] = []
    stack = [Open("", frozenset(), "")]
    opened: Counter[str] = Counter()
    texts: list[str] = []
    linked = link = 0

    def close() -> None:
        nonlocal linked, texts
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                found.append(Block(text, stack[-1].above, stack[-1].last, linked))
            texts = []  # a new list, as a hidden tree may hold on to this one
        linked = 0

    def push(element: Open) -> None:
        stack.append(element)
        opened[element.tag] += 1

    def pop(tag: str) -> Open | None:
        """Close the innermost element of this tag with all inside it."""
        element = None
        while opened[tag] and (element is None or element.tag != tag):
            element = stack.pop()
            opened[element.tag] -= 1
        return element

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            texts.append(page[at : token.start()])
            linked += (token.start() - at) * link
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN_TREES:
            if not token[2]:
                if tag != "svg" or not token[4].endswith("/"):
                    push(Open(tag, stack[-1].above, stack[-1].last, (len(found), texts, len(texts), linked, link)))
            elif element := pop(tag):
                size, texts, length, linked, link = element.before
                del found[size:], texts[length:]
            continue
        if tag in INLINE:
            if tag == "a":
                link = not token[2]
            continue
        if tag == "br":
            texts.append(" ")
            continue
        close()
        link = 0
        if token[2]:
            pop(tag)
        elif tag not in EMPTY and not (token[4].endswith("/") and opened["svg"]):
            top = stack[-1].tag
            if tag in SIBLINGS and SIBLINGS.get(top) == SIBLINGS[tag] or top == "p":
                pop(top)
            names = {"." + part for x in NAMES.findall(token[4].lower()) for part in PART.findall(x)} if token[4] else set()
            names = {x for x in (tag, *names) if known is None or x in known}
            above = stack[-1].above
            push(Open(tag, above if names <= above else above | names, tag))
    texts.append(page[at:])
    close()
    return found


def features(block: Block) -> set[str]:
    text, count = block.text, block.text.count(" ") + 1
    size = "few" if count < 4 else "some" if count < 12 else "many"
    return {
        *block.above, "last " + block.last, "size " + size, "linked" if 2 * block.linked > len(text) else "plain",
        "sentence" if text[-1] in ".!?" else "phrase", *(["copyright"] if "©" in text else []),
    }


class ChainField:
    """Labels 0 (other) and 1 (main) along a chain of feature sets."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.steps = np.zeros((2, 2))

    def _scores(self, chain: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[x].sum(0) for x in chain])

    def fit(self, chains: list[list[set[str]]], labels: list[list[int]], passes: int = 12, rate: float = 0.1, decay: float = 1e-3) -> None:
        """Adam on the exact log-likelihood, page by page."""
        for name in sorted({x for chain in chains for block in chain for x in block}):
            self.places[name] = len(self.places)
        self.weights = np.zeros((len(self.places), 2))
        numbered = [[sorted(self.places[x] for x in block) for block in chain] for chain in chains]
        squares, step_squares = np.full_like(self.weights, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(passes):
            for chain, marks in zip(numbered, labels, strict=True):
                chances, pairs = self._marginals(self._scores(chain))
                slope = np.zeros_like(self.weights)
                for block, mark, chance in zip(chain, marks, chances, strict=True):
                    slope[block] -= chance
                    slope[block, mark] += 1
                steps = -pairs
                for before, mark in zip(marks, marks[1:], strict=False):
                    steps[before, mark] += 1
                slope -= decay * self.weights
                squares += slope**2
                step_squares += steps**2
                self.weights += rate * slope / np.sqrt(squares)
                self.steps += rate * steps / np.sqrt(step_squares)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each label, and expected counts of label pairs, by forward and backward sums."""
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for at in range(1, len(scores)):
            ahead[at] += np.logaddexp(*(ahead[at - 1][:, None] + self.steps))
        for at in range(len(scores) - 2, -1, -1):
            behind[at] = np.logaddexp(*(self.steps + scores[at + 1] + behind[at + 1]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.steps + (scores + behind)[1:, None, :] - total
        return np.exp(ahead + behind - total), np.exp(pairs).sum(0)

    def label(self, chain: list[set[str]]) -> list[int]:
        """The likeliest labels, by Viterbi's algorithm. Unknown features weigh nothing."""
        if not chain:
            return []
        steps, back = self.steps.tolist(), []
        best = (0.0, 0.0)
        for at, block in enumerate(chain):
            here = self.weights[[self.places[x] for x in block if x in self.places]].sum(0).tolist()
            if at:
                ways = [0 if best[0] + steps[0][x] >= best[1] + steps[1][x] else 1 for x in (0, 1)]
                back.append(ways)
                here = [here[x] + best[ways[x]] + steps[ways[x]][x] for x in (0, 1)]
            best = here
        labels = [int(best[1] > best[0])]
        for ways in reversed(back):
            labels.append(ways[labels[-1]])
        return labels[::-1]


@cache
def trained(pages: int = PAGES) -> ChainField:
    """A field trained on so many labelled pages."""
    chains, labels = [], []
    for page in labelled_pages(pages):
        found = blocks(page)
        labels.append([int(MAIN in x.text) for x in found])
        for block in found:
            block.text = block.text.replace(MAIN, "").replace(OTHER, "")
        chains.append([features(x) for x in found])
    field = ChainField()
    field.fit(chains, labels)
    return field


def main_text(page: str | None, field: ChainField) -> str:
    found = blocks(page or "", field.places)
    return "\n".join(x.text for x, main in zip(found, field.label([features(x) for x in found]), strict=True) if main)


def extract(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but html, then ``text``, the main text, and ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends. Null and empty pages, and pages without main text, give
    an empty text; columns named like the results are replaced; repeated rows stay.
    """
    pages = pages.select("html", *(f"`{x}`" for x in pages.columns if x.lower() not in ("html", "text", "n_chars")))
    names = [*pages.columns[1:], "text", "n_chars"]
    field = pages.sparkSession.sparkContext.broadcast(trained())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), field.value) for x in batch.column(0)]
            columns = [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [f"`{x.name}` {x.dataType.simpleString()}" for x in pages.schema[1:]]
    return pages.mapInArrow(extracted, ", ".join([*kinds, "text string", "n_chars long"]))
