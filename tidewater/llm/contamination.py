"""Benchmark passages inside training documents, found with a suffix automaton.

All test items, as normalised words, form one generalised suffix automaton. A document's
words are streamed through it; after each word the automaton knows the longest passage that
ends there and occurs in some item. Where that length reaches the window, the words under it
are hit. Items shorter than the window count when they occur whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13

#: Per cent of hit words from which a document counts as contaminated.
COVERAGE = 5

#: Item words in one automaton; more items take further passes over the documents.
BLOCK_WORDS = 200_000

RESULTS = {"n_words": "long", "spans": "array<struct<first: int, last: int>>", "items": "array<string>"}

#: Letters, digits and all beyond ASCII make words; capitals A to Z count as small ones.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class SuffixAutomaton:
    """All passages of the items; ``items`` pairs an id with its words."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        self.short: dict[int, set[int]] = defaultdict(set)  # by state: lengths of whole short items that end there
        short = set()
        for name, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
            size = min(WINDOW, len(item))
            for at in range(len(item) - size + 1 if size else 0):
                self.windows[tuple(item[at : at + size])].add(name)
            if 0 < size < WINDOW:
                short.add(tuple(item))
        for item in short:
            state = 0
            for word in item:
                state = self.moves[state][word]
            self.short[state].add(len(item))
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            if self.links[state] in self.short:
                self.short[state] |= self.short[self.links[state]]

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(moves)
        return len(self.links) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter passages that reach it from ``state``."""
        copy = self._state(self.lengths[state] + 1, self.links[target], dict(self.moves[target]))
        self.links[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.moves[last].get(word)
        if target is not None:  # an earlier item has this passage
            return target if self.lengths[target] == self.lengths[last] + 1 else self._split(last, word, target)
        new, state = self._state(self.lengths[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.links[state]
        if state >= 0:
            target = self.moves[state][word]
            self.links[new] = target if self.lengths[target] == self.lengths[state] + 1 else self._split(state, word, target)
        return new

    def matches(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words, first and last, and the items whose windows occur."""
        moves, links, lengths, short, start = self.moves, self.links, self.lengths, self.short, self.moves[0]
        spans, found = [], set()
        state = length = 0
        for at, word in enumerate(text):
            if word not in start:
                state = length = 0
                continue
            while word not in moves[state]:
                state = links[state]
                length = lengths[state]
            state = moves[state][word]
            length += 1
            if length >= WINDOW or state in short:
                sizes = {x for x in short.get(state, ()) if x <= length} | ({WINDOW} if length >= WINDOW else set())
                for size in sizes:
                    spans.append((at - size + 1, at))
                    found |= self.windows[tuple(text[at - size + 1 : at + 1])]
        return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans of words; what stands between other words stays."""
    places = [x.span() for x in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if item := words(text):
            block.append(("" if name is None else name, item))
            size += len(item)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def overlaps(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), block_words: int = BLOCK_WORDS, clean: bool = False) -> DataFrame:
    """For each row of ``docs``: its ``keep`` columns, n_words, the hit spans and the items found.

    Items are read in blocks of ``block_words`` words. Each block is broadcast, and takes one
    pass over the documents; passes after the first start from a checkpoint. A kept column
    with the name of a result gives way to the result. With ``clean``, a kept ``text`` loses its
    hit spans in the last pass, so a task needs one Python worker for both.

    Null and empty texts have no words and no hits, and null or empty items never occur;
    repeated rows are searched once each; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    keep = tuple(x for x in keep if x.lower() not in RESULTS)
    docs = docs.select(*dict.fromkeys((*keep, "text")))
    blocks = _blocks(benchmark, block_words)
    block = next(blocks)
    first = True
    while block is not None:
        following = next(blocks, None)
        items = spark.sparkContext.broadcast(block)
        names = docs.columns if following is not None else [*keep, *RESULTS]
        names = list(dict.fromkeys([*names, *RESULTS]))
        cleaned = clean and following is None

        def searched(batches: Iterator[pa.RecordBatch], items=items, names=names, cleaned=cleaned) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton(items.value)
            for batch in batches:
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                before = columns["spans"].to_pylist() if "spans" in columns else [[]] * len(batch)
                earlier = columns["items"].to_pylist() if "items" in columns else [[]] * len(batch)
                counts, spans, found = [], [], []
                for text, old, known in zip(columns["text"], before, earlier, strict=True):
                    parts = words(text.as_py())
                    new, hits = automaton.matches(parts)
                    counts.append(len(parts))
                    spans.append([{"first": a, "last": b} for a, b in merged([*((x["first"], x["last"]) for x in old), *new])])
                    found.append(sorted({*known, *hits}))
                columns["n_words"] = pa.array(counts, pa.int64())
                columns["spans"] = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
                columns["items"] = pa.array(found, pa.list_(pa.string()))
                if cleaned and any(spans):
                    texts = [cut(x, [(s["first"], s["last"]) for s in hit]) if hit else x for x, hit in zip(columns["text"].to_pylist(), spans, strict=True)]
                    columns["text"] = pa.array(texts, columns["text"].type)
                yield pa.RecordBatch.from_arrays([columns[x] for x in names], names)

        kinds = {x.name: x.dataType.simpleString() for x in docs.schema} | RESULTS
        docs = (docs if first else docs.checkpoint()).mapInArrow(searched, ", ".join(f"`{x}` {kinds[x]}" for x in names))
        block, first = following, False
    return docs


def hit_words() -> Column:
    """Words under the spans of a row of ``overlaps``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"] + 1)


def contaminated(coverage: int = COVERAGE) -> Column:
    """Whether a row of ``overlaps`` has hits that reach the coverage."""
    return (hit_words() > 0) & (100 * hit_words() >= coverage * F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, coverage: int = COVERAGE) -> DataFrame:
    """``docs`` without contaminated documents, and without hit spans in the others.

    A document goes when its hit words reach ``coverage`` per cent of its words. From the rest, the
    hit spans are cut and all other text stays as it was. Columns remain as they were.
    """

    columns = docs.columns
    clashes = {x: f"__kept_{x}" for x in columns if x.lower() in RESULTS}
    found = overlaps(docs.withColumnsRenamed(clashes), benchmark, tuple(clashes.get(x, x) for x in columns), clean=True)
    return found.filter(~contaminated(coverage)).select(*(F.col(clashes.get(x, x)).alias(x) for x in columns))
