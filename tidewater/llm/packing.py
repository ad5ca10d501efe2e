"""Packing whole documents into training sequences of several lengths.

Each text is encoded and ended with an end id. A document gives as many full sequences of
the longest length as it fills; what remains is routed to a tier, the shortest length that
holds it. Tiers are packed from the longest to the shortest: a remainder opens a sequence
of its tier, and its gap is filled with the longest remainders of the shorter tiers that
fit. When none fits, the shortest remainder left is cut at the gap's end, so sequences come
out full. At the end of a task the last sequence is cut into full sequences of shorter
lengths, and only what is below the shortest length is padded.

Sequences of one length are dealt into step groups of equal token counts whose attention
costs (the squared lengths of their pieces) are balanced, so that no step waits for one
group of whole books while others hold short notes.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.llm.batches import in_small_batches
from tidewater.llm.tokens import encoder

#: Lengths of sequences, the longest first; each is half of the one before.
TIERS = (2048, 1024, 512, 256, 128)

PACKED_TYPE = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, sequence_length int, offset long, step_group long, ids binary"
)

#: A piece of a document: its row, the first id and the number of ids.
Piece = tuple[int, int, int]


def fill(remainders: list[Piece], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Pack pieces shorter than the longest tier; each sequence comes with its length.

    All sequences are full, except for one of the shortest tier at most.
    """
    waiting = sorted((size, row, start) for row, start, size in remainders if size)
    sequences = []
    while waiting:
        size, row, start = waiting.pop()
        tier = min(x for x in tiers if x >= size)
        pieces, gap = [(row, start, size)], tier - size
        while gap and waiting:
            at = bisect_right(waiting, (gap, float("inf"), 0))
            if at:
                size, row, start = waiting.pop(at - 1)
                pieces.append((row, start, size))
            else:
                size, row, start = waiting.pop(0)
                pieces.append((row, start, gap))
                insort(waiting, (size - gap, row, start + gap))
                size = gap
            gap -= size
        if not gap:
            sequences.append((tier, pieces))
            continue
        for shorter in tiers:  # nothing is left to fill the gap
            while sum(x[2] for x in pieces) >= shorter:
                full, pieces = _cut(pieces, shorter)
                sequences.append((shorter, full))
        if pieces:
            sequences.append((tiers[-1], pieces))
    return sequences


def _cut(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` ids of the pieces, and the rest."""
    head, rest = [], []
    for row, start, length in pieces:
        taken = min(length, size)
        if taken:
            head.append((row, start, taken))
        if length > taken:
            rest.append((row, start + taken, length - taken))
        size -= taken
    return head, rest


def step_groups(sequences: list[tuple[int, list[Piece]]], group_tokens: int) -> list[int]:
    """A group for each sequence: one length and ``group_tokens`` ids each, with balanced costs."""
    by_length = defaultdict(list)
    for at, (length, pieces) in enumerate(sequences):
        by_length[length].append((sum(x[2] ** 2 for x in pieces), at))
    groups, first = [0] * len(sequences), 0
    for length, costs in sorted(by_length.items(), reverse=True):
        count = -(-len(costs) * length // group_tokens)
        for place, (_, at) in enumerate(sorted(costs, reverse=True)):
            turn, seat = divmod(place, count)
            groups[at] = first + (count - 1 - seat if turn % 2 else seat)  # there and back again
        first += count
    return groups


def pack(docs: DataFrame, vocabulary: str, end_id: int, group_tokens: int = 1 << 16, buffer_tokens: int = 1 << 22) -> DataFrame:
    """Pack ``docs`` (doc_id, text) and return one row for each piece of a document.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens`` ids, and
    ``sequence_id`` and ``offset`` in a sequence of ``sequence_length``; ``ids`` are
    little-endian unsigned 32-bit integers. Each id lies in exactly one piece. A task packs
    its own documents, ``buffer_tokens`` at a time, so no data moves between tasks.

    Null texts count as empty and hold the end id only; repeated rows are packed once each;
    other columns are left out; an empty table gives no rows.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u2").tobytes()
        next_sequence = next_group = TaskContext.get().partitionId() << 36
        names, found, size = [], [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal next_sequence, next_group
            longest, sequences, remainders = TIERS[0], [], []
            for row, ids in enumerate(found):
                full = len(ids) // longest * longest
                sequences += [(longest, [(row, at, longest)]) for at in range(0, full, longest)]
                remainders.append((row, full, len(ids) - full))
            sequences += fill(remainders)
            groups = step_groups(sequences, group_tokens)
            rows = []
            for at, (length, pieces) in enumerate(sequences):
                offset = 0
                for row, start, taken in pieces:
                    ids = found[row][start : start + taken].astype("<u4").tobytes()
                    rows.append((names[row], start, taken, len(found[row]), next_sequence + at, length, offset, next_group + groups[at], ids))
                    offset += taken
                if len(rows) >= 4096 or at == len(sequences) - 1:
                    out = pd.DataFrame(rows, columns=[x.split()[0] for x in PACKED_TYPE.split(", ")])
                    yield out.astype({"doc_id": "Int64"})
                    rows = []
            next_sequence += len(sequences)
            next_group += max(groups, default=-1) + 1

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(None if pd.isna(name) else int(name))
                found.append(np.frombuffer(encode(text) + end, "<u2"))
                size += len(found[-1])
                if size >= buffer_tokens:
                    yield from flush()
                    names, found, size = [], [], 0
        yield from flush()

    return in_small_batches(docs.select("doc_id", "text")).mapInPandas(packed, PACKED_TYPE)
