"""Token alignment against overlaps found byte by byte with the libraries' own encodings."""

import hashlib
import sys
import tempfile
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment, queries
from tidewater.llm.tokens import byte_letters, vocabulary

SCHEMA = "doc_id long, text string, Row string"

#: Made up: odd white space, scripts, control strings, texts without tokens, and repeated rows.
ROWS = [
    (1, "The unbelievable   cat,\n\nsat.", "x"), (1, "The unbelievable   cat,\n\nsat.", "x"), (2, None, "x"), (3, "", None), (4, "a <|endoftext|></s><s> b", "x"),
    (None, "Überraschung für été \U0001f600 и кот\t", "x"), (5, "▁ is no blank", "x"), (6, " ", "x"), (7, "cat sat " * 500 + "x" * 300, "x"), (8, "<0x41>\r\n\0 \xa0", "x"),
]


def expected(rows):
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    letters = {x: byte for byte, x in byte_letters().items()}
    found = []
    for doc_id, text, _ in rows:
        a = [(x, bytes(letters[y] for y in first.id_to_token(x))) for x in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode()) for x in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x[1] for x in a) != whole or b"".join(x[1] for x in b) != whole:
            found.append((doc_id, [], [], [], []))
            continue
        owner_a, owner_b = ([at for at, x in enumerate(tokens) for _ in x[1]] for tokens in (a, b))
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(owner_a, owner_b, strict=True)))]
        ends = sorted({*np.cumsum([len(x[1]) for x in a])} & {*np.cumsum([len(x[1]) for x in b])})
        groups = []
        for start, end in zip([0, *ends], ends, strict=False):
            groups.append("|".join(",".join(str(tokens[x][0]) for x in sorted({*owner[start:end]})) for tokens, owner in ((a, owner_a), (b, owner_b))))
        found.append((doc_id, a, b, groups, links))
    counts = Counter(x for *_, links in found for x in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    for doc_id, a, b, groups, links in found:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), digest


@pytest.mark.parametrize("block_pairs", [20, alignment.BLOCK_PAIRS])
def test_alignment_equals_overlaps_of_bytes(table, monkeypatch, block_pairs):
    folder = tempfile.mkdtemp(prefix="run-")
    table(ROWS, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    scores = alignment.link_scores
    monkeypatch.setattr(alignment, "link_scores", lambda *x: scores(*x, block_pairs=block_pairs))
    found = [tuple(x) for x in queries.aligned_tokens(table([], SCHEMA).sparkSession, folder).collect()]
    assert sorted(found, key=str) == sorted(expected(ROWS), key=str)


def test_texts_aligned_together_equal_each_alone():
    both = alignment._Pair(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    texts = [None, *(x[1] for x in ROWS), ""]
    together = list(zip(*both.align(texts), strict=True))
    assert together == [next(zip(*both.align([x]), strict=True)) for x in texts]


def test_parts_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(alignment, "ALIGNED_CHARS", 5)
    texts = ["abc", None, "de", "f", "long text", "", "g"]
    assert [texts[x] for x in alignment._parts(texts)] == [["abc", None, "de"], ["f"], ["long text"], ["", "g"]]
    assert list(alignment._parts([])) == []


def test_python_takes_no_more_steps_for_longer_texts():
    both = alignment._Pair(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))

    def steps(text):
        lines = []

        def trace(frame, event, _):
            if frame.f_code.co_filename == alignment.__file__:
                lines.append(frame.f_lineno)
                return trace

        before = sys.gettrace()
        sys.settrace(trace)
        try:
            both.align([text])
        finally:
            sys.settrace(before)
        return len(lines)

    text = "Überraschung unbelievable   cat,\n\nsat "  # made up
    assert 0 < steps(text * 50) == steps(text)


def test_runs_are_as_long_as_the_ends_agree():
    draw = np.random.default_rng(1)
    for _ in range(300):
        ends = np.cumsum(draw.integers(1, 4, 60))
        other = ends[draw.random(60) < 0.97]
        at_a, at_b = draw.integers(0, 40, 2)
        same = next((x for x, (a, b) in enumerate(zip(ends[at_a:], other[at_b:], strict=False)) if a != b), min(60 - at_a, len(other) - at_b))
        assert alignment.shared_run([*ends.tolist(), -1], [*other.tolist(), -2], at_a, at_b) == same


def test_empty_table(table):
    names = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    assert alignment.link_scores(table([], SCHEMA), *names).count() == 0
    assert alignment.link_scores(table([(1, None, "x")], SCHEMA), *names).select("n_best", "count_sum").collect() == [(0, 0)]
