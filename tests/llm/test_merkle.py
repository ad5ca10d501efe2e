"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import tempfile
from zlib import crc32

import numpy as np
import pytest

from tidewater.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text=None):
    doc_id, own, lang, source, n_chars, _ = row
    values = [None if x is None else str(x) for x in (doc_id, source, lang, n_chars, own if text is None else text)]
    return digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in values))


def tree(nodes):
    """The root, and each leaf's steps: the siblings before and after it, level by level."""
    steps, members = [[] for _ in nodes], [[x] for x in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(x, min(x + 3, len(nodes))) for x in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for member in members[at]:
                    steps[member].append(([nodes[x] for x in run if x < at], [nodes[x] for x in run if x > at]))
        members = [[m for x in run for m in members[x]] for run in runs]
        nodes = [digest(*(nodes[x] for x in run)) for run in runs]
    return nodes[0], steps


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for source in sources:
        by_source[source].sort(key=lambda x: (x[0] is not None, x[0] or 0, leaf(x)))
        trees[source] = tree([leaf(x) for x in by_source[source]])
    root, tops = tree([trees[x][0] for x in sources])
    for source, top in zip(sources, tops, strict=True):
        for row, steps in zip(by_source[source], trees[source][1], strict=True):
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            node = leaf(row, row[1].replace("\n", "")) if changed else leaf(row)
            for before, after in steps + top:
                node = digest(*before, node, *after)
            proof = digest(*(x for before, after in steps + top for x in before + after))
            yield (row[0], leaf(row), trees[source][0], root, proof, node, node == root)


@pytest.mark.parametrize("n_nodes", [1, 2, 3, 4, 9, 10, 25, 26, 27])
def test_log_positions_find_every_node(n_nodes):
    nodes = [bytes([x]) * 32 for x in range(n_nodes)]
    for height in range(next(x for x in range(5) if 3**x >= n_nodes), 5):
        log, level = merkle.append_log(nodes, height), nodes
        for above in range(height + 1):
            places = merkle.log_positions(above, np.arange(len(level)), n_nodes, height)
            assert [log[x] for x in places] == level
            level = [merkle.parent(level[x : x + 3]) for x in range(0, len(level), 3)]
        assert len(log) == sum(-(-n_nodes // 3**x) for x in range(height + 1))


def rows():
    """Made-up rows: one source holds most of them; nulls, repeated rows and line ends."""
    many = [(x, f"text {x}\nend", "en", "hot", x, "c") for x in range(100)]
    few = [(200 + x, None if x % 3 else "a\n", None, ("", None, "é", "z")[x % 4], None, "c") for x in range(9)]
    return [*many, *few, many[4], (None, "x\ny", "en", "hot", 3, "c"), (None, None, None, None, None, None), (300, "", "de", "alone", 0, "c")]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_plain_trees(table, monkeypatch, levels):
    folder = tempfile.mkdtemp(prefix="run-")
    table(rows(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    write = merkle.write
    monkeypatch.setattr(merkle, "write", lambda docs, path: write(docs, path, levels))
    found = [tuple(x) for x in queries.manifest_proofs(table([], SCHEMA).sparkSession, folder).collect()]
    assert sorted(found, key=str) == sorted(expected(rows()), key=str)
    assert {x[-1] for x in found} == {True, False}


def test_empty_manifest(table):
    path = tempfile.mkdtemp(prefix="run-") + "/manifest"
    merkle.write(table([], SCHEMA), path)
    assert merkle.proofs(table([], SCHEMA).sparkSession, path).count() == 0
