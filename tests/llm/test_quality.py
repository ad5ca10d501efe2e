"""The quality model on made-up texts with a rule behind their labels."""

import numpy as np

from tidewater.llm import quality

SCHEMA = "doc_id long, text string, Score string, n_chars long"


def rows(start, end):
    """Good texts are varied; bad ones repeat themselves or are full of marks."""
    draw = np.random.default_rng(start)
    for at in range(start, end):
        words = [f"w{x}" for x in draw.integers(0, 400, 60)]
        kind = at % 4
        text = " ".join(words) if kind < 2 else " ".join(words[:3] * 20) if kind == 2 else " | ".join(x + "###" for x in words)
        yield at, text, "x", len(text)


def test_held_out_labels(table):
    labels = table([(x, int(x % 4 < 2)) for x in range(400)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    model = quality.fit(table([*rows(0, 400)], SCHEMA), labels, metadata=("n_chars",))
    odd = [(None, None, None, None), (5000, "", "x", 0), (5001, "x" * 100_000, "x", None), (5002, "\n\n", "x", -1)]
    found = quality.score(table([*rows(400, 600), *rows(400, 401), *odd], SCHEMA), model, metadata=("n_chars",)).collect()
    assert len(found) == 205 and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found)
    held_out = [x for x in found if x.doc_id and x.doc_id < 5000]
    assert np.mean([x.predicted == (x.doc_id % 4 < 2) for x in held_out]) > 0.97
    assert len({x.score for x in held_out if x.doc_id == 400}) == 1


def test_pair_sums_in_linear_time_equal_all_pairs():
    found = quality.features([b"One two, two.\nThree", b"", "été 12 $$".encode()], [[7], [], [8, 9]])
    draw = np.random.default_rng(2)
    model = quality.Model(draw.normal(0, 1, (quality.BUCKETS, 4)), 0.5)
    for row, margin in enumerate(model.margins(found)[0]):
        own = range(found.starts[row], found.starts[row + 1])
        weights, values = model.weights[found.places], found.values
        pairs = sum(weights[a, 1:] @ weights[b, 1:] * values[a] * values[b] for a in own for b in own if a < b)
        assert np.isclose(margin, 0.5 + sum(weights[a, 0] * values[a] for a in own) + pairs)


def test_without_rows_or_labels(table):
    labels = table([(1, 1)], "doc_id long, quality int")
    model = quality.fit(table([], SCHEMA), labels)
    assert {x.score for x in quality.score(table([*rows(0, 3)], SCHEMA), model).collect()} == {0.5}
    assert quality.score(table([], SCHEMA), model).count() == 0
