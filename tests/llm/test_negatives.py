"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest

from needledrop.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def expected(rows):
    held = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        value = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        held[vec_id] = min(value, held.get(vec_id, value))
    result = []
    for anchor, (label, vector) in held.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in held.items() if i != anchor)
        for high, positive in [(-s, i) for s, i in scores if held[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scores if held[i][0] != label and 80 * high <= -100 * s <= 100 * high]
            result += [(anchor, positive, rank, i, high, s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(result)


@pytest.mark.parametrize("tile", [negatives.TILE, 40])
def test_all_pairs_agree(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 12))
    rows = [(i, int(draw.integers(4)), (centres[i % 4] + draw.normal(size=12)).tolist(), "own") for i in range(200)]
    # Ties, repeated rows and ids, odd values and lengths.
    rows += [(200 + i, i % 3, rows[0][2], "own") for i in range(20)] + rows[:4]
    rows += [(5, 0, rows[9][2], "own"), (300, None, [1.0], "own"), (305, 1, None, None), (None, 1, [1.0], "own"), (310, 1, [], "own"),
             (315, 1, [math.nan], "own"), (320, 1, [math.inf], "own"), (325, 1, [None], "own"), (330, 2, [1.5, -2.0], "own"), (335, 99, [1.0] * 14, "own")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(table, table["vec_id"] % 5 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(table, table["vec_id"] % 5 == 0).count() == 0


def test_bounds_keep_every_fitting_pair():
    draw = np.random.default_rng(6)
    values = np.floor(256 * np.cumsum(draw.normal(size=(300, 70)), axis=1))
    one = negatives.Vectors.of(np.arange(300), np.zeros(300), values)
    scores = values @ values.T
    low, high = np.quantile(scores, 0.9, axis=1), np.quantile(scores, 0.95, axis=1)
    kept = negatives.possible_pairs(one, one, np.ones_like(scores, bool), low, high)
    assert kept[(scores >= low[:, None]) & (scores <= high[:, None])].all() and kept.mean() < 0.7
