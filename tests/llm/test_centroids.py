"""k-means against a plain loop over whole numbers, and the bound on moving centroids against random points."""

import hashlib
import math

import numpy as np
import pytest

from thermowatch.llm import centroids


def plain_clusters(rows, clusters, rounds, scale, seed):
    """The same clustering with Python's integers; rows are (id, vector)."""
    vectors = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    middle = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]]

    def place():
        squares = [[sum((a - b)**2 for a, b in zip(v, c)) for c in middle] for _, v in vectors]
        return [(s.index(min(s)), min(s)) for s in squares]
    for _ in range(rounds):
        own = place()
        for c in range(len(middle)):
            members = [v for (_, v), (o, _) in zip(vectors, own) if o == c]
            if members:
                middle[c] = [sum(x) // len(members) for x in zip(*members)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    own = place()
    return {i: (c, d, sum(e for o, e in own if o == c), sum(e for _, e in own), digests[c])
            for (i, _), (c, d) in zip(vectors, own)}


def made(seed, count, size, spots=7):
    """Invented vectors around a few spots, with exact copies."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(spots, size))[draw.integers(0, spots, count)] + draw.normal(size=(count, size)) * 0.3
    rows[::10] = rows[0]
    return [(int(i) * 3 - 50, row.tolist()) for i, row in enumerate(rows)]


@pytest.mark.parametrize("count, size, clusters, rounds", [(400, 8, 12, 6), (60, 3, 9, 4), (5, 4, 40, 5), (30, 2, 1, 2)])
def test_equals_a_plain_loop(spark, count, size, clusters, rounds):
    rows = made(count, count, size)
    odd = [(9001, None), (9002, []), (9003, [0.0] * (size + 1)), (9004, [None] + [1.0] * (size - 1)),
           (9005, [float("nan")] * size), (9006, [float("-inf")] * size), (9007, [1e300] * size)]
    table = spark.createDataFrame([(i, v, "extra", 1) for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster string, distance int").repartition(3)
    found = centroids.cluster_vectors(table, clusters, rounds, size, scale=16, seed=5).collect()
    assert {tuple(r)[0]: tuple(r)[1:] for r in found} == plain_clusters(rows, clusters, rounds, 16, 5)
    assert len(found) == len(rows)


def test_repeated_rows_count_and_empty_tables_give_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 0.0]), (2, [9.0, 0.0])], schema)
    found = centroids.cluster_vectors(twice, clusters=1, rounds=1, size=2, scale=1).collect()
    assert sorted(r["distance"] for r in found) == [9, 9, 36]  # the mean is 6


def test_distances_are_exact_for_long_vectors():
    rows = np.array([[2**27 - 1, -2**27 + 1], [3, 4], [2**27 - 2, -2**27]])
    assert centroids.squared_distances(rows, rows).tolist() == [
        [sum((int(a) - int(b))**2 for a, b in zip(x, y)) for y in rows] for x in rows]


def test_a_move_seen_from_the_side_costs_less_than_its_length():
    draw = np.random.default_rng(3)
    tighter = 0
    for _ in range(200):
        old = draw.normal(size=(6, 3)) * 10
        new = old + draw.normal(size=(6, 3)) * draw.choice([0.01, 1, 10], (6, 1))
        radius = draw.choice([0.0, 0.5, 3, 30], 6)
        bound = centroids.loosening(old, new, radius)
        for own in range(6):
            way = draw.normal(size=(300, 3))
            inside = old[own] + way / np.linalg.norm(way, axis=1, keepdims=True) * radius[own] * draw.random((300, 1))**0.2
            nearer = [np.linalg.norm(inside - old[j], axis=1) - np.linalg.norm(inside - new[j], axis=1)
                      for j in range(6) if j != own]
            assert np.max(nearer) <= bound[own] + 1e-9
            tighter += bound[own] < 0.9 * max(np.linalg.norm(new[j] - old[j]) for j in range(6) if j != own)
    assert tighter > 300
