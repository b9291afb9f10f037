import hashlib
import math

import pytest

from barforge.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, n int"


def plain(rows, k, rounds, scale, size):
    """The same clustering by comparing every distance."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((i is None, hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)
    centers = [v for *_, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, own in groups.items():
            centers[j] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = {}
    for _, d, j in found:
        sums[j] = sums.get(j, 0) + d
    top = centroids.LONG_MAX  # sums stop at the greatest long
    return sorted((str(i), j, d, min(sums[j], top), min(sum(sums.values()), top),
                   hashlib.sha256(",".join(map(str, centers[j])).encode()).hexdigest()) for i, d, j in found)


@pytest.mark.parametrize("scale", [4, 2 ** 30], ids=["many ties", "steps beyond 64-bit products"])
def test_equals_comparing_all_distances(spark, scale):
    rows = [(i, [((i * 7919 + j * 104729) % 23 - 11) / 8 for j in range(3)]) for i in range(300)]
    rows += [(5, [0.5, 0.5, 0.5])] * 40 + [(None, [1.0, 1.0, 1.0]), (1000, None), (1001, [1.0, None, 1.0]), (1002, [1.0, 2.0]),
                                           (1003, [float("nan"), 1.0, 1.0]), (1004, [float("inf"), 1.0, 1.0]), (1005, [])]
    table = spark.createDataFrame([(i, v, "mine", 1) for i, v in rows], SCHEMA)
    got = centroids.cluster(table, k=7, rounds=3, scale=scale, size=3).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain(rows, 7, 3, scale, 3)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "", 0), (2, [1.0, 0.0], "", 0)], SCHEMA)
    assert sorted(r.distance for r in centroids.cluster(two, k=5, rounds=2, size=2).collect()) == [0, 0]
    assert centroids.cluster(two.limit(0), k=5, rounds=2, size=2).collect() == []
