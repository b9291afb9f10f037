import numpy as np

from barforge.llm import nearest


def brute(queries, rows, k):
    out = []
    for q, a in queries:
        near = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(near[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "DATA_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(5)
    centers = rng.integers(-90, 90, (6, 8))
    rows = [(i, (centers[i % 6] + rng.integers(-2, 3, 8)).tolist()) for i in range(500)]
    rows += [(600 + i, [5] * 8) for i in range(200)] + [(900, [1, 2]), (901, [3, 4]), (902, [2 ** 30] * 8)]
    table = spark.createDataFrame(rows + [(None, [1] * 8), (950, None)], "vec_id long, v array<long>")
    queries = [r for r in rows if r[0] % 20 == 0]
    got = nearest.top_k(table.where("vec_id % 20 = 0"), table, 5).collect()
    assert sorted(map(tuple, got)) == brute(queries, rows, 5)


def test_clusters_are_skipped():
    rng = np.random.default_rng(5)
    points = (rng.integers(-900, 900, (40, 4))[:, None] + rng.integers(-3, 4, (40, 200, 4))).reshape(-1, 4).astype(float)
    search, met = nearest.Search(points[::50], np.arange(0, 8000, 50), points, np.arange(8000), 5), []
    compare = search._compare
    search._compare = lambda q, d: (met.append(len(q) * len(d)), compare(q, d))
    search.run()
    assert sum(met) < 0.5 * 160 * 8000


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, v array<long>")
    assert nearest.top_k(table, table, 5).count() == 0
