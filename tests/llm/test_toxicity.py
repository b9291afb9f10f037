import numpy as np

from barforge.llm import toxicity


def test_search_equals_comparing_all_examples():
    rng = np.random.default_rng(3)

    def vector():
        terms = np.sort(rng.choice(40, rng.integers(0, 9), replace=False))
        return terms, rng.integers(1, 4, len(terms))

    examples = [(*vector(), int(rng.integers(2)), i) for i in range(900)]
    index = toxicity.ExampleIndex(examples, rng.uniform(1, 5, 40))
    dense = np.zeros((len(index.votes), 40))
    entry = {doc_id: i for i, doc_id in enumerate(index.votes[:, 2])}
    for terms, counts, _, doc_id in examples:
        if doc_id in entry:
            dense[entry[doc_id], terms] = index.weigh(terms, counts)
    assert index.votes[:, 0].sum() == sum(len(t) > 0 for t, *_ in examples)
    for _ in range(200):
        terms, counts = vector()
        if not len(terms):
            continue
        weights = index.weigh(terms, counts)
        cosines = dense[:, terms] @ weights
        found, near = index.nearest(terms, weights, 10)
        assert np.allclose(near, np.sort(cosines)[::-1][:len(near)]) and np.allclose(near, cosines[found])
        assert len(found) == min(10, (cosines > 0).sum())


def test_learned_words_are_found_in_other_texts(spark, make_docs, odd_rows):
    # made up: harmless filler, with a made-up insult in every fourth text
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in ("em", "um", "or", "is", "et")]
    rows = [(100 + i, " ".join(rng.choice(words, 30)) + (" You FLURBWIT, you!" if i % 4 == 0 else ".")) for i in range(400)]
    docs = make_docs(rows + odd_rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "") for i, _ in rows[:300]] + [(None, 1, ""), (1, None, ""), (9999, 1, "")],
                                   "doc_id long, toxic int, score string")
    got = toxicity.score(docs, labels).collect()
    assert len(got) == len(rows) + len(odd_rows) and all(0 <= r.score <= 1 for r in got)
    for r in got:
        toxic = r.doc_id is not None and r.doc_id >= 100 and r.doc_id % 4 == 0
        assert (r.score >= 0.5) == toxic and bool(r.evidence) == toxic
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.25}
    assert toxicity.score(make_docs([]), labels).collect() == []
