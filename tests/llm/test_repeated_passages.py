from collections import Counter

import numpy as np
import pytest

from barforge.llm import passage_dedup, suffix_dedup
from barforge.llm.repeats import join_uneven


def texts():
    rng = np.random.default_rng(3)
    passage = " ".join(f"w{x}" for x in rng.integers(0, 99, 60))
    rows = []
    for i in range(60):
        own = [" ".join(f"é{x}" for x in rng.integers(0, 9999, rng.integers(1, 40))) for _ in range(2)]
        cut = int(rng.integers(0, 80))
        rows.append((i, f"{own[0]} {passage[cut:] if i % 3 else ''} {own[1]}"))
    return rows + [(70, rows[5][1]), (71, rows[5][1] + " end"), (72, "ab " * 300), (73, "x" * 500)]


def marked(size, starts, window):
    gone = np.zeros(size, bool)
    for s in starts:
        gone[s:s + window] = True
    return gone


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_bytes_equal_brute_force(make_docs, odd_rows, crowd):
    rows, window = texts() + odd_rows[:8], 40
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + window] for _, b in data for k in range(len(b) - window + 1))
    want = []
    for i, b in data:
        gone = marked(len(b), [k for k in range(len(b) - window + 1) if seen[b[k:k + window]] > 1], window)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = suffix_dedup.remove_repeats(make_docs(rows), window, 12, crowd=crowd).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_words_equal_brute_force(make_docs, odd_rows, crowd):
    rows, window = texts() + odd_rows[1:8], 8
    words = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in sorted(words):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    want = []
    for i, w in words:
        gone = marked(len(w), [k for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i], window)
        want.append((i, len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g)))
    got = passage_dedup.remove_passages(make_docs(rows), window, 3, crowd=crowd).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("module, index, remove", [
    (suffix_dedup, "shared_windows", suffix_dedup.remove_repeats), (passage_dedup, "earlier_windows", passage_dedup.remove_passages)])
def test_only_the_index_finds_repeats(make_docs, monkeypatch, module, index, remove):
    docs = make_docs(texts())
    assert remove(docs, 40, 12).where("n_removed > 0").count() > 0
    monkeypatch.setattr(module, index, lambda symbols, *_: np.zeros(len(symbols), bool))
    assert remove(docs, 40, 12).where("n_removed > 0").count() == 0


def test_uneven_join_equals_a_plain_one(spark):
    rows = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id div 4) as k", "id")
    keyed = rows.groupBy("k").count().withColumnRenamed("count", "n").where("k % 5 = 0")
    assert sorted(join_uneven(rows, keyed, ["k"]).collect()) == sorted(rows.join(keyed, "k").collect())


def test_suffix_order():
    rng = np.random.default_rng(1)
    for _ in range(50):
        text = rng.integers(0, 4, rng.integers(3, 300)).astype(np.uint16)
        text[-2:] = 1, 0
        symbols = text.tolist()
        assert suffix_dedup.suffix_order(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: symbols[i:])


def test_backward_search_follows_both_ends_in_one_pass(monkeypatch):
    text = np.append(np.random.default_rng(2).integers(1, 6, 400), 0)
    index, symbols = passage_dedup.FMIndex(text, len(text)), text.tolist()
    calls, follow = [], index._follow
    monkeypatch.setattr(index, "_follow", lambda *a: calls.append(a) or follow(*a))
    low, high = np.array([0]), np.array([len(text)])
    for length in range(1, 4):
        low, high = index.extend(text[[50 - length]], low, high)
        wanted = symbols[50 - length:50]
        assert high[0] - low[0] == sum(symbols[i:i + length] == wanted for i in range(len(text)))
    assert len(calls) == 3


def test_empty_table(make_docs):
    assert suffix_dedup.remove_repeats(make_docs([])).count() == 0
    assert passage_dedup.remove_passages(make_docs([])).count() == 0
