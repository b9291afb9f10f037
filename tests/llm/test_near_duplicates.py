import random

import pytest

from barforge.llm import near_duplicates as near


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def brute(rows, width):
    sets = [(i, shingles(t, width)) for i, t in rows if i is not None]
    label = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if a != b and x and y and 100 * len(x & y) >= 80 * len(x | y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(make_docs, odd_rows, width):
    draw = random.Random(4)
    rows = list(odd_rows)
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice((3, 60, 300)))]
        for copy in range(8):
            words = [w if draw.random() > copy / 120 else f"n{draw.randrange(999)}" for w in base]
            rows.append((100 + len(rows) * 7 % 1009, " ".join(words).upper() if copy == 1 else " ".join(words)))
    got = near.group(make_docs(rows), width=width).collect()
    want = brute(rows, width)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_classes_unlike_their_groups_first_one_still_meet(spark):
    same, other = [0] * near.SKETCH_WORDS, [-1] * near.SKETCH_WORDS
    sketches = spark.createDataFrame([(1, other), (2, same), (3, same), (4, same), (5, other)], "rep long, sketch array<long>")
    grouped = spark.createDataFrame([(9, i, 1) for i in range(1, 6)] + [(8, 1, 1), (8, 2, 1)], "band long, rep long, center long")
    alike = spark.createDataFrame([(5, 1)], "a long, b long")
    found = near._unlike_first(grouped, alike, sketches, 0.8)
    assert dict(map(tuple, near.components(found).collect())) == {3: 2, 4: 2}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400)], "a long, b long")
    got = dict(map(tuple, near.components(links).collect()))
    assert got == {**{i: 0 for i in range(1, 201)}, 500: 400}


def test_empty_table(make_docs):
    assert near.group(make_docs([])).count() == 0
