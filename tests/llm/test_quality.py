import random
from collections import Counter

from barforge.llm import quality


def expected(text):
    words = [w for w in (text or "").replace("\x0b", " ").split(" ") for w in w.split()]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_and_odd_rows(make_docs, odd_rows):
    rows = odd_rows + [(9, "a b c\na b c\na b c d\n\n#x <y>"), (10, "x x x x x"), (11, "p q r s p q r t")]
    got = quality.judge(make_docs(rows), [0.0] * 8).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(
        expected(t) for _, t in rows)
    assert all(not r.kept for r in got)  # too short, or one phrase over and over


def test_score_separates_trusted_language(make_docs, spark):
    draw = random.Random(1)
    good = [(i, " ".join(f"river{draw.randrange(50)}" for _ in range(80))) for i in range(20)]
    bad = [(100 + i, " ".join(f"buy{draw.randrange(50)}" for _ in range(80))) for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)] + [(100, 0, 0), (101, 1, 1), (None, 1, 0), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = make_docs(good + bad)
    trusted = quality.trusted_ids(labels)
    assert {r[0] for r in trusted.collect()} == set(range(10)) - {3}
    kept = {r.doc_id for r in quality.judge(docs, quality.log_ratios(docs, trusted)).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_empty_tables(make_docs, spark):
    docs = make_docs([])
    ratios = quality.log_ratios(docs, quality.trusted_ids(spark.createDataFrame([], "doc_id long, quality int, toxic int")))
    assert quality.judge(docs, ratios).count() == 0
