from pyspark.sql import functions as F

from barforge.llm import secrets

# made up for these tests: none of these credentials is real
OWN, COPIED, KEY = "q8Zr41LmX0vB7tYw", "exampleExample99", "AKIA" + "Z9" * 8


def by_id(rows):
    return {r.doc_id: r for r in rows}


def test_ownership_separates_copied_examples(make_docs, odd_rows):
    rows = [(20, f"my password = '{OWN}' ok", "a"), (21, f"token: {COPIED}", "a"), (22, f"use token: {COPIED}", "b"),
            (26, f"or token: {COPIED}", "c"), (27, f"with token: {COPIED}", "d"), (23, f"x {KEY} y " + "0af1" * 6, "a"), (24, "secret=ab12", "a"), (25, f"see {OWN}{OWN[::-1]} there", "c")]
    docs = make_docs(odd_rows + rows)
    got = by_id(secrets.scan(docs, F.col("source"), F.col("source")).where("doc_id >= 20").collect())
    assert [(s.start, s.kind, s.live) for s in got[20].spans] == [(3, 0, True)]
    assert [s.live for s in got[21].spans + got[22].spans] == [False, False]
    assert (got[23].n_access, got[23].n_hex, got[24].n_assign) == (1, 1, 0)
    assert [s.kind for s in got[25].spans] == [3]
    masked = by_id(secrets.mask_live(docs, F.col("source"), F.col("source")).where("doc_id >= 20").collect())
    assert masked[20].text == "my [SECRET]' ok" and masked[20].n_chars == len(masked[20].text)
    assert masked[22].text == f"use token: {COPIED}" and masked[23].text == "x [SECRET] y [SECRET]"
    assert masked[20].kept == "mine"


def test_every_row_comes_back(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert secrets.scan(docs, F.col("source"), F.col("source")).count() == len(odd_rows)
    assert docs.exceptAll(secrets.mask_live(docs, F.col("source"), F.col("source"))).count() == 0
    assert secrets.mask_live(make_docs([]), F.col("source"), F.col("source")).count() == 0


def test_letter_case_is_ascii_only():
    assert secrets.find_spans("paſſword=abcdefgh to\u212aen=abcdefgh") == []
    assert [s[:3] for s in secrets.find_spans("TOKEN=token:abcdefgh Api_Key = xyz123")] == [(21, 0, 37)]


def test_copies_and_shared_passages_stay_live(make_docs):
    words = " ".join(f"word{i}" for i in range(80))
    copies = [(i, f"{words} password = {OWN} end{i // 2}", f"s{i}") for i in range(8)]
    passage = [(10 + i, " ".join(f"text{i}x{k}" for k in range(40)) + f" secret: {OWN[::-1]}", f"s{i}") for i in range(2)]
    docs = make_docs(copies + passage)
    found = secrets.scan(docs, F.col("source"), F.col("source")).collect()
    assert len(found) == 10 and all([s.live for s in r.spans] == [True] for r in found)
    masked = secrets.mask_live(docs, F.col("source"), F.col("source")).collect()
    assert all(secrets.MASK in r.text for r in masked)
