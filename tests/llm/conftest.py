import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, tokens int"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows, with columns whose names clash."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "src", len(r[1] or ""), "mine", 7) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make


@pytest.fixture
def odd_rows():
    """Null, empty and blank texts, repeated rows, a null id, one id with two texts, a very long text."""
    return [(None, "a b c d"), (1, None), (2, ""), (3, " \t\n\x0b "), (4, "same text here"), (4, "same text here"),
            (5, "one"), (5, "another text of this id"), (6, "long " * 60_000), (7, "ü–日本 🎉 [x] </s>"), (8, None)]
