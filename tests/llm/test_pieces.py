import os
from itertools import combinations

import pytest

from barforge.llm import pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_model())


def test_best_path_beats_every_split(vocabulary):
    scores = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    by_text = {vocabulary.pieces[i]: s for i, s in scores.items()}
    for word in ("▁thereon", "▁unusual", "▁a", "▁▁▁x", "▁tokens"):
        best = max(sum(by_text.get(word[a:b].replace("▁", " ").encode(), float("-inf"))
                       for a, b in zip((0, *cuts), (*cuts, len(word))))
                   for n in range(len(word)) for cuts in combinations(range(1, len(word)), n))
        ids = pieces._best_pieces(vocabulary, [word])[0]
        assert abs(sum(scores[i] for i in ids) - best) < 1e-9


def test_round_trip_of_odd_rows(make_docs, odd_rows):
    rows = odd_rows + [(9, "▁ own ▁▁ marks ▁"), (10, "  two  blanks "), (11, "\x00\n\r")]
    encoded = pieces.encode(make_docs(rows), pieces.default_model())
    got = pieces.decode(encoded, pieces.default_model()).collect()
    assert len(got) == len(rows) and all(r.exact and r.decoded == (r.text or "") and r.source == "src" for r in got)
    assert pieces.encode(make_docs([]), pieces.default_model()).count() == 0
