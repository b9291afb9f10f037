import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_keep_the_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_small)
    assert out.columns == [*docs.columns, "mix_order", "tokens", "exact"]
    rows = out.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count() and all(r.exact for r in rows)


def test_the_mix_survives_files_in_any_order(spark, sf_small, scratch_dir):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, sf_small)
    mixed.repartition(5).write.parquet(f"{scratch_dir}/mixed")
    corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch_dir}/mixed"), sf_small).repartition(7).write.parquet(
        f"{scratch_dir}/tokens")
    again = spark.read.parquet(f"{scratch_dir}/tokens").orderBy("mix_order")
    assert [r.doc_id for r in again.select("doc_id").collect()] == [r.doc_id for r in mixed.select("doc_id").collect()]


@pytest.fixture
def odd_docs(spark, odd_rows):
    """Odd rows beside ordinary ones, with columns named like those that the stages add."""
    # made up: plain sentences, one copied under another id, and one with a made-up password
    plain = " ".join(f"word{i} goes here and then on." for i in range(40))
    rows = odd_rows + [(20, plain), (21, plain), (22, "Other text. " + plain.replace("word", "term") + " password: hunter2hunter2")]
    clash = ("kept", "score", "_id", "spans", "mix_order", "mix_slot", "tokens", "exact", "component_id")
    return spark.createDataFrame(
        [(i, t, "en", None if i == 4 else "src", len(t or ""), *[f"mine {i}"] * len(clash)) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clash))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, sf_small, odd_docs, name, stage):
    out = stage(spark, odd_docs, sf_small)
    added = {"mix_order", "tokens", "exact"} if name == "tokens" else set()
    assert set(out.columns) == set(odd_docs.columns) and len(out.columns) == len(odd_docs.columns)
    rows = out.collect()
    before = [str(r.doc_id) for r in odd_docs.collect()]
    ids = sorted(str(r.doc_id) for r in rows)
    gone = {"quality": [i for i in before if i not in ids], "near_duplicates": ["21"]}.get(name, [])
    assert ids == sorted(i for i in before if i not in gone)
    assert all(r[c] == f"mine {r.doc_id}" for r in rows for c in odd_docs.columns[5:] if c not in added)
    if name == "quality":
        assert {"None", "1", "2", "3", "5", "8"} <= set(gone)
    if name == "tokens":
        assert all(r.exact is True for r in rows) and sorted(r.mix_order for r in rows) != [None] * len(rows)
    if name == "secrets":
        assert [r.text for r in rows if r.doc_id == 22][0].count("hunter2") == 0
    assert stage(spark, odd_docs.limit(0), sf_small).collect() == []
