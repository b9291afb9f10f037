import numpy as np

from barforge.llm import mixing


def test_every_source_stays_within_one_block(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.13, "d": 0.07}
    slots = mixing.cycle_slots(spark.createDataFrame(list(weights.items()), "source string, weight double"), 100).toPandas()
    order = slots.sort_values("slot")["source"].to_numpy()
    assert len(order) == 100
    for source, weight in weights.items():
        assert np.abs(np.cumsum(order == source) - weight * np.arange(1, 101)).max() < 1


def test_every_document_gets_one_place(make_docs, odd_rows, spark):
    rows = [(i, f"t{i}", "big" if i % 3 else "small") for i in range(900)] + [(i, t, None) for i, t in odd_rows]
    docs = make_docs(rows)
    got = mixing.mix_order(docs, mixing.tempered_weights(docs), block_docs=10).toPandas()
    assert len(got) == len(rows) and got["mix_order"].notna().all() and got["mix_order"].is_unique
    early = got.sort_values("mix_order").head(300)["source"].value_counts()
    assert abs(early["big"] / early["small"] - 2 ** 0.5) < 0.25
    left_out = mixing.mix_order(docs, spark.createDataFrame([("big", 1.0), ("x", None)], "source string, weight double"))
    assert left_out.count() == len(rows) and left_out.where("mix_slot is null and source = 'big'").count() == 0
    assert mixing.mix_order(make_docs([]), mixing.tempered_weights(make_docs([]))).count() == 0


def test_uneven_weights_hold_over_many_cycles(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 19)) as source")
    got = mixing.mix_order(docs, mixing.tempered_weights(docs), block_docs=1).toPandas().sort_values("mix_order")
    assert len(got) == 20_000 and got["mix_order"].is_unique
    sizes = got["source"].value_counts()
    shares = sizes ** 0.5 / (sizes ** 0.5).sum()
    order = got["source"].to_numpy()[:int((sizes / shares).min()) - 1]  # until a source runs out
    assert len(order) > 10 * mixing.CYCLE
    for source, share in shares.items():
        assert np.abs(np.cumsum(order == source) - share * np.arange(1, len(order) + 1)).max() < 1
