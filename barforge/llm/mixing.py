"""Mixing sources to target weights by fair scheduling, in Spark's own functions.

Each source's documents form blocks. A source with share w owes its k-th block
between the release time k/w and the deadline (k+1)/w, counted in slots over the
whole run; giving every slot to the released block with the earliest deadline keeps
each source less than one block from its target until the first one runs out. Each
slot depends on the ones before, so one pass over the block counts finds where
every cycle of slots starts; no documents take part in it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.native import let

CYCLE = 200
BLOCK_DOCS = 32
RANK_PARTS = 4096
# Shares are whole numbers of about this sum, so that times compare exactly.
SHARES = 2_000_000_000


def _next_block(done: Column, slot: Column) -> Column:
    """(slot, deadline, i) of the block that follows: slots stay empty only while no block is released."""
    return F.array_min(F.transform("mix", lambda s, i: F.when(
        F.get(done, i) < s["blocks"],
        F.struct(F.greatest(F.call_function("div", F.get(done, i) * F.col("total"), s["share"]), slot).alias("slot"),
                 F.call_function("div", (F.get(done, i) + 1) * F.col("total") + s["share"] - 1, s["share"]).alias("deadline"),
                 i.alias("i")))))


def _add(done: Column, i: Column) -> Column:
    return F.transform(done, lambda n, j: n + (j == i).cast("long"))


def block_slots(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """(source, block, slot) for every block, from (source, weight, blocks) rows.

    Null, negative and zero weights count as the smallest share there is: such a source
    follows when others leave slots free. `weights` is the mix's configuration: one row a
    source, gathered into one row here. `cycle` blocks are placed at a time.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total = F.sum(weight).over(Window.partitionBy(F.lit(1)))
    share = F.greatest(F.round(weight / F.when(total > 0, total).otherwise(1.0) * SHARES), F.lit(1.0)).cast("long")
    mix = (weights.select("source", share.alias("share"), F.col("blocks").cast("long").alias("blocks"))
           .agg(F.sort_array(F.collect_list(F.struct("source", "share", "blocks"))).alias("mix"),
                F.sum("share").alias("total"), F.sum("blocks").alias("all")).where("all > 0"))

    def skip(state: Column, _: Column) -> Column:
        return let(_next_block(state["done"], state["slot"]), lambda b: F.struct(
            (b["slot"] + 1).alias("slot"), _add(state["done"], b["i"]).alias("done")))

    def place(state: Column, _: Column) -> Column:
        return let(_next_block(state["done"], state["slot"]), lambda b: F.struct(
            (b["slot"] + 1).alias("slot"), _add(state["done"], b["i"]).alias("done"),
            F.concat(state["order"], F.array(F.struct(
                b["i"].alias("i"), F.get(state["done"], b["i"]).alias("block"), b["slot"].alias("slot")))).alias("order")))

    first = F.struct(F.lit(0).cast("long").alias("slot"), F.transform("mix", lambda s: F.lit(0).cast("long")).alias("done"))
    cycles = F.call_function("div", F.col("all") - 1, F.lit(cycle))
    starts = F.aggregate(
        F.slice(F.sequence(F.lit(0).cast("long"), cycles), F.lit(2), cycles.cast("int")), F.array(first),
        lambda found, _: F.concat(found, F.array(F.aggregate(
            F.sequence(F.lit(1), F.lit(cycle)), F.element_at(found, -1), skip))))
    left = F.least(F.lit(cycle).cast("long"), F.col("all") - F.col("at") * cycle)
    order = F.aggregate(
        F.sequence(F.lit(1).cast("long"), left),
        F.struct(F.col("start.slot").alias("slot"), F.col("start.done").alias("done"),
                 F.array().cast("array<struct<i:int,block:bigint,slot:bigint>>").alias("order")), place)["order"]
    return (mix.select("mix", "total", "all", F.posexplode(starts).alias("at", "start"))
            .select("mix", F.explode(order).alias("o"))
            .select(F.get("mix", F.col("o.i"))["source"].alias("source"), F.col("o.block").alias("block"),
                    F.col("o.slot").alias("slot")))


def cycle_slots(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """(source, block, slot) for the first `cycle` slots of a mix whose sources never run out."""
    return block_slots(weights.withColumn("blocks", F.lit(cycle)), cycle).where(F.col("slot") < cycle)


def mix_order(docs: DataFrame, weights: DataFrame, block_docs: int = BLOCK_DOCS, cycle: int = CYCLE) -> DataFrame:
    """Every document with its block, slot and place in the mix (mix_block, mix_slot, mix_order).

    Within a source the order is a fixed shuffle. Ranks come from counts per source and
    hash part, so a source of any size spreads over many tasks. No document is dropped or
    repeated: once a source runs out, its later slots stay empty or go to blocks that are
    due, and the others go on in their proportions. Documents without a source form one.
    Sources that `weights` leaves out follow after the mix, in their own order with the
    slot null.
    """
    shuffled = docs.drop("mix_block", "mix_slot", "mix_order").withColumn(
        "_h", F.xxhash64(*docs.columns)).withColumn("_part", F.pmod("_h", F.lit(RANK_PARTS)).cast("int"))
    sizes = shuffled.groupBy(F.col("source").alias("_source"), F.col("_part").alias("_p")).agg(F.count("*").alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy("_source").orderBy("_p")) - F.col("_n"))
    in_part = Window.partitionBy("source", "_part").orderBy("_h", "doc_id")
    ranked = (shuffled.withColumn("_r", F.row_number().over(in_part) - 1)
              .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
              .withColumn("_rank", F.col("_before") + F.col("_r"))
              .withColumn("mix_block", F.floor(F.col("_rank") / block_docs)))
    blocks = docs.groupBy(F.col("source").alias("_of")).agg(F.ceil(F.count("*") / block_docs).alias("_blocks"))
    sized = weights.join(blocks, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "weight", F.coalesce("_blocks", F.lit(0)).alias("blocks"))
    slots = block_slots(sized, cycle).select(F.col("source").alias("_to"), "block", F.col("slot").alias("mix_slot"))
    placed = ranked.join(slots, F.col("source").eqNullSafe(F.col("_to")) & (F.col("mix_block") == F.col("block")), "left")
    return (placed.withColumn("mix_order", F.col("mix_slot") * block_docs + F.pmod("_rank", F.lit(block_docs)))
            .select(*[c for c in docs.columns if c not in ("mix_block", "mix_slot", "mix_order")],
                    "mix_block", "mix_slot", "mix_order"))


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weight of each source: its document count to a power, so small sources gain."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix whose sources weigh the square root of their size."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    return mix_order(docs, tempered_weights(docs))
