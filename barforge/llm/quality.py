"""Quality rules: surface counts and a hashed n-gram likelihood ratio, in Spark's own functions.

A document's word and word-pair hashes fall into a fixed number of buckets. Two
multinomials over the buckets, one of documents people marked as good and one of
the whole corpus, give each bucket a log-likelihood ratio. A document's score is
the mean ratio of its n-grams, so long and short texts compare, and it is kept
when the score reaches a fixed threshold.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.native import double_array, head, let, pair_hashes, tail, words

BUCKETS = 1 << 16
TRUSTED_DOCS = 20_000
THRESHOLD = -0.16
EVIDENCE = 10.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def _word_hashes(words_: Column) -> Column:
    return F.transform(words_, lambda w: F.xxhash64(w))


def _pairs(hashes: Column) -> Column:
    return pair_hashes(head(hashes, 1), tail(hashes, 1))


def _repeat_words(hashes: Column, pairs: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text.

    A text with repeats sorts its window hashes, each shifted to make room for the
    window's position: equal windows become neighbours and keep their places.
    """
    windows = pair_hashes(head(pairs, 1), tail(hashes, 2))

    def covered(w: Column, room: Column) -> Column:
        def place(x: Column) -> Column:
            return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), room) - 1).cast("int")

        def same(a: Column, b: Column) -> Column:
            return ((F.call_function("shiftright", a, room) == F.call_function("shiftright", b, room))
                    & (F.get(w, place(a)) == F.get(w, place(b))))

        placed = F.sort_array(F.transform(
            w, lambda h, i: F.call_function("shiftleft", h, room).bitwiseOR(i.cast("long"))))
        starts = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(F.get(s, i - 1), x)), place))
        return let(starts, lambda p: F.size(F.array_distinct(F.concat(
            p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))

    return let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w),
        let(F.length(F.bin(F.size(w))), lambda room: covered(w, room))).otherwise(0))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """At most `limit` ids that every label calls good and harmless, chosen by hash."""
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min(F.coalesce("quality", F.lit(0))).alias("q"), F.max(F.coalesce("toxic", F.lit(0))).alias("t"))
            .where("q = 1 and t = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
            .select(F.col("doc_id").alias("trusted_id")))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, log P(bucket | trusted documents) - log P(bucket | all documents).

    One pass over every document. Tasks sum their own buckets first, so the shuffle
    and the result hold at most `buckets` rows a task, whatever the corpus size.
    Each count is set against the one to expect if trusted documents were like all others,
    with EVIDENCE added to both, so n-grams too rare to tell weigh next to nothing and a
    small corpus judges new texts as mildly as a large one. `trusted` is bounded by its caller.
    """
    grams = (docs.select("doc_id", "text").join(F.broadcast(trusted), F.col("doc_id") == F.col("trusted_id"), "left")
             .select(F.col("trusted_id").isNotNull().cast("long").alias("good"),
                     F.explode_outer(let(_word_hashes(words(F.col("text"))), lambda h: F.concat(h, _pairs(h)))).alias("gram"))
             .withColumn("bucket", F.pmod("gram", F.lit(buckets)).cast("int")).where("bucket is not null"))
    rows = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect()
    every, good = sum(r.n for r in rows), sum(r.good for r in rows)
    ratios = [0.0] * buckets
    for r in rows if good else ():
        ratios[r.bucket] = math.log((r.good + EVIDENCE) / (r.n * good / every + EVIDENCE))
    return ratios


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add each document's counts, score and verdict; every column of `docs` but clashing ones stays.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score, kept. A null or empty text has no words, fails the length rule and scores 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    table = double_array(ratios)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]

    def scored(h: Column, pairs: Column) -> Column:
        total = F.aggregate(F.concat(h, pairs), F.lit(0.0),
                            lambda a, g: a + F.get(table, F.pmod(g, F.lit(len(ratios))).cast("int")))
        return F.struct(_repeat_words(h, pairs).cast("long").alias("n_repeat_words"),
                        (total / F.greatest(2 * F.size(h) - 1, F.lit(1))).alias("score"))

    def facts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        let(_word_hashes(w), lambda h: let(_pairs(h), lambda p: scored(h, p))).alias("s"))

    found = docs.drop(*added).withColumns({
        "_facts": let(words(text), facts),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    counted = found.withColumns({
        "n_words": F.col("_facts.n_words"), "word_chars": F.col("_facts.word_chars"),
        "n_repeat_words": F.col("_facts.s.n_repeat_words"), "score": F.col("_facts.s.score")}).drop("_facts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, likelihood-ratio score and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge(docs.select("doc_id", "text"), log_ratios(docs, trusted_ids(labels))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
