"""URL filters: fixed rules first, then naive Bayes over the words inside host names and paths.

Host names run words together. A unigram Viterbi search splits them by how often each
word occurs in the crawled pages. The pages that rules decide teach a multinomial naive
Bayes model over hashed words, and the model judges all others.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.llm.native import double_array

# (host, path, verdict): a rule fits its host and all subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))
BUCKETS = 1 << 14
LONGEST_WORD = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null url or one without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n): how often each run of letters occurs in the pages' text, tags aside."""
    text = F.translate(F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*+>", " "), UPPER, LOWER)
    return (pages.select(F.explode_outer(F.split(text, "[^a-z]+")).alias("word"))
            .where("word <> ''").groupBy("word").agg(F.count("*").alias("n")))


def best_split(name: str, known: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name. An unknown word's chance falls tenfold with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + (math.log(n / total) if (n := known.get(name[start:end]))
                               else math.log(10 / total) - (end - start) * math.log(10)), start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for each distinct name of letters.

    Every name asks for the counts of its own substrings only, so the word list may be of any size.
    """
    total = max(counts.agg(F.sum("n")).first()[0] or 0, 1)
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - s + 1)), lambda n: F.substring("name", s, n))))
    asked = names.where("name <> ''").distinct().select("name", F.explode(F.array_distinct(parts)).alias("word"))
    known = asked.join(counts, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([best_split(a, {w["word"]: w["n"] for w in b}, total) for a, b in zip(name, known)])

    return known.select("name", split("name", "known").alias("words"))


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every page (page_id, url, html).

    The rule's verdict stands; other pages are blocked when naive Bayes finds a blocked page
    more likely. A url without words, or a corpus without pages of both kinds, is allowed.
    Repeated rows are judged each; other columns play no part.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parsed.select("host").distinct().select("host", F.posexplode(F.split("host", "[^a-z]+")).alias("at", "name"))
    words = split_names(parts.select("name"), word_counts(pages))
    hosts = session.land(spark, parts.join(words, "name").groupBy("host").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])).alias("words")),
        "host_words")
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.array_remove(
        F.split(F.translate("path", UPPER, LOWER), "[^a-z]+"), ""))
    known = (parsed.join(hosts, "host", "left").withColumn("buckets", F.transform(
        tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = (F.col("_rule.verdict") == "block").cast("long")
    taught = known.where("_rule is not null")
    pages_of = taught.agg(F.sum(blocked), F.count("*")).first()
    seen = taught.select(blocked.alias("b"), F.explode_outer("buckets").alias("bucket")).where(
        "bucket is not null").groupBy("bucket").agg(F.sum("b").alias("b"), F.count("*").alias("n")).collect()
    ratios, prior = [0.0] * BUCKETS, 0.0
    bad, every = pages_of[0] or 0, pages_of[1]
    if 0 < bad < every:
        prior = math.log(bad / (every - bad))
        bad_words, words_of = sum(r.b for r in seen), sum(r.n for r in seen)
        base = math.log((words_of - bad_words + BUCKETS) / (bad_words + BUCKETS))
        ratios = [base] * BUCKETS
        for r in seen:
            ratios[r.bucket] = base + math.log((r.b + 1) / (r.n - r.b + 1))
    table = double_array(ratios)
    score = F.when(F.size("buckets") > 0, F.aggregate(
        "buckets", F.lit(prior), lambda a, b: a + F.get(table, b))).otherwise(0.0)
    return known.withColumn("score", score).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every crawled page's url."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
