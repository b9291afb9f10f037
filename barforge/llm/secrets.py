"""Secret scans: find credentials in texts and tell live ones from copied examples by who holds them.

A scan marks assignments, access keys and long hexadecimal runs, plus any long
mixed token as a mere candidate. Each value's hash is then counted over the whole
corpus by distinct repositories and owners; near-copies of one document count once,
for one owner, whoever else republished it. A value that many owners hold is a copied
example; one that stays with one owner, or passed to another in a shared passage,
looks live. Assignments, access keys and hexadecimal runs are reported either way;
candidates only when they look live.
"""

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.llm import near_duplicates

KINDS = ("assign", "access", "hex", "token")
MAX_OWNERS = 2
MAX_REPOSITORIES = 3
MIN_TOKEN_BITS = 3.5
MASK = "[SECRET]"

_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_SCAN_SCHEMA = ("doc_id long, text_hash long, repository string, owner string, n_assign long, n_access long, "
                "n_hex long, base_sha256 string, found array<struct<start:int,kind:int,end:int,value:long>>")


def _entropy(value: str) -> float:
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts)


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the secret value) in code points, by start and kind."""
    spans = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        spans += [(m.start(), 0, m.end(), _value_hash(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), _value_hash(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), _value_hash(m[0])) for m in _HEX.finditer(text)]
    taken = [(s, e) for s, _, e, _ in spans]
    for m in _TOKEN.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value) and _entropy(value) >= MIN_TOKEN_BITS
                and not any(s < m.end() and m.start() < e for s, e in taken)):
            spans.append((m.start(), 3, m.end(), _value_hash(value)))
    return sorted(spans)


def _written(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in spans)


def _scan_batches(batches):
    for batch in batches:
        rows = {c: [] for c in ("n_assign", "n_access", "n_hex", "base_sha256", "found")}
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "")
            for kind, name in enumerate(("n_assign", "n_access", "n_hex")):
                rows[name].append(sum(k == kind for _, k, _, _ in spans))
            base = _written(x for x in spans if x[1] < 3)
            rows["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
            rows["found"].append([dict(zip(("start", "kind", "end", "value"), x)) for x in spans])
        found = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                    ("value", pa.int64())]))
        kept = ["doc_id", "text_hash", "repository", "owner"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(rows[c], pa.int64()) for c in ("n_assign", "n_access", "n_hex")]
            + [pa.array(rows["base_sha256"], pa.string()), pa.array(rows["found"], found)],
            names=kept + list(rows))


def _same_text() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _copied(docs: DataFrame, each: DataFrame) -> DataFrame:
    """Values that more owners and repositories than the limits hold in documents of their own.

    Near-copies of one document count once, for the owner and repository of one of them.
    Only documents that share a value with so many owners are compared.
    """
    spark = docs.sparkSession
    shared = each.groupBy("value", "owner").agg(F.lit(1).alias("one")).groupBy("value").agg(
        F.count("*").alias("owners")).where(F.col("owners") > MAX_OWNERS).select("value")
    held = session.land(spark, each.join(shared, "value").groupBy("value", "text_hash").agg(
        F.min(F.struct("owner", "repository")).alias("by")), "secret_holders")
    texts = session.land(spark, docs.select(F.xxhash64("text").alias("doc_id"), "text").join(
        held.select(F.col("text_hash").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "secret_texts")
    holders = held.join(near_duplicates.group(texts).select(F.col("doc_id").alias("text_hash"), "component_id"), "text_hash")
    return (holders.groupBy("value", "component_id").agg(F.min(F.struct("text_hash", "by"))["by"].alias("by"))
            .groupBy("value", "by").agg(F.lit(1).alias("one")).groupBy("value")
            .agg(F.count_distinct("by.owner").alias("owners"), F.count_distinct("by.repository").alias("repositories"))
            .where((F.col("owners") > MAX_OWNERS) & (F.col("repositories") > MAX_REPOSITORIES))
            .select("value", F.lit(True).alias("copied")))


def scan(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per document: its base counts and all spans, each marked live or copied.

    Columns: doc_id, text_hash, n_assign, n_access, n_hex, base_sha256 and spans, an
    array of (start, kind, end, live) by start and kind. Candidate tokens that are
    not live are left out. A null text counts as empty; null owners count as one owner.
    The scan is written to the shared folder, since the corpus counts and the verdicts
    both read it; repeated rows give equal rows.
    """
    spark = docs.sparkSession
    found = session.land(spark, docs.select(
        *_same_text(), "text", F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner")).mapInArrow(_scan_batches, _SCAN_SCHEMA), "secret_scan")
    each = found.select("doc_id", "text_hash", "repository", "owner", F.explode("found").alias("f")).select(
        "doc_id", "text_hash", "repository", "owner", "f.*")
    judged = (each.join(_copied(docs, each), "value", "left").withColumn("live", F.col("copied").isNull())
              .where("live or kind < 3")
              .groupBy("doc_id", "text_hash")
              .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("spans"))
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans"))
    return (found.drop("repository", "owner", "found")
            .join(judged, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .drop("_id", "_hash").withColumn("spans", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType))))


def mask_live(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The documents with every live secret replaced by a mark; other texts stay as they are.

    Spans that overlap are masked as one. Copied examples stay. n_chars follows the text
    when the table has it.
    """
    live = (scan(docs, repository, owner)
            .select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("spans"))
            .where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]))
    doc, text = F.col("doc"), F.col("doc.text")
    joined = docs.select(F.struct("*").alias("doc")).join(
        live, doc["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "spans", start,
        lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(
                a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(MASK)))
            .otherwise(a["text"]).alias("text"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))))
    changed = {"text": F.coalesce("masked", text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("masked").cast("long"), doc["n_chars"])
    return joined.withColumn("masked", F.when(F.col("spans").isNotNull(), cut)).select(
        *[changed.get(c, doc[c]).alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; a source's language section stands for a repository, the source for its owner."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    names = F.array(*[F.lit(k) for k in KINDS])
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.array_join(F.transform("spans", lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
