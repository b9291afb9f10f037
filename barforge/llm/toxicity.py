"""Toxicity of documents by their nearest labelled examples.

Examples and documents are TF-IDF vectors over the word beginnings that tell toxic from
clean examples. The examples lie in an inverted index cut into blocks, and each term knows
its greatest weight in every block. A search opens blocks by the greatest cosine they could
hold and stops once no block can beat the neighbours it has, so it is exact. Neighbours vote
by nearness, against a prior of the examples that match nothing, and are returned as evidence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.llm.slices import CHUNK_BYTES, Slices, byte_symbols

# At most about this many labelled documents are learned from, drawn by hash.
EXAMPLES = 20_000
VOCABULARY = 2_000
# Least chi-squared statistic of a term against the labels; chance alone hardly ever gives it.
EVIDENCE = 40.0
LENGTHS = range(3, 9)
NEIGHBOURS = 20
# How much the examples without any telling term weigh against the neighbours; an equal vector weighs 10.
PRIOR_VOTES = 0.3
BLOCK = 64

_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def beginnings(texts: list[str | None]):
    """(text number, term) of every word's first 3 to 8 bytes, for runs of whole texts.

    Words are runs of letters and digits in lower case; null texts have none.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append((text or "").lower().encode(errors="surrogatepass"))
        size += len(run[-1])
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            data = b"\n".join(run)
            inside = np.concatenate([[False], _LETTER[np.frombuffer(data, np.uint8)], [False]])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            first, last = edges[::2], edges[1::2]
            owner = np.searchsorted(np.cumsum([len(t) + 1 for t in run]), first, "right") + start
            slices = Slices(byte_symbols(data))
            for n in LENGTHS:
                long = last - first >= n
                yield owner[long], slices.hash(first[long], first[long] + n).view(np.int64)
            start, size, run = i + 1, 0, []


def telling_terms(examples: DataFrame) -> list[int]:
    """Terms of examples (text, toxic) that speak for toxicity: most of their texts are toxic, and not by chance."""
    def each(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for owner, term in beginnings(batch.column("text").to_pylist()):
                order = np.lexsort((owner, term))
                term, owner = term[order], owner[order]
                new_term = np.diff(term, prepend=term[:1] - 1) != 0
                once = new_term | (np.diff(owner, prepend=-1) != 0)  # a text counts once a term
                firsts = np.flatnonzero(new_term[once])
                yield pa.RecordBatch.from_arrays([
                    pa.array(term[new_term]), pa.array(np.diff(firsts, append=int(once.sum()))),
                    pa.array(np.add.reduceat(toxic[owner[once]].astype(np.int64), firsts) if len(firsts) else firsts)],
                    names=["term", "n", "bad"])

    sizes = examples.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    every, bad = float(sizes[0]), float(sizes[1] or 0)
    if not 0 < bad < every:
        return []
    off = F.col("bad") * every - F.col("n") * bad
    chi = off * off * every / (F.col("n") * (every - F.col("n")) * bad * (every - bad))
    counts = examples.select("text", "toxic").mapInArrow(each, "term long, n long, bad long").groupBy("term").agg(
        F.sum("n").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    return [r.term for r in counts.where((F.col("n") < every) & (F.col("bad") * 2 > F.col("n"))).withColumn("chi", chi).where(F.col("chi") >= EVIDENCE)
            .orderBy(F.desc("chi"), "term").limit(VOCABULARY).collect()]


def term_counts(docs: DataFrame, vocabulary: list[int]) -> DataFrame:
    """Documents (doc_id, text) as (doc_id, terms, counts) over the vocabulary's positions."""
    known = np.array(sorted(vocabulary), np.int64)

    def each(batches):
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), []
            for owner, term in beginnings(texts) if len(known) else ():
                at = np.minimum(np.searchsorted(known, term), len(known) - 1)
                hit = known[at] == term
                keys.append(owner[hit] * len(known) + at[hit])
            key, n = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(key, np.arange(len(texts) + 1) * max(len(known), 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array((key % max(len(known), 1)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int64)))], names=["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        each, "doc_id long, terms array<int>, counts array<long>")


class ExampleIndex:
    """Inverted lists of the examples' weights, in blocks whose greatest weights are known."""

    def __init__(self, examples: list, idf: np.ndarray):
        """`examples` holds (terms, counts, toxic, doc_id) rows. Equal vectors share an entry and its votes."""
        self.idf, entries, clean = idf, {}, [0, 0]
        for terms, counts, toxic, doc_id in examples:
            if not len(terms):
                clean[0] += 1
                clean[1] += toxic
                continue
            entry = entries.setdefault((tuple(terms), tuple(counts)), [0, 0, doc_id])
            entry[0] += 1
            entry[1] += toxic
            entry[2] = min(entry[2], doc_id)
        # the share of toxic texts among those without a telling term, and a quarter where nothing is known
        self.prior = (clean[1] + 0.5) / (clean[0] + 2)
        # neighbours in the index share their weightiest term, so that few blocks promise much
        vectors = sorted(((np.array(t), self.weigh(np.array(t), np.array(c)), v) for (t, c), v in entries.items()),
                         key=lambda e: (int(e[0][e[1].argmax()]), -float(e[1].max()), e[2][2]))
        self.votes = np.array([v for *_, v in vectors], np.int64).reshape(-1, 3)
        blocks = len(vectors) // BLOCK + 1
        at = np.repeat(np.arange(len(vectors)), [len(t) for t, *_ in vectors])
        term = np.concatenate([t for t, *_ in vectors] or [np.zeros(0, int)]).astype(int)
        weight = np.concatenate([w for _, w, _ in vectors] or [np.zeros(0)])
        order = np.lexsort((at, term))
        self.at, self.weight = at[order], weight[order]
        cells = term[order] * blocks + self.at // BLOCK
        self.starts = np.searchsorted(cells, np.arange(len(idf) * blocks + 1))
        self.greatest = np.zeros(len(idf) * blocks)
        np.maximum.at(self.greatest, cells, self.weight)
        self.greatest, self.blocks = self.greatest.reshape(len(idf), blocks), blocks

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of one document, of length 1."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(entries, cosines) of the k nearest entries with any cosine at all; ties go to the earlier entry."""
        limits = weights @ self.greatest[terms]
        found, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-limits, kind="stable"):
            if limits[block] <= 0 or len(found) == k and limits[block] < cosines[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                cell = term * self.blocks + block
                own = slice(self.starts[cell], self.starts[cell + 1])
                scores[self.at[own] - block * BLOCK] += weight * self.weight[own]
            hit = np.flatnonzero(scores)
            found, cosines = np.concatenate([found, hit + block * BLOCK]), np.concatenate([cosines, scores[hit]])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def judge(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """(score, evidence) of one document."""
        if not len(terms):
            return self.prior, []
        found, cosines = self.nearest(terms, self.weigh(terms, counts))
        every, toxic, doc_id = self.votes[found].T
        nearness = cosines / np.maximum(1.1 - cosines, 0.1)
        score = (PRIOR_VOTES * self.prior + float(nearness @ toxic)) / (PRIOR_VOTES + float(nearness @ every))
        return score, [{"doc_id": int(d), "cosine": float(c), "documents": int(n), "toxic": int(t)}
                       for d, c, n, t in zip(doc_id, cosines, every, toxic)]


EVIDENCE_TYPE = "array<struct<doc_id:long,cosine:double,documents:long,toxic:long>>"


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence) of every document (doc_id, text), learned from labels (doc_id, toxic).

    The score is the chance of toxicity. Evidence lists the nearest examples, the closest first:
    a doc_id, its cosine, how many examples have these terms as often, and how many of them are
    toxic. Texts without a telling term, null and empty ones too, get the share of toxic examples
    among such texts and no evidence, and so do all where examples of one kind are missing.
    Repeated rows are scored each. Labels that are null or have no document teach nothing, and
    repeated ones count each. Other columns play no part.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    share = min(1.0, EXAMPLES / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    vocabulary = telling_terms(docs.select("doc_id", "text").join(drawn, "doc_id"))
    counted = session.land(spark, term_counts(docs, vocabulary), "toxic_terms")
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    texts = counted.count()
    idf = np.array([np.log((1 + texts) / (1 + holders.get(t, 0))) + 1 for t in range(len(vocabulary))])
    examples = [(r.terms, r.counts, r.toxic, r.doc_id) for r in counted.join(drawn, "doc_id").collect()]
    index = spark.sparkContext.broadcast(ExampleIndex(examples, idf))

    def each(batches):
        for batch in batches:
            found = [index.value.judge(np.array(t, int), np.array(c, int))
                     for t, c in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                pa.array([e for _, e in found], pa.list_(pa.struct([
                    ("doc_id", pa.int64()), ("cosine", pa.float64()), ("documents", pa.int64()), ("toxic", pa.int64())])))],
                names=["doc_id", "score", "evidence"])

    return counted.mapInArrow(each, f"doc_id long, score double, evidence {EVIDENCE_TYPE}")


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for measuring: a fifth of them, by the hash of doc_id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning only from labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score(docs, labels).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
