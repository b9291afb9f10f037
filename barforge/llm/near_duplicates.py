"""Near-duplicate documents by MinHash, checked with odd sketches and then on full shingle sets.

Documents with equal shingle sets form one class at once. Classes whose MinHash
signatures agree on a band are candidates. An odd sketch, the parity bitmap of a
signature, discards dissimilar candidates by counting differing bits; the others
are confirmed on their whole shingle sets. Links then join into components.

Within a band's group every class is compared with the group's first one. Classes whose
sketches are unlike the first one's are compared with the whole group, and where a family
of candidates still has several components, the classes outside its largest one are counted
against all others. Both happen inside tasks, in blocks, and only links between components
come out. So no step lists all pairs of a group of copies.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import session
from barforge.llm.slices import BASE, chunks, hashed_words, mix

BANDS, ROWS = 32, 4
SKETCH_WORDS = 8
# Bits by which sketches of sets with the least similarity differ, plus six standard deviations.
SKETCH_SLACK = 6.0
# Most classes of a group or family that are compared with as many others at once.
BLOCK = 2_000
# Classes that one task gets to compare by their sketches, many small groups together.
SHARD_CLASSES = 100_000

_PRINT_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def shingle_sets(texts: list[str | None], width: int):
    """Yield (first index, hashes, sizes): each text's distinct shingles, texts one after another.

    Words are lower-cased (A-Z) runs of non-blank characters. A text with fewer words than
    `width` has one shingle, all of them; a text without words has none.
    """
    for first, chunk in chunks(texts, fold_case=True):
        words, begins = hashed_words(chunk)
        counts = np.diff(begins)
        shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(chunk)), shingles)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + begins[:-1][owner]
        last = begins[1:][owner]
        hashes = np.zeros(len(owner), np.uint64)
        for k in range(width):
            hashes = np.where(at + k < last, mix(hashes * BASE + words[np.minimum(at + k, len(words) - 1)]), hashes) \
                if len(words) else hashes
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, hashes[new], np.bincount(owner[new], minlength=len(chunk))


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty set, a row each."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1)
    out = np.empty((len(starts), BANDS * ROWS), np.uint64)
    for i, (a, b) in enumerate(zip(*seeds)):
        out[:, i] = np.minimum.reduceat((hashes ^ b) * (a | np.uint64(1)), starts)
    return out


def odd_sketches(signature: np.ndarray) -> np.ndarray:
    """Fold each signature into a bitmap: every sample flips one bit."""
    bits = mix(signature + np.arange(signature.shape[1], dtype=np.uint64) * BASE) % np.uint64(64 * SKETCH_WORDS)
    out = np.zeros((len(signature), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(signature))
    for column in bits.T:
        out[rows, (column >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (column & np.uint64(63))
    return out


def largest_difference(similarity: float) -> int:
    """Bits by which the odd sketches of two sets at least so similar may differ."""
    samples, bits = BANDS * ROWS, 64 * SKETCH_WORDS
    disagree = samples * (1 - similarity) + SKETCH_SLACK * np.sqrt(samples * similarity * (1 - similarity))
    return int(np.ceil(min(bits * (1 - np.exp(-4 * disagree / bits)) / 2 + SKETCH_SLACK * np.sqrt(bits) / 4, bits)))


def fingerprint(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch); sets are equal when set_a and set_b are."""
    def each(frames):
        for frame in frames:
            for first, hashes, sizes in shingle_sets(frame["text"].tolist(), width):
                some = sizes > 0
                starts = (np.cumsum(sizes) - sizes)[some]
                sets = np.zeros((2, len(sizes)), np.uint64)
                bands, sketch = [[]] * len(sizes), [[]] * len(sizes)
                if some.any():
                    sets[:, some] = np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes ^ BASE), starts)
                    signature = signatures(hashes, sizes)
                    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(signature), 1), np.uint64)
                    for r in range(ROWS):
                        keys = mix(keys * BASE + signature[:, r::ROWS])
                    for i, b, o in zip(np.flatnonzero(some), keys.view(np.int64), odd_sketches(signature).view(np.int64)):
                        bands[i], sketch[i] = b, o
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[first:first + len(sizes)].astype("Int64").array, "n_shingles": sizes,
                    "set_a": sets[0].view(np.int64), "set_b": sets[1].view(np.int64), "bands": bands, "sketch": sketch})

    return docs.select("doc_id", "text").mapInPandas(each, _PRINT_SCHEMA)


def _shingle_table(docs: DataFrame, width: int) -> DataFrame:
    def each(frames):
        for frame in frames:
            for first, hashes, sizes in shingle_sets(frame["text"].tolist(), width):
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[first:first + len(sizes)].array,
                                    "shingles": np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1])})

    return docs.select("doc_id", "text").mapInPandas(each, "doc_id long, shingles array<long>")


def _alike(a: str, b: str, similarity: float) -> Column:
    differing = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i))))
                     for i in range(SKETCH_WORDS)), F.lit(0))
    return differing <= largest_difference(similarity)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) of every linked node: the smallest node it can reach.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest; the links' number never grows and rounds grow with the logarithm of the
    longest path. Every round is written to the shared folder, which cuts its lineage.
    """
    spark = links.sparkSession
    links = session.land(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct(), name)
    while not _flat(links):
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.where("m < a")).where("a <> b").distinct())
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        links = session.land(spark, large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .union(down).where("a <> b").distinct(), name)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _flat(links: DataFrame) -> bool:
    """Whether every node links to one other, which links to none: then that one is the component."""
    ends = links.groupBy("a").agg(F.count("*").alias("n"))
    middles = links.select("b").distinct().join(ends, F.col("b") == F.col("a"), "left_semi")
    return ends.where("n > 1").isEmpty() and middles.isEmpty()


def _index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, where each one's owners begin, and the owners."""
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    known, begins = np.unique(values[order], return_index=True)
    return known, np.append(begins, len(values)), owners[order]


def _links_across(family: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of the classes that stand apart to others, one for each component they reach."""
    apart, others = family[family["apart"]], family[~family["apart"]]
    links = []
    if len(apart) and len(others):
        known, begins, owners = _index(list(others["shingles"]))
        sizes = others["shingles"].map(len).to_numpy()
        reps, component = others["rep"].to_numpy(), others["component"].to_numpy()
        for rep, own, shingles in zip(apart["rep"], apart["component"], apart["shingles"]):
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            at = at[known[at] == shingles]
            counts = begins[at + 1] - begins[at]
            place = np.arange(counts.sum()) + np.repeat(begins[at] - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owners[place], minlength=len(sizes))
            near = np.flatnonzero((100 * shared >= percent * (len(shingles) + sizes - shared)) & (component != own))
            links += [(rep, reps[near[i]]) for i in np.unique(component[near], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"])


def _cells(rows: DataFrame, group: str, *values: str) -> DataFrame:
    """Let the rows of a group that stand apart meet all its rows, in blocks (x, y).

    `rows` holds (group, rep, apart, n_apart, size), the last two being counts of the group.
    """
    left, right = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n_apart", "size"))

    def side(rows: DataFrame, apart: bool) -> DataFrame:
        mine, other = (left, right) if apart else (right, left)
        cells = rows.withColumn("own", F.pmod(F.xxhash64("rep"), mine).cast("int")).withColumn(
            "met", F.explode(F.sequence(F.lit(0), other - 1)))
        return cells.select(group, F.col("own" if apart else "met").alias("x"), F.col("met" if apart else "own").alias("y"),
                            "rep", *values, F.lit(apart).alias("apart"))

    return side(rows.where("apart"), True).union(side(rows, False))


def _sketch_links(shard: pd.DataFrame, most: int) -> pd.DataFrame:
    """Pairs whose sketches differ by at most `most` bits, as few as keep the same classes connected."""
    reps, apart = shard["rep"].to_numpy(), shard["apart"].to_numpy()
    sketches = np.stack(shard["sketch"].to_numpy()).view(np.uint64)
    links = []
    for cell in shard.groupby(["band", "x", "y"]).indices.values():
        others = cell[~apart[cell]]
        known, component = sketches[others], np.arange(len(others))
        for i in cell[apart[cell]]:
            near = np.flatnonzero(np.bitwise_count(known ^ sketches[i]).sum(axis=1) <= most)
            met, at = np.unique(component[near], return_index=True)
            links += [(reps[i], other) for other in reps[others[near[at]]] if other != reps[i]]
            if len(met) > 1:
                component[np.isin(component, met)] = met[0]
    return pd.DataFrame(links, columns=["a", "b"])


def _unlike_first(grouped: DataFrame, pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Candidates (a, b) of those classes whose sketches are unlike that of their group's first one."""
    alike = pairs.select(F.col("a").alias("rep"), F.col("b").alias("center"), F.lit(True).alias("alike"))
    marked = grouped.join(alike, ["rep", "center"], "left").select(
        "band", "rep", (F.col("alike").isNull() & (F.col("rep") != F.col("center"))).alias("apart"))
    sizes = marked.groupBy("band").agg(F.count_if("apart").alias("n_apart"), F.count("*").alias("size")).where(
        "n_apart > 0 and size > 2")
    rows = session.land(sketches.sparkSession, marked.join(sizes, "band").join(sketches, "rep"), "near_duplicate_unlike")
    shards = rows.count() // SHARD_CLASSES + 1
    shard = F.pmod(F.xxhash64("band", "x", "y"), F.lit(shards))
    most = largest_difference(similarity)
    return (_cells(rows, "band", "sketch").groupBy(shard.alias("shard"))
            .applyInPandas(lambda cells: _sketch_links(cells, most), "a long, b long").distinct())


def _across(pairs: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between components of one family, the candidates that `pairs` connect."""
    families = components(pairs, "near_duplicate_families")
    members = families.union(families.select("component", "component").distinct()).toDF("rep", "family")
    placed = members.join(found, F.col("rep") == F.col("node"), "left").select(
        "rep", "family", F.coalesce("component", "rep").alias("component"))
    main = (placed.groupBy("family", "component").agg(F.count("*").alias("n")).groupBy("family")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("most"))
            .where("most < size"))
    split = (placed.join(main, "family").join(sets.withColumnRenamed("doc_id", "rep"), "rep")
             .withColumns({"apart": F.col("component") != F.col("main"), "n_apart": F.col("size") - F.col("most")}))
    cells = _cells(split, "family", "component", "shingles")
    return cells.groupBy("family", "x", "y").applyInPandas(lambda f: _links_across(f, percent), "a long, b long")


def group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents link when their sets of `width`-word shingles share at least `percent` per
    cent of their union. component_id is the smallest doc_id reachable over links, the
    document's own included, and kept marks that document. Texts without words link with
    nothing. Rows that share a doc_id count as one document; a null doc_id gives a null
    component and verdict. Other columns of `docs` play no part.
    """
    spark = docs.sparkSession
    prints = session.land(spark, fingerprint(docs, width), "near_duplicate_prints")
    known = prints.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    reps = session.land(spark, known.join(classes, ["set_a", "set_b"]).where("doc_id = rep")
                        .select("rep", "bands", "sketch").dropDuplicates(["rep", "bands"]), "near_duplicate_classes")
    members = reps.select("rep", F.explode("bands").alias("band"))
    grouped = session.land(spark, members.join(
        members.groupBy("band").agg(F.min("rep").alias("center"), F.max("rep").alias("other"))
        .where("center < other").drop("other"), "band"), "near_duplicate_groups")
    sketches = reps.select("rep", "sketch")
    wanted = grouped.select(F.col("rep").alias("doc_id")).distinct()
    sets = session.land(spark, _shingle_table(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), width)
                        .dropDuplicates(["doc_id", "shingles"]), "near_duplicate_sets")

    def alike(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.alias("p"), F.col("a") == F.col("p.rep"))
                .join(sketches.alias("q"), F.col("b") == F.col("q.rep"))
                .where(_alike("p", "q", percent / 100)).select("a", "b").distinct())

    pairs = session.land(spark, alike(grouped.where("rep <> center").select(
        F.col("rep").alias("a"), F.col("center").alias("b")).distinct()), "near_duplicate_pairs")
    pairs = session.land(spark, pairs.union(_unlike_first(grouped, pairs, sketches, percent / 100)), "near_duplicate_pairs")
    first = session.land(spark, _confirmed(pairs, sets, percent), "near_duplicate_links")
    second = _across(pairs, components(first), sets, percent)
    same_id = known.join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    joined = components(first.union(second))
    copies = same_id.distinct().join(joined, F.col("b") == F.col("node"), "left").groupBy("a").agg(
        F.min(F.coalesce("component", "b")).alias("component"))
    return (prints.select("doc_id", "n_shingles").join(copies, F.col("doc_id") == F.col("a"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return group(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
