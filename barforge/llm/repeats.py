"""Windows that repeat across a corpus, brought together by content.

Every window of a fixed length has one anchor, the sub-slice of smallest hash inside
it, and equal windows have equal anchors at equal offsets. Neighbouring windows mostly
share an anchor, so a text is a short list of runs, and two windows can only be equal
if their runs' anchors are. Runs with the same whole content form one class. The first
and the last copy of each class go as segments to the shard that their anchor names,
and an index of that shard tells which windows the segments share; what holds for the
last copy holds for all copies after the first.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge import session
from barforge.llm.slices import BASE, Slices, byte_symbols, chunks, hashed_words, mix, word_bounds

SHARD_SYMBOLS = 1_000_000
# An anchor with more classes than this would make its shard too large; see `_crowded`.
CROWD = 1_000
SEGMENT = "anchor long, content long, copies long, least long, id long"


def join_uneven(rows: DataFrame, keyed: DataFrame, on: list[str]) -> DataFrame:
    """Join stored `rows` to `keyed`, one row a key, whose `n` says how many of the rows have that key.

    One key may hold a third of the rows. Fewer than 1,000 keys can hold over a thousandth
    of them each, so those keys are broadcast and their rows stay where they are.
    """
    common = F.col("n") > rows.count() / 1_000
    few = F.broadcast(keyed.where(common))
    rest = rows.join(few.select(*on), on, "left_anti").join(keyed.where(~common), on)
    return rows.join(few, on).unionByName(rest)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every `width` neighbours, from running minima of blocks of that width."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:len(x)] = x
    rows = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(x) - width + 1], ahead[width - 1:len(x)])


def runs(symbols: np.ndarray, begins: np.ndarray, window: int, anchor: int):
    """Runs of windows with one anchor: (text, start in text, windows, anchor hash, content hash)."""
    n = len(symbols)
    if n < window:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    slices = Slices(symbols)
    at = np.arange(n - anchor + 1)
    grams = slices.hash(at, at + anchor)
    least = _sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), window - anchor + 1)
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.flatnonzero(at[:n - window + 1] + window <= begins[1:][owner[:n - window + 1]])
    anchors = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(anchors) != 0)])[:len(place)])
    starts, counts = place[new], np.diff(np.append(new, len(place)))
    return (owner[starts], starts - begins[owner[starts]], counts, grams[anchors[new]],
            slices.hash(starts, starts + counts + window - 1))


def bytes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte as a symbol, and where each text begins."""
    return byte_symbols(b"".join(texts)), np.cumsum([0] + [len(t) for t in texts])


def cut_bytes(text: bytes, starts, ends) -> list[bytes]:
    return [text[a:b] for a, b in zip(starts, ends)]


def cut_words(text: bytes, starts, ends) -> list[bytes]:
    first, last = word_bounds(text)
    return [text[first[a]:last[b - 1]] for a, b in zip(starts, ends)]


@dataclass(frozen=True)
class Repeats:
    """What repeats: `window` symbols of a text, bytes or words, found by anchors of `anchor` symbols.

    `index` gets a shard's segments (their symbols, where each begins and its document)
    and says for every symbol whether a window that another segment has starts there; with
    `later` only windows that a smaller doc_id has count.
    """

    window: int
    anchor: int
    symbols: Callable
    cut: Callable
    index: Callable
    later: bool
    crowd: int = CROWD

    def ranges(self, docs: DataFrame) -> DataFrame:
        """(id, text_hash, ranges): the covered symbols of every text with repeats, as `keyed` names them."""
        spark = docs.sparkSession
        texts = keyed(docs)
        found = session.land(spark, texts.mapInPandas(
            self._runs, "id long, text_hash long, start int, windows int, anchor long, content long"), "repeat_runs")
        often = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
        shared = session.land(spark, join_uneven(found, often, ["anchor"]).drop("n"), "repeat_shared")
        run = F.struct("id", "text_hash", "start", "windows")
        classes = session.land(spark, shared.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(run).alias("first"), F.max(run).alias("last")), "repeat_classes")
        kinds = classes.groupBy("anchor").agg(F.count("*").alias("n"))
        ends = F.when(F.col("copies") > 1, F.array("first", "last")).otherwise(F.array("first"))
        wanted = (join_uneven(classes, kinds, ["anchor"]).withColumn("end", F.explode(ends))
                  .groupBy("end.id", "end.text_hash").agg(F.collect_list(F.struct(
                      "anchor", "content", "copies", F.col("first.id").alias("least"), F.col("n").alias("kinds"),
                      "end.start", "end.windows")).alias("wanted")))
        segments = session.land(spark, texts.join(wanted, ["id", "text_hash"]).mapInPandas(
            self._segments, f"{SEGMENT}, kinds long, data binary"), "repeat_segments")
        part, later = F.struct("from", "to"), F.col("id") > F.col("least")
        common = session.land(spark, self._indexed(segments.where(F.col("kinds") <= self.crowd)).union(
            self._crowded(segments.where(F.col("kinds") > self.crowd))).groupBy("anchor", "content").agg(
                F.max("copies").alias("n"), F.max("least").alias("least"),
                F.collect_set(F.when(~later, part)).alias("in_first"), F.collect_set(F.when(later, part)).alias("in_later")),
            "repeat_common")
        return (join_uneven(shared, common, ["anchor", "content"])
                .select("id", "text_hash", "start", F.explode(F.when(later, F.col("in_later")).otherwise(F.col("in_first"))).alias("p"))
                .groupBy("id", "text_hash").agg(F.collect_list(F.struct(
                    (F.col("start") + F.col("p.from")).alias("from"),
                    (F.col("start") + F.col("p.to") + self.window - 1).alias("to"))).alias("ranges")))

    def _runs(self, frames):
        for frame in frames:
            for first, texts in chunks(frame["text"].tolist()):
                owner, start, windows, anchor, content = runs(*self.symbols(texts), self.window, self.anchor)
                yield pd.DataFrame({
                    "id": frame["id"].to_numpy()[first + owner], "text_hash": frame["text_hash"].to_numpy()[first + owner],
                    "start": start, "windows": windows, "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    def _segments(self, frames):
        for frame in frames:
            out = []
            for i, text, wanted in zip(frame["id"], frame["text"], frame["wanted"]):
                starts = [w["start"] for w in wanted]
                ends = [w["start"] + w["windows"] + self.window - 1 for w in wanted]
                parts = self.cut(text.encode(errors="surrogatepass"), starts, ends)
                out += [(w["anchor"], w["content"], w["copies"], w["least"], i, w["kinds"], part) for w, part in zip(wanted, parts)]
            yield pd.DataFrame(out, columns=["anchor", "content", "copies", "least", "id", "kinds", "data"])

    def _indexed(self, segments: DataFrame) -> DataFrame:
        """Window offsets that segments of one shard share; shards are cut to a size, not a number."""
        size = segments.agg(F.sum(F.length("data"))).first()[0] or 0

        def each(frame: pd.DataFrame) -> pd.DataFrame:
            symbols, begins = self.symbols(list(frame["data"]))
            hit = np.flatnonzero(np.diff(np.concatenate([[0], self.index(
                symbols, begins, frame["id"].to_numpy(), self.window).astype(np.int8), [0]])))
            owner = np.searchsorted(begins, hit[::2], "right") - 1
            return frame[["anchor", "content", "copies", "least", "id"]].iloc[owner].assign(
                **{"from": hit[::2] - begins[owner], "to": hit[1::2] - begins[owner]})

        shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_SYMBOLS + 1))
        return segments.groupBy(shard.alias("shard")).applyInPandas(each, f"{SEGMENT}, from int, to int")

    def _crowded(self, segments: DataFrame) -> DataFrame:
        """The same for anchors with very many classes: their windows meet by hash, one group a window."""
        def each(frames):
            for frame in frames:
                for row in frame.itertuples():
                    symbols, _ = self.symbols([row.data])
                    at = np.arange(len(symbols) - self.window + 1)
                    a, b = (Slices(x).hash(at, at + self.window).view(np.int64) for x in (symbols, mix(symbols ^ BASE)))
                    yield pd.DataFrame({"a": a, "b": b, "anchor": row.anchor, "content": row.content, "copies": row.copies,
                                        "least": row.least, "id": row.id, "from": at})

        windows = segments.mapInPandas(each, f"a long, b long, {SEGMENT}, from int")
        met = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("id").alias("lowest")).where("n > 1")
        hit = windows.join(met, ["a", "b"])
        return (hit.where("lowest < id") if self.later else hit).select(
            "anchor", "content", "copies", "least", "id", "from", (F.col("from") + 1).alias("to"))


def keyed(docs: DataFrame) -> DataFrame:
    """(id, text_hash, text): a null doc_id counts as the largest, and rows are told apart by text too."""
    return docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                       F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))


def covered(ranges, size: int) -> np.ndarray:
    """Mark the symbols inside any of the ranges; None marks nothing."""
    change = np.zeros(size + 1, np.int32)
    if ranges is not None:
        bounds = np.array([(r["from"], r["to"]) for r in ranges]).reshape(-1, 2)
        np.add.at(change, bounds[:, 0], 1)
        np.add.at(change, bounds[:, 1], -1)
    return np.cumsum(change[:-1]) > 0
