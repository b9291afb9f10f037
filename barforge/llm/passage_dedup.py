"""Substring dedup: remove passages that an earlier document already has, by FM-index.

Repeated windows meet in shards by content. A shard keeps the Burrows-Wheeler transform
of its segments in a wavelet matrix of running counts. Backward search then extends every
window of the segments one word at a time to the left; a window's matching statistic is
how far it gets before only its own occurrence is left, and those that reach the whole
window are looked up for the smallest document that has them.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.repeats import Repeats, covered, cut_words, keyed
from barforge.llm.slices import hashed_words
from barforge.llm.suffix_dedup import rank_doubling

WINDOW = 50
ANCHOR = 20


class FMIndex:
    """Counts and finds strings in a text of integers by backward search."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = np.argsort(rank_doubling(text, depth), kind="stable")
        last = text[self.suffixes - 1]
        kinds = int(text.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))])
        self.levels = []
        for bit in range(max(kinds - 1, 1).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 > 0
            before = np.concatenate([[0], np.cumsum(ones)])
            # where each position goes with a 0 in this bit, then where with a 1
            self.levels.append((bit, np.concatenate([np.arange(len(before)) - before, len(ones) - before[-1] + before]).astype(np.int32)))
            last = np.concatenate([last[~ones], last[ones]])
        self.first = self._follow(np.arange(kinds), np.zeros(kinds, np.int64))[0]

    def _follow(self, symbols: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        for bit, goes in self.levels:
            side = ((symbols >> bit) & 1) * (len(goes) // 2)
            ends = [goes[side + e] for e in ends]
        return ends

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the strings with one more symbol in front."""
        start = self.smaller[symbols] - self.first[symbols]
        low, high = self._follow(symbols, low, high)
        return start + low, start + high


def matching_statistics(index: FMIndex, text: np.ndarray, ends: np.ndarray, longest: int):
    """How many symbols before each end occur elsewhere too, up to `longest`, and the last suffix range."""
    length = np.zeros(len(ends), np.int64)
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    live = np.arange(len(ends))
    for step in range(1, longest + 1):
        below, above = index.extend(text[ends[live] - step], low[live], high[live])
        again = above - below > 1
        live = live[again]
        low[live], high[live], length[live] = below[again], above[again], step
    return length, low, high


def earlier_windows(symbols: np.ndarray, begins: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """Whether the window starting at each word also starts in a segment of a smaller document."""
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) + owner
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    text[place] = np.unique(symbols, return_inverse=True)[1] + 1
    documents = np.repeat(ids, sizes + 1)
    index = FMIndex(text, window)
    starts = np.flatnonzero(np.arange(len(symbols)) + window <= begins[1:][owner])
    length, low, high = matching_statistics(index, text, place[starts] + window, window)
    whole = length == window
    starts, low, high = starts[whole], low[whole], high[whole]
    hit = np.zeros(len(symbols), bool)
    if len(starts):
        low, at = np.unique(low, return_inverse=True)
        top = np.zeros(len(low), np.int64)
        top[at] = high
        held = np.append(documents[index.suffixes], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(held, np.stack([low, top], 1).ravel())[::2]
        hit[starts] = least[at] < ids[owner[starts]]
    return hit


def remove_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, **options) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) with `kept` the remaining words joined by blanks.

    A word goes if it lies in a window of `window` words that also starts in a document with
    a smaller doc_id. Windows are those of the input and lie in one document; letter case
    counts. A null text has no words, a null doc_id is the largest, and rows that share a
    doc_id don't remove each other's words. Other columns of `docs` play no part.
    """
    repeats = Repeats(window, anchor, hashed_words, cut_words, earlier_windows, later=True, **options)

    def each(frames):
        for frame in frames:
            out = []
            for text, ranges in zip(frame["text"], frame["ranges"]):
                words = text.encode(errors="surrogatepass").split()
                gone = covered(ranges, len(words))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if ranges is not None else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode(errors="replace")))
            rows = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            rows.insert(0, "doc_id", frame["doc_id"].astype("Int64"))
            yield rows

    cut = keyed(docs).join(repeats.ranges(docs), ["id", "text_hash"], "left").withColumn(
        "doc_id", F.when(F.col("id") < (1 << 63) - 1, F.col("id")))
    return cut.select("doc_id", "text", "ranges").mapInPandas(
        each, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    out = remove_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
