"""Suffix-array dedup: remove every byte of a long string that occurs elsewhere.

Repeated windows meet in shards by content. A shard sorts its suffixes by induction:
the suffixes that start a rise after a fall are sorted first, and one scan of the
buckets in each direction places all others by the order of their successors. Each
bucket is a queue of suffixes that takes whole batches in order. Windows that share
their full length are then neighbours in suffix order.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.repeats import Repeats, bytes_of, covered, cut_bytes, keyed
from barforge.llm.slices import Slices

WINDOW = 400
ANCHOR = 200


def rank_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix of `names` by at least its first `depth` symbols."""
    ranks, step = np.unique(names, return_inverse=True)[1].astype(np.int64), 1
    while step < depth and ranks.max(initial=0) < len(ranks) - 1:
        after = np.zeros(len(ranks), np.int64)
        after[:-step or None] = ranks[step:] + 1 if step < len(ranks) else 0
        ranks = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return ranks


class _Queues:
    """One queue of suffixes for each first symbol."""

    def __init__(self, text: np.ndarray):
        self.text, self.waiting = text, [[] for _ in range(int(text.max()) + 1)]

    def push(self, suffixes: np.ndarray) -> None:
        symbols = self.text[suffixes]
        order = np.argsort(symbols, kind="stable")
        suffixes, symbols = suffixes[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for part in np.split(suffixes, cuts) if len(suffixes) else ():
            self.waiting[self.text[part[0]]].append(part)

    def drain(self, symbol: int, chosen: np.ndarray) -> np.ndarray:
        """All suffixes of a bucket in order, having pushed the chosen predecessors of each."""
        done, batch = [np.zeros(0, np.int64)], np.concatenate([np.zeros(0, np.int64), *self.waiting[symbol]])
        while len(batch):
            done.append(batch)
            before = batch[batch > 0] - 1
            before = before[chosen[before]]
            same = self.text[before] == symbol
            self.push(before[~same])
            batch = before[same]
        return np.concatenate(done)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the seeds: the rising ones after a falling one."""
    order = np.argsort(text[seeds], kind="stable")
    symbols = int(text.max()) + 1
    seeds_of = np.split(seeds[order], np.searchsorted(text[seeds][order], np.arange(1, symbols)))
    up, falls = _Queues(text), []
    for symbol in range(symbols):
        falls.append(up.drain(symbol, ~rising))
        up.push(seeds_of[symbol][seeds_of[symbol] > 0] - 1)
    down, out = _Queues(text), []
    for symbol in range(symbols - 1, -1, -1):
        rises = down.drain(symbol, rising)
        before = falls[symbol][::-1]
        before = before[before > 0] - 1
        down.push(before[rising[before]])
        out += [rises, falls[symbol][::-1]]
    return np.concatenate([*out, [len(text) - 1]])[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least `depth` symbols.

    `text` holds small non-negative integers and ends in its only kind of 0, which also
    separates its parts.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32)))
    change = np.where(step != 0, np.arange(n - 1), n - 1)
    following = np.minimum.accumulate(change[::-1])[::-1]
    rising = np.append(np.append(step, 1)[following] > 0, True)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(seeds):
        return np.argsort(text, kind="stable")
    by_block = _induce(text, rising, seeds)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    by_block = by_block[is_seed[by_block]]
    ends = np.full(n, n)
    ends[seeds[:-1]] = seeds[1:] + 1
    blocks = Slices(text.astype(np.uint64) + np.uint64(1)).hash(by_block, ends[by_block])
    names = np.zeros(n, np.int64)
    names[by_block] = np.cumsum(np.concatenate([[0], blocks[1:] != blocks[:-1]]))
    # seeds are at least two symbols apart, so half as many blocks reach the depth
    return _induce(text, rising, seeds[np.argsort(rank_doubling(names[seeds], depth // 2 + 1), kind="stable")])


def shared_windows(symbols: np.ndarray, begins: np.ndarray, _, window: int) -> np.ndarray:
    """Whether the window starting at each symbol also starts elsewhere in the shard."""
    sizes = np.diff(begins)
    ids = np.searchsorted(np.unique(symbols), symbols)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols)) + owner
    text = np.zeros(len(symbols) + len(sizes), np.uint16)
    text[place] = ids + 1
    starts = np.zeros(len(text), bool)
    starts[place] = np.arange(len(symbols)) + window <= begins[1:][owner]
    order = suffix_order(text, window)
    order = order[starts[order]]
    content = Slices(text.astype(np.uint64) + np.uint64(1)).hash(order, order + window)
    same = content[1:] == content[:-1]
    hit = np.zeros(len(text), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    return hit[place]


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, **options) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with `kept` the remaining bytes of each text.

    A byte goes if it lies in a string of `window` bytes that also starts anywhere else, in
    the same text or another; the first copy goes too. Strings are those of the input, and
    none spans two texts. A null text is empty; a repeated row repeats its strings. Other
    columns of `docs` play no part.
    """
    repeats = Repeats(window, anchor, bytes_of, cut_bytes, shared_windows, later=False, **options)

    def each(frames):
        for frame in frames:
            out = []
            for text, ranges in zip(frame["text"], frame["ranges"]):
                data = text.encode(errors="surrogatepass")
                if ranges is None:
                    out.append((len(data), 0, 0, data))
                else:
                    gone = covered(ranges, len(data))
                    out.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                                np.frombuffer(data, np.uint8)[~gone].tobytes()))
            rows = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            rows.insert(0, "doc_id", frame["doc_id"].astype("Int64"))
            yield rows

    cut = keyed(docs).join(repeats.ranges(docs), ["id", "text_hash"], "left").withColumn(
        "doc_id", F.when(F.col("id") < (1 << 63) - 1, F.col("id")))
    return cut.select("doc_id", "text", "ranges").mapInPandas(
        each, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    out = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
