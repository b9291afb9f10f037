"""Hashes of words and slices of texts, computed for many documents at once with numpy."""

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK_BYTES = 2_000_000

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


class Slices:
    """Hashes any slice of a symbol sequence in constant time from its running sums."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        if len(_powers[0]) <= n:
            for k, base in enumerate((BASE, _INVERSE)):
                _powers[k] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * _powers[0][:n], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def byte_symbols(data: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than blank and control white space."""
    inside = np.concatenate([[False], ~_BLANK[np.frombuffer(data, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def chunks(texts: list[str | None], fold_case: bool = False):
    """(first index, byte strings) of runs of whole texts of about CHUNK_BYTES; null texts are empty."""
    start, size, out = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode(errors="surrogatepass")
        out.append(data.lower() if fold_case else data)
        size += len(data)
        if size >= CHUNK_BYTES:
            yield start, out
            start, size, out = i + 1, 0, []
    if out:
        yield start, out


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and where each text's words begin (one more at the end)."""
    data = b"\n".join(texts)
    starts, ends = word_bounds(data)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Slices(byte_symbols(data)).hash(starts, ends), np.searchsorted(starts, begins)
