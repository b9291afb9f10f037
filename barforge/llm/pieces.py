"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts split into words that no piece crosses. New words of equal length advance
together, one character at a time: hashes of the substrings that end there probe the
sorted piece keys, and the best-scoring piece of each is kept with its length.
"""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.slices import BASE, mix

SPACE = "▁"
OWN_SPACE = "\ud800"  # stands for a SPACE character of the text itself; valid text has no lone surrogate
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
CHUNK_CHARS = 2_000_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """A SentencePiece model's pieces, scores and byte pieces; small enough to ship with each task."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                       else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.byte_ids = {self.pieces[i][0]: i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if self.pieces[i] and not model.is_byte(i)]
        texts = [model.id_to_piece(i) for i in plain]
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        if any(SPACE in t.lstrip(SPACE) for t in texts):
            raise ValueError("the model has pieces that span words")
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():  # merge ranks, not log-probabilities: estimate those by Zipf's law
            scores = -np.log(2.0 - scores) - np.log(np.log(len(scores) + 2.0))
        self.lengths = dict(zip(plain, map(len, texts)))
        self.longest = max(map(len, texts))
        keys = np.array([_hash_rows(_codes([t]))[0, -1] + np.uint64(len(t)) for t in texts])
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array(plain)[order], scores[order]
        self.starts = np.zeros(1 << 20, bool)  # which leading bits any key has: most substrings are no piece
        self.starts[self.keys >> np.uint64(44)] = True
        self.unknown_score = scores.min() - UNKNOWN_PENALTY


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row each."""
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, np.uint32).reshape(len(words), -1)


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    """Hash of every row's prefix, the empty one first."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    mixed = mix(codes.astype(np.uint64))
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * BASE + mixed[:, j]
    return out


def _best_pieces(vocabulary: Vocabulary, words: list[str]) -> list[tuple[int, ...]]:
    """Piece ids of equally long words along each one's best path.

    Of equal paths the one with the longer last piece wins. A character without a piece
    costs more than any piece and becomes its UTF-8 bytes.
    """
    n, length = len(words), len(words[0])
    hashes = _hash_rows(_codes(words))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(vocabulary.longest, BASE)]))
    best = np.zeros((n, length + 1))
    size, piece = np.zeros((2, n, length + 1), np.int32)
    rows = np.arange(n)
    for end in range(1, length + 1):
        sizes = np.arange(min(end, vocabulary.longest), 0, -1)
        keys = hashes[:, [end]] - hashes[:, end - sizes] * powers[sizes] + sizes.astype(np.uint64)
        known = vocabulary.starts[keys >> np.uint64(44)]
        at = np.zeros(keys.shape, np.int64)
        at[known] = np.minimum(np.searchsorted(vocabulary.keys, keys[known]), len(vocabulary.keys) - 1)
        known &= vocabulary.keys[at] == keys
        gained = np.where(known, vocabulary.scores[at], -np.inf)
        gained[:, -1] = np.where(known[:, -1], gained[:, -1], vocabulary.unknown_score)
        total = best[:, end - sizes] + gained
        pick = total.argmax(axis=1)
        best[:, end] = total[rows, pick]
        size[:, end] = sizes[pick]
        piece[:, end] = np.where(known[rows, pick], vocabulary.ids[at[rows, pick]], -1)
    path, pieces, ends = np.zeros((n, length), np.int32), np.zeros(n, np.int32), np.full(n, length)
    for column in range(length - 1, -1, -1):
        if not ends.any():
            break
        path[:, column] = piece[rows, ends]
        pieces += ends > 0
        ends -= size[rows, ends]
    plain = (path >= 0).all(axis=1).tolist()
    return [tuple(ids[length - k:]) if ok else _with_bytes(vocabulary, word, ids[length - k:])
            for word, ids, k, ok in zip(words, path.tolist(), pieces.tolist(), plain)]


def _with_bytes(vocabulary: Vocabulary, word: str, ids: list[int]) -> tuple[int, ...]:
    """The path with each unknown character, marked -1, as its bytes."""
    out, at = [], 0
    for i in ids:
        if i < 0:
            char = word[at].replace(OWN_SPACE, SPACE).encode(errors="replace")
            out.extend(vocabulary.byte_ids[b] for b in char)
        else:
            out.append(i)
        at += 1 if i < 0 else vocabulary.lengths[i]
    return tuple(out)


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [_WORDS.findall(f" {t}".replace(SPACE, OWN_SPACE).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        by_length: dict[int, list[str]] = {}
        for word in set(chain.from_iterable(split)).difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, CHUNK_CHARS // 8 // length)
            for i in range(0, len(words), step):
                self.known.update(zip(words[i:i + step], _best_pieces(self.vocabulary, words[i:i + step])))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]


def decode_ids(pieces: list[bytes], ids) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    return b"".join(map(pieces.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


def _chunks(texts: list[str]):
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text: adds `tokens` and `exact`, whether decoding gives the text back.

    A null or empty text has no tokens. Columns of those names in `docs` are replaced, and
    every other column stays. Paths score by the pieces' log-probabilities; for a model that
    only ranks its pieces, those follow from the ranks by Zipf's law, so its ids are valid
    but may split a word otherwise than replaying its merges would. `model` is read on the
    driver.
    """
    others = [c for c in docs.columns if c not in ("tokens", "exact")]
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def each(batches):
        encoder = Encoder(vocabulary.value)
        pieces = encoder.vocabulary.pieces
        for batch in batches:
            lengths, flat, exact = [0], [], []
            for texts in _chunks([t or "" for t in batch.column("text").to_pylist()]):
                ids = encoder.encode(texts)
                exact += [decode_ids(pieces, x) == t for x, t in zip(ids, texts)]
                lengths += map(len, ids)
                flat.append(np.fromiter(chain.from_iterable(ids), np.int32))
            tokens = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()),
                                              pa.array(np.concatenate([*flat, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), tokens, pa.array(exact, pa.bool_())],
                                             names=[*others, "tokens", "exact"])

    chosen = docs.select(*others)
    return chosen.mapInArrow(each, chosen.withColumns({
        "tokens": F.array().cast("array<int>"), "exact": F.lit(True)}).schema)


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """Add `decoded`, the text of each row's `tokens`; null tokens give null."""
    pieces = tokens.sparkSession.sparkContext.broadcast(Vocabulary(model).pieces)
    text = F.pandas_udf(lambda ids: ids.map(lambda x: None if x is None else decode_ids(pieces.value, x)), "string")
    return tokens.withColumn("decoded", text("tokens"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, model or default_model()).select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "exact")
