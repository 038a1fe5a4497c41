"""SentencePiece encoding with seeded merge-dropout, and decoding.

Works with merge-type (BPE) SentencePiece models.  Every word starts as single
characters; its candidate merges wait on an agenda, best score first, leftmost
among equals.  With dropout, a keyed hash of seed, row, position and merged
piece decides whether a candidate is skipped, so the same text gets another
segmentation under another seed, and the same one when a task is repeated.
Whatever is skipped, the pieces still spell the text.
"""

from __future__ import annotations

import heapq
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.config import ship_by_value
from orderstar.llm.common import mix, pack, read_documents, text_slices, unpacked

DROPOUT = 0.1
AGENDA_FROM = 48  # words of more characters get an agenda of their own, shorter ones share array steps
_SPACE = "▁"  # how a model writes a space
_NEVER = np.int32(2 ** 31 - 1)
_MASK = (1 << 64) - 1


class PieceModel:
    """The tables of a model: pieces, single characters, and which two pieces merge into which."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = len(model)
        pieces = [model.id_to_piece(i) for i in range(size)]
        scores = np.array([model.get_score(i) for i in range(size)])
        plain = {p: i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.size = size
        self.byte = np.zeros(256, np.int32)
        self.spelled = [b""] * size
        for i, p in enumerate(pieces):
            if model.is_byte(i):
                self.byte[int(p[3:5], 16)] = i
                self.spelled[i] = bytes([int(p[3:5], 16)])
            elif p in plain:
                self.spelled[i] = p.replace(_SPACE, " ").encode()
        self.char = {" " if p == _SPACE else p: i for p, i in plain.items() if len(p) == 1}
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        merges = {(plain[p[:k]] << 32) | plain[p[k:]]: i for p, i in plain.items()
                  for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain}
        # an open-addressed table: a pair lies at its hash or a few places further on
        self.slots = 1 << (4 * len(merges) + 1).bit_length()
        self.keys, self.merged = np.full(self.slots, -1, np.int64), np.full(self.slots, -1, np.int32)
        self.reach = 1
        pairs = np.fromiter(merges, np.int64, len(merges))
        for key, home in zip(pairs.tolist(), self._home(pairs).tolist()):
            at = home
            while self.keys[at] >= 0:
                at = (at + 1) % self.slots
            self.keys[at], self.merged[at] = key, merges[key]
            self.reach = max(self.reach, (at - home) % self.slots + 1)

    @classmethod
    def from_tables(cls, tables: dict) -> PieceModel:
        """A model from the attributes of another one, as they travel in a broadcast."""
        model = cls.__new__(cls)
        vars(model).update(tables)
        return model

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - self.slots.bit_length())).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece each pair merges into, or -1."""
        pairs = left.astype(np.int64) << 32 | right
        at = self._home(pairs)
        found = np.where(self.keys[at] == pairs, self.merged[at], np.int32(-1))
        missing = np.flatnonzero((found < 0) & (self.keys[at] >= 0))
        for step in range(1, self.reach):
            if not len(missing):
                break
            near = (at[missing] + step) % self.slots
            hit = self.keys[near] == pairs[missing]
            found[missing[hit]] = self.merged[near[hit]]
            missing = missing[~hit & (self.keys[near] >= 0)]
        return found


def _skipped(key: np.ndarray, start: np.ndarray, piece: np.ndarray, dropout: float) -> np.ndarray:
    """The keyed hash: whether the merge into ``piece`` at ``start`` is skipped."""
    drawn = mix(key + (start.astype(np.uint64) << np.uint64(20)) + piece.astype(np.uint64))
    return (drawn >> np.uint64(11)).astype(np.float64) < dropout * 2.0 ** 53


def _candidates(model: PieceModel, left, right, start, key, dropout) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged piece of each neighbouring pair; rank _NEVER where there is no merge or it is skipped."""
    piece = model.merge(left, right)
    usable = piece >= 0
    if dropout:
        usable[usable] = ~_skipped(key[usable], start[usable], piece[usable], dropout)
    return np.where(usable, model.rank[piece], _NEVER), piece


def _merge_together(model, symbols, at, length, key, dropout) -> None:
    """Merge all words of one length in step, in place; places that are merged away become -1.

    The words lie one after the other.  Each place knows the next and the
    previous one still in use, as in a linked list.
    """
    place = (at[:, None] + np.arange(length)).ravel()
    word, key = symbols[place], key[place]
    after = np.tile(np.arange(1, length + 1), len(at))
    before = after - 2
    rank, piece = np.full(len(word), _NEVER), np.full(len(word), -1, np.int32)

    def propose(lefts: np.ndarray, rights: np.ndarray) -> None:
        rank[lefts], piece[lefts] = _candidates(model, word[lefts], word[rights], place[lefts], key[lefts], dropout)

    lefts = np.flatnonzero(after < length)
    propose(lefts, lefts + 1)
    live, table = np.arange(len(at)) * length, rank.reshape(-1, length)
    while len(live):
        column = (table if len(live) == len(at) else table[live // length]).argmin(axis=1)
        going = rank[live + column] != _NEVER
        live, column = live[going], column[going]
        best = live + column
        gone = live + after[best]
        word[best] = piece[best]
        word[gone], rank[gone], rank[best] = -1, _NEVER, _NEVER
        after[best] = after[gone]
        follows = after[best] < length
        left, right = best[follows], (live + after[best])[follows]
        before[right] = column[follows]
        preceded = before[best] >= 0
        propose(np.concatenate([left, (live + before[best])[preceded]]), np.concatenate([right, best[preceded]]))
    symbols[place] = word


def _merge_alone(model, symbols, begin, end, key, dropout) -> None:
    """Merge one long word with an agenda, in place."""
    word = symbols[begin:end].tolist()
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(lefts: list[int]) -> None:
        lefts = [i for i in lefts if i >= 0 and after[i] < len(word)]
        if not lefts:
            return
        left, right = (np.array([word[x] for x in xs]) for xs in (lefts, [after[i] for i in lefts]))
        rank, piece = _candidates(model, left, right, np.array(lefts) + begin, np.full(len(lefts), key), dropout)
        for i, r, p in zip(lefts, rank.tolist(), piece.tolist()):
            if r != _NEVER:
                heapq.heappush(agenda, (r, i, p, word[i], word[after[i]]))

    propose(list(range(len(word) - 1)))
    while agenda:
        _, i, piece, left, right = heapq.heappop(agenda)
        j = after[i]
        if word[i] != left or j >= len(word) or word[j] != right:
            continue  # one of the halves has been merged elsewhere
        word[i], word[j], after[i] = piece, -1, after[j]
        if after[j] < len(word):
            before[after[j]] = i
        propose([before[i], i])
    symbols[begin:end] = word


def encode_texts(model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and where each text's ids begin."""
    joined = "".join(" " + t if t else "" for t in texts)
    first = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.flatnonzero(np.bincount(codes)) if len(codes) else np.zeros(0, int)
    table = np.zeros(int(seen[-1]) + 1 if len(seen) else 1, np.int32)
    # a character without a piece of its own stays apart and is spelled in bytes at the end
    table[seen] = [model.char.get(chr(c), model.size + k) for k, c in enumerate(seen)]
    symbols = table[codes]
    space = codes == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[first[:-1][np.diff(first) > 0]] = True
    begin = np.flatnonzero(begins)
    length = np.diff(np.append(begin, len(codes)))
    key = np.repeat(keys, np.diff(first))
    # positions count from the start of the text, so neighbours in the batch change nothing
    key = key - (np.repeat(first[:-1], np.diff(first)).astype(np.uint64) << np.uint64(20))
    by_length = np.argsort(length, kind="stable")
    cuts = np.searchsorted(length[by_length], np.arange(2, AGENDA_FROM + 2))
    for n, lo, hi in zip(range(2, AGENDA_FROM + 1), cuts[:-1], cuts[1:]):
        for a in range(lo, hi, 1 << 15):
            _merge_together(model, symbols, begin[by_length[a:min(a + (1 << 15), hi)]], n, key, dropout)
    for w in by_length[cuts[-1]:]:
        _merge_alone(model, symbols, begin[w], begin[w] + length[w], key[begin[w]], dropout)

    spelled = [model.byte[list(chr(c).encode("utf-8", "surrogatepass"))] for c in seen]
    alone = np.flatnonzero(symbols >= model.size)
    width = (symbols >= 0).astype(np.int64)
    width[alone] = [len(spelled[s - model.size]) for s in symbols[alone]]
    ends = np.concatenate([[0], np.cumsum(width)])
    ids = np.repeat(symbols, width)
    for i in alone:
        ids[ends[i]:ends[i + 1]] = spelled[symbols[i] - model.size]
    return ids, ends[first]


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``pieces``: the piece ids of ``text``; a column of that name is replaced.

    ``dropout`` is the share of merges skipped, 0 for the model's own
    segmentation.  A null text has null pieces, an empty one none.  A literal
    U+2581 is spelled in bytes, as its piece stands for a space.  Equal rows
    get equal pieces.  The model file is read once, on the driver.
    """
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(vars(PieceModel(model_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.from_tables(shared.value)
        for piece in text_slices(batches, limit=1 << 20):
            column = piece.column("text")
            keys = mix(piece.column("key").to_numpy().view(np.uint64))
            ids, first = encode_texts(model, [t or "" for t in column.to_pylist()], keys, dropout)
            pieces = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()),
                                              mask=column.is_null())
            yield piece.drop_columns(["key"]).append_column("pieces", pieces)

    first = docs.columns[0]
    packed = pack(docs, "text")
    found = (packed.withColumn("key", F.xxhash64(F.lit(seed), "text" if first == "text" else f"row.`{first}`"))
             .mapInArrow(encode, T.StructType([*packed.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])))
    return found.select(*unpacked(docs, "text"), "pieces")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text its ``pieces`` spell; a column of that name is replaced."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_path).spelled)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.array(shared.value, object)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [None if ids is None else b"".join(spelled[ids])[1:].decode("utf-8", "surrogatepass")
                         for ids in (x.values.to_numpy() if x.is_valid else None for x in piece.column("pieces"))]
                yield piece.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def default_model() -> str:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids, with a check that they spell its text."""
    model_path = model_path or default_model()
    docs = read_documents(spark, folder).select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model_path), model_path).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


ship_by_value(sys.modules[__name__])
