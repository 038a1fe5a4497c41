"""Token ids in binary files whose tokens can be read one by one: directly addressable codes.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk
of every id, the next level the second chunk of those ids that need one, and
so on.  A bitmap beside each level says which ids go on, and a directory of
counts over the bitmap says where: the rank of an id's bit is its place on the
next level.  So most ids take one or two bytes, and any of them is found
without decoding its neighbours.

A file also lists its documents: their ids, and where their tokens begin.
"""

from __future__ import annotations

import os
import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.config import new_work_dir, ship_by_value
from orderstar.llm.common import read_documents, text_slices, worker_memory
from orderstar.sources.tables import materialize

END_ID = 2
FILE_TOKENS = 1 << 22     # a file is closed when it holds so many tokens
RANK_BITS = 512           # bits between two entries of a rank directory
KNOWN_WORDS = 1 << 20     # distinct words a worker remembers
MAGIC = b"DACTOKEN"
_HEADER = "<8s6q"  # magic, range, number in it, documents, those without an id, tokens, levels


class Level:
    """One level of chunks: ``more`` has a bit for each chunk, set if the id goes on; ``ranks`` counts the bits before."""

    def __init__(self, chunks: np.ndarray, more: np.ndarray, ranks: np.ndarray):
        self.chunks, self.more, self.ranks = chunks, more, ranks

    def rank(self, place: int) -> int:
        """How many of the first ``place`` ids go on."""
        block = place // RANK_BITS
        first, last = block * RANK_BITS // 8, place // 8
        inside = int(np.bitwise_count(self.more[first:last]).sum())
        if place % 8:
            inside += (int(self.more[last]) & (1 << place % 8) - 1).bit_count()
        return int(self.ranks[block]) + inside


class DirectCodes:
    """A sequence of ids from 0 to 2**32 - 1, with random access."""

    def __init__(self, levels: list[Level], length: int):
        self.levels, self.length = levels, length

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            filled = np.bitwise_count(np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))).reshape(-1, RANK_BITS // 8).sum(axis=1)
            levels.append(Level(rest.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(filled)]).astype(np.int64)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels, len(ids))

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for i, level in enumerate(self.levels):
            value |= int(level.chunks[place]) << 8 * i
            if not level.more[place // 8] >> place % 8 & 1:
                break
            place = level.rank(place)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (exclusive)."""
        out = np.zeros(stop - start, np.uint32)
        at = np.arange(stop - start)
        for i, level in enumerate(self.levels):
            if start >= stop:
                break
            out[at] |= level.chunks[start:stop].astype(np.uint32) << np.uint32(8 * i)
            bits = np.unpackbits(level.more[start // 8:(stop + 7) // 8], bitorder="little")
            at = at[bits[start % 8:start % 8 + stop - start].astype(bool)]
            start = level.rank(start)
            stop = start + len(at)
        return out


class TokenFile:
    """The documents of one file and their tokens, over its bytes or a memory map of it."""

    def __init__(self, data):
        magic, self.range, self.number, documents, self.without_id, tokens, levels = struct.unpack_from(_HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._at, self._data = struct.calcsize(_HEADER), data
        self._ids = self._take(np.int64, documents)
        self.starts = self._take(np.int64, documents + 1)
        found, length = [], tokens
        for _ in range(levels):
            chunks = self._take(np.uint8, length)
            more = self._take(np.uint8, -(-length // 8))
            ranks = self._take(np.int64, -(-length // RANK_BITS) + 1)
            found.append(Level(chunks, more, ranks))
            length = int(ranks[-1])
        self.tokens = DirectCodes(found, tokens)

    def _take(self, dtype, n: int) -> np.ndarray:
        part = np.frombuffer(self._data, dtype, n, self._at)
        self._at += -(-part.nbytes // 8) * 8
        return part

    def __len__(self) -> int:
        return len(self._ids)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.without_id else int(self._ids[i])

    def document(self, i: int) -> np.ndarray:
        """The token ids of the file's document ``i``."""
        return self.tokens.read(int(self.starts[i]), int(self.starts[i + 1]))


def file_bytes(range_no: int, number: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A token file; documents without an id come first."""
    codes = DirectCodes.encode(ids)
    parts = [np.array([i or 0 for i in doc_ids], np.int64), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
    for level in codes.levels:
        parts += [level.chunks, level.more, level.ranks]
    head = struct.pack(_HEADER, MAGIC, range_no, number, len(doc_ids), sum(i is None for i in doc_ids), len(ids), len(codes.levels))
    return head + b"".join(p.tobytes() + bytes(-p.nbytes % 8) for p in parts)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    That gives the ids of the whole text with a tokenizer that drops white
    space and never joins characters across it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.number = defaultdict(count().__next__)
        self.ids, self.begin, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        words, ends = [], [0]
        for text in texts:
            words += map(self.number.__getitem__, text.replace("\n", " ").split(" "))
            ends.append(len(words))
        new = list(islice(reversed(self.number), len(self.number) - len(self.begin)))[::-1]
        if new:
            # as words of one text, which is cheaper than as many texts
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids, length = np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, ids])
        words = np.array(words, np.int64)
        length = self.length[words]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.begin[words] - before[:-1], length) + np.arange(before[-1])]
        return ids, np.diff(before[ends])


def whole_texts(tokenizer: Tokenizer) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes whole texts, for tokenizers to which white space matters."""
    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, by_word: bool = False, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Write ``docs`` (doc_id, text) as token files into the new folder ``path``, in ascending ``doc_id`` order.

    ``end_id`` follows every document.  ``by_word`` (see ``WordEncoder``) is
    much faster and right only for tokenizers that drop white space.  A null text is
    empty, so it has only its end.  Rows without an id come first; rows that
    share one are ordered by their text.  A document is never split, so a
    very long one makes its file longer.  An empty table gives no files.

    Spark writes the files itself, one row each, so that they appear in any
    storage it reaches and only when their task succeeded.  One line feed
    follows the last byte.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        memory, made_for = worker_memory(), (by_word, shared.value)
        if memory.get("encoder_of") != made_for:
            memory["encoder"] = (WordEncoder if by_word else whole_texts)(Tokenizer.from_str(shared.value))
            memory["encoder_of"] = made_for
        encoder = memory["encoder"]
        number, doc_ids, lengths, held = 0, [], [], []

        def close() -> pa.RecordBatch:
            data = file_bytes(TaskContext.get().partitionId(), number, doc_ids, lengths, np.concatenate(held))
            return pa.record_batch({"file": pa.array([data], pa.binary())})

        for piece in text_slices(batches, limit=min(1 << 20, 4 * file_tokens)):
            ids, length = encoder([t or "" for t in piece.column("text").to_pylist()])
            held.append(np.insert(ids, np.cumsum(length), end_id))
            doc_ids += piece.column("doc_id").to_pylist()
            lengths += (length + 1).tolist()
            if sum(map(len, held)) >= file_tokens:
                yield close()
                number, doc_ids, lengths, held = number + 1, [], [], []
        if doc_ids:
            yield close()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     # the last key also divides the copies of one row
     .repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
     .mapInArrow(encode, "file binary").select(F.col("file").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files of ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it, in all files.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                file = TokenFile(data.as_buffer())
                n = len(file)
                yield pa.record_batch({
                    "range": np.full(n, file.range), "number": np.full(n, file.number),
                    "doc_id": pa.array([file.doc_id(i) for i in range(n)], pa.int64()), "inside": file.starts[:-1],
                    "n_tokens": np.diff(file.starts),
                    "ids_crc32": [zlib.crc32(file.document(i).astype("<u4").tobytes()) for i in range(n)]})

    found = materialize(
        spark.read.format("binaryFile").load(path).select("content")
        .mapInArrow(documents, "range bigint, number bigint, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"),
        "token-documents")
    # files are placed within their range, and the ranges among each other
    files = found.groupBy("range", "number").agg(F.sum("n_tokens").alias("n"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy("number")) - F.col("n")
    ranges = files.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    places = files.withColumn("first", inside).join(ranges, "range").select("range", "number", F.col("first") + F.col("before"))
    return (found.join(places.toDF("range", "number", "first"), ["range", "number"])
            .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token files written from the whole table and read back."""
    path = f"{new_work_dir(spark, 'token-files')}/files"
    write_token_files(read_documents(spark, folder), path,
                      tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)
    return read_token_files(spark, path)


ship_by_value(sys.modules[__name__])
