"""Token files: exact round trips, random access, and ids equal to those of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderstar.llm import token_files as tf

SCHEMA = "doc_id bigint, text string, file string, range int"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _odd_texts(n):
    """Made-up texts of words, marks, white space of all kinds and combining characters."""
    rng = random.Random(5)
    parts = ["it's", "Hello", "WORLD", "été", "é", "́", "ΣΑΣ", "İ", "ß", "12,5", " ", "\t", "\n", "\r\n", "\v", "\x1c", "\x85",
             " ", "　", "​", "日本語", "👩‍👩‍👧", "<|endoftext|>", "<|end", "oftext|>", "...", "'", "s", "a" * 300, "\0", "한", "하"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_words_give_the_ids_of_whole_texts(model, monkeypatch):
    monkeypatch.setattr(tf, "KNOWN_WORDS", 300)
    tokenizer, texts = Tokenizer.from_file(model), _odd_texts(1500)
    encoder, whole = tf.WordEncoder(tokenizer), tf.whole_texts(tokenizer)
    for lo in range(0, len(texts), 100):
        (a, n), (b, m) = encoder(texts[lo:lo + 100]), whole(texts[lo:lo + 100])
        assert n.tolist() == m.tolist() and a.tolist() == b.tolist()


@pytest.mark.parametrize("largest", [1, 255, 256, 49407, (1 << 32) - 1])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_codes_read_back_anywhere(largest, n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, largest, n, endpoint=True) >> rng.integers(0, 32, n)).astype(np.uint32)
    file = tf.TokenFile(tf.file_bytes(3, 4, [None, 8], [n // 3, n - n // 3], ids) + b"\n")
    codes = file.tokens
    assert (file.range, file.number, file.doc_id(0), file.doc_id(1), len(codes)) == (3, 4, None, 8, n)
    assert np.concatenate([file.document(0), file.document(1)]).tolist() == ids.tolist()
    for i in rng.integers(0, n, 60) if n else ():
        j = int(rng.integers(i, n))
        assert codes[int(i)] == ids[i] and codes.read(int(i), j).tolist() == ids[i:j].tolist()
    with pytest.raises(IndexError):
        codes[n]


@pytest.mark.parametrize("by_word", [True, False])
def test_documents_come_back_in_order(spark, tmp_path, model, by_word):
    rng = random.Random(2)
    rows = [(i * 3 - 100, t) for i, t in enumerate(_odd_texts(200))]
    rows += [(1000, None), (1001, ""), (1002, "long words " * 30000), (None, "no id"), (None, None), (5, "same id"), (5, "again"), (5, "again")]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    tf.write_token_files(frame, f"{tmp_path}/files", model, by_word, file_tokens=1000)
    got = tf.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    tokenizer, want = Tokenizer.from_file(model), []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], key=str) == sorted(want, key=str)
    assert [r.doc_id for r in got] == sorted([r[0] for r in rows], key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert len(os.listdir(f"{tmp_path}/files")) > 10


def test_no_documents(spark, tmp_path, model):
    tf.write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/files", model)
    assert tf.read_token_files(spark, f"{tmp_path}/files").count() == 0
