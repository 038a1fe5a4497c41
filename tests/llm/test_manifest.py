"""The manifest against a plain tree, whatever the size of its blocks."""

import hashlib
import random
import zlib

import pytest

from orderstar.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree int, node string, root string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(nodes):
    """The root of a list of nodes, and the siblings of each node from below."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, below = ([_h(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in below[i]] for run in runs])
    return nodes[0], proofs


def _plain(rows):
    sources = {}
    for doc_id, text, lang, source, n_chars in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, source, lang, n_chars, text), text, lang, n_chars))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([r[2] for r in sorted(sources[s])]) for s in names}
    root, upper = _tree([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper):
        for (has_id, doc_id, leaf, text, lang, n_chars), proof in zip(sorted(sources[s]), trees[s][1]):
            siblings = proof + above
            doc_id = doc_id if has_id else None
            node = leaf
            if has_id and zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                node = _leaf(doc_id, s, lang, n_chars, "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
            for left, right in siblings:
                node = _h(*left, node, *right)
            out.append((doc_id, leaf, trees[s][0], root, _h(*[x for pair in siblings for side in pair for x in side]), node, node == root))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, small ones, a null source, a lone row, missing values, repeated rows."""
    rng = random.Random(11)
    sources = ["big"] * 300 + ["b", "é", "B", None] * 10 + ["alone"]
    out = [(i, rng.choice(["Some Text", "plain", "", None, "Ünï Code", "x" * 5000]), rng.choice(["en", None]), s, rng.choice([i, None]))
           for i, s in enumerate(rng.sample(sources, len(sources)))]
    return [*out, *out[:3], (None, "No Id", None, "big", 5), (7, "same id", "en", "big", 7)]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_the_plain_tree(spark, rows, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    frame = spark.createDataFrame([(*r, 1, "n", "r") for r in rows], SCHEMA).repartition(4)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _plain(rows)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_tiny_tables_keep_their_columns(spark, rows, n):
    frame = spark.createDataFrame([(*r, 1, "n", "r") for r in rows[:n]], SCHEMA)
    leaves = frame.withColumn("leaf", manifest.leaf_digest(*manifest.LEAF_COLUMNS))
    got = manifest.with_witnesses(leaves)
    assert set(got.columns) == {*frame.columns, "leaf", "subroot", "witness"}
    checked = got.select("doc_id", "tree", "node", "root", manifest.fold("leaf").alias("folded")).collect()
    assert len(checked) == n and all(r.folded == r.root and (r.tree, r.node) == (1, "n") for r in checked)
