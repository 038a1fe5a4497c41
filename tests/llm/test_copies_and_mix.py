"""Exact copies, near copies, passages and source mixing against plain readings of their rules."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderstar.llm import exact_dedup, language, mixing, ngram_join, pieces

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, edited copies, exact copies, a shared passage, odd ones."""
    rng = random.Random(4)
    base = [_words(rng, rng.randrange(60, 200)) for _ in range(25)]
    passage = _words(rng, 70)
    rows = [" ".join(w) for w in base]
    for w in base[:12]:
        for edits in (1, 3, 8):
            copy = list(w)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0], rows[1], "", None, " \n\t", "one two", "One two", "same " * 3000, "é É"]
    rows += [" ".join(_words(rng, 80) + passage + _words(rng, 80)) for _ in range(4)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 4}" if i % 7 else None, 0) for i, t in texts.items()], SCHEMA)


def _shingles(text, n=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_largest_id_of_each_text_stays(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_dedup.copy_groups(docs, keep="largest").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert {r.keep_id for r in exact_dedup.copy_groups(docs).collect()} == {min(g) for g in groups.values()}
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_links_equal_all_pairs(docs, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
              for i in sets}
    label, changed = {i: i for i in sets}, True
    while changed:
        new = {i: min([label[i], *(label[j] for j in linked[i])]) for i in sets}
        label, changed = new, new != label
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.similar_texts(docs).collect()}
    assert got == {i: (label[i], len(linked[i])) for i in sets}
    assert any(len(g) > 1 for g in linked.values())
    kept = {r.doc_id for r in ngram_join.drop_near_copies(docs).collect()}
    assert kept == set(label.values())


def test_large_leaves_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.similar_texts(docs).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    assert {tuple(r) for r in ngram_join.similar_texts(docs).collect()} == whole


def test_mix_meets_targets(docs, texts):
    size = {i: len((t or "").split()) for i, t in texts.items()}
    rows = mixing.mix_sources(docs, shards=4).collect()
    assert {r.doc_id: r["size"] for r in rows} == size
    source = {i: f"s{i % 4}" if i % 7 else None for i in texts}
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        total[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r["size"] and r.taken == sum(d.words for d in r.draws)
        assert len({(d.shard, d.repeat) for d in r.draws}) == len(r.draws)
    # weights 5, 2, 1, 5, 2 in code point order, null last; shares above 3 times a size are shared again
    weight, want, open_ = dict(zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2])), {}, set(total)
    while True:
        level = (sum(total.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * total[s]}
        if not over:
            break
        want |= {s: 3 * total[s] for s in over}
        open_ -= over
    want |= {s: weight[s] * level for s in open_}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert {tuple(map(str, r)) for r in rows} == {tuple(map(str, r)) for r in mixing.mix_sources(docs, shards=4).collect()}


def test_quotas_are_dealt_out_in_full(spark):
    quotas = spark.createDataFrame([(0, 37), (1, 0), (2, 400)], "number int, blocks bigint")
    rows = mixing.deal_quotas(quotas, shards=8).collect()
    by_shard = Counter()
    for r in rows:
        by_shard[r.shard] += r.stop - r.start
    assert Counter({r.number: r.stop for r in rows if r.shard == 7}) == Counter({0: 37, 1: 0, 2: 400})
    assert sum(by_shard.values()) == 437 and max(by_shard.values()) - min(by_shard.values()) <= 1


def test_stages_keep_columns_of_any_name(spark, docs):
    """Every name the stages use inside, and the struct that holds the other columns, as a column of the caller's."""
    names = ["_id", "_sha", "_copy", "_key", "_order", "_draw", "_draws", "_drawn_id", "_rank", "_group", "row", "draw", "order", "key", "key_____",
             "score", "lang_pred", "n", "doc_id_", "text_sha256", "shard", "held_out", "a.b"]
    odd = docs.where("doc_id < 12").withColumns({f"{c}": F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in names})
    for stage in (exact_dedup.drop_copies, language.keep_identified, ngram_join.drop_near_copies,
                  lambda d: mixing.mixed_documents(d, shards=4), lambda d: pieces.encode_pieces(d, pieces.default_model()).drop("pieces")):
        got = stage(odd)
        assert got.columns == odd.columns
        rows = got.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)


def test_standard_mix_lists_the_draws_behind_its_words(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "read_documents", lambda *_: docs)
    rows = mixing.source_mix(spark, "").collect()
    assert any(len(r.draws) > 1 for r in rows) and len({d.shard for r in rows for d in r.draws}) > 1
    assert all(r.taken == sum(d.words for d in r.draws) for r in rows)
