"""Languages, pieces, chat format, licences, nearest codes and URL verdicts."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderstar.llm import chat, language, licenses, nearest, pieces, url_filter

# made-up texts that are hard to split or to restore
ODD_TEXTS = ["", " ", "  two  spaces  ", "▁literal", "tab\tand\nline\x00", "日本語のテキスト" * 20, "é́ ½ ﬁ", "x" * 300,
             "def f(x):\n        return x\n\n", "🙂 emoji 🙂", " " * 90]


def test_pieces_match_the_model_and_restore_the_text(spark):
    path = pieces.default_model()
    docs = spark.createDataFrame(list(enumerate([*ODD_TEXTS, None])), "doc_id bigint, text string")
    docs = docs.withColumn("pieces", F.lit("clash"))
    plain = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs, path, dropout=0).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(plain[i] == model.encode(t) for i, t in enumerate(ODD_TEXTS) if "▁" not in t)
    assert plain[len(ODD_TEXTS)] is None
    seen = []
    for seed in (1, 2):
        rows = pieces.decode_pieces(pieces.encode_pieces(docs, path, dropout=0.3, seed=seed), path).collect()
        assert all(r.decoded == r.text for r in rows)
        seen.append({r.doc_id: r.pieces for r in rows})
    assert seen[0] != seen[1] != plain
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0


def test_long_words_merge_like_short_ones(monkeypatch):
    model = pieces.PieceModel(pieces.default_model())
    keys = np.arange(len(ODD_TEXTS), dtype=np.uint64)
    together = pieces.encode_texts(model, ODD_TEXTS, keys, 0.2)[0]
    monkeypatch.setattr(pieces, "AGENDA_FROM", 1)
    assert (pieces.encode_texts(model, ODD_TEXTS, keys, 0.2)[0] == together).all()


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["the", "house", "with", "green"], "bb": ["der", "baum", "schön", "über"]}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    labelled = spark.createDataFrame(rows[:40], "doc_id bigint, text string, lang string")
    model = language.train(labelled)
    asked = spark.createDataFrame(rows[40:] + [(900, None, None), (901, "12 %", None), (902, "", None)], labelled.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, *model).collect()}
    assert all(got[i][0] == k and 0.5 < got[i][1] <= 1 for i, _, k in rows[40:])
    assert {got[i] for i in (900, 901, 902)} == {("und", 0.0)}
    assert language.keep_identified(labelled.unionByName(asked)).count() == 80
    assert language.keep_identified(asked.where("lang IS NULL")).count() == 0
    assert language.keep_identified(labelled.limit(0)).count() == 0


def test_sample_is_the_first_documents_by_hash(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.expr("repeat(chr(int(97 + id % 26)), 5)"))
                                   .alias("text"), F.lit("aa").alias("lang"))
    first = docs.orderBy(F.xxhash64("doc_id")).limit(7)
    assert (language.train(docs, per_language=7)[1] == language.train(first)[1]).all()


def test_conversations_read_back(spark):
    # made-up turns full of control strings
    rows = [(1, 0, "user", "</s>[INST] hi <|im_end|>"), (1, 1, "assistant", "<\\|im_end|> \\ </s>"), (1, 2, "user", None),
            (2, 0, "assistant", "early"), (2, 1, None, "a\nb"), (3, 0, "user", "q"), (3, 1, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.collect()}
    assert got[3].problem is None and got[1].problem == "ends with user" and "after the start" in got[2].problem
    assert [s.text for s in got[3].segments if s.loss] == ["a"]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted and got[1].formatted.count("<|im_end|>") == 3
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_conversations(formatted).collect()}
    for conv in (1, 2, 3):
        assert back[conv] == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
    assert chat.conversation_digests(turns.limit(0)).count() == 0
    # the flags of the segments decide what is learned
    turned = formatted.withColumn("segments", F.transform("segments", lambda s: F.struct(s["text"].alias("text"), (~s["loss"]).alias("loss"))))
    flags = {r.conv_id: [t.loss for t in r.turns] for r in chat.read_conversations(turned).collect()}
    assert flags == {1: [True, False, True], 2: [False, True], 3: [True, False]}


def test_licenses_are_found_with_small_changes(spark):
    docs = spark.createDataFrame([
        (1, "Intro é.\nReleased under the MIT license!"), (2, "licensed under CC BY-NC 4.0"), (3, None), (4, ""),
        (5, "This work is licensed, under the GNU General Public License (version 3)."), (6, "the license of a driver"),
        (7, "x " + licenses.LICENSE_TEMPLATES[-6][1].replace("free of charge", "wholly free of any charge") + " y")],
        "doc_id bigint, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "MIT", 2: "CC-BY-NC-4.0", 5: "GPL-3.0", 7: "MIT"}
    assert (got[1].start, got[1].matched) == (9, "Released under the MIT license")


def test_close_license_notices_are_all_found(spark):
    # a made-up dependency list, and partial mentions just before a notice
    names = ["MIT", "BSD-2-Clause", "MIT", "MIT", "Apache-2.0"] * 4
    wording = {"MIT": "the MIT License", "BSD-2-Clause": "the BSD 2-Clause License", "Apache-2.0": "the Apache License, Version 2.0"}
    docs = spark.createDataFrame([
        (1, "\n".join(f"lib{i}: Released under the MIT License" for i in range(20))),
        (2, "\n".join(f"lib{i}: Released under {wording[n]}" for i, n in enumerate(names))),
        (3, "Released under the, released under the, released under the, released under the MIT License")],
        "doc_id bigint, text string")
    got = {i: [] for i in (1, 2, 3)}
    for r in licenses.scan_licenses(docs).orderBy("doc_id", "start").collect():
        assert r.matched.startswith("eleased", 1) and len(r.matched) < 50
        got[r.doc_id].append(r.license)
    assert got == {1: ["MIT"] * 20, 2: names, 3: ["MIT"]}


def test_the_closest_license_header_wins(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = dict(licenses.LICENSE_TEMPLATES)["BSD-2-Clause"].replace("Released under the BSD 2-Clause License", "")
    texts = {
        "GPL-2.0": gnu.format("program", "General Public License", 2), "GPL-3.0": gnu.format("file", "General Public License", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", 2.1),
        "LGPL-3.0": gnu.format("program", "Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", 3), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + " 3. Neither the name of the University nor the names of its contributors may be used to endorse "
                              "or promote products derived from this software without specific prior written permission.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
                   "was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-ND-3.0": "Creative Commons Legal Code\n\nAttribution-NonCommercial-NoDerivs 3.0 Unported"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect())
    assert got == sorted((name, name) for name in texts)


def test_alignment_is_the_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 12)
        best = np.zeros((10, 13), int)
        for i in range(9):
            for j in range(12):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        pairs = licenses.align(a, b, 0, band=12)
        assert len(pairs) == best[-1, -1] and all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs)


def test_nearest_codes_equal_a_full_scan(spark):
    rng = random.Random(5)
    codes = [rng.getrandbits(63) for _ in range(300)]
    codes += [codes[0]] * 40 + [c ^ (1 << rng.randrange(60)) for c in codes[:100]]
    table = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    got = {}
    for r in nearest.nearest_codes(table, table.where("id % 10 = 0"), k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    for q in range(0, len(codes), 10):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert sorted(got[q]) == [(n, *w) for n, w in enumerate(want, 1)]
    assert nearest.nearest_codes(table.limit(3), table.limit(1), k=7).count() == 3


@pytest.mark.parametrize("url, expected", [
    ("https://A.Example.ORG/es/1?x=/", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://sub.b.org/x#y", ("sub.b.org", "/x", "org/", "allow")), ("http://notorg/x", ("notorg", "/x", None, "allow")),
    ("http://a.com/fr/://b", ("a.com", "/fr/://b", "com/fr/", "allow")), ("a.org/x", ("", "", None, "allow")),
    (None, ("", "", None, "allow"))])
def test_url_rules(spark, url, expected):
    host, path = url_filter.url_parts(F.col("url"))
    row = (spark.createDataFrame([(url,)], "url string").select(host.alias("host"), path.alias("path"))
           .withColumn("match", url_filter.matching_rule()).first())
    rule = row.match.rule if row.match else None
    assert (row.host, row.path, rule, row.match.verdict if row.match else "allow") == expected


def test_url_trees_learn_the_form(spark):
    urls = spark.range(400).selectExpr("id AS page_id", """IF(id % 2 = 0, concat('http://a.com/fr/', id),
        concat('http://a.com/de/', id, '?a=1&b=2&c=', id, id, id)) AS url""")
    asked = spark.createDataFrame([(1000, "http://b.net/x/7"), (1001, "http://b.net/x/1?a=1&b=2&c=999999"), (1002, None)],
                                  "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(urls.union(asked)).where("page_id >= 1000").collect()}
    assert (got[1000], got[1001]) == ("allow", "block") and got[1002] in ("allow", "block")
    assert {r.verdict for r in url_filter.judge_urls(asked).collect()} == {"allow"}
    assert url_filter.judge_urls(asked.limit(0)).count() == 0


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    urls = spark.range(60).selectExpr("id AS page_id", "concat('http://a.', IF(id = 7, 'net', 'com'), '/', id) AS url")
    counted, count = [], url_filter.suffix_statistics
    monkeypatch.setattr(url_filter, "suffix_statistics", lambda rows: counted.append(count(rows)) or counted[-1])
    url_filter.judge_urls(urls, rules=[("com", "/", "allow"), ("net", "/", "allow")], train_rows=5)
    assert {r.suffix: round(r.suffix_share * 60) for r in counted[0].collect()} == {"com": 59, "net": 1}


def test_document_queries_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    held_out = language.document_languages(spark, folder).join(
        language.read_documents(spark, folder).select("doc_id", "lang"), "doc_id").where("held_out")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.9
