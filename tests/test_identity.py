"""Client clusters against a brute-force union-find over the same links."""

import os
import unicodedata

from orderstar import jobs
from orderstar.operators import identity
from orderstar.schemas import CLIENT_DIM_SCHEMA
from tests.helpers import staged_rows


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def brute_force(dim_rows, staged):
    ids = {cid for _, cid, _ in dim_rows} | {cid for cid, _ in staged if cid is not None}
    names = [(cid, n) for _, cid, n in dim_rows] + [(cid, n) for cid, n in staged if cid and n]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, n in names:
        k = _norm(n)
        if k and k != "client inconnu":
            by_key.setdefault(("n", k), []).append(cid)
    for cid in ids:
        by_key.setdefault(("i", cid.strip().upper()), []).append(cid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_clusters_match_union_find(spark):
    dim = [(1, "CLI-1", "Acme Corp"), (2, "CLI-2", "Client Inconnu"), (3, "CLI-3", "Beta")]
    # made-up staged names: case, no-break space, full-width letters, id spelling variants
    staged = [("CLI-2", "ACME corp "), ("cli-3", "Gamma"), (" CLI-3", None), ("CLI-4", "ｇａｍｍａ"),
              ("CLI-5", "Client Inconnu"), ("CLI-6", "Client Inconnu"), (None, "Beta")]
    dim_df = spark.createDataFrame(dim, CLIENT_DIM_SCHEMA)
    st = staged_rows(spark, [("f", i, "O", cid, n) + (None,) * 10 for i, (cid, n) in enumerate(staged)])
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in identity.client_identity_resolution(dim_df, st).collect()}
    assert got == brute_force(dim, staged)
    assert got["CLI-4"] == got["cli-3"] == got["CLI-3"] and got["CLI-5"][1] == 1


def test_clusters_on_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    dim = [tuple(r) for r in jobs.read_table(spark, folder, "client_dim").collect()]
    staged = [(r.client_id, r.client_name) for r in jobs.staged(spark, folder).collect()]
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in jobs.client_identity_resolution(spark, folder).collect()}
    assert got == brute_force(dim, staged)


def test_long_chain_converges(spark):
    # made-up names: id i and id i+1 share the name "link i"
    dim = [(i, f"C{i:03d}", f"link {i}") for i in range(60)]
    staged = [(f"C{i + 1:03d}", f"link {i}") for i in range(59)]
    dim_df = spark.createDataFrame(dim, CLIENT_DIM_SCHEMA)
    st = staged_rows(spark, [("f", i, "O", cid, n) + (None,) * 10 for i, (cid, n) in enumerate(staged)])
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in identity.client_identity_resolution(dim_df, st).collect()}
    assert set(got.values()) == {("C000", 60)}
