from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from hostlens.llm.manifest import verify_documents, with_ranks

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int, item string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def documents(ids, langs=("en", "de", None, "", "é")) -> list[tuple]:
    r = random.Random(5)
    return [(i, "s", r.choice(langs), None if i % 5 else i, r.choice([None, "", f"Text {i}"]), "t", 1, "i") for i in ids]


def test_ranks_of_scattered_ids(spark):
    r = random.Random(4)
    ids = {r.randrange(-(2**63), 2**63) for _ in range(300)} | set(range(-70, 200)) | {63, 2**63 - 1, -(2**63)}
    leaves = [(tree, i) for i in ids for tree in ("a", "b") if tree == "a" or i % 3]
    got = with_ranks(spark.createDataFrame(leaves, "tree string, doc_id long")).select("tree", "item.doc_id", "at", "total").collect()
    want = []
    for tree in ("a", "b"):
        of_tree = sorted(i for t, i in leaves if t == tree)
        want += [(tree, i, at, len(of_tree)) for at, i in enumerate(of_tree)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_manifest_against_a_plain_tree(spark):
    rows = documents([*range(0, 700), 10**15, -4])
    changed = [(*r[:4], "tampered", *r[5:]) if r[0] % 50 == 7 else r for r in rows if r[0] != 12]
    got = verify_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(changed, SCHEMA)).collect()
    trees = {lang: [leaf(r) for r in sorted(rows) if r[2] == lang] for lang in (None, "", "de", "en", "é")}
    root = root_of([root_of(nodes) for nodes in trees.values()])
    assert len(got) == len(rows)
    by_id = {r[0]: r for r in rows}
    for r in got:
        row = by_id[r["doc_id"]]
        assert (r["lang"], r["leaf"], r["subroot"], r["root"]) == (row[2], leaf(row), root_of(trees[row[2]]), root)
        assert r["verified"] == (r["doc_id"] % 50 != 7 and r["doc_id"] != 12)
        assert (r["folded_root"] is None) == (r["doc_id"] == 12)


def test_repeated_and_nameless_rows(spark, odd_docs):
    got = verify_documents(odd_docs, odd_docs)
    assert got.count() == odd_docs.select("doc_id").where("doc_id is not null").distinct().count()
    assert got.where(~F.col("verified")).count() == 0


def test_single_and_no_documents(spark, no_docs):
    one = documents([3])
    got = verify_documents(spark.createDataFrame(one, SCHEMA), spark.createDataFrame(one, SCHEMA)).collect()
    assert [(r["leaf"], r["root"], r["path"], r["verified"]) for r in got] == [(leaf(one[0]), leaf(one[0]), [], True)]
    assert verify_documents(no_docs, no_docs).count() == 0
