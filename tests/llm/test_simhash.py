from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from hostlens.llm.common import materialize
from hostlens.llm.simhash import close_pairs, fingerprint, keep_one_of_each_group, near_duplicates
from test_components import reachable


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_bits():
    for t in ["", " \t", "One", "one two", "a b c a b c", "É Word\x0bof many\nLINES and words", "x " * 500]:
        assert fingerprint(t.encode()) % 2**64 == plain_fingerprint(t)


def test_all_close_pairs_are_found(spark):
    r = random.Random(2)
    values = {r.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for distance in (1, 2, 3, 3, 4):
            values.add(v ^ sum(1 << b for b in r.sample(range(64), distance)))
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    df = spark.createDataFrame([(s, s) for s in signed.values()], "fingerprint long, node long")
    for most in (2, 3):
        want = {frozenset((signed[a], signed[b])) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= most}
        got = [frozenset((x["a"], x["b"])) for x in close_pairs(df, most).collect()]
        assert set(got) == want and len(got) == len(want)


def test_variants_are_never_broadcast(spark, capsys):
    df = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    close_pairs(materialize(df, "fingerprints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_and_survivors(spark, odd_docs, no_docs):
    words = [f"w{i}" for i in range(400)]
    copies = {20: words, 21: words, 22: words[:-1] + ["other"], 23: [f"v{i}" for i in range(300)], 24: []}
    docs = {i: " ".join(w) for i, w in copies.items()}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    links = [(a, b) for a, b in combinations(docs, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    least = reachable(links)
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {x["doc_id"]: x["component_id"] for x in near_duplicates(df).collect()}
    assert got == {i: least.get(i, i) for i in docs} and got[21] == 20
    kept = keep_one_of_each_group(odd_docs)
    assert kept.schema.names == odd_docs.schema.names
    # Texts without words are copies of each other; rows without an id stay.
    ids = [x["doc_id"] for x in kept.collect()]
    assert 2 in ids and 3 not in ids and 4 not in ids and ids.count(None) == 2
    assert near_duplicates(no_docs).count() == 0 and keep_one_of_each_group(no_docs).count() == 0
