from __future__ import annotations

import random

from pyspark.sql import functions as F

from hostlens.llm.toxicity import Lexicon, ToxicityModel, crowded_terms, drop_toxic, learn_toxicity, toxicity_score


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def nearest_by_distance(terms, word):
    """Least edits of a word, or of any of its beginnings for a stem."""
    found = []
    for t in terms:
        body = t.rstrip("*")
        ways = [word[:n] for n in range(len(word) + 1)] if t.endswith("*") else [word]
        found.append((min(edits(body, w) for w in ways), t))
    return min((f for f in found if not f[0] or f[0] == 1 and len(f[1].rstrip("*")) >= 5), default=None)


def test_lexicon_matches_the_edit_distance():
    r = random.Random(6)
    terms = ["abcab", "cabba", "abc", "bbca*", "accbab*"]
    lexicon = Lexicon(terms)
    for _ in range(3000):
        word = "".join(r.choices("abc", k=r.randint(1, 9)))
        got, want = lexicon.nearest(word), nearest_by_distance(terms, word)
        assert (got and got[0]) == (want and want[0]), word


def made_up_corpus(spark, n=600):
    """Random syllables; toxic texts hold one of three made-up insults."""
    r = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(r.choices(["ba", "do", "mi", "ke", "lu"], k=r.randint(1, 4))) for _ in range(60)]
        toxic = i % 5 == 0
        if toxic:
            words[r.randint(0, 59)] = r.choice(["zorgnik", "quabblor", "frimp" + r.choice(["en", "ator", "s"])])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_misspellings(spark):
    docs, labels = made_up_corpus(spark)
    model = learn_toxicity(docs.where("doc_id < 400"), labels)
    assert {"zorgnik", "quabblor", "frimp*"} == set(model.terms)
    scored = docs.where("doc_id >= 400").join(labels, "doc_id").select("toxic", toxicity_score(model).alias("score")).collect()
    assert all((x["score"] >= 0.3) == bool(x["toxic"]) for x in scored)
    assert model.score("you are a zorgnk indeed") >= 0.3 and model.score("you are a ZORGNIK!") > 0.9
    assert model.score('they wrote "you zorgnik" on the wall') < model.score("you zorgnik")
    assert {x["doc_id"] % 5 == 0 for x in drop_toxic(docs, labels).collect()} == {False}


def test_terms_that_clean_texts_hold_by_chance(spark):
    """The made-up stem `balu*` is abuse only where it crowds."""
    r = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(r.choices(["do", "mi", "ke", "re"], k=r.randint(1, 4))) for _ in range(400)]
        toxic = i % 6 == 0
        for at in r.sample(range(100, 130), 3) if toxic else [r.randint(0, 399)] * (i % 3 == 0):
            words[at] = "balu" + "".join(r.choices(["do", "mi", "ke", "re"], k=2))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = learn_toxicity(docs.where("doc_id < 400"), labels)
    assert model.terms.get("balu*") is True
    assert {x["doc_id"] % 6 == 0 for x in drop_toxic(docs, labels).collect()} == {False}
    assert drop_toxic(docs, labels).count() == 500
    assert model.score("baludomi " * 50) < 0.3 <= model.score("you baludomi and balukere")


def test_crowded_terms():
    r = random.Random(5)
    for _ in range(200):
        words = r.choices("abcd", k=30)
        text = "".join(w + " " * r.choice([1, 400]) for w in words)
        starts = [i for i, c in enumerate(text) if c != " "]
        first = {}
        for before, word, at in zip(["", *words], words, starts):
            first.setdefault((before, word), at)
        want = {w for (a, w), x in first.items() for (b, v), y in first.items() if w == v and a != b and w not in (a, b) and abs(x - y) < 600}
        assert crowded_terms(text, lambda w: [w]) == want


def test_odd_tables(spark, odd_docs, no_docs):
    docs, labels = made_up_corpus(spark, 100)
    assert drop_toxic(no_docs, labels).count() == 0
    assert drop_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    nulls = spark.createDataFrame([(None, 1), (1, None), (2, 1), (12, 0)], "doc_id long, toxic int")
    kept = drop_toxic(odd_docs, nulls)
    assert kept.schema.names == odd_docs.schema.names and kept.count() == odd_docs.count()
    empty = odd_docs.where(F.coalesce("text", F.lit("")) == "").select(toxicity_score(ToxicityModel({}, {}, 0.1)).alias("s"))
    assert {round(x["s"], 9) for x in empty.collect()} == {0.1}
