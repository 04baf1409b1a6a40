from __future__ import annotations

import random
import re
from importlib import resources

from hostlens.llm.license_scan import SPELLINGS, known_licenses, scan_licenses
from hostlens.llm.license_texts import NOTICES, TEXTS


def test_every_known_text_is_found_in_any_dress(spark):
    docs, want = [], set()
    for i, (name, text) in enumerate(TEXTS.items()):
        dressed = "Copyright (c) 2021 Made Up Author\n" + text.upper().replace("LICENSE", "Licence").replace(",", " ;").replace("\n", " \n\t")
        docs += [(i, dressed), (100 + i, text + "\nand one more line")]
        want.add((i, name, -1))
    for i, (name, notices) in enumerate(NOTICES.items(), 200):
        docs.append((i, f"Some text.\n{notices[0]}\n  *** {notices[0].lower()}"))
        want |= {(i, name, 1), (i, name, 2)}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(x["doc_id"], x["license_id"], x["line"]) for x in scan_licenses(df, known_licenses(spark)).collect()} == want


def test_full_texts_with_and_without_title(spark):
    read = lambda name: resources.files("hostlens.llm").joinpath(f"licenses/{name}.txt").read_text()
    apache, gpl, mit = read("Apache-2.0"), read("GPL-3.0"), TEXTS["MIT"].replace("\nMIT License\n", "")
    cases = [(name, read(name)) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause")]
    cases += [
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Made Up Author")),
        ("Apache-2.0", apache[apache.index("TERMS AND CONDITIONS") : apache.index("APPENDIX")]),
        ("GPL-3.0", gpl[gpl.index("Copyright (C)") :].replace("https:", "http:")),
        ("MIT", mit),
        ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Made Up Author\n" + mit),
        ("BSD-3-Clause", TEXTS["BSD-3-Clause"].replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = [(x["doc_id"], x["license_id"]) for x in scan_licenses(df, known_licenses(spark)).where("line = -1").collect()]
    assert sorted(got) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_odd_documents(spark, odd_docs, no_docs):
    catalogue = spark.createDataFrame([("a", None), ("b", ""), ("c", "body NUMBER 7, of this set")], "license_id string, text string")
    assert [tuple(x) for x in scan_licenses(odd_docs, catalogue).collect()] == [(7, "c", 1)]
    assert scan_licenses(no_docs, catalogue).count() == 0 and scan_licenses(odd_docs, catalogue.limit(0)).count() == 0


def plain(text: str) -> str:
    """The canonical form, spelled out: words in lower case and one spelling, without lines that name an owner."""
    lines = []
    for line in text.split("\n"):
        words = " ".join(re.sub(r"[^\w]|_", " ", line.lower().replace("©", " copyright ")).split())
        for variant, form in SPELLINGS.items():
            words = re.sub(rf"\b{variant}\b", form, words)
        owner = re.match(r"(copyright|c|all rights reserved)\b", words) and (words in OWNERS or re.search(r"\b(19|20)\d\d\b|\bby\b", words))
        lines.append("" if owner else words)
    return " ".join(filter(None, lines))


OWNERS = {"copyright", "c", "all rights reserved"}


def test_matches_a_comparison_of_all_texts(spark):
    """Random lines, some of them dressed catalogue texts, each compared with every catalogue text."""
    r = random.Random(6)
    words = ["Licence", "license", "free", "use", "v", "version", "2", "fulfil", "the", "copy"]
    catalogue = [(f"L{i}", "\n".join(" ".join(r.choices(words, k=r.randint(1, 4))) for _ in range(r.choice([1, 1, 2])))) for i in range(40)]
    docs = []
    for i in range(120):
        lines = [" ".join(r.choices(words, k=r.randint(1, 4))).upper() for _ in range(r.randint(0, 3))]
        if i % 3 == 0:
            lines = ["(c) 2020 Made Up Author", *r.choice(catalogue)[1].replace(" ", " - ").split("\n")]
        docs.append((i, "\n".join(lines)))
    want = []
    for i, text in docs:
        parts = [(-1, text), *(enumerate(text.split("\n")) if "\n" in text else ())]
        want += {(i, name, at) for at, part in parts for name, known in catalogue if plain(part) and plain(part) == plain(known)}
    got = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(catalogue, "license_id string, text string"))
    assert sorted(tuple(x) for x in got.select("doc_id", "license_id", "line").collect()) == sorted(want)
    assert len(want) > 40
