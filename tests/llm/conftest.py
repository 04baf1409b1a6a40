"""Small documents with every oddity the corpus operators must handle."""

from __future__ import annotations

import os

import pytest

# Extra columns named like those the operators use inside.
ODD_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, word string, line string, node long, "
    "component long, fingerprint long, variant long, score double, row long, task int, length long, toxic int, at int"
)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    shared = "This made-up line stands in many of the documents here."
    texts = [
        (1, "one two three four five\n" + shared),
        (2, None),
        (3, ""),
        (4, "   \n\t\n"),
        (5, shared),
        (5, shared),
        (None, shared),
        (None, None),
        *((i, f"{shared}  \nbody number {i} of this set") for i in range(6, 12)),
        (12, "word " * 9000),
        (13, "é ü   日本 \U0001f600 a\x00b"),
    ]
    return [(i, t, "en", "s", None if t is None else len(t), "w", "l", 7, 7, 7, 7, 0.5, 7, 7, 7, 1, 7) for i, t in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
