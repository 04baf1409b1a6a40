"""Recognise licence texts and notices by the digest of their canonical form.

Only built-in DataFrame functions: every text is brought to a canonical form,
hashed, and looked up by a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import materialize, read_corpus
from hostlens.llm.license_texts import NOTICES, full_texts

# Variant spellings and the form that stands for both.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "behaviour": "behavior",
    "acknowledgement": "acknowledgment",
    "fulfil": "fulfill",
    "noncommercial": "non commercial",
    "merchantibility": "merchantability",
    "ver": "version",
    "v": "version",
    "https": "http",
}


# A line that names an owner: it starts with a copyright sign or word and gives a year or "by".
_OWNER = r"^(copyright|c|all rights reserved)\b(.*\b(19|20)[0-9]{2}\b| (c )?by\b|$)"


def _words(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.replace(line, F.lit("©"), F.lit(" copyright "))), r"[^\p{L}\p{N}]+", " "))


def _one_spelling(words: Column) -> Column:
    replaced = words
    for variant, form in SPELLINGS.items():
        replaced = F.regexp_replace(replaced, rf"\b{variant}\b", form)
    # Most lines have no variant: look before replacing.
    return F.when(words.rlike(rf"\b({'|'.join(SPELLINGS)})\b"), replaced).otherwise(words)


def canonical_lines(text: Column) -> Column:
    """For each line its lower-case words between single spaces, in one spelling; '' for a copyright line."""
    words = F.transform(F.transform(F.split(text, "\n", -1), _words), _one_spelling)
    return F.transform(words, lambda line: F.when(line.rlike(_OWNER), F.lit("")).otherwise(line))


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text without the empty ones."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in catalogue: `license_id` and `text`."""
    rows = [(name, text) for name, notices in NOTICES.items() for text in notices]
    return spark.createDataFrame([*rows, *full_texts()], "license_id string, text string")


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every document, and every line of one, that is a known licence text or notice.

    Case, punctuation, white space, copyright lines and variant spellings do
    not count; otherwise the whole text or line must agree. Returns `doc_id`,
    `license_id` and `line`, the line's position from 0, or -1 where the
    document as a whole is the licence. Null and empty texts match nothing,
    repeated rows are reported as often as they occur, and so are documents
    without an id.
    """
    known = (
        catalogue.where(F.col("text").isNotNull())
        .select("license_id", canonical_text(canonical_lines(F.col("text"))).alias("canonical"))
        .where("canonical <> ''")
        .select("license_id", digest(F.col("canonical")).alias("digest"))
        .distinct()
    )
    # Read back, Spark knows how small the catalogue is and need not move the lines of all documents.
    known = materialize(known, "known-licenses")
    lines = docs.where(F.col("text").isNotNull()).select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.array(canonical_text(F.col("lines")))
    texts = lines.select("doc_id", F.posexplode(F.concat(whole, F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array()))))
    hashed = texts.where("col <> ''").select("doc_id", (F.col("pos") - 1).alias("line"), digest(F.col("col")).alias("digest"))
    return hashed.join(known, "digest").select("doc_id", "license_id", "line")


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Known licences and notices in all documents."""
    return scan_licenses(read_corpus(spark, root, "documents"), known_licenses(spark))
