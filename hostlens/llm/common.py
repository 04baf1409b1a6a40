"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.tables import materialize, table_path

__all__ = ["ASCII_SPACE", "ascii_lower", "hashed_sample", "in_bucket", "materialize", "read_corpus", "recount_chars", "text_bytes"]

# Spark's translate() takes both alphabets as text.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def text_bytes(name: str = "text") -> Column:
    """The whole text as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def in_bucket(doc_id: Column, modulus: int, remainder: int) -> Column:
    """True where crc32(doc_id as text) leaves this remainder; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows, always the same ones, picked by a hash of `key`; all where there are fewer."""
    parts = 1_000_000_000
    share = min(parts, parts * most // max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(parts)) < share)


def recount_chars(docs: DataFrame) -> DataFrame:
    """Set `n_chars`, where the table has it, to the length of `text`."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind))
