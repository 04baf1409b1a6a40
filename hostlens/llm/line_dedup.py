"""Drop lines that many documents share, keeping one copy of each.

Only built-in DataFrame functions. The text is read twice and shuffled at most
once; everything between works on hashes, ids and positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.common import ASCII_SPACE, ascii_lower, materialize, read_corpus, recount_chars

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_WORD_BITS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashed keys of all lines long enough to count, in key order; `first` marks the first of each document.

    Range-partitioned by key and document and sorted by key, document and
    position, so that equal lines lie together and a line that half the corpus
    shares still spreads over many partitions. First occurrences are found while
    the sorted rows stream by. 96 bits identify a key.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))).alias("key"))
    hashed = keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "pos"
    )
    # Finding the ranges takes a pass of its own, which should not read the texts again.
    hashed = materialize(hashed, "line-hashes")
    ordered = hashed.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
    # The ranges and their order serve this window as they are.
    same_line = Window.partitionBy("h1", "h2", "doc_id").orderBy("pos")
    return ordered.withColumn("first", F.lag("pos").over(same_line).isNull())


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each document that loses lines, which ones: `doc_id`, `n_dropped`, `dropped`.

    `dropped` is a compressed bitmap: a map from word number to 64 bits, one
    for each line, that leaves out every word without a dropped line.
    """
    occurrences = materialize(line_occurrences(docs, min_chars), "line-keys")
    # The first occurrence in each document stands for all its copies there.
    shared = occurrences.where("first").groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    # Written out, so that the join below can split the partition of a very common line.
    shared = materialize(shared.where(F.col("documents") >= min_documents), "shared-lines")
    dropped = occurrences.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % _WORD_BITS)
    words = dropped.groupBy("doc_id", F.floor(F.col("pos") / _WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    return words.groupBy("doc_id").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"),
    )


def _is_dropped(bitmap: Column, pos: Column) -> Column:
    word = F.coalesce(bitmap[F.floor(pos / _WORD_BITS).cast("int")], F.lit(0).cast("long"))
    return F.call_function("getbit", word, pos % _WORD_BITS) == 1


def mark_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each document's `doc_id`, `n_lines`, `n_dropped` and `kept_text`."""
    source = docs.select("doc_id", "text")
    bitmaps = dropped_line_bitmaps(source, min_chars, min_documents)
    lines = split_lines(F.col("text"))
    kept = F.array_join(F.filter(lines, lambda line, pos: ~_is_dropped(F.col("dropped"), pos)), "\n")
    return source.join(bitmaps, "doc_id", "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept_text"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without the lines that at least `min_documents` of them share.

    A line counts by its text without outer white space and in lower case, if
    that has `min_chars` characters or more; the document with the largest id
    keeps its copies. Columns stay as they are, with `n_chars` recounted. Rows
    without an id keep all lines and count for none; rows that repeat an id are
    one document, and lose lines at the positions that any of them loses.
    """
    names = docs.columns
    bitmaps = dropped_line_bitmaps(docs.select("doc_id", "text"), min_chars, min_documents).select(
        F.col("doc_id").alias("losing doc_id"), F.col("dropped").alias("dropped lines")
    )
    kept = F.array_join(F.filter(split_lines(F.col("text")), lambda line, pos: ~_is_dropped(F.col("dropped lines"), pos)), "\n")
    joined = docs.join(bitmaps, F.col("doc_id") == F.col("losing doc_id"), "left")
    return recount_chars(
        joined.withColumn("text", F.when(F.col("dropped lines").isNull(), F.col("text")).otherwise(kept)).select(*names)
    )


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    marked = mark_repeated_lines(read_corpus(spark, root, "documents"))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
