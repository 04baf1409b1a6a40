"""Near-duplicate documents by SimHash fingerprints.

Each document becomes 64 bits; documents whose bits differ in a few places are
near copies. Candidate pairs meet in the middle: every distinct fingerprint
emits its variants within half the distance, and two fingerprints that are
close enough share a variant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import materialize, read_corpus, text_bytes
from hostlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Two differing bits meet half-way, at one flipped bit from either side. A third
# one is hidden by masking: each of these masks hides a third of the bits, and
# together they hide all.
_HIDDEN = [(1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set where over half the shingles' hashes have it set. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = np.frombuffer(b"".join([xxh64_digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fingerprint` of every row; a null text is empty."""

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInPandas(hashed, f"doc_id {kind}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _meeting_point(x: Column, y: Column) -> Column:
    """The one variant by which a pair counts, of all those that it shares."""
    found = F.lit(None).cast("long")
    for hidden in reversed(_HIDDEN):
        seen = F.lit(_signed(~hidden & (1 << 64) - 1))
        apart = x.bitwiseXOR(y).bitwiseAND(seen)
        lowest = F.when(F.bit_count(apart) == 2, apart.bitwiseAND(-apart)).otherwise(F.lit(0))
        found = F.when(F.bit_count(apart) <= 2, x.bitwiseAND(seen).bitwiseXOR(lowest)).otherwise(found)
    return found


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs of distinct fingerprints at most `max_distance` (up to 3) bits apart.

    `prints` has `fingerprint` and its representative `node`. Returns the
    representatives as `a`, `b`.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError("max_distance must be 1, 2 or 3")
    flips = [(hidden, flip) for hidden in _HIDDEN for flip in [0, *(1 << i for i in range(64) if not hidden >> i & 1)]]
    variants = F.array(*(
        F.struct(F.lit(_signed(~h & (1 << 64) - 1)).alias("seen"), F.lit(_signed(f)).alias("flip")) for h, f in flips
    ))
    near = prints.select("fingerprint", "node", F.explode(variants).alias("v")).select(
        F.col("fingerprint").bitwiseAND(F.col("v.seen")).bitwiseXOR(F.col("v.flip")).alias("variant"), "fingerprint", "node"
    )
    # Spark sizes this join by the fingerprints before their variants, over a
    # hundred times too small, and would otherwise gather one side on the driver.
    x, y = near.hint("merge").alias("x"), near.alias("y")
    fx, fy = F.col("x.fingerprint"), F.col("y.fingerprint")
    meets = (
        (F.col("x.variant") == F.col("y.variant"))
        & (fx < fy)
        & (F.bit_count(fx.bitwiseXOR(fy)) <= max_distance)
        & (F.col("x.variant") == _meeting_point(fx, fy))
    )
    return x.join(y, meets).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents that chains of close fingerprints connect.

    Returns `doc_id`, `fingerprint` and `component_id`, the smallest id of the
    group. Equal fingerprints are compared once, however many documents have
    them. Rows without an id get no group; rows that repeat an id are each
    returned; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(
        prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    groups = connected_components(close_pairs(distinct, max_distance))
    # Written out, so that the join below can split the partition of a very common fingerprint.
    named = materialize(
        distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups"
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Rows without an id stay. Rows that repeat an id are one document and stay
    or go together.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy doc_id"))
    return docs.join(extra, F.col("doc_id") == F.col("copy doc_id"), "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicates(read_corpus(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
