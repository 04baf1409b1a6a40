"""Merkle manifest of a document table: one root digest for all of it, and a proof for each document.

Documents of one language form a tree in ascending order of `doc_id`, and the
languages' roots form a tree above them. A document's place among its
neighbours comes from bitmaps: every 64 ids share a word of bits, and running
sums of the words' bit counts turn an id into its rank. No task ever sorts or
holds more than a few documents of a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.common import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BRANCHES = 8
# Words of a bitmap, and ranges of words, are counted by so many at a time.
_WORD_BITS = 6
_RANGE_BITS = 10


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """Digest of a row: each value led by its length in bytes and a colon, or `-` for null."""

    def framed(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, columns))


def with_ranks(leaves: DataFrame) -> DataFrame:
    """Number each tree's leaves in ascending order of `doc_id`.

    `leaves` has `tree`, a unique `doc_id`, and other columns, which become the
    struct `item`. Returns `tree`, `total` (its leaves), `at` (from 0) and `item`.
    """
    word, bit = F.shiftright("doc_id", _WORD_BITS), F.col("doc_id").bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    items = F.collect_list(F.struct(bit.alias("bit"), F.struct(*leaves.columns).alias("item")))
    words = materialize(leaves.groupBy("tree", word.alias("key")).agg(bits.alias("bits"), items.alias("items")), "id-bitmaps")
    counts = words.select("tree", "key", F.bit_count("bits").cast("long").alias("n"))
    low, high = counts.agg(F.min("key"), F.max("key")).first()
    before = _running_counts(counts, low or 0, high or 0)
    totals = materialize(counts.groupBy("tree").agg(F.sum("n").alias("total")), "tree-sizes")
    ranked = words.join(before, ["tree", "key"]).join(totals, "tree").select("tree", "total", "before", "bits", F.explode("items").alias("i"))
    # The set bits below its own are the leaves before it in its word.
    not_below = F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("i.bit"))
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(not_below)))
    return ranked.select("tree", "total", (F.col("before") + below).alias("at"), "i.item")


def _running_counts(counts: DataFrame, low: int, high: int) -> DataFrame:
    """For each key, the sum of `n` over all smaller keys of its tree. Keys lie in `low` to `high`.

    Keys are summed up within ranges of 1024, and the ranges' own sums in the
    same way, so that no window holds more rows than that.
    """
    parent, few = F.shiftright("key", _RANGE_BITS), high - low < 1 << _RANGE_BITS
    smaller = Window.partitionBy("tree", *([] if few else [parent])).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.select("tree", "key", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before"))
    if few:
        return within
    ranges = materialize(counts.groupBy("tree", parent.alias("key")).agg(F.sum("n").alias("n")), "id-ranges")
    outer = _running_counts(ranges, low >> _RANGE_BITS, high >> _RANGE_BITS)
    outer = outer.select("tree", F.col("key").alias("parent"), F.col("before").alias("outer"))
    return within.withColumn("parent", parent).join(outer, ["tree", "parent"]).select("tree", "key", (F.col("before") + F.col("outer")).alias("before"))


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash every 8 neighbouring nodes together until each tree has one.

    `nodes` has `tree`, `total`, `at`, `hash` and `item`. Returns the levels,
    lowest first, with the nodes of each group in `slots`; and each tree's last
    node with its `height`.
    """
    levels, tops = [], []
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        tops.append(nodes.where("total = 1").select("tree", "at", "hash", "item", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            return levels, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tops)
        slots = F.sort_array(F.collect_list(F.struct("at", "hash", "item")))
        group = F.floor(F.col("at") / BRANCHES).alias("at")
        levels.append(materialize(nodes.where("total > 1").groupBy("tree", "total", group).agg(slots.alias("slots")), "tree-level"))
        item = F.lit(None).cast(nodes.schema["item"].dataType).alias("item")
        total = F.ceil(F.col("total") / BRANCHES).alias("total")
        nodes = levels[-1].select("tree", total, "at", digest(F.array_join("slots.hash", "")).alias("hash"), item)
        largest = -(-largest // BRANCHES)


def spread_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the digests that prove a node down to the lowest level.

    `tops` has each tree's last node with the `path` above it, and may have other
    columns, which all nodes of the tree get. A path lists, from the bottom up,
    the digests to the left and to the right of a node in its group. Returns
    the columns of `tops` but `at` and `height` for every lowest node.
    """
    shared = [c for c in tops.columns if c not in ("tree", "at", "hash", "item", "path", "height")]
    keep = ["tree", "at", "hash", "item", "path", *shared]
    above = tops.where(F.col("height") == len(levels)).select(keep)
    for height in range(len(levels) - 1, -1, -1):
        over = above.select("tree", "at", "path", *shared)
        nodes = levels[height].join(over, ["tree", "at"]).select("tree", "slots", "path", *shared, F.posexplode("slots").alias("slot", "node"))
        left = F.array_join(F.slice("slots.hash", F.lit(1), F.col("slot")), "")
        right = F.array_join(F.slice("slots.hash", F.col("slot") + 2, F.lit(BRANCHES)), "")
        path = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path")
        lower = nodes.select("tree", "node.at", "node.hash", "node.item", path.alias("path"), *shared)
        above = lower.unionByName(tops.where(F.col("height") == height).select(keep))
    return above.drop("at")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the digests of its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def path_digest(path: Column) -> Column:
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def verify_documents(published: DataFrame, received: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """Prove received documents against the manifest of the published ones.

    Returns one row for each published `doc_id`: its `lang`, its digest `leaf`,
    the roots of its language (`subroot`) and of the table (`root`), the `path`
    that proves it, `folded_root`, to which the received document leads with
    that path, and `verified`, true where the two roots are equal.

    Null values count as such. A document that was not received has a null
    `folded_root` and is not verified; one that was not published has no row,
    nor has one without an id. Of several rows with one id, the one with the
    greatest language and digest counts. Empty tables give no rows.
    """
    # Led by a colon, a language sorts after null, which is empty here.
    tree = F.coalesce(F.concat(F.lit(":"), "lang"), F.lit(""))
    row = F.struct(tree.alias("tree"), leaf_digest(columns).alias("leaf"))
    none = F.lit(None).cast("struct<tree:string,leaf:string>")
    both = published.select("doc_id", row.alias("ours"), none.alias("theirs")).union(received.select("doc_id", none, row))
    found = both.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
    leaves = found.where(F.col("ours").isNotNull()).select("ours.tree", "doc_id", "ours.leaf", F.col("theirs.leaf").alias("received"))
    ranked = materialize(with_ranks(leaves).withColumn("hash", F.col("item.leaf")), "ranked-leaves")
    levels, subroots = build_levels(ranked)
    subroots = materialize(subroots, "subroots")

    # One row for each language.
    place = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    languages = subroots.select(F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("total"), place.alias("at"), "hash", F.col("tree").alias("item"))
    upper, roots = build_levels(languages)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    proofs = spread_proofs(upper, roots.withColumns({"path": no_path, "root": F.col("hash")})).select(F.col("item").alias("tree"), "path", "root")

    proven = spread_proofs(levels, subroots.join(proofs, "tree").withColumn("subroot", F.col("hash")))
    folded = proven.withColumn("folded_root", fold_path(F.col("item.received"), F.col("path")))
    return folded.select(
        "item.doc_id",
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("lang"),
        "item.leaf",
        "subroot",
        "root",
        "path",
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
