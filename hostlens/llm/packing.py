"""Pack tokenized documents into fixed-length training sequences.

Best-fit decreasing over all documents at once: the longest pieces are placed
first, each into the open sequence with the least room that still fits.
Pieces of one length are interchangeable, so the placement is planned from the
number of pieces of each length alone (at most `capacity` numbers, whatever the
corpus size) and then applied to the pieces by their rank.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.common import materialize, read_corpus

SEQUENCE_TOKENS = 4096
END_ID = 1


class WordTokenizer(dict):
    """Token ids by white-space word, as little-endian 32-bit numbers, worked out when first asked for.

    The vocabulary's pre-tokenizer never joins characters across white space,
    so a text's ids are those of its words in turn. Words of Latin characters
    go straight to the merge model, all others take the tokenizer's full path.
    """

    CACHED_WORDS = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(path)
        self._model = self._full.model
        self._pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        # Byte-level alphabet: printable bytes stand for themselves, the rest for 256 onwards.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in set(plain)]
        letter = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self._spelled = {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if "<|" in word or "\x7f" in word or not word.isascii() and max(word) > "\xff" or min(word) < "!":
            ids = self._full_ids(word)
        elif word.isalpha():
            low = word.lower()
            ids = self._piece_ids(low) if low == word else self[low]
        elif word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = b"".join(map(self._piece_ids, self._pieces(word.lower())))
        self[word] = ids
        return ids

    def _full_ids(self, text: str) -> bytes:
        return array("I", self._full.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.translate(self._spelled)
        return array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes()

    def ids(self, text: str) -> bytes:
        # str.split() also splits at these four separators, which the vocabulary keeps.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._full_ids(text)
        if len(self) > self.CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize each whole text, end it with `end_id`, and cut only what exceeds `capacity`.

    One row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, and
    the piece's rank among those of its length in its task.
    """
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task, ranks = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = tokenizer.ids(text) + end
                for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    n = len(part) // 4
                    rows.append((at, k, start // 4, n, zlib.crc32(part), task, ranks[n]))
                    ranks[n] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])
            out["doc_id"] = batch["doc_id"].take(out["doc_id"]).array
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
    )


@dataclass(frozen=True)
class Run:
    """Pieces `first` to `first + count - 1` of one length, each put at `offset` of its own sequence."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class RoomTree:
    """Segment tree over remaining capacities that finds the tightest one in use."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = [0] * (2 * self._leaves)

    def add(self, room: int, count: int) -> None:
        at = self._leaves + room
        while at:
            self._used[at] += count
            at >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest room in use that is at least `length`."""
        at = self._leaves + length
        if self._used[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self._used[at + 1]:
                at += 1
                while at < self._leaves:
                    at = 2 * at if self._used[2 * at] else 2 * at + 1
                return at - self._leaves
            at >>= 1
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing for `counts[length]` pieces of each length.

    Sequences that hold the same are kept as one range, so equal pieces are
    placed together; the result is that of placing them one by one.
    """
    tree, ranges, runs, opened = RoomTree(capacity), defaultdict(list), [], 0

    def put_back(room: int, first: int, count: int) -> None:
        if count and room:
            ranges[room].append((first, count))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            else:
                first, count = ranges[room].pop()
                tree.add(room, -1)
            # Each sequence takes pieces until the next one no longer fits.
            each = min(room // length, left)
            filled = min(count, left // each)
            for k in range(each):
                runs.append(Run(length, placed, filled, first, capacity - room + k * length))
                placed += filled
            left -= each * filled
            put_back(room - each * length, first, filled)
            if room < capacity:
                put_back(room, first + filled, count - filled)
            elif filled < count:
                # The last new sequence takes what is left.
                for k in range(left):
                    runs.append(Run(length, placed, 1, first + filled, k * length))
                    placed += 1
                put_back(capacity - left * length, first + filled, 1)
                left = 0
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Assign every document's tokens to training sequences of at most `capacity` tokens.

    Returns the manifest a data loader needs, one row per piece: `doc_id`,
    `piece`, `start` and `length` within the document's ids, `ids_crc32` to
    check them by, `sequence_id`, and `offset` within the sequence. Sequences
    are filled from 0 without gaps. A null or empty text is its end token alone;
    repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)
    plan = docs.sparkSession.createDataFrame(
        [(r.length, r.first, r.first + r.count, r.sequence, r.offset) for r in runs],
        "length long, first long, past long, sequence long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan's size depends on the capacity alone, never on the corpus.
    fits = (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["first"]) & (ranked["rank"] < plan["past"])
    return ranked.join(F.broadcast(plan), fits).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus(spark, root, "documents"), path)
