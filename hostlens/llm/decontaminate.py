"""Find benchmark passages in documents, word for word or slightly edited."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import materialize, read_corpus

EDIT_RATE = 0.05
# Shorter items count only word for word, and those of few words only as a line of their own.
MIN_CHARS = 40
MIN_WORDS = 4
BLOCK_CHARS = 20_000_000


def normalized(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def edit_budget(item: str, edit_rate: float) -> int:
    return int(len(item) * edit_rate)


def split_evenly(item: str, parts: int) -> list[tuple[int, str]]:
    """The item cut into this many pieces of about equal length, with their offsets."""
    cuts = [len(item) * i // parts for i in range(parts + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def character_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    return masks


def least_distance(masks: dict[str, int], length: int, text: str, most: int) -> int | None:
    """Smallest edit distance of a pattern to any stretch of `text`, or None above `most`.

    Myers' bit-parallel recursion: bit i of `up` and `down` says whether the
    distance grows or falls from pattern character i to the next.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance, best = full, 0, length, length
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        grow = (down | ~(diagonal | up)) & full
        fall = up & diagonal
        if grow & top:
            distance += 1
        elif fall & top:
            distance -= 1
            if distance < best:
                best = distance
                if not best:
                    break
        grow = (grow << 1) & full
        up = ((fall << 1) | ~(diagonal | grow)) & full
        down = grow & diagonal
    return best if best <= most else None


def stands_alone(text: str, start: int, end: int) -> bool:
    """True if this stretch neither begins nor ends within a word."""
    return not (text[max(0, start - 1) : start].isalnum() and text[start].isalnum()) and not (text[end - 1].isalnum() and text[end : end + 1].isalnum())


class PassageFinder:
    """Searches texts for all items at once.

    With a budget of k edits, an item is cut into k + 1 pieces. An edited copy
    leaves at least one of them whole, so exact hits of pieces show every place
    where a copy can be.
    """

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, min_chars: int = MIN_CHARS):
        import ahocorasick

        self._items = []
        self._min_chars = min_chars
        self._lines = defaultdict(list)
        where = defaultdict(list)
        for item_id, item in items:
            short = len(item) < min_chars
            if short and len(item.split()) < MIN_WORDS:
                self._lines[item].append(item_id)
                continue
            budget = 0 if short else edit_budget(item, edit_rate)
            for offset, piece in split_evenly(item, budget + 1):
                where[piece].append((len(self._items), offset + len(piece)))
            self._items.append((item_id, item, budget, character_masks(item)))
        self._pieces = ahocorasick.Automaton()
        for piece, places in where.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def find(self, raw: str) -> dict[int, int]:
        """Item id and least edit distance of every item that the text holds."""
        found: dict[int, int] = {}
        if self._lines:
            found = {item_id: 0 for line in raw.split("\n") for item_id in self._lines.get(normalized(line), ())}
        text = normalized(raw)
        tried = set()
        for end, places in self._pieces.iter(text) if len(self._pieces) else ():
            for at, past in places:
                item_id, item, budget, masks = self._items[at]
                start = end + 1 - past
                if found.get(item_id, 1) == 0 or (at, start) in tried:
                    continue
                tried.add((at, start))
                if start >= 0 and text.startswith(item, start):
                    if len(item) >= self._min_chars or stands_alone(text, start, start + len(item)):
                        found[item_id] = 0
                elif budget:
                    window = text[max(0, start - budget) : start + len(item) + budget]
                    distance = least_distance(masks, len(item), window, budget)
                    if distance is not None:
                        found[item_id] = min(distance, found.get(item_id, distance))
        return found


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every document that holds a benchmark item, and how closely.

    Letter case and white space do not count. An item may differ by `edit_rate`
    of its length in single-character edits. Items under `min_chars` characters
    count only word for word, between word boundaries, and those of fewer than
    MIN_WORDS words only as a whole line, since both occur by chance otherwise.
    Null items and those without a letter or digit are left out.

    Returns `doc_id`, `item_id` and `distance`. The items go to the tasks in
    blocks of at most about `block_chars` characters, with a pass over the
    documents for each. Null texts hold nothing; repeated rows are reported as
    often as they occur.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = [(r["item_id"], normalized(r["text"])) for r in part]
        hits = _search(docs, benchmark, [(i, t) for i, t in texts if any(map(str.isalnum, t))], edit_rate, min_chars)
        found = hits if found is None else found.union(hits)
    return found


def _search(docs: DataFrame, benchmark: DataFrame, items: list[tuple[int, str]], edit_rate: float, min_chars: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def hits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(shared.value, edit_rate, min_chars) if shared.value else None
        for batch in batches:
            rows = [
                (at, item_id, distance)
                for at, text in enumerate(batch["text"] if finder else [])
                for item_id, distance in finder.find(text).items()
            ]
            out = pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])
            yield out.assign(doc_id=batch["doc_id"].take(out["doc_id"].astype(int)).array)

    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.mapInPandas(hits, f"doc_id {doc_kind}, item_id {item_kind}, distance int")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The documents that hold no benchmark passage. Rows without an id stay."""
    found = materialize(benchmark_passages(docs, benchmark, edit_rate), "benchmark-passages")
    leaking = found.select(F.col("doc_id").alias("leaking doc_id")).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col("leaking doc_id"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in the whole corpus."""
    return benchmark_passages(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
