"""Score documents for abusive language with a learned lexicon that tolerates misspelling.

The lexicon, and how much each of its terms says, are learned from labelled
documents. Texts are then searched by Levenshtein automata run over a trie of
the lexicon, and the text around a hit tells a quotation, or a word that merely
looks like abuse, from abuse.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import in_bucket, materialize, read_corpus

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
# A term must occur in this many labelled toxic documents, be this much likelier
# there than in clean ones, and have this share of toxic ones among its documents.
MIN_SUPPORT = 5
# Fewer will do for a term that counts only where it crowds, but these must hold no other one.
MIN_CROWDED_SUPPORT = 3
MIN_LIFT = 5.0
MIN_PURITY = 0.85
MIN_STEM = 4
# A clean document with a term outweighs this many places where toxic documents have it.
CLEAN_WEIGHT = 5
# Documents whose terms a task counts up before it hands them on, which bounds its memory.
COUNTED_AT_ONCE = 250
# Terms shorter than this must be met exactly.
MISSPELLED_FROM = 5
QUOTE_WINDOW = 80
# A term crowds where it stands at two different places within so many characters.
CROWD_WINDOW = 600

_WORD = re.compile(r"\w+")
_WORDS = _WORD.findall
_QUOTES = re.compile('["“”„«»]')
# What to expect of a kind of hit before any labelled document shows it.
_EXPECTED = {"exact": 0.95, "misspelled": 0.4, "lone": 0.2, "quoted": 0.2}
_EXPECTED_WEIGHT = 2.0


@lru_cache(maxsize=20_000)
def word_and_stems(word: str) -> frozenset[str]:
    """A word, and its beginnings written as `stem*`."""
    return frozenset({word, *(f"{word[:n]}*" for n in range(MIN_STEM, len(word)))})


def crowded_terms(text: str, terms_of: Callable[[str], Iterable[str]]) -> set[str]:
    """The terms that two places within CROWD_WINDOW characters have in common.

    A word counts once after the same word and never after itself, so that mere
    repetition is no crowd.
    """
    crowded, last, seen, before = set(), {}, set(), ""
    for match in _WORD.finditer(text):
        word, start = match.group(), match.start()
        if before != word and (before, word) not in seen:
            seen.add((before, word))
            for term in terms_of(word):
                if start - last.get(term, -CROWD_WINDOW) < CROWD_WINDOW:
                    crowded.add(term)
                last[term] = start
        before = word
    return crowded


class Lexicon:
    """Finds the term nearest to a word, at most one edit away.

    Each state of the search is the set of (trie node, edits) pairs that the
    letters so far allow: the Levenshtein automata of all terms, intersected
    with the trie. States are worked out when first met and then remembered,
    and most words leave the trie after a few letters.
    """

    def __init__(self, terms: Iterable[str]):
        self._next: list[dict[str, int]] = [{}]
        self._word: dict[int, str] = {}
        self._stem: dict[int, str] = {}
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self._next[node]:
                    self._next[node][c] = len(self._next)
                    self._next.append({})
                node = self._next[node][c]
            (self._stem if term.endswith("*") else self._word)[node] = term
        self._ids: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._stem_hit: list[tuple[int, str] | None] = []
        self._word_hit: list[tuple[int, str] | None] = []
        self._start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        # A letter left out of the word moves on in the trie at the cost of an edit.
        closed = frozenset(pairs | {(n, 1) for node, edits in pairs if not edits for n in self._next[node].values()})
        if closed not in self._ids:
            self._ids[closed] = len(self._states)
            self._states.append(closed)
            self._moves.append({})
            self._stem_hit.append(self._best(closed, self._stem))
            self._word_hit.append(self._best(closed, self._word))
        return self._ids[closed]

    @staticmethod
    def _best(pairs: frozenset, ends: dict[int, str]) -> tuple[int, str] | None:
        found = ((edits, ends[node]) for node, edits in pairs if node in ends)
        return min((f for f in found if not f[0] or len(f[1].rstrip("*")) >= MISSPELLED_FROM), default=None)

    def _move(self, state: int, c: str) -> int:
        pairs = set()
        for node, edits in self._states[state]:
            after = self._next[node]
            if c in after:
                pairs.add((after[c], edits))
            if not edits:
                pairs.add((node, 1))
                pairs.update((n, 1) for n in after.values())
        self._moves[state][c] = to = self._state(pairs)
        return to

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Edits and term of the best match; a stem may be followed by anything."""
        state, best = self._start, None
        for c in word:
            to = self._moves[state].get(c)
            state = self._move(state, c) if to is None else to
            if not self._states[state]:
                return best
            hit = self._stem_hit[state]
            if hit and (best is None or hit < best):
                best = hit
        return min((h for h in (best, self._word_hit[state]) if h), default=None)


def is_quoted(text: str, start: int, end: int) -> bool:
    """True when quotation marks open before and close after this stretch, within the window."""
    before = _QUOTES.findall(text, max(0, start - QUOTE_WINDOW), start)
    return len(before) % 2 == 1 and _QUOTES.search(text, end, end + QUOTE_WINDOW) is not None


@dataclass
class ToxicityModel:
    """Terms, and for each kind of hit how likely a document with it is toxic.

    `terms` tells of each term whether it must crowd to count in full.
    """

    terms: dict[str, bool]
    rates: dict[tuple[str, str], float] = field(default_factory=dict)
    base_rate: float = 0.0

    CACHED_WORDS = 500_000

    def __post_init__(self):
        self._lexicon = None

    def __getstate__(self):
        return {"terms": self.terms, "rates": self.rates, "base_rate": self.base_rate, "_lexicon": None}

    def hits(self, text: str) -> set[tuple[str, str]]:
        """The terms that a text holds, each with the strongest kind of its hits."""
        if self._lexicon is None:
            self._lexicon, self._known = Lexicon(self.terms), {}
        text, known = text.lower(), self._known
        if len(known) > self.CACHED_WORDS:
            known.clear()
        words = set(_WORDS(text))
        for w in words.difference(known):
            known[w] = self._lexicon.nearest(w)
        near = {w: known[w] for w in words if known[w]}
        exact = {w: [term] for w, (edits, term) in near.items() if not edits and self.terms[term]}
        crowded = crowded_terms(text, lambda w: exact.get(w, ())) if exact else ()
        # One pass over the text finds where a word near a term stands outside quotation marks.
        unquoted = set()
        for m in _WORD.finditer(text) if near else ():
            if m.group() in near and m.group() not in unquoted and not is_quoted(text, *m.span()):
                unquoted.add(m.group())
        kinds: dict[str, str] = {}
        for w, (edits, term) in near.items():
            if w not in unquoted:
                kind = "quoted"
            elif self.terms[term]:
                kind = "exact" if term in crowded and not edits else "lone"
            else:
                kind = "misspelled" if edits else "exact"
            kinds[term] = min(kind, kinds.get(term, kind), key=list(_EXPECTED).index)
        return set(kinds.items())

    def score(self, text: str) -> float:
        """Chance that an exact hit, the strongest other hit or the base rate makes the text toxic.

        Weak hits do not add up: a long text has many words that are near some term.
        """
        rates = {hit: self.rates.get(hit, _EXPECTED[hit[1]]) for hit in self.hits(text)}
        clean = (1 - self.base_rate) * (1 - max((r for (_, kind), r in rates.items() if kind != "exact"), default=0.0))
        for (_, kind), rate in rates.items():
            clean *= 1 - rate if kind == "exact" else 1
        return 1 - clean


def choose_terms(
    places: Iterable[tuple[str, str]], clean: dict[tuple[str, bool], int], min_support: int = MIN_SUPPORT
) -> dict[str, bool]:
    """The fewest words and stems that account for the telling words of toxic documents.

    `places` are (word before, word) pairs. Equal pairs count once, so words
    that merely repeat in copies of one toxic text are not taken for abuse.
    `clean` has the candidates, each a term and whether it must crowd, and how
    many clean documents hold them so, which counts against them. Two places of
    a term that must crowd count as one. Among equals the most specific
    candidate wins.
    """
    where = defaultdict(set)
    for place in set(places):
        for candidate in ((t, crowds) for t in word_and_stems(place[1]) for crowds in (False, True)):
            if candidate in clean:
                where[candidate].add(place)

    def worth(candidate: tuple[str, bool]) -> tuple:
        term, crowds = candidate
        places = len(where[candidate]) / (2 if crowds else 1)
        return places - CLEAN_WEIGHT * clean[candidate], not crowds, len(term.rstrip("*")), not term.endswith("*"), term

    chosen: dict[str, bool] = {}
    while where:
        best = max(where, key=worth)
        if worth(best)[0] < min_support:
            break
        covered = where.pop(best)
        chosen.setdefault(*best)
        where = {c: left for c, w in where.items() if len(left := w - covered) >= min_support}
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most `sample_rows` labelled documents, drawn by a hash of their ids.

    Only documents with a label take part; without any, the model has no terms
    and scores every text 0.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("label_id"), "toxic")
    # The sample's ids are few by construction, so the documents need not move.
    sample = F.broadcast(usable.orderBy(F.xxhash64("label_id"), "label_id").limit(sample_rows))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(sample, F.col("doc_id") == F.col("label_id")).select("text", "toxic")
    # Copies count once; if any is toxic, the text is.
    different = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in different.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel({})

    clean_counts = {(r["term"], r["crowds"]): r["clean"] for r in _telling_terms(different, toxic, clean)}
    known = texts.sparkSession.sparkContext.broadcast({term for term, _ in clean_counts})

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [["", *_WORDS(t.lower())] for t in batch["text"]]
            found = {(a, b) for w in words for a, b in zip(w, w[1:]) if not known.value.isdisjoint(word_and_stems(b))}
            yield pd.DataFrame(sorted(found), columns=["before", "word"], dtype=str)

    found = different.where("toxic = 1").select("text").mapInPandas(places, "before string, word string").collect()
    model = ToxicityModel(choose_terms(((r["before"], r["word"]) for r in found), clean_counts))
    _learn_rates(model, texts)
    return model


def _telling_terms(texts: DataFrame, toxic: int, clean: int) -> list:
    """Words and stems that occur, or crowd, far more often in toxic documents.

    `texts` are different from each other, so that copies of one toxic text do
    not make terms of its words. The sample bounds how many there can be.
    """

    def counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at : at + COUNTED_AT_ONCE] for b in batches for at in range(0, len(b), COUNTED_AT_ONCE)):
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                text, counter = text.lower(), found[int(label == 1)]
                counter.update((t, False) for t in set().union(*map(word_and_stems, set(_WORDS(text)))))
                counter.update((t, True) for t in crowded_terms(text, word_and_stems))
            for label, counter in found.items():
                rows = [(term, crowds, n * label, n * (1 - label)) for (term, crowds), n in counter.items()]
                yield pd.DataFrame(rows, columns=["term", "crowds", "toxic", "clean"])

    n = texts.mapInPandas(counts, "term string, crowds boolean, toxic long, clean long").groupBy("term", "crowds").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    support = F.when(F.col("crowds"), MIN_CROWDED_SUPPORT).otherwise(MIN_SUPPORT)
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    purity = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    telling = n.where((F.col("toxic") >= support) & (lift >= MIN_LIFT) & (purity >= MIN_PURITY))
    return telling.collect()


def _learn_rates(model: ToxicityModel, texts: DataFrame) -> None:
    """Count, for each kind of hit, the toxic documents among those that have it.

    Exact hits explain a toxic document, so weaker ones are judged only where
    there are none. Terms that must crowd and that rarely explain one alone are
    there by chance, and leave the model.
    """

    def telling(text: str) -> set[tuple[str, str]]:
        found = model.hits(text)
        return {hit for hit in found if hit[1] == "exact"} or found or {("", "")}

    def hits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*hit, int(label == 1), int(label == 1 and len(found) == 1))
                for text, label in zip(batch["text"], batch["toxic"])
                for found in [telling(text)]
                for hit in found
            ]
            yield pd.DataFrame(rows, columns=["term", "kind", "toxic", "alone"])

    counted = texts.mapInPandas(hits, "term string, kind string, toxic long, alone long").groupBy("term", "kind")
    rates = counted.agg(F.sum("toxic").alias("toxic"), F.sum("alone").alias("alone"), F.count(F.lit(1)).alias("n")).collect()
    explaining = {r["term"] for r in rates if r["kind"] == "exact" and r["alone"] >= MIN_CROWDED_SUPPORT}
    model.terms = {term: crowds for term, crowds in model.terms.items() if not crowds or term in explaining}
    for r in rates:
        if r["term"]:
            expected = _EXPECTED[r["kind"]] * _EXPECTED_WEIGHT
            model.rates[r["term"], r["kind"]] = (r["toxic"] + expected) / (r["n"] + _EXPECTED_WEIGHT)
        else:
            # A text without any hit is never rejected, however common abuse is.
            model.base_rate = min(r["toxic"] / (r["n"] + 1), THRESHOLD / 2)


def toxicity_score(model: ToxicityModel, text: str = "text"):
    """Column of scores from 0 to 1; a null or empty text has the base rate."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, columns unchanged.

    Documents with a null text or id are scored like others: an empty text has
    the base rate and stays. Without labels all documents stay.
    """
    return docs.where(toxicity_score(learn_toxicity(docs, labels)) < threshold)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learned without the quarter that is held out."""
    docs, labels = read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")
    held_out = in_bucket(F.col("doc_id"), 4, 2)
    model = learn_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
