"""Score whole texts with a hidden Markov language model trained on the corpus.

The model's states emit symbols: the most frequent words stand for themselves,
all others for the group of their ending. A grouped word then has its share of
the group by its count in the corpus. Every word, known or not, so has a
probability, and the model stays small however large the vocabulary grows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import hashed_sample, in_bucket, materialize, read_corpus, text_bytes
from hostlens.llm.hidden_markov import HiddenMarkov, expected_counts, from_flat_counts, log10_likelihood

STATES = 8
OWN_SYMBOLS = 4_096
GROUPS = 512
ENDING = 3
# Words looked up in memory; the rest are looked up by a join.
FREQUENT_WORDS = 300_000
# The training starts from a model fitted on so many texts, then takes all of them in.
FIRST_TEXTS = 1_000
FIRST_TURNS = 12
TURNS = 2
# A text ends with this word, which no text can hold.
END = ""
_FLUSHED_WORDS = 1_000_000


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: `word`, `n`."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.lower().split())
            counts[b""] += len(batch)
            if len(counts) > _FLUSHED_WORDS:
                yield _frame(counts)
                counts.clear()
        if counts:
            yield _frame(counts)

    return texts.select(text_bytes().alias("text")).mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frame(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": [w.decode() for w in counts], "n": np.fromiter(counts.values(), np.int64, len(counts))})


def _group(word: str) -> int:
    return zlib.crc32(word[-ENDING:].encode()) % GROUPS


@dataclass
class Vocabulary:
    """The frequent words, most frequent first, and the totals of the whole training corpus."""

    words: list[str]
    counts: np.ndarray
    own: int
    tokens: int
    distinct: int
    group_totals: np.ndarray

    def __post_init__(self):
        self._index = None

    @property
    def index(self) -> dict[bytes, int]:
        if self._index is None:
            self._index = {w.encode(): i for i, w in enumerate(self.words)}
        return self._index

    @property
    def symbols(self) -> int:
        return self.own + GROUPS


def learn_vocabulary(counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
    """Collect the words above the lowest count at which they are at most `frequent_words`."""
    level = F.floor(F.log2("n") * 4)
    tokens, distinct, least = 0, 0, None
    for r in counts.groupBy(level.alias("level")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        tokens, distinct = tokens + r["n"], distinct + r["words"]
        if distinct <= frequent_words:
            least = r["level"]
    frequent = (level >= least) | (F.col("word") == END) if least is not None else F.col("word") == END
    rows = sorted(((r["n"], r["word"]) for r in counts.where(frequent).collect()), reverse=True)
    words, n = [w for _, w in rows], np.array([n for n, _ in rows], np.int64)
    own = min(OWN_SYMBOLS, len(words))
    if END in words[own:] or END not in words:
        # The end is always a symbol of its own.
        at = words.index(END) if END in words else None
        end = n[at] if at is not None else 0
        words, n = [END, *(w for w in words if w != END)], np.concatenate([[end], n if at is None else np.delete(n, at)])
        own = max(own, 1)
    # Each group also has room for one word never seen.
    totals = np.ones(GROUPS)
    group = (F.crc32(F.right("word", F.lit(ENDING)).cast("binary")) % GROUPS).alias("group")
    for r in counts.groupBy(group).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[r["group"]] += r["n"]
    for w, c in zip(words[:own], n[:own]):
        if c:
            totals[_group(w)] -= c + 1
    return Vocabulary(words, n, own, tokens, distinct, totals)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, training: Column) -> DataFrame:
    """Each text as symbols, with what its frequent words add to its scores.

    `known_log` is the sum of log10(count + 1) over frequent words, `share_log`
    the part of it that counts towards shares of groups less the groups'
    totals, and `rare` has the other words, joined by spaces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        log_counts, log_totals = np.log10(v.counts + 1.0), np.log10(v.group_totals)
        groups = np.array([_group(w) for w in v.words], np.int64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [*text.lower().split(), b""]
                at = np.array([v.index.get(w, -1) for w in words])
                rare = [words[i].decode() for i in np.flatnonzero(at < 0)]
                frequent, grouped = at[at >= 0], at[at >= v.own]
                group = groups[at]
                group[at < 0] = [_group(w) for w in rare]
                own = (at >= 0) & (at < v.own)
                symbols = np.where(own, at, v.own + group).astype("<u2")
                share = log_counts[grouped].sum() - log_totals[group[~own]].sum()
                known = int((v.counts[frequent] > 0).sum())
                rows.append((len(words), known, log_counts[frequent].sum(), share, " ".join(rare) if rare else None, symbols.tobytes()))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "known_log", "share_log", "rare", "symbols"])
            yield pd.concat([batch.drop(columns="text"), out], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), training.alias("training"), text_bytes().alias("text"))
    return rows.mapInPandas(
        encoded,
        f"doc_id {kind}, row long, training boolean, n_tokens long, n_frequent long, known_log double, share_log double, rare string, symbols binary",
    )


def _sequences(symbols: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(s, "<u2") for s in symbols]


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, turns: int = TURNS) -> HiddenMarkov:
    """Baum-Welch: every turn adds up expected counts over all training texts.

    The first model comes from a bounded sample, so that few turns over the
    whole corpus are enough.
    """
    texts = encoded.where("training").select("row", "symbols")
    first = _sequences(hashed_sample(texts, "row", FIRST_TEXTS).toPandas()["symbols"])
    frequencies = np.bincount(np.concatenate([*first, np.zeros(0, int)]).astype(int), minlength=vocabulary.symbols)
    model = HiddenMarkov.random(states, frequencies / max(1, frequencies.sum()) * 1000)
    for _ in range(FIRST_TURNS):
        model = from_flat_counts(model, expected_counts(model, first))
    for _ in range(turns):
        model = from_flat_counts(model, _corpus_counts(texts, model))
    return model


def _corpus_counts(texts: DataFrame, model: HiddenMarkov) -> np.ndarray:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = expected_counts(shared.value, (s for batch in batches for s in _sequences(batch["symbols"])))
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"at": at, "n": counts[at]})

    total = np.zeros(model.start.size + model.steps.size + model.emits.size)
    summed = texts.select("symbols").mapInPandas(counted, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total[summed["at"]] = summed["n"]
    return total


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where `training` holds and score all of them.

    Returns `doc_id`, `n_tokens` (words and one end), `n_known` (those seen in
    training), `train_tokens`, `base_score` and `score`: log10 probabilities of
    the whole text by word counts alone and by the hidden Markov model. A null
    or empty text is its end alone. Repeated rows are scored one by one.
    """
    counts = materialize(word_counts(docs.where(training)), "word-counts")
    vocabulary = learn_vocabulary(counts)
    encoded = materialize(encode_texts(docs, vocabulary, training), "encoded-texts")
    model = docs.sparkSession.sparkContext.broadcast(train(encoded, vocabulary))

    @F.pandas_udf("double")
    def likelihood(symbols: pd.Series) -> pd.Series:
        return pd.Series(log10_likelihood(model.value, _sequences(symbols)) if len(symbols) else [], dtype="float64")

    rare = encoded.select("row", F.explode(F.split("rare", " ")).alias("word")).join(counts, "word")
    found = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("n_rare"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    evenly = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    scored = encoded.select("doc_id", "row", "n_tokens", "n_frequent", "known_log", "share_log", likelihood("symbols").alias("path_log"))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * evenly).alias("base_score"),
        (F.col("path_log") + F.col("share_log") + rare_log).alias("score"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned without the seventh that is held out."""
    held_out = in_bucket(F.col("doc_id"), 7, 2)
    scores = score_texts(read_corpus(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
