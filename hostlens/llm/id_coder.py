"""Compress token ids by arithmetic coding under mixed predictions.

A block of ids is cut into equal streams that are coded side by side, one id of
each at a time, so that numpy does the arithmetic. The streams share one
model, which starts anew in every block: how often each id occurs (order 0),
and which id came last after the same id (order 1) and after the same two
(order 2). The two predicted ids get shares of the probability that grow with
how often such predictions have been right; the rest goes by frequency.
"""

from __future__ import annotations

import struct

import numpy as np

MAX_ALPHABET = (1 << 16) - 1
# Ids in a stream at least, and streams in a block at most.
_STREAM_IDS = 512
_MAX_STREAMS = 4096

# Probabilities are parts of 2**24: frequencies are parts of 2**19, and each is weighed in 32nds.
_PRECISION = 24
_FREQUENCY_TOTAL = 1 << 19
_SHARES = 32
# Output words have 24 bits; the range spans more than one word at all times.
_WORD = 24
_WORD_MASK = (1 << _WORD) - 1
_PAIR_BITS = 18
_HEADER = struct.Struct("<III")

# What was told to follow a context that is new.
_NOTHING = (1 << 16) - 1
# How far a prediction is trusted next, from how far it was (0 for none, up to 15): after misses, then after hits.
_TRUST = np.array([[1 + t // 4 for t in range(16)], [min(t + 1, 15) for t in range(16)]]) << 16
# A step's event in a stream: the trusts of order 2 and 1, whether both agree, and whether each was right.
_EVENTS = np.arange(1 << 11)
_TRUST_TWO, _TRUST_ONE = _TRUST[_EVENTS >> 1 & 1, _EVENTS >> 7], _TRUST[_EVENTS & 1, _EVENTS >> 3 & 15]


class _Predictor:
    """The state that all streams of a block share; coder and decoder move it alike.

    A remembered prediction is one number: the step it was made in, its trust
    and the id. The greatest wins where several streams meet the same context, so
    the outcome does not depend on any order.
    """

    def __init__(self, alphabet: int):
        self.after_one = np.full(alphabet, _NOTHING)
        self.after_two = np.full(1 << _PAIR_BITS, _NOTHING)
        self.counts, self.events = np.zeros(alphabet, np.int64), np.zeros(len(_EVENTS), np.int64)
        self.new_ids, self.new_events = [], []
        self.step = self.refreshed = 0
        self.alphabet = alphabet
        self.refresh()

    def refresh(self) -> None:
        """Let what was seen so far set the probabilities; done ever more rarely as they settle."""
        self.refreshed = self.step
        if self.step:
            self.counts += np.bincount(np.concatenate(self.new_ids), minlength=self.alphabet)
            self.events += np.bincount(np.concatenate(self.new_events), minlength=len(_EVENTS))
            self.new_ids, self.new_events = [], []
        seen = np.cumsum(self.counts if self.step else np.ones_like(self.counts))
        self.below = np.arange(self.alphabet + 1)
        self.below[1:] += seen * (_FREQUENCY_TOTAL - self.alphabet) // seen[-1]
        self.width = np.diff(self.below)
        # Order 2 counts first where both are right.
        none, one, two, both = self.events.reshape(-1, 4).T
        two, total = two + both + 1, none + one + two + both + 4
        # A prediction that exists has one share at least, and one that does not has none.
        two, one = (np.maximum((_SHARES - 3) * right // total, 1) for right in (two, one + 1))
        kinds = _EVENTS[: len(two)]
        two, one = np.where(kinds >> 5, two, 0), np.where(kinds >> 1 & 15, one, 0)
        self.shares = two * _FREQUENCY_TOTAL, (two + one) * _FREQUENCY_TOTAL, _SHARES - two - one

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        """Divide the probability of every stream's next id, from its last two.

        Up to `end_two` it belongs to the id that order 2 predicts, up to
        `end_one` to that of order 1, and the rest to all ids by frequency.
        """
        self.last, self.pair = last, (before * 40_503 + last * 30_011) & ((1 << _PAIR_BITS) - 1)
        one, two = self.after_one[last], self.after_two[self.pair]
        self.id_one, self.id_two = one & 0xFFFF, two & 0xFFFF
        self.kind = two >> 11 & 0x1E0 | one >> 15 & 0x1E | (self.id_one == self.id_two)
        self.end_two, self.end_one, self.weight = (s[self.kind] for s in self.shares)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the next id of every stream; returns where its probability begins and how large it is."""
        self.step += 1
        right_one, right_two = ids == self.id_one, ids == self.id_two
        begin = np.where(right_one, self.end_two, self.end_one + self.weight * self.below[ids]) * ~right_two
        width = np.where(right_one, self.end_one - self.end_two, self.weight * self.width[ids])
        width = np.where(right_two, self.end_two, width)

        event, newest = self.kind << 2 | right_two << 1 | right_one, ids | self.step << 20
        np.maximum.at(self.after_one, self.last, newest | _TRUST_ONE[event])
        np.maximum.at(self.after_two, self.pair, newest | _TRUST_TWO[event])
        self.new_ids.append(ids)
        self.new_events.append(event)
        if self.step >= self.refreshed * 9 // 8 + 1:
            self.refresh()
        return begin, width


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to 65534; any number of them, none included."""
    if not len(ids):
        return _HEADER.pack(0, 0, 0)
    if ids.min() < 0 or ids.max() >= MAX_ALPHABET:
        raise ValueError(f"ids must lie in 0 to {MAX_ALPHABET - 1}")
    streams = min(-(-len(ids) // _STREAM_IDS), _MAX_STREAMS)
    steps, alphabet = -(-len(ids) // streams), int(ids.max()) + 1
    table = np.zeros(streams * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(streams, steps).T)

    model = _Predictor(alphabet)
    low, span = np.zeros(streams, np.int64), np.full(streams, 1 << 2 * _WORD)
    words, leaves = np.zeros((steps + 1, streams), np.int32), np.ones((steps + 1, streams), bool)
    before = last = np.zeros(streams, np.int64)
    for step, now in enumerate(table):
        model.predict(before, last)
        begin, width = model.learn(now)
        part = span >> _PRECISION
        low, span = low + part * begin, part * width
        # A word leaves once the range no longer reaches into it; a carry may still raise it.
        leaves[step] = full = span <= _WORD_MASK
        words[step] = low >> _WORD
        shift = full * _WORD
        low, span = np.where(full, low & _WORD_MASK, low) << shift, span << shift
        before, last = last, now
    words[steps] = (low + _WORD_MASK) >> _WORD
    # A stream's first word never carries, so no carry reaches the stream before it.
    packed = words.T[leaves.T]
    while (packed > _WORD_MASK).any():
        carry = packed >> _WORD
        packed &= _WORD_MASK
        packed[:-1] += carry[1:]
    data = packed.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return _HEADER.pack(len(ids), streams, alphabet) + leaves.sum(axis=0).astype("<u4").tobytes() + data.tobytes()


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that `encode_ids` was given."""
    count, streams, alphabet = _HEADER.unpack_from(data)
    if not count:
        return np.zeros(0, np.int64)
    ends = np.cumsum(np.frombuffer(data, "<u4", streams, _HEADER.size).astype(np.int64))
    packed = np.frombuffer(data, np.uint8, offset=_HEADER.size + 4 * streams).reshape(-1, 3).astype(np.int64)
    words = packed[:, 0] | packed[:, 1] << 8 | packed[:, 2] << 16
    # Past its end, a stream reads as zeros. Each gets the two that it can ask for.
    words = np.insert(words, np.repeat(ends, 2), 0)
    at = np.append(0, ends[:-1]) + 2 * np.arange(streams)

    model, steps = _Predictor(alphabet), -(-count // streams)
    value, at = words[at] << _WORD | words[at + 1], at + 2
    span, out = np.full(streams, 1 << 2 * _WORD), np.zeros((steps, streams), np.int64)
    before = last = np.zeros(streams, np.int64)
    by_frequency, made = None, -1
    for step in range(steps):
        if made != model.refreshed:
            by_frequency, made = np.repeat(np.arange(alphabet), np.diff(model.below)), model.refreshed
        model.predict(before, last)
        part = span >> _PRECISION
        # The quotients are exact: both sides have fewer bits than a double holds.
        wanted = (value / part).astype(np.int64)
        # Where a prediction holds, the place among the frequencies means nothing.
        now = by_frequency.take(((wanted - model.end_one) / model.weight).astype(np.int64), mode="clip")
        now = np.where(wanted < model.end_two, model.id_two, np.where(wanted < model.end_one, model.id_one, now))
        begin, width = model.learn(now)
        value, span = value - part * begin, part * width
        full = span <= _WORD_MASK
        shift = full * _WORD
        value, span = value << shift | words[at] * full, span << shift
        at = at + full
        out[step] = now
        before, last = last, now
    return out.T.ravel()[:count]
