"""Replace personal data in texts by pseudonyms of the same format.

Each value is moved to another valid value of its format by a keyed
permutation, a Feistel network over the numbers of all such values. One key
gives one permutation, so equal values stay equal across documents and can be
linked, two different values never become the same, and only the holder of the
key can turn them back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt, prod
from secrets import token_hex

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.common import read_corpus

ROUNDS = 8

_EMAIL = re.compile(r"(?<![\w.+-])([A-Za-z0-9][\w.+-]*)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.A)
# Stretches that can hold a formatted number; what they are is decided below.
_NUMBERS = re.compile(r"(?<![\w.])(?:\+|\(|[A-Z]{2})?\d[\w ().+/-]*", re.A)
_FORMATS = [
    ("date", re.compile(r"\d{4}([-/.])\d\d\1\d\d(?!\w)|\d\d?([-/.])\d\d?\2\d{4}(?!\w)", re.A)),
    ("address", re.compile(r"\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)", re.A)),
    ("account", re.compile(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", re.A)),
    ("insurance", re.compile(r"\d{3}-\d\d-\d{4}(?!\w)", re.A)),
    ("phone", re.compile(r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,5}){2,4}(?!\w)", re.A)),
    ("card", re.compile(r"\d(?:[ -]?\d){12,18}(?!\w)", re.A)),
]
# Countries by the number of characters in their account numbers.
_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT_LENGTHS = {country: length for length, countries in _COUNTRIES.items() for country in countries.split()}
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


class Permutation:
    """A keyed one-to-one map of the numbers 0 to size - 1, for any size."""

    def __init__(self, key: bytes, backwards: bool = False):
        self._key, self._backwards = key, backwards

    def _round(self, kind: str, size: int, turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {size} {turn} {half}".encode(), key=self._key, digest_size=32).digest(), "big")

    def _step(self, kind: str, size: int, x: int) -> int:
        side = isqrt(size - 1) + 1
        a, b = divmod(x, side)
        if self._backwards:
            for turn in reversed(range(ROUNDS)):
                a, b = (b - self._round(kind, size, turn, a)) % side, a
        else:
            for turn in range(ROUNDS):
                a, b = b, (a + self._round(kind, size, turn, b)) % side
        return a * side + b

    def move(self, kind: str, size: int, x: int, allowed: Callable[[int], bool] = lambda _: True) -> int:
        """Follow the permutation of the surrounding square until it is back on an allowed number."""
        x = self._step(kind, size, x)
        while x >= size or not allowed(x):
            x = self._step(kind, size, x)
        return x


def _mixed(digits: list[int], bases: list[int]) -> int:
    x = 0
    for d, base in zip(digits, bases):
        x = x * base + d
    return x


def _unmixed(x: int, bases: list[int]) -> list[int]:
    out = []
    for base in reversed(bases):
        x, d = divmod(x, base)
        out.append(d)
    return out[::-1]


def _refill(pattern: str, digits: str) -> str:
    """Put other digits in the places of the pattern's."""
    following = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(following), pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _valid_card(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _card(p: Permutation, text: str) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not _valid_card(digits):
        return None
    # The first digit names the network; the last follows from the others.
    size = 10 ** (len(digits) - 2)
    # A card that begins another number is read first, so the pseudonym must begin with one only if the number does.
    # Sixteen digits always count, so that the spaces in a number do not change its pseudonym.
    begins = {len(re.sub(r"[^0-9]", "", shorter)) for shorter in _readings("card", text)[:-1]} | ({16} if len(digits) > 16 else set())
    allowed = lambda x: _valid_card(new := full(x)) and all(_valid_card(new[:n]) == _valid_card(digits[:n]) for n in begins)
    full = lambda x: (body := f"{digits[0]}{x:0{len(digits) - 2}}") + luhn_digit(body)
    return _refill(text, full(p.move("card", size, int(digits[1:-1]), allowed)))


def _phone(p: Permutation, text: str) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+1|", text)[0]
    digits = re.sub(r"[^0-9]", "", text[len(country) :])
    if not 6 <= len(digits) <= 12:
        return None
    # Area and exchange codes of ten-digit numbers start with 2 to 9; what starts otherwise stays so.
    codes = (0, 3) if len(digits) == 10 else ()
    least = [2 if i in codes and d > "1" else 0 for i, d in enumerate(digits)]
    bases = [8 if n else 2 if i in codes else 10 for i, n in enumerate(least)]
    x = p.move("phone", prod(bases), _mixed([int(d) - n for d, n in zip(digits, least)], bases))
    return country + _refill(text[len(country) :], "".join(str(d + n) for d, n in zip(_unmixed(x, bases), least)))


def _insurance(p: Permutation, text: str) -> str | None:
    def valid(x: int) -> bool:
        area, group, serial = x // 10**6, x // 10**4 % 100, x % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    x = int(text.replace("-", ""))
    return _refill(text, f"{p.move('insurance', 10**9, x, valid):09}") if valid(x) else None


def _address(p: Permutation, text: str) -> str | None:
    parts = text.split(".")
    if any(int(n) > 255 or n != str(int(n)) for n in parts):
        return None
    return ".".join(map(str, _unmixed(p.move("address", 2**32, _mixed(list(map(int, parts)), [256] * 4)), [256] * 4)))


def _date_order(parts: list[str]) -> str | None:
    """Which part is which: year first, or month first wherever that can be."""
    if len(parts[0]) == 4:
        return "ymd"
    return "mdy" if int(parts[0]) <= 12 else "dmy"


def _date(p: Permutation, text: str) -> str | None:
    mark = re.search(r"[^0-9]", text)[0]
    parts = text.split(mark)
    order = _date_order(parts)
    at = dict(zip(order, parts))
    try:
        day = date(int(at["y"]), int(at["m"]), int(at["d"])).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    padded = all(len(n) > 1 for n in parts)

    def written(x: int) -> list[str]:
        d = date.fromordinal(_FIRST_DAY + x)
        values = {"y": f"{d.year}", "m": f"{d.month:02}" if padded else f"{d.month}", "d": f"{d.day:02}" if padded else f"{d.day}"}
        return [values[c] for c in order]

    # Stay among dates that are read in the same order and with the same padding.
    same = lambda x: _date_order(written(x)) == order and all(len(n) > 1 for n in written(x)) == padded
    return mark.join(written(p.move("date", _LAST_DAY - _FIRST_DAY + 1, day - _FIRST_DAY, same)))


def _account(p: Permutation, text: str) -> str | None:
    plain = text.replace(" ", "")
    check = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if check(plain) != 1:
        return None
    digits = re.sub(r"[^0-9]", "", plain[4:])

    def full(x: int) -> str:
        moved = _refill(plain[4:], f"{x:0{len(digits)}}") if digits else plain[4:]
        return plain[:2] + f"{98 - check(plain[:2] + '00' + moved):02}" + moved

    # An account that begins a longer number is read first, so the pseudonym must not begin with one.
    begins = [len(shorter.replace(" ", "")) for shorter in _readings("account", text)[:-1]]
    allowed = lambda x: all(check(full(x)[:n]) != 1 for n in begins)
    following = iter(full(p.move("account", 10 ** len(digits), int(digits or 0), allowed)))
    return re.sub(r"[^ ]", lambda _: next(following), text)


def _email_name(p: Permutation, name: str) -> str:
    """Letters become letters of the same case, digits become digits."""
    kept = [c for c in name if c.isalnum()]
    bases = [10 if c.isdigit() else 26 for c in kept]
    values = [int(c) if c.isdigit() else ord(c.lower()) - 97 for c in kept]
    moved = iter(_unmixed(p.move(f"email {bases}", prod(bases), _mixed(values, bases)), bases))

    def other(c: str) -> str:
        if not c.isalnum():
            return c
        new = next(moved)
        return str(new) if c.isdigit() else chr(new + (65 if c.isupper() else 97))

    return "".join(map(other, name))


_MOVERS = {"date": _date, "address": _address, "account": _account, "insurance": _insurance, "phone": _phone, "card": _card}


def _readings(kind: str, text: str) -> list[str]:
    """What a match can stand for, in the order to try: other digits or words may follow a number after a space.

    The order depends only on what pseudonyms keep, so that they are read back
    as they were written.
    """
    if kind not in ("card", "account", "phone"):
        return [text]
    shorter = [text[: m.start()] for m in re.finditer(r"(?<=\w)[^\w]", text)]
    if kind == "card":
        # A first group of fewer than four digits is no part of a card, but may stand before one.
        return [*(s for s in shorter if re.match(r"\d{4}", text) and len(re.sub(r"[^0-9]", "", s)) >= 13), text]
    if kind == "account":
        return [*(s for s in shorter if len(s.replace(" ", "")) == _ACCOUNT_LENGTHS.get(text[:2])), text]
    return [text, *reversed(shorter)]


def _values_at(p: Permutation, text: str, at: int) -> Iterator[tuple[str, int, str]]:
    """Kind, end and pseudonym of each valid reading of the text from here on."""
    for kind, pattern in _FORMATS:
        if m := pattern.match(text, at):
            for value in _readings(kind, m[0]):
                new = _MOVERS[kind](p, value) if pattern.fullmatch(value) else None
                if new is not None:
                    yield kind, at + len(value), new


def personal_data(p: Permutation, text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and pseudonym of every value found, in text order."""
    found = []
    if "@" in text:
        found += [("email", *m.span(1), _email_name(p, m[1])) for m in _EMAIL.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for stretch in _NUMBERS.finditer(text):
        at, end = stretch.span()
        while at < end:
            if (text[at].isdigit() or text[at] in "+(" or text[at].isupper()) and not (at and text[at - 1].isalnum()):
                for kind, stop, new in _values_at(p, text, at):
                    if not any(a < stop and at < b for a, b in taken):
                        found.append((kind, at, stop, new))
                        at = stop - 1
                        break
            at += 1
    yield from sorted(found, key=lambda f: f[1])


def pseudonymize(text: str, key: bytes, restore: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, or turned back, and the kind, start and length of each in the result."""
    parts, spans, at, length = [], [], 0, 0
    for kind, start, end, new in personal_data(Permutation(key, restore), text):
        parts += [text[at:start], new]
        length += start - at
        spans.append((kind, length, len(new)))
        length, at = length + len(new), end
    return "".join([*parts, text[at:]]), spans


def pseudonymize_documents(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace e-mail names, phone, card, account and insurance numbers, dates and network addresses.

    Numbers count only if they are valid in their format: check digits must
    agree and dates exist. Returns `doc_id`, `text` and `replaced`, the kind,
    start and length of each pseudonym. With the same key and `restore`, the
    original texts come back. A null text stays null, with nothing replaced.
    """

    @F.pandas_udf("text string, replaced array<struct<kind: string, start: int, length: int>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else pseudonymize(t, key, restore) for t in texts]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    return docs.select("doc_id", replaced("text").alias("new")).select("doc_id", "new.text", "new.replaced")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms.

    The session setting `spark.hostlens.pseudonymKey` holds the secret key.
    Without one, a random key links values within this result only.
    """
    key = spark.conf.get("spark.hostlens.pseudonymKey", None) or token_hex(32)
    return pseudonymize_documents(read_corpus(spark, root, "documents"), key.encode())
