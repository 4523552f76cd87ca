"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their own check, dates, mail addresses and credentials are
replaced by others of the same format: a keyed Feistel network permutes all
values of a format. The same value gets the same pseudonym in every document,
so records stay linked, while only a holder of the key can undo it. Length,
separators and letter case stay, a card number keeps a valid check digit, a
date stays a date.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_FIRST, _LAST = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_CREDENTIAL = re.compile(r"""(?i)\b(?:token|secret|passwo?r?d|api[_-]?key)["']?\s*[=:]\s*["']?([A-Za-z0-9_+/.-]{8,})""")
_MAIL = re.compile(r"(?<![\w.%+-])([A-Za-z0-9][\w.%+-]*)@((?:[A-Za-z0-9-]+\.)+)[A-Za-z]{2,}")
_NUMBER = re.compile(r"(?<![\w.])[+(]?\d[\d ()./-]{4,}\d(?![\w])")
_ADDRESS = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
_DATE = re.compile(r"(\d{4})([-/.])(\d{1,2})\2(\d{1,2})|(\d{1,2})([-/.])(\d{1,2})\6(\d{4})")
_PHONE = re.compile(r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}")
_CARD = re.compile(r"\d(?:[ -]?\d){12,18}")
# Where a value can start and end in a run of numbers, and how long it can be.
_START, _END = re.compile(r"(?<!\d)()(?=[+(]?\d)"), re.compile(r"(\d)(?!\d)")
_SHORTEST, _LONGEST = 7, 37
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Permuter:
    """Keyed permutations of the values of a format."""

    def __init__(self, key: str):
        self._key = key.encode()[:64]

    def number(self, value: int, left: int, right: int, kind: str) -> int:
        """Permute 0 to ``left * right - 1`` by a Feistel network over the two factors."""
        a, b = divmod(value, right)
        for turn in range(ROUNDS):
            half = b if turn % 2 == 0 else a
            draw = int.from_bytes(blake2b(f"{kind}:{left}:{right}:{turn}:{half}".encode(), key=self._key).digest())
            a, b = ((a + draw) % left, b) if turn % 2 == 0 else (a, (b + draw) % right)
        return a * right + b

    def characters(self, value: str, kind: str) -> str:
        """Permute digits among digits and letters among letters of their case; all else stays."""
        kinds = [next((s for s in _ALPHABETS if c in s), "") for c in value]
        places = [i for i, s in enumerate(kinds) if s]
        number, sizes = 0, [1, 1]
        for n, i in enumerate(places):
            number = number * len(kinds[i]) + kinds[i].index(value[i])
            sizes[2 * n >= len(places)] *= len(kinds[i])
        number = self.number(number, *sizes, kind)
        out = list(value)
        for i in reversed(places):
            number, at = divmod(number, len(kinds[i]))
            out[i] = kinds[i][at]
        return "".join(out)

    def day(self, day: date) -> date:
        """Permute the days from 1900 to 2099."""
        size = _LAST - _FIRST + 1
        side = int(size**0.5) + 1
        place = day.toordinal() - _FIRST
        while True:  # the square is a little larger than the calendar
            place = self.number(place, side, side, "date")
            if place < size:
                return date.fromordinal(_FIRST + place)


def check_digit(body: str) -> int:
    """The Luhn digit that makes ``body`` valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(body))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _number(text: str, permuter: Permuter) -> str | None:
    """The pseudonym of a run of digits and separators; None if it is of no known kind."""
    if _ADDRESS.fullmatch(text):
        parts = [int(p) for p in text.split(".")]
        if max(parts) < 256:
            whole = permuter.number(int.from_bytes(bytes(parts)), 65536, 65536, "address")
            return ".".join(map(str, whole.to_bytes(4)))
        return None
    if found := _DATE.fullmatch(text):
        numbers = [int(g) for g in found.groups() if g and g.isdigit()]
        orders = ((0, 1, 2),) if found[1] else ((2, 0, 1), (2, 1, 0))
        for order in orders:
            try:
                day = permuter.day(date(*(numbers[i] for i in order)))
            except ValueError:
                continue
            fields = dict(zip(order, (day.year, day.month, day.day)))
            mark = found[2] or found[6]
            return mark.join(f"{fields[i]:0{len(p)}d}" for i, p in enumerate(text.split(mark)))
        return None
    if _CARD.fullmatch(text):
        digits = re.sub(r"\D", "", text)
        if check_digit(digits[:-1]) == int(digits[-1]):
            body = permuter.characters(digits[:-1], "card")
            new = iter(f"{body}{check_digit(body)}")
            return re.sub(r"\d", lambda _: next(new), text)
    if _PHONE.fullmatch(text):
        # the country code tells nothing about a person
        country = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
        return country + permuter.characters(text[len(country):], "phone")
    return None


def _numbers(text: str, permuter: Permuter) -> tuple[str, int]:
    """A run of digits and separators with every value of a known kind replaced, and how many there are.

    A sentence may go on with a bracket, a blank and a further number, so a run
    can hold several values, with blanks in them too. It is cut so that the
    fewest digits stay, in the fewest values. What goes on with a separator of
    its own, such as a version of five numbers, is something else and stays.
    """
    whole = _number(text, permuter)
    if whole is not None:
        return whole, 1
    starts, ends = ([m.end(1) for m in p.finditer(text)] for p in (_START, _END))
    # for the rest of the run from each start: digits covered, values (negative), and the values themselves
    best: list[tuple[int, int, tuple | None]] = [(0, 0, None)] * (len(starts) + 1)
    for i in range(len(starts) - 1, -1, -1):
        start, best[i] = starts[i], best[i + 1]
        for end in ends[bisect_left(ends, start + _SHORTEST):bisect_right(ends, start + _LONGEST)]:
            value = text[start:end]
            marks = set(value) & set("./-")
            if text[end:end + 1] in marks and text[end + 1:end + 2].isdigit() or (
                    start > 1 and text[start - 1] in marks and text[start - 2].isdigit()):
                continue
            new = _number(value, permuter)
            if new is not None:
                digits, values, after = best[bisect_left(starts, end)]
                option = digits + sum(map(str.isdigit, value)), values - 1, (start, end, new, after)
                best[i] = max(best[i], option, key=lambda o: o[:2])
    out, at, chain = [], 0, best[0][2]
    while chain:
        start, end, new, chain = chain
        out += text[at:start], new
        at = end
    return "".join(out) + text[at:], -best[0][1]


def pseudonymize(text: str, permuter: Permuter) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of replacements."""
    count = 0

    def group(kind: str, groups: tuple[int, ...]):
        def swap(m: re.Match) -> str:
            nonlocal count
            count += 1
            out = m[0]
            for g in groups:
                a, b = m.start(g) - m.start(), m.end(g) - m.start()
                out = out[:a] + permuter.characters(out[a:b], kind) + out[b:]
            return out
        return swap

    def number(m: re.Match) -> str:
        nonlocal count
        new, found = _numbers(m[0], permuter)
        count += found
        return new

    text = _NUMBER.sub(number, text)
    if "=" in text or ":" in text:
        text = _CREDENTIAL.sub(group("credential", (1,)), text)
    if "@" in text:
        text = _MAIL.sub(group("mail", (1, 2)), text)
    return text, count


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, n_chars to match, and ``replaced``, a count.

    Null and empty texts stay as they are and count 0; other columns and
    repeated rows pass through.
    """
    columns = [c for c in docs.columns if c != "replaced"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        permuter = Permuter(key)
        for batch in batches:
            done = [pseudonymize(t, permuter) if t else (t, 0) for t in batch["text"].where(batch["text"].notna(), None)]
            batch["text"], batch["replaced"] = [t for t, _ in done], [n for _, n in done]
            yield batch

    schema = docs.select(*columns, F.lit(0).alias("replaced")).schema
    changed = docs.select(*columns).mapInPandas(run, schema)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in columns else changed
