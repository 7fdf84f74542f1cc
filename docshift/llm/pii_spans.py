"""Personal data in texts, also where it is disguised, as spans of the source text.

Identifiers are looked for twice: in the text itself, and in a normal form of it
in which look-alike letters, spelled-out digits and written-out "at" and "dot" are
put back.  The normal form is built from segments that remember which source
characters they stand for, so what is found there is reported, and can be
redacted, at its place in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# a run of digits is only tried from its first one: what fails there fails from the others too
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses, found from their @ signs so that long words cost no retries."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        else:
            free = at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """``(kind, start, end)`` of plain identifiers, by kind as in ``KINDS`` and then by start."""
    found = [("email", a, b) for a, b in emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: Letters and signs that look like ASCII ones: Cyrillic, Greek and full-width forms.
LOOKALIKES = {
    **dict(zip("аеорсухіјѕԁһӏВАЕКМНОРСТХ", "aeopcyxijsdhlBAEKMHOPCTX")),
    **dict(zip("οανερικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "oavepiktABEZHIKMNOPTYX")),
    **{chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)},
    "‐": "-", "‑": "-", "–": "-", "−": "-", "．": ".", "․": ".", "﹫": "@",
}
#: Spelled digits in English, French, German and Spanish, each from zero to nine.
SPELLED_DIGITS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_LOOKS = str.maketrans(LOOKALIKES)
_STRANGE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")
_NUMBER_WORD = "(?:" + "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True)) + ")"
#: At least this many spelled digits in a row count as a number.
LEAST_SPELLED = 4
_OPEN, _CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
_DISGUISED = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@|arobase|arroba){_CLOSE}|(?<=[\w]) (?:at|AT) (?=[\w-]{{1,63}}(?: (?:dot|DOT) |{_OPEN}dot)))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.|punkt|point|punto){_CLOSE}|(?<=[\w]) (?:dot|DOT) (?=\w))"
    rf"|(?P<plus>\bplus (?={_NUMBER_WORD}\b|[0-9]))"
    rf"|(?P<digits>\b{_NUMBER_WORD}(?:[ -]{_NUMBER_WORD}){{{LEAST_SPELLED - 1},}}\b)",
    re.IGNORECASE,
)
_WORD = re.compile(r"\w+")
# these two are searched in lower case
_BRACKETED = re.compile(r"[\[({<] ?(?:dot|(?:at|@|\.|arobase|arroba|punkt|point|punto) ?[\])}>])")
_PLUS = re.compile(rf"plus (?:[0-9]|{_NUMBER_WORD})")


def _lower(text: str) -> str:
    """Lower case as patterns that ignore case see it: to them these letters equal ASCII ones."""
    return text.lower() if text.isascii() else text.replace("ſ", "s").replace("ı", "i").replace("İ", "i").lower()


def maybe_disguised(text: str) -> bool:
    """A quick test that most texts fail, but none with a disguise: a written-out sign, or enough spelled digits in a row."""
    low = _lower(text)
    if " dot " in low or _BRACKETED.search(low) or _PLUS.search(low):
        return True
    digits = bytes(map(SPELLED_DIGITS.__contains__, low.replace("-", " ").split(" ")))
    return b"\1" * (LEAST_SPELLED - 2) in digits  # the first and the last may touch punctuation


class NormalForm:
    """A text with its disguises undone, and the way back to the source characters."""

    def __init__(self, source: str):
        looks = source if source.isascii() or not _STRANGE.search(source) else source.translate(_LOOKS)  # one character for one
        self.starts: list[int] = []  # of segments in the normal form
        self.spans: list[tuple[int, int, bool]] = []  # their source, and whether characters correspond
        parts, self.length, at = [], 0, 0
        for m in _DISGUISED.finditer(looks) if maybe_disguised(looks) else ():
            self._add(parts, looks[at : m.start()], at, m.start(), True)
            if m.lastgroup == "digits":
                last = m.start()
                for w in _WORD.finditer(looks, *m.span()):
                    self._add(parts, looks[last : w.start()], last, w.start(), True)
                    self._add(parts, SPELLED_DIGITS[_lower(w[0])], *w.span(), False)
                    last = w.end()
            else:
                self._add(parts, {"at": "@", "dot": ".", "plus": "+"}[m.lastgroup], *m.span(), False)
            at = m.end()
        self._add(parts, looks[at:], at, len(looks), True)
        self.text = "".join(parts)

    def _add(self, parts: list[str], text: str, start: int, end: int, same: bool) -> None:
        if text:
            self.starts.append(self.length)
            self.spans.append((start, end, same))
            self.length += len(text)
            parts.append(text)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Source characters behind ``text[start:end]``."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, b = self.spans[first], self.spans[last]
        return a[0] + (start - self.starts[first]) * a[2], b[0] + end - self.starts[last] if b[2] else b[1]


def all_identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and those of the normal form that no plain one covers: a plain one may be a fragment of them."""
    plain = identifiers(text)
    form = NormalForm(text)
    if form.text == text:
        return plain, []
    taken = sorted((a, b) for _, a, b in plain)
    reach = list(accumulate((b for _, b in taken), max))  # the furthest end of the spans up to each one
    hidden: list[Span] = []
    for kind, start, end in identifiers(form.text):
        a, b = form.source_span(start, end)
        i = bisect_right(taken, (a, len(text))) - 1
        if i < 0 or reach[i] < b:
            hidden.append((kind, a, b))
    return plain, hidden


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by kind as in ``KINDS`` and then by start, with commas between."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    plain, hidden = all_identifiers(text)
    parts, at = [], 0
    for kind, start, end in sorted(plain + hidden, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts and spans of the personal data in its whole text.

    Returns ``key``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (plain identifiers),
    ``plain`` and ``spans`` (the plain ones, and all including disguised ones, written as
    ``kind:start:end`` in code points with the end exclusive).  A null text counts as empty.
    """

    @F.pandas_udf(", ".join([*(f"n_{k} long" for k in KINDS), "plain string", "spans string"]))
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            plain, hidden = all_identifiers(t or "")
            kinds = [k for k, _, _ in plain]
            rows.append((*map(kinds.count, KINDS), written(plain), written(plain + hidden)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "plain", "spans"])

    return docs.select(F.col(key), found(text).alias("f")).select(key, "f.*")


def redacted_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with identifiers redacted; the column ``length``, where there is one, follows the text.

    Null texts stay null.  All other columns are unchanged.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t) for t in texts], dtype=object)

    out = docs.withColumn(text, clean(text))
    if length in docs.columns:
        out = out.withColumn(length, F.when(F.col(length).isNotNull(), F.length(text)).cast(docs.schema[length].dataType))
    return out.select(*docs.columns)
