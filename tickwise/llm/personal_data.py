"""Finds personal data in texts, also where it is written so as to hide it.

Plain identifiers are found in the text as it stands. Then a transducer rewrites
disguises (look-alike letters, spelled digits, "at" and "dot") to plain
characters, remembering for every character which source characters it came
from. Identifiers found in the rewritten text are mapped back, so all spans are
positions in the original text, in code points.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits is entered at its first digit only: later starts cannot match where that one failed.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin ones below them.
_ALIKE = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTYXIJSaoivpABEZHIKMNOPTYX", strict=True))
# Full-width, mathematical, circled and superscript forms stand for the single ASCII character they decompose to.
_FORMS = {chr(c): plain for c in (*range(0x2070, 0x209D), *range(0x2460, 0x24EA), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800))
          if len(plain := unicodedata.normalize("NFKC", chr(c))) == 1 and "!" <= plain <= "~"}
_GLYPHS = str.maketrans({**_ALIKE, **_FORMS})
_HAS_GLYPH = re.compile("[" + "".join(map(re.escape, {**_ALIKE, **_FORMS})) + "]")

_DIGITS = {word: str(n) for language in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for n, word in enumerate(language.split())}
_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_BRACKETED = r"[ \t]{{0,3}}[\[({{<][ \t]{{0,3}}(?:{})[ \t]{{0,3}}[\])}}>][ \t]{{0,3}}"
_DOT = _BRACKETED.format(r"dot|punkt|point|punto|\.")
_HIDDEN = "[\u00ad\u200b-\u200d\u2060\ufeff]"
_REWRITE = re.compile(
    rf"(?P<digits>(?:\bplus[ -]+)?\b{_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT}){{6,}}\b)"
    rf"|(?P<at>{_BRACKETED.format('at|@|arroba')}|&#64;"
    rf"|(?<=\w)[ \t]{{1,3}}(?:at|@)[ \t]{{1,3}}(?!(?:the|an?|this|my)[ \t])(?=[\w-]+(?:[ \t]{{1,3}}dot[ \t]|{_DOT})))"
    rf"|(?P<dot>{_DOT}|(?<=\w)[ \t]{{1,3}}dot[ \t]{{1,3}}(?=\w))|(?P<hidden>{_HIDDEN})", re.IGNORECASE)

# What a text must hold for a kind to be possible; Arrow tests whole columns for it in linear time.
_NEEDS = ("@", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "[0-9](?:[ -]?[0-9]){13}", r"\+[0-9]")
_DISGUISES = (_HAS_GLYPH.pattern, rf"(?i)[\[({{<][ \t]{{0,3}}(?:at|@|arroba|dot|punkt|point|punto|\.)[ \t]{{0,3}}[\])}}>]"
              rf"|&#64;|[ \t]dot[ \t]|{_HIDDEN}", rf"(?i){_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT}){{6}}")


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, looked up from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def identifiers(text: str, kinds: tuple[bool, ...] = (True,) * 4) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of every plain identifier, each kind leftmost and without overlaps."""
    found = [(start, end, 0) for start, end in _emails(text)] if kinds[0] else []
    for match in _IP.finditer(text) if kinds[1] else ():
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text) if kinds[2] else ():
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if _is_card(digits):
                found.append((*match.span(), 2))
    for match in _PHONE.finditer(text) if kinds[3] else ():
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _plain(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and the edits as (place in it, place in the source, source length)."""
    source = text.translate(_GLYPHS)
    out, edits, at, length = [], [], 0, 0

    def put(new: str, start: int, size: int) -> None:
        nonlocal length
        edits.append((length, start, size))
        out.append(new)
        length += len(new)

    for match in _REWRITE.finditer(source):
        words = list(re.finditer(_DIGIT, match[0], re.IGNORECASE)) if match["digits"] else []
        digits = "".join(_DIGITS[word[0].lower()] for word in words)
        if words and len({word[0].lower() for word in words}) == 1 and not _is_card(digits):
            continue  # one word over and over is no number
        out.append(source[at:match.start()])
        length += match.start() - at
        if words:
            # A spelled number of this length is a card or a phone number, also without its plus.
            put("+", match.start(), 0)
            for word, digit in zip(words, digits):
                put(digit, match.start() + word.start(), len(word[0]))
        else:
            put("@" if match["at"] else "." if match["dot"] else "", match.start(), match.end() - match.start())
        at = match.end()
        edits.append((length, at, 1))
    return "".join([*out, source[at:]]), edits


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show after rewriting, as spans of ``text``; what ``plain`` covers already is left out."""
    clean, edits = _plain(text)
    found, step = [], 0
    for start, end, kind in identifiers(clean):
        step = _last(edits, max(step, 0), start)
        first, last = _source(edits, step, start)[0], _source(edits, _last(edits, max(step, 0), end - 1), end - 1)[1]
        if not any(a <= first and last <= b for a, b, _ in plain):
            found.append((first, last, kind))
    return found


def _last(edits: list[tuple[int, int, int]], step: int, at: int) -> int:
    while step < len(edits) and edits[step][0] <= at:
        step += 1
    return step - 1


def _source(edits: list[tuple[int, int, int]], step: int, at: int) -> tuple[int, int]:
    """Source span of the character at ``at``, given the last edit that begins at or before it."""
    if step < 0:
        return at, at + 1
    place, source, length = edits[step]
    return (source, source + length) if at == place else (source + at - place, source + at - place + 1)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def _spans(text: str, kinds: tuple[bool, ...], hides: bool) -> list[dict]:
    plain = identifiers(text, kinds)
    spans = [(*x, False) for x in plain] + [(*x, True) for x in (disguised(text, plain) if hides else ())]
    return [{"kind": KINDS[kind], "start": start, "end": end, "disguised": hidden}
            for start, end, kind, hidden in sorted(spans, key=lambda x: (x[0], x[2], x[3]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pc.fill_null(part.column("text"), "")
            kinds = np.array([pc.match_substring_regex(texts, need) for need in _NEEDS], bool)
            hides = np.array([pc.match_substring_regex(texts, sign) for sign in _DISGUISES], bool).any(0)
            rows = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(kinds.any(0) | hides).tolist():
                rows[i] = _spans(texts[i].as_py(), tuple(kinds[:, i]), hides[i])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, _SPANS)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, spans``: each span's kind, start, end (exclusive) and whether it was disguised.

    Spans are ordered by start, then by kind as in ``KINDS``. A null or empty
    text has none; every row is scanned by itself, so repeated rows repeat.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc_id {kind}, spans array<struct<kind string, start bigint, end bigint, disguised boolean>>")
