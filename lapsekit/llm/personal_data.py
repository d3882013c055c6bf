"""Find personal data in texts, also disguised, and where it lies in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand. Then three
transducers rewrite the text: the first turns look-alike characters into plain ones, the second
spelled digits into digits, the third `at` and `dot` into the signs that they stand for. Each keeps,
for every character that it writes, which piece of the source it comes from. The same searches run on
what they write, and their finds are mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsekit.llm.word_blocks import text_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip(
    "АВСЕНІЈКМОРЅТХУаеорсухіјѕԁһӏԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧορνα",
    "ABCEHIJKMOPSTXYaeopcyxijsdhlqwABEZHIKMNOPTYXopva",
))
#: Characters that show nothing: soft hyphen, joiners, direction marks, byte order mark.
INVISIBLE = "­͏؜᠎​‌‍‎‏‪‫‬‭‮⁠⁡⁢⁣⁤﻿"
SIGNS = {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", " ": " ", " ": " ", " ": " ", "　": " "}
#: The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
#: Last labels of host names that make "name at host dot com" an address.
DOMAIN_ENDS = "com org net edu gov info biz io co me app dev ai eu us uk ca au in de at ch fr be es mx ar it nl pl pt br ru jp cn"


def _plain_characters() -> dict[int, str]:
    wide = {0xFEE0 + i: chr(i) for i in range(0x21, 0x7F)}
    digits = {i: str(unicodedata.digit(chr(i))) for i in range(0x80, 0x20000) if unicodedata.category(chr(i)) == "Nd"}
    return wide | digits | {ord(k): v for k, v in (LOOKALIKES | SIGNS | dict.fromkeys(INVISIBLE, "")).items()}


_CHARACTERS = _plain_characters()
_NOT_ASCII = re.compile(r"[^\x00-\x7F]")

_DIGITS = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())} | {"oh": "0", "plus": "+", "dot": ".", "punkt": ".", "point": ".", "punto": "."}
_NUMBER = "(?:" + "|".join(sorted((x for x in _DIGITS if _DIGITS[x].isdigit()), key=len, reverse=True)) + ")"
_MARK = "(?:dot|punkt|point|punto)"
#: At least three digits in a row, one of them a word; words between them may stand for signs.
_SPELLED = re.compile(
    rf"(?<!\w)(?:plus[ ,-]{{1,3}})?(?:{_NUMBER}|[0-9]++)(?:(?:[ ,-]{{1,3}}{_MARK})?[ ,-]{{1,3}}(?:{_NUMBER}|[0-9]++)(?!\w)){{2,}}", re.I
)
_PIECE = re.compile(r"[^\W\d]+|[0-9]+|[^\w]+")
#: Letters that stand for digits between digits.
_DIGIT_LETTERS = re.compile(r"(?:(?<=[0-9])|(?<=[0-9][ -]))[OoIl]+(?=[ -]?[0-9])")

_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_ENDS = "(?:" + "|".join(DOMAIN_ENDS.split()) + r")(?![\w-])"
_BETWEEN = r"(?:\s{1,3}|_)"
_HOST = rf"(?!(?:the|a|an|this|that|my|your)(?![\w-]))(?:[A-Za-z0-9-]{{1,63}}{_BETWEEN}dot{_BETWEEN}){{1,5}}{_ENDS}"
#: What every one of these begins with; most blanks are ruled out by it at once.
_SIGN_START = r"(?=[\s_\[({<@&%])(?=[\s_]{0,3}(?:[\[({<@.&%]|at|arroba|dot))"
_SIGN_WORDS = re.compile(
    rf"{_SIGN_START}(?:(?P<at>{_OPEN}(?:at|@|arroba){_CLOSE}|&#0*64;|&commat;|%40"
    rf"|(?<=\w){_BETWEEN}(?:at|arroba){_BETWEEN}(?={_HOST})"
    rf"|(?<=\w)\s{{0,3}}@\s{{0,3}}(?=[A-Za-z0-9-]{{1,63}}\s{{0,3}}\.\s{{0,3}}{_ENDS}))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.|punkt|point|punto){_CLOSE}|&#0*46;|&period;|%2e|(?<=\w){_BETWEEN}dot{_BETWEEN}(?=\w)|(?<=\w)\s{{1,3}}\.\s{{0,3}}(?={_ENDS})))",
    re.I,
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Each starts where the run of name characters before its @ does, or where the last one ended."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_plain(text: str) -> set[tuple[int, int, int]]:
    """(start, end, number of the kind) of identifiers as they stand; leftmost ones, without overlap within a kind."""
    found = {(a, b, 0) for a, b in _emails(text)}
    for x in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in x.group().split(".")):
            found.add((*x.span(), 1))
    for x in _CARD.finditer(text):
        digits = x.group().replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found.add((*x.span(), 2))
    for x in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, x.group())) <= 15:
            found.add((*x.span(), 3))
    return found


class Rewriting:
    """A text with, for each of its characters, where its source begins and ends."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends, self.changed = text, np.arange(len(text)), np.arange(1, len(text) + 1), False

    def apply(self, pattern: re.Pattern, write: Callable[[re.Match], list[tuple[int, int, str]]]) -> None:
        """Replace every match by the pieces (from, to, what to write) that `write` makes of it; the rest stays."""
        texts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            for a, b, new in write(match):
                texts += [self.text[at:a], new]
                starts += [self.starts[at:a], np.full(len(new), self.starts[a])]
                ends += [self.ends[at:a], np.full(len(new), self.ends[b - 1])]
                at = b
        if texts:
            self.text = "".join([*texts, self.text[at:]])
            self.starts, self.ends = np.concatenate([*starts, self.starts[at:]]), np.concatenate([*ends, self.ends[at:]])
            self.changed = True


def _plain_character(found: re.Match) -> list[tuple[int, int, str]]:
    """The plain character for one that looks like it; none for others."""
    new = _CHARACTERS.get(ord(found.group()))
    return [] if new is None else [(*found.span(), new)]


def _spelled_digits(run: re.Match) -> list[tuple[int, int, str]]:
    """Digits and signs for the words of a run, nothing for what separates them."""
    pieces = [(run.start() + x.start(), run.start() + x.end(), x.group()) for x in _PIECE.finditer(run.group())]
    if not any(text.lower() in _DIGITS for *_, text in pieces):
        return []  # plain digits stay as they are
    return [(a, b, text if text.isdigit() else _DIGITS.get(text.lower(), "")) for a, b, text in pieces]


def rewrite(text: str) -> Rewriting:
    """The text without disguises."""
    plain = Rewriting(text)
    if not text.isascii():
        plain.apply(_NOT_ASCII, _plain_character)
    plain.apply(_SPELLED, _spelled_digits)
    plain.apply(_DIGIT_LETTERS, lambda x: [(x.start() + i, x.start() + i + 1, "0" if k in "Oo" else "1") for i, k in enumerate(x.group())])
    plain.apply(_SIGN_WORDS, lambda x: [(*x.span(), "@" if x["at"] else ".")])
    return plain


def find_spans(text: str) -> list[dict]:
    """All identifiers of a text by start, then kind. Disguised ones come on top of plain ones, unless they lie inside one."""
    found = find_plain(text)
    spans = [(*x, False) for x in found]
    plain = rewrite(text)
    if plain.changed:
        for a, b, kind in find_plain(plain.text):
            start, end = int(plain.starts[a]), int(plain.ends[b - 1])
            if not any(k == kind and x <= start and end <= y for x, y, k in found):
                spans.append((start, end, kind, True))
    return [{"kind": KINDS[k], "start": a, "end": b, "disguised": x} for a, b, k, x in sorted(spans, key=lambda s: (s[0], s[2], s[1]))]


def spans_of(texts: pa.Array) -> list[list[dict]]:
    """`find_spans` for each text; a null text has none."""
    return [find_spans(text or "") for text in texts.to_pylist()]


def mask_spans(text: str, spans: list[dict]) -> str:
    """The text with <email>, <ip>, <card> or <phone> in place of each span; overlapping ones become one."""
    parts, at, end = [], 0, 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[max(at, end) : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each text holds personal data: doc_id and `spans`, an array of (kind, start, end, disguised).

    Places count code points of the source from 0; the end is exclusive. Spans are ordered by start, then
    by kind as in `KINDS`. One row per input row, also for repeated ones; a null or empty text has no
    spans. Texts are searched whole, in time that grows with their length. Other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "spans": pa.array(spans_of(batch["text"]), _SPAN_TYPE)})

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, with the kind of each identifier in its place. A null text stays null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [x and mask_spans(x, spans) for x, spans in zip(batch["text"].to_pylist(), spans_of(batch["text"]))]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch["text"].type))

    return docs.mapInArrow(mask, docs.schema)


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
