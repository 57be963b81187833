"""Personal data in texts, also where it is disguised, with positions in the original text.

Plain emails, IP addresses, card and phone numbers are found first. The text
is then rewritten by small transducers (look-alike letters and digits,
spelled-out digits, ``at`` and ``dot`` in words), each keeping for every
character the source characters it stands for. Identifiers found only in the
rewritten text are mapped back through these positions.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
_ALIKE = str.maketrans(
    "аеорсухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX",
)
_DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?(?:{'|'.join(_DIGITS)})(?:[ -]+(?:{'|'.join(_DIGITS)}|dot|point|[0-9]))+\b", re.I)
_SPELLED_PART = re.compile(r"[A-Za-z]+|[0-9]")
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|\.)"
_DISGUISED = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}})+", re.I)
_AT_PART, _DOT_PART = re.compile(_AT, re.I), re.compile(_DOT, re.I)
_WRITTEN_OUT = re.compile(rf"\b(?:dot|{'|'.join(_DIGITS)})\b|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\s@|@\s", re.I)
_CHANGED = frozenset(map(chr, _ALIKE)) | {c for c in map(chr, range(0x80, sys.maxunicode + 1)) if "！" <= c <= "～" or unicodedata.category(c) in ("Cf", "Nd")}
"""Characters that ``plain_characters`` replaces or drops."""

Rewritten = tuple[str, list[tuple[int, int]]]
"""A text and, for each of its characters, the range of source characters behind it."""


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost emails: every @ is extended to the left, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[max(done, at - 1) : at]
        if before and before in _LOCAL and (domain := _DOMAIN.match(text, at + 1)):
            start = at - 1
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans [start, end) of each kind, leftmost and without overlap."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found[kind].append(m.span())
    return found


def _replaced(source: Rewritten, start: int, end: int, new: str) -> tuple[str, list[tuple[int, int]]]:
    """``new`` in place of the characters start to end, each standing for all of them."""
    whole = (source[1][start][0], source[1][end - 1][1])
    return new, [whole] * len(new)


def _rewrite(source: Rewritten, pattern: re.Pattern[str], change) -> Rewritten:
    """Replace the pattern's matches; ``change`` returns (start, end, new) parts of a match."""
    text, spans = source
    out, places, at = [], [], 0
    for m in pattern.finditer(text):
        for start, end, new in change(m):
            out.append(text[at:start])
            places += spans[at:start]
            piece = _replaced(source, start, end, new)
            out.append(piece[0])
            places += piece[1]
            at = end
    return "".join([*out, text[at:]]), places + spans[at:]


def plain_characters(text: str) -> Rewritten:
    """Look-alike letters, full-width forms and foreign digits as ASCII; invisible characters dropped."""
    out, places = [], []
    for i, char in enumerate(text.translate(_ALIKE)):
        if char > "\x7f":
            if unicodedata.category(char) == "Cf":
                continue
            if "！" <= char <= "～":
                char = chr(ord(char) - 0xFEE0)
            elif unicodedata.category(char) == "Nd":
                char = str(unicodedata.digit(char))
        out.append(char)
        places.append((i, i + 1))
    return "".join(out), places


def _spelled_digits(m: re.Match[str]) -> Iterator[tuple[int, int, str]]:
    end = m.start()
    for part in _SPELLED_PART.finditer(m[0]):
        start, word = m.start() + part.start(), part[0].lower()
        new = _DIGITS.get(word, {"plus": "+", "dot": ".", "point": "."}.get(word, word))
        yield end, m.start() + part.end(), new  # the gap before a digit goes with it
        end = m.start() + part.end()


def _spelled_address(m: re.Match[str]) -> Iterator[tuple[int, int, str]]:
    at = _AT_PART.search(m[0])
    if "@" not in at[0] and "." not in re.sub(_DOT_PART, ".", m[0][at.end() :]):
        return
    if at[0].strip().lower() == "at" and not re.search(r"dot|[\[({<]", m[0][at.end() :], re.I):
        return  # "at" between plain words names a place, not an address
    yield m.start() + at.start(), m.start() + at.end(), "@"
    for dot in _DOT_PART.finditer(m[0], at.end()):
        yield m.start() + dot.start(), m.start() + dot.end(), "."


def disguised(text: str, known: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Identifiers that only the rewritten text shows, as spans of ``text``."""
    source = plain_characters(text)
    source = _rewrite(source, _SPELLED, _spelled_digits)
    rewritten, places = _rewrite(source, _DISGUISED, _spelled_address)
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    for kind, spans in identifiers(rewritten).items():
        for start, end in spans:
            span = places[start][0], places[end - 1][1]
            if text[span[0] : span[1]] != rewritten[start:end] and not any(a < span[1] and span[0] < b for a, b in known[kind]):
                found[kind].append(span)
    return found


def worth_rewriting(text: str) -> bool:
    """Whether any of the transducers could change the text."""
    return bool(_WRITTEN_OUT.search(text)) or not (text.isascii() or _CHANGED.isdisjoint(text))


def _listed(found: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(found[kind]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document.

    Returns doc_id, one count per kind, base_sha256 (of the plainly written
    ones) and spans (all, as kind:start:end in code points, end exclusive).
    NULL and empty texts have none. Repeated ids are read as they come.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, spans, counts = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = identifiers(text)
                plain.append(_listed(known))
                if worth_rewriting(text):
                    more = disguised(text, known)
                    known = {kind: known[kind] + more[kind] for kind in KINDS}
                spans.append(_listed(known))
                counts.append([len(known[kind]) for kind in KINDS])
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(plain, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "plain", "spans"],
            )

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", plain string, spans string"
    return slim.mapInArrow(find, schema).select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
