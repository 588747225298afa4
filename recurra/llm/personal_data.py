r"""Find personal data, also where it is written to avoid being found.

Plain identifiers are matched in the text as it is. Then a transducer rewrites the disguises that
occur in a text (look-alike letters and digits of other scripts, spelled digits, "at", "dot" and
"plus" in place of their signs) and keeps, for every character it writes, where that character came from.
Identifiers found in the rewritten text are mapped back, so every span counts characters of the
original text. A span that overlaps a plain one of its kind is not reported twice.

* email: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
* ip: four numbers of at most 255, joined by dots
* card: 14 to 19 digits, single spaces or hyphens between them, that pass the Luhn check
* phone: a plus sign, then 10 to 15 digits with spaces, dots, hyphens and brackets

Null and empty texts hold nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]     # start, place of the kind in KINDS, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Longest stretch before an @ that is looked at in one step; a longer local part takes more steps.
_STEP = 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from the @ outwards so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (m := _LOCAL.search(text, max(end, start - _STEP), start)):
            start = m.start()
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            end = m.end()
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Identifiers in a text as it is, ordered by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found)


# Letters of other scripts that look like Latin ones, each above its twin.
LOOK_ALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсхуΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                       "ABESIJKMHOPCTXYaesijopcxyABEZHIKMNOPTYXo"))
# Full-width forms of the characters from ! to ~, and signs that stand for a dot or a hyphen.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | dict(zip("。․‐‑‒–−", "..-----"))
NUMBERS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "null eins zwei drei vier fünf sechs sieben acht neun", "zéro un deux trois quatre cinq six sept huit neuf",
) for digit, word in enumerate(words.split())} | {"oh": "0"}
SIGNS = {"at": "@", "arroba": "@", "arobase": "@", "dot": ".", "punto": ".", "punkt": ".", "point": "."}

_ALIKE = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")
_NUMBER = "(?:" + "|".join(sorted(NUMBERS, key=len, reverse=True)) + ")"
PLUS = {"plus": "+", "más": "+"}
_SPOKEN = NUMBERS | PLUS | {word: sign for word, sign in SIGNS.items() if sign == "."}
# Five spelled digits or more in a row: fewer are ordinary prose.
_SPELLED = re.compile(rf"\b(?:(?:{'|'.join(PLUS)})[\x20-])?{_NUMBER}(?:[\x20-]{_NUMBER}){{4,}}\b", re.IGNORECASE)
_SIGN = "(?:" + "|".join(SIGNS) + ")"
_BRACKETED = re.compile(rf"\s?[\[({{<]\s?({_SIGN})\s?[\])}}>]\s?", re.IGNORECASE)
_DOT = "(?:dot|punto|punkt|point)"
_DOTTED = re.compile(f" {_DOT} ", re.IGNORECASE)
_DOTTED_DIGITS = re.compile(f"(?<=[0-9]) {_DOT} (?=[0-9])", re.IGNORECASE)
# Four numbers of up to three digits, some of them spelled, with spelled dots.
_OCTET = rf"(?:[0-9]{{1,3}}|{_NUMBER}(?:[\x20-]{_NUMBER}){{0,2}})"
_SPELLED_IP = re.compile(rf"\b{_OCTET}(?: {_DOT} {_OCTET}){{3}}\b", re.IGNORECASE)
# Without brackets, "at" is a sign only if a domain follows, with a spelled dot or with plain ones and a known ending.
_ANY_DOT = rf"(?:\.| {_DOT} |\s?[\[({{<]\s?{_DOT}\s?[\])}}>]\s?)"
_WORDED = re.compile(rf"( (?:at|arroba|arobase) |\s?[\[({{<]\s?(?:at|arroba|arobase)\s?[\])}}>]\s?|@)([A-Za-z0-9-]+(?:{_ANY_DOT}[A-Za-z0-9-]+)+)", re.IGNORECASE)
_ENDINGS = frozenset("""com org net edu gov mil int info biz name io co app dev ai eu example uk us ca au nz ie de at ch fr be nl lu es pt it gr pl cz sk hu ro bg hr
    si dk se no fi is ee lv lt ua ru tr il in cn jp kr tw hk sg my th vn id ph br ar mx cl pe za ng ke eg ma""".split())
# Words that stand before "at" and the name of a site in ordinary prose, as in "see more at".
_PROSE = frozenset("""us me him her them it you one look looks looking looked more available found find visit online live hosted located sold see seen read
    posted published up out here now website site page shop store is are was were be and or not also only free details documentation docs learn
    listed registered arrived stay working work works shopping buy order starting download downloaded""".split())
_BEFORE = re.compile(r"[A-Za-z0-9._%+-]*[A-Za-z0-9]\Z")
_LOCAL_DOT = re.compile(rf"(?<=[A-Za-z0-9]) ({_DOT}) (?=[A-Za-z0-9._%+-]+\Z)", re.IGNORECASE)


def _spoken(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Edits that turn the spelled digits and signs between two places into one run."""
    return [(m.start(), m.end(), "" if m.group()[0] in " -" else _SPOKEN.get(m.group().lower(), m.group())) for m in re.compile(r"[\x20-]|[^\x20-]+").finditer(text, start, end)]


def _addresses(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits for spelled signs in email addresses, on both sides of the at sign."""
    for m in _WORDED.finditer(text):
        start, sign, domain = m.start(), m.group(1).strip().lower(), m.group(2)
        before = _BEFORE.search(text, max(0, start - 64), start)
        plain = re.fullmatch(r"[A-Za-z0-9.-]+", domain)
        if not before or (sign == "at" and plain and (domain.rsplit(".", 1)[1].lower() not in _ENDINGS or before.group().lower() in _PROSE)):
            continue
        if sign != "@":
            yield start, m.end(1), "@"
        for d in _DOTTED.finditer(text, m.start(2), m.end()):
            yield d.start(), d.end(), "."
        # "point" before an English "at" is a word of its own.
        while (d := _LOCAL_DOT.search(text, max(0, start - 64), start)) and not (sign == "at" and d.group(1).lower() == "point"):
            yield d.start(), d.end(), "."
            start = d.start()


def rewritten(text: str) -> tuple[str, list[tuple[int, int]]] | None:
    """The text without its disguises, and for each of its characters the span of the original
    that it came from; None if there is nothing to rewrite."""
    edits: list[tuple[int, int, str]] = []
    if not text.isascii():
        edits += [(m.start(), m.end(), LOOK_ALIKES[m.group()]) for m in _ALIKE.finditer(text)]
    # Cheap tests on whole words come first: few texts need the patterns below.
    words = text.lower().replace("-", " ").split()
    digits = sum(map(NUMBERS.__contains__, words))
    signs = SIGNS.keys() & set(words)
    for m in _SPELLED.finditer(text) if digits >= 5 else ():
        edits += _spoken(text, *m.span())
    if any(SIGNS[s] == "." for s in signs):
        edits += [(m.start(), m.end(), ".") for m in _DOTTED_DIGITS.finditer(text)]
        for m in _SPELLED_IP.finditer(text) if digits else ():
            edits += _spoken(text, *m.span())
    edits += [(m.start(), m.end(), SIGNS[m.group(1).lower()]) for m in _BRACKETED.finditer(text)] if any(c in text for c in "[({<") else []
    if signs or edits:
        edits += _addresses(text)
    if not edits:
        return None
    out, source, at = [], [], 0
    for start, end, new in sorted(edits):
        if start < at:
            continue
        out += [text[at:start], new]
        source += [(i, i + 1) for i in range(at, start)]
        source += [(start, end)] * len(new)
        at = end
    out.append(text[at:])
    source += [(i, i + 1) for i in range(at, len(text))]
    return "".join(out), source


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, as spans of the original text."""
    if (other := rewritten(text)) is None:
        return []
    clean, source = other
    taken = {kind: sorted((a, b) for a, k, b in plain if k == kind) for kind in range(len(KINDS))}
    found = []
    for a, kind, b in plain_spans(clean):
        start, end = source[a][0], source[b - 1][1]
        own = taken[kind]
        while own and own[0][1] <= start:       # both lists run from left to right
            own.pop(0)
        if not own or own[0][0] >= end:
            found.append((start, kind, end))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            plain = plain_spans(text)
            every = sorted([(*s, True) for s in plain] + [(*s, False) for s in disguised_spans(text, plain)])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in every])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, span)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) to one row for each document: doc_id and spans, an array of (kind, start,
    end, plain) by start; end is exclusive, and plain tells whether the text showed it undisguised.
    Other columns of docs are not read."""
    return docs.select("doc_id", "text").mapInArrow(_scan, "doc_id long, spans array<struct<kind: string, start: int, end: int, plain: boolean>>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain, every, counts = [], [], {k: [] for k in KINDS}
        for row in batch.column("spans").to_pylist():
            spans = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in row]
            base = [s for s, r in zip(spans, row) if r["plain"]]
            for kind, name in enumerate(KINDS):
                counts[name].append(sum(s[1] == kind for s in base))
            plain.append(hashlib.sha256(joined(base).encode()).hexdigest())
            every.append(joined(spans))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(plain, pa.string()), pa.array(every, pa.string())],
                                         names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a folder: how many undisguised identifiers of each kind,
    the hash of their spans, and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.mapInArrow(_digests, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
