"""Find credentials in texts, with a random forest that sorts out false alarms.

Candidates are keys in a known issuer's format, values assigned to a name (password=...,
token: "..."), passwords within addresses, and long runs that mix letters and digits. Keys and
credentials are cut out of longer runs that hold them, such as an address. The forest judges each by its length and make-up, by how usual its character
transitions are in this corpus, by how much of it a dictionary covers, by whether it is part of a
path or address, and by the words before it.

The forest learns from labelled findings. Where no reviewed findings are at hand, labels come from
the corpus: a candidate in the format of a known issuer, or assigned to a credential's name, is a
secret; all other candidates are false alarms.

Null and empty texts hold no candidates.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from recurra.llm.bpe import read_ranks
from recurra.llm.forest import RandomForest
from recurra.llm.spans import LOWER, text_blocks
from recurra.llm.tables import read_table, stored, tokenizer_file

TRAINING_FINDINGS = 10_000      # findings of either label to learn from, at most
THRESHOLD = 0.5
MASK = "[secret]"

_ASSIGNED = re.compile(r"""[:=]\s?["']?([^\s"'<>,;]{8,200})""")
_LONG = re.compile(r"""[^\s"'<>()\[\]{},;=:][^\s"'<>()\[\]{},;=]{15,}""")
# A name at the start of a run, whose value follows without a space; not a host with its port.
_LED = re.compile(r"[A-Za-z][\w.-]*:(?!/|[0-9]+(?:/|\Z))")
_NAME = re.compile(r"""([A-Za-z][\w.-]*)["']?\s?\Z""")
# Formats of access keys: cloud, code hosting, chat, payment and map services, and web tokens.
ISSUED = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|"
                    r"AIza[0-9A-Za-z_-]{35}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]+)(?![A-Za-z0-9])")
_CREDENTIAL = "passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth"
CREDENTIAL_WORDS = re.compile(f"(?i){_CREDENTIAL}")
# A value assigned to a credential's name.
_NAMED = re.compile(rf"""((?i:{_CREDENTIAL})[\w.-]{{0,40}})["']?\s?[:=]\s?["']?([^\s"'<>,;]{{8,200}})""")
# Names whose value may be a secret without any digit: the credential's word is a whole part of
# the name, unlike in "author" or "tokenizer".
_WHOLE_NAME = re.compile(r"(?:(?i:passwords?|passwd|passphrase|pwd|secrets?|tokens?|(?:api|access|private).?key|credentials?|auth)(?:[_.\-0-9]|(?<=[a-z])[A-Z]|\Z))")
# The password of an address such as scheme://user:password@host.
_IN_ADDRESS = re.compile(r"""://[^\s/:@"'<>]{0,30}:([^\s/@"'<>]{8,200})@""")
# What stands before a secret without a credential's name: an address's user, or the id of its key.
_PARTNER = re.compile(r"""(?:://[^\s/:@"'<>]{0,30}|(?:AKIA|ASIA)[0-9A-Z]{16}):\Z""")
REFERENCE_WORDS = re.compile(r"(?i)commit|sha|md5|checksum|hash|uuid|guid|version|revision|digest|build|isbn|order|invoice")
PLACEHOLDERS = re.compile(r"(?i)example|changeme|your|xxxx|placeholder|dummy|\*\*\*|\$\{|0123456789|12345678|"
                          r"\A(?:required|optional|incorrect|undefined|(?:self|this|os|process|env|config|settings|options|args|request)\.[\w.]+)\Z|\w\($")

FEATURES = ("length", "letters", "digits", "capitals", "distinct", "switches", "hexadecimal", "transitions", "dictionary", "path", "assigned",
            "credential_word", "reference_word", "placeholder", "issued")


def _trimmed(text: str, start: int, end: int) -> int:
    while end > start and text[end - 1] in ".:!?*#$%&)":
        end -= 1
    return end


def _credentials(text: str) -> list[tuple[int, int, int]]:
    """Keys of known issuers and values of credentials: where the name before it starts, start and
    end. A value that holds a key counts as a whole, but of an address only the key does."""
    found = [(m.start(), *m.span()) for m in ISSUED.finditer(text)]
    keys = [(start, end) for _, start, end in found]
    for m in _IN_ADDRESS.finditer(text) if "://" in text else ():
        found.append((m.start(1), *m.span(1)))
    for m in _NAMED.finditer(text):
        start, end = m.start(2), _trimmed(text, *m.span(2))
        value = text[start:end]
        if end - start < 8 or not re.search("[A-Za-z]", value) or not (re.search("[0-9]", value) or _WHOLE_NAME.match(m.group(1))):
            continue
        if not re.search("://|&", value) or not any(start <= a < end for a, _ in keys):
            found.append((m.start(), start, end))
    return sorted(found, key=lambda s: (s[1], -s[2]))


def candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and the name or words before each possible secret; spans do not overlap."""
    at = 0
    for name, start, end in [*_credentials(text), (len(text),) * 3]:
        if start < at:
            continue
        for a, b in _runs(text, at, max(at, name)):
            yield a, b, text[max(0, a - 40):a]
        if start < end:
            yield start, end, text[max(0, start - 40):start]
        at = end


def _runs(text: str, at: int, stop: int) -> Iterator[tuple[int, int]]:
    """Other assigned values and long runs between two places, if they mix letters and digits."""
    found = [m.span(1) for m in _ASSIGNED.finditer(text, at, stop)] + [m.span() for m in _LONG.finditer(text, at, stop)]
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        end = _trimmed(text, start, end)
        while (m := _LED.match(text, start, end)) and end - m.end() >= 8:
            start = m.end()
        value = text[start:end]
        if start < at or end - start < 8 or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            continue
        yield start, end
        at = end


def signature_label(value: str, before: str) -> int:
    """1 for a known issuer's format, the partner of an address's user or of a key's id, or a value assigned to a
    credential's name, else 0."""
    if ISSUED.search(value):
        return 1
    if PLACEHOLDERS.search(value):
        return 0
    name = _NAME.search(re.sub(r"""\s?[:=]\s?["']?\Z""", "", before)) if re.search(r"""[:=]\s?["']?\Z""", before) else None
    return int(bool(_PARTNER.search(before) or name and CREDENTIAL_WORDS.search(name.group(1))))


@dataclass
class Scanner:
    """What judging a candidate needs; all of it has a fixed size."""

    transitions: np.ndarray         # log-probability of each byte after each other one
    dictionary: frozenset[str]
    forest: RandomForest | None = field(default=None)

    def _covered(self, value: str) -> float:
        """Share of the letters that lie in dictionary pieces, the longest taken first."""
        letters = covered = 0
        for run in re.findall("[a-z]+", value.lower()):
            letters, at = letters + len(run), 0
            while at < len(run):
                size = next((n for n in range(min(12, len(run) - at), 2, -1) if run[at:at + n] in self.dictionary), 0)
                covered, at = covered + size, at + max(1, size)
        return covered / letters if letters else 0.0

    def features(self, value: str, before: str) -> list[float]:
        data = LOWER[np.frombuffer(value.encode(), np.uint8)]
        kinds = np.array([c.isdigit() + 2 * c.isupper() + 4 * (not c.isalnum()) for c in value])
        size, near = len(value), before.split()[-2:]
        return [size, sum(c.isalpha() for c in value) / size, sum(c.isdigit() for c in value) / size, sum(c.isupper() for c in value) / size,
                len(set(value)) / size, float((kinds[1:] != kinds[:-1]).mean()), float(bool(re.fullmatch("[0-9a-fA-F]+", value))),
                float(self.transitions[data[:-1], data[1:]].mean()), self._covered(value),
                float(bool(re.search(r"[/\\@]|\.[a-z]{2,4}\b", value))), float(bool(re.search(r"""[:=]\s?["']?\Z""", before))),
                float(bool(CREDENTIAL_WORDS.search(" ".join(near)) or _PARTNER.search(before))), float(bool(REFERENCE_WORDS.search(" ".join(near)))), float(bool(PLACEHOLDERS.search(value))), float(bool(ISSUED.search(value)))]

    def secrets(self, texts: list[str]) -> list[list[tuple[int, int, float]]]:
        """Start, end and probability of each secret in each text."""
        spans, rows = [[] for _ in texts], []
        for i, text in enumerate(texts):
            for start, end, before in candidates(text):
                rows.append((i, start, end, self.features(text[start:end], before)))
        if rows:
            scores = self.forest.predict(np.array([r[3] for r in rows]))
            for (i, start, end, f), p in zip(rows, scores):
                if p >= THRESHOLD or f[FEATURES.index("issued")]:       # a known format needs no judge
                    spans[i].append((start, end, float(p)))
        return spans


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for _, data, _ in text_blocks(batch.column("text")):
            data = LOWER[data].astype(np.uint16)
            counts += np.bincount((data[:-1] << np.uint16(8)) | data[1:], minlength=1 << 16)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], names=["pair", "n"])


def character_transitions(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of byte pairs over all texts, A-Z in lower case. 65,536 counts at most
    reach the driver, however large the corpus."""
    counts = np.ones(1 << 16)
    for r in docs.select("text").mapInArrow(_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r.pair] += r.n
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def read_dictionary(rank_file: str) -> frozenset[str]:
    """The pieces of words that a public tokenizer's vocabulary holds, three letters or longer."""
    tokens = (t.decode(errors="ignore").strip().lower() for t in read_ranks(rank_file))
    return frozenset(t for t in tokens if len(t) > 2 and t.isascii() and t.isalpha())


def label_findings(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """All candidates of docs(doc_id, text): doc_id, start, features and the signature label."""
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), start, shared.value.features(t[start:end], before), signature_label(t[start:end], before))
                    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")) for t in [text.as_py() or ""] for start, end, before in candidates(t)]
            kinds = (pa.int64(), pa.int32(), pa.list_(pa.float64()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["doc_id", "start", "features", "label"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, start int, features array<double>, label int")


def look_alikes(count: int = 60) -> list[tuple[str, str]]:
    """Values that only look like secrets, with the words before them: checksums and identifiers,
    made up here since few texts hold enough of them to learn from."""
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(count)]
    return [(before, value) for d in digests for before, value in (("fixed in commit ", d[:40]), ("sha256: ", d), ("md5 checksum ", d[:32]), ("build ", d[:12]),
                                                                   ("request uuid ", f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:32]}"))]


def fit_forest(findings: DataFrame, extra: list[list[float]] = (), rows: int = TRAINING_FINDINGS) -> RandomForest:
    """Learn from findings(doc_id, start, features, label), at most `rows` of either label, chosen
    by a hash of their place; and from the features of extra false alarms."""
    sample = [findings.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(rows).select("features", "label").collect() for k in (0, 1)]
    rows = [(r.features, r.label) for part in sample for r in part] + [(f, 0) for f in extra]
    return RandomForest().fit(np.array([f for f, _ in rows]).reshape(-1, len(FEATURES)), np.array([label for _, label in rows], float))


def fit_scanner(docs: DataFrame, rank_file: str, findings: DataFrame | None = None) -> Scanner:
    """A scanner for docs(doc_id, text), trained on reviewed findings or on signature labels."""
    scanner = Scanner(character_transitions(docs), read_dictionary(rank_file))
    extra = [scanner.features(value, before) for before, value in look_alikes()]
    scanner.forest = fit_forest(findings if findings is not None else stored(label_findings(docs, scanner), "secret_findings"), extra)
    return scanner


def scan_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """One row for each secret in docs(doc_id, text): doc_id, start and end in characters, end
    exclusive, and score, its probability. The secret itself is not repeated. Documents without
    one have no row."""
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.secrets(pc.fill_null(batch.column("text"), "").to_pylist())
            rows = [(i.as_py(), *s) for i, spans in zip(batch.column("doc_id"), found) for s in spans]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["doc_id", "start", "end", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, start long, `end` long, score double")


def mask_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """docs with every secret in its text column replaced by [secret]; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(scanner)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(shared.value.secrets([t or "" for t in texts])):
                for start, end, _ in reversed(spans):
                    texts[i] = texts[i][:start] + MASK + texts[i][end:]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def secrets_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, fit_scanner(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)))
