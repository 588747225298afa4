"""Tokenize a corpus into Parquet files made for selective reading.

Files hold doc_id, n_tokens and ids (a list), in ascending doc_id order across and within files.
Ids are dictionary-encoded, so an id takes as many bits as the vocabulary needs; doc_id and
n_tokens are delta-encoded. Small row groups with page indexes let a reader fetch the metadata
without the ids, or the ids of a few documents without the rest of a file.

Texts are encoded by the tokenizers library. A task keeps the ids of the words it has seen, so the
library encodes a frequent word once for each worker rather than at every place.

Null and empty texts hold the end id alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recurra.llm.pretokens import gathered, pretokens
from recurra.llm.spans import run_hashes, text_blocks
from recurra.llm.tables import read_table, tokenizer_file
from recurra.session import state_path

END_ID = 0
SLOTS = 1 << 22         # words whose ids a worker remembers
JOINED_WORDS = 4096     # words given to the library in one text
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": str(16 << 20), "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000", "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#n_tokens": "false",
}


class WordIds:
    """The ids of words, encoded by a tokenizer file of byte-level BPE and remembered by hash."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True      # their strings are ordinary text here
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entry = np.zeros(SLOTS, np.int32)
        # Both grow by doubling: only the first `known` words and their ids are filled.
        self.ids, self.cuts, self.known = np.zeros(1 << 16, np.int32), np.zeros(1 << 14, np.int64), 0

    def _encode(self, data: np.ndarray, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some words of a block, how many each word has, and the words in the order used.

        Words of letters with a leading space come first. They are split apart again wherever they are
        joined, and only their first id can begin with that space; so thousands go into one text."""
        text = lambda word: data[starts[word]:starts[word + 1]].tobytes().decode()
        spaced = words[(data[starts[words]] == 0x20) & (starts[words + 1] - starts[words] > 1)]
        second = data[starts[spaced] + 1]
        letters = ASCII_LETTERS[second]
        foreign = np.flatnonzero(second >= 0x80)
        letters[foreign] = [text(w)[1:].isalpha() for w in spaced[foreign]]
        plain = spaced[letters]
        rest = np.setdiff1d(words, plain, assume_unique=True)
        joined, ends = gathered(data, starts, plain)
        cuts = [*ends[:-1:JOINED_WORDS], ends[-1]]
        texts = [joined[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:])] + [text(w) for w in rest]
        found = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        of_plain = np.concatenate([np.zeros(0, np.int32), *found[:len(cuts) - 1]])
        found = found[len(cuts) - 1:]
        sizes = np.diff(np.append(np.flatnonzero(self.leads[of_plain]), len(of_plain)))
        return np.concatenate([of_plain, *found]), np.append(sizes, [len(x) for x in found]).astype(np.int64), np.append(plain, rest)

    def _remember(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        used, known = self.cuts[self.known], self.known + len(sizes)
        if used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(max(len(self.ids), len(ids)), np.int32))
        if known >= len(self.cuts):
            self.cuts = np.append(self.cuts, np.zeros(max(len(self.cuts), len(sizes)), np.int64))
        self.ids[used:used + len(ids)] = ids
        self.cuts[self.known + 1:known + 1] = used + np.cumsum(sizes)
        self.known = known

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts of a block, and where each text's ids begin."""
        starts, ranges = pretokens(data, bounds)
        hashes = run_hashes(data, starts[:-1], starts[1:])
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        if self.known > SLOTS:
            self._clear()
        picks = self.entry[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            _, at, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = self.known
            ids, sizes, order = self._encode(data, starts, missing[at])
            self._remember(ids, sizes)
            position = np.zeros(len(slot), np.int32)
            position[order] = np.arange(first, self.known)
            picks[missing] = position[missing[at]][place]
            self.keys[slot[missing]] = hashes[missing]
            self.entry[slot[missing]] = picks[missing]
        ids, ends = gathered(self.ids, self.cuts[:self.known + 1], picks)
        return ids, ends[ranges]


_loaded: dict[int, WordIds] = {}


def _tokens(tokenizer):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer.value)
        words = _loaded.get(key) or _loaded.setdefault(key, WordIds(tokenizer.value))
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text")):
                ids, ends = words.encode(data, bounds)
                ids = np.insert(ids, ends[1:], END_ID)
                ends = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(bounds) - 1).cast(pa.int64()), pa.array(np.diff(ends), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                ], names=["doc_id", "n_tokens", "ids"])
    return tokens


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode docs(doc_id, text), end every document with END_ID and write the files to path,
    which must not exist yet. tokenizer_json: path of the tokenizer on the machine that calls."""
    with open(tokenizer_json, encoding="utf-8") as lines:
        tokenizer = docs.sparkSession.sparkContext.broadcast(lines.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_tokens(tokenizer), "doc_id long, n_tokens long, ids array<int>").write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and ids; only the columns that are used are read."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)


def token_starts(tokens: DataFrame) -> DataFrame:
    """(doc_id, start): how many tokens stand before each document. Files are summed first, so only
    one row for each file is ever ordered as a whole; ids are not read."""
    rows = tokens.select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("earlier") + F.col("inside")).alias("start")))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(x.values.to_numpy().astype("<u4")) for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_tokens"), pa.array(sums, pa.int64())], names=["doc_id", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of a folder's documents and read them back: where each document's
    tokens begin, how many there are, and their checksum."""
    path = state_path(spark, "token_files", fresh=True)
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    tokens = read_token_files(spark, path)
    sums = tokens.mapInArrow(_checksums, "doc_id long, n_tokens long, ids_crc32 long")
    return token_starts(tokens).join(sums, "doc_id").select("doc_id", "start", "n_tokens", "ids_crc32")
