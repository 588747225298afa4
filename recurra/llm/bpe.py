"""Byte-level BPE for a whole corpus: every distinct word is encoded once, wherever it occurs.

Texts are split into pre-tokens. A chunk of about 32 MB keeps its text as places in a list of its
distinct words, the most frequent first. The lists of all chunks meet in a shuffle by word, where each
word is encoded once for the whole corpus; the ids return to the chunks, which put them back at every
position. A word that makes up a third of all text is one entry in each chunk's list, so no task receives
more of it than there are chunks. There are several times as many groups of words as shuffle partitions,
so set those to suit the corpus.

Decoding looks every id up in the table of token bytes. Null and empty texts have no ids. A text longer
than a chunk is a chunk of its own. Repeated rows are encoded like any others. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.pretokens import distinct_pretokens, gathered, pretokens
from recurra.llm.spans import text_blocks
from recurra.llm.tables import read_table, stored, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 32 << 20
PIECE_BYTES = 2 << 20       # texts of a chunk that are split at a time
DECODED_IDS = 500_000       # ids that are looked up at a time, as a lookup takes many times their size
GROUPS_PER_PARTITION = 4    # groups of words that are encoded together, by hash


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(values: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes as the largest needs, compressed byte by byte."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return values.itemsize.to_bytes(1) + len(values).to_bytes(7) + pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size, n = data[0], int.from_bytes(data[1:8])
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size * n), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(f"<u{size}").ravel()


_CHUNKS = "chunk string, doc_ids array<long>, counts array<int>, places binary, rare binary, groups binary, words array<struct<`group`: int, sizes: binary, text: binary>>"
_CHUNK_TYPE = pa.schema([("chunk", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("places", pa.binary()), ("rare", pa.binary()), ("groups", pa.binary()),
                         ("words", pa.list_(pa.struct([("group", pa.int32()), ("sizes", pa.binary()), ("text", pa.binary())])))])


def _chunk(pieces: list[tuple], groups: int) -> Iterator[pa.RecordBatch]:
    """A row for each piece: its documents, how many pre-tokens each has, and all pre-tokens as places in
    the chunk's list of words: a byte each, and what exceeds it for the rarer words. The first row also has that list: the group of every word, and for each
    group its words in the order of the list."""
    ids, counts, hashes, texts, sizes, places = zip(*pieces)
    distinct, first, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    cuts = np.cumsum([0, *map(len, hashes)])
    uses = np.zeros(len(distinct), np.int64)
    for k, place in enumerate(places):
        uses[word[cuts[k]:cuts[k + 1]]] += np.bincount(place, minlength=len(hashes[k]))
    order = np.argsort(-uses, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    group = (distinct[order] % np.uint64(groups)).astype(np.int64)
    by_group = np.argsort(group, kind="stable")
    text, ends = gathered(np.concatenate(texts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), first[order][by_group])
    edges = np.searchsorted(group[by_group], np.arange(groups + 1))
    words = [{"group": g, "sizes": _packed(np.diff(ends[a:b + 1])), "text": _packed(text[ends[a]:ends[b]])} for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    name = uuid.uuid4().hex
    for k, place in enumerate(places):
        at = rank[word[cuts[k]:cuts[k + 1]]][place]
        yield pa.RecordBatch.from_pylist([{
            "chunk": name, "doc_ids": ids[k].to_pylist(), "counts": counts[k].tolist(), "places": _packed(np.minimum(at, 255)), "rare": _packed(at[at >= 255] - 255),
            "groups": None if k else _packed(group), "words": None if k else words}], _CHUNK_TYPE)


def _chunks(groups: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column("text"), PIECE_BYTES):
                starts, ranges = pretokens(data, bounds)
                hashes, first, place = distinct_pretokens(data, starts)
                text, ends = gathered(data, starts, first)
                pieces.append((batch.column("doc_id").slice(row, len(bounds) - 1).cast(pa.int64()), np.diff(ranges), hashes, text, np.diff(ends), place.astype(np.uint32)))
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield from _chunk(pieces, groups)
                    pieces, size = [], 0
        if pieces:
            yield from _chunk(pieces, groups)
    return split


def _encode_words(ranks):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        group, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] != group:       # rows come sorted by group
                    group, known = row["group"], {}
                ids, text, start = [], _unpacked(row["text"]).tobytes(), 0
                for size in _unpacked(row["sizes"]).tolist():
                    word = text[start:start + size]
                    start += size
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                    ids.append(known[word])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["chunk"]]), pa.array([group], pa.int32()), pa.array([_packed(np.array([len(x) for x in ids]))], pa.binary()),
                    pa.array([_packed(np.array([i for x in ids for i in x], np.int64))], pa.binary())], names=["chunk", "group", "sizes", "ids"])
    return encode


def _reassemble(chunk: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a chunk's words back at all their positions."""
    rows = sorted(words.select(["group", "sizes", "ids"]).to_pylist(), key=lambda x: x["group"])
    sizes, ids = (np.concatenate([_unpacked(x[c]) for x in rows] or [np.zeros(0, np.int64)]) for c in ("sizes", "ids"))
    group = next(_unpacked(x) for x in chunk.column("groups").to_pylist() if x is not None)
    place = np.empty(len(group), np.int64)
    place[np.argsort(group, kind="stable")] = np.arange(len(group))
    values, ends = gathered(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), place)
    out = []
    for row in range(chunk.num_rows):
        places = _unpacked(chunk.column("places")[row].as_py()).astype(np.int64)
        places[places == 255] += _unpacked(chunk.column("rare")[row].as_py())
        all_ids, at = gathered(values, ends, places)
        bounds = at[np.concatenate([[0], np.cumsum(chunk.column("counts")[row].values.to_numpy())])]
        out.append(pa.table({"doc_id": chunk.column("doc_ids")[row].values, "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(all_ids.astype(np.int32)))}))
    return pa.concat_tables(out)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """docs(doc_id, text) to one row (doc_id, ids) for each document. Other columns of docs are not read."""
    spark = docs.sparkSession
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(docs.select("doc_id", "text").mapInArrow(_chunks(groups), _CHUNKS), "bpe_chunks")
    words = chunks.where("words IS NOT NULL").selectExpr("chunk", "inline(words)").repartition("group").sortWithinPartitions("group")
    encoded = words.mapInArrow(_encode_words(spark.sparkContext.broadcast(ranks)), "chunk string, `group` int, sizes binary, ids binary")
    return (chunks.drop("words").groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(_reassemble, "doc_id long, ids array<int>"))


def _decoded(tokens):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, cuts = tokens.value
        for batch in batches:
            offsets, start = batch.column("ids").offsets.to_numpy(), 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + DECODED_IDS, "right")) - 1)
                some = batch.slice(start, end - start)
                body, ends = gathered(table, cuts, some.column("ids").flatten().to_numpy())
                texts = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends[offsets[start:end + 1] - offsets[start]]), pa.py_buffer(body)])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("ids"), texts.cast(pa.binary())], names=["doc_id", "ids", "decoded"])
                start = end
    return decode


def decode(encoded: DataFrame, ranks: dict[bytes, int], then=None, columns: str = "doc_id long, ids array<int>, decoded binary") -> DataFrame:
    """(doc_id, ids) with the bytes that the ids stand for, as decoded. The table of token bytes
    is as large as the vocabulary and goes to every executor. With then, its columns take the place of
    these: it turns the decoded batches into others where they are, so that the texts need not move."""
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    table = np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    decoded = _decoded(encoded.sparkSession.sparkContext.broadcast(table))
    return encoded.select("doc_id", "ids").mapInArrow(decoded if then is None else lambda batches: then(decoded(batches)), columns)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sha = lambda x: hashlib.sha256(x).hexdigest()
        ids = [x.values.to_numpy() for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([sha(x.astype("<u4")) for x in ids], pa.string()),
            pa.array([sha(x.as_buffer()) for x in batch.column("decoded")], pa.string()),
        ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def bpe_round_trip_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document of a folder and decode it again: token counts and hashes of both."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    ids = encode(read_table(spark, folder, "documents"), ranks)
    return decode(ids, ranks, _digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
