"""Score the quality of texts with a small convolutional network over their bytes, in numpy.

Each byte has a learned vector, and a second one for where it repeats the same place of the word
before it, which shows stuttering texts. Learned filters read overlapping chunks of 16 bytes, one every 4
bytes, from the first byte of a text to its last. Each filter keeps its strongest response in the
whole text, and a last layer combines those into one probability. Long texts are scored piece by
piece with the same result, since a maximum of maxima is the maximum.

The network is trained on a bounded sample of labelled texts and then runs on every text. Null and
empty texts are one chunk of padding and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recurra.llm.spans import SPACES, text_blocks, word_bounds
from recurra.llm.tables import read_table

CHUNK, STEP = 16, 4
VECTOR, FILTERS = 6, 32
PAD = 256               # stands for bytes beyond the end of a text
PIECE = 1 << 20         # bytes of a very long text that are scored at once
TRAINING_ROWS = 2000    # labelled texts of either label to learn from, at most
TRAINING_CHARS = 20_000     # longer texts are scored, but not learned from
EPOCHS = 12
THRESHOLD = 0.3

Network = dict[str, np.ndarray]


def _echoes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each byte repeats the byte at the same place of the word before it."""
    starts, _, ranges = word_bounds(data, bounds)
    if len(starts) < 2:
        return np.zeros(len(data), bool)
    word = np.zeros(len(data), np.int32)
    word[starts[1:]] = 1
    np.cumsum(word, out=word)
    gap = np.zeros(len(starts), np.int32)       # distance to the word before; 0 where there is none
    gap[1:] = np.diff(starts)
    gap[ranges[:-1][np.diff(ranges) > 0]] = 0
    gap = gap[word]
    return (gap > 0) & (data[np.arange(len(data), dtype=np.int32) - gap] == data) & ~SPACES[data]


def _coded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts one after the other as input codes, each padded to whole steps and one full chunk
    at least; and the step at which each text begins, with their number at the end."""
    sizes = np.diff(bounds)
    chunks = np.maximum(0, -(-(sizes - CHUNK) // STEP)) + 1
    at = np.concatenate([[0], np.cumsum(chunks * STEP + CHUNK - STEP)])
    codes = np.full(at[-1], PAD, np.int16)
    codes[np.arange(len(data)) + np.repeat(at[:-1] - bounds[:-1], sizes)] = data + np.int16(PAD + 1) * _echoes(data, bounds)
    return codes, at // STEP


def _responses(net: Network, codes: np.ndarray) -> np.ndarray:
    """Each filter's response to every chunk. A chunk is a few steps; its response is the sum of theirs."""
    vectors = np.take(net["vectors"], codes, axis=0, mode="clip").reshape(-1, STEP * VECTOR)
    total = np.zeros((len(vectors) - CHUNK // STEP + 1, FILTERS), np.float32)
    for k in range(CHUNK // STEP):
        total += vectors[k:k + len(total)] @ net["filters"][k * STEP * VECTOR:(k + 1) * STEP * VECTOR]
    return total


def _strongest(total: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The maximum over each text's own chunks: those that reach into the next text do not count."""
    reach = CHUNK // STEP - 1
    cuts = np.stack([first[:-1], np.minimum(first[1:] - reach, len(total))], axis=1).ravel()
    if cuts[-1] == len(total):
        cuts = cuts[:-1]
    return np.maximum.reduceat(total, cuts, axis=0)[::2]


def _probability(net: Network, strongest: np.ndarray) -> np.ndarray:
    hidden = np.tanh(strongest + net["bias"])
    return 1 / (1 + np.exp(-np.clip(hidden.astype(np.float64) @ net["weights"] + net["offset"], -30, 30)))


def score_texts(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text of a string column."""
    out = [np.zeros(0)]
    for _, data, bounds in text_blocks(texts, 1 << 18):
        codes, first = _coded(data, bounds)
        if len(first) > 2 or len(codes) <= PIECE:
            out.append(_probability(net, _strongest(_responses(net, codes), first)))
        else:       # one very long text
            best = [_responses(net, codes[lo:lo + PIECE + CHUNK - STEP]).max(axis=0) for lo in range(0, len(codes) - CHUNK + STEP, PIECE)]
            out.append(_probability(net, np.max(best, axis=0)[None]))
    return np.concatenate(out)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network by Adam on cross-entropy. Only the chunk that gave a filter its maximum
    passes a gradient back. Both labels weigh as they occur in labels."""
    rng = np.random.default_rng(seed)
    net: Network = {
        "vectors": rng.normal(0, 0.5, (2 * (PAD + 1), VECTOR)).astype(np.float32),
        "filters": rng.normal(0, (CHUNK * VECTOR) ** -0.5, (CHUNK * VECTOR, FILTERS)).astype(np.float32),
        "bias": np.full(FILTERS, -1.5, np.float32), "weights": rng.normal(0, 0.3, FILTERS), "offset": np.zeros(1),
    }
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step, batch = 0, 32
    rounds = max(EPOCHS, -(-600 * batch // max(1, len(texts))))
    for epoch in range(rounds):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in rows])])
            codes, first = _coded(np.frombuffer(b"".join(texts[i] for i in rows), np.uint8), bounds)
            total = _responses(net, codes)
            reach = CHUNK // STEP - 1
            where = np.stack([a + total[a:b - reach].argmax(axis=0) for a, b in zip(first[:-1], first[1:])])      # text, filter
            hidden = np.tanh(np.take_along_axis(total, where, 0) + net["bias"])
            p = 1 / (1 + np.exp(-np.clip(hidden @ net["weights"] + net["offset"], -30, 30)))
            error = (p - labels[rows]) / len(rows)
            back = (error[:, None] * net["weights"] * (1 - hidden ** 2)).astype(np.float32)
            seen = codes[where[..., None] * STEP + np.arange(CHUNK)]        # text, filter, byte
            inputs = net["vectors"][seen].reshape(*where.shape, -1)
            to_vectors = np.zeros_like(net["vectors"])
            np.add.at(to_vectors, seen, (back[..., None] * net["filters"].T[None]).reshape(*seen.shape, VECTOR))
            gradient = {"vectors": to_vectors, "filters": np.einsum("tf,tfi->if", back, inputs), "bias": back.sum(axis=0),
                        "weights": hidden.T @ error + 1e-4 * net["weights"], "offset": np.array([error.sum()])}
            step += 1
            rate = 0.01 * (1 - step / (rounds * -(-len(order) // batch) + 1))
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net[k] = (net[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(net[k].dtype)
    return net


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of their id: never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Learn from docs(doc_id, text) and labels(doc_id, quality), without the held-out documents.
    At most `rows` texts of either label are used, chosen by a hash of their id."""
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    sample = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for q in (0, 1)]
    found = sample[0].unionByName(sample[1]).join(texts, "doc_id").select("doc_id", "quality", F.encode("text", "UTF-8").alias("text")).toArrow().sort_by("doc_id")
    return train([bytes(t) for t in found.column("text").to_pylist()], found.column("quality").to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """docs(doc_id, text) to one row for each document: doc_id and score, 0 to 1. Other columns of
    docs are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(score_texts(shared.value, batch.column("text")))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of docs whose text scores the threshold or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(shared.value, batch.column("text")) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labelled documents of a folder and score all of its documents."""
    docs = read_table(spark, folder, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
