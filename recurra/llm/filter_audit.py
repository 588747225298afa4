"""What each quality filter removes, alone and after the others, in every order of five filters.

    A  under 200 words              D  holds one of # $ % & * |
    B  over half the words repeat   E  the same text has a smaller doc_id
    C  over 3 % capitals A to Z

Documents are read as a stream of files, in as many micro-batches as it takes. A, B, C and D follow from
the text alone. For E, a keyed state holds the smallest doc_id of every text. When a smaller one
arrives, the document that held the place is taken back from the counters of its part (its language)
and counted again as a copy. Counters hold, for each part, how many documents fail which filters;
they are all that the report reads. A stopped run goes on after its last batch.

Copies within one task are counted there before they reach the state, so a text that makes up a third of
all documents sends a few rows from each task. A key of the state stands for some fifty texts, since a
call for each text would take most of the time; a batch rewrites the keys that it touches, no others.

Null texts count as empty, a null lang as an empty one. Rows that repeat a doc_id with the same text are
copies of one another. Documents without labels are neither good nor toxic. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recurra.llm.spans import mixed, run_hashes, text_blocks, word_bounds
from recurra.llm.tables import read_table
from recurra.session import state_path
from recurra.sources.tables import read_newest, write_table

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 16, 32, 64      # bits of a code after those of A to D; COPY is that of E
FILES_PER_BATCH = 4
TEXTS_PER_KEY = 50
NO_ID = 2**63 - 1
MARKS = np.isin(np.arange(256), list(b"#$%&*|"))


def failed_filters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bits of the filters A to D that each text of a block fails."""
    starts, ends, ranges = word_bounds(data, bounds)
    words = np.diff(ranges)
    text = np.repeat(np.arange(len(words)), words)
    hashes = mixed(run_hashes(data, starts, ends) + text.astype(np.uint64))     # equal only for equal words of one text
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    distinct = np.bincount(text[order[new]], minlength=len(words))
    count = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])
    capitals, characters, marks = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80), count(MARKS[data])
    return (words < 200) + 2 * (100 * distinct < 50 * words) + 4 * (100 * capitals > 3 * characters) + 8 * (marks > 0)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without their text: a hash stands for it."""
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            contents = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
            some = batch.slice(row, len(contents))
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("part"), pa.array(contents, pa.binary()), pa.array(failed_filters(data, bounds), pa.int32())],
                                             names=["doc_id", "part", "content", "fails"])


def _merged_copies(keys: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text of a task, the document with the smallest id, and counts of the others."""
        first: dict[bytes, tuple] = {}
        copies: Counter = Counter()
        for batch in batches:
            for content, *row in zip(*(batch.column(c).to_pylist() for c in ("content", "doc_id", "part", "code"))):
                low = first.setdefault(content, row)
                if low is not row:
                    first[content], high = sorted((low, row))
                    copies[content, high[1], high[2] | COPY] += 1
        rows = [(content, *row, 1) for content, row in first.items()] + [(content, NO_ID, part, code, n) for (content, part, code), n in copies.items()]
        for at in range(0, len(rows), 10_000):
            content, doc_id, part, code, n = zip(*rows[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([
                pa.array([int.from_bytes(x[:7]) % keys for x in content], pa.int64()), pa.array(content, pa.binary()), pa.array(doc_id, pa.int64()),
                pa.array(part, pa.string()), pa.array(code, pa.int32()), pa.array(n, pa.int64())], names=["key", "content", "doc_id", "part", "code", "n"])
    return merge


def _count_changes(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters as documents arrive. The state holds the first document of each text."""
    first = {content: row for content, *row in zip(*state.get)} if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for content, doc_id, part, code, n in zip(*(frame[c].tolist() for c in ("content", "doc_id", "part", "code", "n"))):
            changes[part, code] += n
            if code & COPY:
                continue
            new = [doc_id, part, code]
            low = first.setdefault(content, new)
            if low is not new:
                first[content], high = sorted((low, new))
                changes[high[1], high[2]] -= 1
                changes[high[1], high[2] | COPY] += 1
    state.update((list(first), *map(list, zip(*first.values()))) if first else ([], [], [], []))
    rows = [(part, code, n) for (part, code), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "code", "n"])


def count_failures(documents: DataFrame, labels: DataFrame, root: str, keys: int) -> None:
    """Run all files that a stream documents(doc_id, text, lang) has now through the counters under root.
    labels(doc_id, quality, toxic) is an ordinary table. keys: of the state; always the same for one root."""
    marked = labels.groupBy("doc_id").agg((F.max((F.col("quality") == 1).cast("int")) * GOOD).alias("good"), (F.max((F.col("toxic") == 1).cast("int")) * TOXIC).alias("toxic"))
    judged = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(_judged, "doc_id long, part string, content binary, fails int")
    coded = judged.join(marked, "doc_id", "left").select(
        "content", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", (F.col("fails") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("code"))
    changes = coded.mapInArrow(_merged_copies(keys), "key long, content binary, doc_id long, part string, code int, n long").groupBy("key").applyInPandasWithState(
        _count_changes, "part string, code int, n long", "contents array<binary>, doc_ids array<long>, parts array<string>, codes array<int>", "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a failure replaces its own counters.
        write_table(batch.groupBy("part", "code").agg(F.sum("n").alias("n")), f"{root}/counters", f"batch-{number}")

    query = changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).foreachBatch(store).start()
    query.awaitTermination()


def order_report(counters: DataFrame) -> DataFrame:
    """counters(part, code, n) to one row for each part, order of the filters and step: documents that
    are kept after the step, removed by it, and fail its filter but were removed before (redundant);
    those that fail no other filter (unique_fails); good and toxic ones among the removed; and what the
    filter removes in all 120 orders together (shapley)."""
    orders = F.array(*[F.lit("".join(x)) for x in permutations(FILTERS)])
    steps = (counters.groupBy("part", "code").agg(F.sum("n").alias("n")).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    place = {1 << bit: F.instr("filter_order", F.lit(letter)) for bit, letter in enumerate(FILTERS)}
    before = sum((F.when(at < F.col("step"), bit).otherwise(0) for bit, at in place.items()), F.lit(0))
    own = sum((F.when(at == F.col("step"), bit).otherwise(0) for bit, at in place.items()), F.lit(0))
    fails = F.col("code").bitwiseAND((1 << len(FILTERS)) - 1)
    placed = steps.select("part", "filter_order", "step", "n", "code", fails.alias("fails"), fails.bitwiseAND(before).alias("earlier"), fails.bitwiseAND(own).alias("here"))
    failed, gone = F.col("here") > 0, F.col("earlier") > 0
    total = lambda name, condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long").alias(name)
    return placed.groupBy("part", "filter_order", "step").agg(
        total("kept", ~failed & ~gone), total("removed", failed & ~gone), total("redundant", failed & gone), total("unique_fails", failed & (F.col("fails") == F.col("here"))),
        total("good_lost", failed & ~gone & (F.col("code").bitwiseAND(GOOD) > 0)), total("toxic_lost", failed & ~gone & (F.col("code").bitwiseAND(TOXIC) > 0)),
        # A document counts for the filter that comes first among those it fails: each does so equally often.
        total("shapley", failed, F.col("n") * F.expr("120 div greatest(bit_count(fails), 1)")))


def filter_audit_job(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The report over all documents of a folder, by language."""
    root, table = state_path(spark, "filter_audit", fresh=True), read_table(spark, folder, "documents")
    documents = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(f"{folder.rstrip('/')}/documents.parquet*"))
    count_failures(documents, read_table(spark, folder, "labels"), root, keys=table.count() // TEXTS_PER_KEY + 1)
    return order_report(read_newest(spark, f"{root}/counters"))
