"""Prepare a corpus for language-model training, stage by stage.

Documents of low quality go first; of each group of near duplicates one stays; documents that hold
benchmark items go; secrets are masked; and what remains is tokenized. Every stage works on all
documents that the one before it kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from recurra.llm import bpe, decontamination, near_duplicates, quality_classifier, secrets
from recurra.llm.tables import read_table, stored, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, does not reject."""
    return quality_classifier.drop_low_quality(docs, quality_classifier.fit_quality(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return docs.join(near_duplicates.group_near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    found = stored(decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "benchmark_documents")
    return docs.join(found, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret masked and the length brought up to date."""
    masked = secrets.mask_secrets(docs, secrets.fit_scanner(docs, tokenizer_file(RANKS)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and its text as decoded from them."""
    ranks = bpe.read_ranks(tokenizer_file(RANKS))
    tokens = bpe.decode(bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scan", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
