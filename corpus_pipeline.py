"""From raw documents to packed training sequences, one operator a stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.llm import contamination, packing, quality, simhash, substrings
from quire.llm.common import read_table
from quire.llm.queries import tokenizer_file
from quire.session import materialized, shared_dir
from quire.sinks.files import drop_own_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle=3, distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once out of the texts."""
    return substrings.without_repeats(docs, length=200)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), coverage=0.8)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 1,024; one row per piece of a document, with its token ids."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), capacity=1024)
    return packing.packed(materialized(pieces), capacity=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("simhash near-dedup", simhash_near_dedup),
    ("suffix-array dedup", suffix_array_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over ``documents`` of ``sf_dir``.

    Each stage is written to the shared folder and read again by the next, after
    which its rows are removed. The last stage's stay.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if k:
            drop_own_folder(spark, f"{folder}/{k - 1}")
    return docs
