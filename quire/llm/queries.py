"""The text jobs over a folder of source tables, each a function of (spark, root)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import contamination, language, main_text, packing, quality, search, sharding, simhash, substrings
from quire.llm import token_counts as tokens
from quire.llm.common import read_table
from quire.session import materialized, shared_dir

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the base rule and the risk-controlled quality rules keep."""
    verdicts = quality.quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return substrings.repeats_removed(docs, length=200).select(
        "doc_id", "removal.n_bytes", "removal.n_removed", "removal.n_spans", F.sha2("removal.kept", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, root: str, n_shards: int = 8, seed: int = 17) -> DataFrame:
    """The documents written in random order to shards with equal row counts; where each went, read from the shards."""
    path = f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    written = sharding.write_shards(read_table(spark, root, "documents"), path, n_shards, seed)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold at least 0.8 of a benchmark item's words, with the item."""
    found = contamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), coverage=0.8)
    return found.drop("text_key")


def document_languages(spark: SparkSession, root: str, piece_file: str | None = None) -> DataFrame:
    """The predicted language of each document, by a model learned from those that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(f"not ({HELD_OUT})"), piece_file or tokenizer_file("piece_bpe_32k.model"))
    return language.predicted(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str, rank_file: str | None = None, capacity: int = 1024) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), rank_file or tokenizer_file("byte_bpe_50k.tiktoken"), capacity)
    return packing.packed(materialized(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity)


def token_counts(spark: SparkSession, root: str, piece_file: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document."""
    return tokens.token_counts(read_table(spark, root, "documents"), piece_file or tokenizer_file("piece_bpe_32k.model"))


def search_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item by term statistics."""
    return search.ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, without what surrounds it."""
    return main_text.extracted(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
