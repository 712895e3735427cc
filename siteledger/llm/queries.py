"""The operators applied to whole tables of a data folder, with production settings.

Each function takes (spark, data_dir), where data_dir holds <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.alignment import align_documents, link_counts
from siteledger.llm.anomalies import judge_documents, train_rules
from siteledger.llm.bpe import round_trip
from siteledger.llm.decontamination import find_benchmark_passages
from siteledger.llm.html_text import extract_pages
from siteledger.llm.language_model import score_documents
from siteledger.llm.mixing import place_in_mix
from siteledger.llm.near_duplicates import near_duplicates
from siteledger.llm.neighbours import nearest_neighbours
from siteledger.llm.quality import score_quality, train_classifier
from siteledger.llm.sharding import assign_shards, text_bytes
from siteledger.llm.text import saved

SHARDS = 40


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, which its id alone decides."""
    return F.crc32(doc_id.cast("string")) % folds


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document, and where, a mix of all sources weighted 5, 2, 1 in turn takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return place_in_mix(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                                     "placements")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each text under a model of nine tenths of the documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, held_out=fold(F.col("doc_id"), 10) == 0)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each text, decoded again, as digests."""
    return round_trip(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_file())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page."""
    return extract_pages(read(spark, data_dir, "pages").select("page_id", "url", "html"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for each document in shards of nearly equal bytes; equal texts stand side by side."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = assign_shards(docs, F.col("size"), [F.col("text_hash"), F.col("doc_id")], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a classifier trained on two thirds of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(docs, train_classifier(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether it stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, train_rules(docs, read(spark, data_dir, "labels")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tokens of two vocabularies that cover the same bytes, and how common their links are."""
    files = vocabulary_file(), piece_model_file()
    aligned = align_documents(read(spark, data_dir, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = saved(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest,
                                  "links"), "aligned-tokens")
    return link_counts(stored, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items of each document that lie in shared passages of ten words and more."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages")
