"""Turn raw documents into a training mix of token ids, stage by stage.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept.  All but the last return the columns of the documents table.

Null texts read as empty ones.  Rows that are equal in all columns are near
duplicates like any others, so one of them stays.  An empty table passes through
every stage.  Extra columns keep their names and values, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.bpe import encode_documents
from siteledger.llm.mixing import draw_mix
from siteledger.llm.near_duplicates import drop_near_duplicates
from siteledger.llm.personal_data import redact
from siteledger.llm.quality import score_quality, train_classifier
from siteledger.llm.queries import read, vocabulary_file
from siteledger.llm.text import saved


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_extra_columns(stage: Stage) -> Stage:
    """Show a stage extra columns under names that none of its own results has."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        hidden = {name: f"__extra_{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(hidden), data_dir)
        return kept.withColumnsRenamed({shown: name for name, shown in hidden.items()})
    return run


@keeping_extra_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_classifier(docs, read(spark, data_dir, "labels"))
    scored = score_quality(docs.withColumn("__kept_text", F.col("text")), model)
    return (scored.where("score >= 0.5").withColumnRenamed("__kept_text", "text")
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


@keeping_extra_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@keeping_extra_columns
def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders in the place of personal data."""
    return redact(docs)


@keeping_extra_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their weights."""
    return draw_mix(docs)


@keeping_extra_columns
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_documents(docs, vocabulary_file())


STAGES = [
    ("keep good quality", keep_good_quality),
    ("keep one of each group", keep_one_of_each_group),
    ("remove personal data", remove_personal_data),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written, then read by the next."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
