"""The stages from documents to a training mix, one after the other."""

import corpus_pipeline
from pyspark.sql import functions as F

from siteledger.llm.text import saved


def test_stages_keep_extra_columns_whatever_their_names(spark, data_root):
    folder = f"{data_root}/sf0.001"
    extra = {"score": F.concat(F.lit("s"), F.col("doc_id")), "spans": F.col("doc_id") * 2, "size": F.col("doc_id") * 3,
             "Fingerprint": F.col("doc_id") * 5}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(extra)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
        assert set(extra) <= set(docs.columns)
        assert docs.where(" or ".join([
            "score <> concat('s', doc_id)", "spans <> doc_id * 2", "size <> doc_id * 3", "Fingerprint <> doc_id * 5",
            "score is null", "spans is null", "size is null"])).isEmpty()
        if name == "keep one of each group":
            assert 0 < docs.count() < before and docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    assert docs.where(F.size("ids") > 0).count() > 0


def test_empty_table_passes_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    assert docs.count() == 0
