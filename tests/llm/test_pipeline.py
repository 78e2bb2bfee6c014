"""The corpus pipeline on rows with nulls, copies and repeated keys."""

from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm.tables import read, stored
from tests.conftest import data_dir


def test_each_stage_keeps_the_columns_and_its_promise(spark):
    folder = data_dir("odd")
    docs = read(spark, folder, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
    assert docs.where(F.col("text").isNull()).count() == 0
    assert docs.count() == docs.distinct().count()
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents_pass_every_stage(spark):
    folder = data_dir("odd")
    docs = read(spark, folder, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.count() == 0
