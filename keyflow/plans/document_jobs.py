"""Jobs over the JSON document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import documents as docs
from keyflow.session import read_table

FIND_PATH, FIND_VALUE = "city", '"Ashby"'
UPDATE_FILTER_PATH, UPDATE_FILTER_VALUE = "status", '"inactive"'
UPDATE_SET_PATH, UPDATE_SET_VALUE = "tier", '"dormant"'


def collection(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_collection")


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_arrivals")


def document_find(spark: SparkSession, base: str, path: str = FIND_PATH, value_json: str = FIND_VALUE,
                  doc_id: str | None = None) -> DataFrame:
    return docs.find(collection(spark, base), path, value_json, doc_id)


def document_update(spark: SparkSession, base: str) -> DataFrame:
    return docs.update(collection(spark, base), UPDATE_FILTER_PATH, UPDATE_FILTER_VALUE, UPDATE_SET_PATH, UPDATE_SET_VALUE)


def document_insert(spark: SparkSession, base: str) -> DataFrame:
    result, _rejected = docs.insert(collection(spark, base), arrivals(spark, base))
    return result


def document_insert_rejections(spark: SparkSession, base: str) -> DataFrame:
    _result, rejected = docs.insert(collection(spark, base), arrivals(spark, base))
    return rejected


def document_upsert(spark: SparkSession, base: str) -> DataFrame:
    return docs.upsert(collection(spark, base), arrivals(spark, base))
