"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read back as the next
one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import contamination, language, near_duplicates, packing, secrets
from keyflow.llm.tables import read, stored


#: Tells documents apart even where ids repeat or are missing.
NAME = "concat_ws(':', doc_id, xxhash64(text))"


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or without a clear language."""
    found = language.identify(docs, language.fit(docs), declared=F.col("lang"), host=F.col("source"))
    return found.where("kept").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (80 % of five-word runs)."""
    named = docs.withColumn("_name", F.expr(NAME))
    gone = near_duplicates.near_duplicates(named, id="_name").where("not kept").select("_name").distinct()
    return named.join(gone, "_name", "left_anti").select(docs.columns).dropDuplicates()


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    named = docs.withColumn("_name", F.expr(NAME))
    found = contamination.contamination(named, read(spark, folder, "benchmark"), id="_name")
    return named.join(found.where("contaminated").select("_name").distinct(), "_name", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside texts; no document is dropped."""
    found = secrets.find(docs).withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of 2,048 ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_identification", keep_identified),
    ("near_duplicate_removal", keep_distinct),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_redaction", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
