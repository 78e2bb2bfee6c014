"""A JSON document collection as a table of (``_id``, ``doc``).

Bulk find, update, insert and upsert are joins and projections over the whole
collection.  Documents are compared as parsed JSON; documents that are left
alone keep their text exactly as stored.  A collection is persisted as
numbered versions under one folder, so an update is written beside the
version being read rather than over it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators.records import with_member
from keyflow.session import cut_lineage, folder_names

ID_HEX_DIGITS = 24


def json_equals(member: Column, value_json: str) -> Column:
    """A member equals a JSON literal: same type, same text (canonical JSON)."""
    return F.coalesce(F.to_json(member) == F.to_json(F.parse_json(F.lit(value_json))), F.lit(False))


def matches(doc_text: Column, path: str, value_json: str) -> Column:
    """Top-level member ``path`` exists and equals the JSON value exactly."""
    return json_equals(js.member(js.parse(doc_text), path), value_json)


def find(coll: DataFrame, path: str | None = None, value_json: str | None = None, doc_id: str | None = None) -> DataFrame:
    """Documents whose top-level field equals a JSON value, or one by id."""
    if doc_id is not None:
        return coll.filter(F.col("_id") == F.lit(doc_id)).select("_id", "doc")
    if path is None or value_json is None:
        raise ValueError("give a path and a JSON value, or an _id")
    return coll.filter(matches(F.col("doc"), path, value_json)).select("_id", "doc")


def update(coll: DataFrame, path: str, value_json: str, set_path: str, set_json: str) -> DataFrame:
    """Every document with ``matched`` telling whether the filter selected it;
    matched documents get ``set_path`` set to the JSON value (replaced or
    added), all others keep their stored text."""
    parsed = coll.select("_id", "doc", js.parse("doc").alias("v"))
    hit = json_equals(js.member(F.col("v"), path), value_json)
    new_doc = with_member(F.col("v"), set_path, F.parse_json(F.lit(set_json)))
    return parsed.select("_id", F.when(hit, new_doc).otherwise(F.col("doc")).alias("doc"), hit.alias("matched"))


def generated_id(seq: Column, doc: Column, attempt: int | Column = 0) -> Column:
    """A 24-digit lowercase hex id derived from the arrival and the attempt
    number, the same on a rerun."""
    n = F.lit(attempt) if isinstance(attempt, int) else attempt
    salt = F.when(n == 0, F.lit("")).otherwise(F.concat(F.lit(":"), n.cast("string")))
    return F.substring(F.sha2(F.concat(F.lit("arrival:"), seq.cast("string"), F.lit(":"), F.coalesce(doc, F.lit("")), salt), 256),
                       1, ID_HEX_DIGITS)


def classify_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals with ``reason`` null_doc, invalid_doc or null (valid)."""
    reason = F.when(F.col("doc").isNull(), F.lit("null_doc")).when(~js.is_object(F.col("doc")), F.lit("invalid_doc"))
    return arrivals.select("seq", "_id", "doc", reason.alias("reason"))


def insert(coll: DataFrame, arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resulting collection with origin, rejected arrivals with seq and reason).

    Arrivals are taken alone in seq order: a valid arrival whose id exists, or
    was taken by an earlier accepted arrival, is a duplicate.  An arrival
    without an id gets a generated one; while that is held by a document or
    accepted arrival, the next one is tried, until every arrival has its own.

    Given and first generated ids meet the collection's ids in one join,
    written once to the shared work folder.  Later tries, hardly ever needed,
    hold only the arrivals that still have no id."""
    assessed = classify_arrivals(arrivals)
    valid = assessed.filter(F.col("reason").isNull())
    cands = valid.select("seq", "doc", F.col("_id").isNotNull().alias("given"),
                         F.coalesce(F.col("_id"), generated_id(F.col("seq"), F.col("doc"))).alias("cand"))
    in_use = coll.select(F.col("_id").alias("cand"), F.lit(True).alias("_exists"))
    # Read by both branches below; written once, so the collection is joined once.
    flagged = cut_lineage(cands.join(in_use, "cand", "left"))

    explicit = flagged.filter("given")
    first = explicit.groupBy("cand").agg(F.min("seq").alias("first_seq"))
    explicit = explicit.join(first, "cand")
    accepted = (F.col("seq") == F.col("first_seq")) & F.col("_exists").isNull()
    inserted = explicit.filter(accepted).select("seq", F.col("cand").alias("_id"), "doc")
    dup = explicit.filter(~accepted).select("seq", F.lit("duplicate_id").alias("reason"))

    waiting, attempt = flagged.filter("not given"), 0
    while True:
        free = waiting.filter(F.col("_exists").isNull()).join(inserted.select(F.col("_id").alias("cand")), "cand", "left_anti")
        won = free.groupBy(F.col("cand").alias("_id")).agg(F.min(F.struct("seq", "doc")).alias("_first"))
        inserted = cut_lineage(inserted.unionByName(won.select("_first.seq", "_id", "_first.doc")))
        left = waiting.join(inserted, "seq", "left_anti")
        if left.isEmpty():
            break
        attempt += 1
        cands = left.select("seq", "doc", generated_id(F.col("seq"), F.col("doc"), attempt).alias("cand"))
        waiting = cut_lineage(cands.join(in_use, "cand", "left"))

    result = coll.select("_id", "doc", F.lit("existing").alias("origin")).unionByName(
        inserted.select("_id", "doc", F.lit("inserted").alias("origin")))
    rejected = assessed.filter(F.col("reason").isNotNull()).select("seq", "reason").unionByName(dup)
    return result, rejected


def upsert(coll: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals by id: the greatest seq per id wins and replaces an
    existing document whole or is inserted; arrivals without an id get a
    generated one.  Invalid arrivals are ignored.  A rerun with the same
    arrivals leaves the documents unchanged."""
    valid = classify_arrivals(arrivals).filter(F.col("reason").isNull())
    with_id = valid.withColumn("_id", F.coalesce(F.col("_id"), generated_id(F.col("seq"), F.col("doc"))))
    latest = with_id.groupBy("_id").agg(F.max_by("doc", "seq").alias("new_doc"))
    merged = coll.select("_id", "doc").join(latest, "_id", "full_outer")
    origin = (F.when(F.col("new_doc").isNull(), F.lit("kept"))
              .when(F.col("doc").isNull(), F.lit("inserted")).otherwise(F.lit("replaced")))
    return merged.select("_id", F.coalesce(F.col("new_doc"), F.col("doc")).alias("doc"), origin.alias("origin"))


class DocumentStore:
    """A collection stored as numbered Parquet versions under one folder."""

    _VERSION = re.compile(r"^v(\d{8})$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the versions written to their end."""
        named = [m for m in map(self._VERSION.match, folder_names(self.spark, self.root)) if m]
        return sorted(int(m[1]) for m in named if "_SUCCESS" in folder_names(self.spark, f"{self.root}/{m[0]}"))

    def current(self) -> DataFrame:
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"no collection stored under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v{v[-1]:08d}")

    def commit(self, docs: DataFrame) -> int:
        """Write the next version; readers of the previous one are unaffected."""
        v = self.versions()
        nxt = (v[-1] + 1) if v else 1
        docs.select("_id", "doc").write.mode("error").parquet(f"{self.root}/v{nxt:08d}")
        return nxt
