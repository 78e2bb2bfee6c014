"""Jobs over the history of the live entity topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators import erasure, history, tables
from keyflow.session import cut_lineage, new_work_path, table_path
from keyflow.sources.topics import read_log


def entity_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer, artist, venue and concert with the time
    span in which it was valid."""
    return history.entity_versions(read_log(spark, base))


def member_versions(spark: SparkSession, base: str, topic: str, *names: str) -> DataFrame:
    """Every version of one topic's entities with some members of its value,
    null unless they are JSON strings of one well-formed object."""
    found = history.entity_versions(read_log(spark, base), (topic,)).withColumn("doc", js.parse("value"))
    text = lambda name: F.when(js.is_object(F.col("value"), F.col("doc")), js.string_member(F.col("doc"), name)).alias(name)
    return found.select("key", "version", "valid_from", "valid_to", *map(text, names))


def play_facts_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every play with the customer and artist details that were valid when it
    was played, so that later changes don't rewrite past reports."""
    doc = F.col("doc")
    plays = tables.object_rows(read_log(spark, base), "live-streams", F.col("partition"), F.col("offset"), F.col("timestamp").alias("played_at"),
                               *[js.string_member(doc, n, tables.NULL_TEXT).alias(n) for n in ("customerid", "artistid")])
    plays = history.with_version(plays, "customerid", "played_at", member_versions(spark, base, "live-customers", "type"), "customer")
    plays = history.with_version(plays, "artistid", "played_at", member_versions(spark, base, "live-artists", "name", "genre"), "artist")
    return plays.select("partition", "offset", "customerid", "artistid", "played_at", F.col("customer.version").alias("customer_version"),
                        F.col("customer.type").alias("customer_type"), F.col("artist.version").alias("artist_version"),
                        F.col("artist.name").alias("artist_name"), "artist.genre")


def listening_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's plays as sessions that end after ``gap_minutes`` without a play."""
    doc = F.col("doc")
    plays = tables.object_rows(read_log(spark, base), "live-streams", F.col("partition"), F.col("offset"), F.col("timestamp"),
                               js.string_member(doc, "customerid").alias("customerid"), js.string_member(doc, "artistid").alias("artistid"))
    found = history.sessions(plays, "customerid", "artistid", "timestamp", gap_minutes)
    return found.withColumnsRenamed({"events": "plays", "items": "artists"})


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Records that name a customer, artist, venue or concert which was deleted
    or never existed."""
    return history.unsound_references(read_log(spark, base))


def forget_deleted_customers(spark: SparkSession, base: str, new_base: str | None = None) -> DataFrame:
    """Every record of a deleted customer, after writing the log anew without
    them to ``new_base`` (by default a new folder of the shared work folder).
    Null values stay, so that readers still learn of the deletion."""
    log = read_log(spark, base)
    listed = cut_lineage(erasure.records_of(log, erasure.deleted_keys(log, "live-customers")))
    erasure.log_without(log, listed).write.parquet(table_path(new_base or new_work_path(spark, "erased-log"), "music_records"))
    return listed
