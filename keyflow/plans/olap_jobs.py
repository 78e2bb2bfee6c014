"""Jobs that load the live entity topics into analytical tables and query them.

Every job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected.  Writers that persist the tables live in
``keyflow.operators.tables``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyflow.operators import olap, tables
from keyflow.session import new_work_path
from keyflow.sources.topics import read_log
from keyflow.streaming.jobs import (
    CAPACITY_CUBE, DAILY_CAPACITY, PLAY_LATENESS, capacity_changes, capacity_cube, entity_tables, live_capacity, punctual_plays)
from keyflow.streaming.keyed_table import read_keyed

LIVE_CAPACITY_SCHEMA = "venueid string, total_capacity bigint"


def table_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.ingest(read_log(spark, base), tables.CATALOG[name])


def concert_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "concert")


def play_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "play")


def ticket_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "ticket")


def customer_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "customer")


def venue_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "venue")


def address_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "address")


def artist_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "artist")


def email_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "email")


def phone_table_ingest(spark: SparkSession, base: str) -> DataFrame:
    return table_rows(spark, base, "phone")


def capacity_by_venue(spark: SparkSession, base: str) -> DataFrame:
    """Total concert capacity per venue: partial sums map-side, so the venue
    hosting a large share of concerts costs one row per task in the shuffle."""
    concert = concert_table_ingest(spark, base)
    return concert.groupBy("venueid").agg(F.sum("capacity").cast("bigint").alias("total_capacity"))


def live_capacity_by_venue(spark: SparkSession, base: str) -> DataFrame:
    """Capacity per venue as the streaming run keeps it: the events topic is
    read as a stream from its earliest record, the running totals live in the
    checkpoint, and every micro-batch rewrites the result table.  Both sit in
    a fresh folder below the cluster's shared work folder; the finished table
    is returned.  Restarting the run on the same checkpoint resumes after the
    last committed micro-batch (``keyflow.streaming.jobs.live_capacity``)."""
    work = new_work_path(spark, "live-capacity")
    table = f"{work}/table"
    live_capacity(spark, base, table, f"{work}/checkpoint", available_now=True).awaitTermination()
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        # No micro-batch ran: the log folder held no files yet.
        return spark.createDataFrame([], LIVE_CAPACITY_SCHEMA)


def live_capacity_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of record time, the venues whose total capacity changed and
    their new total, so that a large venue table is upserted, not rewritten.
    The events topic is read as a stream into a keyed table in a fresh folder
    below the cluster's shared work folder."""
    work = new_work_path(spark, "capacity-changes")
    capacity_changes(spark, base, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    daily = read_keyed(spark, f"{work}/table", DAILY_CAPACITY)
    return olap.running_changes(daily, "venueid", "batch_day", "capacity", "total_capacity")


def live_capacity_cube(spark: SparkSession, base: str) -> DataFrame:
    """The capacity cube as the stream of concerts keeps it, stored with its
    checkpoint in a fresh folder below the cluster's shared work folder."""
    work = new_work_path(spark, "live-cube")
    capacity_cube(spark, base, f"{work}/cube", f"{work}/checkpoint").awaitTermination()
    return read_keyed(spark, f"{work}/cube", CAPACITY_CUBE)


def streams_hourly_watermark_drops(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, all plays and those that the streamed play table leaves out as
    more than 5 seconds late within their partition.  Table, counts and
    checkpoint sit in a fresh folder below the cluster's shared work folder."""
    work = new_work_path(spark, "punctual-plays")
    punctual_plays(spark, base, f"{work}/plays", f"{work}/hours", f"{work}/checkpoint").awaitTermination()
    return hourly_drops(spark, f"{work}/hours")


def hourly_drops(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts that all micro-batches of a punctual play table left, added up."""
    try:
        counts = spark.read.schema(PLAY_LATENESS).parquet(counts_path)
    except AnalysisException:
        counts = spark.createDataFrame([], PLAY_LATENESS)
    return counts.groupBy("hour").agg(F.sum("plays").cast("bigint").alias("plays"), F.sum("dropped").cast("bigint").alias("dropped"))


def entity_tables_stream(spark: SparkSession, base: str) -> DataFrame:
    """All nine tables as one streaming read of the log writes them, put
    together: ``table_name`` and the columns of every table, null where a table
    lacks them.  Tables and checkpoint sit in a fresh folder below the
    cluster's shared work folder."""
    work = new_work_path(spark, "entity-tables")
    entity_tables(spark, base, f"{work}/tables", f"{work}/checkpoint").awaitTermination()
    parts = [spark.read.parquet(f"{work}/tables/{spec.name}").drop("batch_id").select(F.lit(spec.plural).alias("table_name"), "*")
             for spec in tables.CATALOG.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def entity_tables_ingest(spark: SparkSession, base: str) -> DataFrame:
    """All nine tables from one template in one pass over the log: one scan
    and one parse per record; each row names its table and carries the
    conformed columns as JSON text (nulls kept)."""
    return tables.ingest_all(read_log(spark, base))
