"""The message log: records of named topics, read as batch or as a stream.

A record frame has the columns of a topic message: ``topic``, ``partition``,
``offset``, ``timestamp`` (record time), ``key`` and ``value``.  The offline
transport is a Parquet table of such frames; a Kafka source yields the same
columns, so every operator here works on either.

A log may hold the same message twice (a redelivery).  Copies agree on every
column, so ``distinct()`` over any projection that keeps ``(topic, partition,
offset)`` removes them; the shuffle is hashed on the record identity and so has
no hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import read_table, table_path

FRAME_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, base: str, table: str = "music_records") -> DataFrame:
    return read_table(spark, base, table)


def read_log_stream(spark: SparkSession, base: str, table: str = "music_records", max_files: int | None = None) -> DataFrame:
    """The same log as a stream: every file of the table folder, in arrival order."""
    path = table_path(base, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    import os

    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


#: Records that a task compares at once.
TASK_RECORDS = 1 << 18


def distinct_records(df: DataFrame, records: int = 0) -> DataFrame:
    """One row per message; the frame must keep (topic, partition, offset) or
    any columns derived only from the message.  A stream remembers only the
    record identity where the frame has it, not whole rows.  Where the number
    of ``records`` is given, tasks grow in number with it, not in size."""
    if df.isStreaming and set(RECORD_ID) <= set(df.columns):
        return df.dropDuplicates(RECORD_ID)
    identity = [c for c in RECORD_ID if c in df.columns]
    if records > TASK_RECORDS and identity:
        df = df.repartition(records // TASK_RECORDS + 1, *identity)
    return df.distinct()


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the equality reaches the Parquet scan as a pushed filter."""
    return df.filter(F.col("topic") == F.lit(topic))


def topic_scan(df: DataFrame, topics: Iterable[str], start: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Records of exactly named topics, each (topic, partition) from its start
    offset when one is given, else from the earliest.  Copies collapse."""
    topics = list(topics)
    cond = F.col("topic").isin(topics)
    if start:
        floor = start_offset(start)
        cond = cond & (floor.isNull() | (F.col("offset") >= floor))
    return distinct_records(df.filter(cond).select(*FRAME_COLUMNS))


def start_offset(start: Mapping[tuple[str, int], int]) -> Column:
    """The configured start offset of each record's (topic, partition), null when none."""
    floor = F.lit(None).cast("bigint")
    for (topic, partition), offset in sorted(start.items()):
        hit = (F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition))
        floor = F.when(hit, F.lit(offset).cast("bigint")).otherwise(floor)
    return floor


def anchored(pattern: str) -> str:
    """A regular expression that must match the whole text."""
    return rf"\A(?:{pattern})\z"


def topic_pattern_scan(df: DataFrame, pattern: str = "live-.*") -> DataFrame:
    """Records of every topic whose whole name matches the pattern, case-sensitive."""
    return distinct_records(df.filter(F.col("topic").rlike(anchored(pattern))).select(*FRAME_COLUMNS))


def entity_type(topic: Column) -> Column:
    """Text after the topic's last '-', the whole name without one, '' when it ends in '-'."""
    return F.substring_index(topic, "-", -1)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
