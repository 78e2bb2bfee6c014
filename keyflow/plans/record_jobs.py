"""Jobs over the raw message log: scans, validation, routing and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators import records as rec
from keyflow.session import read_table
from keyflow.sources import topics
from keyflow.sources.topics import read_log

DEFAULT_SCAN_TOPICS = ("live-events", "live-venues")
LIVE_PATTERN = "live-.*"

TOPIC_TYPE_TAG_SQL = """
-- Entity type: the text after the topic's last '-'.
SELECT DISTINCT topic, partition, "offset",
       CASE WHEN strpos(topic, '-') = 0 THEN topic ELSE regexp_extract(topic, '[^-]*$') END AS type
FROM music_records
"""

TOPIC_PATTERN_SCAN_SQL = """
-- Distinct records of topics whose whole name matches live-.*.
SELECT DISTINCT topic, partition, "offset", "timestamp", key, value
FROM music_records WHERE regexp_full_match(topic, 'live-.*')
"""

TOPIC_SCAN_SQL = """
-- Distinct records of the named topics from their earliest offsets.
SELECT DISTINCT topic, partition, "offset", "timestamp", key, value
FROM music_records WHERE topic IN ('live-events', 'live-venues')
"""

LATE_RECORD_REPORT_SQL = """
-- Records more than 5 s behind the greatest earlier time of their partition.
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM music_records),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT topic, partition, "offset", "timestamp",
       CAST(floor((epoch_us(high) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM h WHERE high IS NOT NULL AND epoch_us("timestamp") < epoch_us(high) - 5000000
"""

ENTITY_COMPACTION_SQL = """
-- Current state per (topic, key) of the entity topics: the distinct record with
-- the greatest (partition, offset); a null value deletes the key.
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, value FROM music_records
           WHERE topic IN ('live-customers', 'live-artists', 'live-venues', 'live-events') AND key IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY partition DESC, "offset" DESC) AS rn FROM r)
SELECT topic, key, partition, "offset", value FROM latest WHERE rn = 1 AND value IS NOT NULL
"""


def topic_scan(spark: SparkSession, base: str, names=DEFAULT_SCAN_TOPICS, start=None) -> DataFrame:
    return topics.topic_scan(read_log(spark, base), names, start)


def topic_pattern_scan(spark: SparkSession, base: str, pattern: str = LIVE_PATTERN) -> DataFrame:
    return topics.topic_pattern_scan(read_log(spark, base), pattern)


def topic_type_tag(spark: SparkSession, base: str) -> DataFrame:
    return rec.type_tag(read_log(spark, base))


def json_ingest(spark: SparkSession, base: str) -> DataFrame:
    return rec.json_ingest(read_log(spark, base))


def malformed_record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return rec.quarantine(read_log(spark, base))


def _attached(spark: SparkSession, base: str, pattern: str = LIVE_PATTERN) -> DataFrame:
    return rec.attach_schemas(read_log(spark, base), read_table(spark, base, "wire_schemas"), pattern)


def schema_attachment_routing(spark: SparkSession, base: str, pattern: str = LIVE_PATTERN) -> DataFrame:
    return rec.routed(_attached(spark, base, pattern))


def schema_attachment_quarantine(spark: SparkSession, base: str, pattern: str = LIVE_PATTERN) -> DataFrame:
    return rec.quarantined(_attached(spark, base, pattern))


def stream_tap_counts(spark: SparkSession, base: str) -> DataFrame:
    return rec.tap_counts(_attached(spark, base))


def search_index_export(spark: SparkSession, base: str) -> DataFrame:
    return rec.exported_documents(read_log(spark, base))


def topic_export(spark: SparkSession, base: str, topic: str = "live-venues") -> DataFrame:
    return rec.export_lines(read_log(spark, base), topic)


def late_record_report(spark: SparkSession, base: str, delay_ms: int = 5000) -> DataFrame:
    return rec.late_records(read_log(spark, base), delay_ms)


def error_rate_guard(spark: SparkSession, base: str, threshold: float = 0.0) -> DataFrame:
    _good, rejected = rec.split_good_rejected(read_log(spark, base))
    return rec.reject_rates(rejected, 1000, threshold)


def entity_compaction(spark: SparkSession, base: str) -> DataFrame:
    return rec.compact_entities(read_log(spark, base)).select("topic", "key", "partition", "offset", "value")


def map_values(spark: SparkSession, base: str) -> DataFrame:
    """Example value function: each JSON value re-serialized compactly, with
    the record's topic readable beside it; keys and metadata stay fixed."""
    return rec.map_values(read_log(spark, base), lambda v: F.when(js.well_formed(v), js.compact(v)).otherwise(v))
