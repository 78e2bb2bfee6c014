"""What the writers store, read back."""

import glob
import json

from pyspark.sql import functions as F

from keyflow.operators import orders, records
from keyflow.plans import entity_jobs, record_jobs
from keyflow.sources.topics import read_log
from keyflow.streaming import jobs
from tests.conftest import data_dir


def same(found, wanted):
    found, wanted = ([tuple(r) for r in df.collect()] for df in (found.select(wanted.columns), wanted))
    return len(found) == len(wanted) and set(found) == set(wanted)


def test_quarantine_tables(spark, scratch):
    log = read_log(spark, data_dir("odd"))
    records.write_quarantine(log, f"{scratch}/good", f"{scratch}/rejected")
    status = record_jobs.malformed_record_quarantine(spark, data_dir("odd"))
    assert same(spark.read.parquet(f"{scratch}/rejected"), status.where("status = 'rejected'").select("topic", "partition", "offset", "reason"))
    good = log.distinct().join(status.where("status = 'good'"), ["topic", "partition", "offset"], "left_semi")
    assert same(spark.read.parquet(f"{scratch}/good"), good.select("topic", "partition", "offset", "key", "value"))


def test_search_index_folders(spark, scratch):
    docs = records.search_documents(read_log(spark, data_dir("odd")).where("topic in ('live-venues', 'live-artists')"))
    said = []
    skipped = records.write_search_index(docs, scratch, said.append)
    assert skipped == docs.where("not exported").count() > 0 and said == [f"warning: {skipped} malformed records skipped"]
    stored = spark.read.json(scratch)
    assert {r["index"] for r in stored.select("index").distinct().collect()} == {"venues", "artists"}
    assert same(stored, docs.where("exported").select("index", "doc_id", "doc"))


def test_topic_lines_keep_their_order(spark, scratch):
    lines = records.export_lines(read_log(spark, data_dir("odd")))
    flat = lines.withColumn("line", F.translate("line", "\r\n", "  "))
    records.write_lines(flat, scratch)
    wanted = [r["line"] for r in sorted(flat.collect(), key=lambda r: (r["partition"], r["offset"]))]
    stored = "".join(open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{scratch}/part-*")))
    assert stored == "".join(f"{line}\n" for line in wanted)


def test_segment_folders(spark, scratch):
    rows = entity_jobs.segment_row_export(spark, data_dir("odd"))
    entity_jobs.write_segments(rows, scratch)
    stored = spark.read.schema("partition int, offset long, time string, id string, customerid string, artistid string, segment_start timestamp").json(scratch)
    assert same(stored, rows)


def test_record_time_is_copied_into_the_value(spark):
    rows = spark.sql("select timestamp'2026-05-01 10:00:00' as timestamp, named_struct('a', 1) as value")
    assert json.loads(orders.InsertTimestamp("at")(rows).select(F.to_json("value")).first()[0])["at"].startswith("2026-05-01T10:00:00")


def test_streamed_scan_begins_at_the_given_offsets(spark, scratch):
    start = {("live-events", 0): 50, ("live-venues", 1): 10**9}
    jobs.topic_scan(spark, data_dir("odd"), f"{scratch}/frames", f"{scratch}/checkpoint", start=start).awaitTermination()
    found, every = spark.read.parquet(f"{scratch}/frames"), record_jobs.topic_scan(spark, data_dir("odd"))
    assert same(found, record_jobs.topic_scan(spark, data_dir("odd"), start=start)) and found.count() < every.count()
    assert found.where("topic = 'live-events' and partition = 0").agg(F.min("offset")).first()[0] >= 50
