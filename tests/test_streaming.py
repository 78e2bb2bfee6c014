"""Streaming runs equal the batch jobs, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import olap_jobs, order_jobs, record_jobs
from keyflow.streaming import jobs
from tests.conftest import data_dir


def split_table(spark, base, name, out, parts, upto=None):
    """Copy a table into a folder of ``parts`` files cut by offset, the first ``upto`` of them."""
    df = spark.read.parquet(f"{base}/{name}.parquet")
    df = df.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    for i in range(parts if upto is None else upto):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")


def copy_table(spark, base, name, out):
    spark.read.parquet(f"{base}/{name}.parquet").write.mode("overwrite").parquet(f"{out}/{name}.parquet")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_pricing_stream_restart_equals_batch(spark, scratch):
    base = data_dir("odd")
    src, sink, ck = f"{scratch}/src", f"{scratch}/po", f"{scratch}/ck"
    split_table(spark, base, "order_records", src, 3, upto=2)
    jobs.order_pricing(spark, src, sink, ck, max_files=1).awaitTermination()
    df = spark.read.parquet(f"{base}/order_records.parquet").withColumn("_part", F.pmod(F.col("offset"), F.lit(3)))
    df.filter("_part = 2").drop("_part").coalesce(1).write.mode("append").parquet(f"{src}/order_records.parquet")
    jobs.order_pricing(spark, src, sink, ck, max_files=1).awaitTermination()
    cols = ["partition", "offset", "key", "orderId", "lineItems"]
    got = spark.read.parquet(sink)
    assert got.count() == got.select("partition", "offset").distinct().count()
    assert rows(got, cols) == rows(order_jobs.purchase_orders(spark, base), cols)


def test_live_capacity_equals_batch(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    split_table(spark, base, "music_records", src, 3)
    q = jobs.live_capacity(spark, src, f"{scratch}/cap", f"{scratch}/ck", max_files=1)
    q.awaitTermination()
    got = rows(spark.read.parquet(f"{scratch}/cap"), ["venueid", "total_capacity"])
    assert got == rows(olap_jobs.capacity_by_venue(spark, base), ["venueid", "total_capacity"])


def test_live_capacity_restart_counts_each_record_once(spark, scratch):
    base = data_dir("odd")
    src, cap, ck = f"{scratch}/src", f"{scratch}/cap", f"{scratch}/ck"
    cols = ["venueid", "total_capacity"]
    split_table(spark, base, "music_records", src, 3, upto=2)
    jobs.live_capacity(spark, src, cap, ck, max_files=1).awaitTermination()
    first = rows(spark.read.parquet(cap), cols)
    assert first == rows(olap_jobs.capacity_by_venue(spark, src), cols)
    # The last part arrives, and with it a second copy of every record already read.
    df = spark.read.parquet(f"{base}/music_records.parquet").withColumn("_part", F.pmod(F.col("offset"), F.lit(3)))
    df.filter("_part = 2").drop("_part").coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    df.filter("_part < 2").drop("_part").coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    jobs.live_capacity(spark, src, cap, ck, max_files=1).awaitTermination()
    expected = rows(olap_jobs.capacity_by_venue(spark, base), cols)
    assert rows(spark.read.parquet(cap), cols) == expected
    # A run with nothing new leaves the table as it was.
    jobs.live_capacity(spark, src, cap, ck).awaitTermination()
    assert rows(spark.read.parquet(cap), cols) == expected


def test_live_capacity_query_equals_batch(spark):
    base = data_dir("odd")
    cols = ["venueid", "total_capacity"]
    got = olap_jobs.live_capacity_by_venue(spark, base)
    assert got.columns == cols
    assert rows(got, cols) == rows(olap_jobs.capacity_by_venue(spark, base), cols)


def test_window_join_stream_equals_batch(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    copy_table(spark, base, "order_records", src)
    copy_table(spark, base, "order_enrichments", src)
    jobs.enrichment_window_join(spark, src, f"{scratch}/pairs", f"{scratch}/ck").awaitTermination()
    cols = ["order_partition", "order_offset", "enrich_partition", "enrich_offset", "userId"]
    assert rows(spark.read.parquet(f"{scratch}/pairs"), cols) == rows(order_jobs.order_enrichment_window_join(spark, base), cols)


def test_routing_stream_equals_batch(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    split_table(spark, base, "music_records", src, 2)
    copy_table(spark, base, "wire_schemas", src)
    q = jobs.schema_routing(spark, src, f"{scratch}/routed", f"{scratch}/quarantine", f"{scratch}/ck", max_files=1)
    q.awaitTermination()
    cols = ["out_topic", "partition", "offset", "payload"]
    assert rows(spark.read.parquet(f"{scratch}/routed"), cols) == rows(record_jobs.schema_attachment_routing(spark, base), cols)
    taps = [p["observedMetrics"]["taps"] for p in q.recentProgress if p["observedMetrics"]]
    assert sum(t["records_out"] for t in taps) == spark.read.parquet(f"{scratch}/routed").count()
    assert sum(t["records_in"] - t["records_out"] for t in taps) == spark.read.parquet(f"{scratch}/quarantine").count()


def test_event_segments_continue_after_restart(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    split_table(spark, base, "music_records", src, 3)
    jobs.event_segments(spark, src, f"{scratch}/seg", f"{scratch}/ck", rows_per_segment=50, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{scratch}/seg")
    from keyflow.plans import entity_jobs

    exp = entity_jobs.event_table_segments(spark, base, rows_per_segment=50)
    assert got.count() == exp.count()
    assert got.groupBy("partition", "segment_seq").count().filter("count > 50").count() == 0


def test_event_segments_restart_numbers_like_batch(spark, scratch):
    base = data_dir("odd")
    src, seg, ck = f"{scratch}/src", f"{scratch}/seg", f"{scratch}/ck"
    log = spark.read.parquet(f"{base}/music_records.parquet")
    cut = log.filter("topic = 'live-events'").approxQuantile("offset", [0.4, 0.7], 0.0)
    parts = [F.col("offset") < cut[0], (F.col("offset") >= cut[0]) & (F.col("offset") < cut[1]), F.col("offset") >= cut[1]]
    for part in parts[:2]:
        log.filter(part).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    jobs.event_segments(spark, src, seg, ck, rows_per_segment=7, max_files=1).awaitTermination()
    log.filter(parts[2]).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    jobs.event_segments(spark, src, seg, ck, rows_per_segment=7, max_files=1).awaitTermination()
    from keyflow.plans import entity_jobs

    cols = ["partition", "offset", "segment_seq", "id", "capacity"]
    assert rows(spark.read.parquet(seg), cols) == rows(entity_jobs.event_table_segments(spark, base, rows_per_segment=7), cols)


def test_event_segments_batch_without_concerts(spark, scratch):
    base = data_dir("odd")
    src, seg, ck = f"{scratch}/src", f"{scratch}/seg", f"{scratch}/ck"
    log = spark.read.parquet(f"{base}/music_records.parquet")
    events = F.col("topic") == "live-events"
    # Made-up arrival order: a file of other topics arrives first, then the events in two halves.
    log.filter(~events).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    log.filter(events & (F.col("offset") < 1000)).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    log.filter(events & (F.col("offset") >= 1000)).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    jobs.event_segments(spark, src, seg, ck, rows_per_segment=7, max_files=1).awaitTermination()
    from keyflow.plans import entity_jobs

    cols = ["partition", "offset", "segment_seq"]
    assert rows(spark.read.parquet(seg), cols) == rows(entity_jobs.event_table_segments(spark, base, rows_per_segment=7), cols)


def test_guard_stops_at_first_fail(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/src"
    copy_table(spark, base, "music_records", src)
    q = jobs.guarded_quarantine(spark, src, f"{scratch}/q", f"{scratch}/ck", threshold=0.0)
    decisions = record_jobs.error_rate_guard(spark, base, 0.0)
    if decisions.filter("decision = 'fail'").count() == 0:
        q.awaitTermination()
    else:
        with pytest.raises(Exception):
            q.awaitTermination()


def test_guard_rates_across_batches_equal_batch(spark, scratch):
    base = data_dir("odd")
    src, q = f"{scratch}/src", f"{scratch}/q"
    log = spark.read.parquet(f"{base}/music_records.parquet")
    for lo, hi in ((0, 600), (600, 2000), (2000, None)):
        part = log.filter(F.col("offset") >= lo) if hi is None else log.filter((F.col("offset") >= lo) & (F.col("offset") < hi))
        part.coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    jobs.guarded_quarantine(spark, src, q, f"{scratch}/ck", threshold=1e9, max_files=1).awaitTermination()
    cols = ["topic", "partition", "offset", "rate"]
    stored = spark.read.parquet(q)
    assert stored.select("batch_id").distinct().count() == 3
    assert rows(stored, cols) == rows(record_jobs.error_rate_guard(spark, base, 1e9), cols)


def test_entity_tables_stream_drops_records_delivered_again(spark, scratch):
    from keyflow.operators import tables

    base = data_dir("odd")
    src = f"{scratch}/src"
    for _ in range(2):
        split_table(spark, base, "music_records", src, 2)
        jobs.entity_tables(spark, src, f"{scratch}/tables", f"{scratch}/ck", max_files=1).awaitTermination()
    for name in tables.CATALOG:
        assert spark.read.parquet(f"{scratch}/tables/{name}").count() == olap_jobs.table_rows(spark, base, name).count()


def test_window_join_stream_frees_state_and_drops_late_orders(spark, scratch):
    base = data_dir("odd")
    src, sink, ck = f"{scratch}/src", f"{scratch}/pairs", f"{scratch}/ck"
    cols = ["order_partition", "order_offset", "enrich_partition", "enrich_offset", "userId"]
    tables = ["order_records", "order_enrichments"]

    def arrive(name, days, offset, n=None):
        # Made-up later deliveries: known rows with new offsets, some days after the last one.
        df = spark.read.parquet(f"{base}/{name}.parquet").where("timestamp is not null")
        last = df.agg(F.max("timestamp")).first()[0]
        df = df.limit(n).withColumn("timestamp", F.lit(last) + F.expr(f"interval {days} days")) if n else df
        df.withColumn("offset", F.col("offset") + offset).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")

    for name in tables:
        copy_table(spark, base, name, src)
    jobs.enrichment_window_join(spark, src, sink, ck).awaitTermination()
    expected = rows(spark.read.parquet(sink), cols)
    assert expected == rows(order_jobs.order_enrichment_window_join(spark, base), cols)
    for name, days in zip(tables, (10, 20), strict=True):
        arrive(name, days, 1_000_000, 1)
    query = jobs.enrichment_window_join(spark, src, sink, ck)
    query.awaitTermination()
    held = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "symmetricHashJoin"]
    assert held and held[0] <= 2
    arrive("order_records", 0, 2_000_000)
    query = jobs.enrichment_window_join(spark, src, sink, ck)
    query.awaitTermination()
    assert jobs.late_rows(query) > 0
    assert rows(spark.read.parquet(sink), cols) == expected


def test_hourly_plays_stream_equals_batch_and_counts_late_plays(spark, scratch):
    from keyflow.plans import entity_jobs

    base = data_dir("odd")
    src, sink, ck = f"{scratch}/src", f"{scratch}/hours", f"{scratch}/ck"
    log = spark.read.parquet(f"{base}/music_records.parquet")
    plays = olap_jobs.play_table_ingest(spark, base).withColumn("time", F.timestamp_millis("timestamp"))
    first, last = plays.agg(F.min("time"), F.max("time")).first()
    middle = first + (last - first) / 2
    time = F.col("timestamp")
    for part in (time < middle, (time >= middle) | time.isNull()):
        log.filter(part).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
        jobs.hourly_plays(spark, src, sink, ck, max_files=1).awaitTermination()
    cols = ["window_start", "window_end", "artistid", "plays"]
    over = entity_jobs.hourly_plays_tumbling(spark, base).filter(F.col("window_end") <= F.lit(last) - F.expr("interval 5 seconds"))
    expected = rows(over, cols)
    assert expected and rows(spark.read.parquet(sink), cols) == expected
    # Made-up late delivery: plays of hours long over, with new offsets.
    late = F.lit(last) - F.expr("interval 2 hours")
    log.distinct().filter(time < late).withColumn("offset", F.col("offset") + 1_000_000).coalesce(1).write.mode("append").parquet(f"{src}/music_records.parquet")
    query = jobs.hourly_plays(spark, src, sink, ck)
    query.awaitTermination()
    assert jobs.late_rows(query) == plays.filter(F.col("time") < late).count()
    assert rows(spark.read.parquet(sink), cols) == expected


def test_entity_tables_stream_equals_batch(spark, scratch):
    from keyflow.operators import tables

    base = data_dir("odd")
    src = f"{scratch}/src"
    split_table(spark, base, "music_records", src, 2)
    jobs.entity_tables(spark, src, f"{scratch}/tables", f"{scratch}/ck", max_files=1).awaitTermination()
    for name in tables.CATALOG:
        got = spark.read.parquet(f"{scratch}/tables/{name}")
        assert tables.read_roles(got)["timestamp"] == "time"
        assert got.count() == olap_jobs.table_rows(spark, base, name).count()
