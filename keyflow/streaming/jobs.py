"""Structured Streaming runs of the jobs.

Every run reads a log folder as a stream from its earliest file, applies the
same DataFrame functions as the batch job, and writes with a checkpoint, so a
restarted query resumes after its last committed micro-batch.

Sinks are exactly-once in one of two ways: Spark's file sink (its commit log
lives in the checkpoint), or ``foreachBatch`` writing each micro-batch to its
own ``batch_id=N`` folder with overwrite, so a replayed batch replaces, never
repeats, its output.

Redelivered copies of a message are removed with streaming deduplication on
the record identity.  Without a watermark that state holds every identity
seen; ``dedup_delay`` bounds it by event time instead, at the price of
dropping records later than the delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import json as js
from keyflow.functions.time import utc_hour
from keyflow.operators import olap, orders, records, tables
from keyflow.session import read_table
from keyflow.sources.topics import distinct_records, of_topic, read_log_stream
from keyflow.streaming.keyed_table import merge_batch

CHECKPOINT_INTERVAL = "5 seconds"
ALLOWED_DISORDER = "5 seconds"


def _trigger(writer, available_now: bool, interval: str = CHECKPOINT_INTERVAL):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def batch_folder_sink(path: str, partition_by: list[str] | None = None,
                      transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to <path>/batch_id=N."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        w = out.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def dedup(stream: DataFrame, keys: list[str], dedup_delay: str | None) -> DataFrame:
    if dedup_delay:
        return stream.withWatermark("timestamp", dedup_delay).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


def order_pricing(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
                  dedup_delay: str | None = None, max_files: int | None = None) -> StreamingQuery:
    """Price the order topic as a stream into the purchase-order sink, keyed as
    the input; one output row per distinct (partition, offset)."""
    stream = read_log_stream(spark, source, "order_records", max_files)
    distinct = dedup(stream.select("partition", "offset", "timestamp", "key", *orders.ORDER_FIELDS), ["partition", "offset"],
                     dedup_delay)
    priced = orders.price_orders(distinct)
    w = priced.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


def live_capacity(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
                  max_files: int | None = None) -> StreamingQuery:
    """Total capacity per venue kept current: the streaming aggregate's state
    lives in the checkpoint and each micro-batch rewrites the result table.

    Copies of a message are dropped by record identity before parsing, so the
    dedup state holds two numbers per concert record and a replayed or
    redelivered record is never summed twice; the aggregate state holds one
    row per venue."""
    spec = tables.CATALOG["concert"]
    stream = read_log_stream(spark, source, "music_records", max_files)
    events = of_topic(stream, spec.topic).dropDuplicates(["partition", "offset"])
    concert = tables.ingest(events, spec, distinct=False)
    totals = concert.groupBy("venueid").agg(F.sum("capacity").cast("bigint").alias("total_capacity"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    w = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(w, available_now).start()


DAILY_CAPACITY = "venueid string, batch_day date, capacity bigint"


def capacity_changes(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
                     max_files: int | None = None, buckets: int = 64) -> StreamingQuery:
    """Capacity added per venue and UTC day of record time, kept current in a
    keyed table: a micro-batch rewrites only the buckets of its own venues.

    Since days are kept apart, a record that comes in a later batch than its
    day's others still counts for its own day.  ``olap.running_changes`` turns
    the table into each venue's changing total."""
    spec = tables.CATALOG["concert"]
    stream = read_log_stream(spark, source, "music_records", max_files)
    events = of_topic(stream, spec.topic).dropDuplicates(["partition", "offset"])
    concert = tables.ingest(events, spec, distinct=False)
    added = concert.select("venueid", olap.segment_day(F.col("timestamp")).alias("batch_day"), F.col("capacity").cast("bigint").alias("capacity"))

    def summed(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.unionByName(changes).groupBy("venueid", "batch_day").agg(F.sum("capacity").cast("bigint").alias("capacity"))

    def update(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy("venueid", "batch_day").agg(F.sum("capacity").cast("bigint").alias("capacity")).persist()
        merge_batch(daily, table_path, batch_id, DAILY_CAPACITY, ["venueid"], summed, buckets)
        daily.unpersist()

    w = added.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _trigger(w, available_now).start()


CAPACITY_CUBE = "venueid string, artistid string, level int, total_capacity bigint, records bigint"


def capacity_cube(spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = True,
                  max_files: int | None = None, buckets: int = 64) -> StreamingQuery:
    """The capacity cube kept current as concerts arrive: each micro-batch adds
    its own small cube to the stored one, in the buckets that it touches.
    ``olap.capacity_by`` answers from the stored cube without any concert row."""
    spec = tables.CATALOG["concert"]
    stream = read_log_stream(spark, source, "music_records", max_files)
    concert = tables.ingest(of_topic(stream, spec.topic).dropDuplicates(["partition", "offset"]), spec, distinct=False)

    def added(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.unionByName(changes).groupBy("venueid", "artistid", "level").agg(
            F.sum("total_capacity").cast("bigint").alias("total_capacity"), F.sum("records").cast("bigint").alias("records"))

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = olap.capacity_cube(batch).persist()
        merge_batch(changes, table_path, batch_id, CAPACITY_CUBE, ["venueid", "artistid", "level"], added, buckets)
        changes.unpersist()

    w = concert.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _trigger(w, available_now).start()


def listening_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str, gap_minutes: int = 30, delay: str = "4 hours",
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Each customer's listening sessions, written once they are over: no play
    for ``gap_minutes``, and ``delay`` for late plays has passed.  Open sessions
    are merged in the stream's state, which then lets go of them and of the
    identities of their plays; plays later than ``delay`` are dropped."""
    doc = F.col("doc")
    stream = read_log_stream(spark, source, "music_records", max_files)
    plays = tables.object_rows(stream, "live-streams", F.col("partition"), F.col("offset"), F.col("timestamp"), js.string_member(doc, "customerid").alias("customerid"),
                               js.string_member(doc, "artistid").alias("artistid"), distinct=False).filter(F.col("customerid").isNotNull())
    plays = plays.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    found = plays.groupBy("customerid", F.session_window("timestamp", f"{gap_minutes} minutes").alias("session")).agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("plays"), F.size(F.collect_set("artistid")).cast("bigint").alias("artists"))
    out = found.select("customerid", F.col("session.start").alias("session_start"), "session_end", "plays", "artists")
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


PLAY_LATENESS = "hour timestamp, plays bigint, dropped bigint"
HIGH_TIMES = "topic string, partition int, high timestamp"


def punctual_plays(spark: SparkSession, source: str, table_path: str, counts_path: str, checkpoint: str, delay_ms: int = 5000,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """The play table without plays that come more than ``delay_ms`` after the
    greatest record time which their own topic partition had shown before
    them, and the plays and dropped plays of every hour, per micro-batch.

    Spark's watermark is one time for all partitions and moves between batches
    only.  Here every partition has its own, which moves with each record; its
    last value is stored per batch and carried on, so batch boundaries and
    restarts change nothing as long as a partition arrives in offset order."""
    spec = tables.CATALOG["play"]
    stream = of_topic(read_log_stream(spark, source, "music_records", max_files), spec.topic).dropDuplicates(["partition", "offset"])

    def split(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        batch.persist()
        highs = f"{counts_path}/_high/batch_id="
        earlier = bs.read.schema(HIGH_TIMES).parquet(f"{highs}{batch_id - 1}") if batch_id else bs.createDataFrame([], HIGH_TIMES)
        late = records.late_records(batch, delay_ms, earlier=earlier).select("partition", "offset", F.lit(True).alias("late"))
        plays = tables.ingest(batch, spec, distinct=False).join(late, ["partition", "offset"], "left").persist()
        plays.filter(F.col("late").isNull()).drop("late").write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        hours = plays.groupBy(utc_hour(olap.record_time(F.col("timestamp"))).alias("hour")).agg(
            F.count(F.lit(1)).alias("plays"), F.count("late").alias("dropped"))
        hours.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        now = batch.select("topic", "partition", F.col("timestamp").alias("high")).unionByName(earlier)
        now.groupBy("topic", "partition").agg(F.max("high").alias("high")).coalesce(1).write.mode("overwrite").parquet(f"{highs}{batch_id}")
        plays.unpersist()
        batch.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _trigger(w, available_now).start()


def enrichment_window_join(spark: SparkSession, source: str, sink: str, checkpoint: str, size: str = "1 day",
                           available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Orders joined to enrichments in the same event-time window, both sides
    watermarked with 5 s of allowed disorder so window state is evicted."""
    o = read_log_stream(spark, source, "order_records", max_files).withWatermark("timestamp", ALLOWED_DISORDER)
    e = read_log_stream(spark, source, "order_enrichments", max_files).withWatermark("timestamp", ALLOWED_DISORDER)
    o = o.select("partition", "offset", "timestamp", "key", *orders.ORDER_FIELDS).dropDuplicatesWithinWatermark(["partition", "offset"])
    e = e.select("partition", "offset", "timestamp", "orderId", "enriched").dropDuplicatesWithinWatermark(["partition", "offset"])
    pairs = orders.window_join(o, e, size)
    w = pairs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


def rows_before(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """Rows per partition stored by the micro-batches before ``batch_id``.

    Each batch leaves its running totals in ``<table>/_rows/batch_id=N`` (a
    hidden folder, one row per partition), so a batch reads only its
    predecessor's totals, not the table.  A table without them is counted
    once."""
    schema = "partition int, _base bigint"
    empty = spark.createDataFrame([], schema)
    if batch_id == 0:
        return empty
    try:
        # With the schema given, a batch that stored no rows reads as empty.
        return spark.read.schema(schema).parquet(f"{table_path}/_rows/batch_id={batch_id - 1}")
    except AnalysisException:
        pass
    try:
        stored = spark.read.parquet(table_path).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return empty
    return stored.groupBy("partition").agg(F.count(F.lit(1)).alias("_base"))


def event_segments(spark: SparkSession, source: str, table_path: str, checkpoint: str, rows_per_segment: int = 5000,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append the events topic to a segmented concert table.  Each micro-batch
    continues every partition's row count from the totals the previous batch
    left (``rows_before``), so a restart carries on the segment sequence and a
    replayed batch renumbers exactly as before; files hold at most one
    segment's rows."""
    stream = read_log_stream(spark, source, "music_records", max_files)
    spec = tables.CATALOG["concert"]
    concert = tables.ingest(of_topic(stream, spec.topic).dropDuplicates(["partition", "offset"]), spec, distinct=False)

    def append(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        batch.persist()
        seen = rows_before(bs, table_path, batch_id)
        numbered = olap.ordinals(batch, ["partition"], ["offset"], name="_k").join(seen, "partition", "left")
        k = F.col("_k") + F.coalesce(F.col("_base"), F.lit(0))
        out = numbered.withColumn("segment_seq", F.floor(k / F.lit(rows_per_segment)).cast("int")).drop("_k", "_base")
        (out.repartition("partition", "segment_seq").write.mode("overwrite")
         .option("maxRecordsPerFile", rows_per_segment).partitionBy("partition", "segment_seq")
         .parquet(f"{table_path}/batch_id={batch_id}"))
        added = batch.groupBy("partition").agg(F.count(F.lit(1)).alias("_base"))
        totals = seen.unionByName(added).groupBy("partition").agg(F.sum("_base").cast("bigint").alias("_base"))
        totals.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/_rows/batch_id={batch_id}")
        batch.unpersist()

    w = concert.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(w, available_now).start()


def schema_routing(spark: SparkSession, source: str, routed_path: str, quarantine_path: str, checkpoint: str,
                   pattern: str = "live-.*", available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Wrap each live record with its schema and route it to one folder per
    output topic; what cannot be wrapped goes to quarantine without its value.
    Records read, routed and quarantined are published per micro-batch as
    observed metrics named ``taps``."""
    schemas = read_table(spark, source, "wire_schemas")
    stream = read_log_stream(spark, source, "music_records", max_files)
    stream = dedup(stream, ["topic", "partition", "offset"], None)
    attached = records.attach_schemas(stream, schemas, pattern).observe(
        "taps", F.count(F.lit(1)).alias("records_in"), F.count_if(F.col("reason").isNull()).alias("records_out"),
        F.count_if(F.col("reason").isNotNull()).alias("records_quarantined"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records.routed(batch).write.mode("overwrite").partitionBy("out_topic").parquet(f"{routed_path}/batch_id={batch_id}")
        records.quarantined(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    w = attached.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _trigger(w, available_now).start()


def topic_scan(spark: SparkSession, source: str, sink: str, checkpoint: str, topics=("live-events", "live-venues"),
               start=None, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    from keyflow.sources.topics import topic_scan as scan

    stream = read_log_stream(spark, source, "music_records", max_files)
    frames = scan(stream, topics, start)
    w = frames.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


def entity_tables(spark: SparkSession, source: str, tables_root: str, checkpoint: str, available_now: bool = True,
                  max_files: int | None = None) -> StreamingQuery:
    """The nine entity tables from one streaming read of the log: each
    micro-batch is persisted once, split by topic and written to every table
    under its batch id, so a replayed batch overwrites its own files.  A
    message delivered again, in whatever batch, is dropped by its identity."""
    stream = distinct_records(read_log_stream(spark, source, "music_records", max_files))

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for spec in tables.CATALOG.values():
            rows = tables.with_roles(tables.ingest(batch, spec, distinct=False), spec)
            rows.write.mode("overwrite").parquet(f"{tables_root}/{spec.name}/batch_id={batch_id}")
        batch.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fan_out)
    return _trigger(w, available_now).start()


def hourly_plays(spark: SparkSession, source: str, sink: str, checkpoint: str, size: str = "1 hour",
                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Plays per artist and hour of record time.  An hour is written once, when
    a play more than 5 seconds past its end has come; plays of that hour which
    come still later are dropped and counted (``late_rows``).

    Copies are dropped by record identity within their hour, so that this
    state too is freed when the hour is over."""
    spec = tables.CATALOG["play"]
    stream = of_topic(read_log_stream(spark, source, "music_records", max_files), spec.topic)
    plays = tables.ingest(stream, spec, distinct=False).withColumn("time", olap.record_time(F.col("timestamp")))
    hours = plays.withWatermark("time", ALLOWED_DISORDER).select("partition", "offset", "artistid", F.window("time", size).alias("hour"))
    counts = hours.dropDuplicates(["partition", "offset", "hour"]).groupBy("hour", "artistid").agg(F.count(F.lit(1)).alias("plays"))
    out = counts.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "artistid", "plays")
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


def late_rows(query: StreamingQuery) -> int:
    """Rows that a query dropped as too late, over the progress reports it still holds."""
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])


class RejectRateExceeded(RuntimeError):
    """Raised by the guarded stream at the first reject over the rate threshold."""


MINUTE_US = 60_000_000


def stored_rejects(spark: SparkSession, quarantine_path: str, minutes: DataFrame, batch_id: int) -> DataFrame | None:
    """Rejects stored by earlier micro-batches in the given minutes of record
    time (one column, ``minute``).  The store is partitioned by minute, so
    only folders from the first to the last of them are read."""
    reach = minutes.agg(F.min("minute").alias("first"), F.max("minute").alias("last")).first()
    if reach is None or reach["first"] is None:
        return None
    try:
        stored = spark.read.parquet(quarantine_path)
    except AnalysisException:
        return None
    stored = stored.filter(F.col("minute").between(reach["first"], reach["last"]) & (F.col("batch_id") < batch_id))
    return stored.join(minutes, "minute", "left_semi")


def guarded_quarantine(spark: SparkSession, source: str, quarantine_path: str, checkpoint: str, threshold: float = 0.0,
                       window_ms: int = 1000, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Quarantine rejected records per micro-batch, each with its recent reject
    rate, and stop the query with an error when a rate exceeds the threshold.

    A batch's rejects are counted against the rejects stored by earlier
    batches in the minutes their windows reach (``stored_rejects``) and
    against each other; the store is written by minute of record time and
    batch id with dynamic partition overwrite, so a replayed batch replaces
    only its own files.  Rates equal the batch job's when each partition
    arrives in offset order, as a topic delivers it."""
    stream = read_log_stream(spark, source, "music_records", max_files)
    _good, rejected = records.split_good_rejected(stream)
    window_us = window_ms * 1000
    frame = ["topic", "partition", "offset", "timestamp"]

    def guard(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        batch.persist()
        t = F.unix_micros(F.col("timestamp"))
        reach = F.sequence(F.floor((t - F.lit(window_us)) / F.lit(MINUTE_US)), F.floor(t / F.lit(MINUTE_US))).cast("array<bigint>")
        minutes = batch.select(F.explode(reach).alias("minute")).distinct()
        earlier = stored_rejects(bs, quarantine_path, minutes, batch_id)
        pool = batch.select(*frame) if earlier is None else earlier.select(*frame).unionByName(batch.select(*frame))
        rates = records.reject_rates(pool, window_ms, threshold)
        out = batch.join(rates, ["topic", "partition", "offset"]).select(
            *frame, "reason", "rate", "decision", F.floor(t / F.lit(MINUTE_US)).cast("bigint").alias("minute"),
            F.lit(batch_id).alias("batch_id")).persist()
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("minute", "batch_id").parquet(quarantine_path))
        first_fail = out.filter(F.col("decision") == "fail").orderBy("topic", "partition", "offset").first()
        out.unpersist()
        batch.unpersist()
        if first_fail is not None:
            raise RejectRateExceeded(f"reject rate {first_fail['rate']} over {threshold} at {first_fail['topic']}/"
                                     f"{first_fail['partition']}/{first_fail['offset']}")

    w = rejected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(guard)
    return _trigger(w, available_now).start()
