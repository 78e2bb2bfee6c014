"""Jobs that read entity state: wire views, exact ticket prices and the
joins between current concerts, venues, customers and tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.functions.rows import select_where
from keyflow.functions.time import parse_time, shape_of, utc_day, utc_hour
from keyflow.operators import olap, records, tables, wire
from keyflow.plans.olap_jobs import concert_table_ingest, play_table_ingest
from keyflow.session import new_work_path, read_table
from keyflow.sources.topics import anchored, distinct_records, entity_type, of_topic, read_log

DEFAULT_CUBE_VENUE = "VN999000000001"
PLAY_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def wire_schema_validation(spark: SparkSession, base: str) -> DataFrame:
    recs = read_log(spark, base).filter(F.col("topic").rlike(anchored("live-.*")))
    parsed = tables.with_doc(recs).withColumn("type", entity_type(F.col("topic")))
    specs = F.broadcast(wire.type_specs(read_table(spark, base, "wire_schemas")))
    joined = parsed.join(specs, "type")
    doc = F.col("doc")
    v = wire.violations(doc, F.col("spec"))
    rows = select_where(joined, js.is_object(F.col("value"), doc),
                        F.col("topic"), F.col("partition"), F.col("offset"),
                        js.string_member(doc, "id").alias("id"), v.alias("violations"))
    return distinct_records(rows).withColumn("valid", F.size("violations") == 0)


def entity_wire_view(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """Records of one live entity (``venues``, ``tickets``, ...) with the typed
    columns of its wire schema, in the schema's order."""
    typed = wire.typed_columns(F.col("doc"), read_table(spark, base, "wire_schemas"), entity)
    return tables.object_rows(read_log(spark, base), tables.TOPIC_PREFIX + entity, F.col("partition"), F.col("offset"), *typed)


def wire_entity_views(spark: SparkSession, base: str) -> DataFrame:
    """Records of all wire entities in one table, each with the typed columns
    that its own schema declares."""
    schemas = read_table(spark, base, "wire_schemas")
    entity = entity_type(F.col("topic"))
    known = F.broadcast(schemas.select(F.col("type").alias("entity")).distinct())
    log = read_log(spark, base).filter(F.col("topic").rlike(anchored("live-.*"))).withColumn("entity", entity).join(known, "entity", "left_semi")
    rows = tables.object_rows(log, None, F.col("topic"), entity.alias("entity"), F.col("partition"), F.col("offset"),
                              *wire.columns_of_all(F.col("doc"), entity, schemas))
    return rows.drop("topic")


def venue_wire_view(spark: SparkSession, base: str) -> DataFrame:
    return entity_wire_view(spark, base, "venues")


def ticket_prices(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ticket records with exact price, id, eventid (when a string) and record time."""
    doc = F.col("doc")
    return tables.object_rows(read_log(spark, base), "live-tickets", F.col("partition"), F.col("offset"),
                              F.col("timestamp"), js.string_member(doc, "id").alias("id"),
                              wire.exact_price(doc).alias("price"), js.string_member(doc, "eventid").alias("eventid"))


def ticket_price_normalize(spark: SparkSession, base: str) -> DataFrame:
    return ticket_prices(spark, base).select("partition", "offset", "id", "price")


def latest_tickets(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of every ticket id: greatest record time, then
    greatest (partition, offset).  Only the winner per id leaves each task."""
    t = ticket_prices(spark, base).filter(F.col("id").isNotNull())
    newest = Window.partitionBy("id").orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc())
    return t.withColumn("rn", F.row_number().over(newest)).filter(F.col("rn") == 1).drop("rn")


def ticket_revenue_by_event(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_tickets(spark, base).filter(F.col("eventid").isNotNull())
    return latest.groupBy("eventid").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("price").alias("priced"),
        F.sum("price").cast("decimal(38,10)").alias("revenue"),
    )


def current_objects(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """Current state of one entity topic, kept when the value is one JSON object."""
    state = records.compact_entities(read_log(spark, base), (topic,))
    parsed = state.withColumn("doc", js.parse("value"))
    return select_where(parsed, js.is_object(F.col("value"), F.col("doc")), F.col("key"), F.col("doc"))


def event_sellthrough(spark: SparkSession, base: str) -> DataFrame:
    doc = F.col("doc")
    concerts = current_objects(spark, base, "live-events").select(
        F.col("key").alias("eventid"),
        js.string_member(doc, "artistid").alias("artistid"),
        js.string_member(doc, "venueid").alias("venueid"),
        js.integer_member(doc, "capacity").alias("capacity"),
    )
    sold = latest_tickets(spark, base).filter(F.col("eventid").isNotNull()).groupBy("eventid") \
        .agg(F.count(F.lit(1)).alias("tickets_sold"))
    out = concerts.join(sold, "eventid", "left").withColumn("tickets_sold", F.coalesce("tickets_sold", F.lit(0)).cast("bigint"))
    share = F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None)).otherwise(
        F.col("tickets_sold").cast("double") / F.col("capacity").cast("double"))
    return out.select("eventid", "artistid", "venueid", "capacity", "tickets_sold", share.alias("sell_through"))


CONTACT_TOPICS = ("live-emails", "live-phones", "live-addresses")


def customer_contact_view(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with their emails and contact record counts.  The
    three contact topics are read in one scan and aggregated per customer in
    one pass (partial aggregates inside each task, so the bot customer keying
    many records becomes one row per task), then joined once."""
    log = read_log(spark, base)
    doc, topic = F.col("doc"), F.col("topic")
    customers = current_objects(spark, base, "live-customers").select(
        F.col("key").alias("customer_id"), js.string_member(doc, "fullname").alias("fullname"))
    contacts = tables.object_rows(
        log.filter(topic.isin(list(CONTACT_TOPICS))), None, topic, F.col("partition"), F.col("offset"),
        js.string_member(doc, "customerid").alias("customer_id"),
        F.when(topic == "live-emails", js.string_member(doc, "email")).alias("email"))
    per_customer = contacts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array_sort(F.collect_set("email")).alias("emails"),
        F.count_if(F.col("topic") == "live-phones").alias("phone_records"),
        F.count_if(F.col("topic") == "live-addresses").alias("address_records"))
    out = customers.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id", "fullname",
        F.coalesce(F.col("emails"), F.array().cast("array<string>")).alias("emails"),
        F.coalesce(F.col("phone_records"), F.lit(0)).cast("bigint").alias("phone_records"),
        F.coalesce(F.col("address_records"), F.lit(0)).cast("bigint").alias("address_records"),
    )


def concert_venue_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Concert rows with the current venue name from a lookup table of one
    row per venue; the planner broadcasts it when its size allows, and AQE
    splits the hot venue's partition otherwise."""
    doc = F.col("doc")
    lookup = current_objects(spark, base, "live-venues").select(
        F.col("key").alias("venueid"), js.string_member(doc, "name").alias("venue_name")
    ).filter(F.col("venue_name").isNotNull())
    concert = concert_table_ingest(spark, base).select("partition", "offset", "venueid")
    out = concert.join(lookup, "venueid", "left")
    return out.select("partition", "offset", "venueid", F.coalesce("venue_name", F.lit("unknown")).alias("venue_name"))


def capacity_cube(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The capacity cube, stored as a summary table at ``path`` (a new folder,
    by default in the shared work folder) and read from there."""
    path = path or new_work_path(spark, "capacity-cube")
    olap.capacity_cube(concert_table_ingest(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def capacity_from_cube(spark: SparkSession, base: str, use_cube: bool = True, venue: str = DEFAULT_CUBE_VENUE,
                       cube_path: str | None = None) -> DataFrame:
    """Capacity per artist at one venue, from the summary table stored at
    ``cube_path``; without a path the table is stored first."""
    cube_table = None
    if use_cube:
        cube_table = spark.read.parquet(cube_path) if cube_path else capacity_cube(spark, base)
    return olap.capacity_by(concert_table_ingest(spark, base), cube_table, "artistid", {"venueid": venue})


def preaggregate_default(spark: SparkSession, base: str) -> DataFrame:
    concert = concert_table_ingest(spark, base)
    return olap.preaggregate_default(concert, ["id", "artistid", "venueid"], ["capacity", "count"])


def play_rollup_hourly(spark: SparkSession, base: str) -> DataFrame:
    return olap.rollup_hourly(play_table_ingest(spark, base))


def hourly_plays_tumbling(spark: SparkSession, base: str) -> DataFrame:
    return olap.tumbling_counts(play_table_ingest(spark, base))


def top_artists_by_plays(spark: SparkSession, base: str) -> DataFrame:
    return olap.top_per_day(play_table_ingest(spark, base))


def listeners_per_artist(spark: SparkSession, base: str) -> DataFrame:
    return olap.listeners(play_table_ingest(spark, base))


def approx_listeners_per_artist(spark: SparkSession, base: str) -> DataFrame:
    return olap.approx_listeners(play_table_ingest(spark, base))


def approx_ticket_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = ticket_prices(spark, base).filter(F.col("price").isNotNull() & F.col("id").isNotNull() & F.col("eventid").isNotNull())
    t = t.withColumn("day", utc_day(F.col("timestamp")))
    return olap.approx_quantiles(t, "eventid", "price")


def concert_capacity_histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Per venue, how concert capacities are spread: a histogram over at most
    ``bins`` integer bins shared by all venues, from the smallest to the
    largest capacity, estimated from daily distribution sketches of the
    concert table (every row, re-sent versions included, as
    capacity_by_venue counts them)."""
    c = concert_table_ingest(spark, base).withColumn("day", olap.segment_day(F.col("timestamp")))
    h = olap.approx_histogram(c, "venueid", "capacity", bins)
    return h.select("venueid", F.col("rows").alias("concerts"), "bin", "lower", "upper",
                    F.col("est_rows").alias("est_concerts"))


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    plays = of_topic(read_log(spark, base), "live-streams").count()
    return olap.segment_profile(play_table_ingest(spark, base), records=plays)


def artist_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    return olap.inverted_index(play_table_ingest(spark, base), "artistid")


def artist_chunked_postings(spark: SparkSession, base: str) -> DataFrame:
    """The artist postings of the play table in chunks of at most 32,768 row
    numbers, the form to store when one artist holds a large share of a
    day's plays."""
    return olap.chunked_postings(play_table_ingest(spark, base), "artistid")


def play_expressions() -> dict[str, Column]:
    """Metrics computed for each play: its length, and how long after the
    play's own time it was recorded."""
    doc = F.col("doc")
    played = parse_time(js.string_member(doc, "streamtime"), [(PLAY_TIME, shape_of(PLAY_TIME))])
    return {"count": F.lit(1), "play_seconds": js.number_member(doc, "durationms") / 1000,
            "lag_us": F.unix_micros(F.col("timestamp")) - F.unix_micros(played)}


def play_ingest_expressions(spark: SparkSession, base: str, computed: dict[str, Column] | None = None) -> DataFrame:
    """The play table with columns computed from any member of the record."""
    return tables.ingest(read_log(spark, base), tables.CATALOG["play"], computed=computed or play_expressions())


def concert_time_parse(spark: SparkSession, base: str) -> DataFrame:
    c = concert_table_ingest(spark, base)
    t = parse_time(F.col("eventdate"))
    return c.select("partition", "offset", t.alias("event_time"), utc_day(t).alias("event_day"),
                    olap.record_time(F.col("timestamp")).alias("record_time"))


def event_table_segments(spark: SparkSession, base: str, rows_per_segment: int = 5000) -> DataFrame:
    c = concert_table_ingest(spark, base)
    seg = olap.with_segments(c, rows_per_segment)
    return seg.select("partition", "offset", "segment_seq", "id", "artistid", "venueid", "capacity", "eventdate", "count", "timestamp")


def segment_row_export(spark: SparkSession, base: str, start=None) -> DataFrame:
    """Play records by one-hour segment of record time, times in ISO-8601 UTC."""
    doc = F.col("doc")
    rows = tables.object_rows(
        read_log(spark, base), "live-streams",
        utc_hour(F.col("timestamp")).alias("segment_start"),
        F.col("partition"), F.col("offset"),
        F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("time"),
        *[js.string_member(doc, n, tables.NULL_TEXT).alias(n) for n in ("id", "customerid", "artistid")],
    )
    if start is not None:
        rows = rows.filter(F.col("segment_start") == F.lit(start).cast("timestamp"))
    return rows


def write_segments(rows: DataFrame, path: str) -> None:
    """One JSON-lines folder per segment."""
    rows.write.mode("overwrite").partitionBy("segment_start").json(path)
