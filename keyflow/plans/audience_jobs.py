"""Jobs over who listens to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import decimals
from keyflow.functions import json as js
from keyflow.functions.time import parse_time
from keyflow.operators import audience, geo, olap, tables
from keyflow.operators.wanted import nearest_wanted
from keyflow.plans.entity_jobs import current_objects
from keyflow.plans.olap_jobs import play_table_ingest
from keyflow.session import cut_lineage, new_work_path
from keyflow.sources.topics import read_log


def listeners(spark: SparkSession, base: str) -> DataFrame:
    """Every customer and artist of a play, where both are JSON strings."""
    doc = F.col("doc")
    plays = tables.object_rows(read_log(spark, base), "live-streams", js.string_member(doc, "customerid").alias("customerid"),
                               js.string_member(doc, "artistid").alias("artistid"), distinct=False)
    return plays.na.drop()


def similar_artists(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every artist, the ``k`` artists whose listeners overlap most with theirs."""
    found = audience.similar_items(listeners(spark, base), "artistid", "customerid", k)
    return found.withColumnsRenamed({"item": "artistid", "other": "other_artistid"})


def artist_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every listener, ``k`` artists they haven't played whose audience is
    most like that of the artists they play."""
    plays = cut_lineage(listeners(spark, base).distinct())
    similar = cut_lineage(audience.similar_items(plays, "artistid", "customerid"))
    found = audience.recommended_items(plays, similar, "artistid", "customerid", k)
    return found.withColumnsRenamed({"user": "customerid", "item": "artistid"})


def artist_listener_retention(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Each artist's estimated weekly listeners, returning and lost ones, from
    daily summaries stored at ``summaries``; without a path these are built
    from the plays first, in a new folder of the shared work folder."""
    if summaries is None:
        summaries = new_work_path(spark, "daily-audience")
        olap.daily_audience(play_table_ingest(spark, base)).write.parquet(summaries)
    return olap.weekly_retention(spark.read.parquet(summaries))


def customer_homes(spark: SparkSession, base: str) -> DataFrame:
    """customerid, lat and lon of every address record with numeric coordinates."""
    doc = F.col("doc")
    homes = tables.object_rows(read_log(spark, base), "live-addresses", js.string_member(doc, "customerid").alias("customerid"),
                               js.number_member(doc, "latitude").alias("lat"), js.number_member(doc, "longitude").alias("lon"), distinct=False)
    return homes.na.drop()


def coming_concerts(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    """Current concerts from an instant on whose venue has a position."""
    doc = F.col("doc")
    place = lambda name: decimals.fixed_scale_decimal(js.string_member(doc, name), 9, 6, max_bytes=4).cast("double")
    venues = current_objects(spark, base, "live-venues").select(F.col("key").alias("venueid"), place("latitude").alias("lat"), place("longitude").alias("lon")).na.drop()
    concerts = current_objects(spark, base, "live-events").select(
        F.col("key").alias("eventid"), js.string_member(doc, "artistid").alias("artistid"), js.string_member(doc, "venueid").alias("venueid"),
        parse_time(js.string_member(doc, "eventdate")).alias("event_time"))
    return concerts.where(F.col("event_time") >= F.lit(as_of).cast("timestamp")).join(venues, "venueid")


def fan_nearest_concerts(spark: SparkSession, base: str, as_of: str = "2026-06-01T00:00:00Z", k: int = 5) -> DataFrame:
    """For every listener, the ``k`` coming concerts nearest to any of their
    homes among those by artists they play."""
    homes = geo.with_xyz(customer_homes(spark, base)).withColumnRenamed("customerid", "owner")
    concerts = geo.with_xyz(coming_concerts(spark, base, as_of)).drop("lat", "lon").withColumnRenamed("artistid", "kind")
    wants = listeners(spark, base).withColumnsRenamed({"customerid": "owner", "artistid": "kind"})
    found = nearest_wanted(homes, wants, concerts, k, ["event_time", "eventid"])
    return found.select(F.col("owner").alias("customerid"), "rank", "eventid", F.col("kind").alias("artistid"), "venueid", "event_time", "distance_km")
