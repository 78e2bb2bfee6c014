"""What a log says over time: versions of entities, sessions of plays, and
references to entities that are gone or never were.

A key may hold a large share of all records, so nothing here puts the records
of one key into one task: they are first reduced per block of offsets, slot of
time or distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators.records import ENTITY_TOPICS
from keyflow.operators.tables import object_rows
from keyflow.sources.topics import distinct_records

#: Which topic holds the entities that a member names, and which topics have that member.
REFERENCES = {
    "customerid": ("live-customers", ("live-addresses", "live-emails", "live-phones", "live-tickets", "live-streams")),
    "artistid": ("live-artists", ("live-events", "live-streams")),
    "venueid": ("live-venues", ("live-events",)),
    "eventid": ("live-events", ("live-tickets",)),
}


def entity_versions(records: DataFrame, topics: tuple[str, ...] = ENTITY_TOPICS, block: int = 32_768) -> DataFrame:
    """Every value a (topic, key) has had, numbered from 1, with the span of
    record time in which it held.

    Records follow each other by (partition, offset).  A null value ends the
    version before it and is no version itself.  A record stamped earlier than
    its predecessor begins when that one did, so spans never overlap.  Counts
    and greatest times are taken per block of offsets and carried on from
    block to block."""
    recs = distinct_records(records.filter(F.col("topic").isin(list(topics)) & F.col("key").isNotNull()).select(
        "topic", "key", "partition", "offset", "timestamp", "value"))
    recs = recs.withColumn("block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    part = ["topic", "key", "partition", "block"]
    stamp = F.struct("offset", "timestamp")

    blocks = recs.groupBy(*part).agg(F.count("value").alias("n"), F.max("timestamp").alias("high"), F.min(stamp).alias("first"))
    by_block = Window.partitionBy("topic", "key").orderBy("partition", "block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                           F.max("high").over(earlier).alias("high_before"), F.lead("first").over(by_block).alias("next_block"))

    inside = Window.partitionBy(*part).orderBy("offset")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = recs.withColumns({"n": F.count("value").over(upto), "high": F.max("timestamp").over(upto), "next": F.lead(stamp).over(inside)})
    rows = rows.join(blocks, part).withColumns({"next": F.coalesce("next", "next_block"), "valid_from": F.greatest("high", "high_before")})
    return rows.filter(F.col("value").isNotNull()).select(
        "topic", "key", (F.col("n_before") + F.col("n")).cast("int").alias("version"), "partition", "offset", "valid_from",
        F.when(F.col("next").isNotNull(), F.greatest("valid_from", "next.timestamp")).alias("valid_to"),
        F.col("next").isNull().alias("is_current"), "value")


def with_version(facts: DataFrame, key: str, time: str, versions: DataFrame, name: str, slot_minutes: int = 60) -> DataFrame:
    """``facts`` with a struct column ``name``: the version of its ``key`` that
    was valid at ``time``, or null.

    ``versions`` has ``key``, ``version``, ``valid_from``, ``valid_to`` (null:
    still valid) and the columns wanted of it; spans of a key don't overlap.
    Facts meet one row per key and slot of time, which lists the versions that
    begin in the slot after the last one from before it.  So the facts of a
    key with very many are spread by time, and a key that changed long ago
    costs one version per slot with facts."""
    slot = lambda t: F.floor(F.unix_micros(t) / F.lit(slot_minutes * 60_000_000))
    fields = ["valid_from", "version", "valid_to", *[c for c in versions.columns if c not in ("key", "valid_from", "version", "valid_to")]]
    begun = versions.groupBy(F.col("key").alias("_key"), slot(F.col("valid_from")).alias("_slot")).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_begun"))
    facts = facts.withColumns({"_key": F.col(key), "_slot": slot(F.col(time))})
    every = facts.select("_key", "_slot").distinct().join(begun, ["_key", "_slot"], "full")
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.element_at("_begun", -1), ignorenulls=True).over(before)
    listed = every.withColumn("_known", F.filter(F.concat(F.array(last), F.coalesce("_begun", F.array())), lambda v: v.isNotNull()))
    found = facts.join(listed.where(F.size("_known") > 0).select("_key", "_slot", "_known"), ["_key", "_slot"], "left")
    latest = F.try_element_at(F.filter("_known", lambda v: v["valid_from"] <= F.col(time)), F.lit(-1))
    found = found.withColumn("_latest", latest)
    valid = F.col("_latest.valid_to").isNull() | (F.col("_latest.valid_to") > F.col(time))
    return found.withColumn(name, F.when(valid, F.col("_latest"))).drop("_key", "_slot", "_known", "_latest")


def sessions(events: DataFrame, user: str, item: str, time: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user: an event belongs to the session of the one before
    it when it comes at most ``gap_minutes`` later.

    One row per session: ``user``, ``session_start``, ``session_end``,
    ``events`` and ``items`` (distinct, nulls not counted).  Events without a
    user or time are left out.  Events of one slot of ``gap_minutes`` always
    share a session, so they are summed up per slot and item first; only slots
    are put in order."""
    gap = gap_minutes * 60_000_000
    slots = events.select(F.col(user).alias("user"), F.col(item).alias("item"), F.unix_micros(F.col(time)).alias("t")).na.drop(subset=["user", "t"])
    slots = slots.groupBy("user", F.floor(F.col("t") / F.lit(gap)).alias("slot"), "item").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user").orderBy("slot")
    spans = slots.groupBy("user", "slot").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    spans = spans.withColumn("before", F.lag("end").over(in_order))
    fresh = F.when(F.col("before").isNull() | (F.col("begin") - F.col("before") > gap), F.col("begin"))
    spans = spans.withColumn("fresh", fresh).select("user", "slot", F.last("fresh", ignorenulls=True).over(in_order).alias("start"))
    by_item = slots.join(spans, ["user", "slot"]).groupBy("user", "start", "item").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    found = by_item.groupBy("user", "start").agg(F.max("last").alias("last"), F.sum("n").alias("events"), F.count("item").alias("items"))
    return found.select(F.col("user").alias(user), F.timestamp_micros("start").alias("session_start"),
                        F.timestamp_micros("last").alias("session_end"), "events", "items")


def unsound_references(records: DataFrame, references: dict[str, tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """Members that name an entity which was deleted or never existed, one row
    per record and member.

    An entity exists when the newest record of its key has a value.  Only
    JSON strings are references.  A task keeps its entities in a hash table and
    reads the references past it, so it never holds or sorts those."""
    references = references or REFERENCES
    topic, doc = F.col("topic"), F.col("doc")

    def named(field: str, target: str, sources: tuple[str, ...]) -> Column:
        text = F.when(topic.isin(list(sources)), js.string_member(doc, field))
        return F.struct(F.lit(field).alias("field"), F.lit(target).alias("target"), text.alias("reference"))

    every = F.array(*[named(field, target, sources) for field, (target, sources) in references.items()])
    wanted = sorted({s for _, sources in references.values() for s in sources})
    rows = object_rows(records.filter(topic.isin(wanted)), None, topic, F.col("partition"), F.col("offset"),
                       F.filter(every, lambda r: r["reference"].isNotNull()).alias("refs"))
    refs = rows.select("topic", "partition", "offset", F.inline("refs"))

    targets = sorted({target for target, _ in references.values()})
    newest = records.filter(topic.isin(targets) & F.col("key").isNotNull()).groupBy(topic.alias("target"), F.col("key").alias("reference")).agg(
        F.max_by(F.col("value").isNull(), F.struct("partition", "offset")).alias("deleted"))
    reason = F.when(F.col("deleted").isNull(), "unknown").when(F.col("deleted"), "deleted")
    joined = refs.join(newest.hint("shuffle_hash"), ["target", "reference"], "left").withColumn("reason", reason)
    return joined.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "field", "reference", "reason")
