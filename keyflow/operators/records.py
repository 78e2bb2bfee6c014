"""Operators over record frames: validation, tagging, routing, exports.

All of them are narrow per-record projections except where noted; the only
shuffles are the copy-removing ``distinct`` and the keyed aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.functions.rows import select_where
from keyflow.functions.time import member_time
from keyflow.operators.tables import object_rows, with_doc
from keyflow.sources.topics import anchored, distinct_records, entity_type, epoch_millis

GOOD, REJECTED = "good", "rejected"
TOMBSTONE, NOT_JSON, NOT_OBJECT, UNKNOWN_TYPE = "tombstone", "not_json", "not_object", "unknown_type"


def reject_reason(value: Column, parsed: Column) -> Column:
    """Why a value is not one well-formed JSON object, checked in order:
    tombstone (null), not_json (not exactly one JSON value), not_object."""
    return (
        F.when(value.isNull(), F.lit(TOMBSTONE))
        .when(~js.well_formed(value, parsed), F.lit(NOT_JSON))
        .when(js.first_char(value) != F.lit("{"), F.lit(NOT_OBJECT))
    )


def classify(records: DataFrame) -> DataFrame:
    """Every distinct record with status good or rejected and the reason;
    the value itself is never carried into the output."""
    parsed = with_doc(records).withColumn("reason", reject_reason(F.col("value"), F.col("doc")))
    rows = parsed.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("reason").isNull(), F.lit(GOOD)).otherwise(F.lit(REJECTED)).alias("status"),
        "reason",
    )
    return distinct_records(rows)


def quarantine(records: DataFrame) -> DataFrame:
    return classify(records).select("topic", "partition", "offset", "status", "reason")


def split_good_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records with values, rejected records without values): together
    the whole input, each record once."""
    parsed = with_doc(records)
    reason = reject_reason(F.col("value"), F.col("doc"))
    tagged = parsed.select("topic", "partition", "offset", "timestamp", "key", "value", reason.alias("reason"))
    frame = [F.col(c) for c in ("topic", "partition", "offset", "timestamp")]
    good = distinct_records(select_where(tagged, F.col("reason").isNull(), *frame, F.col("key"), F.col("value")))
    rejected = distinct_records(select_where(tagged, F.col("reason").isNotNull(), *frame, F.col("reason")))
    return good, rejected


def write_quarantine(records: DataFrame, good_path: str, rejected_path: str) -> None:
    """Good records onward, rejected ones (topic, partition, offset, reason) to a quarantine table."""
    good, rejected = split_good_rejected(records)
    good.write.mode("overwrite").partitionBy("topic").parquet(good_path)
    rejected.write.mode("overwrite").partitionBy("topic").parquet(rejected_path)


def json_ingest(records: DataFrame) -> DataFrame:
    """Every record as arbitrary JSON: its kind, an error for malformed text
    and the value re-serialized compactly with members in original order."""
    value = F.col("value")
    parsed = with_doc(records).withColumn("ok", js.well_formed(value, F.col("doc")))
    ok = F.col("ok")
    rows = parsed.select(
        "topic", "partition", "offset", "key",
        F.when(value.isNull(), F.lit("absent")).when(ok, js.kind_of_valid(value)).alias("kind"),
        F.when(value.isNotNull() & ~ok, F.lit("malformed")).alias("error"),
        F.when(ok, js.compact(value)).alias("parsed"),
    )
    return distinct_records(rows)


def type_tag(records: DataFrame) -> DataFrame:
    """Each record's entity type from its topic name; members of the value play no part."""
    return distinct_records(records.select("topic", "partition", "offset", entity_type(F.col("topic")).alias("type")))


def without_member(value: Column, parsed: Column, name: str) -> Column:
    """The object text without one top-level member; the text is kept as sent
    when the member is absent, otherwise the object is rebuilt from the variant."""
    entries = F.try_variant_get(parsed, "$", "map<string,variant>")
    rebuilt = F.to_json(F.to_variant_object(F.map_filter(entries, lambda k, _v: k != F.lit(name))))
    return F.when(js.member(parsed, name).isNull(), value).otherwise(rebuilt)


def with_member(parsed: Column, name: str, member_value: Column) -> Column:
    """The object with one top-level member set (replaced or added), as JSON text."""
    entries = F.try_variant_get(parsed, "$", "map<string,variant>")
    kept = F.map_filter(entries, lambda k, _v: k != F.lit(name))
    added = F.map_concat(kept, F.create_map(F.lit(name), member_value))
    return F.to_json(F.to_variant_object(added))


def attach_schemas(records: DataFrame, schemas: DataFrame, pattern: str = "live-.*", out_prefix: str = "sample_") -> DataFrame:
    """Records of topics matching the pattern, each with its entity type, its
    schema (null for unknown types), the payload without ``_type`` and a
    quarantine reason for anything that cannot be wrapped.

    The schema catalog holds one row per entity type, a fixed handful, so it
    is broadcast: the record side, dominated by a few hot types, never
    shuffles for it.  Copies are removed before the schema text is attached,
    so the dedup shuffle carries a known-type flag, not a schema per record."""
    matched = records.filter(F.col("topic").rlike(anchored(pattern)))
    parsed = with_doc(matched).withColumn("type", entity_type(F.col("topic")))
    known = F.broadcast(schemas.select("type", F.lit(True).alias("_known")))
    joined = parsed.join(known, "type", "left")
    value, doc = F.col("value"), F.col("doc")
    joined = joined.withColumn(
        "reason", F.coalesce(reject_reason(value, doc), F.when(F.col("_known").isNull(), F.lit(UNKNOWN_TYPE))))
    reason = F.col("reason")
    rows = distinct_records(joined.select(
        "topic", "partition", "offset", "key", "type", "reason",
        F.when(reason.isNull(), F.concat(F.lit(out_prefix), F.col("type"))).alias("out_topic"),
        F.when(reason.isNull(), without_member(value, doc, "_type")).alias("payload"),
    ))
    catalog = F.broadcast(schemas.select("type", F.col("schema").alias("schema")))
    return rows.join(catalog, "type", "left").select(
        "topic", "partition", "offset", "key", "type", "schema", "reason", "out_topic", "payload")


def routed(attached: DataFrame) -> DataFrame:
    """The wrapped records; kept by a generator, not a filter, so the reason
    is not computed again below the dedup."""
    cols = [F.col(c) for c in ("out_topic", "key", "partition", "offset", "type", "schema", "payload")]
    return select_where(attached, F.col("reason").isNull(), *cols)


def quarantined(attached: DataFrame) -> DataFrame:
    """Records that cannot be wrapped, with the reason and never the value."""
    return select_where(attached, F.col("reason").isNotNull(), *[F.col(c) for c in ("topic", "partition", "offset", "reason")])


def tap_counts(attached: DataFrame) -> DataFrame:
    """Records read, routed and quarantined per topic."""
    return attached.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(F.col("reason").isNull()).alias("records_out"),
        F.count_if(F.col("reason").isNotNull()).alias("records_quarantined"),
    )


def _search_columns(pattern: str) -> tuple[Column, list[Column]]:
    """The exported test (read from column ``ok``) and the document columns."""
    doc = F.col("doc")
    ok = F.col("ok")
    stamp = F.parse_json(epoch_millis(F.col("timestamp")).cast("string"))
    return ok, [
        F.regexp_replace(F.col("topic"), anchored(pattern), "$1").alias("index"),
        F.concat_ws("+", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        F.when(ok, with_member(doc, "timestamp", stamp)).alias("doc"),
    ]


def search_documents(records: DataFrame, pattern: str = "live-(.*)") -> DataFrame:
    """Values of matching topics as search documents: index from the topic's
    first group, id from topic, partition and offset, record time inserted as
    ``timestamp`` in epoch milliseconds.  Keys are ignored; records that are not
    one JSON object are skipped (``exported`` false) and only counted."""
    parsed = _search_input(records, pattern)
    ok, cols = _search_columns(pattern)
    return distinct_records(parsed.select(*cols, ok.alias("exported")))


def exported_documents(records: DataFrame, pattern: str = "live-(.*)") -> DataFrame:
    """Only the exported documents of ``search_documents``, each value parsed
    and checked once (no filter for the optimizer to push below the parse)."""
    parsed = _search_input(records, pattern)
    ok, cols = _search_columns(pattern)
    return distinct_records(select_where(parsed, ok, *cols))


def _search_input(records: DataFrame, pattern: str) -> DataFrame:
    parsed = with_doc(records.filter(F.col("topic").rlike(anchored(pattern))))
    return parsed.withColumn("ok", js.is_object(F.col("value"), F.col("doc")))


def write_search_index(docs: DataFrame, path: str, logger: Callable[[str], None] = print) -> int:
    """One output folder per index; the count of skipped records is reported
    as a warning, never as a failure.  Returns that count."""
    obs = Observation("search_export")
    observed = docs.observe(obs, F.count_if(~F.col("exported")).alias("skipped"))
    observed.filter("exported").drop("exported").write.mode("overwrite").partitionBy("index").json(path)
    skipped = int(obs.get.get("skipped", 0) or 0)
    if skipped:
        logger(f"warning: {skipped} malformed records skipped")
    return skipped


def export_lines(records: DataFrame, topic: str = "live-venues") -> DataFrame:
    """One topic as text lines ``key|value`` (null written as null), skipping
    values that are neither null nor one well-formed JSON value."""
    parsed = with_doc(records, topic)
    value, doc = F.col("value"), F.col("doc")
    decodable = value.isNull() | js.well_formed(value, doc)
    line = F.concat(F.coalesce(F.col("key"), F.lit("null")), F.lit("|"), F.coalesce(value, F.lit("null")))
    rows = parsed.filter(decodable).select("partition", "offset", line.alias("line"))
    return distinct_records(rows)


def write_lines(lines: DataFrame, path: str) -> None:
    """Text files ordered by partition and offset (a distributed range sort)."""
    lines.orderBy("partition", "offset").select("line").write.mode("overwrite").text(path)


# Width of the offset blocks used to compute running maxima without putting a
# whole topic partition into one task.
OFFSET_BLOCK = 1 << 16


def late_records(records: DataFrame, delay_ms: int = 5000, block: int = OFFSET_BLOCK, earlier: DataFrame | None = None) -> DataFrame:
    """Records whose time lies more than ``delay_ms`` behind the greatest time
    their topic partition showed at smaller offsets.  ``earlier`` has the
    greatest time (``high``) of each topic partition before these records.

    The running maximum is computed in two levels so no task holds a whole
    partition: the maximum of each block of offsets, a prefix maximum over
    blocks (one small row per block), then a running maximum inside each block."""
    recs = distinct_records(records.select("topic", "partition", "offset", "timestamp")).withColumn(
        "block", F.floor(F.col("offset") / F.lit(block)).cast("bigint")
    )
    part = ["topic", "partition"]
    block_max = recs.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*part, "block", F.max("block_max").over(before).alias("prior_blocks_max"))
    inside = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_high = recs.withColumn("in_block_max", F.max("timestamp").over(inside)).join(prefix, [*part, "block"], "left")
    seen = [F.col("in_block_max"), F.col("prior_blocks_max")]
    if earlier is not None:
        with_high = with_high.join(earlier.select(*part, F.col("high").alias("earlier_max")), part, "left")
        seen.append(F.col("earlier_max"))
    high = F.greatest(*seen)
    lateness_us = F.unix_micros(high) - F.unix_micros(F.col("timestamp"))
    return (
        with_high.withColumn("high", high)
        .filter(F.col("high").isNotNull() & (lateness_us > F.lit(delay_ms * 1000)))
        .select("topic", "partition", "offset", "timestamp", F.floor(lateness_us / 1000).cast("bigint").alias("lateness_ms"))
    )


def earlier_in_window(cand_order: np.ndarray, cand_time: np.ndarray, probe_order: np.ndarray,
                      probe_time: np.ndarray, window: int) -> np.ndarray:
    """For each probe, the number of candidates with a smaller order key and
    a time in [probe time - window, probe time].

    Candidates are laid out by order key, so "smaller key" is a prefix of that
    order; the prefix splits into at most log2(n) power-of-two blocks, and in
    each block the candidates are kept sorted by time rank, where the time
    range is two binary searches.  Exact, O(n log^2 n), no pairs."""
    counts = np.zeros(len(probe_order), dtype=np.int64)
    n = len(cand_order)
    if n == 0 or len(probe_order) == 0:
        return counts
    order = np.argsort(cand_order, kind="stable")
    times = cand_time[order]
    sorted_times = np.sort(times)
    rank = np.searchsorted(sorted_times, times, "left")
    prefix = np.searchsorted(cand_order[order], probe_order, "left")
    lo = np.searchsorted(sorted_times, probe_time - window, "left")
    hi = np.searchsorted(sorted_times, probe_time, "right")
    position = np.arange(n, dtype=np.int64)
    level = 0
    while (1 << level) <= n:
        keyed = np.sort((position >> level) * (n + 1) + rank)
        use = ((prefix >> level) & 1) == 1
        base = ((prefix[use] >> level) - 1) * (n + 1)
        counts[use] += np.searchsorted(keyed, base + hi[use], "left") - np.searchsorted(keyed, base + lo[use], "left")
        level += 1
    return counts


RATE_SCHEMA = "topic string, partition int, offset bigint, rate bigint"
_SLOT_KEY = ["topic", "partition", "slot"]


def slot_group_rates(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Rates of the probe rows of whole (topic, partition, slot) groups.

    Groups are answered together: each gets its own band of the time axis
    (three windows wide, holding its two windows of records) and its own band
    of order keys, so no count reaches across groups.  Rows without a time
    count 0."""
    probes = rows["probe"].to_numpy(bool)
    rate = np.zeros(int(probes.sum()), dtype=np.int64)
    timed = rows["t_us"].notna().to_numpy()
    if timed.any():
        r = rows[timed]
        group = r.groupby(_SLOT_KEY, sort=False).ngroup().to_numpy(np.int64)
        _, offset_rank = np.unique(r["offset"].to_numpy(np.int64), return_inverse=True)
        order = group * (len(r) + 1) + offset_rank
        t = r["t_us"].to_numpy(np.int64)
        band = group * (3 * window) + (t - (r["slot"].to_numpy(np.int64) - 1) * window)
        p = r["probe"].to_numpy(bool)
        rate[timed[probes]] = earlier_in_window(order, band, order[p], band[p], window)
    out = rows[probes]
    return pd.DataFrame({"topic": out["topic"].to_numpy(), "partition": out["partition"].to_numpy(),
                         "offset": out["offset"].to_numpy(), "rate": rate})


def _rates_in_batches(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows arrive sorted by group; each batch's complete groups are answered
    at once and the last, possibly unfinished group waits for the next batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            rows = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if rows.empty:
                continue
            last = rows.iloc[-1]
            open_group = ((rows["topic"] == last["topic"]) & (rows["partition"] == last["partition"])
                          & (rows["slot"].eq(last["slot"]) | (rows["slot"].isna() & pd.isna(last["slot"]))))
            pending = rows[open_group]
            if (~open_group).any():
                yield slot_group_rates(rows[~open_group], window)
        if pending is not None and not pending.empty:
            yield slot_group_rates(pending, window)
    return run


def reject_rates(rejected: DataFrame, window_ms: int = 1000, threshold: float = 0.0) -> DataFrame:
    """For each rejected record, the number of other rejects in its topic
    partition with a smaller offset and a time within the preceding window,
    and the decision: fail when that rate exceeds the threshold, else skip.
    Input records must be distinct.

    Rejects are bucketed into window-sized time slots; a record is counted
    in its own slot and sent on as a candidate to the next one, so each
    (topic, partition, slot) group holds two windows of one partition's
    rejects and answers its own records exactly.  Groups are hashed across
    tasks and sorted, and every Arrow batch answers all its groups in one
    vectorised pass (``slot_group_rates``)."""
    window_us = window_ms * 1000
    t_us = F.unix_micros(F.col("timestamp"))
    slot = F.floor(t_us / F.lit(window_us)).cast("bigint")
    slots = F.when(t_us.isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(F.array(slot, slot + 1))
    r = rejected.select("topic", "partition", "offset", t_us.alias("t_us"), slot.alias("own_slot"), F.explode(slots).alias("slot"))
    r = r.select("topic", "partition", "slot", "offset", "t_us", F.col("slot").eqNullSafe(F.col("own_slot")).alias("probe"))
    grouped = r.repartition(*_SLOT_KEY).sortWithinPartitions(*_SLOT_KEY)
    counted = grouped.mapInPandas(_rates_in_batches(window_us), RATE_SCHEMA)
    return counted.select(
        "topic", "partition", "offset", "rate",
        F.when(F.col("rate") > F.lit(threshold), F.lit("fail")).otherwise(F.lit("skip")).alias("decision"),
    )


ENTITY_TOPICS = ("live-customers", "live-artists", "live-venues", "live-events")


def compact_entities(records: DataFrame, topics: tuple[str, ...] = ENTITY_TOPICS) -> DataFrame:
    """Current state per (topic, key): the record with the greatest
    (partition, offset) wins; a null value deletes the key.

    ``row_number() = 1`` lets Spark keep only the best row per key inside
    each task before the shuffle (a partial window group limit)."""
    recs = records.filter(F.col("topic").isin(list(topics)) & F.col("key").isNotNull()).select(
        "topic", "key", "partition", "offset", "value"
    )
    latest = Window.partitionBy("topic", "key").orderBy(F.col("partition").desc(), F.col("offset").desc())
    top = recs.withColumn("rn", F.row_number().over(latest)).filter(F.col("rn") == 1).drop("rn")
    return top.filter(F.col("value").isNotNull())


def merge_current_state(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Bring a stored state table up to date: the newest change per key, with
    (topic, key, partition, offset, value).

    A deletion stays in the table as a row with a null value, so that older
    changes read again later don't bring its key back; ``live_state`` hides
    it.  Any changes may be merged again without altering the table."""
    newest = Window.partitionBy("topic", "key").orderBy(F.col("partition").desc(), F.col("offset").desc())
    incoming = changes.select("topic", "key", "partition", "offset", "value").filter(F.col("key").isNotNull())
    both = incoming if current is None else current.unionByName(incoming)
    return both.withColumn("rn", F.row_number().over(newest)).filter(F.col("rn") == 1).drop("rn")


def live_state(state: DataFrame) -> DataFrame:
    """The keys of a state table that are not deleted."""
    return state.filter(F.col("value").isNotNull())


def map_values(records: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a Column function to every value; the key stays fixed and the
    function may also read the record's columns (``F.col("topic")``, ...)."""
    return records.select("topic", "partition", "offset", "timestamp", "key", fn(F.col("value")).alias("value"))


MISSING_TAG, TAG_NOT_TEXT = "missing_tag", "tag_not_text"


def tagged_rows(objects: DataFrame, registry: DataFrame, tag: str = "$type") -> DataFrame:
    """Split a mixed topic of JSON objects by the type tag each carries.

    ``objects`` has topic, partition, offset and the object text as ``value``;
    ``registry`` lists the known types in ``type`` (a small catalog, broadcast).
    A missing tag, a tag that is not text and an unregistered tag are
    rejected; accepted rows carry their ``id`` member when it is a string."""
    doc = js.parse("value")
    parsed = objects.select("topic", "partition", "offset", doc.alias("doc"))
    t = js.member_type(F.col("doc"), tag)
    rows = parsed.select(
        "topic", "partition", "offset",
        F.when(t == "STRING", F.try_variant_get(F.col("doc"), js.path(tag), "string")).alias("tag"),
        F.when(t.isNull(), F.lit(MISSING_TAG)).when(t != "STRING", F.lit(TAG_NOT_TEXT)).alias("_err"),
        js.string_member(F.col("doc"), "id").alias("_id"),
    )
    known = F.broadcast(registry.select(F.col("type").alias("tag")).distinct().withColumn("_known", F.lit(True)))
    joined = rows.join(known, "tag", "left")
    err = F.coalesce(F.col("_err"), F.when(F.col("_known").isNull(), F.lit(UNKNOWN_TYPE)))
    return joined.select("topic", "partition", "offset", "tag", err.alias("error"),
                         F.when(err.isNull(), F.col("_id")).alias("id"))


def converted_times(records: DataFrame, field: str = "timestamp", pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """The instant that each record's value carries in ``field``, as a number of
    epoch milliseconds or as UTC text in the pattern; ``error`` is bad_time for
    any other value but null."""
    doc = F.col("doc")
    given = F.coalesce(js.member_type(doc, field) != "VOID", F.lit(False))
    rows = object_rows(records, None, F.col("topic"), F.col("partition"), F.col("offset"),
                       member_time(doc, field, pattern).alias("time"), given.alias("given"))
    return rows.select("topic", "partition", "offset", "time", F.when(F.col("given") & F.col("time").isNull(), "bad_time").alias("error"))
