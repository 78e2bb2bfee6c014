"""Versions, sessions, references and typed rows against plain Python readings of the log."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from keyflow.operators import erasure, history, records
from keyflow.operators.history import REFERENCES
from keyflow.plans import entity_jobs, history_jobs, olap_jobs
from tests.conftest import data_dir
from tests.strict_json import is_object, loads

FRAME = ["topic", "partition", "offset", "timestamp", "key", "value"]


@pytest.fixture(scope="module")
def log(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/music_records.parquet").select(*FRAME).distinct().collect()
    return sorted(map(tuple, rows), key=lambda r: r[:3])


def objects(log, *topics):
    return [(*r[:5], loads(r[5])) for r in log if r[0] in topics and is_object(r[5])]


def test_entity_history(spark, log):
    by_key = defaultdict(list)
    for r in log:
        if r[0] in records.ENTITY_TOPICS and r[4] is not None:
            by_key[r[0], r[4]].append(r)
    want = set()
    for (topic, key), rows in by_key.items():
        high, version = datetime.min, 0
        for i, (_, partition, offset, time, _, value) in enumerate(rows):
            high = max(high, time)
            if value is not None:
                version += 1
                after = max(high, rows[i + 1][3]) if i + 1 < len(rows) else None
                want.add((topic, key, version, partition, offset, high, after, after is None, value))
    assert {tuple(r) for r in history_jobs.entity_history(spark, data_dir("odd")).collect()} == want
    source = spark.read.parquet(f"{data_dir('odd')}/music_records.parquet")
    assert {tuple(r) for r in history.entity_versions(source, block=3).collect()} == want


def test_listening_sessions(spark, log):
    plays = defaultdict(list)
    for *_, time, _, doc in objects(log, "live-streams"):
        if isinstance(doc.get("customerid"), str):
            plays[doc["customerid"]].append((time, doc.get("artistid")))
    want = set()
    for customer, own in plays.items():
        runs = []
        for time, artist in sorted(own, key=lambda p: p[0]):
            if not runs or time - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append((time, artist))
        want |= {(customer, r[0][0], r[-1][0], len(r), len({a for _, a in r if isinstance(a, str)})) for r in runs}
    assert {tuple(r) for r in history_jobs.listening_sessions(spark, data_dir("odd")).collect()} == want


def test_a_session_ends_after_more_than_the_gap(spark):
    start = datetime(2026, 1, 1, 0, 29, 59)
    times = [start, start + timedelta(minutes=30), start + timedelta(minutes=60, microseconds=1)]
    events = spark.createDataFrame([("u", "a", t) for t in times] + [("u", None, times[0]), (None, "a", start)], "user string, item string, time timestamp")
    rows = history.sessions(events, "user", "item", "time").orderBy("session_start").collect()
    assert [(r["session_start"], r["session_end"], r["events"], r["items"]) for r in rows] == [(times[0], times[1], 3, 1), (times[2], times[2], 1, 1)]


def test_orphan_references(spark, log):
    newest = {(r[0], r[4]): r[5] for r in log if r[4] is not None}
    want = set()
    for field, (target, sources) in REFERENCES.items():
        for topic, partition, offset, _, _, doc in objects(log, *sources):
            name = doc.get(field)
            if isinstance(name, str) and newest.get((target, name)) is None:
                want.add((topic, partition, offset, field, name, "deleted" if (target, name) in newest else "unknown"))
    assert want and {tuple(r) for r in history_jobs.orphan_references(spark, data_dir("odd")).collect()} == want


def test_references_are_not_sorted_to_find_their_entities(spark):
    plan = history_jobs.orphan_references(spark, data_dir("odd"))._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_computed_play_columns(spark, log):
    want = {}
    for _, partition, offset, time, _, doc in objects(log, "live-streams"):
        length = doc.get("durationms")
        try:
            lag = (time - datetime.strptime(doc.get("streamtime"), "%Y-%m-%dT%H:%M:%S.%f")) // timedelta(microseconds=1) if len(doc["streamtime"]) == 26 else 0
        except (TypeError, ValueError, KeyError):
            lag = 0
        want[partition, offset] = (1, length / 1000 if isinstance(length, int | float) and not isinstance(length, bool) else 0.0, lag)
    rows = entity_jobs.play_ingest_expressions(spark, data_dir("odd"))
    assert {(r["partition"], r["offset"]): (r["count"], r["play_seconds"], r["lag_us"]) for r in rows.collect()} == want
    plain = olap_jobs.play_table_ingest(spark, data_dir("odd"))
    assert rows.select(plain.columns).exceptAll(plain).count() == 0


def test_all_wire_entities_in_one_table(spark):
    base = data_dir("odd")
    every = entity_jobs.wire_entity_views(spark, base).cache()
    entities = [r[0] for r in spark.read.parquet(f"{base}/wire_schemas.parquet").select("type").distinct().collect()]
    for entity in entities:
        view = entity_jobs.entity_wire_view(spark, base, entity)
        own = every.filter(F.col("entity") == entity)
        same = [c for c in view.columns if c != "price"]
        assert own.count() == view.count() and own.select(same).exceptAll(view.select(same)).count() == 0
        undeclared = [c for c in every.columns if c not in (*view.columns, "entity")]
        assert own.filter(" or ".join(f"{c} is not null" for c in undeclared)).count() == 0


def test_streamed_tables_equal_batch_tables(spark):
    base = data_dir("odd")
    rows = olap_jobs.entity_tables_stream(spark, base).cache()
    for name, topic in (("concert", "events"), ("ticket", "tickets")):
        table = olap_jobs.table_rows(spark, base, name)
        own = rows.filter(F.col("table_name") == topic).select(table.columns)
        assert own.count() == table.count() and own.exceptAll(table).count() == 0


def test_times_in_messages_whatever_the_time_zone(spark):
    texts = ["1767225600123", '"2026-01-01 00:00:00"', "null", '"2026-01-01"', '"2026-02-30 00:00:00"', "true", '"2026-01-01 00:00:00\\n"']
    rows = [("live-x", 0, i, datetime(2026, 1, 1), None, f'{{"sent": {t}}}') for i, t in enumerate([*texts])] + [("live-x", 0, 9, datetime(2026, 1, 1), None, "{}")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = records.converted_times(log, "sent").select("offset", F.unix_millis("time").alias("ms"), "error").orderBy("offset").collect()
            assert [tuple(r) for r in found] == [(0, 1767225600123, None), (1, 1767225600000, None), (2, None, None), *[(i, None, "bad_time") for i in (3, 4, 5, 6)], (9, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def text_of(value, name):
    member = loads(value).get(name) if is_object(value) else None
    return member if isinstance(member, str) else None


def test_plays_meet_the_versions_of_their_time(spark, log):
    versions = defaultdict(list)
    for r in history_jobs.entity_history(spark, data_dir("odd")).collect():
        versions[r["topic"], r["key"]].append(r)

    def valid(topic, key, time):
        held = [v for v in versions[topic, key] if v["valid_from"] <= time and (v["valid_to"] is None or time < v["valid_to"])]
        assert len(held) <= 1
        return held[0] if held else None

    want = set()
    for _, partition, offset, time, _, doc in objects(log, "live-streams"):
        customerid, artistid = (doc[n] if isinstance(doc.get(n), str) else "null" for n in ("customerid", "artistid"))
        c, a = valid("live-customers", customerid, time), valid("live-artists", artistid, time)
        want.add((partition, offset, customerid, artistid, time, c and c["version"], c and text_of(c["value"], "type"),
                  a and a["version"], a and text_of(a["value"], "name"), a and text_of(a["value"], "genre")))
    found = [tuple(r) for r in history_jobs.play_facts_as_of(spark, data_dir("odd")).collect()]
    assert len(found) == len(want) and set(found) == want and any(r[5] for r in want) and any(r[7] for r in want)


def test_versions_at_the_edges_of_spans_and_slots(spark):
    at = lambda minutes: datetime(2026, 5, 1) + timedelta(minutes=minutes)
    spans = [("a", 1, at(10), at(70), "x"), ("a", 2, at(70), at(70), "empty"), ("a", 3, at(70), at(200), "y"), ("a", 4, at(600), None, "z"), ("b", 1, at(59), at(60), "b")]
    versions = spark.createDataFrame(spans, "key string, version int, valid_from timestamp, valid_to timestamp, label string")
    plays = [(k, at(m)) for k in ("a", "b", "none", None) for m in (0, 9, 10, 59, 60, 69, 70, 130, 199, 200, 599, 600, 9000)] + [("a", at(10)), ("a", None)]
    table = spark.createDataFrame(plays, "who string, t timestamp")
    for minutes in (1, 60, 100_000):
        found = history.with_version(table, "who", "t", versions, "v", minutes).select("who", "t", "v.label").collect()
        want = [(k, t, next((s[4] for s in spans if t and s[0] == k and s[2] <= t and (s[3] is None or t < s[3])), None)) for k, t in plays]
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_deleted_customers_leave_the_log(spark, log, scratch):
    newest = {r[4]: r[5] for r in log if r[0] == "live-customers" and r[4] is not None}
    forgotten = {key for key, value in newest.items() if value is None}
    want, tickets = set(), defaultdict(set)
    for topic, partition, offset, _, key, value in log:
        doc = loads(value) if value is not None and is_object(value) else {}
        if topic in erasure.OWNERS and value is not None:
            owners = {key, doc.get(erasure.OWNERS[topic])} & forgotten if isinstance(doc.get(erasure.OWNERS[topic]), str) else {key} & forgotten
            want |= {(topic, partition, offset, owner) for owner in owners}
            if topic == "live-tickets" and isinstance(doc.get("id"), str):
                tickets[doc["id"]] |= owners
    for topic, partition, offset, _, doc in ((*r[:4], r[5]) for r in objects(log, "live-refunds")):
        want |= {(topic, partition, offset, owner) for owner in tickets.get(doc.get("ticketid") if isinstance(doc.get("ticketid"), str) else None, ())}
    found = history_jobs.forget_deleted_customers(spark, data_dir("odd"), scratch).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want
    gone = {r[:3] for r in want}
    kept = [tuple(r) for r in spark.read.parquet(f"{scratch}/music_records.parquet").select(*FRAME).collect()]
    assert sorted(kept, key=lambda r: r[:3]) == [r for r in log if r[:3] not in gone]
