"""Record validation, routing and log scans against Python readings of the log."""

import json

import duckdb
import numpy as np
import pytest

from keyflow.operators import records
from keyflow.plans import record_jobs
from keyflow.sources.topics import read_log
from tests.conftest import data_dir
from tests.strict_json import Malformed, loads
from tests.test_table_jobs import distinct_log


def reason_of(value):
    if value is None:
        return "tombstone"
    try:
        v = loads(value)
    except Malformed:
        return "not_json"
    return None if isinstance(v, dict) else "not_object"


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quarantine_reasons_and_law(spark, scale):
    base = data_dir(scale)
    log = distinct_log(spark, base)
    expected = {(r.topic, r.partition, r.offset): reason_of(r.value) for r in log.itertuples()}
    got = record_jobs.malformed_record_quarantine(spark, base).collect()
    assert len(got) == len(expected)
    for g in got:
        assert g["reason"] == expected[(g["topic"], g["partition"], g["offset"])]
        assert g["status"] == ("good" if g["reason"] is None else "rejected")
    good, rejected = records.split_good_rejected(read_log(spark, base))
    assert good.count() + rejected.count() == len(expected)
    assert "value" not in rejected.columns


def test_routing_matches_python(spark):
    base = data_dir("odd")
    schemas = {r["type"]: r["schema"] for r in spark.read.parquet(f"{base}/wire_schemas.parquet").collect()}
    log = distinct_log(spark, base)
    log = log[log["topic"].str.match(r"^live-.*$")]
    routed, quarantined = {}, {}
    for r in log.itertuples():
        t = r.topic.rsplit("-", 1)[-1]
        reason = reason_of(r.value) or (None if t in schemas else "unknown_type")
        if reason:
            quarantined[(r.topic, r.partition, r.offset)] = reason
        else:
            payload = loads(r.value)
            payload.pop("_type", None)
            routed[("sample_" + t, r.partition, r.offset)] = payload
    got = record_jobs.schema_attachment_routing(spark, base).collect()
    assert len(got) == len(routed)
    for g in got:
        assert loads(g["payload"]) == routed[(g["out_topic"], g["partition"], g["offset"])]
        assert g["schema"] == schemas[g["type"]]
    q = record_jobs.schema_attachment_quarantine(spark, base).collect()
    assert {(x["topic"], x["partition"], x["offset"]): x["reason"] for x in q} == quarantined
    taps = record_jobs.stream_tap_counts(spark, base).collect()
    assert sum(t["records_in"] for t in taps) == len(log)
    assert all(t["records_in"] == t["records_out"] + t["records_quarantined"] for t in taps)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_records_match_sql(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW music_records AS SELECT * FROM '{base}/music_records.parquet'")
    expected = sorted((t, p, o, int(l)) for t, p, o, _ts, l in con.execute(record_jobs.LATE_RECORD_REPORT_SQL).fetchall())
    got = sorted((r["topic"], r["partition"], r["offset"], r["lateness_ms"])
                 for r in records.late_records(read_log(spark, base), 5000, block=64).collect())
    assert got == expected


def test_type_tag_edges(spark):
    # Made-up topic names for the test.
    df = spark.createDataFrame([("a-b-events", 0, 1), ("abc", 0, 2), ("a-", 0, 3)], "topic string, partition int, offset long")
    got = {r["topic"]: r["type"] for r in records.type_tag(df).collect()}
    assert got == {"a-b-events": "events", "abc": "abc", "a-": ""}


def test_reject_rates_first_skip_then_fail(spark):
    rows = [("t", 0, 1, "2026-05-01 00:00:00.000"), ("t", 0, 2, "2026-05-01 00:00:00.400"), ("t", 1, 3, "2026-05-01 00:00:00.500"),
            ("t", 0, 3, "2026-05-01 00:00:02.000")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts string").selectExpr(
        "topic", "partition", "offset", "cast(ts as timestamp) as timestamp")
    got = {(r["partition"], r["offset"]): (r["rate"], r["decision"]) for r in records.reject_rates(df).collect()}
    assert got == {(0, 1): (0, "skip"), (0, 2): (1, "fail"), (1, 3): (0, "skip"), (0, 3): (0, "skip")}


def test_earlier_in_window_matches_pairwise_count():
    rng = np.random.default_rng(7)
    for _ in range(200):
        n = int(rng.integers(0, 80))
        offsets = rng.permutation(10_000)[:n].astype(np.int64)
        times = rng.integers(0, 6, n).astype(np.int64) * int(rng.integers(1, 5))
        probes = int(rng.integers(0, n + 1))
        window = int(rng.integers(0, 5))
        got = records.earlier_in_window(offsets, times, offsets[:probes], times[:probes], window)
        expected = [sum(1 for o, t in zip(offsets, times) if o < po and pt - window <= t <= pt)
                    for po, pt in zip(offsets[:probes], times[:probes])]
        assert got.tolist() == expected


def test_reject_rates_burst_in_one_second(spark):
    # 400 rejects in one partition inside one second, offsets out of time order.
    rng = np.random.default_rng(3)
    offsets = rng.permutation(400)
    millis = rng.integers(0, 1000, 400)
    rows = [("t", 0, int(o), f"2026-05-01 00:00:00.{int(m):03d}") for o, m in zip(offsets, millis)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts string").selectExpr(
        "topic", "partition", "offset", "cast(ts as timestamp) as timestamp")
    got = {r["offset"]: r["rate"] for r in records.reject_rates(df).collect()}
    expected = {int(o): sum(1 for o2, m2 in zip(offsets, millis) if o2 < o and m2 <= m) for o, m in zip(offsets, millis)}
    assert got == expected


def test_error_rate_guard_matches_pairwise_count(spark):
    base = data_dir("odd")
    log = distinct_log(spark, base)
    log = log[[reason_of(v) is not None for v in log["value"]]]
    expected = {}
    for (topic, partition), g in log.groupby(["topic", "partition"]):
        offsets, times = g["offset"].tolist(), g["timestamp"].tolist()
        for o, t in zip(offsets, times):
            rate = sum(1 for o2, t2 in zip(offsets, times)
                       if o2 < o and t - np.timedelta64(1, "s") <= t2 <= t)
            expected[(topic, partition, o)] = (rate, "fail" if rate > 0 else "skip")
    got = {(r["topic"], r["partition"], r["offset"]): (r["rate"], r["decision"])
           for r in record_jobs.error_rate_guard(spark, base).collect()}
    assert got == expected


def test_reject_rates_groups_split_across_batches(spark):
    base = data_dir("odd")
    cols = ["topic", "partition", "offset", "rate", "decision"]
    whole = sorted(tuple(r) for r in record_jobs.error_rate_guard(spark, base).select(*cols).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        split = sorted(tuple(r) for r in record_jobs.error_rate_guard(spark, base).select(*cols).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert split == whole


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_search_index_export_matches_python(spark, scale):
    base = data_dir(scale)
    log = distinct_log(spark, base)
    expected = {}
    for r in log.itertuples():
        if not r.topic.startswith("live-") or reason_of(r.value) is not None:
            continue
        doc = loads(r.value)
        doc["timestamp"] = int(r.timestamp.value // 1_000_000)
        expected[f"{r.topic}+{r.partition}+{r.offset}"] = (r.topic[len("live-"):], doc)
    got = {r["doc_id"]: (r["index"], json.loads(r["doc"])) for r in record_jobs.search_index_export(spark, base).collect()}
    assert got == expected
    docs = records.search_documents(read_log(spark, base))
    assert docs.filter(~docs["exported"]).count() == sum(
        1 for r in log.itertuples() if r.topic.startswith("live-") and reason_of(r.value) is not None)


def test_entity_compaction_latest_and_tombstones(spark):
    base = data_dir("odd")
    log = distinct_log(spark, base)
    log = log[log["topic"].isin(list(records.ENTITY_TOPICS)) & log["key"].notna()]
    latest = log.sort_values(["partition", "offset"]).groupby(["topic", "key"]).tail(1)
    expected = {(r.topic, r.key): r.value for r in latest.itertuples() if r.value is not None}
    got = {(r["topic"], r["key"]): r["value"] for r in record_jobs.entity_compaction(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_segment_row_export_matches_python(spark, scale):
    from keyflow.plans import entity_jobs
    from tests.strict_json import string_member

    base = data_dir(scale)
    expected = {}
    for r in distinct_log(spark, base, "live-streams").itertuples():
        if r.value is None or reason_of(r.value) is not None:
            continue
        o = loads(r.value)
        ts = r.timestamp.to_pydatetime()
        time = ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
        expected[(r.partition, r.offset)] = (ts.replace(minute=0, second=0, microsecond=0), time,
                                             *(string_member(o, n, "null") for n in ("id", "customerid", "artistid")))
    got = {(g["partition"], g["offset"]): (g["segment_start"], g["time"], g["id"], g["customerid"], g["artistid"])
           for g in entity_jobs.segment_row_export(spark, base).collect()}
    assert got == expected
