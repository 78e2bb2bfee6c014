"""Keyed tables updated by micro-batches, and lateness per partition, against
plain Python, whatever the batch boundaries, replays and restarts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from keyflow.operators import olap
from keyflow.plans import entity_jobs, history_jobs, olap_jobs
from keyflow.session import folder_names
from keyflow.streaming import jobs, keyed_table
from tests import strict_json
from tests.conftest import data_dir


def distinct_records(spark, base, topic):
    found = spark.read.parquet(f"{base}/music_records.parquet").filter(F.col("topic") == topic).distinct().collect()
    return sorted(found, key=lambda r: (r["partition"], r["offset"]))


def in_files(spark, base, source, parts, first, last):
    """Offsets in order, cut into ``parts``; those from ``first`` to ``last`` arrive, one file each."""
    log = spark.read.parquet(f"{base}/music_records.parquet")
    size = log.agg(F.max("offset")).first()[0] // parts + 1
    for i in range(first, last):
        log.filter(F.floor(F.col("offset") / size) == i).coalesce(1).write.mode("append").parquet(f"{source}/music_records.parquet")


def capacity_of(doc):
    value = doc.get("capacity")
    if isinstance(value, str):
        return int(value) if value.isascii() and value.removeprefix("-").isdigit() else 0
    return value if isinstance(value, int) and not isinstance(value, bool) else 0


def changes_by_day(records):
    days = defaultdict(Counter)
    for r in records:
        if r["value"] is not None and strict_json.is_object(r["value"]):
            doc = strict_json.loads(r["value"])
            days[r["timestamp"].date()][strict_json.string_member(doc, "venueid", "null")] += capacity_of(doc)
    totals, out = {}, set()
    for day in sorted(days):
        for venue, added in days[day].items():
            if added or venue not in totals:
                out.add((day, venue, totals.get(venue, 0) + added))
            totals[venue] = totals.get(venue, 0) + added
    return out


def test_capacity_changes_over_batches_and_restarts(spark, scratch):
    base, source = data_dir("odd"), f"{scratch}/source"
    expected = changes_by_day(distinct_records(spark, base, "live-events"))
    assert {tuple(r) for r in olap_jobs.live_capacity_changes(spark, base).collect()} == expected
    for first, last in ((0, 2), (2, 3), (1, 3)):  # the last run delivers two parts again
        in_files(spark, base, source, 3, first, last)
        jobs.capacity_changes(spark, source, f"{scratch}/table", f"{scratch}/checkpoint", max_files=1, buckets=7).awaitTermination()
    daily = keyed_table.read_keyed(spark, f"{scratch}/table", jobs.DAILY_CAPACITY)
    found = olap.running_changes(daily, "venueid", "batch_day", "capacity", "total_capacity").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    latest = {venue: total for _, venue, total in sorted(expected, key=lambda r: r[0])}
    assert latest == {r["venueid"]: r["total_capacity"] for r in olap_jobs.capacity_by_venue(spark, base).collect()}


def test_batches_rewrite_touched_buckets_only_and_may_run_again(spark, scratch):
    path, schema = f"{scratch}/table", "k string, n long"

    def add(stored, changes):
        return stored.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n")).filter("n != 0")

    def run(batch_id, rows):
        keyed_table.merge_batch(spark.createDataFrame(rows, schema), path, batch_id, schema, ["k"], add, buckets=8)
        return {r["k"]: r["n"] for r in keyed_table.read_keyed(spark, path, schema).collect()}

    assert keyed_table.read_keyed(spark, path, schema).count() == 0
    assert run(0, [(str(i), i) for i in range(1, 40)]) == {str(i): i for i in range(1, 40)}
    before = keyed_table.versions(spark, path)
    assert run(1, [("3", 10), ("new", 1)]) == run(1, [("3", 10), ("new", 1)]) == {str(i): i for i in range(1, 40)} | {"3": 13, "new": 1}
    after = keyed_table.versions(spark, path)
    assert {b for b in after if after[b] != before.get(b)} == {int(n[7:]) for n in folder_names(spark, f"{path}/batch_id=1") if n.startswith("bucket=")}
    assert 0 < sum(v == 1 for v in after.values()) <= 2
    assert run(2, []) == run(1, [("3", 10), ("new", 1)])
    everything = [(k, -n) for k, n in run(2, []).items()]
    assert run(3, everything) == {} and keyed_table.versions(spark, path) == {}
    assert run(4, [("3", 5)]) == {"3": 5}


def punctuality(records, delay=timedelta(seconds=5)):
    highs, hours, kept = {}, {}, set()
    for r in records:
        high = highs.get(r["partition"])
        if r["value"] is not None and strict_json.is_object(r["value"]):
            late = high is not None and r["timestamp"] < high - delay
            hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
            plays, dropped = hours.get(hour, (0, 0))
            hours[hour] = (plays + 1, dropped + late)
            if not late:
                kept.add((r["partition"], r["offset"]))
        highs[r["partition"]] = max(high or datetime.min, r["timestamp"])
    return {(hour, *n) for hour, n in hours.items()}, kept


def test_late_plays_are_dropped_per_partition_whatever_the_batches(spark, scratch):
    base, source = data_dir("odd"), f"{scratch}/source"
    expected, kept = punctuality(distinct_records(spark, base, "live-streams"))
    assert any(dropped for _, _, dropped in expected)
    assert {tuple(r) for r in olap_jobs.streams_hourly_watermark_drops(spark, base).collect()} == expected
    for first, last in ((0, 2), (2, 4), (1, 3)):
        in_files(spark, base, source, 4, first, last)
        jobs.punctual_plays(spark, source, f"{scratch}/plays", f"{scratch}/hours", f"{scratch}/checkpoint", max_files=1).awaitTermination()
    assert {tuple(r) for r in olap_jobs.hourly_drops(spark, f"{scratch}/hours").collect()} == expected
    rows = spark.read.parquet(f"{scratch}/plays").select("partition", "offset").collect()
    assert len(rows) == len(kept) and {tuple(r) for r in rows} == kept


def test_the_stored_cube_answers_after_every_batch_without_concerts(spark, scratch):
    base, source = data_dir("odd"), f"{scratch}/source"
    cube = lambda: keyed_table.read_keyed(spark, f"{scratch}/cube", jobs.CAPACITY_CUBE)
    for first, last in ((0, 1), (1, 3), (0, 2)):
        in_files(spark, base, source, 3, first, last)
        jobs.capacity_cube(spark, source, f"{scratch}/cube", f"{scratch}/checkpoint", max_files=1, buckets=5).awaitTermination()
        want = entity_jobs.capacity_cube(spark, source).collect()
        found = cube().collect()
        assert len(found) == len(want) and set(map(tuple, found)) == set(map(tuple, want))
    answer = olap.capacity_by(spark.createDataFrame([], "nothing int"), cube(), "artistid", {"venueid": entity_jobs.DEFAULT_CUBE_VENUE})
    assert sorted(answer.collect()) == sorted(entity_jobs.capacity_from_cube(spark, base, use_cube=False).collect())


def test_streamed_sessions_equal_the_batch_ones_and_leave_the_state(spark, scratch):
    base, source = data_dir("odd"), f"{scratch}/source"
    log = spark.read.parquet(f"{base}/music_records.parquet")
    first, last = log.agg(F.min("timestamp"), F.max("timestamp")).first()
    # A play made up for the test, a month on: every earlier session is over.
    end = spark.createDataFrame([("live-streams", 0, 10**9, last + timedelta(days=30), "x", '{"customerid": "x"}')], "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    edges = [first, first + (last - first) / 3, first + (last - first) / 2, last + timedelta(seconds=1)]
    parts = [log.filter((F.col("timestamp") >= a) & (F.col("timestamp") < b)) for a, b in zip(edges, edges[1:], strict=False)]
    state = []
    for part in (*parts, end.select(log.columns)):
        part.coalesce(1).write.mode("append").parquet(f"{source}/music_records.parquet")
        query = jobs.listening_sessions(spark, source, f"{scratch}/sessions", f"{scratch}/checkpoint")
        query.awaitTermination()
        state.append(max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress[-1:]))
    columns = ["customerid", "session_start", "session_end", "plays", "artists"]
    found = spark.read.parquet(f"{scratch}/sessions").select(columns).collect()
    want = history_jobs.listening_sessions(spark, base).select(columns).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == set(map(tuple, want))
    assert state[-1] <= 2 < state[0]
