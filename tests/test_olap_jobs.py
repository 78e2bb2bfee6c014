"""Pre-aggregates, rollups, postings and sketches against exact answers."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from keyflow.operators import olap
from keyflow.plans import entity_jobs, olap_jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_cube_levels_agree(spark, scale):
    base = data_dir(scale)
    cube = entity_jobs.capacity_cube(spark, base).collect()
    lvl = {}
    for r in cube:
        lvl.setdefault(r["level"], {})[(r["venueid"], r["artistid"])] = (r["total_capacity"], r["records"])
    by_artist, by_venue, total = {}, {}, [0, 0]
    for (v, a), (cap, n) in lvl[0].items():
        by_artist[a] = [x + y for x, y in zip(by_artist.get(a, [0, 0]), (cap, n))]
        by_venue[v] = [x + y for x, y in zip(by_venue.get(v, [0, 0]), (cap, n))]
        total = [total[0] + cap, total[1] + n]
    assert {a: list(v) for (_, a), v in lvl[1].items()} == by_artist
    assert {v: list(x) for (v, _), x in lvl[2].items()} == by_venue
    assert list(lvl[3][(None, None)]) == total


def test_capacity_from_cube_equals_raw(spark, scratch):
    base = data_dir("sf0.01")
    entity_jobs.capacity_cube(spark, base, f"{scratch}/cube")
    stored = entity_jobs.capacity_from_cube(spark, base, cube_path=f"{scratch}/cube")
    assert any("/cube/" in path for path in stored.inputFiles())
    a = sorted(stored.collect())
    b = sorted(entity_jobs.capacity_from_cube(spark, base, use_cube=False).collect())
    assert a == b and len(a) > 0


def test_capacity_by_a_column_outside_the_cube_reads_raw_rows(spark):
    base = data_dir("sf0.01")
    concert = olap_jobs.concert_table_ingest(spark, base)
    event = concert.first()["id"]
    got = olap.capacity_by(concert, olap.capacity_cube(concert), "venueid", {"id": event}).collect()
    rows = concert.filter(F.col("id") == event).collect()
    assert sum(r["total_capacity"] for r in got) == sum(r["capacity"] for r in rows)
    assert {r["venueid"] for r in got} == {r["venueid"] for r in rows}


def test_inverted_index_partitions_row_numbers(spark):
    base = data_dir("sf0.01")
    plays = olap_jobs.play_table_ingest(spark, base).toPandas()
    plays["day"] = (plays["timestamp"] // 86_400_000)
    plays = plays.sort_values(["day", "partition", "offset"])
    plays["row"] = plays.groupby("day").cumcount()
    exp = {}
    for r in plays.itertuples():
        exp.setdefault((r.day, r.artistid), []).append(r.row)
    got = {}
    for r in olap.inverted_index(olap_jobs.play_table_ingest(spark, base), "artistid").collect():
        day = (r["segment_day"].toordinal() - 719163)
        got[(day, r["artistid"])] = list(r["row_ids"])
    assert got == exp


def test_small_blocks_number_rows_like_one_window(spark):
    df = spark.createDataFrame([(g, o) for g in range(3) for o in range(0, 500, 3)], "g int, offset long")
    got = olap.ordinals(df, ["g"], ["offset"], block=7).collect()
    assert all(r["ordinal"] == r["offset"] // 3 for r in got)


def test_approx_listeners_within_bound(spark):
    base = data_dir("sf0.01")
    exact = {r["artistid"]: r["listeners"] for r in entity_jobs.listeners_per_artist(spark, base).collect()}
    est = {r["artistid"]: r["listeners_est"] for r in entity_jobs.approx_listeners_per_artist(spark, base).collect()}
    for a, n in exact.items():
        if a in est:
            assert abs(est[a] - n) <= max(2, 0.05 * n)


def test_ticket_quantiles_within_rank_bound(spark):
    base = data_dir("sf0.01")
    prices = entity_jobs.ticket_prices(spark, base).filter("price is not null and id is not null and eventid is not null")
    by_event = {}
    for r in prices.collect():
        by_event.setdefault(r["eventid"], []).append(float(r["price"]))
    for r in entity_jobs.approx_ticket_price_quantiles(spark, base).collect():
        vals = sorted(by_event[r["eventid"]])
        n = len(vals)
        assert r["tickets"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = vals[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = vals[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got <= hi


def test_top_artists_keep_ties(spark):
    base = data_dir("sf0.01")
    top = entity_jobs.top_artists_by_plays(spark, base).toPandas()
    assert (top["rank"] <= 10).all()
    for _, g in top.groupby("day"):
        for r in g.itertuples():
            assert r.rank == 1 + (g["plays"] > r.plays).sum()


def test_rollup_preserves_play_count(spark):
    base = data_dir("sf0.01")
    total = entity_jobs.play_rollup_hourly(spark, base).agg(F.sum("plays")).first()[0]
    assert total == olap_jobs.play_table_ingest(spark, base).count()


def test_concert_dates_parse_strictly(spark):
    import datetime as dt

    from keyflow.functions.time import parse_time

    # Made-up date texts for the test, invalid ones on purpose.
    vals = {"2031-02-30 10:00:00.000": None, "2026-05-01": dt.datetime(2026, 5, 1),
            "2026-05-01 23:59:59.999": dt.datetime(2026, 5, 1, 23, 59, 59, 999000), " 2026-05-01": None,
            "2026-05-01 25:00:00.000": None, "2023-02-29": None, "unknown": None, "null": None}
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = {r["d"]: r["t"] for r in df.select("d", parse_time(F.col("d")).alias("t")).collect()}
    assert got == vals


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_capacity_histogram_against_exact_counts(spark, scale):
    base = data_dir(scale)
    got = entity_jobs.concert_capacity_histogram(spark, base).collect()
    rows = olap_jobs.concert_table_ingest(spark, base).select("venueid", "capacity").collect()
    per_venue = {}
    for r in rows:
        per_venue.setdefault(r["venueid"], []).append(r["capacity"])
    assert {g["venueid"] for g in got} == set(per_venue)
    by_venue = {}
    for g in got:
        by_venue.setdefault(g["venueid"], []).append(g)
    everything = [c for cs in per_venue.values() for c in cs]
    for venue, hist in by_venue.items():
        caps = per_venue[venue]
        n = len(caps)
        hist.sort(key=lambda g: g["bin"])
        assert [g["bin"] for g in hist] == list(range(len(hist)))
        assert hist[0]["lower"] == min(everything) - 1 and hist[-1]["upper"] == max(everything)
        assert all(a["upper"] == b["lower"] for a, b in zip(hist, hist[1:]))
        assert all(g["concerts"] == n for g in hist)
        assert sum(g["est_concerts"] for g in hist) == pytest.approx(n)
        for g in hist:
            exact = sum(1 for c in caps if g["lower"] < c <= g["upper"])
            # The sketch keeps every value up to 200 of them, then ranks are within a few percent.
            tolerance = 1e-9 if n <= 200 else 0.05 * n
            assert abs(g["est_concerts"] - exact) <= tolerance


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_chunked_postings_concatenate_to_lists(spark, scale):
    base = data_dir(scale)
    lists = {(r["segment_day"], r["artistid"]): r["row_ids"]
             for r in entity_jobs.artist_inverted_index(spark, base).collect()}
    joined = {}
    for r in sorted(entity_jobs.artist_chunked_postings(spark, base).collect(), key=lambda r: r["chunk"]):
        assert r["row_ids"] and all(r["first_row"] <= i < r["first_row"] + olap.CHUNK_ROWS for i in r["row_ids"])
        joined.setdefault((r["segment_day"], r["artistid"]), []).extend(r["row_ids"])
    assert joined == lists


def test_chunked_postings_span_chunks(spark):
    day_ms = 1_777_593_600_000
    table = spark.range(70_000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("artistid"), F.lit(day_ms).alias("timestamp"))
    got = {}
    for r in sorted(olap.chunked_postings(table, "artistid").collect(), key=lambda r: r["chunk"]):
        assert len(r["row_ids"]) <= olap.CHUNK_ROWS
        got.setdefault(r["artistid"], []).append(r["row_ids"])
    assert [x for c in got["a"] for x in c] == [i for i in range(70_000) if i % 3 == 0]
    assert [x for c in got["b"] for x in c] == [i for i in range(70_000) if i % 3 != 0]
    assert len(got["a"]) == len(got["b"]) == 3


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_segment_profile_matches_pandas(spark, scale):
    base = data_dir(scale)
    plays = olap_jobs.play_table_ingest(spark, base).toPandas()
    plays["segment_day"] = (plays["timestamp"] // 86_400_000).map(
        lambda d: (datetime.date(1970, 1, 1) + datetime.timedelta(days=int(d))))
    expected = {}
    for day, seg in plays.groupby("segment_day"):
        for column, typ in olap.PROFILE_COLUMNS:
            values = seg[column].tolist()
            nulls = sum(1 for v in values if (v == "null" if typ == "STRING" else (column == "count" and v == 0)))
            lo, hi = min(values), max(values)
            expected[(day, column)] = (typ, len(values), len(set(values)), nulls, str(lo), str(hi))
    got = {(r["segment_day"], r["column"]): (r["type"], r["rows"], r["cardinality"], r["nulls"], r["min"], r["max"])
           for r in entity_jobs.segment_profile(spark, base).collect()}
    assert got == expected


def test_profile_tasks_grow_in_number_with_the_records(spark):
    plays = olap_jobs.play_table_ingest(spark, data_dir("odd")).cache()
    profile = olap.segment_profile(plays)
    many = olap.segment_profile(plays, records=2_000_000)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, profile.collect()))
    tasks = 2_000_000 * len(olap.PROFILE_COLUMNS) // olap.TASK_VALUES + 1
    assert many._jdf.queryExecution().toString().count(f", {tasks})") >= 2


def test_days_and_default_cube_do_not_depend_on_session_or_size(spark):
    from keyflow.plans import entity_jobs, order_jobs

    zone = spark.conf.get("spark.sql.session.timeZone")
    daily = lambda: sorted(map(tuple, order_jobs.store_daily_orders(spark, data_dir("sf0.001")).collect()))
    utc = daily()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert daily() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for scale in ("sf0.001", "sf0.01"):
        cube = entity_jobs.preaggregate_default(spark, data_dir(scale)).collect()
        assert {r["dimensions"] for r in cube} == {"artistid,venueid"}
        finest = [r for r in cube if r["gid"] == 0]
        total = [r for r in cube if r["gid"] == 3]
        assert len(total) == 1 and sum(r["sum_capacity"] for r in finest) == total[0]["sum_capacity"]
