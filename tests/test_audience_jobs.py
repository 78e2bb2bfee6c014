"""Shared audiences against plain Python sets."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from keyflow.operators import audience, olap
from keyflow.plans import audience_jobs
from tests import strict_json
from tests.conftest import data_dir


def most_similar(uses, k=10, least=2):
    sets = defaultdict(set)
    for item, user in uses:
        if item is not None and user is not None:
            sets[item].add(user)
    out = []
    for item, own in sets.items():
        near = [(-len(own & s) / len(own | s), -len(own & s), other.encode()) for other, s in sets.items() if other != item and len(own & s) >= least]
        out += [(item, rank, other.decode(), -shared, -similarity) for rank, (similarity, shared, other) in enumerate(sorted(near)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("many", "tile"), [(0, 7), (4, 7), (1000, 1024), (15, 3)])
def test_similar_items_equal_sets(spark, monkeypatch, many, tile):
    draw = random.Random(many)
    uses = [(draw.choice("abcdefghijklmnopqrstuvé\U0001f600￮") * draw.choice([1, 2]), f"u{int(draw.random() ** 2 * 40)}") for _ in range(700)]
    uses += [(chr(97 + i) * n, user) for i in range(20) for n in (1, 2) for user in ("everything", "too")] + [(None, "u1"), ("a", None), ("alone", "u0")]
    monkeypatch.setattr(audience, "TILE_ITEMS", tile)
    monkeypatch.setattr(audience, "USERS_AT_ONCE", 5)
    table = spark.createDataFrame(uses, "item string, user string")
    assert sorted(map(tuple, audience.similar_items(table, "item", "user", 4, many=many).collect())) == most_similar(uses, 4)
    assert audience.similar_items(table.where("item = 'alone'"), "item", "user").count() == 0
    assert audience.similar_items(table.where("false"), "item", "user").count() == 0


def test_similar_artists_and_recommendations(spark):
    base = data_dir("odd")
    plays = spark.read.parquet(f"{base}/music_records.parquet").filter(F.col("topic") == "live-streams").collect()
    docs = [strict_json.loads(r["value"]) for r in plays if r["value"] is not None and strict_json.is_object(r["value"])]
    uses = [(strict_json.string_member(d, "artistid"), strict_json.string_member(d, "customerid")) for d in docs]
    similar = most_similar(uses)
    assert sorted(map(tuple, audience_jobs.similar_artists(spark, base).collect())) == similar
    near, played = defaultdict(list), defaultdict(set)
    for artist, _, other, _, similarity in similar:
        near[artist].append((other, Decimal(repr(similarity))))
    for artist, customer in uses:
        if artist is not None and customer is not None:
            played[customer].add(artist)
    want = []
    for customer, artists in played.items():
        scores = defaultdict(Decimal)
        for other, similarity in (n for artist in artists for n in near[artist] if n[0] not in artists):
            scores[other] += similarity
        best = sorted((-s.quantize(Decimal("1e-9"), ROUND_HALF_UP), other.encode()) for other, s in scores.items())[:10]
        want += [(customer, rank, other.decode(), float(-score)) for rank, (score, other) in enumerate(best, 1)]
    assert want and sorted(map(tuple, audience_jobs.artist_recommendations(spark, base).collect())) == sorted(want)


def test_weekly_retention_is_near_the_exact_numbers(spark, scratch):
    draw, start = random.Random(9), datetime(2026, 4, 27)  # a Monday
    plays = {(a, f"C{int(draw.random() ** 3 * size)}", start + timedelta(days=draw.choice(days), hours=draw.randrange(24)))
             for a, size, days in (("big", 60_000, range(21)), ("small", 9, (0, 6, 7)), ("gone", 5, (1,)), ("back", 5, (0, 20)), ("null", 5, (3,))) for _ in range(60_000 if a == "big" else 40)}
    table = spark.createDataFrame([(a, c, int(t.replace(tzinfo=UTC).timestamp() * 1000)) for a, c, t in plays] + [("big", "null", 1)], "artistid string, customerid string, timestamp long")
    olap.daily_audience(table).write.parquet(f"{scratch}/daily")
    exact = defaultdict(set)
    for a, c, t in plays:
        if a != "null":
            exact[a, (t - timedelta(days=t.weekday())).date()].add(c)
    week = timedelta(days=7)
    want = {(a, w): (exact.get((a, w), set()), exact.get((a, w - week), set())) for a, d in exact for w in (d, d + week) if w <= (start + 2 * week).date()}
    found = audience_jobs.artist_listener_retention(spark, "", f"{scratch}/daily").collect()
    assert {(r["artistid"], r["week"]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        now, before = want[r["artistid"], r["week"]]
        allowed = max(2, 0.05 * len(now | before))
        for name, true in (("listeners_est", now), ("returning_est", now & before), ("lost_est", before - now)):
            assert r[name] >= 0 and abs(r[name] - len(true)) <= allowed
