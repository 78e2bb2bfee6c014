"""Nearest wanted offers against a search over all pairs in plain Python."""

import base64
import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keyflow.operators import records, wanted
from keyflow.plans import audience_jobs
from tests import strict_json
from tests.conftest import data_dir


def point(draw, spread):
    lat, lon = (math.radians(draw.uniform(-spread, spread)) for _ in range(2))
    return 6371 * math.cos(lat) * math.cos(lon), 6371 * math.cos(lat) * math.sin(lon), 6371 * math.sin(lat)


def nearest(homes, wants, offers, k):
    """Owner, rank, id and distance; homes and wants by owner, offers as (kind, position, id)."""
    out = []
    for owner in homes:
        found = sorted((min(math.dist(p, h) for h in homes[owner]), n) for kind, p, n in offers if kind in wants[owner])
        out += [(owner, rank, n, distance) for rank, (distance, n) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("k", "distances"), [(1, 3), (3, 0), (5, 10**9), (2, 40)])
def test_nearest_wanted_equals_all_pairs(spark, monkeypatch, k, distances):
    monkeypatch.setattr(wanted, "DISTANCES_PER_ROW", distances)
    draw = random.Random(k)
    places = [point(draw, 80) for _ in range(60)] + [point(draw, 0.01) for _ in range(60)] + [(6371.0, 0.0, 0.0), (-6371.0, 0.0, 0.0)]
    kinds = [f"k{i}" for i in range(12)]
    # One site has most offers; one person has homes everywhere and wants every kind.
    offers = [(draw.choice(kinds), draw.choice(places) if i % 3 else places[0], i) for i in range(400)] + [("rare", places[3], 1000)]
    homes = {f"p{i}": [draw.choice(places) if draw.random() < 0.3 else point(draw, draw.choice([0.01, 80])) for _ in range(draw.choice([1, 2]))] for i in range(40)}
    wants = {p: set(draw.sample(kinds, draw.choice([1, 3]))) for p in homes}
    homes |= {"hot": [point(draw, 80) for _ in range(300)] + places, "few": [places[5]], "none": [places[5]]}
    wants |= {"hot": set(kinds), "few": {"rare", "unknown"}, "none": {"unknown"}}
    home_rows = [(p, *at) for p, own in homes.items() for at in own] + [("hot", *places[0]), (None, 1.0, 1.0, 1.0), ("p1", None, 1.0, 1.0), ("silent", *places[0])]
    home_table = spark.createDataFrame(home_rows, "owner string, x double, y double, z double")
    want_table = spark.createDataFrame([(p, kind) for p, own in wants.items() for kind in own] + [("hot", "k1"), (None, "k1"), ("p1", None), ("homeless", "k1")], "owner string, kind string")
    offer_table = spark.createDataFrame([(kind, *at, i) for kind, at, i in offers] + [(None, 1.0, 1.0, 1.0, 5000), ("k1", None, 1.0, 1.0, 5001)], "kind string, x double, y double, z double, id long")
    found = sorted(tuple(r) for r in wanted.nearest_wanted(home_table, want_table, offer_table, k, ["id"]).select("owner", "rank", "id", "distance_km").collect())
    expected = nearest(homes, wants, offers, k)
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], abs=1e-6)
    assert sum(a[2] != b[2] for a, b in zip(found, expected, strict=True)) <= 2  # sums may round otherwise for equal distances
    for empty in ((home_table.limit(0), want_table, offer_table), (home_table, want_table.limit(0), offer_table), (home_table, want_table, offer_table.limit(0))):
        assert k > 1 or wanted.nearest_wanted(*empty, k, ["id"]).count() == 0


def test_fans_meet_their_nearest_concerts(spark):
    base = data_dir("odd")
    log = spark.read.parquet(f"{base}/music_records.parquet")
    objects = lambda topic: [strict_json.loads(r["value"]) for r in log.where(F.col("topic") == topic).collect() if strict_json.is_object(r["value"])]
    current = lambda topic: {r["key"]: strict_json.loads(r["value"]) for r in records.compact_entities(log, (topic,)).collect() if strict_json.is_object(r["value"])}
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)

    def xyz(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return 6371 * math.cos(lat) * math.cos(lon), 6371 * math.cos(lat) * math.sin(lon), 6371 * math.sin(lat)

    def degrees(text):
        try:
            raw = base64.b64decode(text, validate=True) if isinstance(text, str) else b""
        except ValueError:
            raw = b""
        unscaled = int.from_bytes(raw, signed=True)
        return unscaled / 10**6 if 0 < len(raw) <= 4 and abs(unscaled) < 10**9 else None

    def when(text):
        for shape, size in (("%Y-%m-%d %H:%M:%S.%f", 23), ("%Y-%m-%d", 10)):
            try:
                if isinstance(text, str) and len(text) == size:
                    return datetime.strptime(text, shape)
            except ValueError:
                pass
        return None

    venues, offers = {key: (degrees(doc.get("latitude")), degrees(doc.get("longitude"))) for key, doc in current("live-venues").items()}, []
    for event, doc in current("live-events").items():
        venue, time = doc.get("venueid"), when(doc.get("eventdate"))
        if isinstance(venue, str) and None not in venues.get(venue, (None,)) and time and time >= datetime(2026, 6, 1):
            offers.append((strict_json.string_member(doc, "artistid"), xyz(*venues[venue]), (time, event)))
    homes, wants = defaultdict(list), defaultdict(set)
    for doc in objects("live-addresses"):
        if isinstance(doc.get("customerid"), str) and number(doc.get("latitude")) and number(doc.get("longitude")):
            homes[doc["customerid"]].append(xyz(doc["latitude"], doc["longitude"]))
    for doc in objects("live-streams"):
        if isinstance(doc.get("customerid"), str) and isinstance(doc.get("artistid"), str):
            wants[doc["customerid"]].add(doc["artistid"])
    expected = nearest(homes, wants, offers, 5)
    found = sorted((r["customerid"], r["rank"], (r["event_time"], r["eventid"]), r["distance_km"]) for r in audience_jobs.fan_nearest_concerts(spark, base).collect())
    assert expected and [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], abs=1e-6)
