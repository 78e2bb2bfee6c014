"""Current-state joins and log readers against Python readings of the log."""

import base64
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyflow.functions import decimals
from keyflow.operators import orders, records
from keyflow.plans import entity_jobs, record_jobs
from keyflow.sources.topics import anchored
from tests.conftest import data_dir
from tests.strict_json import Malformed, is_object, loads, string_member
from tests.test_table_jobs import distinct_log
from tests.test_wire_jobs import unscaled

INT_TEXT = re.compile(r"^-?[0-9]+$")


def current_objects(spark, base, topic):
    """Latest record per key by (partition, offset); deleted keys and
    values that are not one JSON object are left out."""
    log = distinct_log(spark, base, topic)
    log = log[log["key"].notna()].sort_values(["partition", "offset"])
    latest = log.groupby("key").tail(1)
    return {r.key: loads(r.value) for r in latest.itertuples() if r.value is not None and is_object(r.value)}


def price_of(obj):
    p = obj.get("price")
    if isinstance(p, dict) and isinstance(p.get("scale"), int) and not isinstance(p.get("scale"), bool):
        u = unscaled(p.get("value"))
        return Decimal(u).scaleb(-p["scale"]) if u is not None else None
    if isinstance(p, (int, float)) and not isinstance(p, bool):
        return Decimal(str(p))
    return None


def latest_tickets(spark, base):
    """Latest version of every ticket id: greatest record time, then (partition, offset)."""
    best = {}
    for r in distinct_log(spark, base, "live-tickets").itertuples():
        if r.value is None or not is_object(r.value):
            continue
        obj = loads(r.value)
        tid = string_member(obj, "id")
        if tid is None:
            continue
        rank = (r.timestamp, r.partition, r.offset)
        if tid not in best or rank > best[tid][0]:
            best[tid] = (rank, obj)
    return [obj for _rank, obj in best.values()]


def integer_of(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v)
    return None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ticket_revenue_matches_python(spark, scale):
    base = data_dir(scale)
    expected = {}
    for obj in latest_tickets(spark, base):
        event = string_member(obj, "eventid")
        if event is None:
            continue
        tickets, priced, revenue = expected.get(event, (0, 0, None))
        price = price_of(obj)
        if price is not None:
            priced += 1
            revenue = price if revenue is None else revenue + price
        expected[event] = (tickets + 1, priced, revenue)
    got = {r["eventid"]: (r["tickets"], r["priced"], r["revenue"])
           for r in entity_jobs.ticket_revenue_by_event(spark, base).collect()}
    assert got == expected


def test_deleted_keys_stay_deleted_when_changes_are_read_again(spark):
    frame = "topic string, key string, partition int, offset long, value string"
    first = spark.createDataFrame([("live-artists", "a", 0, 1, "{}"), ("live-artists", "b", 0, 2, "{}")], frame)
    second = spark.createDataFrame([("live-artists", "a", 0, 3, None)], frame)
    state = records.merge_current_state(records.merge_current_state(None, first), second)
    again = records.merge_current_state(state, first)
    assert sorted(again.collect(), key=str) == sorted(state.collect(), key=str)
    assert [r["key"] for r in records.live_state(again).collect()] == ["b"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_event_sellthrough_matches_python(spark, scale):
    base = data_dir(scale)
    sold = {}
    for obj in latest_tickets(spark, base):
        event = string_member(obj, "eventid")
        if event is not None:
            sold[event] = sold.get(event, 0) + 1
    expected = {}
    for key, obj in current_objects(spark, base, "live-events").items():
        capacity = integer_of(obj.get("capacity"))
        n = sold.get(key, 0)
        share = None if not capacity else n / capacity
        expected[key] = (string_member(obj, "artistid"), string_member(obj, "venueid"), capacity, n, share)
    got = {r["eventid"]: (r["artistid"], r["venueid"], r["capacity"], r["tickets_sold"], r["sell_through"])
           for r in entity_jobs.event_sellthrough(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, (artist, venue, capacity, n, share) in expected.items():
        g = got[key]
        assert g[:4] == (artist, venue, capacity, n)
        assert (g[4] is None and share is None) or g[4] == pytest.approx(share)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_concert_venue_enrich_matches_python(spark, scale):
    base = data_dir(scale)
    names = {k: o["name"] for k, o in current_objects(spark, base, "live-venues").items() if isinstance(o.get("name"), str)}
    expected = {}
    for r in distinct_log(spark, base, "live-events").itertuples():
        if r.value is None or not is_object(r.value):
            continue
        venue = string_member(loads(r.value), "venueid", "null")
        expected[(r.partition, r.offset)] = (venue, names.get(venue, "unknown"))
    got = {(r["partition"], r["offset"]): (r["venueid"], r["venue_name"])
           for r in entity_jobs.concert_venue_enrich(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customer_contact_view_matches_python(spark, scale):
    base = data_dir(scale)

    def contacts(topic):
        out = []
        for r in distinct_log(spark, base, topic).itertuples():
            if r.value is not None and is_object(r.value):
                out.append(loads(r.value))
        return out

    emails, phones, addresses = {}, {}, {}
    for obj in contacts("live-emails"):
        who = string_member(obj, "customerid")
        emails.setdefault(who, set())
        if isinstance(obj.get("email"), str):
            emails[who].add(obj["email"])
    for obj in contacts("live-phones"):
        who = string_member(obj, "customerid")
        phones[who] = phones.get(who, 0) + 1
    for obj in contacts("live-addresses"):
        who = string_member(obj, "customerid")
        addresses[who] = addresses.get(who, 0) + 1
    expected = {key: (string_member(obj, "fullname"), sorted(emails.get(key, set())), phones.get(key, 0),
                      addresses.get(key, 0))
                for key, obj in current_objects(spark, base, "live-customers").items()}
    got = {r["customer_id"]: (r["fullname"], list(r["emails"]), r["phone_records"], r["address_records"])
           for r in entity_jobs.customer_contact_view(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_json_ingest_matches_python(spark, scale):
    base = data_dir(scale)
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number",
             float: "number"}
    expected = {}
    for r in distinct_log(spark, base).itertuples():
        if r.value is None:
            expected[(r.topic, r.partition, r.offset)] = ("absent", None, None)
            continue
        try:
            v = loads(r.value)
        except Malformed:
            expected[(r.topic, r.partition, r.offset)] = (None, "malformed", None)
            continue
        expected[(r.topic, r.partition, r.offset)] = (kinds[type(v)], None, v)
    got = record_jobs.json_ingest(spark, base).collect()
    assert len(got) == len(expected)
    for g in got:
        kind, error, value = expected[(g["topic"], g["partition"], g["offset"])]
        assert (g["kind"], g["error"]) == (kind, error)
        if kind in (None, "absent"):
            assert g["parsed"] is None
        else:
            assert json.loads(g["parsed"]) == value


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_topic_export_matches_python(spark, scale):
    base = data_dir(scale)
    expected = {}
    for r in distinct_log(spark, base, "live-venues").itertuples():
        if r.value is not None:
            try:
                loads(r.value)
            except Malformed:
                continue
        key = "null" if r.key is None else r.key
        value = "null" if r.value is None else r.value
        expected[(r.partition, r.offset)] = f"{key}|{value}"
    got = {(r["partition"], r["offset"]): r["line"] for r in record_jobs.topic_export(spark, base).collect()}
    assert got == expected


def test_decimals_of_up_to_38_digits_are_exact(spark):
    numbers = [0, -1, 127, -128, 2**119, 2**120, -(2**120), 10**38 - 1, 1 - 10**38, 10**38, -(10**38), 2**127 - 1, -(2**127), 2**127, 10**37 + 7]
    wire = [(str(n), base64.b64encode(n.to_bytes(max(1, (n.bit_length() + 8) // 8) + extra, "big", signed=True)).decode()) for n in numbers for extra in (0, 3)]
    found = spark.createDataFrame(wire, "n string, b64 string").select("n", decimals.unscaled_from_base64(F.col("b64")).alias("d")).collect()
    assert len(found) == len(wire)
    for r in found:
        assert r["d"] == (Decimal(r["n"]) if abs(int(r["n"])) < 10**38 else None)


def test_names_must_match_to_their_last_character(spark):
    names = spark.createDataFrame([("live-a",), ("live-a\n",), ("a\nlive-a",)], "topic string")
    assert [r[0] for r in names.filter(F.col("topic").rlike(anchored("live-.*"))).collect()] == ["live-a"]
    assert [r[0] for r in orders.RegexRoute("live-(.*)", "$1")(names).collect()] == ["a", "live-a\n", "a\nlive-a"]
