"""Wire views, validation and exact prices against Python decoding."""

import base64
import binascii
import json
from decimal import Decimal

import pytest

from keyflow.plans import entity_jobs
from tests.conftest import data_dir
from tests.strict_json import is_object, loads
from tests.test_table_jobs import distinct_log


def unscaled(text):
    if not isinstance(text, str):
        return None
    try:
        raw = base64.b64decode(text, validate=True)
    except (binascii.Error, ValueError):
        return None
    if not raw or len(raw) > 15:
        return None
    return int.from_bytes(raw, "big", signed=True)


def kind_of(prop):
    text = json.dumps(prop)
    if "variable.scale.decimal" in text:
        return "price"
    if '"int32"' in text:
        return "int32"
    if '"bytes"' in text:
        return "bytes"
    return "string"


def violations(obj, spec):
    out = []
    for k, v in obj.items():
        if k == "id":
            if v is None:
                out.append("id_null")
            elif not isinstance(v, str):
                out.append("type:id")
            continue
        kind = spec.get(k)
        if kind is None or v is None:
            continue
        if kind == "string":
            ok = isinstance(v, str)
        elif kind == "int32":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        elif kind == "bytes":
            u = unscaled(v)
            ok = u is not None and abs(u) < 10**9
        else:
            ok = (isinstance(v, dict) and isinstance(v.get("scale"), int) and not isinstance(v.get("scale"), bool)
                  and unscaled(v.get("value")) is not None)
        if not ok:
            out.append("type:" + k)
    return sorted(out)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_validation_matches_python(spark, scale):
    base = data_dir(scale)
    specs = {r["type"]: {f: kind_of(p) for f, p in json.loads(r["schema"])["properties"].items()}
             for r in spark.read.parquet(f"{base}/wire_schemas.parquet").collect()}
    exp = {}
    for r in distinct_log(spark, base).itertuples():
        t = r.topic.rsplit("-", 1)[-1]
        if r.topic.startswith("live-") and t in specs and r.value is not None and is_object(r.value):
            exp[(r.topic, r.partition, r.offset)] = violations(loads(r.value), specs[t])
    got = {(g["topic"], g["partition"], g["offset"]): list(g["violations"])
           for g in entity_jobs.wire_schema_validation(spark, base).collect()}
    assert got == exp


def typed(value, kind):
    """A member as its declared kind, else None."""
    if kind == "int32":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31 else None
    if kind == "bytes":
        u = unscaled(value)
        return Decimal(u).scaleb(-6) if u is not None and abs(u) < 10**9 and len(base64.b64decode(value)) <= 4 else None
    if kind == "price":
        if isinstance(value, dict):
            u, scale = unscaled(value.get("value")), value.get("scale")
            return Decimal(u).scaleb(-scale) if u is not None and isinstance(scale, int) and not isinstance(scale, bool) else None
        return Decimal(str(value)) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


@pytest.mark.parametrize("entity", ["customers", "addresses", "emails", "phones", "venues", "events", "tickets", "streams"])
def test_wire_view_of_every_entity_matches_python(spark, entity):
    base = data_dir("odd")
    schema = next(json.loads(r["schema"]) for r in spark.read.parquet(f"{base}/wire_schemas.parquet").collect() if r["type"] == entity)
    props = sorted(schema["properties"].items(), key=lambda p: p[1]["connect.index"])
    expected = {(r.partition, r.offset): tuple(typed(loads(r.value).get(name), kind_of(prop)) for name, prop in props)
                for r in distinct_log(spark, base, f"live-{entity}").itertuples() if r.value is not None and is_object(r.value)}
    view = entity_jobs.entity_wire_view(spark, base, entity)
    assert view.columns == ["partition", "offset", *[name for name, _ in props]]
    assert {(r["partition"], r["offset"]): tuple(r)[2:] for r in view.collect()} == expected


def test_venue_view_and_ticket_prices_match_python(spark):
    base = data_dir("odd")
    exp_venue = {}
    for r in distinct_log(spark, base, "live-venues").itertuples():
        if r.value is None or not is_object(r.value):
            continue
        o = loads(r.value)
        coords = []
        for name in ("latitude", "longitude"):
            raw = o.get(name)
            u = None
            if isinstance(raw, str):
                try:
                    b = base64.b64decode(raw, validate=True)
                    if 1 <= len(b) <= 4:
                        u = int.from_bytes(b, "big", signed=True)
                except (binascii.Error, ValueError):
                    u = None
            coords.append(Decimal(u).scaleb(-6) if u is not None and abs(u) < 10**9 else None)
        cap = o.get("maxcapacity")
        cap = cap if isinstance(cap, int) and not isinstance(cap, bool) and -(2**31) <= cap < 2**31 else None
        exp_venue[(r.partition, r.offset)] = (*coords, cap)
    got = {(g["partition"], g["offset"]): (g["latitude"], g["longitude"], g["maxcapacity"])
           for g in entity_jobs.venue_wire_view(spark, base).collect()}
    assert got == exp_venue

    exp_price = {}
    for r in distinct_log(spark, base, "live-tickets").itertuples():
        if r.value is None or not is_object(r.value):
            continue
        p = loads(r.value).get("price")
        if isinstance(p, dict) and isinstance(p.get("scale"), int) and not isinstance(p.get("scale"), bool):
            u = unscaled(p.get("value"))
            price = Decimal(u).scaleb(-p["scale"]) if u is not None else None
        elif isinstance(p, (int, float)) and not isinstance(p, bool):
            price = Decimal(str(p))
        else:
            price = None
        exp_price[(r.partition, r.offset)] = price
    got = {(g["partition"], g["offset"]): g["price"] for g in entity_jobs.ticket_price_normalize(spark, base).collect()}
    assert got.keys() == exp_price.keys()
    for k, v in exp_price.items():
        assert (got[k] is None and v is None) or got[k] == v, (k, got[k], v)
