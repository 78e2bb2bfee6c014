"""Order pricing, window join and transforms against SQL and exact arithmetic."""

import duckdb
import pytest
from pyspark.sql import functions as F

from keyflow.functions.pricing import retail_price
from keyflow.operators import orders
from keyflow.plans import order_jobs
from tests.conftest import data_dir


def test_retail_price_rounds_in_doubles(spark):
    df = spark.createDataFrame([(2.30,), (4.60,), (9.20,), (34.30,)], "p double")
    got = [r[0] for r in df.select(retail_price(F.col("p"))).collect()]
    assert got == [2.52, 5.05, 10.11, 37.72]


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_records", "order_enrichments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pricing_matches_formula(spark, scale):
    base = data_dir(scale)
    rows = order_jobs.order_pricing_stream(spark, base).collect()
    src = spark.read.parquet(f"{base}/order_records.parquet").select("partition", "offset").distinct().count()
    assert len(rows) == src
    for r in rows[:2000]:
        for pos, it in enumerate(r["lineItems"]):
            cents = (r["orderId"] * 7919 + pos * 104729 + int(it["sku"]) * 31) % 10000
            assert it["price"] == cents / 100
            assert it["retailPrice"] == int(cents / 100 * 1.10 * 100) / 100


def test_store_daily_orders_matches_sql(spark):
    base = data_dir("sf0.01")
    exp = sorted(duck(base).execute(order_jobs.STORE_DAILY_ORDERS_SQL).fetchall())
    got = sorted(tuple(r) for r in order_jobs.store_daily_orders(spark, base).collect())
    assert got == exp


def test_window_join_matches_sql(spark):
    base = data_dir("sf0.01")
    sql = """
    WITH o AS (SELECT DISTINCT partition, "offset", "timestamp", orderId FROM order_records),
         e AS (SELECT DISTINCT partition, "offset", "timestamp", orderId FROM order_enrichments)
    SELECT o.partition, o."offset", e.partition, e."offset" FROM o JOIN e
      ON o.orderId = e.orderId AND date_trunc('day', o."timestamp") = date_trunc('day', e."timestamp")
    """
    exp = sorted(duck(base).execute(sql).fetchall())
    got = sorted((r[0], r[1], r[2], r[3]) for r in order_jobs.order_enrichment_window_join(spark, base).collect())
    assert got == exp


def test_rekey_equals_stored_key(spark):
    got = order_jobs.order_rekey_transform(spark, data_dir("odd"))
    keys = spark.read.parquet(f"{data_dir('odd')}/order_records.parquet").select("partition", "offset", "key")
    assert got.count() == keys.count()
    assert got.join(keys, ["partition", "offset"]).filter(F.col("key") != F.col("key_orderId")).count() == 0


def test_flatten_rejects_collisions(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        orders.flatten(df)


def test_transforms_run_in_listed_order(spark):
    # Made-up record for the test.
    df = spark.createDataFrame([("in-x", 7, "2026-05-01 10:00:00")], "topic string, orderId long, at string").selectExpr(
        "topic", "named_struct('orderId', orderId, 'at', at) as value")
    steps = [orders.ValueToKey(["orderId"]), orders.CastKey({"orderId": "string"}), orders.ConvertTimestamp("at"),
             orders.RegexRoute("in-(.*)", "$1")]
    row = orders.transform_chain(df, steps).first()
    assert row["key"]["orderId"] == "7" and row["value"]["orderId"] == 7
    assert str(row["value"]["at"]) == "2026-05-01 10:00:00" and row["topic"] == "x"
    kept = orders.transform_chain(spark.createDataFrame([("OUT-in-x",)], "topic string"), [orders.RegexRoute("in-(.*)", "$1")])
    assert kept.first()["topic"] == "OUT-in-x"


def test_json_publish_parses_back_to_the_rows(spark):
    import json

    base = data_dir("odd")
    rows = {(r["partition"], r["offset"]): r for r in order_jobs.order_pricing_stream(spark, base).collect()}
    published = order_jobs.json_publish_purchase_orders(spark, base).collect()
    assert len(published) == len(rows)
    for p in published:
        row = rows[(p["partition"], p["offset"])]
        assert p["key"] == row["key"]
        assert json.loads(p["value"]) == {
            "orderId": row["orderId"], "storeId": row["storeId"], "userId": row["userId"],
            "lineItems": [item.asDict() for item in row["lineItems"]]}


def avro_long(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_string(s):
    b = s.encode("utf-8")
    return avro_long(len(b)) + b


def test_avro_publish_bodies_are_avro_binary(spark):
    base = data_dir("odd")
    got = {(r["partition"], r["offset"]): r for r in order_jobs.avro_order_publish(spark, base).collect()}
    src = spark.read.parquet(f"{base}/order_records.parquet").dropDuplicates(["partition", "offset"]).collect()
    assert len(got) == len(src)
    assert len({(r["key_schema_id"], r["value_schema_id"]) for r in got.values()}) == 1
    for r in src:
        items = r["lineItems"]
        array = (avro_long(len(items)) + b"".join(avro_string(i["sku"]) + avro_long(i["quantity"]) for i in items) + b"\x00"
                 if items else b"\x00")
        g = got[(r["partition"], r["offset"])]
        assert bytes(g["key_body"]) == avro_string(str(r["orderId"]))
        assert bytes(g["value_body"]) == avro_long(r["orderId"]) + avro_string(r["storeId"]) + avro_string(r["userId"]) + array
