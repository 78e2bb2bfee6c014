"""Jobs over the retail order topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import orders as ops
from keyflow.session import new_work_path, read_table
from keyflow.sources import avro
from keyflow.streaming.jobs import order_pricing

ORDER_TOPIC = "shop-orders"

STORE_DAILY_ORDERS_SQL = """
-- Orders, line items and units per store and UTC day, over distinct records.
WITH r AS (SELECT DISTINCT partition, "offset", "timestamp", storeId, lineItems FROM order_records)
SELECT storeId, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day,
       COUNT(*) AS orders,
       CAST(SUM(len(lineItems)) AS BIGINT) AS items,
       CAST(SUM(COALESCE(list_sum([i.quantity FOR i IN lineItems]), 0)) AS BIGINT) AS units
FROM r GROUP BY 1, 2
"""

PURCHASE_ORDERS_SQL = """
-- Priced purchase orders, one per distinct record; positions count from 0.
WITH r AS (SELECT DISTINCT partition, "offset", key, orderId, storeId, userId, lineItems FROM order_records)
SELECT partition, "offset", key, orderId, storeId, userId,
  list_transform(lineItems, lambda it, i: {
    'sku': it.sku, 'quantity': it.quantity,
    'price': CAST((orderId * 7919 + (i - 1) * 104729 + CAST(it.sku AS BIGINT) * 31) % 10000 AS DOUBLE) / 100.0::DOUBLE,
    'retailPrice': floor(CAST((orderId * 7919 + (i - 1) * 104729 + CAST(it.sku AS BIGINT) * 31) % 10000 AS DOUBLE)
                         / 100.0::DOUBLE * 1.10::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE}) AS lineItems
FROM r
"""

SKU_SALES_TOTALS_SQL = """
-- Units, distinct orders and retail value per SKU over priced orders.
WITH r AS (SELECT DISTINCT partition, "offset", orderId, lineItems FROM order_records),
items AS (SELECT orderId, u.it AS it, u.pos AS pos
          FROM r, LATERAL (SELECT unnest(lineItems) AS it, generate_subscripts(lineItems, 1) - 1 AS pos) u)
SELECT it.sku AS sku, CAST(SUM(it.quantity) AS BIGINT) AS units, COUNT(DISTINCT orderId) AS orders,
       SUM(it.quantity * floor(CAST((orderId * 7919 + pos * 104729 + CAST(it.sku AS BIGINT) * 31) % 10000 AS DOUBLE)
           / 100.0::DOUBLE * 1.10::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE) AS retail_value
FROM items GROUP BY 1
"""

ORDER_ENRICHMENT_WINDOW_JOIN_SQL = """
-- Every pair of a distinct order and a distinct enrichment with equal orderId in
-- the same UTC day, priced, with the enrichment appended to userId.
WITH o AS (SELECT DISTINCT partition, "offset", "timestamp", orderId, storeId, userId, lineItems FROM order_records),
e AS (SELECT DISTINCT partition, "offset", "timestamp", orderId, enriched FROM order_enrichments)
SELECT o.partition AS order_partition, o."offset" AS order_offset, e.partition AS enrich_partition,
       e."offset" AS enrich_offset, date_trunc('day', o."timestamp" AT TIME ZONE 'UTC') AS window_start,
       o.orderId, o.storeId, o.userId || '_' || e.enriched AS userId,
  list_transform(o.lineItems, lambda it, i: {
    'sku': it.sku, 'quantity': it.quantity,
    'price': CAST((o.orderId * 7919 + (i - 1) * 104729 + CAST(it.sku AS BIGINT) * 31) % 10000 AS DOUBLE) / 100.0::DOUBLE,
    'retailPrice': floor(CAST((o.orderId * 7919 + (i - 1) * 104729 + CAST(it.sku AS BIGINT) * 31) % 10000 AS DOUBLE)
                         / 100.0::DOUBLE * 1.10::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE}) AS lineItems
FROM o JOIN e ON o.orderId = e.orderId
 AND date_trunc('day', o."timestamp" AT TIME ZONE 'UTC') = date_trunc('day', e."timestamp" AT TIME ZONE 'UTC')
"""

ORDER_REKEY_SQL = """
-- The key rebuilt from the value's orderId and cast to text.
SELECT partition, "offset", CAST(orderId AS VARCHAR) AS key_orderId, orderId, storeId, userId FROM order_records
"""


def order_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_records")


def purchase_orders(spark: SparkSession, base: str) -> DataFrame:
    """Priced purchase orders, one per distinct order record."""
    return ops.price_orders(ops.distinct_orders(order_records(spark, base)))


def order_pricing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Purchase orders as the pricing stream writes them: the order topic is
    read as a stream from its earliest record into a fresh sink below the
    shared work folder, which is returned when the stream has caught up."""
    work = new_work_path(spark, "order-pricing")
    order_pricing(spark, base, f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(purchase_orders(spark, base).schema).parquet(f"{work}/orders")


def order_enrichment_window_join(spark: SparkSession, base: str, size: str = "1 day") -> DataFrame:
    orders = ops.distinct_orders(order_records(spark, base))
    enrich = read_table(spark, base, "order_enrichments")
    enrich = enrich.select("partition", "offset", "timestamp", "orderId", "enriched").distinct()
    return ops.window_join(orders, enrich, size)


def sku_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    return ops.sku_totals(purchase_orders(spark, base))


def store_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.store_daily(ops.distinct_orders(order_records(spark, base)))


REKEY_STEPS = (ops.ValueToKey(["orderId"]), ops.CastKey({"orderId": "string"}, schema_name="OrderKey"))


def order_rekey_transform(spark: SparkSession, base: str) -> DataFrame:
    """The order source's record transforms in listed order, per record (repeats kept)."""
    frame = order_records(spark, base).select(
        "partition", "offset", F.struct("orderId", "storeId", "userId").alias("value"))
    keyed = ops.transform_chain(frame, REKEY_STEPS)
    return keyed.select("partition", "offset", F.col("key.orderId").alias("key_orderId"),
                        "value.orderId", "value.storeId", "value.userId")


def json_publish_purchase_orders(spark: SparkSession, base: str) -> DataFrame:
    return ops.to_json_records(purchase_orders(spark, base))


def avro_order_publish(spark: SparkSession, base: str, registry: avro.SchemaRegistry | None = None) -> DataFrame:
    orders = ops.distinct_orders(order_records(spark, base))
    return avro.publish_orders(orders, ORDER_TOPIC, registry or avro.SchemaRegistry())
