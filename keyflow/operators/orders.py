"""Retail order operators: pricing, enrichment window join, record transforms.

Orders are typed record frames (``orderId``, ``storeId``, ``userId``,
``lineItems``).  Pricing works inside each row (``transform`` over the item
array), so it adds no exchange to a plan and runs unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.pricing import price_line_items
from keyflow.functions.time import utc_day
from keyflow.sources.topics import anchored, distinct_records

ORDER_FIELDS = ["orderId", "storeId", "userId", "lineItems"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    return distinct_records(orders.select("partition", "offset", "timestamp", "key", *ORDER_FIELDS))


def price_orders(orders: DataFrame) -> DataFrame:
    """Purchase orders: key and ids unchanged, each item priced in place; the
    record time is not carried over."""
    return orders.select(
        "partition", "offset", "key", "orderId", "storeId", "userId",
        price_line_items(F.col("orderId"), F.col("lineItems")).alias("lineItems"),
    )


def window_join(orders: DataFrame, enrichments: DataFrame, size: str = "1 day") -> DataFrame:
    """Pairs of an order and an enrichment with equal orderId whose record
    times fall in the same tumbling window; unmatched rows give nothing.  The
    result is a priced purchase order whose userId carries the enrichment.

    The whole window is a join key: it carries the watermark, by which a
    stream frees the rows of windows that are over."""
    o = orders.select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "orderId", "storeId", "userId", "lineItems", F.window("timestamp", size).alias("window"),
    )
    e = enrichments.select(
        F.col("partition").alias("enrich_partition"), F.col("offset").alias("enrich_offset"),
        "orderId", "enriched", F.window("timestamp", size).alias("window"),
    )
    pairs = o.join(e, ["orderId", "window"])
    return pairs.select(
        "order_partition", "order_offset", "enrich_partition", "enrich_offset",
        F.col("window.start").alias("window_start"), "orderId", "storeId",
        enrich_user_id(F.col("userId"), F.col("enriched")).alias("userId"),
        price_line_items(F.col("orderId"), F.col("lineItems")).alias("lineItems"),
    )


def enrich_user_id(user_id: Column, enriched: Column) -> Column:
    return F.concat(user_id, F.lit("_"), enriched)


def sku_totals(priced: DataFrame) -> DataFrame:
    """Units, distinct orders and retail value per SKU over priced orders."""
    items = priced.select("orderId", F.explode("lineItems").alias("item")).select(
        "orderId", F.col("item.sku").alias("sku"), F.col("item.quantity").alias("quantity"),
        F.col("item.retailPrice").alias("retailPrice"),
    )
    return items.groupBy("sku").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("orderId").alias("orders"),
        F.sum(F.col("quantity") * F.col("retailPrice")).alias("retail_value"),
    )


def store_daily(orders: DataFrame) -> DataFrame:
    """Orders, line items and units per store and UTC day of the record time."""
    units = F.aggregate("lineItems", F.lit(0).cast("bigint"), lambda acc, it: acc + it["quantity"].cast("bigint"))
    return (
        orders.select("storeId", utc_day(F.col("timestamp")).alias("day"), F.size("lineItems").alias("n_items"), units.alias("n_units"))
        .groupBy("storeId", "day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("n_items").cast("bigint").alias("items"),
             F.sum("n_units").cast("bigint").alias("units"))
    )


def to_json_records(priced: DataFrame) -> DataFrame:
    """Purchase orders as JSON text values, null fields written as null; a
    null row stays a null value."""
    value = F.struct("orderId", "storeId", "userId", "lineItems")
    text = F.to_json(value, {"ignoreNullFields": "false"})
    all_null = F.col("orderId").isNull() & F.col("storeId").isNull() & F.col("userId").isNull() & F.col("lineItems").isNull()
    return priced.select("partition", "offset", "key", F.when(all_null, F.lit(None).cast("string")).otherwise(text).alias("value"))


# Record transforms, applied in the listed order.


@dataclass(frozen=True)
class ValueToKey:
    """The key becomes a record of the named value fields."""

    fields: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.struct(*[F.col("value")[f].alias(f) for f in self.fields]))


@dataclass(frozen=True)
class CastKey:
    """Cast key fields to new types; the key schema name is metadata only."""

    casts: dict[str, str]
    schema_name: str | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        key = F.col("key")
        for name, typ in self.casts.items():
            key = key.withField(name, F.col("key")[name].cast(typ))
        meta = {"schema_name": self.schema_name} if self.schema_name else {}
        return df.withColumn("key", key.alias("key", metadata=meta))


@dataclass(frozen=True)
class InsertTimestamp:
    """Copy the record time into a value field."""

    field: str

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumn("value", F.col("value").withField(self.field, F.col("timestamp")))


@dataclass(frozen=True)
class ConvertTimestamp:
    """Convert a value field to a timestamp: text by a pattern (whole text
    must match), numbers as epoch milliseconds; unparseable values become null."""

    field: str
    pattern: str = "yyyy-MM-dd HH:mm:ss"

    def __call__(self, df: DataFrame) -> DataFrame:
        src = F.col("value")[self.field]
        dtype = df.schema["value"].dataType[self.field].dataType
        if isinstance(dtype, T.StringType):
            converted = F.try_to_timestamp(src, F.lit(self.pattern))
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            converted = F.timestamp_millis(src.cast("bigint"))
        else:
            converted = src.cast("timestamp")
        return df.withColumn("value", F.col("value").withField(self.field, converted))


@dataclass(frozen=True)
class RegexRoute:
    """Rename the topic by a pattern, only when the whole name matches."""

    regex: str
    replacement: str

    def __call__(self, df: DataFrame) -> DataFrame:
        full = anchored(self.regex)
        return df.withColumn("topic", F.when(F.col("topic").rlike(full), F.regexp_replace("topic", full, self.replacement))
                             .otherwise(F.col("topic")))


def transform_chain(df: DataFrame, steps: Sequence) -> DataFrame:
    """Apply record transforms in the order listed."""
    for step in steps:
        df = df.transform(step)
    return df


def nest_order_frame(orders: DataFrame) -> DataFrame:
    """An order frame in the source's nested shape: key and value records."""
    return orders.select(
        "topic", "partition", "offset", "timestamp",
        F.struct(F.col("key").alias("orderId")).alias("key"),
        F.struct(*ORDER_FIELDS).alias("value"),
    )


def flatten(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named by their path joined
    with the delimiter; arrays stay whole.  A name collision is an error."""

    def leaves(dtype: T.StructType, prefix: list[str]) -> list[tuple[list[str], Column]]:
        out = []
        for f in dtype.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, T.StructType):
                out.extend(leaves(f.dataType, path))
            else:
                c = F.col(path[0])
                for part in path[1:]:
                    c = c[part]
                out.append((path, c))
        return out

    cols = leaves(df.schema, [])
    names = [delimiter.join(p) for p, _ in cols]
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"flattening gives the column name {n!r} twice")
        seen.add(n)
    return df.select(*[c.alias(n) for (_, c), n in zip(cols, names)])
