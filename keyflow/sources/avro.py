"""Registry-framed Avro messages for typed order records.

A framed message is the byte 0, the 4-byte big-endian schema id, then the
Avro binary body.  Schemas are registered under ``<topic>-key`` and
``<topic>-value``.

Encoding is written with Column expressions (zig-zag varints, length-prefixed
UTF-8 strings, one array block then 0), so publishing stays inside the JVM.
Decoding is sequential over variable-length fields, which Spark's built-in
functions cannot express without the Avro package, so it runs as an
Arrow-batched pandas UDF: a small decoder applied per message, with Spark
distributing the messages.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro schemas of the order topic: key and value records.
ORDER_KEY_SCHEMA = {"type": "record", "name": "OrderKey", "fields": [{"name": "orderId", "type": "string"}]}
ORDER_VALUE_SCHEMA = {
    "type": "record",
    "name": "Order",
    "fields": [
        {"name": "orderId", "type": "long"},
        {"name": "storeId", "type": "string"},
        {"name": "userId", "type": "string"},
        {"name": "lineItems", "type": {"type": "array", "items": {
            "type": "record", "name": "LineItem",
            "fields": [{"name": "sku", "type": "string"}, {"name": "quantity", "type": "int"}]}}},
    ],
}


class SchemaRegistry:
    """Subjects to schema ids.  Registering the same schema under a subject
    again returns its id; ids are assigned in registration order from 1.
    With a path the registry is a small JSON file, so reruns reuse ids."""

    def __init__(self, path: str | None = None):
        self.path = path
        self.entries: list[dict] = []
        if path and os.path.exists(path):
            with open(path) as fh:
                self.entries = json.load(fh)

    def register(self, subject: str, schema: dict) -> int:
        text = json.dumps(schema, sort_keys=True)
        for e in self.entries:
            if e["subject"] == subject and e["schema"] == text:
                return e["id"]
        for e in self.entries:
            if e["schema"] == text:
                new_id = e["id"]
                break
        else:
            new_id = 1 + max((e["id"] for e in self.entries), default=0)
        self.entries.append({"subject": subject, "id": new_id, "schema": text})
        if self.path:
            with open(self.path, "w") as fh:
                json.dump(self.entries, fh)
        return new_id

    def as_dataframe(self, spark) -> DataFrame:
        rows = [(e["subject"], e["id"], e["schema"]) for e in self.entries]
        return spark.createDataFrame(rows, "subject string, id int, schema string")


# ---- encoding (Column expressions) ----

_VARINT_BYTES = 10


def varint_zigzag(n: Column) -> Column:
    """Avro long/int: zig-zag then little-endian base-128 varint, as binary."""
    v = n.cast("bigint")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))
    more = [F.shiftrightunsigned(z, 7 * (i + 1)) != 0 for i in range(_VARINT_BYTES - 1)]
    parts = []
    for i in range(_VARINT_BYTES):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(0x7F))
        cont = more[i] if i < _VARINT_BYTES - 1 else F.lit(False)
        byte = F.when(cont, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        present = F.lit(True) if i == 0 else more[i - 1]
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def avro_string(s: Column) -> Column:
    utf8 = F.encode(s, "UTF-8")
    return F.concat(varint_zigzag(F.octet_length(utf8)), utf8)


def encode_order_key(key: Column) -> Column:
    return avro_string(key)


def encode_order_value(order_id: Column, store_id: Column, user_id: Column, items: Column) -> Column:
    item_hex = F.transform(items, lambda it: F.hex(F.concat(avro_string(it["sku"]), varint_zigzag(it["quantity"]))))
    block = F.concat(varint_zigzag(F.size(items)), F.unhex(F.array_join(item_hex, "")), F.unhex(F.lit("00")))
    array_bytes = F.when(F.size(items) == 0, F.unhex(F.lit("00"))).otherwise(block)
    return F.concat(varint_zigzag(order_id), avro_string(store_id), avro_string(user_id), array_bytes)


def frame(schema_id: Column, body: Column) -> Column:
    """Byte 0, the 4-byte big-endian schema id, then the body."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id.cast("bigint")), 8, "0")), body)


def publish_orders(orders: DataFrame, topic: str, registry: SchemaRegistry) -> DataFrame:
    """Typed orders as Avro key and value bodies with their schema ids; the
    input record time is not forwarded."""
    key_id = registry.register(f"{topic}-key", ORDER_KEY_SCHEMA)
    value_id = registry.register(f"{topic}-value", ORDER_VALUE_SCHEMA)
    return orders.select(
        "partition", "offset",
        F.lit(key_id).alias("key_schema_id"), F.lit(value_id).alias("value_schema_id"),
        encode_order_key(F.col("key")).alias("key_body"),
        encode_order_value(F.col("orderId"), F.col("storeId"), F.col("userId"), F.col("lineItems")).alias("value_body"),
    )


def framed_messages(published: DataFrame) -> DataFrame:
    """Messages as a topic carries them: framed key and framed value."""
    return published.select("partition", "offset",
                            frame(F.col("key_schema_id"), F.col("key_body")).alias("key"),
                            frame(F.col("value_schema_id"), F.col("value_body")).alias("value"))


# ---- decoding ----


def split_frame(message: Column) -> tuple[Column, Column, Column]:
    """(magic byte as int, schema id, body) of a framed message."""
    magic = F.conv(F.hex(F.substring(message, 1, 1)), 16, 10).cast("int")
    schema_id = F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("bigint").cast("int")
    body = F.substring(message, 6, 2147483647)
    return magic, schema_id, body


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def _read(schema, buf: bytes, pos: int):
    t = schema["type"] if isinstance(schema, dict) else schema
    if t in ("long", "int"):
        return _read_long(buf, pos)
    if t == "string":
        n, pos = _read_long(buf, pos)
        return buf[pos : pos + n].decode("utf-8"), pos + n
    if t == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = _read(f["type"], buf, pos)
        return out, pos
    if t == "array":
        items = []
        while True:
            count, pos = _read_long(buf, pos)
            if count == 0:
                return items, pos
            if count < 0:
                count = -count
                _, pos = _read_long(buf, pos)
            for _ in range(count):
                item, pos = _read(schema["items"], buf, pos)
                items.append(item)
    raise ValueError(f"unsupported Avro type {t}")


def decode_body(schema_text: str, body: bytes):
    """Decode one Avro body; None when it does not match the schema exactly."""
    try:
        value, end = _read(json.loads(schema_text), body, 0)
    except (IndexError, ValueError, UnicodeDecodeError):
        return None
    return value if end == len(body) else None


ORDER_VALUE_TYPE = T.StructType([
    T.StructField("orderId", T.LongType()),
    T.StructField("storeId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("lineItems", T.ArrayType(T.StructType([T.StructField("sku", T.StringType()),
                                                          T.StructField("quantity", T.IntegerType())]))),
])


@F.pandas_udf(ORDER_VALUE_TYPE)
def _decode_order_values(schemas: pd.Series, bodies: pd.Series) -> pd.DataFrame:
    rows = [decode_body(s, bytes(b)) if s is not None and b is not None else None for s, b in zip(schemas, bodies)]
    return pd.DataFrame({
        "orderId": [r["orderId"] if r else None for r in rows],
        "storeId": [r["storeId"] if r else None for r in rows],
        "userId": [r["userId"] if r else None for r in rows],
        "lineItems": [r["lineItems"] if r else None for r in rows],
    })


@F.pandas_udf(T.StringType())
def _decode_order_keys(schemas: pd.Series, bodies: pd.Series) -> pd.Series:
    out = []
    for s, b in zip(schemas, bodies):
        r = decode_body(s, bytes(b)) if s is not None and b is not None else None
        out.append(r["orderId"] if r else None)
    return pd.Series(out, dtype=object)


def ingest_orders(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Framed key and value messages back to typed rows, each body decoded
    with the schema its frame names.  A bad magic byte or unknown id gives
    error ``bad_frame`` and null fields.  The registry is one row per schema
    id, a small catalog, and is broadcast."""
    reg = F.broadcast(registry.select(F.col("id").alias("_sid"), F.col("schema").alias("_schema")))
    km, kid, kbody = split_frame(F.col("key"))
    vm, vid, vbody = split_frame(F.col("value"))
    parts = messages.select("partition", "offset", km.alias("km"), kid.alias("kid"), kbody.alias("kbody"),
                            vm.alias("vm"), vid.alias("vid"), vbody.alias("vbody"))
    with_k = parts.join(reg.withColumnRenamed("_sid", "kid").withColumnRenamed("_schema", "kschema"), "kid", "left")
    with_v = with_k.join(reg.withColumnRenamed("_sid", "vid").withColumnRenamed("_schema", "vschema"), "vid", "left")
    ok = (F.col("km") == 0) & (F.col("vm") == 0) & F.col("kschema").isNotNull() & F.col("vschema").isNotNull()
    decoded = with_v.select(
        "partition", "offset", ok.alias("ok"),
        F.when(ok, _decode_order_keys(F.col("kschema"), F.col("kbody"))).alias("key"),
        F.when(ok, _decode_order_values(F.col("vschema"), F.col("vbody"))).alias("v"),
    )
    return decoded.select(
        "partition", "offset", "key", "v.orderId", "v.storeId", "v.userId", "v.lineItems",
        F.when(~F.col("ok") | F.col("v").isNull(), F.lit("bad_frame")).alias("error"),
    )
