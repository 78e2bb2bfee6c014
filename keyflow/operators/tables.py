"""Analytical tables fed by the live entity topics.

Each table has dimensions, metrics and time columns.  Ingestion conforms a
topic's JSON objects to the table: members are read by declared kind, absent
or wrongly typed members become the table's null default (``"null"`` for
text, 0 for metrics, negative infinity for double dimensions), every row gets
``count = 1`` and ``timestamp``, the record time in epoch milliseconds.
Tables are append-only: re-sent versions of an entity are rows of their own.

The catalog is plain data; one template drives all nine tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import decimals
from keyflow.functions import json as js
from keyflow.functions.rows import select_where
from keyflow.functions.time import utc_day
from keyflow.sources.topics import distinct_records, epoch_millis, of_topic

TOPIC_PREFIX = "live-"
NULL_TEXT = "null"

# Member kinds and how each conforms.
STRING = "string"  # JSON string kept exactly, else "null"
INTEGER = "integer"  # JSON integer or integer text, else 0
DOUBLE = "double"  # JSON number, else -infinity
PRICE = "price"  # decimal object {scale, value} or JSON number, else 0.0

_SPARK_TYPE = {STRING: T.StringType(), INTEGER: T.LongType(), DOUBLE: T.DoubleType(), PRICE: T.DoubleType()}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    role: str  # dimension, metric or time


@dataclass(frozen=True)
class TableSpec:
    name: str
    plural: str
    fields: tuple[Field, ...]

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.plural

    def columns(self, role: str) -> list[str]:
        return [f.name for f in self.fields if f.role == role]


def _dims(*names: str) -> tuple[Field, ...]:
    return tuple(Field(n, STRING, "dimension") for n in names)


CATALOG: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("customer", "customers", _dims("id", "type", "gender", "fname", "mname", "lname", "fullname", "suffix", "title")
                  + (Field("birthdt", STRING, "time"), Field("joindt", STRING, "time"))),
        TableSpec("address", "addresses", _dims("id", "customerid", "formatcode", "type", "line1", "line2", "citynm", "state",
                                                "zip5", "zip4", "countrycd")
                  + (Field("latitude", DOUBLE, "dimension"), Field("longitude", DOUBLE, "dimension"))),
        TableSpec("email", "emails", _dims("id", "customerid", "email")),
        TableSpec("phone", "phones", _dims("id", "customerid", "phonetypecd", "primaryind", "timezone", "extnbr")),
        TableSpec("artist", "artists", _dims("id", "name", "genre")),
        TableSpec("venue", "venues", _dims("id", "artistid") + (Field("maxcapacity", INTEGER, "metric"), Field("eventdate", STRING, "time"))),
        TableSpec("concert", "events", _dims("id", "artistid", "venueid")
                  + (Field("capacity", INTEGER, "metric"), Field("eventdate", STRING, "time"))),
        TableSpec("ticket", "tickets", _dims("id", "customerid", "eventid") + (Field("price", PRICE, "metric"),)),
        TableSpec("play", "streams", _dims("id", "customerid", "artistid") + (Field("streamtime", STRING, "time"),)),
    ]
}


def price_value(parsed: Column, name: str) -> Column:
    """A price member as a double: {scale, value} object decoded exactly, a
    JSON number taken as is, null otherwise."""
    t = js.member_type(parsed, name)
    obj = js.member(parsed, name)
    scale_t = F.schema_of_variant(F.variant_get(obj, "$.scale", "variant"))
    value_t = F.schema_of_variant(F.variant_get(obj, "$.value", "variant"))
    scale = F.try_variant_get(obj, "$.scale", "int")
    unscaled = decimals.unscaled_from_base64(F.try_variant_get(obj, "$.value", "string"))
    from_object = F.when(t.startswith("OBJECT") & (scale_t == "BIGINT") & (value_t == "STRING"),
                         decimals.as_double(unscaled, scale))
    return F.coalesce(from_object, js.number_member(parsed, name))


def conform(parsed: Column, field: Field) -> Column:
    if field.kind == STRING:
        c = js.string_member(parsed, field.name, NULL_TEXT)
    elif field.kind == INTEGER:
        c = F.coalesce(js.integer_member(parsed, field.name), F.lit(0).cast("bigint"))
    elif field.kind == DOUBLE:
        c = F.coalesce(js.number_member(parsed, field.name), F.lit(float("-inf")))
    elif field.kind == PRICE:
        c = F.coalesce(price_value(parsed, field.name), F.lit(0.0))
    else:
        raise ValueError(f"unknown member kind {field.kind}")
    return c.alias(field.name)


def with_doc(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records (of one topic, when given) with the parsed value as variant ``doc``."""
    if topic is not None:
        records = of_topic(records, topic)
    return records.select("topic", "partition", "offset", "timestamp", "key", "value", js.parse("value").alias("doc"))


def object_rows(records: DataFrame, topic: str | None, *cols: Column, distinct: bool = True) -> DataFrame:
    """``cols`` of every record whose value is one well-formed JSON object.

    ``cols`` may read the frame columns and the parsed value ``doc``; the value
    is parsed once.  Copies of a message are removed after the projection, so
    the dedup shuffle carries only the projected columns, which must keep the
    record identity (partition and offset, plus topic across topics).  Streams
    that already dropped copies by record identity pass ``distinct=False``."""
    parsed = with_doc(records, topic)
    rows = select_where(parsed, js.is_object(F.col("value"), F.col("doc")), *cols)
    if not distinct:
        return rows
    return distinct_records(rows, 0 if records.isStreaming else parsed.count())


def ingest(records: DataFrame, spec: TableSpec, distinct: bool = True, computed: dict[str, Column] | None = None) -> DataFrame:
    """Append-only rows of one analytical table from its topic.

    ``computed`` names further metrics with an expression each, over the whole
    parsed record ``doc`` and its frame columns; one without a value is 0."""
    doc = F.col("doc")
    return object_rows(
        records,
        spec.topic,
        F.col("partition"),
        F.col("offset"),
        *[conform(doc, f) for f in spec.fields],
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in (computed or {"count": F.lit(1)}).items()],
        epoch_millis(F.col("timestamp")).alias("timestamp"),
        distinct=distinct,
    )


def ingest_all(records: DataFrame, catalog: dict[str, TableSpec] | None = None) -> DataFrame:
    """Rows of every table of the catalog from one pass over the log: the
    table is chosen by topic inside a single projection, so the log is read
    and parsed once whatever the number of tables."""
    catalog = catalog or CATALOG
    doc = F.col("doc")
    topic = F.col("topic")
    table = F.lit(None).cast("string")
    row = F.lit(None).cast("string")
    for spec in catalog.values():
        hit = topic == F.lit(spec.topic)
        conformed = F.struct(*[conform(doc, f) for f in spec.fields], F.lit(1).alias("count"),
                             epoch_millis(F.col("timestamp")).alias("timestamp"))
        table = F.when(hit, F.lit(spec.name)).otherwise(table)
        row = F.when(hit, F.to_json(conformed, {"ignoreNullFields": "false"})).otherwise(row)
    wanted = records.filter(topic.isin([s.topic for s in catalog.values()]))
    parsed = with_doc(wanted)
    rows = select_where(parsed, js.is_object(F.col("value"), doc), table.alias("table"), F.col("partition"),
                        F.col("offset"), F.col("timestamp"), row.alias("row"))
    return distinct_records(rows)


def roles(spec: TableSpec) -> dict[str, str]:
    out = {f.name: f.role for f in spec.fields}
    out.update({"count": "metric", "timestamp": "time", "partition": "source", "offset": "source"})
    return out


def with_roles(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Record each column's role (dimension, metric, time) in its schema metadata."""
    r = roles(spec)
    return df.select(*[F.col(c).alias(c, metadata={"role": r.get(c, "derived"), "table": spec.name}) for c in df.columns])


def write_table(df: DataFrame, spec: TableSpec, path: str, segment_by_day: bool = True, mode: str = "append") -> None:
    """Write table rows as Parquet with column roles kept in the file schema;
    daily segments become partition folders so time filters prune them."""
    out = with_roles(df, spec)
    writer = out
    if segment_by_day:
        writer = out.withColumn("segment_day", utc_day(F.timestamp_millis(F.col("timestamp"))))
        writer.write.mode(mode).partitionBy("segment_day").parquet(path)
    else:
        writer.write.mode(mode).parquet(path)


def read_roles(df: DataFrame) -> dict[str, str]:
    """Column roles stored with a table."""
    return {f.name: f.metadata.get("role", "") for f in df.schema.fields}
