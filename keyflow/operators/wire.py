"""Wire schemas of the live entities: typed views, validation, exact prices.

The schema catalog (``type``, ``title``, ``schema`` JSON text) is turned into
a field spec with Spark itself: each property's declared kind (string, int32,
bytes decimal, variable-scale decimal price) and its ``connect.index``.  The
spec has one small row per entity type and is broadcast to the records, so
validation runs inside each record with array functions and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyflow.functions import decimals
from keyflow.functions import json as js

STRING, INT32, BYTES, PRICE = "string", "int32", "bytes", "price"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def field_specs(schemas: DataFrame) -> DataFrame:
    """One row per (type, field): declared kind, connect.index and, of decimals,
    precision and scale."""
    props = schemas.select("type", F.from_json("schema", "struct<properties: map<string,string>>").alias("s")) \
        .select("type", F.explode("s.properties").alias("field", "prop"))
    kind = (
        F.when(F.col("prop").contains("variable.scale.decimal"), F.lit(PRICE))
        .when(F.col("prop").contains('"int32"'), F.lit(INT32))
        .when(F.col("prop").contains('"bytes"'), F.lit(BYTES))
        .otherwise(F.lit(STRING))
    )
    index = F.get_json_object("prop", "$['connect.index']").cast("int")
    number = lambda name: F.regexp_extract("prop", rf'"{name}"\s*:\s*"(\d+)"', 1).try_cast("int")
    return props.select("type", "field", kind.alias("kind"), index.alias("index"),
                        number(r"connect\.decimal\.precision").alias("precision"), number("scale").alias("scale"))


def type_specs(schemas: DataFrame) -> DataFrame:
    """One row per type with a map from field to declared kind."""
    return field_specs(schemas).groupBy("type").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "kind"))).alias("spec"))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def bytes_ok(v: Column, max_digits: int = 9) -> Column:
    """A base64 string whose two's-complement unscaled value has at most max_digits digits."""
    text = F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))
    unscaled = decimals.unscaled_from_base64(text)
    return unscaled.isNotNull() & (F.abs(unscaled) < F.lit(10**max_digits).cast("decimal(38,0)"))


def price_ok(v: Column) -> Column:
    scale_t = F.schema_of_variant(F.variant_get(v, "$.scale", "variant"))
    value = F.variant_get(v, "$.value", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return (_vtype(v).startswith("OBJECT") & (scale_t == "BIGINT")
            & decimals.unscaled_from_base64(text).isNotNull())


def member_ok(kind: Column, v: Column) -> Column:
    t = _vtype(v)
    is_null = t == "VOID"
    int32 = (t == "BIGINT") & F.try_variant_get(v, "$", "bigint").between(INT32_MIN, INT32_MAX)
    return is_null | (
        F.when(kind == STRING, t == "STRING")
        .when(kind == INT32, F.coalesce(int32, F.lit(False)))
        .when(kind == BYTES, F.coalesce(bytes_ok(v), F.lit(False)))
        .when(kind == PRICE, F.coalesce(price_ok(v), F.lit(False)))
        .otherwise(F.lit(True))
    )


def violations(parsed: Column, spec: Column) -> Column:
    """Sorted violation codes of one object against its field spec: ``id_null``
    for a null id, ``type:<field>`` for a declared member of the wrong type.
    Absent members and undeclared members are legal."""
    entries = F.map_entries(F.try_variant_get(parsed, "$", "map<string,variant>"))

    def code(e: Column) -> Column:
        kind = F.element_at(spec, e["key"])
        t = _vtype(e["value"])
        id_code = F.when(t == "VOID", F.lit("id_null")).when(t != "STRING", F.lit("type:id"))
        other = F.when(kind.isNotNull() & ~member_ok(kind, e["value"]), F.concat(F.lit("type:"), e["key"]))
        return F.when(e["key"] == "id", id_code).otherwise(other)

    codes = F.filter(F.transform(entries, code), lambda c: c.isNotNull())
    return F.array_sort(codes)


def typed_columns(parsed: Column, schemas: DataFrame, entity: str) -> list[Column]:
    """The members that an entity's schema declares, in ``connect.index`` order:
    strings kept exactly, 32-bit integers, base64 decimals of the declared
    precision and scale, exact prices.  A member of another kind is null."""
    declared = field_specs(schemas).filter(F.col("type") == entity).groupBy("field") \
        .agg(F.min(F.struct("index", "kind", "precision", "scale")).alias("spec")).select("field", "spec.*")

    # One row per declared field of one entity.
    fields = declared.orderBy("index", "field").collect()
    return [exact_price(parsed, f["field"]).alias(f["field"]) if f["kind"] == PRICE else typed(parsed, f).alias(f["field"]) for f in fields]


def typed(parsed: Column, spec: Row) -> Column:
    """A member as its declaration (``field``, ``kind``, ``precision``, ``scale``) types it."""
    name = spec["field"]
    if spec["kind"] == INT32:
        number = js.integer_member(parsed, name, allow_text=False)
        return F.when(number.between(INT32_MIN, INT32_MAX), number.cast("int"))
    if spec["kind"] == BYTES:
        # As many bytes as the largest number of that precision takes, with its sign.
        most = (10 ** spec["precision"]).bit_length() // 8 + 1
        return decimals.fixed_scale_decimal(js.string_member(parsed, name), spec["precision"], spec["scale"], max_bytes=most)
    return wire_price(parsed, name) if spec["kind"] == PRICE else js.string_member(parsed, name)


def columns_of_all(parsed: Column, entity: Column, schemas: DataFrame) -> list[Column]:
    """One column for each member name that any schema declares, filled where
    the record's own entity declares it."""
    alike = field_specs(schemas).groupBy("field", "kind", "precision", "scale").agg(F.collect_set("type").alias("types"), F.min("index").alias("index"))
    columns: dict[str, list[Column]] = {}
    for spec in alike.orderBy("index", "field", "kind").collect():  # at most one row per declared field
        columns.setdefault(spec["field"], []).append(F.when(entity.isin(spec["types"]), typed(parsed, spec)))
    return [F.coalesce(*choices).alias(name) for name, choices in columns.items()]


def wire_price(parsed: Column, name: str) -> Column:
    """A price as it was sent: integer scale and the bytes of the unscaled value."""
    obj = js.member(parsed, name)
    scale = js.integer_member(obj, "scale", allow_text=False)
    value = decimals.binary_from_base64(js.string_member(obj, "value"))
    return F.when(scale.between(INT32_MIN, INT32_MAX) & (F.octet_length(value) > 0), F.struct(scale.cast("int").alias("scale"), value.alias("value")))


def exact_price(parsed: Column, name: str = "price") -> Column:
    """A price as an exact decimal(38,10): an object of integer scale and
    base64 unscaled value, or a plain JSON number; null otherwise."""
    t = js.member_type(parsed, name)
    obj = js.member(parsed, name)
    scale_t = F.schema_of_variant(F.variant_get(obj, "$.scale", "variant"))
    value_t = F.schema_of_variant(F.variant_get(obj, "$.value", "variant"))
    scale = F.try_variant_get(obj, "$.scale", "int")
    unscaled = decimals.unscaled_from_base64(F.try_variant_get(obj, "$.value", "string"))
    from_object = F.when(t.startswith("OBJECT") & (scale_t == "BIGINT") & (value_t == "STRING"),
                         decimals.scaled(unscaled, scale))
    from_number = F.when(js.is_number_type(t), F.try_variant_get(parsed, js.path(name), "decimal(38,10)"))
    return F.when(t.startswith("OBJECT"), from_object).otherwise(from_number)
