"""Column functions over JSON record values.

Every record value is text.  A value is *well formed* when it holds exactly
one JSON value (RFC 8259) with only JSON white space around it and no member
name repeated inside any object; empty text is malformed.

Spark's ``try_parse_json`` rejects bad syntax, empty text and repeated names,
but stops reading after the first value.  So the text is parsed as the first of
two array elements, the second being its own hash: whatever follows the value
would move or hide the hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string token, written with possessive loops so that long strings do
# not recurse in the Java regex engine.
_STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def parse(value: Column | str) -> Column:
    """Parse JSON text to a variant; null unless the text is well formed.

    The parsed pair is bound to a lambda's name, so it is computed once."""
    value = _col(value)
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    only = lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant"))
    return F.transform(F.array(pair), only)[0]


def well_formed(value: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON value with no repeated names; never null."""
    return (parse(value) if parsed is None else parsed).isNotNull()


def first_char(value: Column | str) -> Column:
    return F.substring(F.regexp_replace(_col(value), r"^[ \t\r\n]+", ""), 1, 1)


def is_object(value: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is one well-formed JSON object."""
    value = _col(value)
    return well_formed(value, parsed) & (first_char(value) == F.lit("{"))


def kind_of_valid(value: Column | str) -> Column:
    """object, array, string, number, boolean or null, read from the first
    character of text already known to be well formed."""
    c = first_char(value)
    return (
        F.when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )


def kind(value: Column | str, parsed: Column | None = None) -> Column:
    """object, array, string, number, boolean or null for well-formed text, else null."""
    value = _col(value)
    return F.when(well_formed(value, parsed), kind_of_valid(value))


def compact(value: Column | str) -> Column:
    """Re-serialize JSON text compactly: white space outside strings removed,
    member order, escapes and number spelling kept."""
    return F.regexp_replace(_col(value), "(" + _STRING_TOKEN + r")|[ \t\r\n]++", "$1")


def path(name: str) -> str:
    """Variant path of a top-level member, quoted so any name is safe."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def member(parsed: Column, name: str) -> Column:
    """A top-level member as a variant; null when absent."""
    return F.variant_get(parsed, path(name), "variant")


def member_type(parsed: Column, name: str) -> Column:
    """Variant type name of a member: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(member(parsed, name))


def string_member(parsed: Column, name: str, default: str | None = None) -> Column:
    """The member when it is a JSON string, else the default."""
    text = F.when(member_type(parsed, name) == "STRING", F.try_variant_get(parsed, path(name), "string"))
    return text if default is None else F.coalesce(text, F.lit(default))


def integer_member(parsed: Column, name: str, allow_text: bool = True) -> Column:
    """A JSON integer member as bigint; with allow_text also a string of an
    optional minus sign and digits.  Null otherwise."""
    t = member_type(parsed, name)
    as_int = F.when(t == "BIGINT", F.try_variant_get(parsed, path(name), "bigint"))
    if not allow_text:
        return as_int
    text = F.when(t == "STRING", F.try_variant_get(parsed, path(name), "string"))
    from_text = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(as_int, from_text)


def is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def number_member(parsed: Column, name: str) -> Column:
    """A JSON number member as a double, else null."""
    return F.when(is_number_type(member_type(parsed, name)), F.try_variant_get(parsed, path(name), "double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
