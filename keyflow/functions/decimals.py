"""Exact decimals sent as base64 two's-complement unscaled integers.

The wire form of a decimal is the big-endian two's-complement bytes of its
unscaled integer, base64 encoded; the scale is either fixed by the schema
(venue coordinates, scale 6) or sent beside it (ticket prices).  Decoding folds
the bytes into a ``decimal(38,0)`` inside the JVM, the first byte signed, so
every value of up to 38 digits is exact and no 64-bit ``conv`` overflow can occur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSCALED = "decimal(38,0)"
#: No integer of 38 digits needs more bytes.
MAX_BYTES = 16


#: Whole groups of four base64 characters, the last one padded if need be.
BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
#: First bytes (as hex) that only repeat the sign of the next one.
SIGN_BYTES = r"\A(?:(?:00(?=[0-7]))+|(?:FF(?=[89A-F]))+)"


def binary_from_base64(b64: Column) -> Column:
    """The bytes of strict base64 text, else null."""
    return F.when(b64.rlike(BASE64), F.try_to_binary(b64, F.lit("base64")))


def unscaled_from_base64(b64: Column) -> Column:
    """Unscaled integer of a base64 two's-complement value; null when the text
    is not valid base64, is empty or has more than 38 digits."""
    hexed = F.regexp_replace(F.hex(binary_from_base64(b64)), SIGN_BYTES, "")
    n = (F.length(hexed) / 2).cast("int")

    def byte_at(i: Column) -> Column:
        return F.conv(F.substring(hexed, i * 2 - 1, 2), 16, 10).cast("int")

    def extended(acc: Column, byte: Column) -> Column:
        """acc * 256 + byte, null beyond 38 digits; a negative one is built from above, so that no step is larger than the result."""
        up = F.when(acc < 0, 1).otherwise(0)
        return F.try_add(F.try_multiply(acc + up, F.lit(256)), byte - 256 * up).cast(_UNSCALED)

    first = byte_at(F.lit(1))
    signed_first = F.when(first >= 128, first - 256).otherwise(first).cast(_UNSCALED)
    folded = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        signed_first,
        lambda acc, i: F.when(i <= n, extended(acc, byte_at(i))).otherwise(acc),
    )
    return F.when((n >= 1) & (n <= MAX_BYTES), folded)


def scaled(unscaled: Column, scale: Column | int, target: str = "decimal(38,10)") -> Column:
    """unscaled / 10^scale as an exact decimal of the target type (null if it does not fit)."""
    scale_col = F.lit(scale) if isinstance(scale, int) else scale
    text = F.concat(unscaled.cast("string"), F.lit("E"), (-scale_col).cast("string"))
    return text.try_cast(target)


def fixed_scale_decimal(b64: Column, precision: int, scale: int, max_bytes: int) -> Column:
    """A fixed-precision wire decimal such as venue coordinates, decimal(9,6):
    null when longer than max_bytes or beyond the precision."""
    raw_len = F.octet_length(binary_from_base64(b64))
    unscaled = unscaled_from_base64(b64)
    limit = 10**precision
    ok = (raw_len <= max_bytes) & (F.abs(unscaled) < F.lit(limit).cast(_UNSCALED))
    return F.when(ok, scaled(unscaled, scale, f"decimal({precision},{scale})"))


def as_double(unscaled: Column, scale: Column | int) -> Column:
    """unscaled / 10^scale as a double: one correctly rounded division."""
    scale_col = F.lit(scale) if isinstance(scale, int) else scale
    return unscaled.cast("double") / F.pow(F.lit(10.0), scale_col.cast("double"))
