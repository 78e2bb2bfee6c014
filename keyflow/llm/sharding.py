"""Sharding by histogram sort.

Boundaries between shards are found by counting the bytes below candidate
keys, round by round, on a narrow table of keys and sizes; then every row is
exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import stored

KEY_BITS = 63


def spread_key(content: Column, identity: Column) -> Column:
    """A key from 0 to 2^63 - 1 that sorts equal contents next to each other
    and still tells rows apart, so that a boundary can run through any group."""
    top = F.shiftrightunsigned(F.xxhash64(content), 1).bitwiseAND(~((1 << 24) - 1))
    return top.bitwiseOR(F.shiftrightunsigned(F.xxhash64(identity), 40))


def splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001, probe_bits: int = 9) -> list[int]:
    """The ``shards - 1`` keys where new shards begin, for a table of ``key``
    (0 to 2^63 - 1) and ``size``.

    Each round splits every range that still holds a wanted boundary at
    2^probe_bits evenly spaced keys and counts the exact bytes in between,
    until each boundary is within ``tolerance`` of a shard's bytes or its
    range is a single key.  At most shards * 2^probe_bits counts reach the
    driver in a round, whatever the table's size.
    """
    shift = KEY_BITS - probe_bits
    counts = {r["part"]: r["bytes"] for r in _histogram(sizes, shift).collect()}
    total = sum(counts.values())
    wanted = [total * i / shards for i in range(1, shards)]
    found: dict[float, int] = {}
    below = {None: 0}
    while True:
        open_parts = {}
        for parent, before in below.items():
            parts = sorted(p for p in counts if parent is None or p >> probe_bits == parent)
            for part in parts:
                after = before + counts[part]
                for goal in [w for w in wanted if w not in found and before <= w <= after]:
                    near, at = min((goal - before, part), (after - goal, part + 1))
                    if near <= tolerance * total / shards or shift == 0:
                        found[goal] = min(at << shift, (1 << KEY_BITS) - 1)
                    else:
                        open_parts[part] = before
                before = after
        if not open_parts:
            return [found.get(w, (1 << KEY_BITS) - 1) for w in wanted]
        step = min(probe_bits, shift)
        inside = F.shiftright("key", shift).isin(list(open_parts))
        shift -= step
        probe_bits, below = step, open_parts
        counts = {r["part"]: r["bytes"] for r in _histogram(sizes.where(inside), shift).collect()}


def _histogram(sizes: DataFrame, shift: int) -> DataFrame:
    return sizes.groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("bytes"))


def histogram_shards(df: DataFrame, shards: int, key: Column, size: Column, tolerance: float = 0.001, cell_bytes: int = 16 << 20) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in
    each shard): shards are ranges of ``key`` with nearly equal sums of ``size``.

    Rows travel in cells of about ``cell_bytes``, drawn by a hash of the key,
    so no task holds a whole shard; slots follow the key within a cell.  Rows
    with equal keys stay in one shard.  ``key`` must be a non-null long from 0
    to 2^63 - 1 and ``size`` a non-null number of bytes.  An empty table gives
    an empty result; columns named ``shard`` or ``slot`` are replaced.
    """
    narrow = stored(df.select(key.alias("key"), size.cast("long").alias("size")), "shard-sizes")
    begins = splitters(narrow, shards, tolerance)
    cells = 1 + (narrow.agg(F.sum("size")).first()[0] or 0) // (shards * cell_bytes)

    def placed(rows: DataFrame) -> DataFrame:
        shard = sum(((F.col("_key") >= b).cast("int") for b in begins), F.lit(0))
        return rows.withColumns({"shard": shard, "_cell": F.pmod(F.xxhash64("_key"), F.lit(cells))})

    offsets = placed(narrow.select(F.col("key").alias("_key"))).groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    offsets = offsets.selectExpr("shard", "_cell", "sum(_n) over (partition by shard order by _cell) - _n as _before")
    rows = placed(df.withColumn("_key", key))
    rows = rows.selectExpr("*", "row_number() over (partition by shard, _cell order by _key) - 1 as _place")
    return rows.join(offsets, ["shard", "_cell"]).withColumn("slot", F.col("_before") + F.col("_place")).drop("_key", "_cell", "_place", "_before")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of files per shard."""
    sharded.write.partitionBy("shard").parquet(path)
