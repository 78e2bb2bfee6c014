"""Operators over analytical tables: pre-aggregates, rollups, segments,
profiles, postings and mergeable sketches.

Tables are the conformed rows of ``keyflow.operators.tables`` (dimensions,
metrics, ``count`` and ``timestamp`` in epoch milliseconds).  Every aggregate
here combines partially inside each task before its shuffle, so a hot
dimension value costs one partial row per task, not one task for all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.time import utc_day, utc_hour
from keyflow.session import cut_lineage

ROW_BLOCK = 1 << 16


def record_time(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def segment_day(ms: Column) -> Column:
    """The daily segment (UTC) of an epoch-millisecond timestamp."""
    return utc_day(F.timestamp_millis(ms))


def ordinals(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "ordinal",
             block: int = ROW_BLOCK) -> DataFrame:
    """0-based position of each row within its group, ordered by ``order``
    (unique within a group, last column integral).

    No task holds a whole group: rows are cut into blocks of the last order
    column, blocks are counted, a running sum over the (small) block table
    gives each block's first position, and rows are numbered inside blocks."""
    group, order = list(group), list(order)
    last = order[-1]
    blocked = df.withColumn("_blk", F.floor(F.col(last) / F.lit(block)).cast("bigint"))
    block_cols = [*order[:-1], "_blk"]
    counts = blocked.groupBy(*group, *block_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, *block_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*group, *block_cols).orderBy(*order)) - 1
    numbered = blocked.withColumn("_in", inside).join(starts, [*group, *block_cols])
    return numbered.withColumn(name, (F.col("_start") + F.col("_in")).cast("bigint")).drop("_blk", "_in", "_start")


# ---- pre-aggregates ----

def cube(df: DataFrame, dims: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Sums of metrics over every subset of dims (an all-values level for each
    dimension), with ``grouping_id`` telling an aggregated-away dimension
    (null) from a real value, plus a row count."""
    aggs = [F.sum(m).cast("bigint").alias(f"sum_{m}") for m in metrics]
    return df.cube(*dims).agg(*aggs, F.count(F.lit(1)).alias("records"), F.grouping_id().alias("gid"))


def capacity_cube(concert: DataFrame) -> DataFrame:
    """Summed capacity over (venueid, artistid) at four levels: 0 both kept,
    1 artistid only, 2 venueid only, 3 the grand total."""
    c = cube(concert, ["venueid", "artistid"], ["capacity"])
    level = F.when(F.col("gid") == 2, 1).when(F.col("gid") == 1, 2).otherwise(F.col("gid"))
    return c.select("venueid", "artistid", level.cast("int").alias("level"),
                    F.col("sum_capacity").alias("total_capacity"), "records")


CUBE_LEVEL_DIMS = {0: ("venueid", "artistid"), 1: ("artistid",), 2: ("venueid",), 3: ()}


def capacity_by(concert: DataFrame, cube_table: DataFrame | None, by: str, where: dict[str, str]) -> DataFrame:
    """Grouped capacity sum filtered by exact column values, answered from the
    coarsest level of the cube that keeps every column used; from the concert
    rows where no level does, or without a cube."""
    needed = {by, *where}
    levels = [lvl for lvl, dims in CUBE_LEVEL_DIMS.items() if needed <= set(dims)]
    if cube_table is not None and levels:
        level = min(levels, key=lambda lvl: len(CUBE_LEVEL_DIMS[lvl]))
        src, metric = cube_table.filter(F.col("level") == level), "total_capacity"
    else:
        src, metric = concert, "capacity"
    for col, value in where.items():
        src = src.filter(F.col(col) == F.lit(value))
    return src.groupBy(by).agg(F.sum(metric).cast("bigint").alias("total_capacity"))


def preaggregate_default(table: DataFrame, dims: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """The default pre-aggregate: of the dimension columns ``dims``, those that
    repeat (at most half as many distinct values as rows, by one approximate
    pass), then a row count and the sum of every metric at all their levels."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.approx_count_distinct(d).alias(d) for d in dims]).first().asDict()
    chosen = [d for d in dims if 2 * counts[d] <= counts["_rows"]]
    return cube(table, chosen, metrics).withColumn("dimensions", F.lit(",".join(chosen)))


def rollup_hourly(plays: DataFrame) -> DataFrame:
    """Merge plays with equal customer, artist and UTC hour by summing count."""
    hour = utc_hour(record_time(F.col("timestamp")))
    return plays.groupBy("customerid", "artistid", hour.alias("hour")).agg(F.sum("count").cast("bigint").alias("plays"))


def tumbling_counts(plays: DataFrame, size: str = "1 hour") -> DataFrame:
    w = F.window(record_time(F.col("timestamp")), size)
    return plays.groupBy(w.alias("w"), "artistid").agg(F.count(F.lit(1)).alias("plays")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "artistid", "plays")


def running_changes(daily: DataFrame, key: str, day: str, amount: str, total: str) -> DataFrame:
    """From amounts per key and day, the running total of each key on the days
    it changed, and on its first day even if that total is 0."""
    so_far = Window.partitionBy(key).orderBy(day)
    summed = daily.withColumns({"_n": F.row_number().over(so_far), total: F.sum(amount).over(so_far).cast("bigint")})
    return summed.filter((F.col("_n") == 1) | (F.col(amount) != 0)).select(day, key, total)


def top_per_day(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists of each day, ties at the cut kept; the rank
    window runs over one aggregated row per (day, artist)."""
    daily = plays.filter(F.col("artistid") != "null").groupBy(segment_day(F.col("timestamp")).alias("day"), "artistid") \
        .agg(F.count(F.lit(1)).alias("plays"))
    r = F.rank().over(Window.partitionBy("day").orderBy(F.col("plays").desc()))
    return daily.withColumn("rank", r.cast("int")).filter(F.col("rank") <= k)


def listeners(plays: DataFrame) -> DataFrame:
    p = plays.filter(F.col("artistid") != "null")
    return p.groupBy("artistid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("customerid") != "null", F.col("customerid"))).alias("listeners"),
    )


def approx_listeners(plays: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct listeners per artist from HyperLogLog sketches built per day
    and merged, so daily sketches can be stored and combined later."""
    p = plays.filter(F.col("customerid") != "null")
    daily = p.groupBy("artistid", segment_day(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg("customerid", lg_k).alias("sketch"))
    merged = daily.groupBy("artistid").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("artistid", F.hll_sketch_estimate("sketch").cast("double").alias("listeners_est"))


def daily_audience(plays: DataFrame, lg_k: int = 14) -> DataFrame:
    """A summary of each artist's listeners per day: theta sketches, which can
    be merged, intersected and subtracted later without the plays."""
    p = plays.filter((F.col("customerid") != "null") & (F.col("artistid") != "null"))
    return p.groupBy("artistid", segment_day(F.col("timestamp")).alias("day")).agg(F.theta_sketch_agg("customerid", lg_k).alias("sketch"))


def weekly_retention(daily: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated listeners of each artist and week (from Monday), how many of
    them were there the week before, and how many of that week's were lost,
    from daily summaries alone.  A week without plays follows a week with some,
    unless no artist was played any more."""
    monday = F.date_sub("day", F.weekday("day")).alias("week")
    weeks = daily.groupBy("artistid", monday).agg(F.theta_union_agg("sketch", lg_k).alias("now"))
    last = weeks.agg(F.max("week").alias("last"))
    before = weeks.select("artistid", F.date_add("week", 7).alias("week"), F.col("now").alias("before"))
    both = weeks.join(before, ["artistid", "week"], "full").join(F.broadcast(last), F.col("week") <= F.col("last"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    return both.select("artistid", "week", size("now").alias("listeners_est"), size(F.theta_intersection("now", "before")).alias("returning_est"),
                       size(F.coalesce(F.theta_difference("before", "now"), "before")).alias("lost_est"))


def approx_quantiles(prices: DataFrame, group: str, value: str, k: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile per group from KLL sketches built per
    day and merged; the exact row count beside them."""
    daily = prices.groupBy(group, "day").agg(F.expr(f"kll_sketch_agg_double(CAST({value} AS DOUBLE), {k})").alias("sketch"),
                                             F.count(F.lit(1)).alias("n"))
    merged = daily.groupBy(group).agg(F.expr("kll_merge_agg_double(sketch)").alias("sketch"),
                                      F.sum("n").cast("bigint").alias("tickets"))

    def q(p: float) -> Column:
        return F.expr(f"kll_sketch_get_quantile_double(sketch, {p})")

    return merged.select(group, "tickets", q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"))


def approx_histogram(rows: DataFrame, group: str, value: str, bins: int = 10, k: int = 200) -> DataFrame:
    """Per group, a histogram of an integer ``value`` over at most ``bins``
    equal-width bins shared by all groups, from the smallest to the largest
    value present, read from KLL sketches built per day and merged (so daily
    sketches can be stored and combined, and histograms of groups added).

    Bin i covers (lower, upper]; est_rows = rows * (rank(upper) - rank(lower)),
    where rank is the sketch's fraction of values at or below a bound, so the
    bins of a group add up to its rows.  Exact while a group holds at most k
    values; beyond that each rank is off by about 1.7 % of the rows at k = 200.
    The merged sketches (one row per group) are checkpointed; only the overall
    minimum and maximum reach the driver, to fix the bin edges."""
    v = F.col(value).cast("bigint")
    daily = rows.filter(v.isNotNull()).groupBy(group, "day").agg(
        F.expr(f"kll_sketch_agg_bigint(CAST({value} AS BIGINT), {k})").alias("sketch"),
        F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
    merged = cut_lineage(daily.groupBy(group).agg(F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"),
                                      F.sum("n").cast("bigint").alias("rows"), F.min("lo").alias("lo"),
                                      F.max("hi").alias("hi")))
    span = merged.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if span is None or span["lo"] is None:
        return merged.select(group, "rows", F.lit(0).alias("bin"), F.lit(0).cast("bigint").alias("lower"),
                             F.lit(0).cast("bigint").alias("upper"), F.lit(0.0).alias("est_rows")).limit(0)
    lo, hi = int(span["lo"]), int(span["hi"])
    width = hi - lo + 1
    count = min(bins, width)
    edges = [lo - 1 + -(-i * width // count) for i in range(count + 1)]
    bounds = F.array(*[F.lit(e).cast("bigint") for e in edges])
    ranks = F.expr(f"kll_sketch_get_rank_bigint(sketch, array({', '.join(f'CAST({e} AS BIGINT)' for e in edges)}))")
    framed = merged.select(group, "rows", bounds.alias("edges"), ranks.alias("ranks"))
    per_bin = framed.select(group, "rows", "edges", "ranks", F.posexplode(F.slice(F.col("edges"), 2, count)).alias("bin", "upper"))
    return per_bin.select(
        group, "rows", F.col("bin").cast("int").alias("bin"), F.col("edges")[F.col("bin")].alias("lower"), "upper",
        (F.col("rows") * (F.col("ranks")[F.col("bin") + 1] - F.col("ranks")[F.col("bin")])).alias("est_rows"))


# ---- segments ----

PROFILE_COLUMNS = (("id", "STRING"), ("customerid", "STRING"), ("artistid", "STRING"), ("streamtime", "STRING"),
                   ("count", "INT"), ("timestamp", "LONG"))
#: Values that a task counts at once, and offsets whose values are counted together first.
TASK_VALUES, PROFILE_BLOCK = 1 << 19, 1 << 13


def segment_profile(table: DataFrame, columns=PROFILE_COLUMNS, records: int = 0) -> DataFrame:
    """Per daily segment and column: type, rows, distinct values, defaulted
    nulls, minimum and maximum as text (strings by code point, numbers
    numerically).

    Columns are unpivoted, then aggregated in two steps: rows per distinct
    value (a hash aggregation that also folds repeated values inside each
    task, such as a hot artist), then per column over the distinct values,
    where the text minimum and maximum are taken from far fewer rows.

    Where the number of ``records`` is given, tasks grow in number with it, not
    in size.  Values are then counted per block of offsets first, so that one
    which all rows share is a single row per block."""
    tasks = records * len(columns) // TASK_VALUES + 1
    block = []
    if tasks > 1:
        block = ["partition", "block"]
        table = table.withColumn("block", F.floor(F.col("offset") / F.lit(PROFILE_BLOCK))).repartition(tasks, *block)
    entries = []
    for name, typ in columns:
        numeric = typ != "STRING"
        is_null = (F.col(name) == 0) if name == "count" else (F.col(name) == "null") if not numeric else F.lit(False)
        entries.append(F.struct(
            F.lit(name).alias("column"), F.lit(typ).alias("type"), F.col(name).cast("string").alias("text"),
            (F.col(name).cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("num"),
            is_null.alias("is_null"),
        ))
    long = table.select(*block, segment_day(F.col("timestamp")).alias("segment_day"), F.explode(F.array(*entries)).alias("e")) \
        .select(*block, "segment_day", "e.*")
    value = ["segment_day", "column", "type", "text"]
    values = long.groupBy(*block, *value).agg(
        F.count(F.lit(1)).alias("n"), F.min("num").alias("num"), F.max("is_null").alias("is_null"))
    if block:
        values = values.repartition(tasks, *value).groupBy(*value).agg(
            F.sum("n").alias("n"), F.min("num").alias("num"), F.max("is_null").alias("is_null"))
    agg = values.groupBy("segment_day", "column", "type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("cardinality"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("nulls"),
        F.min("text").alias("min_text"), F.max("text").alias("max_text"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"),
    )
    return agg.select(
        "segment_day", "column", "type", "rows", "cardinality", "nulls",
        F.coalesce(F.col("min_num").cast("string"), F.col("min_text")).alias("min"),
        F.coalesce(F.col("max_num").cast("string"), F.col("max_text")).alias("max"),
    )


def numbered_segment_rows(table: DataFrame, dim: str) -> DataFrame:
    """(segment_day, dim, row_id): rows numbered from 0 by (partition, offset)
    within each daily segment.  Numbering reads its input twice (block counts,
    then positions), so the narrow input is checkpointed once rather than
    ingested twice."""
    seg = cut_lineage(table.select(segment_day(F.col("timestamp")).alias("segment_day"), "partition", "offset", dim))
    return ordinals(seg, ["segment_day"], ["partition", "offset"], name="row_id").select("segment_day", dim, "row_id")


def inverted_index(table: DataFrame, dim: str) -> DataFrame:
    """Per daily segment and value of ``dim``, the ascending row numbers
    holding it; rows are numbered from 0 by (partition, offset) in each
    segment.  The lists of one segment partition its row numbers."""
    numbered = numbered_segment_rows(table, dim)
    return numbered.groupBy("segment_day", dim).agg(
        F.sort_array(F.collect_list(F.col("row_id").cast("int"))).alias("row_ids"))


CHUNK_ROWS = 32768


def chunked_postings(table: DataFrame, dim: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The postings of ``inverted_index`` cut at fixed row boundaries: per
    daily segment, value of ``dim`` and chunk of ``chunk_rows`` row numbers
    (starting at ``first_row``), the ascending row numbers holding the value.

    Concatenated in chunk order they are the full list, but no row holds
    more than ``chunk_rows`` numbers however many rows a hot value holds, and
    a chunk groups at most that many rows in one task.  Lists combine
    partially inside each task before the shuffle."""
    numbered = numbered_segment_rows(table, dim)
    chunk = F.floor(F.col("row_id") / F.lit(chunk_rows)).cast("bigint")
    chunks = numbered.groupBy("segment_day", dim, chunk.alias("chunk")).agg(
        F.sort_array(F.collect_list(F.col("row_id").cast("int"))).alias("row_ids"))
    return chunks.select("segment_day", dim, "chunk", (F.col("chunk") * chunk_rows).alias("first_row"), "row_ids")


def with_segments(table: DataFrame, rows_per_segment: int = 5000) -> DataFrame:
    """Number rows by offset within each partition and cut them into segments
    of ``rows_per_segment``.  The input is checkpointed once, since numbering
    reads it twice."""
    numbered = ordinals(cut_lineage(table), ["partition"], ["offset"], name="k")
    return numbered.withColumn("segment_seq", F.floor(F.col("k") / F.lit(rows_per_segment)).cast("int")).drop("k")
