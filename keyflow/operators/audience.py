"""Which items share their users: exact overlaps of user sets.

Two items that share a user make a row, so a user costs the square of their
items.  That is little for nearly everybody.  The few busiest users, who may
have used everything, make no rows: each item remembers which of them it has,
and what they add to an overlap is read from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import cut_lineage

#: Users with more items than this may count as busy, and how many of them do.
MANY_ITEMS, USERS_AT_ONCE = 4096, 10
#: A task counts about as many pairs of items as a square tile of this side has.
TILE_ITEMS = 1024
#: Parts that the partners of one item are dealt to, as some items have very many.
PARTS = 8


def first_partners(pairs: DataFrame, k: int, *within: str) -> DataFrame:
    """The ``k`` most similar partners of each item, ranked from 1; numbers of items are in the order of their names."""
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    order = Window.partitionBy("item_id", *within).orderBy(F.desc("similarity"), F.desc("shared"), "other_id")
    return pairs.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def only_busy(items: DataFrame, k: int, least: int) -> DataFrame:
    """Pairs of items that share ``least`` busy users or more, enough to hold
    the ``k`` most similar of those that share nobody else.

    Of the partners with the same number of busy users in common, those with
    fewest users are the most similar, so ``k`` of them besides the item itself
    will do.  Items differ only by which busy users they have, so these are
    found once for each such set, not for each item."""
    fewest = lambda *by: Window.partitionBy(*by).orderBy("other_n", "other_id")
    first = lambda df, *by: df.withColumn("nth", F.row_number().over(fewest(*by))).where(F.col("nth") <= k + 1).drop("nth")
    some = items.where(F.bit_count("busy") >= least)
    partners = first(some.select(F.col("busy").alias("other_busy"), F.col("n").alias("other_n"), F.col("id").alias("other_id")), "other_busy")
    shared = F.bit_count(F.col("busy").bitwiseAND(F.col("other_busy"))).cast("long")
    near = some.select("busy").distinct().crossJoin(partners).withColumn("shared", shared).where(F.col("shared") >= least)
    found = some.join(first(near, "busy", "shared"), "busy").where("id != other_id")
    return found.select(F.col("id").alias("item_id"), "other_id", (F.col("n") + F.col("other_n")).alias("sizes"), "shared")


def similar_items(uses: DataFrame, item: str, user: str, k: int = 10, least: int = 2, many: int = MANY_ITEMS) -> DataFrame:
    """For every item, the ``k`` others whose users overlap most with its own:
    item, rank (from 1), other, shared, similarity.

    ``shared`` is how many users both have, at least ``least``; ``similarity``
    that number as a share of those who have either.  Ties go to the greater
    ``shared``, then to the smaller name.  Repeated rows count once, rows with
    a null item or user not at all."""
    sets = cut_lineage(uses.select(F.col(item).alias("item"), F.col(user).alias("user")).na.drop().distinct())
    by_user = sets.groupBy("user").agg(F.count(F.lit(1)).alias("items"))
    busiest = by_user.where(F.col("items") > many).orderBy(F.desc("items"), "user").limit(USERS_AT_ONCE)
    busy = [row["user"] for row in busiest.collect()]  # at most USERS_AT_ONCE rows
    is_busy = F.col("user").isin(busy) if busy else F.lit(False)
    bit = reduce(lambda rest, i: F.when(F.col("user") == busy[i], 1 << i).otherwise(rest), range(len(busy)), F.lit(0))
    items = sets.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.sum(bit).alias("busy"))
    items = cut_lineage(items.orderBy("item").withColumn("id", F.monotonically_increasing_id()))

    others = sets.where(~is_busy).join(items, "item").select("user", "id", "n", "busy")
    others = cut_lineage(others)
    tiles = (by_user.where(~is_busy).agg(F.sum(F.col("items") * F.col("items"))).first()[0] or 0) // TILE_ITEMS**2 + 1
    partners = others.select("user", F.col("id").alias("other_id"), F.col("n").alias("other_n"), F.col("busy").alias("other_busy"))
    pairs = others.join(partners, "user").where("id != other_id").select(
        F.col("id").alias("item_id"), F.pmod("other_id", F.lit(PARTS)).alias("part"), "other_id", (F.col("n") + F.col("other_n")).alias("sizes"),
        F.bit_count(F.col("busy").bitwiseAND(F.col("other_busy"))).alias("busy"))
    counted = pairs.repartition(tiles, "item_id", "part").groupBy("item_id", "part", "other_id", "sizes", "busy").agg(F.count(F.lit(1)).alias("shared"))
    counted = counted.withColumn("shared", F.col("shared") + F.col("busy")).where(F.col("shared") >= least)
    near = first_partners(counted, k, "part").select("item_id", "other_id", "sizes", "shared").unionByName(only_busy(items, k, least))
    best = first_partners(near.groupBy("item_id", "other_id", "sizes").agg(F.max("shared").alias("shared")), k)
    name = lambda number, alias: items.select(F.col("id").alias(number), F.col("item").alias(alias))
    return best.join(name("item_id", "item"), "item_id").join(name("other_id", "other"), "other_id").select("item", "rank", "other", "shared", "similarity")


def recommended_items(uses: DataFrame, similar: DataFrame, item: str, user: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` items they haven't used that are most similar
    to those they have: user, rank (from 1), item and ``score``, the sum of the
    similarities, to nine decimals.  ``similar`` is what ``similar_items``
    gives; ties go to the smaller name."""
    sets = uses.select(F.col(user).alias("user"), F.col(item).alias("item")).na.drop().distinct()
    exact = F.col("similarity").cast("decimal(28,18)")
    high = F.floor(exact * 10**9).cast("long")
    near = similar.select("item", "other", high.alias("high"), ((exact * 10**9 - high) * 10**9).cast("long").alias("low"))
    found = sets.join(near, "item").select("user", F.col("other").alias("item"), "high", "low", F.lit(0).alias("used"))
    every = found.unionByName(sets.select("user", "item", F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(1).alias("used")))
    tasks = sets.count() * k // TILE_ITEMS**2 + 1
    sums = every.repartition(tasks, "user", "item").groupBy("user", "item").agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.max("used").alias("used"))
    # Whole numbers of billionths, and of billionths of these: half of one rounds up.
    score = F.col("high") + F.floor((F.col("low") + 5 * 10**8) / F.lit(10**9).cast("decimal(10,0)")).cast("long")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = sums.where("used = 0").select("user", "item", score.alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user", "rank", "item", (F.col("score").cast("decimal(19,0)") / F.lit(10**9).cast("decimal(10,0)")).cast("double").alias("score"))
