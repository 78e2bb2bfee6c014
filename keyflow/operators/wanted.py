"""The nearest offers among those that suit each person.

People have several homes and want several kinds of offer; an offer's distance
is that from the person's nearest home.  Kinds with few offers are met offer by
offer.  A kind with very many may be wanted by nearly everybody, so its offers
are never joined with all who want it: cubes of space that hold homes are split,
with the cubes that hold offers, until each cube of homes has a short list of
offers that can be among the nearest, whoever lives there.  A person with very
many homes and wants is searched in the same way, as a crowd of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.geo import chord_km
from keyflow.operators.geo import _SLACK_KM, AXES, OCTREE_LEVELS, OCTREE_ROOT_KM
from keyflow.session import cut_lineage

#: Levels that a cube is split by at once.
LEVEL_STEP = 2
#: Distances that a home may be measured for at once, so the work stays in
#: proportion to the input.
DISTANCES_PER_ROW = 64


def _cube(level: int) -> Column:
    """The cube of a level that holds the position x, y, z; level 0 is one cube."""
    side = OCTREE_ROOT_KM / 2**level
    return F.struct(*[(F.floor(F.col(a) / side) if level else F.lit(0)).cast("long").alias(a) for a in AXES])


def _distances(level: int) -> tuple[Column, Column]:
    """Least and greatest distance between positions of the cubes home_cube and offer_cube."""
    side = OCTREE_ROOT_KM / 2**level
    steps = [F.abs(F.col("home_cube")[a] - F.col("offer_cube")[a]) for a in AXES]
    length = lambda parts: F.sqrt(sum((F.pow(p * F.lit(side), F.lit(2.0)) for p in parts), F.lit(0.0)))
    return length([F.greatest(s - 1, F.lit(0)) for s in steps]), length([s + 1 for s in steps])


def nearest_in_crowds(homes: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """For every home, the ``k`` nearest offers of its crowd: owner, offer, distance_km.

    ``homes`` has crowd, owner, x, y, z; ``offers`` has crowd, offer, x, y, z.
    Equal distances go to the smaller ``offer``.

    A cube with n offers whose farthest point is r away proves n offers within
    r.  So each round bounds the k-th distance for every cube of homes, and
    keeps only the cubes of offers that reach within it."""
    level, found = 0, []
    around = homes.select("crowd", _cube(0).alias("home_cube"), _cube(0).alias("offer_cube")).distinct()
    cube = Window.partitionBy("crowd", "home_cube")
    while level < OCTREE_LEVELS and not around.isEmpty():
        above, level = _cube(level), level + LEVEL_STEP
        housed = homes.select("crowd", above.alias("home_cube"), _cube(level).alias("home_below")).distinct()
        offered = offers.groupBy("crowd", above.alias("offer_cube"), _cube(level).alias("offer_below")).agg(F.count("*").alias("offers"))
        split = around.join(offered, ["crowd", "offer_cube"]).join(housed, ["crowd", "home_cube"])
        split = split.select("crowd", F.col("home_below").alias("home_cube"), F.col("offer_below").alias("offer_cube"), "offers")
        near, far = _distances(level)
        split = split.withColumns({"near": near, "far": far}).withColumn("held", F.sum("offers").over(cube.orderBy("far", "offer_cube")))
        split = split.withColumn("bound", F.min(F.when(F.col("held") >= k, F.col("far"))).over(cube))
        near_enough = F.col("bound").isNull() | (F.col("near") <= F.col("bound") + F.lit(_SLACK_KM))  # no bound: fewer than k offers
        split = cut_lineage(split.where(near_enough).select("crowd", "home_cube", "offer_cube", F.sum("offers").over(cube).alias("left")))

        short = F.col("left") <= (DISTANCES_PER_ROW if level < OCTREE_LEVELS else 2**62)
        here = offers.select("crowd", _cube(level).alias("offer_cube"), F.struct("offer", *AXES).alias("at"))
        lists = split.where(short).join(here, ["crowd", "offer_cube"]).groupBy("crowd", "home_cube").agg(F.collect_list("at").alias("offers"))
        measured = F.transform("offers", lambda o: F.struct(chord_km(*map(F.col, AXES), *(o[a] for a in AXES)).alias("distance_km"), o["offer"].alias("offer")))
        nearest = homes.withColumn("home_cube", _cube(level)).join(lists, ["crowd", "home_cube"])
        found.append(nearest.select("owner", F.inline(F.slice(F.array_sort(measured), 1, k))))
        around = split.where(~short).select("crowd", "home_cube", "offer_cube")
    empty = homes.join(offers, "crowd").where("false").select("owner", F.lit(0.0).alias("distance_km"), "offer")
    return reduce(DataFrame.unionByName, found, empty).select("owner", "offer", "distance_km")


def nearest_wanted(homes: DataFrame, wants: DataFrame, offers: DataFrame, k: int, order: list[str]) -> DataFrame:
    """For every ``owner``, the ``k`` nearest offers of a ``kind`` they want:
    owner, rank (from 1), the columns of ``offers`` but its position, and
    distance_km.

    ``homes`` has owner, x, y, z; ``wants`` has owner, kind; ``offers`` has
    kind, x, y, z and more columns.  Equal distances rank by the columns
    ``order``, which must tell offers apart.  Repeated homes and wants count
    once; rows with a null owner, kind or position are left out.

    At one position only the first k offers of a kind can be among the
    nearest, so the others are left out at once.  Offers are numbered in
    ``order``, and only numbers and positions meet the people."""
    homes = cut_lineage(homes.select("owner", *AXES).na.drop().distinct())
    here = Window.partitionBy("kind", *AXES).orderBy(*order)
    offers = offers.na.drop(subset=["kind", *AXES]).withColumn("_nth", F.row_number().over(here)).where(F.col("_nth") <= k).drop("_nth")
    offers = cut_lineage(offers.orderBy(*order).withColumn("_offer", F.monotonically_increasing_id()))
    spots = offers.select("kind", F.col("_offer").alias("offer"), *AXES)
    kinds = spots.groupBy("kind").agg(F.count("*").alias("offers"))
    housed = homes.groupBy("owner").agg(F.count("*").alias("homes"))
    wants = cut_lineage(wants.select("owner", "kind").na.drop().join(kinds, "kind").join(housed, "owner").distinct())

    crowded = F.col("offers") > DISTANCES_PER_ROW
    few = wants.where(~crowded)
    many = few.groupBy("owner", "homes").agg(F.sum("offers").alias("offers"))
    many = cut_lineage(many.where(F.col("homes") * F.col("offers") > DISTANCES_PER_ROW * (F.col("homes") + F.col("offers"))).select("owner"))
    single = few.join(many, "owner", "left_anti").join(spots, "kind").select("owner", "offer", *AXES)
    from_homes = homes.select("owner", *[F.col(a).alias(f"home_{a}") for a in AXES])
    away = chord_km(*map(F.col, (*AXES, *(f"home_{a}" for a in AXES))))
    single = single.join(from_homes, "owner").groupBy("owner", "offer").agg(F.min(away).alias("distance_km"))

    of_kind, of_owner = F.concat(F.lit("kind "), "kind").alias("crowd"), F.concat(F.lit("owner "), "owner").alias("crowd")
    crowd_homes = wants.where(crowded).join(homes, "owner").select(of_kind, "owner", *AXES).unionByName(homes.join(many, "owner").select(of_owner, "owner", *AXES))
    crowd_offers = spots.join(kinds.where(crowded), "kind").select(of_kind, "offer", *AXES).unionByName(
        few.join(many, "owner", "left_semi").join(spots, "kind").select(of_owner, "offer", *AXES))
    shared = nearest_in_crowds(cut_lineage(crowd_homes), cut_lineage(crowd_offers), k).groupBy("owner", "offer").agg(F.min("distance_km").alias("distance_km"))

    best = Window.partitionBy("owner").orderBy("distance_km", "offer")
    first = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ranked = first(first(single).drop("rank").unionByName(first(shared).drop("rank")))
    return ranked.join(offers.withColumnRenamed("_offer", "offer"), "offer").select("owner", "rank", *[c for c in offers.columns if c not in (*AXES, "_offer")], "distance_km")
