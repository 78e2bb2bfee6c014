"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles' hashes gives two signature values, its
minimum and its maximum.  Documents whose signatures agree in a band meet
there; links are then confirmed on their full shingle sets, and linked
documents form groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import blocks, stored, utf8
from keyflow.llm.words import SPACED, hash_words, mix, shingles

#: 48 bands of 7 values: two sets with a similarity of 0.8 miss each other in
#: all bands once in 80,000 times, with 0.85 once in 10 million.
BANDS, ROWS = 48, 7
PERMUTATIONS = BANDS * ROWS // 2
#: Up to so many documents of a band are compared in pairs.
SMALL_BAND = 32
#: In larger bands, so many documents meet so many others in one task.
PACK, BLOCK = 500, 1000


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    found, at = shingles(*hash_words(texts, SPACED), width)
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        ordered = np.sort(found[a:b])
        sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if b > a else ordered)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band hashes for each non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    firsts = np.cumsum([0, *map(len, sets)])[:-1]
    draw = np.random.default_rng(1)
    factors = draw.integers(1 << 31, size=PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(1 << 32, size=PERMUTATIONS, dtype=np.uint32)
    extremes = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = values * factors[k] + shifts[k]
        extremes[k] = np.minimum.reduceat(permuted, firsts)
        extremes[PERMUTATIONS + k] = np.maximum.reduceat(permuted, firsts)
    bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(sets), 1)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + extremes[row::ROWS])
    return bands.T


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def shingled(df: DataFrame, text: str, id: str, width: int) -> DataFrame:
    """``id``, number of shingles, ``set`` (a digest: equal for equal sets,
    null for an empty one) and ``bands`` of every row."""
    id_type = df.schema[id].dataType.simpleString()

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_sets(utf8(batch, "text"), width)
            full = [s for s in sets if len(s)]
            bands = signatures(full).view(np.int64) if full else np.zeros((0, BANDS), np.int64)
            ends = np.cumsum([0] + [BANDS * (len(s) > 0) for s in sets])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))], ["id", "n_shingles", "set", "bands"])

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"id {id_type}, n_shingles long, set binary, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is linked with, directly or
    not) for every node of the links ``a``-``b``."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        moved = labels.join(near, "node").join(hop, "label").select("node", F.least("label", "near", "far").alias("new"), "label")
        moved = stored(moved, "labels")
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            return labels


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose full shingle sets have at least ``percent``
    % of their union in common.  ``texts`` has the text of each ``set``."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            for part in blocks([batch], "text_b"):
                keep = []
                known: dict[bytes, np.ndarray] = {}
                for side in "ab":
                    fresh = {k: t for k, t in zip(part.column(side).to_pylist(), utf8(part, f"text_{side}"), strict=True) if k not in known}
                    known |= zip(fresh, shingle_sets(list(fresh.values()), width), strict=True)
                for a, b in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), strict=True):
                    common = len(np.intersect1d(known[a], known[b], assume_unique=True))
                    keep.append(100 * common >= percent * (len(known[a]) + len(known[b]) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("set").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def blockwise(bands: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links in bands between documents outside the ``main`` label and all others.

    The former are dealt into packs, all documents of the band into blocks,
    and every pack meets every block in a task of bounded size."""
    def compare(group: pa.Table) -> pa.Table:
        names = group.column("set").to_pylist()
        sets = shingle_sets([t.encode() for t in group.column("text").to_pylist()], width)
        asks = np.array(group.column("asks").to_pylist())
        asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        sizes = np.array([len(sets[i]) for i in asking])
        tokens = np.concatenate([sets[i] for i in asking]) if len(asking) else np.zeros(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], np.repeat(np.arange(len(asking)), sizes)[order]
        pairs = []
        for i in others if len(asking) else []:
            low, high = np.searchsorted(tokens, sets[i]), np.searchsorted(tokens, sets[i], "right")
            counts = high - low
            places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owners[places], minlength=len(asking))
            pairs += [(names[asking[k]], names[i]) for k in np.flatnonzero(100 * common >= percent * (sizes + len(sets[i]) - common)) if names[asking[k]] != names[i]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    outside = F.col("label") != F.col("main")
    dealt = bands.groupBy("band").agg((1 + F.floor(F.count_if(outside) / PACK)).alias("packs"), (1 + F.floor(F.count("*") / BLOCK)).alias("blocks"))
    rows = bands.join(dealt, "band")
    place = lambda n: F.pmod(F.xxhash64("set"), F.col(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = rows.where(outside).select("band", "set", F.lit(True).alias("asks"), place("packs").alias("pack"), all_of("blocks").alias("block"))
    others = rows.select("band", "set", F.lit(False).alias("asks"), all_of("packs").alias("pack"), place("blocks").alias("block"))
    return asking.union(others).join(texts, "set").groupBy("band", "pack", "block").applyInArrow(compare, "a binary, b binary")


def near_duplicates(df: DataFrame, text: str = "text", id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``df``: ``id``, ``n_shingles``, ``group`` (equal for
    documents linked directly or through others), ``component_id`` (the
    smallest id in the group) and ``kept`` (the id is that smallest one).

    A document's shingles are its distinct runs of ``width`` words, of any
    characters but white space, A-Z in lower case; a shorter text counts as
    one.  Texts without words, or null, have no group and are kept.  Ids may
    repeat: all rows with the smallest id are marked as kept.  Null ids count
    as larger than others; in a group with only null ids every row is kept.
    """
    rows = stored(shingled(df, text, id, width), "signatures")
    sets = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    entries = sets.select("set", "n", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    meeting = stored(entries.join(shared, "band"), "bands")

    # The text of every set that meets another, from one of its documents.
    found = rows.join(meeting.select("set"), "set", "left_semi").groupBy("set").agg(F.min("id").alias("id"))
    named = df.select(F.col(id).alias("id"), F.col(text).alias("text")).alias("t").join(found.alias("f"), F.expr("t.id <=> f.id"), "left_semi")
    texts = stored(with_set(named, width).join(found.select("set"), "set", "left_semi").dropDuplicates(["set"]), "texts")

    centre = meeting.groupBy("set").agg(F.sum("members").alias("weight"))
    bands = meeting.drop("members").join(centre, "set")
    alike = lambda pairs: pairs.where(100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")).select("a", F.col("set").alias("b"))

    # In each band, the document that meets most others is compared with all of them.
    hubs = bands.groupBy("band").agg(F.max(F.struct("weight", "set", "n")).alias("hub")).selectExpr("band", "hub.set as a", "hub.n as n_a")
    links = stored(confirmed(alike(bands.join(hubs, "band").where("set != a")).distinct(), texts, width, percent), "links")
    bands = bands.join(hubs, "band").where("set != a").drop("a", "n_a")
    # Bands whose documents are not all linked by then: pairs not linked yet
    # are compared too, one by one in small bands, blockwise in large ones.
    labels = components(links)
    bands = bands.join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    sizes = bands.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band")
    mixed = sizes.agg(F.sum("n").alias("members"), F.count("*").alias("labels"), F.max_by("label", F.struct("n", "label")).alias("main")).where("labels > 1").drop("labels")
    bands = stored(bands.drop("members").join(mixed, "band"), "bands")
    small = bands.where(F.col("members") <= SMALL_BAND)
    every = alike(small.join(small.selectExpr("band", "set as a", "n as n_a", "label as label_a"), "band").where("label < label_a")).distinct()
    large = blockwise(bands.where(F.col("members") > SMALL_BAND), texts, width, percent)
    links = stored(links.union(confirmed(every, texts, width, percent)).union(large), "links")
    labels = components(links)

    # Groups are settled among sets, of which each has one row whatever its
    # copies; all documents are then joined once, with a stored table, so that
    # a set with many copies can be split.
    groups = sets.select("set", "id").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("label", "set"))
    smallest = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    groups = stored(groups.join(smallest, "group").select("set", "group", "component_id"), "groups")
    rows = rows.drop("bands").join(groups, "set", "left")
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select(F.col("id").alias(id), "n_shingles", "group", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def with_set(df: DataFrame, width: int) -> DataFrame:
    """``text`` and the digest of its ``set`` of shingles."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = [digest(s) if len(s) else None for s in shingle_sets(utf8(batch, "text"), width)]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column("text")], ["set", "text"])

    return df.select("text").mapInArrow(add, "set binary, text string")
