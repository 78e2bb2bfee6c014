"""Benchmark passages in training text, found through a positional index.

The index is a table of postings: for every term of a block of documents, the
places where it stands.  Test windows are answered by intersecting postings,
moved by each term's offset, from the window's rarest term on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import blocks, stored, utf8
from keyflow.llm.words import ALNUM, hash_words

#: Free places between two documents of a block, so that no window spans both.
GAP = 1 << 10


def build_index(df: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Postings of every word: ``block``, ``term`` (its hash) and ``places``.
    Each block also has a row without term: the ``ids`` of its documents and
    the places where they begin, with the end of the last."""
    id_type = df.schema[id].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in blocks(batches, "text"):
            terms, at = hash_words(utf8(batch, "text"), ALNUM)
            docs = len(at) - 1
            begins = at + np.arange(docs + 1) * GAP
            places = np.arange(len(terms)) + np.repeat(np.arange(docs) * GAP, np.diff(at))
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            firsts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, np.int64)
            bounds = np.concatenate([firsts, [len(terms), len(terms) + docs + 1]])
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(firsts) + 1, number)),
                pa.concat_arrays([pa.array(terms[firsts].view(np.int64)), pa.nulls(1, pa.int64())]),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([places[order], begins]).astype(np.int32))),
                pa.concat_arrays([pa.nulls(len(firsts), pa.list_(ids.type)), pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), ids)]),
            ], ["block", "term", "places", "ids"])
            number += 1

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(index, f"block long, term long, places array<int>, ids array<{id_type}>"), "postings")


def documents(index: DataFrame) -> DataFrame:
    """The indexed documents: ``block``, ``doc`` (number in it), ``id`` and ``n_words``."""
    listed = index.where("term is null").select("block", "places", F.posexplode("ids").alias("doc", "id"))
    return listed.select("block", "doc", "id", (F.col("places")[F.col("doc") + 1] - F.col("places")[F.col("doc")] - GAP).cast("long").alias("n_words"))


def matches(index: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", window: int = 13, slop: int = 0, items_at_once: int = 20_000) -> DataFrame:
    """Where items' windows occur: ``block``, ``doc``, ``item`` (as text),
    ``first`` word and number of ``words`` covered.

    A window is ``window`` consecutive words of an item, or all of a shorter
    one.  With ``slop`` 0 windows match as exact phrases; else each word may
    stand up to ``slop`` places from where the phrase has it (proximity).
    Items are asked ``items_at_once`` at a time, each time of the whole
    index; items without words match nothing.
    """
    asked = items.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator()
    found = []
    while block := list(islice(asked, items_at_once)):
        found.append(_matches(index, [r[0] for r in block], [r[1].encode() for r in block], window, slop))
    if not found:
        found = [_matches(index, [], [], window, slop)]
    return reduce(DataFrame.union, found)


def _matches(index: DataFrame, names: list[str | None], texts: list[bytes], window: int, slop: int) -> DataFrame:
    terms, at = hash_words(texts, ALNUM)
    vocabulary, words = np.unique(terms, return_inverse=True)
    names = pa.array(names, pa.string())
    lengths = np.minimum(np.diff(at), window)
    starts = [np.arange(a, b - n + 1) for a, b, n in zip(at[:-1], at[1:], lengths, strict=True) if n]
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    owners = np.searchsorted(at, starts, "right") - 1
    sizes = lengths[owners]
    offsets = np.arange(window)
    asked = np.where(offsets < sizes[:, None], words[np.minimum(starts[:, None] + offsets, max(len(words) - 1, 0))] if len(words) else 0, -1)

    def search(group: pa.Table) -> pa.Table:
        places = group.column("places").combine_chunks()
        values, bounds = places.values.to_numpy(), places.offsets.to_numpy().astype(np.int64)
        known = group.column("term").to_pylist()
        directory = known.index(None)
        begins = values[bounds[directory]:bounds[directory + 1]]
        rows = np.full(len(vocabulary) + 1, -1)
        is_term = np.array([t is not None for t in known])
        rows[np.searchsorted(vocabulary, np.array([t or 0 for t in known], np.int64).view(np.uint64)[is_term])] = np.flatnonzero(is_term)
        counts = np.where(rows >= 0, np.diff(bounds)[rows], 0)
        counts[-1] = np.iinfo(np.int64).max  # beyond a short window's end
        hits = [np.zeros((3, 0), np.int64)]
        for w in np.flatnonzero((counts[asked] > 0).all(axis=1)):
            here = None
            for k in np.argsort(counts[asked[w]], kind="stable")[:sizes[w]]:
                row = rows[asked[w, k]]
                posting = values[bounds[row]:bounds[row + 1]].astype(np.int64) - k
                if here is None:
                    here = posting
                else:
                    near = np.searchsorted(posting, here - slop)
                    here = here[(near < len(posting)) & (posting[np.minimum(near, len(posting) - 1)] <= here + slop)]
                if not len(here):
                    break
            if len(here):
                hits.append(np.stack([here, np.full(len(here), owners[w]), np.full(len(here), sizes[w])]))
        place, owner, size = np.concatenate(hits, axis=1)
        order = np.lexsort((place, owner))
        place, owner, size = place[order], owner[order], size[order]
        doc = np.searchsorted(begins, place, "right") - 1
        fresh = np.ones(len(place), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + size[:-1])
        first = np.flatnonzero(fresh)
        last = np.concatenate([first[1:], [len(place)]])[:len(first)] - 1
        return pa.table({"block": pa.array(np.full(len(first), group.column("block")[0].as_py())), "doc": pa.array(doc[first], pa.int32()), "item": names.take(pa.array(owner[first])),
                         "first": pa.array(place[first] - begins[doc[first]], pa.int64()), "words": pa.array(place[last] + size[last] - place[first], pa.int64())})

    spark = index.sparkSession
    wanted = spark.createDataFrame(pa.table({"term": pa.array(vocabulary.view(np.int64))}))
    postings = index.where("term is null").unionByName(index.join(F.broadcast(wanted), "term", "left_semi")).select("block", "term", "places")
    return postings.groupBy("block").applyInArrow(search, "block long, doc int, item string, first long, words long")


def contamination(df: DataFrame, items: DataFrame, text: str = "text", id: str = "doc_id", item: str = "item_id", window: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids of the items found) and
    ``contaminated``: at least ``percent`` % of the words, and any, are hit.

    A null text has no words.  Repeated rows each have their own result.
    """
    index = build_index(df, text, id)
    hit = matches(index, items, item=item, window=window)
    covered = F.flatten(F.collect_list(F.expr("sequence(first, first + words - 1)")))
    by_doc = hit.groupBy("block", "doc").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    rows = documents(index).join(by_doc, ["block", "doc"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select(F.col("id").alias(id), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                       ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))
