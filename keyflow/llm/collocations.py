"""Phrases whose words stand together more often than chance explains.

Phrases are counted exactly, one word longer in each step.  A phrase of k words
is a pair of numbers, that of its first and that of its last k - 1 words, and is
counted only where both are frequent.  A pair has as many bits as the largest
number needs twice.
Each block of text counts its pairs in a counting quotient filter: a pair is
permuted by an invertible function, its high bits (the quotient) say where it
is kept, and only the low bits (the remainder) are stored, so nothing is lost
and equal pairs meet.  Filters are cut into ranges of quotients, and those of
all blocks are merged range by range.  A very common phrase is thus one entry
per block, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import blocks, stored
from keyflow.llm.words import mix, unmix

#: Words in a block of text, and how many words or phrases are merged at once.
BLOCK_WORDS, RANGE_WORDS = 1 << 20, 1 << 20
#: Bits of a quotient; all others of a pair are its remainder.
QUOTIENT_BITS = 16

#: ``A`` to ``Z`` become small letters, and what ends a piece a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


def numbered_words(df: DataFrame, text: str, lang: str) -> DataFrame:
    """Texts as numbers, in blocks: one row with the ``codes`` of a block's
    words (unsigned 32-bit, 0 between pieces), and one row per language and
    word of the block with its code and how often it occurs."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "lang", "word", "code", "n", "codes"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        block = TaskContext.get().partitionId() << 32

        def fresh() -> tuple[list[np.ndarray], dict[str, dict[bytes, int]]]:
            number = count(1).__next__
            return [], defaultdict(lambda: defaultdict(number, {b".": 0}))

        def written() -> Iterator[pa.RecordBatch]:
            codes = np.concatenate(parts)
            times = np.bincount(codes)
            for language, known in numbers.items():
                del known[b"."]
                own = np.fromiter(known.values(), np.int64, len(known))
                words = pa.array(list(known), pa.binary()).cast(pa.string())
                columns = [pa.array([v] * len(own), t) for v, t in ((block, types[0]), (language, types[1]))]
                yield pa.RecordBatch.from_arrays([*columns, words, pa.array(own), pa.array(times[own]), pa.nulls(len(own), pa.binary())], names)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([block, None, None, None, None, codes.astype(np.uint32).tobytes()], types, strict=True)], names)

        parts, numbers = fresh()
        size = 0
        for batch in blocks(batches, "text"):
            texts = defaultdict(list)
            for language, raw in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                texts[language].append(raw)
            for language, raws in texts.items():
                words = b" . ".join([*raws, b""]).translate(FOLDED).replace(b".", b" . ").split()
                parts.append(np.fromiter(map(numbers[language].__getitem__, words), np.int64, len(words)))
                size += len(words)
            if size >= BLOCK_WORDS:
                yield from written()
                parts, numbers = fresh()
                size, block = 0, block + 1
        if size:
            yield from written()

    source = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInArrow(encode, "block long, lang string, word string, code long, n long, codes binary")


def number_words(entries: DataFrame, least: int, ranges: int) -> DataFrame:
    """Words that occur ``least`` times or more in a language, and a number for
    each.  A row with a block lists the codes and numbers of those that occur
    there; a row without one is a word (id, lang, word, n)."""

    def numbered(group: pa.Table) -> pa.Table:
        langs, words = (group[name].combine_chunks().dictionary_encode() for name in ("lang", "word"))
        keys = langs.indices.to_numpy().astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        _, first, at = np.unique(keys, return_index=True, return_inverse=True)
        times = np.zeros(len(first), np.int64)
        np.add.at(times, at, group["n"].to_numpy())
        frequent = np.flatnonzero(times >= least)
        ids = np.zeros(len(first), np.uint32)
        ids[frequent] = np.arange(len(frequent)) * ranges + group["range"][0].as_py() + 1
        every = group.select(["lang", "word"]).take(first[frequent])
        found = pa.table({"id": ids[frequent].astype(np.int64), "lang": every["lang"], "word": every["word"], "n": times[frequent]})

        own, blocks_of, codes = ids[at], group["block"].to_numpy(), group["code"].to_numpy().astype(np.uint32)
        order = np.flatnonzero(own)
        order = order[np.argsort(blocks_of[order], kind="stable")]
        there, begins = np.unique(blocks_of[order], return_index=True)
        lists = {name: [part.tobytes() for part in np.split(column[order], begins[1:])][:len(there)] for name, column in (("codes", codes), ("ids", own))}
        listed = pa.table({"block": pa.array(there, pa.int64()), **{name: pa.array(column, pa.binary()) for name, column in lists.items()}})
        return pa.concat_tables([found, listed], promote_options="default").select(["block", "codes", "ids", "id", "lang", "word", "n"])

    dealt = entries.select(F.pmod(F.xxhash64("lang", "word"), F.lit(ranges)).alias("range"), "block", "lang", "word", "code", "n")
    return dealt.groupBy("range").applyInArrow(numbered, "block long, codes binary, ids binary, id long, lang string, word string, n long")


def to_filter(pairs: np.ndarray, times: np.ndarray, bits: int = 64) -> tuple[bytes, bytes, bytes]:
    """A counting quotient filter of sorted permuted pairs of ``bits`` bits: the
    first quotient and how many remainders each has from there on, the
    remainders in as few bytes as they need, and a byte for each counter, with
    those of 255 and more after them."""
    quotients = (pairs >> np.uint64(bits - QUOTIENT_BITS)).astype(np.int64)
    runs = np.concatenate([quotients[:1], np.bincount(quotients - quotients[0])]).astype(np.uint32)
    remainders = (pairs & np.uint64((1 << bits - QUOTIENT_BITS) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :remainder_bytes(bits)]
    return runs.tobytes(), remainders.tobytes(), np.minimum(times, 255).astype(np.uint8).tobytes() + times[times >= 255].astype(np.int64).tobytes()


def from_filter(runs: bytes, remainders: bytes, counters: bytes, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    first, *lengths = np.frombuffer(runs, np.uint32)
    width = remainder_bytes(bits)
    pairs = np.zeros((len(remainders) // width, 8), np.uint8)
    pairs[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    quotients = np.repeat(np.arange(len(lengths), dtype=np.uint64) + np.uint64(first), lengths)
    times = np.frombuffer(counters, np.uint8, len(pairs)).astype(np.int64)
    times[times == 255] = np.frombuffer(counters, np.int64, offset=len(pairs))
    return pairs.view("<u8").ravel() | quotients << np.uint64(bits - QUOTIENT_BITS), times


def remainder_bytes(bits: int) -> int:
    return (bits - QUOTIENT_BITS + 7) // 8


def pairs_at(phrases: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases one word longer may begin, and their permuted pairs."""
    at = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
    return at, mix(phrases[at].astype(np.uint64) << np.uint64(bits // 2) | phrases[at + 1].astype(np.uint64), bits)


def count_pairs(state: DataFrame, bits: int, ranges: int) -> DataFrame:
    """The filters of all blocks, cut at equal ranges of permuted pairs."""
    edges = np.array([(r << bits) // ranges for r in range(ranges)], np.uint64)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs, times = np.unique(pairs_at(np.frombuffer(row["phrases"], np.uint32), bits)[1], return_counts=True)
            cuts = [*np.searchsorted(pairs, edges), len(pairs)]
            filled = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
            filters = [to_filter(pairs[cuts[r]:cuts[r + 1]], times[cuts[r]:cuts[r + 1]], bits) for r in filled]
            parts = zip(*filters, strict=True) if filters else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([row["block"]] * len(filled), pa.int64()), *(pa.array(p, pa.binary()) for p in parts)],
                                             ["range", "block", "runs", "remainders", "counters"])

    return state.mapInArrow(counted, "range int, block long, runs binary, remainders binary, counters binary")


def merge_filters(filters: DataFrame, least: int, bits: int, ranges: int) -> DataFrame:
    """Pairs that occur ``least`` times or more in all blocks together, and a
    number for each.  A row with a block lists those that occur there; a row
    without one lists all of its range, with their counts."""

    def merged(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        shards = [from_filter(r["runs"], r["remainders"], r["counters"], bits) for r in rows]
        every, times = (np.concatenate(part) for part in zip(*shards, strict=True))
        order = np.argsort(every, kind="stable")
        begins = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        times = np.add.reduceat(times[order], begins)
        pairs, times = every[order[begins]][times >= least], times[times >= least]
        ids = (np.arange(len(pairs)) * ranges + rows[0]["range"] + 1).astype(np.uint32)
        out = [(None, pairs.tobytes(), ids.tobytes(), times.tobytes())] if len(pairs) else []
        for row, (own, _) in zip(rows if len(pairs) else [], shards, strict=False):
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            there = pairs[at] == own
            if there.any():
                out.append((row["block"], own[there].tobytes(), ids[at[there]].tobytes(), None))
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 3], strict=True)], ["block", "pairs", "ids", "times"])

    return filters.groupBy("range").applyInArrow(merged, "block long, pairs binary, ids binary, times binary")


def joined(known: pa.StructArray, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(known.field(name).to_pylist()), kind)


def word_numbers(codes: np.ndarray, known: pa.StructArray) -> np.ndarray:
    """A block's words by their numbers in the whole corpus, 0 for rare ones."""
    numbers = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    numbers[joined(known, "codes", np.uint32)] = joined(known, "ids", np.uint32)
    return numbers[codes]


def phrase_numbers(shorter: np.ndarray, known: pa.StructArray, bits: int) -> np.ndarray:
    """The numbers of frequent phrases where they begin, 0 elsewhere."""
    at, pairs = pairs_at(shorter, bits)
    every, ids = joined(known, "pairs", np.uint64), joined(known, "ids", np.uint32)
    order = np.argsort(every)
    place = order[np.minimum(np.searchsorted(every, pairs, sorter=order), len(every) - 1)]
    phrases = np.zeros(len(shorter), np.uint32)
    phrases[at] = np.where(every[place] == pairs, ids[place], 0)
    return phrases


def renumbered(state: DataFrame, lists: DataFrame, number: Callable[[np.ndarray, pa.StructArray], np.ndarray]) -> DataFrame:
    """Every block with the numbers that ``number`` gives its words or phrases,
    and one 0 for each gap; blocks without any are left out.  ``lists`` has
    the numbered ones of each block; they grow with the corpus, so they are
    never broadcast."""
    before, key = state.columns[1], "codes" if "codes" in lists.columns else "pairs"

    def renumber(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                phrases = number(np.frombuffer(batch.column(before)[i].as_py(), np.uint32), batch.column("known")[i].values)
                phrases = np.append(phrases[(phrases > 0) | (np.append(0, phrases[:-1]) > 0)], np.uint32(0))
                yield pa.RecordBatch.from_arrays([batch.column("block").slice(i, 1), pa.array([phrases.tobytes()])], ["block", "phrases"])

    known = lists.where("block is not null").groupBy("block").agg(F.collect_list(F.struct(key, "ids")).alias("known"))
    return state.join(known.hint("merge"), "block").mapInArrow(renumber, "block long, phrases binary")


def pair_rows(merged: DataFrame, bits: int) -> DataFrame:
    """Counted pairs as rows: the permutation undone."""
    half = np.uint64(bits // 2)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs = unmix(np.frombuffer(row["pairs"], np.uint64), bits)
            columns = [np.frombuffer(row["ids"], np.uint32), pairs >> half, pairs & np.uint64((1 << bits // 2) - 1), np.frombuffer(row["times"], np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "before", "last", "n"])

    return merged.where("block is null").mapInArrow(rows, "id long, before long, last long, n long")


def frequent_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to ``longest`` words that occur ``least``
    times or more in a language (lang, phrase, size, n), and the number of all
    words per language (lang, total).  Overlapping occurrences count."""
    encoded = stored(numbered_words(df, text, lang), "numbered-words")
    entries = encoded.where("word is not null")
    totals = stored(entries.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("entries")), "word-totals")
    ranges = 4 * (totals.agg(F.sum("entries")).first()[0] or 0) // RANGE_WORDS + 1  # spelt words take more memory than numbers
    merged = stored(number_words(entries, least, ranges), "frequent-words")
    level = merged.where("block is null").select("id", "lang", F.col("word").alias("phrase"), "word", "n")
    found = [level.withColumn("size", F.lit(1))]
    state, number = encoded.where("codes is not null").select("block", "codes"), word_numbers
    for size in range(2, longest + 1):
        state = stored(renumbered(state, merged, number), "phrase-numbers")
        times, highest = level.agg(F.sum("n"), F.max("id")).first()
        ranges, bits = (times or 0) // RANGE_WORDS + 1, 2 * max(12, (highest or 0).bit_length())
        merged, number = stored(merge_filters(count_pairs(state, bits, ranges), least, bits, ranges), "phrase-counts"), partial(phrase_numbers, bits=bits)
        first = level.select(F.col("id").alias("before"), "lang", F.col("phrase").alias("_first"))
        end = level.select(F.col("id").alias("last"), "word")
        pairs = pair_rows(merged, bits).join(first, "before").join(end, "last")
        level = stored(pairs.select("id", "lang", F.concat_ws(" ", "_first", "word").alias("phrase"), "word", "n"), "phrases")
        found.append(level.withColumn("size", F.lit(size)))
    return reduce(DataFrame.unionByName, found).select("lang", "phrase", "size", "n"), totals.select("lang", "total")


def part(first: Column | int, size: Column | int) -> Column:
    """Some words of the column ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, share: int = 100, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases: lang, rank, phrase, ``a``
    (how often it occurs), ``l`` and ``r`` (how often its two parts do), ``n``
    (all words of the language) and ``score``.

    Words are folded to small letters (A to Z only), separated by spaces and
    tabs, and phrases don't cross ``.,;:!?`` or line ends.  The score is 1000
    times how much more often the phrase occurs than its parts would meet by
    chance, rounded down, where it is cut so that this is least (ties: after
    fewest words).  Phrases of two to ``longest`` words with ``least``
    occurrences count.  One is left out when a longer one that contains it
    occurs ``share`` % as often or more.  Ties rank by occurrences, then by
    phrase.  A null language is ``und``; null texts are empty; an empty table
    gives no rows.  Repeated rows count as often as they occur; other columns
    are ignored, whatever their names."""
    phrases, totals = frequent_phrases(df, text, lang, least, longest)
    long = phrases.where("size > 1").withColumnRenamed("n", "a")
    inner = long.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = long.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumns({"above": 1000 * exact("a") * exact("total"), "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score")
