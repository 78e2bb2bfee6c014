"""Language identification by fusing evidence about a text.

The likelihood of the text itself is combined with the language its markup
declares, the address suffix and what is known about its host.  Host priors
are smoothed towards those of the host's suffix, and these towards those of
all texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.quality import bind
from keyflow.llm.tables import blocks, utf8
from keyflow.llm.words import SPACED

#: Country suffixes whose sites are mostly written in one language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl"}
FEATURES = 1 << 16


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts (A-Z folded, white space alike), and
    where each text's begin."""
    joined = b"\0\0".join([b"", *texts, b""]).translate(SPACED.tobytes())
    code = np.frombuffer(joined, np.uint8).astype(np.uint32)
    grams = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA6B) ^ code[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)
    return grams, np.cumsum([0, *(len(t) + 2 for t in texts)])


class Model:
    """Log-likelihoods of trigrams by language, how likely labelled text is
    under its own language, and how often markup is right.

    ``usual`` is the median log-likelihood per trigram of each language's
    texts, and ``reach`` how far below it, times the root of their length,
    they go.
    """

    def __init__(self, languages: list[str], table: np.ndarray, usual: np.ndarray, reach: np.ndarray, truth: float = 0.95, weight: int = 200):
        self.languages, self.table, self.usual, self.reach, self.truth, self.weight = languages, table, usual, reach, truth, weight


#: The share of text that is any trigram, seen or not, alike for all languages.
UNSEEN = 0.05
#: Log-likelihood of a trigram when all are equally likely.
EVEN = -float(np.log(FEATURES))
#: How probable text of no known language is before it is read.
OTHER = 0.01


def likelihoods(counts: np.ndarray, total: float) -> np.ndarray:
    return np.log((1 - UNSEEN) * counts / max(total, 1) + UNSEEN / FEATURES)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", most: int = 3_000, fewest: int = 100) -> Model:
    """Count trigrams by language over about ``most`` different labelled texts.
    Each language has an equal part of them, or ``fewest`` if that is more."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).na.drop()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    languages = sorted(sizes) or ["und"]
    part = max(most // len(languages), fewest)
    last = {name: int(min(part / max(n, 1), 1.0) * (2**64 - 2**12)) - 2**63 if n > part else 2**63 - 1 for name, n in sizes.items()}
    if last:
        rows = rows.where(F.col("hash") <= F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("lang")])
    texts: dict[str, list[bytes]] = {name: [] for name in languages}
    for r in rows.dropDuplicates(["hash", "lang"]).collect():
        texts[r["lang"]].append(r["text"].encode())
    table, usual, reach = np.zeros((len(languages), FEATURES), np.float32), np.full(len(languages), EVEN), np.zeros(len(languages))
    for i, name in enumerate(languages):
        grams, at = trigrams(texts[name])
        counts = np.bincount(grams, minlength=FEATURES)
        table[i] = likelihoods(counts, len(grams))
        each = []
        for a, b in zip(at[:-1], at[1:], strict=True):  # each text under the others of its language
            kinds, n = np.unique(grams[a:b], return_counts=True)
            each.append((n @ likelihoods(counts[kinds] - n, len(grams) - (b - a)) / (b - a), b - a))
        if each:
            mean, length = np.array(each).T
            usual[i] = np.median(mean)
            reach[i] = 1.5 * np.quantile((usual[i] - mean) * np.sqrt(np.minimum(length, 200)), 0.99)
    return Model(languages, table, usual, reach)


def text_evidence(text: Column, model: Model) -> Column:
    """Log-likelihood of the text under each language, and last that of text
    of no known language: what the likeliest language's own texts hardly fall
    below.  Trigrams of one text depend on each other, so together they count
    as ``weight`` at most."""
    table, usual, reach, weight = model.table, model.usual, model.reach, model.weight

    def score(texts: pa.Array) -> pa.Array:
        width = len(table) + 1
        scores = [np.zeros((0, width))]
        for part in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            grams, at = trigrams(utf8(part, "text"))
            lengths = np.diff(at)
            sums = np.stack([np.add.reduceat(row[grams], at[:-1], dtype=np.float64) for row in table], axis=1)
            counted = np.minimum(lengths, weight)
            sums *= (counted / lengths)[:, None]
            best = sums.argmax(axis=1)
            other = np.maximum(counted * usual[best] - np.sqrt(counted) * reach[best], counted * EVEN - 5 * np.sqrt(counted))
            scores.append(np.column_stack([sums, other]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * width, pa.int32()), pa.array(np.concatenate(scores).ravel()))

    return F.arrow_udf(score, "array<double>")(text)


def identify(df: DataFrame, model: Model, text: str = "text", declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
             smoothing: float = 20.0, least: float = 0.4) -> DataFrame:
    """``df`` with ``language``, its probability ``confidence`` and ``kept``.

    ``declared``, ``suffix`` and ``host`` are further evidence; null or
    unknown values say nothing.  A document is kept if it has text and one
    language is at least ``least`` probable.  Null and blank texts have no
    language, nor has text that is unlike every language of the model.  Columns of ``df`` with the added names are replaced.
    """
    names, none = model.languages, F.lit(None).cast("string")
    rows = df.withColumns({"_text": text_evidence(F.col(text), model), "_host": host if host is not None else none, "_suffix": suffix if suffix is not None else none})
    guess = lambda logs: F.transform(logs, lambda x: (x == F.array_max(logs)).cast("double"))
    votes = rows.select("_host", "_suffix", bind(F.col("_text"), guess).alias("_v"))
    votes = votes.select("_host", "_suffix", *[F.col("_v")[i].alias(f"_v{i}") for i in range(len(names))])
    each = [f"_v{i}" for i in range(len(names))]
    hosts = votes.groupBy("_suffix", "_host").agg(*[F.sum(v).alias(v) for v in each])
    ends = hosts.groupBy("_suffix").agg(*[F.sum(v).alias(f"_s{v}") for v in each])
    every = ends.agg(*[F.coalesce(F.sum(f"_s{v}"), F.lit(0.0)) for v in each]).first()

    def smoothed(own: list[Column], above: list[Column]) -> list[Column]:
        total = reduce(Column.__add__, own) + smoothing
        return [(o + smoothing * a) / total for o, a in zip(own, above, strict=True)]

    general = [F.lit((v + 1) / (sum(every) + len(names))) for v in every]
    by_suffix = smoothed([F.col(f"_s{v}") for v in each], general)
    by_host = smoothed([F.col(v) for v in each], by_suffix)
    priors = hosts.alias("h").join(ends.alias("e"), F.expr("h._suffix <=> e._suffix"))
    priors = priors.select("h._host", "h._suffix", F.array(*[F.when(F.col("h._host").isNull(), s).otherwise(p) for p, s in zip(by_host, by_suffix, strict=True)]).alias("_prior"))

    said = F.lower(F.substring(declared, 1, 2)) if declared is not None else none
    usual = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])[F.col("_suffix")]
    known = F.array(*map(F.lit, names))
    right, wrong = np.log([model.truth, (1 - model.truth) / max(len(names) - 1, 1)]).tolist()

    def agrees(evidence: Column, name: Column) -> Column:
        return F.when(~F.coalesce(F.array_contains(known, evidence), F.lit(False)), 0.0).when(evidence == name, right).otherwise(wrong)

    def best(logs: Column) -> Column:
        top = F.array_max(logs)
        total = F.aggregate(logs, F.lit(0.0), lambda total, x: total + F.exp(x - top))
        likeliest = F.array_max(F.slice(logs, 1, len(names)))
        return F.struct(F.get(known, (F.array_position(logs, top) - 1).cast("int")).alias("language"), (F.exp(likeliest - top) / total).alias("confidence"))

    joined = rows.withColumns({"_said": said, "_usual": usual}).alias("d").join(priors.alias("p"), F.expr("d._host <=> p._host and d._suffix <=> p._suffix"), "left")
    evidence = F.transform(known, lambda name: agrees(F.col("d._said"), name) + agrees(F.col("d._usual"), name))
    own = F.zip_with(F.slice("d._text", 1, len(names)), "p._prior", lambda text, prior: text + F.log(prior))
    logs = F.concat(F.zip_with(own, evidence, lambda x, y: x + y), F.array(F.get("d._text", F.lit(len(names))) + float(np.log(OTHER))))
    there = F.coalesce(F.col(f"d.{text}").rlike(r"[^\x00-\x20]"), F.lit(False))
    added = ("language", "confidence", "kept")
    out = joined.select(*[F.col(f"d.`{c}`") for c in df.columns if c not in added], F.when(there, bind(logs, best)).alias("_best"))
    return out.select("*", "_best.language", "_best.confidence").drop("_best").withColumn("kept", F.coalesce(F.col("confidence") >= least, F.lit(False)))
