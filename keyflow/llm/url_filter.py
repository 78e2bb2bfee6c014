"""Allow or block web addresses: site rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small labelled table.  Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The address after its host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` -> verdict) that fits, or null.
    A rule holds for its host and all subdomains, below its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, folder = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + folder)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngrams(text: Column, sizes: tuple[int, ...]) -> Column:
    """All character n-grams of a text, marked at both ends."""
    def runs(marked: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))

    marked = F.array(F.concat(F.lit("^"), text, F.lit("$")))
    return F.transform(marked, lambda m: F.flatten(F.array(*[runs(m, n) for n in sizes])))[0]


def fit(labelled: DataFrame, url: str = "url", label: str = "blocked", sizes: tuple[int, ...] = (3, 4, 5),
        features: int = 1 << 15, most: int = 20_000, penalty: float = 1e-3) -> PipelineModel | None:
    """Fit on at most ``most`` labelled addresses, those with the smallest
    hashes; rows without address or label are left out.  Without any such row
    there is no model."""
    rows = labelled.select(F.col(url).alias("_url"), F.col(label).cast("double").alias("_label")).na.drop()
    rows = rows.orderBy(F.xxhash64("_url"), "_url", "_label").limit(most)
    rows = rows.select("_label", ngrams(F.concat(host_of(F.col("_url")), path_of(F.col("_url"))), sizes).alias("_grams"))
    if rows.isEmpty():
        return None
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=penalty, maxIter=25, tol=1e-3,
                               probabilityCol="_odds", rawPredictionCol="_raw", predictionCol="_guess")
    hashed = hashing.transform(rows).persist()
    try:
        return PipelineModel([hashing, model.fit(hashed)])
    finally:
        hashed.unpersist()


def judge(df: DataFrame, model: PipelineModel | None, rules: dict[str, str], url: str = "url",
          sizes: tuple[int, ...] = (3, 4, 5), threshold: float = 0.5) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The longest fitting rule decides; without one, a score of at least
    ``threshold`` blocks.  A null address, or one without ``://``, has an
    empty host and path and is judged by its score like any other.  Without a
    model, scores are 0, so that what no rule blocks is allowed.  Columns of
    ``df`` with these names are replaced; repeated rows are judged alike.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    df = df.withColumns({"host": host, "path": path})
    df = df.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        df = df.withColumn("score", F.lit(0.0))
    else:
        df = model.transform(df.withColumn("_grams", ngrams(F.concat("host", "path"), sizes))).withColumn("score", vector_to_array("_odds")[1])
    verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    return df.withColumn("verdict", verdict).drop("_grams", "_features", "_odds", "_raw", "_guess")
