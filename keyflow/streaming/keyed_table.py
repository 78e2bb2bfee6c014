"""A stored table that micro-batches update by key, bucket by bucket.

Rows lie in buckets by a hash of their key.  A batch rewrites only the buckets
that its changes touch, below its own ``batch_id=N`` folder; a list of which
batch wrote each bucket last is stored after the rows.  So a reader never sees
half a batch, buckets without changes keep their files, and a batch that runs
again starts from its predecessor's list and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import folder_names

VERSIONS = "bucket int, version long"


def last_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest batch that finished, or the newest one earlier than ``before``."""
    names = [name for name in folder_names(spark, f"{path}/_versions") if name.startswith("batch_id=")]
    done = [n for n in (int(name.split("=")[1]) for name in names) if before is None or n < before]
    done = [n for n in sorted(done, reverse=True) if "_SUCCESS" in folder_names(spark, f"{path}/_versions/batch_id={n}")][:1]
    return done[0] if done else None


def versions(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """Which batch wrote each bucket last; one entry per bucket."""
    batch = last_batch(spark, path, before)
    if batch is None:
        return {}
    return {r["bucket"]: r["version"] for r in spark.read.schema(VERSIONS).parquet(f"{path}/_versions/batch_id={batch}").collect()}


def read_buckets(spark: SparkSession, path: str, schema: str, current: dict[int, int]) -> DataFrame:
    """The rows of the given buckets."""
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={version}/bucket={bucket}" for bucket, version in sorted(current.items())])


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The whole table as the last finished batch left it."""
    return read_buckets(spark, path, schema, versions(spark, path))


def merge_batch(changes: DataFrame, path: str, batch_id: int, schema: str, keys: list[str],
                merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 64) -> None:
    """Bring the table up to date with one micro-batch.

    ``merge(stored, changes)`` gives the new rows of the touched buckets; both
    inputs hold all rows of these buckets' keys.  Its result must depend on
    the two only, since a batch may run again.  ``buckets`` stays the same for
    the life of a table: choose it so that one bucket is quickly rewritten."""
    spark = changes.sparkSession
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    current = versions(spark, path, batch_id)
    touched = {r[0] for r in changes.select(bucket).distinct().collect()}
    stored = read_buckets(spark, path, schema, {b: v for b, v in current.items() if b in touched})
    merged = merge(stored, changes).withColumn("bucket", bucket)
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch_id={batch_id}")
    written = [int(name.split("=")[1]) for name in folder_names(spark, f"{path}/batch_id={batch_id}") if name.startswith("bucket=")]
    current = {b: v for b, v in current.items() if b not in touched} | dict.fromkeys(written, batch_id)
    spark.createDataFrame(sorted(current.items()), VERSIONS).coalesce(1).write.mode("overwrite").parquet(f"{path}/_versions/batch_id={batch_id}")
