"""Reading, storing and slicing tables of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from keyflow.session import new_work_path, table_path

#: Text bytes that a Python worker handles at once; one longer text is handled alone.
BLOCK_BYTES = 4 << 20
#: How a step is run whose rows are stored: its shuffle files go as soon as it
#: has ended, and Python workers get large rows a few at a time.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back, so
    that later reads neither compute it again nor depend on one executor.

    Files are compressed with zstd, which works in small pieces; other codecs
    hold a page of large rows in memory outside the heap."""
    spark = df.sparkSession
    path = new_work_path(spark, purpose)
    before = {name: spark.conf.get(name, None) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece stay near ``limit``
    bytes, however long single texts are."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        first, size = 0, 0
        for i, n in enumerate(lengths):
            if size and size + n > limit:
                yield batch.slice(first, i - first)
                first, size = i, 0
            size += n
        if first < batch.num_rows:
            yield batch.slice(first)


def utf8(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return batch.column(text).cast(pa.binary()).fill_null(b"").to_pylist()
