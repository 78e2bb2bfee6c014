import time

import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm.tables import BLOCK_BYTES, STEP_SETTINGS, stored


def test_python_gets_large_rows_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    large = spark.range(0, 12, 1, 1).select(F.repeat(F.lit("x"), BLOCK_BYTES // 4).alias("text"))
    found = [r["n"] for r in stored(large.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 12 and max(found) <= 5
    assert {name: spark.conf.get(name) for name in STEP_SETTINGS} == before


def test_shuffle_files_go_when_rows_are_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    rows = stored(spark.range(100_000).groupBy((F.col("id") % 1000).alias("key")).count(), "counts")
    assert rows.count() == 1000
    until = time.time() + 5
    while (left := [f for f in files() - before if f.endswith(".data")]) and time.time() < until:
        time.sleep(0.1)
    # Counting the stored rows shuffles one small file for each task; the 8 tasks' groups are gone.
    assert len(left) <= rows.rdd.getNumPartitions()
