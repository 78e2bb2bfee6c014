"""Table ingestion and the flagship aggregate against a Python reading of the log."""

import collections
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.operators import tables
from keyflow.plans import olap_jobs
from keyflow.sources import topics
from tests.conftest import data_dir
from tests.strict_json import is_object, loads

INT_TEXT = re.compile(r"^-?[0-9]+$")


def distinct_log(spark, base, topic=None):
    pdf = spark.read.parquet(f"{base}/music_records.parquet").toPandas()
    if topic:
        pdf = pdf[pdf["topic"] == topic]
    return pdf.drop_duplicates(["topic", "partition", "offset"])


def capacity_value(obj):
    v = obj.get("capacity")
    if isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v)
    return 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_capacity_by_venue_matches_python(spark, scale):
    base = data_dir(scale)
    totals = collections.Counter()
    for value in distinct_log(spark, base, "live-events")["value"]:
        if value is not None and is_object(value):
            obj = loads(value)
            venue = obj.get("venueid") if isinstance(obj.get("venueid"), str) else "null"
            totals[venue] += capacity_value(obj)
    got = {r["venueid"]: r["total_capacity"] for r in olap_jobs.capacity_by_venue(spark, base).collect()}
    assert got == dict(totals)


@pytest.mark.parametrize("name", list(tables.CATALOG))
def test_ingest_rows_match_python(spark, name):
    base = data_dir("odd")
    spec = tables.CATALOG[name]
    expected = {}
    for r in distinct_log(spark, base, spec.topic).itertuples():
        if r.value is None or not is_object(r.value):
            continue
        obj = loads(r.value)
        row = {}
        for f in spec.fields:
            v = obj.get(f.name)
            if f.kind == tables.STRING:
                row[f.name] = v if isinstance(v, str) else "null"
            elif f.kind == tables.INTEGER:
                row[f.name] = capacity_value({"capacity": v})
            elif f.kind == tables.DOUBLE:
                row[f.name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else float("-inf")
        row["timestamp"] = int(pd.Timestamp(r.timestamp).value // 1_000_000)
        expected[(r.partition, r.offset)] = row
    got = olap_jobs.table_rows(spark, base, name).collect()
    assert len(got) == len(expected)
    for g in got:
        exp = expected[(g["partition"], g["offset"])]
        assert g["count"] == 1
        for col, val in exp.items():
            assert g[col] == val, (name, col, g, exp)


def test_table_written_with_roles(spark, scratch):
    spec = tables.CATALOG["concert"]
    rows = olap_jobs.concert_table_ingest(spark, data_dir("sf0.001"))
    tables.write_table(rows, spec, f"{scratch}/concert")
    back = spark.read.parquet(f"{scratch}/concert")
    roles = tables.read_roles(back)
    assert roles["venueid"] == "dimension" and roles["capacity"] == "metric" and roles["timestamp"] == "time"
    assert back.count() == rows.count()


def test_flagship_plan_parses_once_and_partially_aggregates(spark):
    plan = olap_jobs.capacity_by_venue(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_copies_are_dropped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(topics, "TASK_RECORDS", 10)
    sent = [("live-venues", i % 3, i, None, f"V{i}", f'{{"id": "V{i}"}}') for i in range(400)]
    log = spark.createDataFrame(sent * 2, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    rows = tables.object_rows(log, "live-venues", F.col("partition"), F.col("offset"))
    assert rows.rdd.getNumPartitions() == 81
    assert sorted(r["offset"] for r in rows.collect()) == list(range(400))
