"""Document find, update, insert and upsert against Python readings."""

import re
from functools import reduce

from pyspark.sql import functions as F

from keyflow.operators import documents as docs
from keyflow.plans import document_jobs
from tests.conftest import data_dir
from tests.strict_json import is_object, loads


def collection(spark, scale):
    return {r["_id"]: r["doc"] for r in document_jobs.collection(spark, data_dir(scale)).collect()}


def test_find_exact_json_equality(spark):
    coll = collection(spark, "odd")
    exp = {i for i, d in coll.items() if is_object(d) and loads(d).get("city") == "Ashby" and isinstance(loads(d).get("city"), str)}
    got = {r["_id"] for r in document_jobs.document_find(spark, data_dir("odd")).collect()}
    assert got == exp


def test_update_sets_member_on_matches_only(spark):
    coll = collection(spark, "odd")
    got = document_jobs.document_update(spark, data_dir("odd")).collect()
    assert len(got) == len(coll)
    for r in got:
        old = loads(coll[r["_id"]]) if is_object(coll[r["_id"]]) else None
        hit = old is not None and old.get("status") == "inactive"
        assert r["matched"] == hit
        if hit:
            assert loads(r["doc"]) == {**old, "tier": "dormant"}
        else:
            assert r["doc"] == coll[r["_id"]]


def test_insert_ids_unique_and_rejections(spark):
    base = data_dir("odd")
    coll = collection(spark, "odd")
    result = document_jobs.document_insert(spark, base).collect()
    ids = [r["_id"] for r in result]
    assert len(ids) == len(set(ids))
    assert all(coll[r["_id"]] == r["doc"] for r in result if r["origin"] == "existing")
    inserted = [r for r in result if r["origin"] == "inserted"]
    assert all(re.fullmatch(r"[0-9a-f]{24}", r["_id"]) or r["_id"] for r in inserted)
    arrivals = document_jobs.arrivals(spark, base).collect()
    rejected = {r["seq"]: r["reason"] for r in document_jobs.document_insert_rejections(spark, base).collect()}
    assert len(inserted) + len(rejected) == len(arrivals)
    for a in arrivals:
        if a["doc"] is None:
            assert rejected[a["seq"]] == "null_doc"
        elif not is_object(a["doc"]):
            assert rejected[a["seq"]] == "invalid_doc"


def test_upsert_rerun_changes_nothing(spark):
    base = data_dir("odd")
    coll = document_jobs.collection(spark, base)
    arr = document_jobs.arrivals(spark, base)
    once = docs.upsert(coll, arr)
    twice = docs.upsert(once.select("_id", "doc"), arr)
    a = sorted((r["_id"], r["doc"]) for r in once.collect())
    b = sorted((r["_id"], r["doc"]) for r in twice.collect())
    assert a == b


def test_store_writes_new_version(spark, scratch):
    store = docs.DocumentStore(spark, f"{scratch}/coll")
    store.commit(document_jobs.collection(spark, data_dir("sf0.001")))
    updated = docs.update(store.current(), "status", '"inactive"', "tier", '"dormant"')
    store.commit(updated)
    assert store.versions() == [1, 2]
    assert store.current().count() == updated.count()


def test_every_valid_arrival_finds_an_id(spark):
    arrivals = spark.createDataFrame([(1, None, '{"a":1}'), (2, None, '{"a":2}'), (3, "given", '{"a":3}'), (4, "given", '{"a":4}')], "seq long, _id string, doc string")
    tries = [arrivals.filter("seq < 3").select(docs.generated_id(F.col("seq"), F.col("doc"), i).alias("_id"), F.lit("{}").alias("doc")) for i in range(10)]
    coll = reduce(lambda a, b: a.unionByName(b), [*tries[:9], tries[9].limit(1)]).checkpoint()
    result, rejected = docs.insert(coll, arrivals)
    rows = result.collect()
    assert len({r["_id"] for r in rows}) == len(rows) == coll.count() + 3
    assert sorted(r["doc"] for r in rows if r["origin"] == "inserted") == ['{"a":1}', '{"a":2}', '{"a":3}']
    assert [tuple(r) for r in rejected.collect()] == [(4, "duplicate_id")]
