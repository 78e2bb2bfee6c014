"""Physical plan shapes the jobs rely on for scale."""

from keyflow.operators import orders
from keyflow.plans import entity_jobs, record_jobs
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pricing_adds_no_exchange_or_python(spark):
    o = spark.read.parquet(f"{data_dir('sf0.001')}/order_records.parquet")
    plan = plan_of(orders.price_orders(o))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_routing_broadcasts_the_schema_catalog(spark):
    plan = plan_of(record_jobs.schema_attachment_routing(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_validation_stays_in_the_jvm(spark):
    plan = plan_of(entity_jobs.wire_schema_validation(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns_and_pushes_topic(spark):
    plan = plan_of(entity_jobs.venue_wire_view(spark, data_dir("sf0.001")))
    assert "EqualTo(topic,live-venues)" in plan
    assert "key:" not in plan.split("ReadSchema:")[1].split("\n")[0]
