"""Forgetting customers: every record of theirs, and a log without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators.tables import with_doc
from keyflow.session import cut_lineage

#: Topics whose records belong to a customer, and the member that names them.
OWNERS = {"live-customers": "id"} | dict.fromkeys(("live-addresses", "live-emails", "live-phones", "live-tickets", "live-streams"), "customerid")
RECORD = ["topic", "partition", "offset"]


def deleted_keys(records: DataFrame, topic: str) -> DataFrame:
    """Keys whose newest record has a null value, as ``customer_id``."""
    of_topic = records.filter((F.col("topic") == topic) & F.col("key").isNotNull())
    newest = of_topic.groupBy(F.col("key").alias("customer_id")).agg(F.max_by(F.col("value").isNull(), F.struct("partition", "offset")).alias("gone"))
    return newest.filter("gone").select("customer_id")


def records_of(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Records with a value that belong to one of ``customers``, one row per
    record and customer_id.

    A record belongs to the customer in its key and to the one its value
    names; a refund to those of every ticket record with its ticket id."""
    topic, doc = F.col("topic"), F.col("doc")
    parsed = with_doc(records.filter(topic.isin([*OWNERS, "live-refunds"]) & F.col("value").isNotNull()))
    member = lambda name: F.when(js.is_object(F.col("value"), doc), js.string_member(doc, name))
    named = F.coalesce(*[F.when(topic.isin([t for t, m in OWNERS.items() if m == name]), member(name)) for name in sorted(set(OWNERS.values()))])
    ticket = F.when(topic == "live-tickets", member("id")).when(topic == "live-refunds", member("ticketid"))
    owners = F.when(topic != "live-refunds", F.array_distinct(F.array("key", named)))
    rows = cut_lineage(parsed.select(*RECORD, owners.alias("owners"), ticket.alias("ticket")))  # read three times, parsed once
    direct = rows.select(*RECORD, "ticket", F.explode("owners").alias("customer_id")).join(customers, "customer_id", "left_semi")
    tickets = direct.filter((topic == "live-tickets") & F.col("ticket").isNotNull()).select("ticket", "customer_id").distinct()
    refunds = rows.filter(topic == "live-refunds").join(tickets, "ticket")
    return direct.select(*RECORD, "customer_id").unionByName(refunds.select(*RECORD, "customer_id")).distinct()


def log_without(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Every other record, once and unchanged."""
    return records.distinct().join(listed.select(*RECORD).distinct(), RECORD, "left_anti").select(records.columns)
