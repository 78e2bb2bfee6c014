"""Judging addresses without usable labels, and odd ones."""

from keyflow.llm import url_filter

RULES = {"bad.org/": "block"}
SCHEMA = "page_id long, url string, host string, score string"


def test_without_labels_the_rules_decide(spark):
    pages = spark.createDataFrame([(1, "http://bad.org/x", "h", "s"), (2, "http://good.org", "h", "s"), (3, None, "h", "s"), (3, None, "h", "s"), (4, "http://x.org/" + "a" * 50_000, "h", "s")], SCHEMA)
    for labels in ([], [(None, True), (None, False)], [("http://x", None)]):
        model = url_filter.fit(spark.createDataFrame(labels, "url string, blocked boolean"))
        assert model is None
        found = url_filter.judge(pages, model, RULES).collect()
        assert sorted((r["page_id"], r["host"], r["verdict"]) for r in found) == [
            (1, "bad.org", "block"), (2, "good.org", "allow"), (3, "", "allow"), (3, "", "allow"), (4, "x.org", "allow")]
    assert url_filter.judge(pages.where("false"), None, RULES).count() == 0


def test_labels_of_one_kind_are_learned(spark):
    labelled = spark.createDataFrame([(f"http://s{i}.org/", False) for i in range(5)], "url string, blocked boolean")
    found = url_filter.judge(labelled, url_filter.fit(labelled), {})
    assert {r["verdict"] for r in found.collect()} == {"allow"}
