import base64
import json

import pytest
from pyspark.sql import functions as F

from keyflow.functions import json as js
from tests.strict_json import Malformed, loads

# Made-up JSON texts for the test, including malformed ones on purpose.
CASES = [
    '{"a":1}', '{"a":1} xyz', '{"a":1}}', '{"a":1} }x', '{"a":{"b":1,"b":2}}', '{"a":1,"a":2}', "", "   ",
    '  {"a":"x"}  ', "[1,2]", '"s"', "5", "5 6", "-0.5e3", "true", "null", "nul", '{"a":1}\n', '{"a": NaN}',
    "{'a':1}", '{"a":1,}', '{"x":"\\u0041"}', '{"s":"a \\" } ] {"}', '{"d":[[[[[[1]]]]]]}', '[{"a":[{"b":{}}]}] ]',
    '{"a":[1,2,{"c":"}"}],"b":{"d":null}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1] [2]", '"a" "b"',
    '{"t":"\\t"}', '{"k":"v"}\t\r\n', "﻿{}", "{}", "[]", "0", "01", "-", '{"a":-}', '{"a":1e5}',
]


def expected_kind(text):
    try:
        v = loads(text)
    except Malformed:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


@pytest.fixture(scope="module")
def assessed(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "value string")
    rows = df.select("value", js.well_formed("value").alias("ok"), js.kind("value").alias("kind"),
                     js.is_object("value").alias("obj"), js.compact("value").alias("compact")).collect()
    return {r["value"]: r for r in rows}


@pytest.mark.parametrize("text", CASES)
def test_well_formed_matches_strict_reader(assessed, text):
    r = assessed[text]
    assert r["ok"] == (expected_kind(text) is not None)
    assert r["kind"] == expected_kind(text)
    assert r["obj"] == (expected_kind(text) == "object")
    if r["ok"]:
        assert json.loads(r["compact"]) == loads(text)


def test_null_value_is_not_well_formed(spark):
    df = spark.createDataFrame([(None,)], "value string")
    assert df.select(js.well_formed("value")).first()[0] is False


def test_members_by_json_type(spark):
    doc = '{"s":"5","n":5,"d":1.5,"z":null,"o":{"k":1},"neg":"-12","sp":" 12","big":12345678901234567890}'
    row = spark.createDataFrame([(doc,)], "value string").select(js.parse("value").alias("v")).select(
        js.string_member(F.col("v"), "s").alias("s"), js.string_member(F.col("v"), "n").alias("n_as_text"),
        js.integer_member(F.col("v"), "n").alias("n"), js.integer_member(F.col("v"), "s").alias("s_int"),
        js.integer_member(F.col("v"), "neg").alias("neg"), js.integer_member(F.col("v"), "sp").alias("sp"),
        js.integer_member(F.col("v"), "d").alias("d_int"), js.number_member(F.col("v"), "d").alias("d"),
        js.number_member(F.col("v"), "s").alias("s_num"), js.string_member(F.col("v"), "missing", "null").alias("missing"),
        js.integer_member(F.col("v"), "s", allow_text=False).alias("strict"),
    ).first()
    assert row["s"] == "5" and row["n_as_text"] is None
    assert row["n"] == 5 and row["s_int"] == 5 and row["neg"] == -12 and row["sp"] is None
    assert row["d_int"] is None and row["d"] == 1.5 and row["s_num"] is None
    assert row["missing"] == "null" and row["strict"] is None


def test_line_terminators_after_a_value_are_junk(spark):
    texts = ['{"a":1}' + end for end in ("\u2028", "\u2029", "\u0085", ",2", "],[1", " \n")]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(js.well_formed("value")).collect()
    assert [r[0] for r in rows] == [False] * 5 + [True]


def test_decimals_take_strict_base64_and_ignore_sign_bytes(spark):
    from keyflow.functions.decimals import unscaled_from_base64

    long_one = base64.b64encode((12345).to_bytes(20, "big", signed=True)).decode()
    minus = base64.b64encode((-12345).to_bytes(20, "big", signed=True)).decode()
    rows = spark.createDataFrame([(t,) for t in ("MDk=", "MDk", "MD k=", "", long_one, minus)], "b string")
    assert [r[0] if r[0] is None else int(r[0]) for r in rows.select(unscaled_from_base64(rows.b)).collect()] == [12345, None, None, None, 12345, -12345]
