"""Property tests: exact operators against brute force on generated inputs."""

import json
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflow.functions import json as js
from keyflow.operators import records
from tests.strict_json import Malformed, loads

SPARK_SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 8)), max_size=60, unique_by=lambda t: t[0]),
       st.integers(0, 4))
def test_earlier_in_window_is_a_pairwise_count(rows, window):
    offsets = np.array([o for o, _ in rows], dtype=np.int64)
    times = np.array([t for _, t in rows], dtype=np.int64)
    got = records.earlier_in_window(offsets, times, offsets, times, window)
    expected = [sum(1 for o2, t2 in rows if o2 < o and t - window <= t2 <= t) for o, t in rows]
    assert got.tolist() == expected


edge_lat = st.sampled_from([90.0, -90.0, 0.0, 45.0, -45.0, 89.999, -89.999])
edge_lon = st.sampled_from([180.0, -180.0, 179.999, -179.999, 0.0, 90.0, -90.0])
any_lat = st.floats(-90, 90, allow_nan=False)
any_lon = st.floats(-180, 180, allow_nan=False)
point = st.one_of(st.tuples(edge_lat, edge_lon), st.tuples(any_lat, any_lon))


short_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False) | short_text,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(short_text, inner, max_size=3),
    max_leaves=8,
)


def mutate(text, how):
    """Made-up damage for the test: truncation, trailing junk, a repeated name, padding."""
    if how == "cut" and len(text) > 1:
        return text[: len(text) // 2]
    if how == "junk":
        return text + " }x"
    if how == "twice" and text.startswith("{") and len(text) > 2:
        inner = text[1:-1]
        return "{" + inner + ("," if inner else "") + '"k": 1, "k": 2}'
    if how == "pad":
        return " \n" + text + "\t "
    return text


@SPARK_SETTINGS
@given(st.lists(st.tuples(json_values, st.sampled_from(["keep", "cut", "junk", "twice", "pad"])), min_size=1, max_size=60))
def test_well_formed_agrees_with_a_strict_reader(spark, cases):
    texts = [mutate(json.dumps(v, ensure_ascii=False), how) for v, how in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r["ok"] for r in df.select("i", js.well_formed("value").alias("ok")).collect()}

    def strict(text):
        try:
            v = loads(text)
        except Malformed:
            return False
        return not (isinstance(v, float) and math.isinf(v))

    assert got == {i: strict(t) for i, t in enumerate(texts)}
