import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.operators.profiling import profile_describe, profile_distinct, value_counts
from daybook.operators.quantiles import exact_quantiles


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    q = exact_quantiles(df, ["v"], (0.25, 0.5, 0.75))["v"]
    assert (q[0.25], q[0.5], q[0.75]) == (1.75, 2.5, 3.25)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=300))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, ["v"], (0.0, 0.25, 0.5, 0.75, 1.0))["v"]
    want = np.quantile(np.array(values), [0.0, 0.25, 0.5, 0.75, 1.0])
    assert np.allclose([got[p] for p in (0.0, 0.25, 0.5, 0.75, 1.0)], want, rtol=1e-12, atol=1e-9)


def test_exact_quantiles_narrow_past_a_hot_value(spark):
    # one value holds most rows, with a wide spread of others around it
    values = [7.0] * 5000 + [float(i) for i in range(-2000, 2000)] + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    got = exact_quantiles(df, ["v"], (0.1, 0.5, 0.9))["v"]
    want = np.quantile(np.array(values), [0.1, 0.5, 0.9])
    assert [got[p] for p in (0.1, 0.5, 0.9)] == pytest.approx(list(want))


def test_describe_counts_nulls_out(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, None), (3.0, 3), (4.0, 4), (float("nan"), 5)], "a double, b int")
    rows = {r["column_name"]: r for r in profile_describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 4 and rows["a"]["q25"] == 1.75 and rows["a"]["q75"] == 3.25
    assert rows["b"]["count"] == 4 and rows["b"]["min"] == 1.0 and rows["b"]["max"] == 5.0


def test_distinct_counts_with_and_without_null(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), (None, 1.0), ("A", None)], "t string, d double")
    rows = {r["column_name"]: (r["distinct_non_null"], r["distinct_with_null"]) for r in profile_distinct(df).collect()}
    assert rows == {"t": (2, 3), "d": (2, 3)}


def test_value_counts_skip_null(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "country_region string")
    assert [tuple(r) for r in value_counts(df).collect()] == [("x", 2), ("y", 1)]
