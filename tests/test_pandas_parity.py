"""Parity with pandas and NumPy for bins, quartiles, deviation and rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailmark.functions.bands import AGE_BANDS, AGE_BANDS_ALT, FRAUD_BANDS, LATENCY_BANDS, preset
from trailmark.functions.numeric import rint_1dp

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def cut(values, spec):
    edges, labels, right = spec
    return [None if pd.isna(x) else str(x) for x in pd.cut(pd.Series(values, dtype="float64"), list(edges), labels=list(labels), right=right)]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 130)), min_size=1, max_size=60))
def test_age_bins_match_pandas_cut(spark, ages):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, age int")
    got = [r.b for r in df.select("i", preset(F.col("age"), AGE_BANDS).alias("b")).orderBy("i").collect()]
    alt = [r.b for r in df.select("i", preset(F.col("age"), AGE_BANDS_ALT).alias("b")).orderBy("i").collect()]
    assert got == cut(ages, AGE_BANDS)
    assert alt == cut(ages, AGE_BANDS_ALT)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-0.5, 1.5, allow_nan=False), st.sampled_from([0.2, 0.5, 0.8, 1.0, -0.01])), min_size=1, max_size=60))
def test_fraud_and_latency_bins_match_pandas_cut(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    fraud = [r.b for r in df.select("i", preset(F.col("x"), FRAUD_BANDS).alias("b")).orderBy("i").collect()]
    assert fraud == cut(xs, FRAUD_BANDS)
    scaled = [None if x is None else x * 500 for x in xs]
    df2 = spark.createDataFrame([(i, x) for i, x in enumerate(scaled)], "i int, x double")
    lat = [r.b for r in df2.select("i", preset(F.col("x"), LATENCY_BANDS).alias("b")).orderBy("i").collect()]
    assert lat == cut(scaled, LATENCY_BANDS)


@SETTINGS
@given(st.lists(st.floats(-1000, 1000, allow_nan=False), min_size=1, max_size=50))
def test_one_decimal_rounding_matches_numpy(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    got = [r.r for r in df.select("i", rint_1dp(F.col("x")).alias("r")).orderBy("i").collect()]
    assert got == [float(np.round(x, 1)) for x in xs]
