"""Shares and means are rounded once, from exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens.functions.columns import hour_of_day
from courierlens.operators.regression import NotConvergedError, logistic_from_patterns
from courierlens.operators.windows import running_share, share_of_total


def test_shares_are_rounded_once(spark):
    groups = spark.createDataFrame([("a", 1504), ("b", 37209)], "k string, n bigint")
    assert {r.k: r.share for r in share_of_total(groups, "n", "share", 2).collect()}["a"] == 3.88
    reasons = spark.createDataFrame([("a", 109), ("b", 217893)], "k string, n bigint")
    for mode in ("peers", "rows", "rounded"):
        got = {r.k: (r.share_pct, r.cumulative_pct) for r in running_share(reasons, "n", "k", mode).collect()}
        assert got["a"][0] == 0.0
        assert got["b"][0] == 100.0


def test_time_with_a_line_end_has_no_hour(spark):
    times = spark.createDataFrame([("12:30:00",), ("12:30:00\n",)], "t string")
    assert [r.h for r in times.select(hour_of_day("t").alias("h")).collect()] == [12, None]


def test_logistic_fit_of_separated_outcomes_fails():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    with pytest.raises(NotConvergedError):
        logistic_from_patterns(x, np.array([10.0, 10.0]), np.array([0.0, 10.0]))
