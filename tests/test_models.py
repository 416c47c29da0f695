"""Refits against brute-force numpy on the same rows, and the singular case."""

import numpy as np
import pandas as pd
import pytest

from courierlens.operators.regression import SingularFitError
from courierlens.plans import scoring
from courierlens.sources.tables import read_orders
from tests.fixtures import cancelled, order, orders_df


def _labelled(pdf):
    lab = pdf[pdf.order_status.isin(["Delivered", "Cancelled"])]
    x = np.column_stack([
        np.ones(len(lab)),
        lab.road_traffic_density == "Jam",
        lab.road_traffic_density == "High",
        lab.weather_conditions.isin(["Stormy", "Sandstorms"]),
        lab.weather_conditions == "Fog",
        lab.festival == "Yes",
        lab.multiple_deliveries.fillna(-1) >= 2,
    ]).astype(float)
    return x, (lab.order_status == "Cancelled").astype(float).values


def test_cancellation_weights_match_lstsq(spark, odd):
    pdf = pd.read_parquet(f"{odd}/delivery_orders.parquet")
    x, y = _labelled(pdf)
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = scoring.fit_cancellation_weights(read_orders(spark, odd)).toPandas()
    assert list(got.term) == list(scoring.risk_terms())
    assert np.allclose(got.weight.values, expected, atol=1e-9)


def test_logit_is_a_stationary_point(spark, odd):
    pdf = pd.read_parquet(f"{odd}/delivery_orders.parquet")
    x, y = _labelled(pdf)
    beta = scoring.fit_cancellation_logit(read_orders(spark, odd)).toPandas().weight.values
    p = 1 / (1 + np.exp(-x @ beta))
    assert np.max(np.abs(x.T @ (y - p))) < 1e-6 * len(y)


def test_delivery_time_weights_match_lstsq(spark, odd):
    pdf = pd.read_parquet(f"{odd}/delivery_orders.parquet")
    d = pdf[(pdf.order_status == "Delivered") & pdf.delivery_time_min.notna() & pdf.distance_km.notna()
            & pdf.multiple_deliveries.notna() & pdf.road_traffic_density.isin(["Low", "Medium", "High", "Jam"])
            & pdf.weather_conditions.isin(["Sunny", "Cloudy", "Windy", "Fog", "Stormy", "Sandstorms"])]
    t, w = d.road_traffic_density, d.weather_conditions
    x = np.column_stack([np.ones(len(d)), d.distance_km.astype(float), t == "Medium", t == "High", t == "Jam",
                         w == "Cloudy", w == "Windy", w == "Fog", w == "Stormy", w == "Sandstorms",
                         d.multiple_deliveries.astype(float), d.festival == "Yes"]).astype(float)
    expected = np.linalg.lstsq(x, d.delivery_time_min.astype(float).values, rcond=None)[0]
    got = scoring.fit_delivery_time_weights(read_orders(spark, odd)).toPandas()
    assert np.allclose(got.weight.values, expected, atol=1e-7)


def test_absent_term_fails(spark):
    df = orders_df(spark, [order(0), cancelled(1), order(2, road_traffic_density="Jam")])
    with pytest.raises(SingularFitError):
        scoring.fit_cancellation_weights(df)
