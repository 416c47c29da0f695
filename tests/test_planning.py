"""Fleet peaks, rate drivers, rule backtest and forecast: hand-worked cases and plain versions."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens.plans import fleet, forecast, rate_changes, scoring
from courierlens.sources.tables import read_city_dim, read_orders
from tests.fixtures import cancelled, city_dim_df, order, orders_df

DAY = dt.date(2026, 3, 1)


def trip(i, time, minutes, day=DAY, **fields):
    return order(i, order_date=day, order_time=time, delivery_time_min=Decimal(minutes), **fields)


def test_peaks_carry_over_midnight_and_count_orders_once(spark):
    rows = [
        trip(0, "12:00:00", "30.0"), trip(1, "12:10:00", "30.0"),
        # The order before ends at the moment this one starts.
        trip(2, "12:40:00", "5.0"),
        # Stored twice with other times: one order under way from 12:20 to 12:50.
        trip(3, "12:20:00", "20.0"), trip(3, "12:30:00", "20.0"),
        # Under way for two days and a half, with a short trip on the last of them.
        trip(4, "23:50:00", "3000.0", city="Belmora"), trip(5, "08:00:00", "10.0", DAY + dt.timedelta(days=2), city="Belmora"),
        trip(6, "12:00:00", "0.0"), trip(7, "7:5", "30.0"), cancelled(8), trip(9, "23:00:00", "60.0", city=None),
    ]
    found = [tuple(r) for r in fleet.peak_concurrent_deliveries(orders_df(spark, rows)).collect()]

    def at(day, hour=0, minute=0):
        return dt.datetime(2026, 3, day, hour, minute)

    assert found == [
        (None, DAY, 1, at(1, 23)),
        ("Arvapur", DAY, 3, at(1, 12, 20)),
        ("Belmora", DAY, 1, at(1, 23, 50)),
        ("Belmora", DAY + dt.timedelta(days=1), 1, at(2)),
        ("Belmora", DAY + dt.timedelta(days=2), 2, at(3, 8)),
        ("Belmora", DAY + dt.timedelta(days=3), 1, at(4)),
    ]


def test_a_busy_day_is_summed_before_it_is_sorted(spark):
    rows = orders_df(spark, [trip(i, "12:00:00", "30.0") for i in range(500)])
    changes = fleet.load_changes(fleet.deliveries_under_way(rows))
    assert sorted((r.second, r.change) for r in changes.collect()) == [(43_200, 500), (45_000, -500)]


def test_rate_drivers_add_up_to_the_change(spark, odd):
    orders = read_orders(spark, odd)
    effects = rate_changes.cancellation_rate_drivers(orders)
    sums = effects.groupBy("month", "dimension").agg(F.sum(F.col("mix_effect") + F.col("rate_effect")).alias("change"))
    months = orders.where("order_date IS NOT NULL").groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
    rates = sorted(months.agg((100 * F.count_if(F.col("order_status") == "Cancelled") / F.count("*")).alias("rate")).collect())
    change = {b.month: b.rate - a.rate for a, b in zip(rates, rates[1:])}
    found = sums.collect()
    assert len(found) == 4 * len(change)
    assert all(row.change == pytest.approx(change[row.month], abs=1e-9) for row in found)


def test_rate_drivers_of_a_segment_that_appears(spark):
    april = dt.date(2026, 4, 1)
    rows = [order(0), order(1), order(2), cancelled(3), order(4, order_date=april), cancelled(5, order_date=april, festival="Yes")]
    found = {r.segment_value: r for r in rate_changes.cancellation_rate_drivers(orders_df(spark, rows), ["festival"]).collect()}
    # Rates: 25 and 50 overall; 'No' falls from 25 to 0, 'Yes' is new with a rate of 100.
    assert (found["Yes"].mix_effect, found["Yes"].rate_effect) == (0.5 * (100 - 37.5), 0)
    assert (found["No"].mix_effect, found["No"].rate_effect) == (-0.5 * (12.5 - 37.5), -25 * 0.75)
    assert found["No"].previous_month == "2026-03"


def test_backtest_equals_a_fit_on_all_earlier_rows(spark, sf0001):
    orders = read_orders(spark, sf0001)
    terms = [term.alias(f"x{i}") for i, term in enumerate(scoring.risk_terms().values())]
    known = orders.where("order_date IS NOT NULL AND order_status IN ('Delivered', 'Cancelled')")
    rows = known.select(F.date_format("order_date", "yyyy-MM"), (F.col("order_status") == "Cancelled").cast("int"), scoring.p_cancel(), *terms).collect()
    month, label, fixed = (np.array(column) for column in list(zip(*rows))[:3])
    x = np.array([row[3:] for row in rows], dtype=float)
    found = scoring.backtest_cancellation_rules(orders).collect()
    assert [r.month for r in found] == sorted(set(month))[1:]
    for row in found:
        before, now = month < row.month, month == row.month
        weights, _, rank, _ = np.linalg.lstsq(x[before], label[before], rcond=None)
        error = np.mean((x[now] @ weights - label[now]) ** 2) if rank == len(terms) else None
        assert row.refitted_error == (error if error is None else pytest.approx(error, abs=1e-9))
        assert row.fixed_error == pytest.approx(np.mean((fixed[now].astype(float) - label[now]) ** 2), abs=1e-9)
        assert (row.orders, row.cancelled_orders) == (now.sum(), label[now].sum())
    later = scoring.backtest_cancellation_rules(orders.where("order_date < '2026-01-01'")).collect()
    assert later == found[: len(later)]


def test_scores_take_other_rules(spark):
    rows = orders_df(spark, [order(0, road_traffic_density="Jam", festival="Yes", multiple_deliveries=1)])
    risk = scoring.RiskRule(base="0.20", traffic={"Jam": "0.30"}, festival="0.40", stacked_min=1, cap="0.80")
    assert scoring.cancellation_risk(rows, risk).first().p_cancel == Decimal("0.80")
    reasons = scoring.ReasonRule(boost="1.00", traffic=("Jam",))
    found = {r.cancellation_reason: r.probability for r in scoring.reason_propensity(rows, reasons).collect()}
    assert found["Traffic Delay"] == pytest.approx(1.12 / 2) and found["Customer Cancelled"] == pytest.approx(0.32 / 2)
    time = scoring.TimeRule(base="1", per_km="2", traffic={"Jam": "3"}, weather={"Sunny": "4"}, per_stacked="5", festival="6", bounds=("0", "28"))
    assert scoring.expected_delivery_time(rows, time).first().expected_minutes == 28.0


@pytest.mark.parametrize("weeks", [4, 10, 20])
def test_forecast_beats_the_weekday_mean(spark, sf001, weeks):
    orders, cities = read_orders(spark, sf001), read_city_dim(spark, sf001)
    cutoff = dt.date(2026, 6, 30) - dt.timedelta(weeks=weeks)
    found = forecast.forecast_city_orders(orders, cities, cutoff).collect()
    assert len(found) == 28 * cities.count() and all(r.expected_orders >= 0 for r in found)
    counts = {(r.city, r.order_date): r["count"] for r in orders.groupBy("city", "order_date").count().collect()}
    actual = np.array([counts.get((r.city, r.order_date), 0) for r in found])
    expected = np.array([r.expected_orders for r in found])
    # The mean of the city's same weekdays over the eight weeks up to the cutoff.
    days = [[r.order_date - dt.timedelta(weeks=w) for w in range(1, 13)] for r in found]
    past = [[d for d in same if cutoff - dt.timedelta(days=56) < d <= cutoff] for same in days]
    baseline = np.array([sum(counts.get((r.city, d), 0) for d in same) / 8 for r, same in zip(found, past)])
    assert ((expected - actual) ** 2).sum() <= ((baseline - actual) ** 2).sum()
    again = forecast.forecast_city_orders(orders.where(orders.order_date <= cutoff), cities, cutoff).collect()
    assert [r.expected_orders for r in again] == pytest.approx(expected.tolist())


def test_forecast_of_short_or_missing_history(spark):
    rows = [order(i, order_date=DAY + dt.timedelta(days=i % 3)) for i in range(30)]
    found = forecast.forecast_city_orders(orders_df(spark, rows), city_dim_df(spark), DAY + dt.timedelta(days=2)).collect()
    expected = {r.city: r.expected_orders for r in found}
    assert expected["Arvapur"] == pytest.approx(10, rel=0.1) and expected["Belmora"] == 0
    nothing = forecast.forecast_city_orders(orders_df(spark, rows), city_dim_df(spark), DAY - dt.timedelta(days=9)).collect()
    assert len(nothing) == 84 and not any(r.expected_orders for r in nothing)
    with pytest.raises(ValueError):
        forecast.forecast_city_orders(orders_df(spark, []), city_dim_df(spark))
