"""Hand-worked edge cases: rounding, ties, NULL groups, empty input, thresholds."""

from decimal import Decimal

import pytest

from courierlens.plans import kpis, rca, scoring
from tests.fixtures import cancelled, city_dim_df, order, orders_df


def reasons_table(spark, counts):
    rows, i = [], 0
    for reason, n in counts:
        for _ in range(n):
            rows.append(cancelled(i, reason=reason))
            i += 1
    return orders_df(spark, rows)


def test_rank_after_rounding(spark):
    # Two delay cells with means 38.94 and 38.86.
    rows = [order(i, road_traffic_density="High", delivery_time_min=Decimal(v))
            for i, v in enumerate(["38.9", "38.9", "38.9", "38.9", "39.1"])]
    rows += [order(10 + i, road_traffic_density="Low", delivery_time_min=Decimal(v))
             for i, v in enumerate(["38.8", "38.8", "38.9", "38.9", "38.9"])]
    df = orders_df(spark, rows)
    exact = {r[0]: r[4] for r in rca.delay_drivers(df, "exact").collect()}
    rounded = {r[0]: r[4] for r in rca.delay_drivers(df, "rounded").collect()}
    assert exact == {"High": 1, "Low": 2}
    assert rounded == {"High": 1, "Low": 1}


@pytest.mark.parametrize(
    "mode,expected",
    [("peers", [41.7, 91.7, 91.7, 100.0]), ("rows", [41.7, 66.7, 91.7, 100.0])],
)
def test_pareto_ties(spark, mode, expected):
    df = reasons_table(spark, [("A", 5), ("B", 3), ("C", 3), ("D", 1)])
    got = [r.cumulative_pct for r in rca.cancellation_reasons(df, mode).collect()]
    assert got == expected


@pytest.mark.parametrize(
    "mode,expected", [("rounded", [33.3, 66.6, 99.9]), ("rows", [33.3, 66.7, 100.0])]
)
def test_pareto_drift(spark, mode, expected):
    df = reasons_table(spark, [("A", 1), ("B", 1), ("C", 1)])
    got = [r.cumulative_pct for r in rca.cancellation_reasons(df, mode).collect()]
    assert got == expected


def test_half_rates(spark):
    rows = [cancelled(0)] + [order(i) for i in range(1, 32)]
    rows += [cancelled(100 + i, city="Belmora") for i in range(23)]
    rows += [order(200 + i, city="Belmora") for i in range(137)]
    got = {r.city: r.cancellation_rate_pct for r in rca.city_rca(orders_df(spark, rows)).collect()}
    assert got == {"Arvapur": 3.13, "Belmora": 14.38}


def test_near_half_mean(spark):
    rows = [order(i, delivery_time_min=Decimal("37.3")) for i in range(10000)]
    rows += [order(20000 + i, delivery_time_min=Decimal("37.2")) for i in range(10001)]
    got = kpis.headline_kpis(orders_df(spark, rows)).first()
    assert got.avg_delivery_time_min == 37.2


def test_tied_cut(spark):
    rows = [order(p * 100 + j, delivery_person_id=f"P{p:02d}") for p in range(11) for j in range(15)]
    got = [r.delivery_person_id for r in kpis.partner_leaderboard(orders_df(spark, rows)).collect()]
    assert got == [f"P{p:02d}" for p in range(10)]


def test_all_cancelled_city(spark):
    rows = [order(0), cancelled(1, city="Belmora"), cancelled(2, city="Belmora")]
    out = {r.city: r for r in kpis.city_performance(orders_df(spark, rows), city_dim_df(spark)).collect()}
    assert out["Belmora"].revenue_inr == Decimal("0.00")
    assert out["Belmora"].cancellation_rate_pct == 100.0
    assert out["Belmora"].revenue_rank == 2
    assert {r.city: r.avg_delivery_time_min for r in rca.city_rca(orders_df(spark, rows)).collect()}["Belmora"] is None


def test_null_segments(spark):
    rows = [order(0), order(1, road_traffic_density=None, weather_conditions=None, festival=None),
            cancelled(2, reason=None)]
    df = orders_df(spark, rows)
    traffic = {r.road_traffic_density: r.total_orders for r in rca.cancellation_by_traffic(df).collect()}
    assert traffic == {"Low": 2, None: 1}
    fest = {r.festival: r.avg_orders_per_day for r in rca.festival_effect(df).collect()}
    assert fest[None] is None and fest["No"] == 2.0
    reasons = {r.cancellation_reason: r.occurrences for r in rca.cancellation_reasons(df).collect()}
    assert reasons == {None: 1}


def test_zero_month(spark):
    import datetime as dt

    rows = [order(0, order_date=dt.date(2026, 3, 5), order_value_inr=Decimal("100.00")),
            cancelled(1, order_date=dt.date(2026, 4, 5)),
            order(2, order_date=dt.date(2026, 5, 5), order_value_inr=Decimal("50.00"))]
    got = [r.revenue_growth_pct for r in kpis.monthly_trend(orders_df(spark, rows)).collect()]
    assert got == [None, -100.0, None]


def test_month_gap_and_null_month(spark):
    import datetime as dt

    rows = [order(0, order_date=dt.date(2026, 3, 5), order_value_inr=Decimal("100.00")),
            order(1, order_date=dt.date(2026, 5, 5), order_value_inr=Decimal("150.00")),
            order(2, order_date=None, order_value_inr=Decimal("10.00"))]
    out = kpis.monthly_trend(orders_df(spark, rows)).collect()
    assert [(r.month, r.revenue_change_vs_prev_month, r.revenue_growth_pct) for r in out] == [
        ("2026-03", None, None), ("2026-05", Decimal("50.00"), 50.0), (None, None, None)]


def test_stray_reason(spark):
    rows = [order(0, cancellation_reason="Traffic Delay"), order(1, cancellation_reason=""),
            cancelled(2, reason=""), cancelled(3, reason="Traffic Delay")]
    got = {r.cancellation_reason: r.occurrences for r in rca.cancellation_reasons(orders_df(spark, rows)).collect()}
    assert got == {None: 1, "Traffic Delay": 1}


def test_empty(spark):
    df = orders_df(spark, [])
    h = kpis.headline_kpis(df).collect()
    assert len(h) == 1
    assert (h[0].total_orders, h[0].delivered_orders, h[0].cancelled_orders) == (0, 0, 0)
    assert h[0].cancellation_rate_pct is None and h[0].revenue_inr is None
    assert h[0].avg_delivery_time_min is None and h[0].avg_order_value_inr is None
    for report in (kpis.monthly_trend, kpis.peak_hour_volume, rca.cancellation_reasons, rca.delay_drivers,
                   rca.rca_cancellations_by_segment, rca.traffic_weather_heatmap):
        assert report(df).count() == 0
    roll = kpis.region_rollup(df, city_dim_df(spark)).collect()
    assert [(r.level, r.total_orders, r.revenue_inr) for r in roll] == [("all", 0, Decimal("0.00"))]


def test_thresholds(spark):
    rows = [order(i, delivery_person_id="P14") for i in range(14)]
    rows += [order(100 + i, delivery_person_id="P15") for i in range(15)]
    got = [r.delivery_person_id for r in kpis.partner_leaderboard(orders_df(spark, rows)).collect()]
    assert got == ["P15"]
    cells = [order(i, weather_conditions="Fog") for i in range(19)]
    cells += [order(100 + i, weather_conditions="Sunny") for i in range(20)]
    got = [r.weather_conditions for r in rca.traffic_weather_heatmap(orders_df(spark, cells)).collect()]
    assert got == ["Sunny"]


def test_missing_time(spark):
    rows = [order(0, delivery_time_min=Decimal("30.0")), order(1, delivery_time_min=None)]
    got = rca.delay_drivers(orders_df(spark, rows)).first()
    assert (got.delivered_orders, got.avg_delivery_time_min) == (2, 30.0)


def test_unseen_segment(spark):
    out = rca.rca_segment_blocks(orders_df(spark, [order(0)])).collect()
    jam = [r for r in out if r.dimension == "road_traffic_density" and r.segment_value == "Jam"][0]
    assert (jam.position, jam.total_orders, jam.cancelled_orders, jam.cancellation_rate_pct) == (4, 0, 0, None)


def test_worst_case_score(spark):
    row = order(0, road_traffic_density="Jam", weather_conditions="Stormy", festival="Yes",
                multiple_deliveries=3, distance_km=Decimal("25.00"))
    df = orders_df(spark, [row])
    assert scoring.cancellation_risk(df).first().p_cancel == Decimal("0.33")
    probs = {r.cancellation_reason: r.probability for r in scoring.reason_propensity(df).collect()}
    assert probs["Weather Disruption"] == pytest.approx(0.33 / 1.30)
    assert sum(probs.values()) == pytest.approx(1.0)
    assert scoring.expected_delivery_time(df).first().expected_minutes == 90.0


def test_expected_time_unknown_category(spark):
    df = orders_df(spark, [order(0, weather_conditions="Hail"), order(1, distance_km=None)])
    assert [r.expected_minutes for r in scoring.expected_delivery_time(df).collect()] == [None, None]


def test_distance_band_edges(spark):
    rows = [
        order(0, distance_km=Decimal("4.99"), delivery_time_min=Decimal("20.0")),
        order(1, distance_km=Decimal("5.00"), delivery_time_min=Decimal("30.0")),
        cancelled(2, distance_km=Decimal("9.99")),
        order(3, distance_km=None),
    ]
    got = [tuple(r) for r in rca.delay_by_distance_band(orders_df(spark, rows)).collect()]
    assert got == [
        (0, 5, 1, 0.0, 1, 20.0),
        (5, 10, 2, 50.0, 1, 30.0),
        (None, None, 1, 0.0, 1, 30.0),
    ]


def test_vehicle_rca_keeps_null_groups(spark):
    rows = [order(0), cancelled(1), order(2, type_of_vehicle=None), order(3, vehicle_condition=None)]
    got = [tuple(r) for r in rca.vehicle_rca(orders_df(spark, rows)).collect()]
    assert got == [
        ("scooter", 1, 2, 50.0, 1, 30.0),
        ("scooter", None, 1, 0.0, 1, 30.0),
        (None, 1, 1, 0.0, 1, 30.0),
    ]
