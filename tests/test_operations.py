"""Hand-worked cases for the dispatch and correction reports."""

import datetime as dt
from decimal import Decimal

from courierlens.plans import operations
from tests.fixtures import cancelled, order, orders_df

POOLED = operations.POOLED_PARTNER


def test_stuck_threshold_is_inclusive_and_city_totals_cover_all_partners(spark):
    rows = [
        order(0, delivery_time_min=Decimal("150.0")),
        order(1, delivery_time_min=Decimal("149.9")),
        order(2, delivery_person_id="ARVRES00001DEL02", delivery_time_min=Decimal("30.0")),
        order(3, delivery_time_min=None),
        order(4, order_status="Cancelled", delivery_time_min=Decimal("400.0")),
        order(5, city=None, delivery_time_min=Decimal("600.0")),
    ]
    got = [tuple(r) for r in operations.stuck_orders_by_city(orders_df(spark, rows)).collect()]
    assert got == [
        ("Arvapur", "ARVRES00001DEL01", 3, 1, 33.33, 150.0, 4, 1, 25.0),
        (None, "ARVRES00001DEL01", 1, 1, 100.0, 600.0, 1, 1, 100.0),
    ]


def test_partner_load_keeps_pooled_and_unassigned_apart(spark):
    rows = [
        order(0, delivery_person_id="A"),
        order(1, delivery_person_id="A"),
        order(2, delivery_person_id="B"),
        order(3, delivery_person_id=POOLED),
        order(4, delivery_person_id=None),
        order(5, delivery_person_id="C", order_status="delivered"),
        order(6, delivery_person_id="D", order_time="7:5"),
        order(7, delivery_person_id=POOLED, order_time="19:00:00"),
    ]
    got = [tuple(r) for r in operations.partner_hourly_load(orders_df(spark, rows)).collect()]
    assert got == [
        ("Arvapur", 12, 5, 1, 1, 2, 1.5),
        ("Arvapur", 19, 1, 1, 0, 0, None),
        ("Arvapur", None, 1, 0, 0, 1, 1.0),
    ]


def test_correction_moves_an_order_between_versions(spark):
    first = dt.datetime(2026, 3, 1, 18, 0, 0)
    later = dt.datetime(2026, 3, 5, 9, 0, 0)
    rows = [
        # Delivered, then corrected to cancelled four days later.
        order(0, loaded_at=first),
        cancelled(0, loaded_at=later),
        # An exact repeat changes nothing.
        order(1, loaded_at=first),
        order(1, loaded_at=first),
        # A correction that moves the order into April.
        order(2, loaded_at=first),
        order(2, loaded_at=later, order_date=dt.date(2026, 4, 2)),
        # Two rows loaded together from one file: the greater tuple is the latest.
        order(3, loaded_at=first, order_value_inr=Decimal("100.00")),
        order(3, loaded_at=first, order_value_inr=Decimal("250.00")),
    ]
    got = [tuple(r) for r in operations.correction_impact_by_month(orders_df(spark, rows)).collect()]
    assert got == [
        ("2026-03", 4, 3, 2, 0, 1, 0.0, 33.33, 33.33,
         Decimal("400.00"), Decimal("350.00"), Decimal("-50.00")),
        ("2026-04", 0, 1, 1, 0, 0, None, 0.0, None,
         Decimal("0.00"), Decimal("100.00"), Decimal("100.00")),
    ]
