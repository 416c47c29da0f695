"""Small hand-built order tables for edge cases.

Every row starts from a plain delivered order and overrides a few fields;
the values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from courierlens.schema import CITY_DIM_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA

BASE = {
    "order_id": "ORD100000",
    "delivery_person_id": "ARVRES00001DEL01",
    "delivery_person_age": 30,
    "delivery_person_rating": Decimal("4.5"),
    "city": "Arvapur",
    "order_date": dt.date(2026, 3, 1),
    "order_time": "12:30:00",
    "weather_conditions": "Sunny",
    "road_traffic_density": "Low",
    "vehicle_condition": 1,
    "type_of_order": "Meal",
    "type_of_vehicle": "scooter",
    "multiple_deliveries": 0,
    "festival": "No",
    "distance_km": Decimal("5.00"),
    "order_value_inr": Decimal("100.00"),
    "payment_type": "UPI",
    "order_status": "Delivered",
    "cancellation_reason": None,
    "delivery_time_min": Decimal("30.0"),
    "source_file": "extract/orders_20260301_0000.csv",
    "loaded_at": dt.datetime(2026, 3, 1, 18, 0, 0),
}

CITIES = [("Arvapur", "South", 1), ("Belmora", "West", 2), ("Corvanth", "North", 3)]


def order(i: int = 0, **fields) -> tuple:
    row = dict(BASE, order_id=f"ORD{100000 + i}")
    row.update(fields)
    return tuple(row[c] for c in ORDER_COLUMNS)


def cancelled(i: int = 0, reason: str | None = "Customer Cancelled", **fields) -> tuple:
    return order(
        i, order_status="Cancelled", cancellation_reason=reason, delivery_time_min=None, **fields
    )


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def city_dim_df(spark, rows=CITIES):
    return spark.createDataFrame(rows, CITY_DIM_SCHEMA)
