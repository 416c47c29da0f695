"""Column names, Spark types and value domains of the delivery-order data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of the order extract, in file order, with their Spark types.
EXTRACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("delivery_person_id", T.StringType()),
    ("delivery_person_age", T.ShortType()),
    ("delivery_person_rating", T.DecimalType(2, 1)),
    ("city", T.StringType()),
    ("order_date", T.DateType()),
    ("order_time", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("road_traffic_density", T.StringType()),
    ("vehicle_condition", T.ShortType()),
    ("type_of_order", T.StringType()),
    ("type_of_vehicle", T.StringType()),
    ("multiple_deliveries", T.ShortType()),
    ("festival", T.StringType()),
    ("distance_km", T.DecimalType(5, 2)),
    ("order_value_inr", T.DecimalType(8, 2)),
    ("payment_type", T.StringType()),
    ("order_status", T.StringType()),
    ("cancellation_reason", T.StringType()),
    ("delivery_time_min", T.DecimalType(5, 1)),
]
EXTRACT_COLUMNS: list[str] = [name for name, _ in EXTRACT_FIELDS]

# The stored order table adds where and when each row was loaded.
LOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
]
ORDER_FIELDS = EXTRACT_FIELDS + LOAD_FIELDS
ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_FIELDS])
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

CITY_DIM_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("tier", T.ShortType(), True),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_arrived_at", T.TimestampNTZType(), True),
    ]
)

STRING_COLUMNS = [n for n, t in ORDER_FIELDS if isinstance(t, T.StringType)]

DELIVERED = "Delivered"
CANCELLED = "Cancelled"

# Declared traffic levels, in the order the dashboard lists them.
TRAFFIC_LEVELS = ["Low", "Medium", "High", "Jam"]
# Weather conditions known to the expected-time rule.
WEATHER_CONDITIONS = ["Sunny", "Cloudy", "Fog", "Windy", "Stormy", "Sandstorms"]
# Festival flag values, in dashboard order.
FESTIVAL_VALUES = ["Yes", "No"]
# Cancellation reasons, in the order the scoring rule lists them.
CANCELLATION_REASONS = [
    "Customer Cancelled",
    "Restaurant Delay",
    "Delivery Partner Unavailable",
    "Weather Disruption",
    "Traffic Delay",
]

# Columns that must be present on every order row.
REQUIRED_COLUMNS = [
    "delivery_person_id",
    "city",
    "order_date",
    "order_time",
    "order_value_inr",
    "order_status",
]
# Allowed values of the two enumerated columns.
DOMAINS = {
    "festival": ["Yes", "No"],
    "order_status": ["Delivered", "Cancelled"],
}
# Declared maximum text length per column, in characters.
LENGTH_LIMITS = {
    "order_id": 15,
    "delivery_person_id": 20,
    "city": 30,
    "weather_conditions": 20,
    "road_traffic_density": 10,
    "type_of_order": 15,
    "type_of_vehicle": 20,
    "payment_type": 10,
    "cancellation_reason": 40,
}
# Unsigned tiny-integer columns and their storable range.
TINYINT_COLUMNS = ["delivery_person_age", "vehicle_condition", "multiple_deliveries"]
TINYINT_RANGE = (0, 255)

# Lookup-table text limits.
CITY_DIM_LIMITS = {"city": 30, "region": 15}
