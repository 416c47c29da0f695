"""Root causes nobody thought to check: attribute combinations with unexpectedly many cancellations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.functions.columns import hour_of_day, is_cancelled

# Attributes to combine, in alphabetical order.
ATTRIBUTES = [
    "city",
    "festival",
    "multiple_deliveries",
    "order_hour",
    "payment_type",
    "road_traffic_density",
    "type_of_order",
    "type_of_vehicle",
    "vehicle_condition",
    "weather_conditions",
]


def segment_counts(orders: DataFrame, depth: int = 3, min_rows: int = 20) -> DataFrame:
    """Orders and cancellations of every combination of up to ``depth`` attribute values.

    ``conditions`` lists 'attribute=value', or just 'attribute' for NULL; all orders
    together have none.  Equal orders are counted first, so each distinct combination of
    all attributes is dealt to the segments once, however many orders it has.
    """

    def condition(attribute: str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{attribute}="), F.col(attribute).cast("string")), F.lit(attribute))

    cells = (
        orders.withColumn("order_hour", hour_of_day()).groupBy(*ATTRIBUTES)
        .agg(F.count("*").alias("n"), F.count_if(is_cancelled()).alias("k"))
        .select("n", "k", F.array(*map(condition, ATTRIBUTES)).alias("all"))
    )
    # Positions of the attributes of each segment; past the end of the list stands none.
    none = len(ATTRIBUTES)
    chosen = [
        (*places, *[none] * (depth - size)) for size in range(depth + 1) for places in combinations(range(none), size)
    ]
    places = F.array(*(F.struct(*(F.lit(place).alias(f"p{i}") for i, place in enumerate(row))) for row in chosen))
    parts = [f"c{i}" for i in range(depth)]
    return (
        cells.select("n", "k", "all", F.inline(places))
        .groupBy(*(F.get("all", F.col(f"p{i}")).alias(part) for i, part in enumerate(parts)))
        .agg(F.sum("n").alias("total_orders"), F.sum("k").alias("cancelled_orders"))
        .where(F.col("total_orders") >= min_rows)
        .select(F.array_compact(F.array(*parts)).alias("conditions"), "total_orders", "cancelled_orders")
    )


def find_cancellation_hotspots(orders: DataFrame, depth: int = 3, min_rows: int = 20, top: int = 50) -> DataFrame:
    """The ``top`` segments with the most cancellations beyond what their parts explain.

    A segment's parts are the wider segments made by dropping one of its conditions.  The
    one with the highest cancellation rate sets how many cancellations were to be expected.
    """
    segments = segment_counts(orders, depth, min_rows).checkpoint()
    wider = segments.select(
        F.col("conditions").alias("part"), (F.col("cancelled_orders") / F.col("total_orders")).alias("rate")
    )
    conditions = F.col("conditions")
    parts = F.transform(conditions, lambda dropped: F.filter(conditions, lambda other: other != dropped))
    rates = segments.select("*", F.explode(parts).alias("part")).join(wider, "part")
    excess = F.col("cancelled_orders") - F.col("total_orders") * F.max("rate")
    return (
        rates.groupBy("conditions", "total_orders", "cancelled_orders").agg(excess.alias("excess_cancelled"))
        .orderBy(F.desc("excess_cancelled"), "conditions").limit(top)
    )
