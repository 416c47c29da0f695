"""Load and check the city lookup before it is used for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.schema import CITY_DIM_LIMITS, TINYINT_RANGE


class LookupError_(ValueError):
    """The city lookup cannot serve as a lookup table."""


def check_city_dim(city_dim: DataFrame) -> dict[str, int]:
    """Counts of each kind of violation, from one aggregate over the lookup."""
    lo, hi = TINYINT_RANGE
    row = city_dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(
            F.col("city").isNull() | F.col("region").isNull() | F.col("tier").isNull()
        ).alias("null_values"),
        (F.count("city") - F.count_distinct("city")).alias("repeated_city"),
        F.count_if(
            (F.length("city") > CITY_DIM_LIMITS["city"])
            | (F.length("region") > CITY_DIM_LIMITS["region"])
        ).alias("too_long"),
        F.count_if((F.col("tier") < lo) | (F.col("tier") > hi)).alias("tier_out_of_range"),
    ).first()
    return row.asDict()


def load_city_dim(city_dim: DataFrame) -> DataFrame:
    """The lookup with its declared types; raises when it has NULLs, repeats or bad values."""
    found = check_city_dim(city_dim)
    problems = {k: v for k, v in found.items() if k != "rows" and v}
    if problems:
        raise LookupError_(f"city lookup rejected: {problems}")
    return city_dim.select(
        F.col("city").cast("string"), F.col("region").cast("string"), F.col("tier").cast("smallint")
    )


LOAD_CITY_DIM_SQL = "SELECT city, region, tier::SMALLINT AS tier FROM city_dim"
