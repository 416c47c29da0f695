"""Build the order table that the reports need: repaired, checked, one row per order.

Every row is repaired first, then judged, and only then is the latest version of each
order picked, so a correction that can't be used leaves the earlier good version in place.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.functions.columns import empty_to_null
from courierlens.operators.dedupe import pick_per_key
from courierlens.operators.lookup import lookup_join
from courierlens.operators.repeats import repeated_key_marks, split_by_marks
from courierlens.plans.history import with_line_numbers
from courierlens.plans.quality import broken_rules, city_match_keys
from courierlens.schema import DOMAINS, ORDER_COLUMNS, STRING_COLUMNS, TRAFFIC_LEVELS, WEATHER_CONDITIONS
from courierlens.sources import order_table

# Values that the reports group by, spelled as declared.
DECLARED_VALUES = {"weather_conditions": WEATHER_CONDITIONS, "road_traffic_density": TRAFFIC_LEVELS, **DOMAINS}


def _folded(value: Column) -> Column:
    """Text without outer white space and without the case of A-Z."""
    trimmed = F.regexp_replace(value, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.translate(trimmed, ascii_uppercase, ascii_lowercase)


def _declared(column: str, values: list[str]) -> Column:
    """The declared value that a spelling stands for; any other text stays."""
    value = F.col(column)
    spelled = [F.when(_folded(value) == _folded(F.lit(v)), F.lit(v)) for v in values]
    return F.when(value.isin(*values), value).otherwise(F.coalesce(*spelled, value)).alias(column)


def _standard_cities(rows: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Rows with ``_city``, the lookup's name for their city.

    Most spellings are in the lookup as they are; only the others are folded and compared.
    """
    same = Window.partitionBy("_name", "_invisible")
    names = city_dim.select("city", *city_match_keys("city")).withColumn("_standard", F.min("city").over(same))
    exact = lookup_join(rows, names.select("city", F.col("_standard").alias("_exact")), "city")
    folded = [F.when(F.col("_exact").isNull(), key).alias(name) for key, name in zip(city_match_keys("city"), ("_name", "_invisible"))]
    spelled = names.select("_name", "_invisible", F.col("_standard").alias("_folded")).distinct()
    joined = lookup_join(exact.select("*", *folded), spelled, ["_name", "_invisible"])
    return joined.withColumn("_city", F.coalesce("_exact", "_folded"))


def repair_rows(rows: DataFrame, city_dim: DataFrame, declared: dict[str, list[str]] = DECLARED_VALUES) -> DataFrame:
    """Empty text becomes NULL; cities and declared values get their one spelling."""
    filled = rows.select(*(empty_to_null(c).alias(c) if c in STRING_COLUMNS else c for c in rows.columns))
    repaired = {c: _declared(c, values) for c, values in declared.items()} | {"city": F.coalesce("_city", "city").alias("city")}
    return _standard_cities(filled, city_dim).select(*(repaired.get(c, F.col(c)) for c in rows.columns))


def judge_rows(repaired: DataFrame) -> DataFrame:
    """Add ``broken``: the (rule, column_name) pairs that keep a row out of the clean table."""
    no_id = F.struct(F.lit("required").alias("rule"), F.lit("order_id").alias("column_name"))
    missing = F.array_compact(F.array(F.when(F.col("order_id").isNull(), no_id)))
    return repaired.withColumn("broken", F.concat(missing, broken_rules()))


def build_clean_orders(
    stored: DataFrame, arrived: DataFrame, city_dim: DataFrame, table: str, quarantine: str,
    declared: dict[str, list[str]] = DECLARED_VALUES,
) -> None:
    """Replace the clean order table and write the rejected rows, with every rule they break, to a new folder.

    Stored rows are read and repaired again for each output and for the layout, which moves
    less than dealing all of them out by order id; arrived rows are kept, as parsing is dear.
    """
    arrived = arrived.select(*ORDER_COLUMNS, "line_no").persist(StorageLevel.MEMORY_AND_DISK)
    rows = with_line_numbers(stored, arrived)
    marks = repeated_key_marks(rows, "order_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judge_rows(repair_rows(rows, city_dim, declared)).where(F.size("broken") > 0).write.parquet(quarantine)
        # Repairing an order id can only remove it, so the ids may be compared before.
        single, repeated = (
            judge_rows(repair_rows(part, city_dim, declared)).where(F.size("broken") == 0).drop("broken")
            for part in split_by_marks(rows, "order_id", marks)
        )
        latest = single.unionByName(pick_per_key(repeated, "order_id", ["loaded_at", "source_file", "line_no"]))
        order_table.store_orders_by_month(latest.select(*ORDER_COLUMNS), table)
    finally:
        marks.unpersist()
        arrived.unpersist()
