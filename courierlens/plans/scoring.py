"""Fixed scoring rules and their comparison with observed outcomes, plus refits.

The rules are the hand-picked ones used to simulate order outcomes: an
additive cancellation risk, reason weights given a cancellation, and an
expected delivery time.  Scores are per-row decimal expressions (no shuffle);
comparisons aggregate them per score value or per cell; refits reduce the
rows to sufficient statistics in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.functions.columns import clip, month_key
from courierlens.functions.measures import COUNT_TYPE, rate_pct
from courierlens.operators.regression import (
    SingularFitError,
    cross_products_by,
    indicator_patterns,
    least_squares,
    logistic_from_patterns,
    solve_normal_equations,
    weights_frame,
)
from courierlens.plans import sql as S
from courierlens.schema import CANCELLATION_REASONS, CANCELLED, DELIVERED

@dataclass(frozen=True)
class RiskRule:
    """Weights of the additive cancellation risk: a base, one weight per condition that holds, and a cap."""

    base: str = "0.05"
    traffic: dict[str, str] = field(default_factory=lambda: {"Jam": "0.10", "High": "0.05"})
    weather: dict[str, str] = field(default_factory=lambda: {"Stormy": "0.09", "Sandstorms": "0.09", "Fog": "0.04"})
    festival: str = "0.06"
    stacked_min: int = 2
    stacked: str = "0.03"
    cap: str = "0.55"


@dataclass(frozen=True)
class ReasonRule:
    """Weight of each reason given a cancellation, and what bad weather and heavy traffic add to theirs."""

    weights: dict[str, str] = field(
        default_factory=lambda: {
            "Customer Cancelled": "0.32",
            "Restaurant Delay": "0.22",
            "Delivery Partner Unavailable": "0.16",
            "Weather Disruption": "0.18",
            "Traffic Delay": "0.12",
        }
    )
    boost: str = "0.15"
    weather: tuple[str, ...] = ("Stormy", "Sandstorms", "Fog")
    traffic: tuple[str, ...] = ("High", "Jam")


@dataclass(frozen=True)
class TimeRule:
    """Expected delivery minutes: a base, minutes per km, per condition and per stacked delivery, within bounds."""

    base: str = "18"
    per_km: str = "1.6"
    traffic: dict[str, str] = field(default_factory=lambda: {"Low": "0", "Medium": "4", "High": "9", "Jam": "16"})
    weather: dict[str, str] = field(
        default_factory=lambda: {"Sunny": "0", "Cloudy": "1", "Windy": "2", "Fog": "6", "Stormy": "10", "Sandstorms": "9"}
    )
    per_stacked: str = "4.5"
    festival: str = "6"
    bounds: tuple[str, str] = ("10", "90")


RISK_RULE, REASON_RULE, TIME_RULE = RiskRule(), ReasonRule(), TimeRule()


def _dec(v: str) -> Column:
    return F.lit(Decimal(v))


def _mapped(column: str, mapping: dict[str, str], default: str | None) -> Column:
    expr = None
    for key, value in mapping.items():
        cond = F.col(column) == F.lit(key)
        expr = F.when(cond, _dec(value)) if expr is None else expr.when(cond, _dec(value))
    return expr.otherwise(_dec(default)) if default is not None else expr


def p_cancel(rule: RiskRule = RISK_RULE) -> Column:
    """The additive cancellation-risk score, exact to 2 decimals."""
    festival = F.when(F.col("festival") == F.lit("Yes"), _dec(rule.festival)).otherwise(_dec("0"))
    stacked = F.when(F.col("multiple_deliveries") >= rule.stacked_min, _dec(rule.stacked)).otherwise(_dec("0"))
    total = (
        _dec(rule.base)
        + _mapped("road_traffic_density", rule.traffic, "0")
        + _mapped("weather_conditions", rule.weather, "0")
        + festival
        + stacked
    )
    return F.least(total, _dec(rule.cap)).cast("decimal(3,2)")


def cancellation_risk(orders: DataFrame, rule: RiskRule = RISK_RULE) -> DataFrame:
    """Every row with its cancellation-risk score p_cancel."""
    return orders.select("order_id", "source_file", "loaded_at", p_cancel(rule).alias("p_cancel"))


_P_CANCEL_SQL = """
least(0.05
  + CASE road_traffic_density WHEN 'Jam' THEN 0.10 WHEN 'High' THEN 0.05 ELSE 0 END
  + CASE WHEN weather_conditions IN ('Stormy', 'Sandstorms') THEN 0.09 WHEN weather_conditions = 'Fog' THEN 0.04 ELSE 0 END
  + CASE WHEN festival = 'Yes' THEN 0.06 ELSE 0 END
  + CASE WHEN multiple_deliveries >= 2 THEN 0.03 ELSE 0 END, 0.55)::DECIMAL(3,2)
"""

CANCELLATION_RISK_SQL = f"""
SELECT order_id, source_file, loaded_at, {_P_CANCEL_SQL} AS p_cancel FROM delivery_orders
"""


def reason_weights(rule: ReasonRule = REASON_RULE) -> dict[str, Column]:
    """Each reason's weight for a row, boosts applied."""
    out = {r: _dec(w) for r, w in rule.weights.items()}
    for reason, column, values in (
        ("Weather Disruption", "weather_conditions", rule.weather), ("Traffic Delay", "road_traffic_density", rule.traffic)
    ):
        out[reason] = out[reason] + F.when(F.col(column).isin(*values), _dec(rule.boost)).otherwise(_dec("0"))
    return out


def reason_probabilities(rule: ReasonRule = REASON_RULE) -> dict[str, Column]:
    w = reason_weights(rule)
    total = sum(w.values(), _dec("0")).cast("double")
    return {r: v.cast("double") / total for r, v in w.items()}


def reason_propensity(orders: DataFrame, rule: ReasonRule = REASON_RULE) -> DataFrame:
    """Five rows per order: each reason's probability given that the order is cancelled."""
    probs = reason_probabilities(rule)
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("cancellation_reason"), probs[r].alias("probability"))
            for r in CANCELLATION_REASONS
        ]
    )
    return orders.select("order_id", "source_file", "loaded_at", F.inline(rows))


_W_WEATHER = "CASE WHEN weather_conditions IN ('Stormy', 'Sandstorms', 'Fog') THEN 0.15 ELSE 0 END"
_W_TRAFFIC = "CASE WHEN road_traffic_density IN ('High', 'Jam') THEN 0.15 ELSE 0 END"
_W_TOTAL = f"(1.00 + {_W_WEATHER} + {_W_TRAFFIC})"
_REASON_PROB_SQL = {
    "Customer Cancelled": f"0.32 / {_W_TOTAL}",
    "Restaurant Delay": f"0.22 / {_W_TOTAL}",
    "Delivery Partner Unavailable": f"0.16 / {_W_TOTAL}",
    "Weather Disruption": f"(0.18 + {_W_WEATHER}) / {_W_TOTAL}",
    "Traffic Delay": f"(0.12 + {_W_TRAFFIC}) / {_W_TOTAL}",
}

REASON_PROPENSITY_SQL = "\nUNION ALL\n".join(
    f"SELECT order_id, source_file, loaded_at, '{r}' AS cancellation_reason, "
    f"({p})::DOUBLE AS probability FROM delivery_orders"
    for r, p in _REASON_PROB_SQL.items()
)


def _exact_minutes(rule: TimeRule) -> Column:
    """Rule-expected minutes as a decimal, clipped and rounded to 1 decimal; NULL for unknown inputs."""
    festival = F.when(F.col("festival") == F.lit("Yes"), _dec(rule.festival)).otherwise(_dec("0"))
    raw = (
        _dec(rule.base)
        + _dec(rule.per_km) * F.col("distance_km")
        + _mapped("road_traffic_density", rule.traffic, None)
        + _mapped("weather_conditions", rule.weather, None)
        + _dec(rule.per_stacked) * F.col("multiple_deliveries")
        + festival
    )
    return F.round(clip(raw, *(Decimal(bound) for bound in rule.bounds)), 1)


def expected_delivery_time(orders: DataFrame, rule: TimeRule = TIME_RULE) -> DataFrame:
    """Every row with its rule-expected delivery minutes."""
    minutes = _exact_minutes(rule).cast("double")
    return orders.select("order_id", "source_file", "loaded_at", minutes.alias("expected_minutes"))


_EXPECTED_RAW_SQL = """
(18 + 1.6 * distance_km
 + CASE road_traffic_density WHEN 'Low' THEN 0 WHEN 'Medium' THEN 4 WHEN 'High' THEN 9 WHEN 'Jam' THEN 16 END
 + CASE weather_conditions WHEN 'Sunny' THEN 0 WHEN 'Cloudy' THEN 1 WHEN 'Windy' THEN 2 WHEN 'Fog' THEN 6
     WHEN 'Stormy' THEN 10 WHEN 'Sandstorms' THEN 9 END
 + 4.5 * multiple_deliveries + CASE WHEN festival = 'Yes' THEN 6 ELSE 0 END)
"""
_EXPECTED_TENTHS_SQL = (
    f"CASE WHEN {_EXPECTED_RAW_SQL} IS NOT NULL THEN "
    + S.round_div(f"least(greatest({_EXPECTED_RAW_SQL}, 10), 90) * 1000", "100", 0)
    + " END"
)

EXPECTED_DELIVERY_TIME_SQL = f"""
SELECT order_id, source_file, loaded_at, ({_EXPECTED_TENTHS_SQL} / 10)::DOUBLE AS expected_minutes
FROM delivery_orders
"""


def risk_band_calibration(orders: DataFrame) -> DataFrame:
    """Observed cancellation rate against the rule's score, per score value."""
    cells = orders.groupBy(p_cancel().alias("p_cancel")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED)).alias("cancelled_orders"),
    )
    return cells.select(
        "p_cancel",
        "total_orders",
        "cancelled_orders",
        rate_pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        (F.col("p_cancel") * 100).cast("double").alias("expected_rate_pct"),
    ).orderBy("p_cancel")


RISK_BAND_CALIBRATION_SQL = f"""
SELECT p_cancel, count(*)::BIGINT AS total_orders, {S.count_if(S.CANCELLED)}::BIGINT AS cancelled_orders,
       {S.rate(S.count_if(S.CANCELLED), 'count(*)')} AS cancellation_rate_pct,
       (p_cancel * 100)::DOUBLE AS expected_rate_pct
FROM (SELECT *, {_P_CANCEL_SQL} AS p_cancel FROM delivery_orders) GROUP BY p_cancel ORDER BY p_cancel
"""


def expected_vs_actual_delay(orders: DataFrame) -> DataFrame:
    """Observed against rule-expected delivery minutes per traffic x weather cell."""
    expected = _exact_minutes(TIME_RULE)
    rows = orders.where(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("delivery_time_min").isNotNull()
    ).select("road_traffic_density", "weather_conditions", "delivery_time_min", expected.alias("_exp"))
    rows = rows.where(F.col("_exp").isNotNull())
    cells = rows.groupBy("road_traffic_density", "weather_conditions").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delivery_time_min").alias("_act"),
        F.sum("_exp").alias("_exps"),
        F.sum(F.col("delivery_time_min") - F.col("_exp")).alias("_gap"),
    )
    n = F.col("n").cast(COUNT_TYPE)
    return cells.select(
        "road_traffic_density",
        "weather_conditions",
        F.col("n").cast("bigint").alias("delivered_orders"),
        F.round(F.try_divide(F.col("_act"), n), 1).cast("double").alias("avg_actual_min"),
        F.round(F.try_divide(F.col("_exps"), n), 1).cast("double").alias("avg_expected_min"),
        F.round(F.try_divide(F.col("_gap"), n), 2).cast("double").alias("avg_gap_min"),
    ).orderBy("road_traffic_density", "weather_conditions")


EXPECTED_VS_ACTUAL_DELAY_SQL = f"""
WITH r AS (SELECT road_traffic_density, weather_conditions, (delivery_time_min * 10)::HUGEINT AS a10,
                  {_EXPECTED_TENTHS_SQL} AS e10
           FROM delivery_orders WHERE {S.DELIVERED} AND delivery_time_min IS NOT NULL)
SELECT road_traffic_density, weather_conditions, count(*)::BIGINT AS delivered_orders,
       {S.round_div('sum(a10)', 'count(*) * 10', 1)} AS avg_actual_min,
       {S.round_div('sum(e10)', 'count(*) * 10', 1)} AS avg_expected_min,
       {S.round_div('sum(a10 - e10)', 'count(*) * 10', 2)} AS avg_gap_min
FROM r WHERE e10 IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def reason_mix_vs_propensity(orders: DataFrame) -> DataFrame:
    """Observed reason counts among cancelled rows against the counts the reason weights predict."""
    cancelled = orders.where(F.col("order_status") == F.lit(CANCELLED))
    probs = reason_probabilities()
    aggs = []
    for i, r in enumerate(CANCELLATION_REASONS):
        aggs.append(F.count_if(F.col("cancellation_reason") == F.lit(r)).alias(f"o{i}"))
        aggs.append(F.sum(probs[r]).alias(f"e{i}"))
    sums = cancelled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("cancellation_reason"),
                F.col(f"o{i}").cast("bigint").alias("observed"),
                F.coalesce(F.col(f"e{i}"), F.lit(0.0)).alias("expected"),
            )
            for i, r in enumerate(CANCELLATION_REASONS)
        ]
    )
    return sums.select(F.inline(rows))


REASON_MIX_VS_PROPENSITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS cancellation_reason, "
    f"{S.count_if(f'cancellation_reason = {chr(39)}{r}{chr(39)}')}::BIGINT AS observed, "
    f"coalesce(sum(({p})::DOUBLE), 0)::DOUBLE AS expected FROM delivery_orders WHERE {S.CANCELLED}"
    for r, p in _REASON_PROB_SQL.items()
)

# ---------------------------------------------------------------- refits


def risk_terms() -> dict[str, Column]:
    """The 0/1 terms of the additive cancellation-risk rule, intercept first."""
    traffic = F.col("road_traffic_density")
    weather = F.col("weather_conditions")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    return {
        "intercept": F.lit(1),
        "traffic_jam": flag(traffic == F.lit("Jam")),
        "traffic_high": flag(traffic == F.lit("High")),
        "weather_storm": flag(weather.isin("Stormy", "Sandstorms")),
        "weather_fog": flag(weather == F.lit("Fog")),
        "festival": flag(F.col("festival") == F.lit("Yes")),
        "multi_2plus": flag(F.col("multiple_deliveries") >= 2),
    }


def _labelled(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status").isin(DELIVERED, CANCELLED))


def fit_cancellation_weights(orders: DataFrame) -> DataFrame:
    """Least-squares refit of the additive risk weights on delivered (0) / cancelled (1) rows."""
    rows = _labelled(orders)
    label = (F.col("order_status") == F.lit(CANCELLED)).cast("int")
    weights = least_squares(rows, risk_terms(), label)
    return weights_frame(orders, weights)


def fit_cancellation_logit(orders: DataFrame) -> DataFrame:
    """Maximum-likelihood logistic regression of cancellation on the risk-rule terms.

    All terms are indicators, so the rows reduce to at most 36 covariate
    patterns with their counts; Newton's method runs on those.
    """
    rows = _labelled(orders)
    terms = risk_terms()
    label = F.col("order_status") == F.lit(CANCELLED)
    indicators = {k: v for k, v in terms.items() if k != "intercept"}
    table = indicator_patterns(rows, indicators, label)
    if table.size == 0:
        raise ValueError("no delivered or cancelled rows to fit")
    x = np.hstack([np.ones((table.shape[0], 1)), table[:, : len(indicators)]])
    n = table[:, len(indicators)]
    k = table[:, len(indicators) + 1]
    beta = logistic_from_patterns(x, n, k)
    return weights_frame(orders, dict(zip(terms, beta.tolist())))


def delivery_time_terms() -> dict[str, Column]:
    """Terms of the delivery-time fit; Low traffic and Sunny weather are the base levels."""
    traffic = F.col("road_traffic_density")
    weather = F.col("weather_conditions")
    return {
        "intercept": F.lit(1),
        "distance_km": F.col("distance_km"),
        "traffic_medium": (traffic == "Medium").cast("int"),
        "traffic_high": (traffic == "High").cast("int"),
        "traffic_jam": (traffic == "Jam").cast("int"),
        "weather_cloudy": (weather == "Cloudy").cast("int"),
        "weather_windy": (weather == "Windy").cast("int"),
        "weather_fog": (weather == "Fog").cast("int"),
        "weather_stormy": (weather == "Stormy").cast("int"),
        "weather_sandstorms": (weather == "Sandstorms").cast("int"),
        "multiple_deliveries": F.col("multiple_deliveries"),
        "festival": F.coalesce(F.col("festival") == "Yes", F.lit(False)).cast("int"),
    }


def fit_delivery_time_weights(orders: DataFrame) -> DataFrame:
    """Least-squares delivery-time weights on delivered rows with complete, listed inputs."""
    rows = orders.where(
        (F.col("order_status") == F.lit(DELIVERED))
        & F.col("delivery_time_min").isNotNull()
        & F.col("distance_km").isNotNull()
        & F.col("multiple_deliveries").isNotNull()
        & F.col("road_traffic_density").isin(*TIME_RULE.traffic)
        & F.col("weather_conditions").isin(*TIME_RULE.weather)
    )
    weights = least_squares(rows, delivery_time_terms(), F.col("delivery_time_min"))
    return weights_frame(orders, weights)


# ---------------------------------------------------------------- backtest


def backtest_cancellation_rules(orders: DataFrame, rule: RiskRule = RISK_RULE) -> DataFrame:
    """Mean squared error per month of the fixed rule and of weights refitted on all earlier months.

    One scan sums each month's X'X and X'y.  Running totals of these give the fit on the
    months before, and the month's own sums give its error under that fit, so no order is
    read again.  ``refitted_error`` is NULL while the earlier orders don't determine all weights.
    """
    label = (F.col("order_status") == F.lit(CANCELLED)).cast("int")
    fixed = (p_cancel(rule) - label).cast("double")
    rows = _labelled(orders).where(F.col("order_date").isNotNull()).withColumn("month", month_key())
    terms = risk_terms()
    months = cross_products_by(rows, "month", terms, label, [F.sum(fixed * fixed).alias("fixed")])
    before_xx, before_xy = np.zeros((len(terms), len(terms))), np.zeros(len(terms))
    found = []
    for xtx, xty, sums in months:
        try:
            beta = solve_normal_equations(before_xx, before_xy)
            error = float(beta @ xtx @ beta - 2 * beta @ xty + sums["yy"]) / sums["rows"]
        except SingularFitError:
            error = None
        found.append((sums["month"], sums["rows"], int(sums["yy"]), sums["fixed"] / sums["rows"], error))
        before_xx, before_xy = before_xx + xtx, before_xy + xty
    schema = "month string, orders bigint, cancelled_orders bigint, fixed_error double, refitted_error double"
    return orders.sparkSession.createDataFrame(found[1:], schema)
