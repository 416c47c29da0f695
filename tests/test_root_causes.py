"""Hotspots, partner outliers, resent files and quoted times against plain versions."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from courierlens.plans import hotspots, outliers, quotes, resent_files
from courierlens.schema import CSV_LINES_SCHEMA
from courierlens.sources.tables import read_csv_lines, read_orders
from tests.fixtures import cancelled, order, orders_df


def plain_hotspots(orders, min_rows, top):
    total, bad = Counter(), Counter()
    for row in orders.withColumn("order_hour", hotspots.hour_of_day()).collect():
        conditions = [a if row[a] is None else f"{a}={row[a]}" for a in hotspots.ATTRIBUTES]
        for size in range(4):
            for segment in combinations(conditions, size):
                total[segment] += 1
                bad[segment] += row["order_status"] == "Cancelled"
    found = []
    for segment, n in total.items():
        if segment and n >= min_rows:
            wider = [segment[:i] + segment[i + 1 :] for i in range(len(segment))]
            found.append((-(bad[segment] - n * max(bad[w] / total[w] for w in wider)), list(segment), n, bad[segment]))
    return [(segment, n, k, -excess) for excess, segment, n, k in sorted(found)[:top]]


def test_hotspots_equal_a_plain_search(spark, odd):
    orders = read_orders(spark, odd)
    found = [tuple(row) for row in hotspots.find_cancellation_hotspots(orders).collect()]
    assert found == plain_hotspots(orders, 20, 50)


def test_hotspot_of_two_conditions_beats_its_parts(spark):
    rows = [order(i, city=c, festival=f) for i, (c, f) in enumerate([("A", "No"), ("A", "Yes"), ("B", "No")] * 20)]
    rows += [cancelled(i, city="B", festival=None) for i in range(100, 130)]
    rows += [order(i, city="C", festival=None) for i in range(200, 260)]
    best = hotspots.find_cancellation_hotspots(orders_df(spark, rows), top=3).collect()
    assert (["city=B", "festival"], 30, 30, 12.0) in [tuple(row) for row in best]
    assert hotspots.find_cancellation_hotspots(orders_df(spark, [])).collect() == []


def test_poisson_tail_equals_the_plain_sum():
    for mean in (0.01, 0.9, 7.3, 40.0, 250.0):
        for count in (0, 1, 2, 7, 15, 16, 40, 300):
            below = math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(count))
            assert outliers.poisson_tail(count, mean) == pytest.approx(max(1 - below, 0), abs=1e-11)
    assert outliers.poisson_tail(3, 0.0) == 0.0
    # For large whole means, the chance to lie below is one half less a third of the chance of the mean itself.
    assert outliers.poisson_tail(10**8, 1e8) == pytest.approx(0.5 + 1 / 3 / math.sqrt(2 * math.pi * 1e8), abs=1e-9)


def test_partner_outliers_follow_the_false_discovery_rate(spark, odd):
    orders = read_orders(spark, odd)
    found = outliers.partner_cancellation_outliers(orders, 0.4).collect()
    with_partner = [row for row in orders.collect() if row["delivery_person_id"]]
    n, bad = Counter(), Counter()
    for row in with_partner:
        key = tuple(row[c] for c in outliers.CIRCUMSTANCES)
        n[key] += 1
        bad[key] += row["order_status"] == "Cancelled"
    expected = Counter()
    for row in with_partner:
        key = tuple(row[c] for c in outliers.CIRCUMSTANCES)
        expected[row["delivery_person_id"]] += bad[key] / n[key]
    assert {row["delivery_person_id"]: row["expected_cancelled"] for row in found} == pytest.approx(dict(expected))
    assert sum(row["expected_cancelled"] for row in found) == pytest.approx(sum(bad.values()))
    values = sorted(row["p_value"] for row in found)
    passing = [p for i, p in enumerate(values, 1) if p <= 0.4 * i / len(values)]
    assert all(row["is_outlier"] == bool(passing and row["p_value"] <= passing[-1]) for row in found)


def test_a_partner_with_far_more_cancellations_stands_out(spark):
    rows = [order(i, delivery_person_id=f"P{i % 20}") for i in range(400)]
    rows += [cancelled(1000 + i, delivery_person_id="P3") for i in range(15)]
    rows += [cancelled(2000 + i, delivery_person_id=None if i % 2 else "") for i in range(50)]
    found = outliers.partner_cancellation_outliers(orders_df(spark, rows)).where("is_outlier").collect()
    assert [(row["delivery_person_id"], row["total_orders"], row["cancelled_orders"]) for row in found] == [("P3", 35, 15)]


def plain_resent(lines, min_share):
    content, arrived = {}, {}
    for file, number, line, at in lines:
        text = line.removeprefix("﻿").removesuffix("\r")
        arrived[file] = min(arrived.get(file, at), at)
        if number != 1 and text:
            content.setdefault(file, set()).add(text)
    return sorted(
        (a, b, len(content[a]), len(content[a] & content[b]), content[a] <= content[b])
        for a in content for b in content
        if (arrived[b], b) < (arrived[a], a) and len(content[a] & content[b]) >= min_share * len(content[a])
    )


@pytest.mark.parametrize("min_share", [0.5, 0.8])
def test_resent_files_equal_a_plain_comparison(spark, min_share):
    # Made-up files of few different lines: copies, parts, other line endings, a line in every file.
    draw = random.Random(5)
    files = [[f"row {draw.randrange(60)}" for _ in range(draw.randrange(1, 12))] for _ in range(25)]
    files += [files[0][::-1], files[0] + files[1], files[2][:2], [], [""]]
    lines = []
    for i, rows in enumerate(files):
        at = dt.datetime(2026, 1, 1 + draw.randrange(5))
        end = draw.choice(["", "\r"])
        lines += [(f"f{i:02}", n, line + end, at) for n, line in enumerate(["header", "in every file", *rows], 1)]
    found = resent_files.find_resent_files(spark.createDataFrame(lines, CSV_LINES_SCHEMA), min_share)
    expected = plain_resent(lines, min_share)
    assert expected and sorted(tuple(row) for row in found.collect()) == expected


def test_resent_files_of_the_stored_lines(spark, odd):
    lines = read_csv_lines(spark, odd)
    found = sorted(tuple(row) for row in resent_files.find_resent_files(lines).collect())
    assert found == plain_resent([tuple(row) for row in lines.collect()], 0.5)


def test_nine_in_ten_deliveries_keep_the_quote(spark, sf001):
    orders = read_orders(spark, sf001)
    cutoff = orders.agg(F.max("order_date")).first()[0] - dt.timedelta(days=28)
    keys = ["order_id", "source_file", "loaded_at"]
    later = orders.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_status") == "Delivered"))
    judged = quotes.quote_delivery_times(orders).join(later.dropna(subset=["delivery_time_min"]), keys).select(
        "promised_min", F.col("delivery_time_min").cast("double").alias("took")
    ).collect()
    usual = orders.where((F.col("order_date") <= F.lit(cutoff)) & (F.col("order_status") == "Delivered")).agg(
        F.percentile(F.col("delivery_time_min").cast("double"), 0.9)
    ).first()[0]

    def loss(quoted, took):
        return 0.9 * (took - quoted) if took > quoted else 0.1 * (quoted - took)

    kept = sum(took <= quoted for quoted, took in judged) / len(judged)
    assert abs(kept - 0.9) <= 0.02 + 1.5 / math.sqrt(len(judged))
    assert sum(loss(q, t) for q, t in judged) <= 0.8 * sum(loss(usual, t) for _, t in judged)


def test_later_outcomes_change_no_quote(spark, odd):
    orders = read_orders(spark, odd)
    cutoff = orders.agg(F.max("order_date")).first()[0] - dt.timedelta(days=28)
    later = F.col("order_date") > F.lit(cutoff)
    changed = orders.withColumns(
        {
            "order_status": F.when(later, "Cancelled").otherwise(F.col("order_status")),
            "delivery_time_min": F.when(later, F.lit(None)).otherwise(F.col("delivery_time_min")),
        }
    )
    before, after = (quotes.quote_delivery_times(rows, cutoff).collect() for rows in (orders, changed))
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert len(before) == orders.where(later).count() and all(row["promised_min"] > 0 for row in before)
