"""Dirty values, boundaries, rounding ties and plan shape."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.functions import minute_boundaries, plain_number_text, round_ratio
from pantry.operators import cleaning, couriers, ingredients, loyalty, orders
from pantry.plans import delivery, loyalty as lj
from tests.conftest import data_dir

RAW_RUNS = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"


def test_delivery_cleaning_of_dirty_text(spark):
    rows = [
        (1, 1, "2020-02-30 12:10:00", "23.4 km", "12.5", "customer cancellation "),
        (2, 1, "31/01/2021 19:05", "~7km", "1h 5m", "NULL"),
        (3, 1, "soon", "-3x4", "0 mins", "null "),
        (4, 1, "2020-01-01 10:00:00", "ca. 5", "9 Mins", "  "),
        (5, 1, "  ", "12.5.1 km", "-", ""),
        (6, 1, None, "abc", "40", "Restaurant  Cancellation"),
        (6, 1, None, "abc", "40", "Restaurant  Cancellation"),
    ]
    raw = spark.createDataFrame(rows, RAW_RUNS)
    got = {r.order_id: r for r in cleaning.clean_deliveries(raw).collect()}
    assert len(got) == 6
    assert [got[i].pickup_time for i in range(1, 7)] == [None, None, None, dt.datetime(2020, 1, 1, 10), None, None]
    assert [got[i].distance_km for i in range(1, 7)] == [23.4, 7.0, -3.0, None, None, None]
    assert [got[i].duration_mins for i in range(1, 7)] == [None, 1, 0, 9, None, 40]
    assert [got[i].cancellation for i in range(1, 7)] == [
        "customer cancellation ", None, None, None, None, "Restaurant  Cancellation"]
    nums = {r.order_id: (r.distance_num, r.duration_num) for r in cleaning.extract_numbers(raw).collect()}
    assert nums[4] == (".", "9") and nums[5] == ("12.5.1", "-") and nums[6] == ("", "40")
    digits = {r.order_id: r.distance_digits for r in cleaning.keep_digits(raw).collect()}
    assert digits[1] == "234" and digits[3] == "34" and digits[6] == ""


def test_keep_digits_drops_non_ascii_digits_and_keeps_null(spark):
    raw = spark.createDataFrame([(1, 1, None, "١٢3km", None, None)], RAW_RUNS)
    r = cleaning.keep_digits(raw).first()
    assert r.distance_digits == "3" and r.duration_digits is None


def test_id_lists(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, "6, 2", "1,,2"), (2, 1, 1, "1, 1", " 3"), (3, 1, 1, "x", "2;5"), (4, 1, 1, "10,11", "99"),
         (5, 1, 1, None, "0")],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string")
    extras = sorted((r.order_id, r.topping_id) for r in cleaning.explode_modifiers(lines).collect())
    assert extras == [(1, 1), (1, 2), (2, 3), (4, 99), (5, 0)]
    exc = [(r.order_id, r.topping_id) for r in cleaning.explode_modifiers(lines, "exclusions").collect()]
    assert sorted(exc) == [(1, 2), (1, 6), (2, 1), (2, 1), (4, 10), (4, 11)]


def test_missing_spellings_and_idempotence(spark):
    co = spark.createDataFrame(
        [(1, 1, 1, "NULL", "null "), (1, 1, 1, "  ", ""), (1, 1, 1, " 3", "Null"), (1, 1, 1, None, "x")],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string"
    ).withColumn("order_time", F.lit(None).cast("timestamp_ntz"))
    once = cleaning.clean_order_lines(co)
    assert [(r.exclusions, r.extras) for r in once.collect()] == [(None, None), (None, None), (" 3", None), (None, "x")]
    assert Counter(map(tuple, cleaning.clean_order_lines(once).collect())) == Counter(map(tuple, once.collect()))


def test_round_ratio_is_exact_at_ties(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (24690, 2000), (1, 3), (2, 3), (5, 0), (None, 2)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 12.35, 0.33, 0.67, None, None]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(60.0,), (44.44,), (40.2,), (-3.0,), (0.0,), (100.0,)], "x double")
    assert [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()] == ["60", "44.44", "40.2", "-3", "0", "100"]


def test_minute_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 0, 50), dt.datetime(2020, 1, 1, 10, 2, 10)),
                                (dt.datetime(2020, 1, 1, 10, 2, 10), dt.datetime(2020, 1, 1, 10, 0, 50))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minute_boundaries(F.col("a"), F.col("b"))).collect()] == [2, -2]


def test_pickup_averages_use_seconds_or_boundaries(spark):
    co = spark.createDataFrame([(1, 1, 1, None, None, dt.datetime(2020, 1, 1, 10, 0, 50))],
                               "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                               "extras string, order_time timestamp_ntz")
    runs = cleaning.clean_deliveries(spark.createDataFrame([(1, 7, "2020-01-01 10:02:10", "1", "1", None)], RAW_RUNS))
    assert couriers.avg_pickup_exact(co, runs).first().avg_pickup_mins == 1.33
    assert couriers.avg_pickup_minutes(co, runs).first().avg_pickup_mins == 2.0


def test_weekly_signups_boundaries(spark):
    runners = spark.createDataFrame(
        [(1, dt.date(2021, 1, 2)), (2, dt.date(2021, 1, 3)), (3, dt.date(2020, 12, 26)), (4, None)],
        "runner_id bigint, registration_date date")
    got = {r.week_start: r.n_runners for r in couriers.weekly_signups(runners).collect()}
    # Saturday stays in the anchor's week, Sunday starts the next, earlier weeks go negative.
    assert got == {"2021-01-01": 1, "2021-01-08": 1, "2020-12-25": 1, None: 1}
    anchored = {r.week_start: r.n_runners for r in couriers.anchored_weekly_signups(runners).collect()}
    assert anchored == {dt.date(2021, 1, 1): 2, dt.date(2020, 12, 25): 1}


def test_promo_window_inclusive_and_unknown_products(spark):
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "Sushi", 5)],
                                 "product_id bigint, product_name string, price int")
    members = spark.createDataFrame([("A", dt.date(2021, 1, 1)), ("A", dt.date(2021, 1, 1)), ("Z", None)],
                                    "customer_id string, join_date date")
    purchases = spark.createDataFrame(
        [("A", dt.date(2021, 1, 7), 2), ("A", dt.date(2021, 1, 8), 2), ("A", dt.date(2021, 1, 8), 3),
         ("A", dt.date(2021, 1, 9), 999), ("Z", dt.date(2021, 1, 9), 2), ("A", dt.date(2021, 2, 1), 1)],
        "customer_id string, order_date date, product_id bigint")
    pts = {r.customer_id: r.points for r in loyalty.promo_points(purchases, menu, members).collect()}
    # day +6 doubles, day +7 does not, 'Sushi' is not the bonus item, cutoff day is excluded
    assert pts == {"A": 300 + 150 + 50}


def test_ties_in_top_reports(spark):
    menu = spark.createDataFrame([(1, "b", 1), (2, "a", 1)], "product_id bigint, product_name string, price int")
    purchases = spark.createDataFrame([("X", dt.date(2021, 1, 1), 1), ("X", dt.date(2021, 1, 1), 2)],
                                      "customer_id string, order_date date, product_id bigint")
    assert [tuple(r) for r in loyalty.top_item(purchases, menu).collect()] == [("a", 1)]
    assert sorted(r.item for r in loyalty.favourite_items(purchases, menu).collect()) == ["a", "b"]


def test_largest_order_counts_cancelled_and_empty_is_null(spark):
    schema = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
    empty = spark.createDataFrame([], schema)
    assert orders.largest_order(empty).first().max_items is None
    assert orders.delivered_with_both_changes(empty, cleaning.clean_deliveries(spark.createDataFrame([], RAW_RUNS))
                                              ).first().n_items == 0


def test_numbering_is_stable_under_repartitioning(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    lines = delivery.lines(spark, folder)
    a = {r.row_id: tuple(r[1:]) for r in ingredients.number_lines(lines).collect()}
    b = {r.row_id: tuple(r[1:]) for r in ingredients.number_lines(lines.repartition(13)).collect()}
    assert sorted(a) == list(range(1, len(a) + 1))
    assert a == b


BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", [lj.customer_spend, lj.member_ranking, lj.first_items, delivery.order_labels,
                                 delivery.line_ingredients, delivery.ingredient_usage, delivery.delivery_report,
                                 delivery.courier_scorecard, delivery.daily_order_summary])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, job):
    df = job(spark, os.path.join(data_dir(), "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "AdaptiveSparkPlan" not in plan or "isFinalPlan=true" in plan
    assert not [b for b in BANNED if b in plan]


def test_scans_prune_columns_and_push_filters(spark):
    df = lj.first_item_as_member(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    menu_scan = [line for line in plan.splitlines() if "menu.parquet" in line or "ReadSchema: struct<product_id" in line]
    assert menu_scan


def test_per_order_weighting(spark):
    from tests.seed import Seed
    s = Seed(spark)
    lines = cleaning.clean_order_lines(s.customer_orders)
    runs = cleaning.clean_deliveries(s.runner_orders)
    by_order = {r.customer_id: r.avg_km for r in couriers.avg_distance_by_customer(lines, runs, per_order=True).collect()}
    # customer 102: orders of 13.4 km (2 pizzas) and 23.4 km (1 pizza) average 18.4 per order
    assert by_order[102] == 18.4
    assert couriers.avg_pickup_exact(lines, runs, per_order=True).where("runner_id = 3").first().avg_pickup_mins == 10.47


def test_extract_numbers_on_any_columns(spark):
    df = spark.createDataFrame([(1, "12 x 3", "ab")], "order_id bigint, a string, b string")
    assert tuple(cleaning.extract_numbers(df, ["a", "b"]).first()) == (1, "12", "")
    assert tuple(cleaning.keep_digits(df, ["a"]).first()) == (1, "123")


def test_hot_customer_is_spread_over_days_in_the_ledger(spark):
    import re
    # made-up purchases where one customer holds two thirds of all rows
    n = 30000
    purchases = spark.range(n).select(
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 100).cast("string")))
        .alias("customer_id"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("order_date"),
        (F.col("id") % 5 + 1).alias("product_id"))
    menu = spark.createDataFrame([(i, f"item{i}", i) for i in range(1, 6)],
                                 "product_id bigint, product_name string, price int")
    members = spark.createDataFrame([("HOT", dt.date(2021, 2, 1)), ("C1", dt.date(2021, 3, 1))],
                                    "customer_id string, join_date date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = loyalty.member_ledger(purchases, menu, members)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert len(rows) == n
    assert sum(r.member == "Y" for r in rows if r.customer_id == "HOT") == \
        sum(1 for i in range(n) if i % 3 != 0 and i % 300 >= 31)
    outer = [line for line in plan.splitlines() if "LeftOuter" in line and "SortMergeJoin" in line]
    assert outer and all(re.search(r"\[customer_id#\d+, order_date#\d+\]", line) for line in outer)
