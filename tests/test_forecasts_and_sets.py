"""Recommendations, forecasts and topping sets: held-out quality, and plain counts of all sets."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.operators import ingredients, loyalty, orders
from pantry.operators.audit import failing_rows
from pantry.sources.feeds import FEED_SCHEMAS, read_feed
from tests.conftest import data_dir

FOLDERS = [os.path.join(data_dir(), name) for name in ("sf0.001", "sf0.01", "sf0.1")]
CUTOFF = dt.date(2021, 12, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recommended_items_are_bought_as_often_as_the_most_popular(spark, folder):
    purchases, menu = read_feed(spark, folder, "purchases"), read_feed(spark, folder, "menu")
    before, later, buyers = {}, set(), Counter()
    for r in loyalty.sales(purchases, menu).where("customer_id is not null").select("customer_id", "order_date", "product_name").distinct().collect():
        if r[1] and r[1] < CUTOFF:
            before.setdefault(r[0], set()).add(r[2])
        elif r[1]:
            later.add((r[0], r[2]))
    buyers.update(name for names in before.values() for name in names)
    popular = sorted(buyers, key=lambda name: (-buyers[name], name.encode()))
    got = {}
    for r in loyalty.recommend_items(purchases, menu).orderBy("customer_id", "rank").collect():
        got.setdefault(r["customer_id"], []).append((r["rank"], r["item"]))
    plain = hits = 0
    assert set(got) == {c for c, names in before.items() if len(names) < len(buyers)}
    for customer, names in before.items():
        found = [item for _, item in got.get(customer, [])]
        assert [rank for rank, _ in got.get(customer, [])] == list(range(1, min(3, len(buyers) - len(names)) + 1))
        assert len(set(found)) == len(found) and not names & set(found) and set(found) <= set(buyers)
        hits += sum((customer, item) in later for item in found)
        plain += sum((customer, item) in later for item in [p for p in popular if p not in names][:3])
    assert hits >= 0.9 * plain


def test_every_item_left_is_recommended(spark):
    """Customers made up for the test: b has bought nothing that a has, and c has bought all."""
    menu = spark.createDataFrame([(i, n, 1) for i, n in enumerate("wxyz")], FEED_SCHEMAS["menu"])
    rows = [("a", 0), ("b", 1), ("b", 1), ("b", 2)] + [("c", i) for i in range(3)] + [(None, 3)]
    purchases = spark.createDataFrame([(c, dt.date(2021, 5, 1), i) for c, i in rows] + [("d", None, 1), ("e", CUTOFF, 3)], FEED_SCHEMAS["purchases"])
    got = Counter((r["customer_id"], r["item"]) for r in loyalty.recommend_items(purchases, menu).collect())
    assert got == Counter([("a", "x"), ("a", "y"), ("b", "w")])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("first", ["2021-12-01", "2021-09-01"])
def test_forecast_is_no_worse_than_the_last_week(spark, folder, first):
    lines, start = read_feed(spark, folder, "customer_orders"), dt.date.fromisoformat(first)
    daily = Counter(r[0] for r in lines.where("order_time is not null").select(F.to_date("order_time")).collect())
    got = {r["order_day"]: (r["forecast"], r["n_items"]) for r in orders.forecast_daily_pizzas(lines, first).collect()}
    days = [start + dt.timedelta(n) for n in range(28)]
    assert sorted(got) == days and all(got[d][1] == daily[d] and got[d][0] >= 0 for d in days)
    plain = [abs(daily[start - dt.timedelta(7 - n % 7)] - daily[d]) for n, d in enumerate(days)]
    assert sum(abs(f - n) for f, n in got.values()) <= sum(plain)
    known = orders.forecast_daily_pizzas(lines.where(F.col("order_time") < F.lit(first).cast("timestamp_ntz")), first)
    assert {r["order_day"]: (r["forecast"], r["n_items"]) for r in known.collect()} == {d: (got[d][0], 0) for d in days}


def test_forecast_without_and_with_little_history(spark):
    none = spark.createDataFrame([], FEED_SCHEMAS["customer_orders"])
    assert [tuple(r)[1:] for r in orders.forecast_daily_pizzas(none).collect()] == [(0.0, 0)] * 28
    week = [(n, 1, 1, None, None, dt.datetime(2021, 11, 24 + n, 12)) for n in range(7) for _ in range(n)]
    got = orders.forecast_daily_pizzas(spark.createDataFrame(week, FEED_SCHEMAS["customer_orders"])).orderBy("order_day").collect()
    assert [r["forecast"] for r in got] == pytest.approx([0, 1, 2, 3, 4, 5, 6] * 4)


@pytest.mark.parametrize("folder", [f for f in (*FOLDERS, os.path.join(data_dir(), "odd")) if os.path.isdir(f)])
def test_topping_sets_equal_a_count_of_all_sets(spark, folder):
    lines, toppings = read_feed(spark, folder, "customer_orders"), read_feed(spark, folder, "pizza_toppings")
    names = {r["topping_id"]: r["topping_name"] for r in toppings.collect()}
    pizzas = Counter()
    for r in lines.where("extras is not null").groupBy("extras").count().collect():
        ids = {int(t) for t in (t.strip(" ") for t in r["extras"].split(",")) if t.isascii() and t.isdigit()} & set(names)
        pizzas[frozenset(ids)] += r["count"]
    pizzas.pop(frozenset(), None)
    total, sizes = sum(pizzas.values()), {}
    often = lambda n: n >= 5 and n * 5000 >= total
    # Level by level: a set can only be frequent if it adds one topping to a frequent set.
    level = {frozenset([t]) for t in names}
    while level:
        counts = {s: sum(n for p, n in pizzas.items() if s <= p) for s in level}
        frequent = {s: n for s, n in counts.items() if often(n)}
        sizes |= {s: n for s, n in frequent.items() if len(s) > 1}
        level = {s | {t} for s in frequent for t in names if t not in s}
    expected = {(", ".join(map(str, sorted(s))), ", ".join(names[t] for t in sorted(s)), len(s), n) for s, n in sizes.items()}
    got = ingredients.extras_chosen_together(lines, toppings).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_no_extras_no_sets(spark):
    lines = spark.createDataFrame([(1, 1, 1, None, None, None), (1, 1, 1, None, "x", None)], FEED_SCHEMAS["customer_orders"])
    toppings = spark.createDataFrame([(1, "Ham")], FEED_SCHEMAS["pizza_toppings"])
    assert not ingredients.extras_chosen_together(lines, toppings).collect()


def test_quarantine_holds_every_failing_row(spark):
    """Feeds made up for the test, with one bad row or more for each check."""
    rows = {name: [] for name in FEED_SCHEMAS} | {
        "menu": [(1, "Soup", 2)], "purchases": [("a", None, 1), ("b", None, 7), ("b", None, 7), ("c", None, None)],
        "pizza_names": [(1, "Plain")], "customer_orders": [(1, 1, 1, None, None, None), (1, 1, 99, None, None, None)],
        "runners": [(1, None)], "ratings": [(1, 6, dt.datetime(2021, 1, 1), None), (5, None, dt.datetime(2021, 1, 1), "late")],
        "runner_orders": [(1, 1, "soon", "20km", "abc", None), (2, 3, "null", "", None, None)],
        "pizza_toppings": [(1, "Ham")], "pizza_recipes": [(1, "1, 4,,x")]}
    got = failing_rows({name: spark.createDataFrame(rows[name], schema) for name, schema in FEED_SCHEMAS.items()})
    found = Counter(r["check_name"] for r in got.collect())
    assert found == Counter(purchase_product=2, line_pizza=1, delivery_order=1, delivery_runner=1, delivery_values=1, rating_order=1,
                            rating_value=2, recipe_topping=1)
    assert {r["row"] for r in got.where("check_name = 'purchase_product'").collect()} == {'{"customer_id":"b","order_date":null,"product_id":7}'}
