"""Laws that tie reports together, and results that must not depend on partitioning."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.operators import cleaning, couriers, ingredients, loyalty, orders
from pantry.sources.feeds import read_feed
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd") if os.path.isdir(os.path.join(data_dir(), "odd")) \
        else os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def feeds(spark, folder):
    return {n: read_feed(spark, folder, n) for n in
            ["purchases", "menu", "members", "customer_orders", "runner_orders", "pizza_recipes",
             "pizza_names", "pizza_toppings"]}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_spend_adds_up_to_ledger_prices(feeds):
    spend = total(loyalty.customer_spend(feeds["purchases"], feeds["menu"]), "amount_spent")
    ledger = total(loyalty.member_ledger(feeds["purchases"], feeds["menu"], feeds["members"]), "price")
    assert float(spend) == float(ledger)


def test_volumes_add_up_to_items_ordered(feeds):
    lines = cleaning.clean_order_lines(feeds["customer_orders"])
    n = orders.items_ordered(lines).first()[0]
    assert total(orders.volume_by_hour(lines), "n_items") == n
    assert total(orders.volume_by_weekday(lines), "n_items") == n
    numbered = ingredients.number_lines(lines)
    assert ingredients.order_labels(numbered, feeds["pizza_names"], feeds["pizza_toppings"]).count() == n


def test_courier_deliveries_add_up(feeds):
    runs = cleaning.clean_deliveries(feeds["runner_orders"])
    assert total(orders.deliveries_by_courier(runs), "n_delivered") == \
        orders.successful_deliveries(runs).first()[0]


def test_weekly_demand_adds_up_to_usage(feeds):
    lines = cleaning.clean_order_lines(feeds["customer_orders"])
    runs = cleaning.clean_deliveries(feeds["runner_orders"])
    bridge = cleaning.normalize_recipes(feeds["pizza_recipes"])
    args = (runs, bridge, feeds["pizza_names"], feeds["pizza_toppings"])
    timed = lines.where(F.col("order_time").isNotNull())
    usage = {r.topping_id: r.quantity for r in ingredients.ingredient_usage(timed, *args).collect()}
    weekly = Counter()
    for r in ingredients.topping_demand_by_week(lines, *args).collect():
        weekly[r.topping_id] += r.quantity
    assert dict(weekly) == usage


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(feeds, parts):
    p = {k: v.repartition(parts) for k, v in feeds.items()}
    base_lines = cleaning.clean_order_lines(feeds["customer_orders"])
    lines = cleaning.clean_order_lines(p["customer_orders"])
    base_runs = cleaning.clean_deliveries(feeds["runner_orders"])
    runs = cleaning.clean_deliveries(p["runner_orders"])
    assert bag(loyalty.member_ranking(p["purchases"], p["menu"], p["members"])) == \
        bag(loyalty.member_ranking(feeds["purchases"], feeds["menu"], feeds["members"]))
    assert bag(loyalty.favourite_items(p["purchases"], p["menu"])) == \
        bag(loyalty.favourite_items(feeds["purchases"], feeds["menu"]))
    assert bag(couriers.avg_distance_by_customer(lines, runs)) == \
        bag(couriers.avg_distance_by_customer(base_lines, base_runs))
    assert bag(ingredients.number_lines(lines)) == bag(ingredients.number_lines(base_lines))
