"""Every operator on the small example tables against its known answer."""

import datetime as dt
from collections import Counter

import pytest

from pantry.operators import catalog, cleaning, couriers, ingredients, loyalty, orders, pricing
from tests.seed import Seed

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def s(spark):
    return Seed(spark)


@pytest.fixture(scope="module")
def lines(s):
    return cleaning.clean_order_lines(s.customer_orders)


@pytest.fixture(scope="module")
def runs(s):
    return cleaning.clean_deliveries(s.runner_orders)


@pytest.fixture(scope="module")
def bridge(s):
    return cleaning.normalize_recipes(s.pizza_recipes)


@pytest.fixture(scope="module")
def numbered(lines):
    return ingredients.number_lines(lines)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def as_dict(df):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in df.collect()}


def test_member_ranking_matches_stated_table(s):
    expected = [
        ("A", "2021-01-01", "curry", 15, "N", None), ("A", "2021-01-01", "sushi", 10, "N", None),
        ("A", "2021-01-07", "curry", 15, "Y", 1), ("A", "2021-01-10", "ramen", 12, "Y", 2),
        ("A", "2021-01-11", "ramen", 12, "Y", 3), ("A", "2021-01-11", "ramen", 12, "Y", 3),
        ("B", "2021-01-01", "curry", 15, "N", None), ("B", "2021-01-02", "curry", 15, "N", None),
        ("B", "2021-01-04", "sushi", 10, "N", None), ("B", "2021-01-11", "sushi", 10, "Y", 1),
        ("B", "2021-01-16", "ramen", 12, "Y", 2), ("B", "2021-02-01", "ramen", 12, "Y", 3),
        ("C", "2021-01-01", "ramen", 12, "N", None), ("C", "2021-01-01", "ramen", 12, "N", None),
        ("C", "2021-01-07", "ramen", 12, "N", None)]
    expected = [(c, D(d), p, pr, m, r) for c, d, p, pr, m, r in expected]
    got = [tuple(r) for r in loyalty.member_ranking(s.purchases, s.menu, s.members).collect()]
    assert got == expected
    ledger = [tuple(r) for r in loyalty.member_ledger(s.purchases, s.menu, s.members).collect()]
    assert ledger == [e[:5] for e in expected]


def test_loyalty_reports(s):
    p, m, mem = s.purchases, s.menu, s.members
    assert {k: float(v) for k, v in as_dict(loyalty.customer_spend(p, m)).items()} == {"A": 76, "B": 74, "C": 36}
    assert as_dict(loyalty.visit_days(p)) == {"A": 4, "B": 6, "C": 2}
    assert bag(loyalty.first_items(p, m)) == Counter(
        [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")])
    assert [tuple(r) for r in loyalty.top_item(p, m).collect()] == [("ramen", 8)]
    assert bag(loyalty.favourite_items(p, m)) == Counter(
        [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)])
    assert bag(loyalty.first_item_as_member(p, m, mem)) == Counter(
        [("A", D("2021-01-07"), "curry"), ("B", D("2021-01-11"), "sushi")])
    assert bag(loyalty.last_item_before_joining(p, m, mem)) == Counter(
        [("A", D("2021-01-01"), "curry"), ("B", D("2021-01-04"), "sushi")])
    assert bag(loyalty.last_items_before_joining(p, m, mem)) == Counter(
        [("A", D("2021-01-01"), "curry"), ("A", D("2021-01-01"), "sushi"), ("B", D("2021-01-04"), "sushi")])
    assert bag(loyalty.pre_member_item_spend(p, m, mem)) == Counter(
        [("A", "curry", 15), ("A", "sushi", 10), ("B", "curry", 30), ("B", "sushi", 10)])
    assert bag(loyalty.pre_member_totals(p, m, mem)) == Counter([("A", 2, 25), ("B", 3, 40)])
    assert as_dict(loyalty.loyalty_points(p, m)) == {"A": 860, "B": 940, "C": 360}
    assert as_dict(loyalty.promo_points(p, m, mem)) == {"A": 1370, "B": 820}


def test_customer_loyalty_profile(s):
    rows = {r.customer_id: r for r in loyalty.customer_loyalty_profile(s.purchases, s.menu, s.members).collect()}
    assert float(rows["A"].amount_spent) == 76 and rows["A"].n_days == 4 and rows["A"].points == 860
    assert rows["A"].is_member and rows["A"].join_date == D("2021-01-07")
    assert rows["A"].favourite_item == "ramen" and rows["A"].first_date == D("2021-01-01")
    assert rows["B"].favourite_item == "curry"  # three names tie at 2; the smallest wins
    assert not rows["C"].is_member and rows["C"].join_date is None


def test_cleaning(s, runs, lines, bridge):
    r = {row.order_id: row for row in runs.collect()}
    assert [r[i].distance_km for i in range(1, 11)] == [20, 20, 13.4, 23.4, 10, None, 25, 23.4, None, 10]
    assert [r[i].duration_mins for i in range(1, 11)] == [32, 27, 20, 40, 15, None, 25, 15, None, 10]
    assert {i for i in r if r[i].cancellation is not None} == {6, 9}
    assert r[1].pickup_time == dt.datetime(2020, 1, 1, 18, 15, 34) and r[6].pickup_time is None
    rows = lines.collect()
    assert len(rows) == 14
    assert sum(x.exclusions is not None for x in rows) == 5
    assert sum(x.extras is not None for x in rows) == 4
    assert bridge.count() == 14
    assert bag(cleaning.clean_order_lines(lines)) == bag(lines)


def test_order_metrics(s, lines, runs):
    names = s.pizza_names
    assert orders.items_ordered(lines).first()[0] == 14
    assert orders.distinct_orders(lines).first()[0] == 10
    assert orders.successful_deliveries(runs).first()[0] == 8
    assert as_dict(orders.delivered_by_product(lines, runs, names)) == {"Meatlovers": 9, "Vegetarian": 3}
    assert bag(orders.ordered_by_customer_product(lines, runs, names)) == Counter([
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1)])
    assert orders.largest_order(lines).first()[0] == 3
    assert as_dict(orders.changes_by_customer(lines, runs)) == {
        101: (2, 0), 102: (3, 0), 103: (0, 3), 104: (1, 2), 105: (0, 1)}
    assert orders.delivered_with_both_changes(lines, runs).first()[0] == 1
    assert as_dict(orders.volume_by_hour(lines)) == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert [tuple(r) for r in orders.volume_by_weekday(lines).collect()] == [
        ("Wednesday", 5), ("Thursday", 3), ("Friday", 1), ("Saturday", 5)]
    assert as_dict(orders.deliveries_by_courier(runs)) == {1: 4, 2: 3, 3: 1}


def test_courier_reports(s, lines, runs):
    assert as_dict(couriers.weekly_signups(s.runners)) == {"2021-01-01": 1, "2021-01-08": 2, "2021-01-15": 1}
    assert as_dict(couriers.anchored_weekly_signups(s.runners)) == {
        D("2021-01-01"): 2, D("2021-01-08"): 1, D("2021-01-15"): 1}
    assert as_dict(couriers.avg_pickup_exact(lines, runs)) == {1: 15.68, 2: 23.72, 3: 10.47}
    assert as_dict(couriers.avg_pickup_minutes(lines, runs)) == {1: 15.67, 2: 24.2, 3: 10.0}
    assert as_dict(couriers.prep_time_by_order_size(lines, runs)) == {
        1: (12.2, 12.2), 2: (18.5, 9.25), 3: (30.0, 10.0)}
    assert as_dict(couriers.avg_distance_by_customer(lines, runs)) == {
        101: 20.0, 102: 16.73, 103: 23.4, 104: 10.0, 105: 25.0}
    assert couriers.duration_range(runs).first()[0] == "30 minutes"
    speeds = {r.order_id: r.speed for r in couriers.speed_by_delivery(runs).collect()}
    assert speeds == {1: "37.5 km/hr", 2: "44.44 km/hr", 3: "40.2 km/hr", 4: "35.1 km/hr", 5: "40 km/hr",
                      7: "60 km/hr", 8: "93.6 km/hr", 10: "60 km/hr"}
    assert as_dict(couriers.speed_by_courier(runs)) == {1: (4, 42.74), 2: (3, 53.85), 3: (1, 40.0)}
    assert as_dict(couriers.success_rate(runs)) == {
        1: (4.0, 0.0, "100%"), 2: (4.0, 1.0, "75%"), 3: (2.0, 1.0, "50%")}


def test_ingredients_and_labels(s, lines, runs, bridge, numbered):
    names, tops = s.pizza_names, s.pizza_toppings
    assert as_dict(ingredients.recipe_lists(bridge, names, tops).select("pizza_name", "toppings")) == {
        "Meatlovers": "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami",
        "Vegetarian": "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"}
    assert ingredients.recipe_ingredients(bridge, names, tops).count() == 14
    assert sorted(r.topping_id for r in cleaning.explode_modifiers(lines).collect()) == [1, 1, 1, 1, 4, 5]
    assert [tuple(r) for r in ingredients.top_extra(lines, tops).collect()] == [("Bacon", 4)]
    assert [tuple(r) for r in ingredients.top_exclusion(lines, tops).collect()] == [("Cheese", 4)]
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 15))
    exc = bag(ingredients.exclusion_names(numbered, names, tops).drop("row_id"))
    assert exc == Counter([(4, "Meatlovers", "Cheese"), (4, "Meatlovers", "Cheese"), (4, "Vegetarian", "Cheese"),
                           (9, "Meatlovers", "Cheese"), (10, "Meatlovers", "BBQ Sauce, Mushrooms")])
    ext = bag(ingredients.extra_names(numbered, names, tops).drop("row_id"))
    assert ext == Counter([(5, "Meatlovers", "Bacon"), (7, "Vegetarian", "Bacon"),
                           (9, "Meatlovers", "Bacon, Chicken"), (10, "Meatlovers", "Bacon, Cheese")])
    plain = bag(ingredients.unmodified_lines(numbered, names).select("order_id", "pizza_name"))
    assert plain == Counter([(1, "Meatlovers"), (2, "Meatlovers"), (3, "Meatlovers"), (3, "Vegetarian"),
                             (6, "Vegetarian"), (8, "Meatlovers"), (10, "Meatlovers")])
    labels = set(tuple(r) for r in ingredients.distinct_order_labels(numbered, names, tops).collect())
    assert len(labels) == 15
    assert (9, "Meatlovers - Exclude Cheese - Extra Bacon, Chicken") in labels
    assert (9, "Meatlovers - Exclude Cheese") in labels
    one_each = ingredients.order_labels(numbered, names, tops).collect()
    assert len(one_each) == 14
    assert [r.label for r in one_each if r.order_id == 5] == ["Meatlovers - Extra Bacon"]
    assert [r.label for r in one_each if r.order_id == 4].count("Meatlovers - Exclude Cheese") == 2
    ing = {r.order_id: r.ingredients for r in ingredients.line_ingredients(numbered, bridge, names, tops).collect()}
    assert ing[9] == "Meatlovers: 2xBacon, BBQ Sauce, Beef, 2xChicken, Mushrooms, Pepperoni, Salami"
    usage = {r.topping_name: r.quantity for r in ingredients.ingredient_usage(lines, runs, bridge, names, tops).collect()}
    assert usage == {"Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9,
                     "Salami": 9, "BBQ Sauce": 8, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3}
    weekly = ingredients.topping_demand_by_week(lines, runs, bridge, names, tops).collect()
    per_topping = Counter()
    for r in weekly:
        per_topping[r.topping_name] += r.quantity
    assert dict(per_topping) == usage


def test_pricing(s, lines, runs, bridge):
    names = s.pizza_names
    assert as_dict(pricing.revenue_by_product(s.customer_orders, names).select("pizza_name", "revenue")) == {
        "Meatlovers": "$120", "Vegetarian": "$40"}
    assert as_dict(pricing.revenue_with_topping_count(s.customer_orders, bridge, names)) == {
        1: (120, 8), 2: (40, 6)}
    assert pricing.revenue_with_extras(lines, runs, names).first()[0] == 142
    assert pricing.revenue_with_extras(lines, runs, names, extra_price=0).first()[0] == 138
    net = pricing.net_revenue(lines, runs, names).first()
    assert (net.revenue, net.courier_cost) == (138.0, pytest.approx(43.56))
    assert net.net == pytest.approx(94.44)


def test_add_product_twice_changes_nothing(s, bridge):
    names1, bridge1 = catalog.add_product(s.pizza_names, bridge, s.pizza_toppings)
    assert names1.count() == 3 and bridge1.count() == 26
    names2, bridge2 = catalog.add_product(names1, bridge1, s.pizza_toppings)
    assert bag(names2) == bag(names1) and bag(bridge2) == bag(bridge1)
