"""The memory of a task must not grow with the tables: sizes of partitions and of looked-up tables."""

import datetime as dt
import itertools

import pytest

from pantry import session
from pantry.operators import audit, ingredients, loyalty
from pantry.sources.feeds import FEED_SCHEMAS


@pytest.fixture
def small_tasks(monkeypatch):
    """Tasks of ten rows, so that small tables need many of them."""
    monkeypatch.setattr(session, "MOST_ROWS", 10)


def plan(df):
    return df._jdf.queryExecution().toString()


def order_lines(spark, exclusions, extras):
    at = dt.datetime(2021, 1, 1)
    pairs = itertools.product(exclusions, extras)
    return spark.createDataFrame([(i, 1, 1, a, b, at) for i, (a, b) in enumerate(pairs)], FEED_SCHEMAS["customer_orders"])


def test_monthly_report_groups_few_rows_in_a_task(spark, small_tasks):
    sales = spark.createDataFrame([(f"C{i % 40}", dt.date(2021, 1 + i % 3, 1), i % 2) for i in range(400)], FEED_SCHEMAS["purchases"])
    menu = spark.createDataFrame([(0, "soup", 3), (1, None, 4)], FEED_SCHEMAS["menu"])
    members = spark.createDataFrame([("C1", dt.date(2021, 2, 1))], FEED_SCHEMAS["members"])
    report = loyalty.monthly_sales_report(sales, menu, members)
    assert ", 40), REPARTITION_BY_NUM" in plan(report) and "Expand" not in plan(report)
    rows = [tuple(r) for r in report.collect()]
    assert sum(r[3] for r in rows) == 8 * 400
    # An item without a name is one item; it is not taken for the sum over all items.
    assert sorted(r[3:] for r in rows if r[:3] == (None, None, None)) == [(200, 20, 800), (400, 40, 1400)]


def test_lines_are_numbered_and_named_in_small_tasks(spark, small_tasks, monkeypatch):
    lists = [None, *(str(i) for i in range(1, 20))]
    toppings = spark.createDataFrame([(i, f"t{i}") for i in range(1, 20)], FEED_SCHEMAS["pizza_toppings"])
    names = spark.createDataFrame([(1, "plain")], FEED_SCHEMAS["pizza_names"])
    numbered = ingredients.number_lines(order_lines(spark, lists, lists))
    assert numbered.rdd.getNumPartitions() == 40
    sizes, frozen = [], ingredients._frozen
    monkeypatch.setattr(ingredients, "_frozen", lambda df: sizes.append(df.count()) or frozen(df))
    labels = {r["label"] for r in ingredients.order_labels(numbered, names, toppings).collect()}
    assert len(labels) == 400 and "plain - Exclude t3 - Extra t4" in labels
    assert max(sizes) == 19  # the lists, not their 400 pairs


def test_long_tables_of_lists_do_not_sort_the_lines(spark):
    lines = order_lines(spark, [None, "1"], ["2", "3"])
    joined = lines.join(ingredients._bounded(lines.groupBy("extras").count(), max_rows=0), "extras", "left")
    assert "ShuffledHashJoin" in plan(joined) and joined.count() == 4


def test_audit_looks_ids_up_in_small_tasks(spark, small_tasks):
    feeds = {name: spark.createDataFrame([], schema) for name, schema in FEED_SCHEMAS.items()}
    feeds["customer_orders"] = order_lines(spark, map(str, range(20)), map(str, range(20)))
    feeds["ratings"] = spark.createDataFrame([(5, 3, None, None)], FEED_SCHEMAS["ratings"])
    found = audit.failing_rows(feeds)
    assert ", 40), REPARTITION_BY_NUM" in plan(found)
    assert found.where("check_name = 'rating_order'").count() == 1


def test_distinct_labels_are_compared_in_small_tasks(spark, small_tasks):
    toppings = spark.createDataFrame([(1, "ham"), (2, "egg")], FEED_SCHEMAS["pizza_toppings"])
    names = spark.createDataFrame([(1, "plain")], FEED_SCHEMAS["pizza_names"])
    lines = order_lines(spark, [None, "1"] * 10, [None, "2"] * 10)
    found = ingredients.distinct_order_labels(lines, names, toppings)
    assert ", 40), REPARTITION_BY_NUM" in plan(found)
    # A line with both changes has two labels.
    assert found.count() == 500
