"""Feeds of several files, exact distances, tables replaced together, and the product catalogue."""

import os

import pytest
from pyspark.sql import functions as F

from pantry.operators import couriers, loyalty, pricing
from pantry.plans import delivery, live, maintenance
from pantry.plans.common import table_path
from pantry.sources.feeds import FEED_SCHEMAS, read_feed
from pantry.sources.store import read_table, table_exists
from pantry.sources.tables import append_rows
from tests.conftest import data_dir


def _copy_feeds(spark, folder, parts=1, **changed):
    for name in FEED_SCHEMAS:
        df = changed.get(name)
        df = read_feed(spark, os.path.join(data_dir(), "sf0.001"), name) if df is None else df
        df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")


def test_streams_read_split_feeds_and_files_added_later(spark, tmp_dir):
    _copy_feeds(spark, tmp_dir, parts=3)
    n = read_feed(spark, tmp_dir, "runner_orders").select("order_id").distinct().count()
    assert live.stream_clean_deliveries(spark, tmp_dir).count() == n
    # An order made up for the test arrives in a file of its own.
    row = read_feed(spark, tmp_dir, "runner_orders").limit(1).withColumn("order_id", F.lit(10**12))
    row.write.mode("append").parquet(f"{tmp_dir}/runner_orders.parquet")
    assert live.stream_clean_deliveries(spark, tmp_dir).count() == n + 1
    assert live.stream_courier_outcomes(spark, tmp_dir).agg(F.sum("n_orders")).first()[0] == n + 1


def test_distances_keep_all_digits(spark):
    runs = spark.createDataFrame([(1, 7, 0.00042, 1), (2, 8, 10.123456, 60)], "order_id long, runner_id long, distance_km double, duration_mins int"
                                 ).withColumn("cancellation", F.lit(None).cast("string"))
    assert [r["speed"] for r in couriers.speed_by_delivery(runs).collect()] == ["0.03 km/hr", "10.12 km/hr"]
    lines = spark.createDataFrame([(2, 1, 1, None)], "order_id long, customer_id long, pizza_id long, extras string")
    names = spark.createDataFrame([(1, "Plain")], "pizza_id long, pizza_name string")
    cost = pricing.net_revenue(lines, runs.where("order_id = 2"), names).first()["courier_cost"]
    assert cost == pytest.approx(10.123456 * 0.3, abs=1e-12)


def test_raw_tables_are_replaced_together_or_not_at_all(spark, tmp_dir):
    _copy_feeds(spark, tmp_dir, parts=2)
    # A file whose column has another type, made on purpose to fail the load.
    spark.createDataFrame([("x",)], "topping_id string").coalesce(1).write.parquet(f"{tmp_dir}/bad")
    part = next(f for f in os.listdir(f"{tmp_dir}/bad") if f.endswith(".parquet"))
    os.rename(f"{tmp_dir}/bad/{part}", f"{tmp_dir}/pizza_toppings.parquet/zz-{part}")
    with pytest.raises(Exception):
        maintenance.load_raw_tables(spark, tmp_dir)
    assert not any(table_exists(spark, table_path(spark, tmp_dir, "raw", name)) for name in FEED_SCHEMAS)


def test_products_get_free_ids_and_stay(spark, tmp_dir):
    recipes = spark.createDataFrame([(1, "1, 2"), (9, "x")], "pizza_id long, toppings string")
    names = spark.createDataFrame([(1, "Plain")], "pizza_id long, pizza_name string")
    toppings = spark.createDataFrame([(1, "Ham"), (2, "Egg")], "topping_id long, topping_name string")
    _copy_feeds(spark, tmp_dir, pizza_recipes=recipes, pizza_names=names, pizza_toppings=toppings)
    for _ in range(2):
        maintenance.add_product(spark, tmp_dir, "Supreme")
    bridge = maintenance.add_product(spark, tmp_dir, "Giant")
    assert sorted(map(tuple, bridge.collect())) == [(1, 1), (1, 2), (10, 1), (10, 2), (11, 1), (11, 2)]
    stored = read_table(spark, table_path(spark, tmp_dir, "catalogue", "pizza_names"))
    assert sorted(map(tuple, stored.collect())) == [(1, "Plain"), (10, "Supreme"), (11, "Giant")]


def test_daily_customers_are_close_on_quiet_days(spark):
    days = spark.range(3000).select(F.col("id"), F.explode(F.sequence(F.lit(1), F.col("id") % 20 + 1)).alias("k"))
    purchases = days.select(F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"),
                            F.concat_ws("-", "id", "k").alias("customer_id"), (F.col("id") % 20 + 1).alias("n"))
    truth = purchases.groupBy("order_date").agg(F.max("n").alias("n"))
    off = loyalty.approx_daily_customers(purchases).join(truth, "order_date").where(F.abs(F.col("n_customers") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0


def test_lines_are_numbered_again_only_for_a_changed_feed(spark, tmp_dir):
    _copy_feeds(spark, tmp_dir)
    first = delivery.number_lines(spark, tmp_dir).count()
    assert "Exchange rangepartitioning" not in delivery.unmodified_lines(spark, tmp_dir)._jdf.queryExecution().toString()
    extra = read_feed(spark, tmp_dir, "customer_orders").limit(5)
    extra.write.mode("append").parquet(f"{tmp_dir}/customer_orders.parquet")
    assert delivery._numbered(spark, tmp_dir).count() == first + 5


def test_batches_merged_at_once_lose_nothing(spark, tmp_dir):
    raw = read_feed(spark, os.path.join(data_dir(), "sf0.001"), "runner_orders")
    target = os.path.join(tmp_dir, "merged")
    from concurrent.futures import ThreadPoolExecutor
    halves = enumerate([raw.where("order_id % 2 = 0"), raw.where("order_id % 2 = 1")])
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda half: maintenance.merge_delivery_batch(half[1], target, half[0]), halves))
    assert maintenance.merged_deliveries(spark, target).count() == raw.select("order_id").distinct().count()


def test_changes_keep_rows_that_only_the_stored_table_has(spark, tmp_dir):
    _copy_feeds(spark, tmp_dir)
    maintenance.load_raw_tables(spark, tmp_dir)
    # Rows made up for the test are added to the stored tables, not to the feeds.
    line = spark.createDataFrame([(10**12, 1, 1, "null", " 3", None)], FEED_SCHEMAS["customer_orders"])
    append_rows(line, table_path(spark, tmp_dir, "raw", "customer_orders"))
    append_rows(spark.createDataFrame([(99, "Secret")], FEED_SCHEMAS["pizza_names"]), table_path(spark, tmp_dir, "raw", "pizza_names"))
    for _ in range(2):
        lines = maintenance.update_order_lines(spark, tmp_dir)
        assert [tuple(r) for r in lines.where(F.col("order_id") == 10**12).collect()] == [(10**12, 1, 1, None, " 3", None)]
        assert lines.count() == read_feed(spark, tmp_dir, "customer_orders").count() + 1
    names = maintenance.retype_column(spark, tmp_dir)
    assert names.where("pizza_id = 99").first()["pizza_name"] == "Secret"
