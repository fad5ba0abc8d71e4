"""Checks of the raw feeds against each other.

Every feed is read once for all of its checks. A row that fails is kept as JSON beside
the name of the check, so that rows of all feeds lie in one quarantine table. A NULL id
refers to nothing and never fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions import is_missing
from pantry.operators.cleaning import DELIVERIES_SQL, NORMALIZE_RECIPES_SQL, missing_sql, normalize_recipes, typed_delivery_values
from pantry.operators.ratings import RATING_MAX, RATING_MIN
from pantry.session import partitions_for

CHECKS = ("purchase_product", "line_pizza", "delivery_order", "delivery_runner", "delivery_values", "rating_order",
          "rating_value", "recipe_topping")


def _unknown(rows: DataFrame, key: str, other: DataFrame, name: str) -> DataFrame:
    """rows with column `name`, whether `key` is an id that `other` does not have."""
    # The join keeps this partitioning, so neither the ids nor the rows of a task grow with the feeds.
    ids = (other.select(F.col(key).alias(f"{name}_id")).repartition(partitions_for(other), f"{name}_id").distinct()
           .withColumn(f"{name}_found", F.lit(True)))
    joined = rows.join(ids, F.col(key) == F.col(f"{name}_id"), "left")
    return joined.withColumn(name, F.col(key).isNotNull() & F.col(f"{name}_found").isNull()).drop(f"{name}_id", f"{name}_found")


def _failing(rows: DataFrame, columns: list[str], checks: dict[str, Column]) -> DataFrame:
    """check_name and the row as JSON, once for each check that a row fails."""
    failed = F.filter(F.array(*(F.when(fails, F.lit(name)) for name, fails in checks.items())), lambda name: name.isNotNull())
    return rows.select(F.explode(failed).alias("check_name"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))


def failing_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """All rows of the raw feeds that fail a check (see ``CHECKS``), repeated rows each: check_name and row."""
    def unknown(feed: DataFrame, **checks: tuple[str, DataFrame]) -> tuple[DataFrame, dict[str, Column]]:
        marked = reduce(lambda rows, check: _unknown(rows, check[1][0], check[1][1], check[0]), checks.items(), feed)
        return marked, {name: F.col(name) for name in checks}

    purchases, lines, deliveries, ratings = (feeds[n] for n in ("purchases", "customer_orders", "runner_orders", "ratings"))
    recipes = normalize_recipes(feeds["pizza_recipes"])
    unread = [~is_missing(name) & value.isNull() for name, value in typed_delivery_values().items()]
    rating = F.col("rating")
    parts = [
        (purchases, *unknown(purchases, purchase_product=("product_id", feeds["menu"])), {}),
        (lines, *unknown(lines, line_pizza=("pizza_id", feeds["pizza_names"])), {}),
        (deliveries, *unknown(deliveries, delivery_order=("order_id", lines), delivery_runner=("runner_id", feeds["runners"])),
         {"delivery_values": reduce(lambda a, b: a | b, unread)}),
        (ratings, *unknown(ratings, rating_order=("order_id", deliveries)),
         {"rating_value": rating.isNull() | ~rating.between(RATING_MIN, RATING_MAX)}),
        (recipes, *unknown(recipes, recipe_topping=("topping_id", feeds["pizza_toppings"])), {}),
    ]
    return reduce(DataFrame.unionByName, (_failing(marked, feed.columns, found | more) for feed, marked, found, more in parts))


def count_by_check(quarantine: DataFrame) -> DataFrame:
    """Failing rows per check, 0 where a check found nothing."""
    names = quarantine.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    counts = quarantine.groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "check_name", "left").select("check_name", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

AUDIT_RAW_FEEDS_SQL = f"""
WITH typed AS ({DELIVERIES_SQL})
SELECT 'purchase_product' AS check_name, count(*) AS n_rows FROM purchases WHERE product_id NOT IN (SELECT product_id FROM menu)
UNION ALL SELECT 'line_pizza', count(*) FROM customer_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL SELECT 'delivery_order', count(*) FROM runner_orders WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL SELECT 'delivery_runner', count(*) FROM runner_orders WHERE runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL SELECT 'delivery_values', count(*) FROM runner_orders r JOIN typed t ON t.order_id = r.order_id
  WHERE NOT {missing_sql('r.pickup_time')} AND t.pickup_time IS NULL OR NOT {missing_sql('r.distance')} AND t.distance_km IS NULL
    OR NOT {missing_sql('r.duration')} AND t.duration_mins IS NULL
UNION ALL SELECT 'rating_order', count(*) FROM ratings WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
UNION ALL SELECT 'rating_value', count(*) FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'recipe_topping', count(*) FROM ({NORMALIZE_RECIPES_SQL}) WHERE topping_id NOT IN (SELECT topping_id FROM pizza_toppings)"""
