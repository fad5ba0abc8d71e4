"""Revenue at fixed pizza prices.

Prices are parameters: ``prices`` maps a pizza id to its price and every other
id present in pizza_names costs ``default_price``. Lines whose pizza is NULL
or unknown earn nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions import id_list
from pantry.operators.cleaning import DELIVERIES_SQL, LINES_SQL, delivered, id_tokens_sql
from pantry.operators.orders import DEFAULT_PRICE, delivered_lines, price_of


def _known(lines: DataFrame, names: DataFrame) -> DataFrame:
    return lines.join(names.select("pizza_id", "pizza_name"), "pizza_id")


def revenue_by_product(lines: DataFrame, names: DataFrame, prices=None,
                       default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Revenue per pizza type over every ordered pizza, as '$N'."""
    per = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_n"))
    j = _known(per, names)
    revenue = F.col("_n") * price_of(F.col("pizza_id"), prices, default_price)
    return j.select("pizza_id", "pizza_name", F.concat(F.lit("$"), revenue.cast("string")).alias("revenue"))


def revenue_with_topping_count(lines: DataFrame, bridge: DataFrame, names: DataFrame, prices=None,
                               default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Revenue per pizza type beside the number of bridge rows of its recipe."""
    per = _known(lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_n")), names)
    revenue = (F.col("_n") * price_of(F.col("pizza_id"), prices, default_price)).alias("revenue")
    sizes = bridge.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n_toppings"))
    return per.select("pizza_id", revenue).join(sizes, "pizza_id")


def revenue_with_extras(lines: DataFrame, runs: DataFrame, names: DataFrame, prices=None,
                        default_price: int = DEFAULT_PRICE, extra_price: int = 1) -> DataFrame:
    """Delivered revenue plus `extra_price` per listed extra id."""
    d = _known(delivered_lines(lines, runs), names)
    n_extras = F.coalesce(F.size(id_list("extras")), F.lit(0))
    n_extras = F.when(F.col("extras").isNull(), F.lit(0)).otherwise(n_extras)
    line = price_of(F.col("pizza_id"), prices, default_price) + F.lit(extra_price) * n_extras
    return d.agg(F.coalesce(F.sum(line), F.lit(0)).cast("long").alias("revenue"))


def net_revenue(lines: DataFrame, runs: DataFrame, names: DataFrame, prices=None,
                default_price: int = DEFAULT_PRICE, per_km: float = 0.30) -> DataFrame:
    """Delivered revenue less courier pay per km, pay counted once per delivered order."""
    d = _known(delivered_lines(lines, runs), names)
    revenue = d.agg(F.coalesce(F.sum(price_of(F.col("pizza_id"), prices, default_price)),
                               F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    km = delivered(runs).agg(F.coalesce(F.sum(F.col("distance_km").try_cast("decimal(38,15)")),
                                        F.lit(0)).cast("decimal(28,15)").alias("km"))
    rate = F.lit(str(per_km)).cast("decimal(8,6)")
    cost = km.select((F.col("km") * rate).alias("courier_cost"))
    cost_value = cost.scalar()
    return revenue.select(F.col("revenue").cast("double").alias("revenue"),
                          cost_value.cast("double").alias("courier_cost"),
                          (F.col("revenue") - cost_value).cast("double").alias("net"))


def courier_pay_statements(runs: DataFrame, per_km: float = 0.30) -> DataFrame:
    """Per courier and week of pickup, Mondays first: delivered orders, kilometres and pay."""
    week = F.trunc(F.to_date("pickup_time"), "week").alias("week_start")
    km = F.coalesce(F.sum(F.col("distance_km").try_cast("decimal(38,15)")), F.lit(0)).cast("decimal(28,15)")
    per = delivered(runs).groupBy("runner_id", week).agg(F.count(F.lit(1)).alias("n_delivered"), km.alias("km"))
    pay = F.col("km") * F.lit(str(per_km)).cast("decimal(8,6)")
    return per.select("runner_id", "week_start", "n_delivered", F.col("km").cast("double").alias("km"), pay.cast("double").alias("pay"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

_WITH = f"WITH lines AS ({LINES_SQL}), runs AS ({DELIVERIES_SQL})"
_PRICE = "CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END"
_BRIDGE = f"({id_tokens_sql('pizza_recipes', 'pizza_id', 'toppings')})"

REVENUE_BY_PRODUCT_SQL = f"""
SELECT l.pizza_id, n.pizza_name, '$' || CAST(sum({_PRICE}) AS VARCHAR) AS revenue
FROM customer_orders l JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY l.pizza_id, n.pizza_name"""

REVENUE_WITH_TOPPING_COUNT_SQL = f"""
SELECT r.pizza_id, r.revenue, b.n_toppings FROM
  (SELECT l.pizza_id, CAST(sum({_PRICE}) AS BIGINT) AS revenue FROM customer_orders l
   JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY l.pizza_id) r
JOIN (SELECT pizza_id, count(*) AS n_toppings FROM {_BRIDGE} GROUP BY pizza_id) b ON r.pizza_id = b.pizza_id"""

REVENUE_WITH_EXTRAS_SQL = f"""{_WITH}
SELECT CAST(coalesce(sum({_PRICE} + coalesce(len(list_filter(string_split(l.extras, ','),
    lambda x: regexp_full_match(trim(x), '[0-9]+'))), 0)), 0) AS BIGINT) AS revenue
FROM lines l JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL
JOIN pizza_names n ON l.pizza_id = n.pizza_id"""

NET_REVENUE_SQL = f"""{_WITH}
SELECT CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS courier_cost, CAST(rev - cost AS DOUBLE) AS net FROM
  (SELECT coalesce(sum({_PRICE}), 0) AS rev FROM lines l JOIN runs r ON l.order_id = r.order_id
     AND r.cancellation IS NULL JOIN pizza_names n ON l.pizza_id = n.pizza_id),
  (SELECT CAST(0.30 AS DECIMAL(20,6)) * coalesce(sum(CAST(distance_km AS DECIMAL(24,12))), 0) AS cost
     FROM runs WHERE cancellation IS NULL)"""

COURIER_PAY_STATEMENTS_SQL = f"""{_WITH}
SELECT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start, count(*) AS n_delivered,
  coalesce(sum(distance_km), 0) AS km, 0.3 * coalesce(sum(distance_km), 0) AS pay
FROM runs WHERE cancellation IS NULL GROUP BY runner_id, week_start"""
