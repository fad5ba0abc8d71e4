"""Pizza order metrics over cleaned order lines and deliveries.

``lines`` is cleaned ``customer_orders`` (one row per pizza, repeated rows are
separate pizzas) and ``runs`` is the cleaned deliveries table (one row per
order_id). Counting queries first reduce lines to one row per order and key
where they can, so the join with deliveries moves orders rather than pizzas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.cleaning import DELIVERIES_SQL, LINES_SQL, delivered

DEFAULT_PRICES = {1: 12}
DEFAULT_PRICE = 10


def price_of(pizza_id, prices: dict[int, int] | None = None, default_price: int = DEFAULT_PRICE):
    """Fixed price of a pizza id (callers keep only ids present in pizza_names)."""
    prices = DEFAULT_PRICES if prices is None else prices
    expr = F.lit(default_price)
    for pid, price in sorted(prices.items(), reverse=True):
        expr = F.when(pizza_id == F.lit(pid), F.lit(price)).otherwise(expr)
    return expr.cast("long")


def delivered_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines whose order has a delivered delivery."""
    return lines.join(delivered(runs).select("order_id"), "order_id", "left_semi")


def dispatched_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines whose order has any delivery row, cancelled or not."""
    return lines.join(runs.select("order_id"), "order_id", "left_semi")


def items_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("n_items"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.countDistinct("order_id").alias("n_orders"))


def successful_deliveries(runs: DataFrame) -> DataFrame:
    return delivered(runs).agg(F.count(F.lit(1)).alias("n_delivered"))


def deliveries_by_courier(runs: DataFrame) -> DataFrame:
    return delivered(runs).groupBy("runner_id").agg(F.count(F.lit(1)).alias("n_delivered"))


def _pizzas_per_order(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("_n"))


def delivered_by_product(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    per_order = delivered_lines(_pizzas_per_order(lines, "pizza_id"), runs)
    return (per_order.join(names.select("pizza_id", "pizza_name"), "pizza_id")
            .groupBy("pizza_name").agg(F.sum("_n").alias("n_items")))


def ordered_by_customer_product(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    per_order = dispatched_lines(_pizzas_per_order(lines, "customer_id", "pizza_id"), runs)
    return (per_order.join(names.select("pizza_id", "pizza_name"), "pizza_id")
            .groupBy("customer_id", "pizza_name").agg(F.sum("_n").alias("n_items")))


def largest_order(lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.count("pizza_id").alias("_n"))
    return per_order.where(F.col("_n") > 0).agg(F.max("_n").alias("max_items"))


def _changed():
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def changes_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    d = delivered_lines(lines, runs)
    return d.groupBy("customer_id").agg(
        F.count_if(~_changed()).alias("n_unchanged"),
        F.count_if(_changed()).alias("n_changed"))


def delivered_with_both_changes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    d = delivered_lines(lines, runs)
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return d.agg(F.count_if(both).alias("n_items"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(F.hour("order_time").cast("int").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("n_items")))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas per English weekday name, Sunday first, NULL row first."""
    counts = lines.groupBy(F.dayofweek("order_time").alias("_dow"),
                           F.date_format("order_time", "EEEE").alias("weekday")
                           ).agg(F.count(F.lit(1)).alias("n_items"))
    return counts.orderBy(F.asc_nulls_first("_dow")).select("weekday", "n_items")


def _order_status(lines: DataFrame, runs: DataFrame, names: DataFrame | None, *keys: str,
                  prices=None, default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Per order and keys: pizzas, changed pizzas, priced revenue, delivery status and distance.

    Without `names` no line is priced.
    """
    if names is not None:
        known = names.select("pizza_id", F.lit(True).alias("_known"))
        priced = lines.join(known, "pizza_id", "left")
        price = F.when(F.col("_known"), price_of(F.col("pizza_id"), prices, default_price))
    else:
        priced, price = lines, F.lit(None).cast("long")
    per_order = priced.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(_changed()).alias("n_changed"),
        F.sum(price).alias("line_revenue"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"))
    status = runs.select("order_id", F.lit(True).alias("dispatched"),
                         F.col("cancellation").isNull().alias("is_delivered"), "distance_km")
    return per_order.join(status, "order_id", "left")


def daily_order_summary(lines: DataFrame, runs: DataFrame, names: DataFrame,
                        prices=None, default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Per day of ordering: orders, pizzas, delivered and cancelled orders, delivered revenue."""
    dated = lines.where(F.col("order_time").isNotNull()).withColumn("order_day", F.to_date("order_time"))
    per = _order_status(dated, runs, names, "order_day", prices=prices, default_price=default_price)
    is_del = F.coalesce(F.col("is_delivered"), F.lit(False))
    is_can = F.col("dispatched").isNotNull() & ~F.col("is_delivered")
    return per.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").alias("n_pizzas"),
        F.count_if(is_del).alias("n_delivered"),
        F.count_if(is_can).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(is_del, F.col("line_revenue"))), F.lit(0)).cast("long").alias("revenue"))


def customer_delivery_profile(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, delivered pizzas, share changed, km per delivered order,
    first and last order time."""
    named = lines.where(F.col("customer_id").isNotNull())
    per = _order_status(named, runs, None, "customer_id")
    is_del = F.coalesce(F.col("is_delivered"), F.lit(False))
    km = F.when(is_del, F.col("distance_km").try_cast("decimal(38,15)"))
    delivered_pizzas = F.sum(F.when(is_del, F.col("n_lines")).otherwise(F.lit(0)))
    return per.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").alias("n_pizzas"),
        delivered_pizzas.cast("long").alias("n_delivered_pizzas"),
        (F.sum(F.when(is_del, F.col("n_changed"))) / F.when(delivered_pizzas > 0, delivered_pizzas)
         ).cast("double").alias("share_changed"),
        (F.sum(km) / F.count(km)).cast("double").alias("avg_km"),
        F.min("first_time").alias("first_order"),
        F.max("last_time").alias("last_order"))


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered again, and their share of the cohort.

    A customer is one row with the set of its order months, which the calendar bounds.
    """
    timed = lines.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
    months = timed.groupBy("customer_id").agg(F.collect_set(F.trunc(F.to_date("order_time"), "month")).alias("months"))
    first, month = F.col("cohort_month"), F.col("month")
    since = (F.year(month) - F.year(first)) * 12 + F.month(month) - F.month(first)
    counts = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_customers")))
    # Every customer ordered in its own first month, so that count is the size of the cohort.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("n_customers") / cohort)


def repeat_orders(lines: DataFrame) -> DataFrame:
    """Per customer: days between consecutive orders, and the orders that repeat an earlier pizza choice.

    Gaps are taken within each day and then between days, so that no window holds
    all orders of a busy customer. An order repeats nothing if it is the
    customer's first one for every pizza in it; those orders are counted from the
    first order of each pizza.
    """
    per_order = (lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
                                               F.collect_set("pizza_id").alias("choices"))
                 .where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()))
    day = F.to_date("order_time").alias("day")
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = per_order.select("customer_id", day, F.timestamp_diff("MICROSECOND", start, F.col("order_time")).alias("at"),
                             (F.size("choices") > 0).alias("chosen"))
    within = F.col("at") - F.lag("at").over(Window.partitionBy("customer_id", "day").orderBy("at"))
    days = timed.withColumn("gap", within).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("chosen").alias("n_chosen"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.min("gap").alias("low"), F.max("gap").alias("high"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("customer_id").orderBy("day"))
    in_days = lambda micros: micros / F.lit(86_400e6)
    n = F.sum("n")
    gaps = days.withColumn("gap", between).groupBy("customer_id").agg(
        n.alias("n_orders"), F.sum("n_chosen").alias("n_chosen"),
        in_days(F.min(F.least("low", "gap"))).alias("min_gap_days"),
        in_days((F.max("last") - F.min("first")) / F.when(n > 1, n - 1)).alias("avg_gap_days"),
        in_days(F.max(F.greatest("high", "gap"))).alias("max_gap_days"))

    order = F.struct("order_time", "order_id", F.size("choices").alias("size"))
    firsts = (per_order.select("customer_id", order.alias("order"), F.explode("choices").alias("pizza_id"))
              .groupBy("customer_id", "pizza_id").agg(F.min("order").alias("order")))
    fresh = (firsts.groupBy("customer_id", "order").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("order.size"))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_fresh")))
    repeats = (F.col("n_chosen") - F.coalesce("n_fresh", F.lit(0))).cast("long")
    return gaps.join(fresh, "customer_id", "left").select(
        "customer_id", "n_orders", "min_gap_days", "avg_gap_days", "max_gap_days", repeats.alias("n_repeats"),
        (repeats / F.col("n_orders")).alias("repeat_share"))


def forecast_daily_pizzas(lines: DataFrame, first_day: str | dt.date = "2021-12-01", horizon: int = 28,
                          windows: tuple[int, ...] = (4, 8, 26)) -> DataFrame:
    """Expected pizzas on each of `horizon` days from `first_day`, beside the pizzas really ordered.

    The forecast is the mean level of recent weeks times the weekday's share over the
    past year. How many weeks set the level is chosen from `windows` by a trial: each
    forecasts the `horizon` days before `first_day` from the days before those, and the
    one with the smallest error wins. Only days before `first_day` are learned from.
    Days without orders count 0, and without any history the forecast is 0.
    """
    daily = (lines.where(F.col("order_time").isNotNull()).groupBy(F.to_date("order_time").alias("order_day"))
             .agg(F.count(F.lit(1)).alias("n_items")))
    start = F.lit(first_day).cast("date")
    trial = F.date_sub(start, horizon)
    past = (daily.select("order_day", "n_items", F.explode(F.array(trial, start)).alias("origin"))
            .withColumn("age", F.datediff("origin", "order_day")).where(F.col("age").between(1, 364)))
    weeks_known = F.ceil(F.max("age") / 7)
    level = lambda weeks: F.sum(F.when(F.col("age") <= 7 * weeks, F.col("n_items"))) / (7 * F.least(F.lit(weeks), weeks_known))
    levels = past.groupBy("origin").agg(F.sum("n_items").alias("n_year"), F.create_map(
        *(part for weeks in windows for part in (F.lit(weeks), F.coalesce(level(weeks), F.lit(0.0))))).alias("levels"))
    weekdays = past.groupBy("origin", F.dayofweek("order_day").alias("weekday")).agg(F.sum("n_items").alias("n_weekday"))

    days = F.explode(F.sequence(trial, F.date_add(start, horizon - 1))).alias("order_day")
    expected = F.element_at("levels", F.col("weeks")) * 7 * F.col("n_weekday") / F.col("n_year")
    forecasts = (lines.sparkSession.range(1).select(days)
                 .select("order_day", F.dayofweek("order_day").alias("weekday"), F.when(F.col("order_day") < start, trial).otherwise(start).alias("origin"),
                         F.explode(F.array(*map(F.lit, windows))).alias("weeks"))
                 .join(levels, "origin", "left").join(weekdays, ["origin", "weekday"], "left").join(daily, "order_day", "left")
                 .select("order_day", "weeks", F.coalesce(expected, F.lit(0.0)).alias("forecast"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")))
    errors = forecasts.where(F.col("order_day") < start).groupBy("weeks").agg(F.avg(F.abs(F.col("forecast") - F.col("n_items"))).alias("error"))
    best = errors.agg(F.min(F.struct("error", "weeks")).alias("best")).select("best.weeks").scalar()
    return forecasts.where((F.col("order_day") >= start) & (F.col("weeks") == best)).select("order_day", "forecast", "n_items")


def order_outcomes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Orders with a customer and a time, and whether they are waiting, cancelled or delivered."""
    orders = (lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"))
              .where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()))
    status = F.when(F.col("cancellation").isNull(), "delivered").otherwise("cancelled")
    return (orders.join(runs.select("order_id", status.alias("outcome")), "order_id", "left")
            .withColumn("outcome", F.coalesce("outcome", F.lit("waiting"))))


def days_to_next_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per outcome of an order, how many days customers take to order again, as a survival table.

    A wait that has not ended yet counts for as long as it is known to last, up to the
    latest order of all. share_waiting is the product of the shares that did not order
    at this and every shorter length. Of a customer's orders on one day, all but the last
    are followed by another on that day; so waits are counted from one row per customer
    and day, and no window holds all orders of a busy customer.
    """
    orders = order_outcomes(lines, runs).withColumn("day", F.to_date("order_time"))
    counted = (orders.groupBy("customer_id", "day", "outcome").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("order_time", "order_id")).alias("last"))
               .groupBy("customer_id", "day").agg(F.collect_list(F.struct("outcome", "n")).alias("counts"), F.max_by("outcome", "last").alias("last_outcome")))
    # Few days and outcomes exist, whatever the number of orders.
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    latest = orders.agg(F.max("day")).scalar()
    days = counted.withColumn("following", following)
    same_day = days.select(F.explode("counts").alias("c"), "last_outcome").select(
        F.col("c.outcome").alias("outcome"), F.lit(0).alias("wait_days"), F.lit(True).alias("ended"),
        (F.col("c.n") - F.when(F.col("c.outcome") == F.col("last_outcome"), 1).otherwise(0)).alias("n"))
    later = days.select(F.col("last_outcome").alias("outcome"), F.datediff(F.coalesce("following", latest), "day").alias("wait_days"),
                        F.col("following").isNotNull().alias("ended"), F.lit(1).cast("long").alias("n"))
    lengths = same_day.unionByName(later).groupBy("outcome", "wait_days").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("n"))), F.lit(0)).alias("n_ordered"))
    by_length = Window.partitionBy("outcome").orderBy("wait_days")
    waits = lengths.withColumn("n_waits", F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing))).where("n_ordered > 0")
    stays = F.product(1 - F.col("n_ordered") / F.col("n_waits")).over(by_length)
    return waits.select("outcome", "wait_days", "n_waits", "n_ordered", stays.alias("share_waiting"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

_WITH = f"WITH lines AS ({LINES_SQL}), runs AS ({DELIVERIES_SQL})"
_PRICE_SQL = "CASE WHEN l.pizza_id = 1 THEN 12 ELSE 10 END"

ITEMS_ORDERED_SQL = "SELECT count(*) AS n_items FROM customer_orders"
DISTINCT_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS n_orders FROM customer_orders"
SUCCESSFUL_DELIVERIES_SQL = f"{_WITH} SELECT count(*) AS n_delivered FROM runs WHERE cancellation IS NULL"
DELIVERIES_BY_COURIER_SQL = f"""{_WITH}
SELECT runner_id, count(*) AS n_delivered FROM runs WHERE cancellation IS NULL GROUP BY runner_id"""
DELIVERED_BY_PRODUCT_SQL = f"""{_WITH}
SELECT n.pizza_name, count(*) AS n_items FROM lines l
JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL
JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY n.pizza_name"""
ORDERED_BY_CUSTOMER_PRODUCT_SQL = f"""{_WITH}
SELECT l.customer_id, n.pizza_name, count(*) AS n_items FROM lines l
JOIN runs r ON l.order_id = r.order_id
JOIN pizza_names n ON l.pizza_id = n.pizza_id GROUP BY l.customer_id, n.pizza_name"""
LARGEST_ORDER_SQL = """
SELECT max(n) AS max_items FROM (SELECT order_id, count(pizza_id) AS n FROM customer_orders
GROUP BY order_id) WHERE n > 0"""
CHANGES_BY_CUSTOMER_SQL = f"""{_WITH}
SELECT l.customer_id,
  CAST(sum(CASE WHEN l.exclusions IS NULL AND l.extras IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unchanged,
  CAST(sum(CASE WHEN l.exclusions IS NOT NULL OR l.extras IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_changed
FROM lines l JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL GROUP BY l.customer_id"""
DELIVERED_WITH_BOTH_CHANGES_SQL = f"""{_WITH}
SELECT count(*) AS n_items FROM lines l JOIN runs r ON l.order_id = r.order_id AND r.cancellation IS NULL
WHERE l.exclusions IS NOT NULL AND l.extras IS NOT NULL"""
VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, count(*) AS n_items FROM customer_orders GROUP BY 1"""
VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS weekday, count(*) AS n_items FROM customer_orders
GROUP BY dayname(order_time), dayofweek(order_time) ORDER BY dayofweek(order_time) NULLS FIRST"""
DAILY_ORDER_SUMMARY_SQL = f"""{_WITH}
SELECT CAST(l.order_time AS DATE) AS order_day, count(DISTINCT l.order_id) AS n_orders, count(*) AS n_pizzas,
  count(DISTINCT CASE WHEN r.order_id IS NOT NULL AND r.cancellation IS NULL THEN l.order_id END) AS n_delivered,
  count(DISTINCT CASE WHEN r.cancellation IS NOT NULL THEN l.order_id END) AS n_cancelled,
  CAST(coalesce(sum(CASE WHEN r.order_id IS NOT NULL AND r.cancellation IS NULL AND n.pizza_id IS NOT NULL
    THEN {_PRICE_SQL} END), 0) AS BIGINT) AS revenue
FROM lines l LEFT JOIN runs r ON l.order_id = r.order_id LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE l.order_time IS NOT NULL GROUP BY 1"""
CUSTOMER_DELIVERY_PROFILE_SQL = f"""{_WITH}
SELECT l.customer_id, count(DISTINCT l.order_id) AS n_orders, count(*) AS n_pizzas,
  count(r.order_id) AS n_delivered_pizzas,
  CAST(count(CASE WHEN r.order_id IS NOT NULL AND (l.exclusions IS NOT NULL OR l.extras IS NOT NULL) THEN 1 END) AS DOUBLE)
    / nullif(count(r.order_id), 0) AS share_changed,
  (SELECT avg(r2.distance_km) FROM runs r2 WHERE r2.cancellation IS NULL AND r2.order_id IN
     (SELECT l2.order_id FROM lines l2 WHERE l2.customer_id = l.customer_id)) AS avg_km,
  min(l.order_time) AS first_order, max(l.order_time) AS last_order
FROM lines l LEFT JOIN (SELECT * FROM runs WHERE cancellation IS NULL) r ON l.order_id = r.order_id
WHERE l.customer_id IS NOT NULL GROUP BY l.customer_id"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM customer_orders
  WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY customer_id),
s AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT s.c AS cohort_month, CAST(date_diff('month', s.c, o.m) AS INTEGER) AS months_since, count(*) AS n_customers,
  count(*) / any_value(s.size) AS share
FROM o JOIN f ON o.customer_id = f.customer_id JOIN s ON f.c = s.c GROUP BY s.c, months_since"""

REPEAT_ORDERS_SQL = """
WITH o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS t FROM customer_orders GROUP BY order_id
  HAVING min(customer_id) IS NOT NULL AND min(order_time) IS NOT NULL),
g AS (SELECT *, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY customer_id ORDER BY t, order_id) AS gap FROM o),
c AS (SELECT DISTINCT o.*, l.pizza_id FROM o JOIN customer_orders l ON o.order_id = l.order_id WHERE l.pizza_id IS NOT NULL),
r AS (SELECT order_id, row_number() OVER (PARTITION BY customer_id, pizza_id ORDER BY t, order_id) > 1 AS again FROM c),
a AS (SELECT DISTINCT order_id FROM r WHERE again)
SELECT customer_id, count(*) AS n_orders, min(gap) / 86400e6 AS min_gap_days, avg(gap) / 86400e6 AS avg_gap_days,
  max(gap) / 86400e6 AS max_gap_days, count(a.order_id) AS n_repeats, count(a.order_id) / count(*) AS repeat_share
FROM g LEFT JOIN a ON g.order_id = a.order_id GROUP BY customer_id"""

DAYS_TO_NEXT_ORDER_SQL = f"""
WITH runs AS ({DELIVERIES_SQL}),
o AS (SELECT order_id, min(customer_id) AS c, min(order_time) AS t FROM customer_orders GROUP BY order_id
  HAVING c IS NOT NULL AND t IS NOT NULL),
w AS (SELECT CASE WHEN r.order_id IS NULL THEN 'waiting' WHEN r.cancellation IS NULL THEN 'delivered' ELSE 'cancelled' END AS outcome,
  CAST(t AS DATE) AS d, lead(CAST(t AS DATE)) OVER (PARTITION BY c ORDER BY t, o.order_id) AS nxt FROM o LEFT JOIN runs r ON o.order_id = r.order_id),
g AS (SELECT outcome, datediff('day', d, coalesce(nxt, (SELECT max(d) FROM w))) AS wait_days, count(*) AS n, count(nxt) AS e
  FROM w GROUP BY 1, 2),
s AS (SELECT outcome, CAST(wait_days AS INTEGER) AS wait_days, e,
  CAST(sum(n) OVER (PARTITION BY outcome ORDER BY wait_days DESC) AS BIGINT) AS n_waits FROM g)
SELECT outcome, wait_days, n_waits, e AS n_ordered,
  product(1 - e / n_waits) OVER (PARTITION BY outcome ORDER BY wait_days) AS share_waiting FROM s WHERE e > 0"""
