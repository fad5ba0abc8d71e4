"""Courier performance: sign-ups, pickup waits, speeds, success rates and durations.

Averages are weighted by pizza where the report joins order lines to
deliveries; lines are first counted per order so that the join moves one row
per order. Reported decimals are rounded half away from zero exactly, from
integer numerators and denominators (distances in units of a trillionth of a metre).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions import (
    minute_boundaries, plain_number_text, round_ratio, scaled_units, seconds_between,
    sunday_week_index,
)
from pantry.operators.cleaning import DELIVERIES_SQL, LINES_SQL, delivered

# Decimals kept of a distance in km: all that a double carries.
KM_DIGITS = 15


def km_units(c: str = "distance_km"):
    """Distance as a whole number of 10**-15 km, read from the double's decimal form."""
    return scaled_units(F.col(c).try_cast("decimal(38,15)"), KM_DIGITS)


def in_km_units(count):
    """A whole number times the units of a kilometre, to divide ``km_units`` by."""
    return count.cast("decimal(20,0)") * F.lit(10 ** KM_DIGITS).cast("decimal(16,0)")


def weekly_signups(runners: DataFrame, anchor: str | dt.date = "2021-01-01") -> DataFrame:
    """Runners per week labelled anchor + 7k days, where k counts Sunday week breaks."""
    a = F.lit(anchor).cast("date")
    k = sunday_week_index(F.col("registration_date")) - sunday_week_index(a)
    week_start = F.date_format(F.date_add(a, (k * 7).cast("int")), "yyyy-MM-dd")
    return runners.groupBy(week_start.alias("week_start")).agg(F.count(F.lit(1)).alias("n_runners"))


def anchored_weekly_signups(runners: DataFrame, anchor: str | dt.date = "2021-01-01") -> DataFrame:
    """Runners per true seven-day period counted from the anchor."""
    a = F.lit(anchor).cast("date")
    k = F.floor(F.datediff("registration_date", a) / 7)
    return (runners.where(F.col("registration_date").isNotNull())
            .groupBy(F.date_add(a, (k * 7).cast("int")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_runners")))


def _weight(per_order: bool):
    """Weight of one order in an average: its pizza count, or 1 when each order counts once."""
    return F.lit(1).cast("long") if per_order else F.count(F.lit(1))


def _timed_orders(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Pizzas per (order, order_time) joined to the delivery's courier and pickup time."""
    per_order_rows = (lines.where(F.col("order_time").isNotNull())
                      .groupBy("order_id", "order_time").agg(_weight(per_order).alias("_n")))
    picked = runs.where(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    return per_order_rows.join(picked, "order_id")


def avg_pickup_exact(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean minutes from order to pickup per courier, from exact seconds, weighted by pizza
    (or with each order once when `per_order`)."""
    t = _timed_orders(lines, runs, per_order)
    secs = seconds_between(F.col("order_time"), F.col("pickup_time"))
    return t.groupBy("runner_id").agg(
        round_ratio(F.sum(secs * F.col("_n")), F.sum("_n") * 60).alias("avg_pickup_mins"))


def avg_pickup_minutes(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean minute boundaries crossed from order to pickup per courier, weighted by pizza
    (or with each order once when `per_order`)."""
    t = _timed_orders(lines, runs, per_order)
    mins = minute_boundaries(F.col("order_time"), F.col("pickup_time"))
    return t.groupBy("runner_id").agg(
        round_ratio(F.sum(mins * F.col("_n")), F.sum("_n")).alias("avg_pickup_mins"))


def prep_time_by_order_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes to pickup per delivered order, and per pizza, for each order size."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"),
                                              F.min("order_time").alias("order_time"))
    d = per_order.join(delivered(runs).select("order_id", "pickup_time"), "order_id")
    mins = minute_boundaries(F.col("order_time"), F.col("pickup_time"))
    by_size = d.groupBy("n_items").agg(F.avg(mins).alias("avg_order_mins"))
    return by_size.select("n_items", "avg_order_mins",
                          (F.col("avg_order_mins") / F.col("n_items")).alias("avg_item_mins"))


def avg_distance_by_customer(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """Mean delivery distance per customer, weighted by pizza (or each order once when
    `per_order`), cancelled orders included."""
    per_order_rows = lines.groupBy("order_id", "customer_id").agg(_weight(per_order).alias("_n"))
    j = per_order_rows.join(runs.select("order_id", "distance_km"), "order_id")
    known = F.col("distance_km").isNotNull()
    return j.groupBy("customer_id").agg(round_ratio(
        F.sum(F.when(known, km_units() * F.col("_n"))),
        in_km_units(F.sum(F.when(known, F.col("_n"))))).alias("avg_km"))


def duration_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest known duration, as 'N minutes'."""
    spread = F.max("duration_mins") - F.min("duration_mins")
    return runs.agg(F.concat(spread.cast("string"), F.lit(" minutes")).alias("spread"))


def _speed(distance_units, minutes):
    return round_ratio(distance_units * 60, in_km_units(minutes))


def speed_by_delivery(runs: DataFrame) -> DataFrame:
    """km/h of each delivered order as text such as '44.44 km/hr', listed by courier."""
    speed = _speed(km_units(), F.col("duration_mins"))
    # order_id as a second key lets the range sort split a courier with a large share of orders
    return (delivered(runs)
            .select("runner_id", "order_id",
                    F.concat(plain_number_text(speed), F.lit(" km/hr")).alias("speed"))
            .orderBy("runner_id", "order_id"))


def speed_by_courier(runs: DataFrame) -> DataFrame:
    """Delivered orders and total distance over total time per courier."""
    return delivered(runs).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _speed(F.sum(km_units()), F.sum("duration_mins")).alias("avg_kmh"))


def success_rate(runs: DataFrame) -> DataFrame:
    """Dispatched and cancelled orders per courier and the delivered share as 'N%'."""
    per = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("cancellation").isNotNull()).alias("_c"))
    rate = round_ratio((F.col("_n") - F.col("_c")) * 100, F.col("_n"))
    return per.select("runner_id", F.col("_n").cast("double").alias("n_orders"),
                      F.col("_c").cast("double").alias("n_cancelled"),
                      F.concat(plain_number_text(rate), F.lit("%")).alias("success_rate"))


def courier_scorecard(runners: DataFrame, runs: DataFrame, lines: DataFrame,
                      kept_ratings: DataFrame) -> DataFrame:
    """One row per courier known to runners or deliveries, with counts, speed, wait and rating."""
    done = F.col("cancellation").isNull()
    counts = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(done).alias("n_delivered"),
        F.count_if(~done).alias("n_cancelled"),
        _speed(F.sum(F.when(done, km_units())), F.sum(F.when(done, F.col("duration_mins")))).alias("avg_kmh"))
    wait = avg_pickup_exact(lines, runs)
    rating = kept_ratings.groupBy("runner_id").agg(F.avg("rating").alias("avg_rating"))
    reg = runners.select("runner_id", "registration_date")
    out = (reg.join(counts, "runner_id", "full")
           .join(wait, "runner_id", "left").join(rating, "runner_id", "left"))
    return out.select(
        "runner_id", "registration_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_orders", "n_delivered", "n_cancelled")],
        "avg_kmh", "avg_pickup_mins", "avg_rating")


def courier_utilisation(runs: DataFrame) -> DataFrame:
    """Delivered orders per courier, pickup day and pickup hour, for staffing plans."""
    d = delivered(runs).where(F.col("pickup_time").isNotNull())
    return d.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_day"),
                     F.hour("pickup_time").cast("int").alias("pickup_hour")
                     ).agg(F.count(F.lit(1)).alias("n_delivered"))


def approx_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile duration per courier from a quantile sketch.

    ``percentile_approx`` returns an observed value whose rank error is at most
    n / accuracy, well inside 0.01 n at the default accuracy.
    """
    d = delivered(runs).where(F.col("duration_mins").isNotNull())
    return d.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_mins", 0.5, accuracy).cast("int").alias("median_mins"),
        F.percentile_approx("duration_mins", 0.9, accuracy).cast("int").alias("p90_mins"))


def delivery_duration_model(runs: DataFrame) -> DataFrame:
    """Least-squares line duration = intercept + slope x distance over delivered orders.

    Computed from one distributed aggregation of co-moments; no rows leave the executors.
    """
    d = (delivered(runs).where((F.col("distance_km") > 0) & (F.col("duration_mins") > 0))
         .select(F.col("distance_km").alias("x"), F.col("duration_mins").cast("double").alias("y")))
    stats = d.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                  F.covar_pop("x", "y").alias("sxy"), F.var_pop("x").alias("sxx"),
                  F.var_pop("y").alias("syy"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))
                ).when(F.col("sxx") > 0, F.lit(1.0))
    return stats.select((F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
                        "n_rows", r2.alias("r2"))


def courier_speed_trend(runs: DataFrame) -> DataFrame:
    """Per courier, how delivery speed changes over time: the least-squares slope in km per hour per 30 days."""
    used = delivered(runs).where(F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull() & (F.col("duration_mins") != 0))
    months = F.timestamp_diff("SECOND", F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"), F.col("pickup_time")) / (30 * 86_400)
    speeds = used.select("runner_id", months.alias("x"), (F.col("distance_km") / F.col("duration_mins") * 60).alias("y"))
    return (speeds.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n_orders"), F.round(F.regr_slope("y", "x"), 4).alias("trend"),
                                            (F.max("x") > F.min("x")).alias("known"))
            .where("known").drop("known"))


def courier_orders_at_once(runs: DataFrame) -> DataFrame:
    """Per courier and day: deliveries under way, the most at one moment, and the minutes with one or with several.

    An order is under way from pickup for its duration. One that runs past midnight is
    cut into days first, so every day is counted on its own from its starts and ends.
    """
    used = delivered(runs).where(F.col("pickup_time").isNotNull() & (F.col("duration_mins") > 0))
    micros = lambda t: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    day = 86_400_000_000
    spans = used.select("runner_id", micros(F.col("pickup_time")).alias("start"),
                        (micros(F.col("pickup_time")) + F.col("duration_mins").cast("long") * 60_000_000).alias("end"))
    day_number = lambda c: F.floor(c / day)
    parts = (spans.withColumn("day", F.explode(F.sequence(day_number(F.col("start")), day_number(F.col("end") - 1))))
             .select("runner_id", "day", F.greatest("start", F.col("day") * day).alias("start"), F.least("end", (F.col("day") + 1) * day).alias("end")))
    events = parts.select("runner_id", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    # Starts and ends of one moment cancel out, so orders that only touch do not overlap.
    moments = events.groupBy("runner_id", "day", "e.at").agg(F.sum("e.change").alias("change"), F.count_if(F.col("e.change") > 0).alias("starts"))
    in_day = Window.partitionBy("runner_id", "day").orderBy("at")
    sweep = moments.select("runner_id", "day", "starts", F.sum("change").over(in_day).alias("under_way"), (F.lead("at").over(in_day) - F.col("at")).alias("lasts"))
    minutes = lambda least: F.coalesce(F.sum(F.when(F.col("under_way") >= least, F.col("lasts"))), F.lit(0)) / 60_000_000
    return (sweep.groupBy("runner_id", "day").agg(
        F.sum("starts").alias("n_orders"), F.max("under_way").alias("max_at_once"), minutes(1).alias("busy_mins"), minutes(2).alias("shared_mins"))
        .select("runner_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("delivery_day"),
                "n_orders", "max_at_once", "busy_mins", "shared_mins"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

def round_ratio_sql(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding of num/den to 2 decimals, for integral num and den."""
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * 100 + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT)))) / 100.0 END)")


def plain_text_sql(x: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), "
            f"'0+$', ''), '\\.$', '')")


_WITH = f"WITH lines AS ({LINES_SQL}), runs AS ({DELIVERIES_SQL})"
_KM = "CAST(round(distance_km * 1000000000000) AS HUGEINT)"

WEEKLY_SIGNUPS_SQL = """
SELECT strftime(DATE '2021-01-01' + CAST(7 * (floor(datediff('day', DATE '1970-01-04', registration_date) / 7)
  - floor(datediff('day', DATE '1970-01-04', DATE '2021-01-01') / 7)) AS INTEGER), '%Y-%m-%d') AS week_start,
  count(*) AS n_runners FROM runners GROUP BY 1"""

ANCHORED_WEEKLY_SIGNUPS_SQL = """
SELECT DATE '2021-01-01' + CAST(7 * floor(datediff('day', DATE '2021-01-01', registration_date) / 7) AS INTEGER)
  AS week_start, count(*) AS n_runners FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""

AVG_PICKUP_EXACT_SQL = f"""{_WITH}
SELECT r.runner_id, {round_ratio_sql('sum(datediff(' + "'second'" + ', l.order_time, r.pickup_time))', 'count(*) * 60')} AS avg_pickup_mins
FROM lines l JOIN runs r ON l.order_id = r.order_id
WHERE l.order_time IS NOT NULL AND r.pickup_time IS NOT NULL GROUP BY r.runner_id"""

AVG_PICKUP_MINUTES_SQL = f"""{_WITH}
SELECT r.runner_id, {round_ratio_sql("sum(datediff('minute', l.order_time, r.pickup_time))", 'count(*)')} AS avg_pickup_mins
FROM lines l JOIN runs r ON l.order_id = r.order_id
WHERE l.order_time IS NOT NULL AND r.pickup_time IS NOT NULL GROUP BY r.runner_id"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""{_WITH}
SELECT n_items, avg(mins) AS avg_order_mins, avg(mins) / n_items AS avg_item_mins FROM (
  SELECT o.order_id, o.n_items, datediff('minute', o.t, r.pickup_time) AS mins
  FROM (SELECT order_id, count(*) AS n_items, min(order_time) AS t FROM lines GROUP BY order_id) o
  JOIN runs r ON o.order_id = r.order_id AND r.cancellation IS NULL) GROUP BY n_items"""

AVG_DISTANCE_BY_CUSTOMER_SQL = f"""{_WITH}
SELECT l.customer_id, {round_ratio_sql('sum(' + _KM + ')', 'count(r.distance_km) * 1000000000000')} AS avg_km
FROM lines l JOIN runs r ON l.order_id = r.order_id GROUP BY l.customer_id"""

DURATION_RANGE_SQL = f"""{_WITH}
SELECT CAST(max(duration_mins) - min(duration_mins) AS VARCHAR) || ' minutes' AS spread FROM runs"""

SPEED_BY_DELIVERY_SQL = f"""{_WITH}
SELECT runner_id, order_id, {plain_text_sql(round_ratio_sql(_KM + ' * 60', 'duration_mins * 1000000000000'))} || ' km/hr' AS speed
FROM runs WHERE cancellation IS NULL ORDER BY runner_id"""

SPEED_BY_COURIER_SQL = f"""{_WITH}
SELECT runner_id, count(*) AS n_orders,
  {round_ratio_sql('sum(' + _KM + ') * 60', 'sum(duration_mins) * 1000000000000')} AS avg_kmh
FROM runs WHERE cancellation IS NULL GROUP BY runner_id"""

SUCCESS_RATE_SQL = f"""{_WITH}
SELECT runner_id, CAST(count(*) AS DOUBLE) AS n_orders, CAST(count(cancellation) AS DOUBLE) AS n_cancelled,
  {plain_text_sql(round_ratio_sql('(count(*) - count(cancellation)) * 100', 'count(*)'))} || '%' AS success_rate
FROM runs GROUP BY runner_id"""

APPROX_DURATION_QUANTILES_EXACT_SQL = f"""{_WITH}
SELECT runner_id, count(*) AS n,
  CAST(quantile_disc(duration_mins, 0.5) AS INTEGER) AS median_mins,
  CAST(quantile_disc(duration_mins, 0.9) AS INTEGER) AS p90_mins
FROM runs WHERE cancellation IS NULL AND duration_mins IS NOT NULL GROUP BY runner_id"""

DELIVERY_DURATION_MODEL_SQL = f"""{_WITH}
SELECT avg(y) - regr_slope(y, x) * avg(x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n_rows,
  regr_r2(y, x) AS r2
FROM (SELECT distance_km AS x, CAST(duration_mins AS DOUBLE) AS y FROM runs
      WHERE cancellation IS NULL AND distance_km > 0 AND duration_mins > 0)"""

COURIER_SCORECARD_SQL = f"""{_WITH},
kept AS (SELECT order_id, runner_id, rating FROM (
  SELECT g.order_id, r.runner_id, g.rating,
    row_number() OVER (PARTITION BY g.order_id ORDER BY g.rated_at DESC, g.rating DESC) AS k
  FROM ratings g JOIN runs r ON g.order_id = r.order_id AND r.cancellation IS NULL
  WHERE g.rating BETWEEN 1 AND 5) WHERE k = 1),
counts AS (SELECT runner_id, count(*) AS n_orders, count(*) - count(cancellation) AS n_delivered,
  count(cancellation) AS n_cancelled,
  {round_ratio_sql('sum(CASE WHEN cancellation IS NULL THEN ' + _KM + ' END) * 60',
                   'sum(CASE WHEN cancellation IS NULL THEN duration_mins END) * 1000000000000')} AS avg_kmh
  FROM runs GROUP BY runner_id),
wait AS ({AVG_PICKUP_EXACT_SQL.split(_WITH, 1)[1]}),
rating AS (SELECT runner_id, avg(rating) AS avg_rating FROM kept GROUP BY runner_id),
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM runs)
SELECT ids.runner_id, u.registration_date, coalesce(c.n_orders, 0) AS n_orders,
  coalesce(c.n_delivered, 0) AS n_delivered, coalesce(c.n_cancelled, 0) AS n_cancelled,
  c.avg_kmh, w.avg_pickup_mins, g.avg_rating
FROM ids LEFT JOIN runners u ON ids.runner_id = u.runner_id LEFT JOIN counts c ON ids.runner_id = c.runner_id
LEFT JOIN wait w ON ids.runner_id = w.runner_id LEFT JOIN rating g ON ids.runner_id = g.runner_id"""

COURIER_UTILISATION_SQL = f"""{_WITH}
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_day, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour,
  count(*) AS n_delivered FROM runs WHERE cancellation IS NULL AND pickup_time IS NOT NULL GROUP BY 1, 2, 3"""

COURIER_SPEED_TREND_SQL = f"""
SELECT runner_id, count(*) AS n_orders, round(regr_slope(distance_km / duration_mins * 60, epoch(pickup_time) / 2592000.0), 4) AS trend
FROM ({DELIVERIES_SQL}) WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_mins <> 0
GROUP BY runner_id HAVING count(DISTINCT pickup_time) > 1"""

COURIER_ORDERS_AT_ONCE_SQL = f"""
WITH u AS (SELECT order_id, runner_id, pickup_time AS s, pickup_time + to_minutes(duration_mins) AS e FROM ({DELIVERIES_SQL})
  WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration_mins > 0),
d AS (SELECT order_id, runner_id, s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM u),
p AS (SELECT order_id, runner_id, CAST(d AS DATE) AS delivery_day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e FROM d),
t AS (SELECT runner_id, delivery_day, s AS t FROM p UNION SELECT runner_id, delivery_day, e FROM p),
k AS (SELECT *, lead(t) OVER (PARTITION BY runner_id, delivery_day ORDER BY t) AS nxt FROM t),
c AS (SELECT k.runner_id, k.delivery_day, k.t, epoch_us(any_value(k.nxt)) - epoch_us(k.t) AS us, count(*) AS n
  FROM k JOIN p ON p.runner_id = k.runner_id AND p.delivery_day = k.delivery_day AND p.s <= k.t AND k.t < p.e GROUP BY k.runner_id, k.delivery_day, k.t)
SELECT c.runner_id, c.delivery_day, any_value(q.n) AS n_orders, max(c.n) AS max_at_once, sum(us) / 60000000 AS busy_mins,
  coalesce(sum(us) FILTER (c.n > 1), 0) / 60000000 AS shared_mins
FROM c JOIN (SELECT runner_id, delivery_day, count(*) AS n FROM p GROUP BY runner_id, delivery_day) q
  ON q.runner_id = c.runner_id AND q.delivery_day = c.delivery_day GROUP BY c.runner_id, c.delivery_day"""
