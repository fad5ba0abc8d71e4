"""Delivery ratings and the per-delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions import round_ratio, seconds_between
from pantry.operators.cleaning import DELIVERIES_SQL, LINES_SQL, delivered
from pantry.operators.couriers import in_km_units, km_units
from pantry.operators.couriers import round_ratio_sql as _rr

RATING_MIN, RATING_MAX = 1, 5


def _classified(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct ratings rows with the delivery's courier and a reason when invalid."""
    status = runs.select("order_id", "runner_id", F.col("cancellation").isNull().alias("_delivered"))
    r = ratings.distinct().join(status, "order_id", "left")
    reason = (F.when(F.col("rating").isNull(), F.lit("missing rating"))
              .when(~F.col("rating").between(RATING_MIN, RATING_MAX), F.lit("rating out of range"))
              .when(F.col("_delivered").isNull(), F.lit("order not dispatched"))
              .when(~F.col("_delivered"), F.lit("order cancelled")))
    return r.withColumn("reason", reason)


def validate_ratings(ratings: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): one valid rating per delivered order, and the invalid rows.

    The kept rating is the latest valid one; on equal times the higher rating wins.
    """
    quarantined = _classified(ratings, runs).where(F.col("reason").isNotNull()).select(
        "order_id", "rating", "rated_at", "comment", "reason")
    return record_delivery_ratings(ratings, runs), quarantined


def record_delivery_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """One rating from 1 to 5 per delivered order (see ``validate_ratings``).

    Ratings are reduced to one per order before they meet the deliveries, and
    their comments are not read.
    """
    latest = (ratings.where(F.col("rating").between(RATING_MIN, RATING_MAX)).groupBy("order_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("_k")))
    return latest.join(delivered(runs).select("order_id", "runner_id"), "order_id").select(
        "order_id", "runner_id", F.col("_k.rating").alias("rating"), F.col("_k.rated_at").alias("rated_at"))


def rating_trends(kept_ratings: DataFrame) -> DataFrame:
    """Kept ratings per courier and calendar month of rating: count and mean."""
    return kept_ratings.groupBy("runner_id", F.trunc(F.to_date("rated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def delivery_report(lines: DataFrame, runs: DataFrame, kept_ratings: DataFrame) -> DataFrame:
    """One row per delivered order with lines: customer, courier, rating, times, wait,
    duration, speed and pizza count."""
    per_order = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("n_pizzas"))
    d = per_order.join(delivered(runs), "order_id").join(
        kept_ratings.select("order_id", "rating"), "order_id", "left")
    wait = round_ratio(seconds_between(F.col("order_time"), F.col("pickup_time")), F.lit(60))
    speed = round_ratio(km_units() * 60, in_km_units(F.col("duration_mins")))
    return d.select("customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
                    wait.alias("wait_mins"), "duration_mins", speed.alias("avg_speed_kmh"), "n_pizzas")


def courier_service_slips(kept_ratings: DataFrame, runs: DataFrame, min_score: float = 4.5) -> DataFrame:
    """Per courier, the day from which ratings were worst compared with those before, and whether that is more than chance.

    Every day with ratings splits a courier's ratings in two; its score is the fall of
    the mean, in standard errors. The earliest day of the highest score is reported.
    Sums are carried from day to day, so a window holds days, not ratings.
    """
    picked_up = runs.where(F.col("pickup_time").isNotNull()).select("order_id", F.to_date("pickup_time").alias("day"))
    daily = kept_ratings.select("order_id", "runner_id", "rating").join(picked_up, "order_id").groupBy("runner_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    courier = Window.partitionBy("runner_id")
    before = courier.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select("runner_id", "day", *(F.sum(c).over(w).alias(name) for c, w, name in (
        ("n", before, "n1"), ("total", before, "t1"), ("n", courier, "n"), ("total", courier, "t"), ("squares", courier, "q"))))
    n1, t1, n, t = (F.col(c) for c in ("n1", "t1", "n", "t"))
    # n times the sum of squares less the square of the sum is a whole number, and 0 only when all ratings are equal.
    spread = n * F.col("q") - t * t
    mean1, mean2 = t1 / n1, (t - t1) / (n - n1)
    error = F.sqrt(spread) / n * F.sqrt(1 / n1 + 1 / (n - n1))
    scored = split.where(n1.isNotNull() & (spread > 0)).select(
        "runner_id", F.col("day").alias("change_day"), mean1.alias("avg_before"), mean2.alias("avg_after"), ((mean1 - mean2) / error).alias("score"))
    tied = scored.withColumn("highest", F.max("score").over(courier)).where(F.col("score") >= F.col("highest") - 1e-9)
    first = tied.groupBy("runner_id").agg(F.min_by(F.struct("change_day", "avg_before", "avg_after", "score"), "change_day").alias("first"))
    return first.select("runner_id", "first.*", (F.col("first.score") >= min_score).alias("slipped"))


def comment_words(ratings: DataFrame) -> DataFrame:
    """Per word of rating comments: comments that have it, and the mean rating with and without it.

    A word is a run of letters and combining marks that begins with a letter, in lower
    case. Repeated rows count once, and so does a word within its comment.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)), F.lower))
    used = (ratings.where(F.col("rating").between(RATING_MIN, RATING_MAX) & F.col("comment").isNotNull()).distinct()
            .select("rating", words.alias("words")).where(F.size("words") > 0))
    whole = used.agg(F.count(F.lit(1)).alias("n_all"), F.sum("rating").alias("total_all"))
    per_word = used.select("rating", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum("rating").alias("total"))
    n_all, total_all = whole.select("n_all").scalar(), whole.select("total_all").scalar()
    others = n_all - F.col("n_comments")
    return per_word.select("word", "n_comments", (F.col("total") / F.col("n_comments")).alias("avg_rating"),
                           ((total_all - F.col("total")) / F.when(others > 0, others)).alias("avg_without"))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

KEPT_RATINGS_SQL = f"""
WITH runs AS ({DELIVERIES_SQL})
SELECT order_id, runner_id, rating, rated_at FROM (
  SELECT g.order_id, r.runner_id, g.rating, g.rated_at,
    row_number() OVER (PARTITION BY g.order_id ORDER BY g.rated_at DESC, g.rating DESC) AS k
  FROM ratings g JOIN runs r ON g.order_id = r.order_id AND r.cancellation IS NULL
  WHERE g.rating BETWEEN 1 AND 5) WHERE k = 1"""

DELIVERY_REPORT_SQL = f"""
WITH lines AS ({LINES_SQL}), runs AS ({DELIVERIES_SQL}), kept AS ({KEPT_RATINGS_SQL})
SELECT o.customer_id, o.order_id, r.runner_id, k.rating, o.order_time, r.pickup_time,
  {_rr("datediff('second', o.order_time, r.pickup_time)", '60')} AS wait_mins, r.duration_mins,
  {_rr('CAST(round(r.distance_km * 1000000000000) AS HUGEINT) * 60', 'r.duration_mins * 1000000000000')} AS avg_speed_kmh,
  o.n_pizzas
FROM (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS n_pizzas
      FROM lines GROUP BY order_id) o
JOIN runs r ON o.order_id = r.order_id AND r.cancellation IS NULL
LEFT JOIN kept k ON o.order_id = k.order_id"""

RATING_TRENDS_SQL = f"""
SELECT runner_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings,
  avg(rating) AS avg_rating FROM ({KEPT_RATINGS_SQL}) GROUP BY 1, 2"""

COURIER_SERVICE_SLIPS_SQL = f"""
WITH k AS (SELECT k.runner_id, CAST(r.pickup_time AS DATE) AS day, k.rating FROM ({KEPT_RATINGS_SQL}) k
  JOIN ({DELIVERIES_SQL}) r ON r.order_id = k.order_id WHERE r.pickup_time IS NOT NULL),
s AS (SELECT runner_id, stddev_pop(rating) AS s FROM k GROUP BY runner_id HAVING min(rating) < max(rating)),
d AS (SELECT DISTINCT runner_id, day FROM k),
c AS (SELECT d.runner_id, d.day, avg(rating) FILTER (k.day < d.day) AS m1, avg(rating) FILTER (k.day >= d.day) AS m2,
  count(*) FILTER (k.day < d.day) AS n1, count(*) FILTER (k.day >= d.day) AS n2, any_value(s.s) AS s
  FROM d JOIN k ON k.runner_id = d.runner_id JOIN s ON s.runner_id = d.runner_id GROUP BY d.runner_id, d.day HAVING n1 > 0),
z AS (SELECT *, (m1 - m2) / (s * sqrt(1 / n1 + 1 / n2)) AS score FROM c),
b AS (SELECT *, max(score) OVER (PARTITION BY runner_id) AS top FROM z)
SELECT runner_id, day AS change_day, m1 AS avg_before, m2 AS avg_after, score, score >= 4.5 AS slipped
FROM b WHERE score >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY runner_id ORDER BY day) = 1"""

COMMENT_WORDS_SQL = """
WITH u AS (SELECT row_number() OVER () AS r, rating, regexp_extract_all(comment, '\\p{L}[\\p{L}\\p{M}]*') AS w FROM (SELECT DISTINCT * FROM ratings)
  WHERE rating BETWEEN 1 AND 5 AND len(regexp_extract_all(comment, '\\p{L}[\\p{L}\\p{M}]*')) > 0),
d AS (SELECT DISTINCT r, rating, lower(unnest(w)) AS word FROM u)
SELECT word, count(*) AS n_comments, avg(rating) AS avg_rating,
  ((SELECT sum(rating) FROM u) - sum(rating)) / nullif((SELECT count(*) FROM u) - count(*), 0) AS avg_without FROM d GROUP BY word"""
