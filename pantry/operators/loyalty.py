"""Restaurant loyalty analytics over purchases, menu and members.

Purchases are a bag: repeated rows are separate sales. One shopper can hold a
large share of all purchases, so per-customer results are computed with
aggregations (which combine map-side before the shuffle) and joins (which AQE
splits when one key is hot) rather than with windows partitioned by customer,
which would put a hot customer's rows into one task. Windows are used only on
already-aggregated rows, whose groups are bounded by the menu or the calendar.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.session import ensure_checkpoint_dir, partitions_for

MONEY = "decimal(19,4)"


def sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases joined to the menu; NULL or unknown product ids drop out."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id")


def member_dates(members: DataFrame, require_date: bool = True) -> DataFrame:
    """One row per member (repeated rows are copies); optionally only those with a join date."""
    m = members.select("customer_id", "join_date").dropDuplicates(["customer_id"])
    return m.where(F.col("join_date").isNotNull()) if require_date else m


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices per customer (NULL customer ids form one customer)."""
    return (sales(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast(MONEY).alias("amount_spent")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase days per customer; no menu join."""
    per_day = purchases.select("customer_id", "order_date").distinct()
    return per_day.groupBy("customer_id").agg(F.count("order_date").alias("n_days"))


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase on each customer's first purchase day, ties and repeats kept."""
    s = sales(purchases, menu).select("customer_id", "order_date", "product_name")
    first = s.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("order_date").alias("_first"))
    joined = s.join(first, F.col("customer_id").eqNullSafe(F.col("_cid"))
                    & (F.col("order_date") == F.col("_first")))
    return joined.select("customer_id", F.col("product_name").alias("item"))


def top_item(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The k most purchased product names, ties at the cut broken by name."""
    counts = (sales(purchases, menu).groupBy(F.col("product_name").alias("item"))
              .agg(F.count(F.lit(1)).alias("times_purchased")))
    return counts.orderBy(F.desc("times_purchased"), F.asc("item")).limit(k)


def item_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per customer and product name."""
    return (sales(purchases, menu)
            .groupBy("customer_id", F.col("product_name").alias("item"))
            .agg(F.count(F.lit(1)).alias("times_purchased")))


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased names; every name tied for first is kept."""
    counts = item_counts(purchases, menu)
    # One window row per (customer, name): a customer's partition is bounded by the menu.
    top = F.max("times_purchased").over(Window.partitionBy("customer_id"))
    return (counts.withColumn("_top", top).where(F.col("times_purchased") == F.col("_top"))
            .select("customer_id", "item", "times_purchased"))


def _member_days(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Smallest item per member and purchase day, beside the member's join date.

    Purchases are first reduced to one row per customer and day, so the join
    with members moves days, not sales.
    """
    days = (sales(purchases, menu).groupBy("customer_id", "order_date")
            .agg(F.min("product_name").alias("item")))
    return days.join(member_dates(members), "customer_id")


def first_item_as_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Earliest purchase on or after joining, smallest item on that day, per member."""
    days = _member_days(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    first = days.groupBy("customer_id").agg(F.min(F.struct("order_date", "item")).alias("_f"))
    return first.select("customer_id", "_f.order_date", "_f.item")


def last_item_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Latest purchase day before joining, smallest item on that day, per member."""
    days = _member_days(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    last = days.groupBy("customer_id").agg(F.max("order_date").alias("order_date"),
                                           F.max_by("item", "order_date").alias("item"))
    return last.select("customer_id", "order_date", "item")


def pre_member_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase that a member made before joining, with its day, ranked back from the join date.

    order_rank is 1 plus the member's purchases here on later days. It is added up from
    one count per day, so a member with very many purchases needs no large window, and
    joined back by customer and day.
    """
    s = sales(purchases, menu)
    days = (s.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n")).join(member_dates(members), "customer_id")
            .where(F.col("order_date") < F.col("join_date")))
    later = Window.partitionBy("customer_id").orderBy(F.desc("order_date")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = days.select("customer_id", "order_date", (F.coalesce(F.sum("n").over(later), F.lit(0)) + 1).cast("int").alias("order_rank"))
    return s.join(ranked, ["customer_id", "order_date"]).select(
        "customer_id", "order_date", F.col("product_name").alias("item"), "price", "order_rank")


def last_items(before_joining: DataFrame) -> DataFrame:
    """The items of each member's last purchase day before joining, from ``pre_member_purchases``."""
    return before_joining.where("order_rank = 1").select("customer_id", "order_date", "item")


def totals_before_joining(before_joining: DataFrame) -> DataFrame:
    """Items bought and spend per member before joining, from ``pre_member_purchases``."""
    return before_joining.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("amount_spent"))


def last_items_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase on each member's latest purchase day before joining."""
    return last_items(pre_member_purchases(purchases, menu, members))


def _before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, day and item: sales and spend on days before joining."""
    per_day = (sales(purchases, menu).groupBy("customer_id", "order_date", "product_name")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spend")))
    return (per_day.join(member_dates(members), "customer_id")
            .where(F.col("order_date") < F.col("join_date")))


def pre_member_item_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Spend per member and item on purchases before joining."""
    return (_before_joining(purchases, menu, members)
            .groupBy("customer_id", F.col("product_name").alias("item"))
            .agg(F.sum("spend").alias("amount_spent")))


def pre_member_totals(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and spend per member before joining."""
    return totals_before_joining(pre_member_purchases(purchases, menu, members))


def points_for(price, bonus, rate: int, multiplier: int):
    """Points of one purchase: price x rate, times multiplier when `bonus` holds."""
    return price.cast("long") * F.lit(rate) * F.when(bonus, F.lit(multiplier)).otherwise(F.lit(1))


def loyalty_points(purchases: DataFrame, menu: DataFrame, bonus_item: str = "sushi",
                   rate: int = 10, multiplier: int = 2) -> DataFrame:
    """price x rate per purchase, x multiplier for the bonus item; members or not."""
    s = sales(purchases, menu)
    pts = points_for(F.col("price"), F.col("product_name") == F.lit(bonus_item), rate, multiplier)
    return s.groupBy("customer_id").agg(F.sum(pts).alias("points"))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 cutoff: str | dt.date = "2021-02-01", promo_days: int = 7,
                 bonus_item: str = "sushi", rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Member points on purchases before `cutoff`; double in the first `promo_days` or on the bonus item."""
    s = sales(purchases, menu).where(F.col("order_date") < F.lit(cutoff).cast("date"))
    per_day = (s.groupBy("customer_id", "order_date",
                         (F.col("product_name") == F.lit(bonus_item)).alias("is_bonus"))
               .agg(F.sum(F.col("price").cast("long")).alias("spend")))
    m = per_day.join(member_dates(members), "customer_id")
    in_promo = F.col("order_date").between(F.col("join_date"),
                                           F.date_add("join_date", promo_days - 1))
    pts = F.col("spend") * F.lit(rate) * F.when(
        F.col("is_bonus") | in_promo, F.lit(multiplier)).otherwise(F.lit(1))
    return m.groupBy("customer_id").agg(F.sum(pts).alias("points"))


LEDGER_ORDER = ["customer_id", "order_date", "product_name"]


def _member_time_days(s: DataFrame, members: DataFrame) -> DataFrame:
    """(customer_id, order_date, ranking) for every purchase day on or after the member's join date.

    The flag and the rank depend only on the customer and the day, so they are
    computed on distinct days (a set bounded by the calendar per customer) and
    joined back to the sales on both columns; a customer with a huge share of
    sales is then spread over its days instead of landing in one task.
    """
    days = s.select("customer_id", "order_date").distinct()
    member_days = (days.join(member_dates(members), "customer_id")
                   .where(F.col("join_date") <= F.col("order_date")))
    rank = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date"))
    return member_days.select("customer_id", "order_date", rank.cast("int").alias("ranking"))


def _ledger_rows(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    s = sales(purchases, menu)
    j = s.join(_member_time_days(s, members), ["customer_id", "order_date"], "left")
    member = F.when(F.col("ranking").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))
    return j.select("customer_id", "order_date", "product_name", "price", member.alias("member"), "ranking")


def member_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale with item, price and 'Y' when the buyer had joined by that day."""
    return (_ledger_rows(purchases, menu, members).drop("ranking")
            .orderBy(*[F.asc_nulls_first(c) for c in LEDGER_ORDER]))


def member_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The member ledger plus a dense rank of each member-time day per customer (NULL on 'N' rows)."""
    return _ledger_rows(purchases, menu, members).orderBy(*[F.asc_nulls_first(c) for c in LEDGER_ORDER])


def customer_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             bonus_item: str = "sushi", rate: int = 10,
                             multiplier: int = 2) -> DataFrame:
    """One row per customer with a menu purchase: spend, visit days, points, membership,
    favourite item and first purchase day."""
    s = sales(purchases, menu)
    pts = points_for(F.col("price"), F.col("product_name") == F.lit(bonus_item), rate, multiplier)
    # One pass over the sales: per customer and item, then per customer.
    per_item = s.groupBy("customer_id", "product_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_spend"), F.sum(pts).alias("_points"),
        F.min("order_date").alias("_first"))
    base = per_item.groupBy("customer_id").agg(
        F.sum("_spend").cast(MONEY).alias("amount_spent"),
        F.sum("_points").alias("points"),
        F.min("_first").alias("first_date"),
        F.min(F.struct(-F.col("_n"), F.col("product_name"))).alias("_fav"))
    base = base.withColumn("favourite_item", F.col("_fav.product_name")).drop("_fav")
    days = visit_days(purchases).withColumnRenamed("customer_id", "_did")
    mem = member_dates(members, require_date=False).withColumn("is_member", F.lit(True))
    out = base.join(days, F.col("customer_id").eqNullSafe(F.col("_did")), "left")
    out = out.join(mem, "customer_id", "left")
    return out.select(
        "customer_id", "amount_spent", F.coalesce("n_days", F.lit(0)).alias("n_days"), "points",
        F.coalesce("is_member", F.lit(False)).alias("is_member"), "join_date",
        "favourite_item", "first_date")


def menu_performance(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales, buyers, revenue and first/last sale day of every menu product, sold or not."""
    per_product = purchases.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_sold"),
        F.countDistinct("customer_id").alias("n_buyers"),
        F.min("order_date").alias("first_sold"),
        F.max("order_date").alias("last_sold"))
    j = menu.select("product_id", "product_name", "price").join(per_product, "product_id", "left")
    n_sold = F.coalesce("n_sold", F.lit(0)).cast("long")
    return j.select("product_id", "product_name", "price", n_sold.alias("n_sold"),
                    F.coalesce("n_buyers", F.lit(0)).cast("long").alias("n_buyers"),
                    (n_sold * F.col("price")).cast("long").alias("revenue"),
                    "first_sold", "last_sold")


def visit_rhythm(purchases: DataFrame) -> DataFrame:
    """Per customer: visit days, active months, first and last visit and the mean gap in days.

    The mean gap between consecutive distinct visit days equals the span
    divided by the number of gaps, so no ordering of visits is needed.
    """
    days = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.countDistinct(F.trunc("order_date", "month")).alias("n_months"),
        F.min("order_date").alias("first_visit"), F.max("order_date").alias("last_visit"))
    gap = F.datediff("last_visit", "first_visit") / F.when(F.col("n_days") > 1, F.col("n_days") - 1)
    return per.select("customer_id", "n_days", "n_months", "first_visit", "last_visit",
                      gap.cast("double").alias("avg_gap_days"))


def approx_daily_customers(purchases: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimate of distinct customers per day, from a sketch of 2**log_size registers; exact for small days."""
    return (purchases.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)), F.lit(0)).cast("double").alias("n_customers")))


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of item names on one visit: visits with both, and how much more often than by chance.

    A visit is a customer's day. Visits with the same items are counted together
    before pairs are made, and a visit has no more items than the menu.
    """
    s = sales(purchases, menu).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    visits = s.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_name")).alias("items"))
    ensure_checkpoint_dir(purchases.sparkSession)
    baskets = visits.groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    later = lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))
    pairs = (baskets.select("n", F.explode(F.flatten(F.transform("items", later))).alias("pair"))
             .groupBy("pair.item_a", "pair.item_b").agg(F.sum("n").alias("n_visits")))
    single = baskets.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("n"))
    total = baskets.agg(F.sum("n")).scalar()
    a, b = (single.select(F.col("item").alias(f"item_{x}"), F.col("n").cast("double").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "n_visits", (F.col("n_visits").cast("double") / F.col("n_a") * total / F.col("n_b")).alias("lift"))


def membership_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 56) -> DataFrame:
    """Per month of joining: mean visit days and spend per member in the `days` before and after joining.

    Members whose windows reach beyond the purchase dates on record are left out;
    members without purchases count as 0.
    """
    dates = purchases.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    joined = (member_dates(members)
              .where((F.date_sub("join_date", days) >= dates.select("first").scalar())
                     & (F.date_add("join_date", days - 1) <= dates.select("last").scalar()))
              .withColumn("join_month", F.trunc("join_date", "month")))
    per_day = (sales(purchases, menu).groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
               .join(joined, "customer_id").withColumn("since", F.datediff("order_date", "join_date")))
    before, after = F.col("since").between(-days, -1), F.col("since").between(0, days - 1)
    sums = per_day.groupBy("join_month").agg(
        F.count_if(before).alias("visits_before"), F.count_if(after).alias("visits_after"),
        F.sum(F.when(before, F.col("spend"))).alias("spend_before"), F.sum(F.when(after, F.col("spend"))).alias("spend_after"))
    sizes = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("n_members"))
    mean = lambda c: (F.coalesce(c, F.lit(0)) / F.col("n_members")).cast("double").alias(c)
    return sizes.join(sums, "join_month", "left").select(
        "join_month", "n_members", *map(mean, ("visits_before", "visits_after", "spend_before", "spend_after")))


def recommend_items(purchases: DataFrame, menu: DataFrame, cutoff: str | dt.date = "2021-12-01", k: int = 3) -> DataFrame:
    """Per customer, the k items not bought before `cutoff` that buyers of the same items bought most.

    An item's score adds up, over everything the customer bought, the share of its buyers
    who also bought that item, and the share of all customers who did; equal scores go by
    name. The shares make a square table over the item names, which the menu bounds, so
    each task holds it and scores its customers by one matrix product.
    """
    known = (sales(purchases, menu).where((F.col("order_date") < F.lit(cutoff).cast("date")) & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.collect_set("product_name").alias("items")))
    ensure_checkpoint_dir(purchases.sparkSession)
    baskets = known.checkpoint()
    names = sorted((r["item"] for r in baskets.select(F.explode("items").alias("item")).distinct().collect()), key=str.encode)

    def bought(batch: pa.RecordBatch) -> np.ndarray:
        """One row per customer and one column per name: 1 where the customer has bought it."""
        items = batch.column("items")
        held = np.zeros((batch.num_rows, len(names)))
        held[np.repeat(np.arange(batch.num_rows), pc.list_value_length(items)), pc.index_in(items.flatten(), pa.array(names))] = 1
        return held

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            held = bought(batch)
            total += held.T @ held
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["pair", "n"])

    pairs = baskets.mapInArrow(count_pairs, "pair bigint, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(len(names) ** 2)
    together[pairs["pair"]] = pairs["n"]
    together = together.reshape(len(names), -1)
    buyers = np.diag(together)
    shares, popular = together / buyers[:, None], buyers / max(baskets.count(), 1)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = bought(batch)
            scores = np.where(held > 0, -np.inf, np.round(held @ shares + popular, 9))
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(np.isfinite(np.take_along_axis(scores, order, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer_id").take(pa.array(rows)), pa.array((ranks + 1).astype(np.int32)), pa.array(names, pa.string()).take(pa.array(order[rows, ranks]))],
                ["customer_id", "rank", "item"])

    return baskets.mapInArrow(best, "customer_id string, rank int, item string")


def monthly_sales_report(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Sales, buyers and revenue per month, item and membership, with all subtotals.

    A column summed over is NULL. Sales are first added up per customer, day and item, which
    bounds the rows of a busy customer. All rows of a customer then lie in one partition, where
    each customer is counted once in every subtotal, so that only subtotals are shuffled.
    """
    n = partitions_for(purchases)
    per_day = (sales(purchases.where(F.col("order_date").isNotNull()).repartition(n, "customer_id", "order_date"), menu)
               .groupBy("customer_id", "order_date", "product_name").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spend")))
    dated = per_day.repartition(n, "customer_id").join(member_dates(members.repartition(n, "customer_id")), "customer_id", "left")
    member = F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N")
    per_buyer = (dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month"), F.col("product_name").alias("item"), member.alias("member"))
                 .agg(F.sum("n").alias("n"), F.sum("spend").alias("spend")))
    columns = ["month", "item", "member"]
    # `level` tells a column summed over from one that is NULL itself.
    levels = F.array(*(F.struct(F.lit(i).alias("level"), *(F.when(F.lit(kept), F.col(c)).alias(c) for c, kept in zip(columns, keep)))
                       for i, keep in enumerate(itertools.product((True, False), repeat=3))))
    once = (per_buyer.select("customer_id", "n", "spend", F.explode(levels).alias("of")).select("customer_id", "n", "spend", "of.*")
            .groupBy("customer_id", "level", *columns).agg(F.sum("n").alias("n"), F.sum("spend").alias("spend")))
    return once.groupBy("level", *columns).agg(
        F.sum("n").alias("n_sold"), F.count("customer_id").alias("n_buyers"), F.coalesce(F.sum("spend"), F.lit(0)).alias("revenue")).drop("level")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests as an oracle.

_SALES = "(SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price FROM purchases p JOIN menu m ON p.product_id = m.product_id)"
_MEMBERS = "(SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL)"

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(sum(price) AS DECIMAL(19,4)) AS amount_spent FROM {_SALES} s GROUP BY customer_id"""

VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS n_days FROM purchases GROUP BY customer_id"""

FIRST_ITEMS_SQL = f"""
SELECT customer_id, product_name AS item FROM (
  SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS r
  FROM {_SALES} s WHERE order_date IS NOT NULL) WHERE r = 1"""

TOP_ITEM_SQL = f"""
SELECT product_name AS item, count(*) AS times_purchased FROM {_SALES} s
GROUP BY product_name ORDER BY times_purchased DESC, item LIMIT 1"""

FAVOURITE_ITEMS_SQL = f"""
SELECT customer_id, item, times_purchased FROM (
  SELECT customer_id, product_name AS item, count(*) AS times_purchased,
         rank() OVER (PARTITION BY customer_id ORDER BY count(*) DESC) AS r
  FROM {_SALES} s GROUP BY customer_id, product_name) WHERE r = 1"""

FIRST_ITEM_AS_MEMBER_SQL = f"""
SELECT customer_id, order_date, item FROM (
  SELECT s.customer_id, s.order_date, s.product_name AS item,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date, s.product_name) AS r
  FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
  WHERE s.order_date >= m.join_date) WHERE r = 1"""

LAST_ITEM_BEFORE_JOINING_SQL = f"""
SELECT customer_id, order_date, item FROM (
  SELECT s.customer_id, s.order_date, s.product_name AS item,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.order_date DESC, s.product_name) AS r
  FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
  WHERE s.order_date < m.join_date) WHERE r = 1"""

LAST_ITEMS_BEFORE_JOINING_SQL = f"""
SELECT customer_id, order_date, item FROM (
  SELECT s.customer_id, s.order_date, s.product_name AS item,
         rank() OVER (PARTITION BY s.customer_id ORDER BY s.order_date DESC) AS r
  FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
  WHERE s.order_date < m.join_date) WHERE r = 1"""

PRE_MEMBER_ITEM_SPEND_SQL = f"""
SELECT s.customer_id, s.product_name AS item, CAST(sum(s.price) AS BIGINT) AS amount_spent
FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
WHERE s.order_date < m.join_date GROUP BY s.customer_id, s.product_name"""

PRE_MEMBER_PURCHASES_SQL = f"""
SELECT s.customer_id, s.product_name AS item, s.price,
  CAST(rank() OVER (PARTITION BY s.customer_id ORDER BY s.order_date DESC) AS INTEGER) AS order_rank
FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id WHERE s.order_date < m.join_date"""

PRE_MEMBER_TOTALS_SQL = f"""
SELECT s.customer_id, count(*) AS n_items, CAST(sum(s.price) AS BIGINT) AS amount_spent
FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
WHERE s.order_date < m.join_date GROUP BY s.customer_id"""

LOYALTY_POINTS_SQL = f"""
SELECT customer_id,
  CAST(sum(price * 10 * CASE WHEN product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM {_SALES} s GROUP BY customer_id"""

PROMO_POINTS_SQL = f"""
SELECT s.customer_id, CAST(sum(s.price * 10 * CASE
    WHEN s.product_name = 'sushi' THEN 2
    WHEN s.order_date BETWEEN m.join_date AND m.join_date + INTERVAL 6 DAY THEN 2
    ELSE 1 END) AS BIGINT) AS points
FROM {_SALES} s JOIN {_MEMBERS} m ON s.customer_id = m.customer_id
WHERE s.order_date < DATE '2021-02-01' GROUP BY s.customer_id"""

MEMBER_LEDGER_SQL = f"""
SELECT s.customer_id, s.order_date, s.product_name, s.price,
  CASE WHEN m.join_date <= s.order_date THEN 'Y' ELSE 'N' END AS member
FROM {_SALES} s LEFT JOIN (SELECT DISTINCT customer_id, join_date FROM members) m
  ON s.customer_id = m.customer_id
ORDER BY s.customer_id NULLS FIRST, s.order_date NULLS FIRST, s.product_name NULLS FIRST"""

MEMBER_RANKING_SQL = f"""
SELECT customer_id, order_date, product_name, price, member,
  CAST(CASE WHEN member = 'Y' THEN dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM ({MEMBER_LEDGER_SQL}) l
ORDER BY customer_id NULLS FIRST, order_date NULLS FIRST, product_name NULLS FIRST"""

CUSTOMER_LOYALTY_PROFILE_SQL = f"""
WITH s AS {_SALES},
base AS (SELECT customer_id, CAST(sum(price) AS DECIMAL(19,4)) AS amount_spent,
    CAST(sum(price * 10 * CASE WHEN product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS points,
    min(order_date) AS first_date FROM s GROUP BY customer_id),
fav AS (SELECT customer_id, product_name AS favourite_item FROM (
    SELECT customer_id, product_name, row_number() OVER (PARTITION BY customer_id
      ORDER BY count(*) DESC, product_name) AS r FROM s GROUP BY customer_id, product_name) WHERE r = 1),
days AS (SELECT customer_id, count(DISTINCT order_date) AS n_days FROM purchases GROUP BY customer_id),
mem AS (SELECT DISTINCT customer_id, join_date FROM members)
SELECT b.customer_id, b.amount_spent, d.n_days, b.points, m.customer_id IS NOT NULL AS is_member,
  m.join_date, f.favourite_item, b.first_date
FROM base b JOIN days d ON b.customer_id IS NOT DISTINCT FROM d.customer_id
JOIN fav f ON b.customer_id IS NOT DISTINCT FROM f.customer_id
LEFT JOIN mem m ON b.customer_id = m.customer_id"""

MENU_PERFORMANCE_SQL = """
SELECT m.product_id, m.product_name, m.price, count(p.product_id) AS n_sold,
  count(DISTINCT p.customer_id) AS n_buyers, CAST(count(p.product_id) * m.price AS BIGINT) AS revenue,
  min(p.order_date) AS first_sold, max(p.order_date) AS last_sold
FROM menu m LEFT JOIN purchases p ON p.product_id = m.product_id
GROUP BY m.product_id, m.product_name, m.price"""

VISIT_RHYTHM_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS n_days, count(DISTINCT date_trunc('month', order_date)) AS n_months,
  min(order_date) AS first_visit, max(order_date) AS last_visit,
  CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / nullif(count(DISTINCT order_date) - 1, 0) AS avg_gap_days
FROM purchases WHERE order_date IS NOT NULL GROUP BY customer_id"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT customer_id, order_date, product_name AS i FROM {_SALES} s
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
one AS (SELECT i, count(*) AS n FROM v GROUP BY i),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v))
SELECT a.i AS item_a, b.i AS item_b, count(*) AS n_visits,
  count(*) * (SELECT n FROM t) / (any_value(x.n) * any_value(y.n)) AS lift
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.i < b.i
JOIN one x ON x.i = a.i JOIN one y ON y.i = b.i GROUP BY a.i, b.i"""

MEMBERSHIP_EFFECT_SQL = f"""
WITH m AS (SELECT * FROM {_MEMBERS} WHERE join_date - 56 >= (SELECT min(order_date) FROM purchases)
  AND join_date + 55 <= (SELECT max(order_date) FROM purchases)),
p AS (SELECT m.customer_id, m.join_date,
  count(DISTINCT order_date) FILTER (order_date >= join_date - 56 AND order_date < join_date) AS vb,
  count(DISTINCT order_date) FILTER (order_date >= join_date AND order_date < join_date + 56) AS va,
  coalesce(sum(price) FILTER (order_date >= join_date - 56 AND order_date < join_date), 0) AS sb,
  coalesce(sum(price) FILTER (order_date >= join_date AND order_date < join_date + 56), 0) AS sa
  FROM m LEFT JOIN {_SALES} s ON s.customer_id = m.customer_id GROUP BY m.customer_id, m.join_date)
SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, count(*) AS n_members, avg(vb) AS visits_before,
  avg(va) AS visits_after, avg(sb) AS spend_before, avg(sa) AS spend_after FROM p GROUP BY join_month"""

MONTHLY_SALES_REPORT_SQL = f"""
SELECT month, item, member, count(*) AS n_sold, count(DISTINCT customer_id) AS n_buyers, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
FROM (SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, s.product_name AS item, s.customer_id, s.price,
    CASE WHEN m.join_date <= s.order_date THEN 'Y' ELSE 'N' END AS member
  FROM {_SALES} s LEFT JOIN {_MEMBERS} m ON s.customer_id = m.customer_id WHERE s.order_date IS NOT NULL)
GROUP BY CUBE (month, item, member) HAVING count(*) > 0"""
