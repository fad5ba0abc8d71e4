"""Restaurant loyalty jobs over the purchases, menu and members feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.operators import loyalty as op
from pantry.plans.common import feed, feed_state, publish, table_path
from pantry.sources.store import read_table, replace_table, table_exists


def _pm(spark: SparkSession, root: str):
    return feed(spark, root, "purchases"), feed(spark, root, "menu")


def _pmm(spark: SparkSession, root: str):
    return (*_pm(spark, root), feed(spark, root, "members"))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total amount each customer spent at menu prices."""
    return op.customer_spend(*_pm(spark, root))


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return op.visit_days(feed(spark, root, "purchases"))


def first_items(spark: SparkSession, root: str) -> DataFrame:
    """Everything each customer bought on their first purchase day."""
    return op.first_items(*_pm(spark, root))


def top_item(spark: SparkSession, root: str) -> DataFrame:
    """The most purchased item name."""
    return op.top_item(*_pm(spark, root))


def favourite_items(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most purchased item names, ties kept."""
    return op.favourite_items(*_pm(spark, root))


def first_item_as_member(spark: SparkSession, root: str) -> DataFrame:
    """First item each member bought on or after joining."""
    return op.first_item_as_member(*_pmm(spark, root))


def last_item_before_joining(spark: SparkSession, root: str) -> DataFrame:
    """One item from each member's last purchase day before joining."""
    return op.last_item_before_joining(*_pmm(spark, root))


def _stored_before_joining(spark: SparkSession, root: str) -> str:
    """Where purchases before joining are stored for the present files of their feeds."""
    return table_path(spark, root, "pre_member_purchases", feed_state(spark, root, "purchases", "menu", "members"))


def pre_member_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Stores every purchase made before joining, with its day, for later reports; returns it ranked back from the join date."""
    path = _stored_before_joining(spark, root)
    replace_table(op.pre_member_purchases(*_pmm(spark, root)), path)
    return read_table(spark, path).drop("order_date")


def _before_joining(spark: SparkSession, root: str) -> DataFrame:
    """The stored purchases before joining; they are worked out only where none are stored for the present feeds."""
    path = _stored_before_joining(spark, root)
    if not table_exists(spark, path):
        pre_member_purchases(spark, root)
    return read_table(spark, path)


def last_items_before_joining(spark: SparkSession, root: str) -> DataFrame:
    """All items from each member's last purchase day before joining, from the stored purchases."""
    return op.last_items(_before_joining(spark, root))


def pre_member_item_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per member and item before joining."""
    return op.pre_member_item_spend(*_pmm(spark, root))


def pre_member_totals(spark: SparkSession, root: str) -> DataFrame:
    """Items and spend per member before joining, from the stored purchases."""
    return op.totals_before_joining(_before_joining(spark, root))


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    """Points per customer: 10 per unit spent, doubled on sushi."""
    return op.loyalty_points(*_pm(spark, root))


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    """Member points to the end of January 2021 with the first-week promotion."""
    return op.promo_points(*_pmm(spark, root))


def member_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with a flag for membership at the time."""
    return op.member_ledger(*_pmm(spark, root))


def member_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The member ledger with member-time purchase days ranked."""
    return op.member_ranking(*_pmm(spark, root))


def customer_loyalty_profile(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns one profile row per restaurant customer."""
    return publish(op.customer_loyalty_profile(*_pmm(spark, root)), spark, root, "customer_loyalty_profile")


def menu_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, buyers, revenue and sale days of every menu product."""
    return op.menu_performance(*_pm(spark, root))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return op.approx_daily_customers(feed(spark, root, "purchases"))


def visit_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Visit days, active months, first/last visit and mean gap between visits per customer."""
    return op.visit_rhythm(feed(spark, root, "purchases"))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items bought on the same visit, with how much more often than by chance."""
    return op.items_bought_together(*_pm(spark, root))


def membership_effect(spark: SparkSession, root: str) -> DataFrame:
    """Members' mean visit days and spend in the eight weeks before and after joining, per month of joining."""
    return op.membership_effect(*_pmm(spark, root))


def recommend_items(spark: SparkSession, root: str) -> DataFrame:
    """Up to three items for every customer of the time before December 2021 that they had not bought until then."""
    return op.recommend_items(*_pm(spark, root))


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales, buyers and revenue per month, item and membership, with all subtotals."""
    return op.monthly_sales_report(*_pmm(spark, root))
