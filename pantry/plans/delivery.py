"""Pizza delivery jobs: order metrics, couriers, ingredients, labels and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators import cleaning, couriers, ingredients, orders, pricing, ratings
from pantry.plans.common import bridge, feed, feed_state, lines, publish, runs, staged, table_path
from pantry.sources.store import read_table, table_exists


def _names(spark, root):
    return feed(spark, root, "pizza_names")


def _toppings(spark, root):
    return feed(spark, root, "pizza_toppings")


# Cleaning -------------------------------------------------------------------

def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the typed deliveries table (replaced on rerun)."""
    return publish(runs(spark, root), spark, root, "deliveries_cleaned")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns order lines with missing list spellings made NULL."""
    return publish(lines(spark, root), spark, root, "order_lines_cleaned")


def normalize_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the pizza/topping bridge table."""
    return publish(bridge(spark, root), spark, root, "recipes_cleaned")


def extract_numbers(spark: SparkSession, root: str) -> DataFrame:
    """First numeric run of raw distance and duration text."""
    return cleaning.extract_numbers(feed(spark, root, "runner_orders"))


def keep_digits(spark: SparkSession, root: str) -> DataFrame:
    """Raw distance and duration text reduced to its digits."""
    return cleaning.keep_digits(feed(spark, root, "runner_orders"))


def explode_modifiers(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed extra topping id."""
    return cleaning.explode_modifiers(lines(spark, root), "extras")


def explode_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed excluded topping id."""
    return cleaning.explode_modifiers(lines(spark, root), "exclusions")


# Order metrics ----------------------------------------------------------------

def items_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ever ordered, every line counting whatever happened to the order."""
    return orders.items_ordered(feed(spark, root, "customer_orders"))


def distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, counted once each."""
    return orders.distinct_orders(feed(spark, root, "customer_orders"))


def successful_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered without a cancellation."""
    return orders.successful_deliveries(runs(spark, root))


def deliveries_by_courier(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per courier."""
    return orders.deliveries_by_courier(runs(spark, root))


def delivered_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pizzas per pizza type."""
    return orders.delivered_by_product(lines(spark, root), runs(spark, root), _names(spark, root))


def ordered_by_customer_product(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas per customer and pizza type over dispatched orders, cancelled ones included."""
    return orders.ordered_by_customer_product(lines(spark, root), runs(spark, root), _names(spark, root))


def largest_order(spark: SparkSession, root: str) -> DataFrame:
    """The most pizzas with a known pizza id in any one order."""
    return orders.largest_order(lines(spark, root))


def changes_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, delivered pizzas without and with changes to the recipe."""
    return orders.changes_by_customer(lines(spark, root), runs(spark, root))


def delivered_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pizzas that had both exclusions and extras."""
    return orders.delivered_with_both_changes(lines(spark, root), runs(spark, root))


def volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered per hour of the day."""
    return orders.volume_by_hour(lines(spark, root))


def volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered per weekday, Sunday first."""
    return orders.volume_by_weekday(lines(spark, root))


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: orders, pizzas, delivered and cancelled orders, delivered revenue."""
    return orders.daily_order_summary(lines(spark, root), runs(spark, root), _names(spark, root))


def customer_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery customer: orders, pizzas, delivered pizzas, share changed, km and order times."""
    return orders.customer_delivery_profile(lines(spark, root), runs(spark, root))


# Couriers -------------------------------------------------------------------------

def weekly_signups(spark: SparkSession, root: str) -> DataFrame:
    """Couriers signed up per week, weeks labelled from 2021-01-01 and broken at Sundays."""
    return couriers.weekly_signups(feed(spark, root, "runners"))


def anchored_weekly_signups(spark: SparkSession, root: str) -> DataFrame:
    """Couriers signed up per seven-day period counted from 2021-01-01."""
    return couriers.anchored_weekly_signups(feed(spark, root, "runners"))


def avg_pickup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes from order to pickup per courier, from exact seconds, per pizza."""
    return couriers.avg_pickup_exact(lines(spark, root), runs(spark, root))


def avg_pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Mean minute boundaries from order to pickup per courier, per pizza."""
    return couriers.avg_pickup_minutes(lines(spark, root), runs(spark, root))


def prep_time_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes to pickup per delivered order and per pizza, by order size."""
    return couriers.prep_time_by_order_size(lines(spark, root), runs(spark, root))


def avg_distance_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery distance per customer, per pizza, cancelled orders included."""
    return couriers.avg_distance_by_customer(lines(spark, root), runs(spark, root))


def duration_range(spark: SparkSession, root: str) -> DataFrame:
    """Longest minus shortest known delivery duration, as text."""
    return couriers.duration_range(runs(spark, root))


def speed_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Speed of each delivered order as 'N km/hr' text, listed by courier."""
    return couriers.speed_by_delivery(runs(spark, root))


def speed_by_courier(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and total km over total time per courier."""
    return couriers.speed_by_courier(runs(spark, root))


def success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Dispatched and cancelled orders per courier and the delivered share as text."""
    return couriers.success_rate(runs(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th percentile delivery minutes per courier."""
    return couriers.approx_duration_quantiles(runs(spark, root))


def courier_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per courier, pickup day and hour."""
    return couriers.courier_utilisation(runs(spark, root))


def rating_trends(spark: SparkSession, root: str) -> DataFrame:
    """Kept ratings per courier and month: count and mean."""
    kept = ratings.record_delivery_ratings(feed(spark, root, "ratings"), runs(spark, root))
    return ratings.rating_trends(kept)


def delivery_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of delivery minutes against distance, with its fit."""
    return couriers.delivery_duration_model(runs(spark, root))


def courier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns one scorecard row per courier."""
    with staged(runs(spark, root), spark, root, "deliveries") as deliveries:
        kept = ratings.record_delivery_ratings(feed(spark, root, "ratings"), deliveries)
        card = couriers.courier_scorecard(feed(spark, root, "runners"), deliveries, lines(spark, root), kept)
        return publish(card, spark, root, "courier_scorecard")


def record_delivery_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Writes the kept ratings and the quarantined rows (with reasons); returns the kept ones."""
    kept, quarantined = ratings.validate_ratings(feed(spark, root, "ratings"), runs(spark, root))
    publish(quarantined, spark, root, "ratings_quarantine")
    return publish(kept, spark, root, "ratings")


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns one report row per successful delivery."""
    with staged(runs(spark, root), spark, root, "deliveries") as deliveries:
        kept = ratings.record_delivery_ratings(feed(spark, root, "ratings"), deliveries)
        report = ratings.delivery_report(lines(spark, root), deliveries, kept)
        return publish(report, spark, root, "delivery_report")


# Ingredients and labels ------------------------------------------------------------

def number_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbers every cleaned order line and stores the numbered table for reuse."""
    return publish(ingredients.number_lines(lines(spark, root)), spark, root, "numbered_lines",
                   feed_state(spark, root, "customer_orders"))


def _numbered(spark: SparkSession, root: str) -> DataFrame:
    """The stored numbering of the feed's present files; lines are sorted and numbered only where there is none."""
    path = table_path(spark, root, "numbered_lines", feed_state(spark, root, "customer_orders"))
    return read_table(spark, path) if table_exists(spark, path) else number_lines(spark, root)


def recipe_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Standard toppings of each pizza type, by name."""
    return ingredients.recipe_ingredients(bridge(spark, root), _names(spark, root), _toppings(spark, root))


def recipe_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each pizza type with its toppings as one comma-separated list."""
    return ingredients.recipe_lists(bridge(spark, root), _names(spark, root), _toppings(spark, root))


def top_extra(spark: SparkSession, root: str) -> DataFrame:
    """The topping most often added as an extra."""
    return ingredients.top_extra(lines(spark, root), _toppings(spark, root))


def top_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """The topping most often excluded."""
    return ingredients.top_exclusion(lines(spark, root), _toppings(spark, root))


def exclusion_names(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines with at least one known exclusion, with the excluded topping names."""
    return ingredients.exclusion_names(_numbered(spark, root), _names(spark, root), _toppings(spark, root))


def extra_names(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines with at least one known extra, with the extra topping names."""
    return ingredients.extra_names(_numbered(spark, root), _names(spark, root), _toppings(spark, root))


def unmodified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of known pizzas without exclusions or extras."""
    return ingredients.unmodified_lines(_numbered(spark, root), _names(spark, root))


def distinct_order_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order labels from the three established label rules, quirks included."""
    unnumbered = lines(spark, root).withColumn("row_id", F.lit(None).cast("long"))
    return ingredients.distinct_order_labels(unnumbered, _names(spark, root), _toppings(spark, root))


def order_labels(spark: SparkSession, root: str) -> DataFrame:
    """One readable label per order line: pizza, exclusions, extras."""
    return ingredients.order_labels(_numbered(spark, root), _names(spark, root), _toppings(spark, root))


def line_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Each line's full ingredient list with a count prefix on doubled toppings."""
    return ingredients.line_ingredients(_numbered(spark, root), bridge(spark, root), _names(spark, root),
                                        _toppings(spark, root))


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Topping quantities used by delivered pizzas, most used first."""
    return ingredients.ingredient_usage(lines(spark, root), runs(spark, root), bridge(spark, root),
                                        _names(spark, root), _toppings(spark, root))


def topping_demand_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Topping quantities used by delivered pizzas per Monday-started week."""
    return ingredients.topping_demand_by_week(lines(spark, root), runs(spark, root), bridge(spark, root),
                                              _names(spark, root), _toppings(spark, root))


def approx_top_toppings(spark: SparkSession, root: str) -> DataFrame:
    """Extra toppings requested at least 1% of the time, with their counts."""
    return ingredients.approx_top_toppings(lines(spark, root))


# Pricing --------------------------------------------------------------------------

def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pizza type over all ordered pizzas, as dollar text."""
    return pricing.revenue_by_product(feed(spark, root, "customer_orders"), _names(spark, root))


def revenue_with_topping_count(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pizza type beside its recipe size."""
    return pricing.revenue_with_topping_count(feed(spark, root, "customer_orders"), bridge(spark, root),
                                              _names(spark, root))


def revenue_with_extras(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue plus $1 per listed extra."""
    return pricing.revenue_with_extras(lines(spark, root), runs(spark, root), _names(spark, root))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue less $0.30 per delivered km, paid once per order."""
    return pricing.net_revenue(lines(spark, root), runs(spark, root), _names(spark, root))


def courier_pay_statements(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns one pay statement per courier and week of pickup (replaced on rerun)."""
    return publish(pricing.courier_pay_statements(runs(spark, root)), spark, root, "courier_pay_statements")


# Customers over time ------------------------------------------------------------

def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who order again in each month after their first, by month of first order."""
    return orders.customer_retention(feed(spark, root, "customer_orders"))


def repeat_orders(spark: SparkSession, root: str) -> DataFrame:
    """Days between a customer's orders, and the share of orders that repeat an earlier pizza choice."""
    return orders.repeat_orders(feed(spark, root, "customer_orders"))


def days_to_next_order(spark: SparkSession, root: str) -> DataFrame:
    """How many days pass until customers order again, after delivered, cancelled and waiting orders."""
    return orders.days_to_next_order(feed(spark, root, "customer_orders"), runs(spark, root))


def forecast_daily_pizzas(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas expected on each of the 28 days from 1 December 2021, beside those ordered."""
    return orders.forecast_daily_pizzas(feed(spark, root, "customer_orders"))


# Couriers over time ---------------------------------------------------------------

def courier_speed_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether each courier gets faster or slower, in km per hour per 30 days."""
    return couriers.courier_speed_trend(runs(spark, root))


def courier_orders_at_once(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that each courier has under way at the same time, per day."""
    return couriers.courier_orders_at_once(runs(spark, root))


def courier_service_slips(spark: SparkSession, root: str) -> DataFrame:
    """The day from which each courier's ratings were worse than before, and whether that is more than chance."""
    with staged(runs(spark, root), spark, root, "deliveries") as deliveries:
        kept = ratings.record_delivery_ratings(feed(spark, root, "ratings"), deliveries)
        return publish(ratings.courier_service_slips(kept, deliveries), spark, root, "courier_service_slips")


def extras_chosen_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of extra toppings that customers often add to one pizza."""
    return ingredients.extras_chosen_together(lines(spark, root), _toppings(spark, root))


def comment_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of rating comments with the ratings they go with."""
    return ratings.comment_words(feed(spark, root, "ratings"))
