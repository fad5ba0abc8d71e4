"""Every job with a SQL statement of its result, against DuckDB on the shared test tables."""

import os

import pytest

from pantry.operators import audit, cleaning, couriers, ingredients, loyalty, orders, pricing, ratings
from pantry.plans import delivery, live, loyalty as lj, maintenance
from pantry.streaming import live as stream
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (lj.customer_spend, loyalty.CUSTOMER_SPEND_SQL), (lj.visit_days, loyalty.VISIT_DAYS_SQL),
    (lj.first_items, loyalty.FIRST_ITEMS_SQL), (lj.top_item, loyalty.TOP_ITEM_SQL),
    (lj.favourite_items, loyalty.FAVOURITE_ITEMS_SQL), (lj.first_item_as_member, loyalty.FIRST_ITEM_AS_MEMBER_SQL),
    (lj.last_item_before_joining, loyalty.LAST_ITEM_BEFORE_JOINING_SQL),
    (lj.last_items_before_joining, loyalty.LAST_ITEMS_BEFORE_JOINING_SQL),
    (lj.pre_member_item_spend, loyalty.PRE_MEMBER_ITEM_SPEND_SQL),
    (lj.pre_member_totals, loyalty.PRE_MEMBER_TOTALS_SQL), (lj.loyalty_points, loyalty.LOYALTY_POINTS_SQL),
    (lj.promo_points, loyalty.PROMO_POINTS_SQL), (lj.member_ledger, loyalty.MEMBER_LEDGER_SQL),
    (lj.member_ranking, loyalty.MEMBER_RANKING_SQL),
    (lj.customer_loyalty_profile, loyalty.CUSTOMER_LOYALTY_PROFILE_SQL),
    (lj.menu_performance, loyalty.MENU_PERFORMANCE_SQL),
    (lj.visit_rhythm, loyalty.VISIT_RHYTHM_SQL),
    (lj.items_bought_together, loyalty.ITEMS_BOUGHT_TOGETHER_SQL),
    (lj.membership_effect, loyalty.MEMBERSHIP_EFFECT_SQL),
    (delivery.customer_retention, orders.CUSTOMER_RETENTION_SQL),
    (delivery.repeat_orders, orders.REPEAT_ORDERS_SQL),
    (delivery.courier_pay_statements, pricing.COURIER_PAY_STATEMENTS_SQL),
    (maintenance.update_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    (delivery.courier_utilisation, couriers.COURIER_UTILISATION_SQL),
    (delivery.rating_trends, ratings.RATING_TRENDS_SQL),
    (delivery.clean_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    (delivery.clean_order_lines, cleaning.CLEAN_ORDER_LINES_SQL),
    (delivery.normalize_recipes, cleaning.NORMALIZE_RECIPES_SQL),
    (delivery.extract_numbers, cleaning.EXTRACT_NUMBERS_SQL), (delivery.keep_digits, cleaning.KEEP_DIGITS_SQL),
    (delivery.explode_modifiers, cleaning.EXPLODE_MODIFIERS_SQL),
    (delivery.items_ordered, orders.ITEMS_ORDERED_SQL), (delivery.distinct_orders, orders.DISTINCT_ORDERS_SQL),
    (delivery.successful_deliveries, orders.SUCCESSFUL_DELIVERIES_SQL),
    (delivery.deliveries_by_courier, orders.DELIVERIES_BY_COURIER_SQL),
    (delivery.delivered_by_product, orders.DELIVERED_BY_PRODUCT_SQL),
    (delivery.ordered_by_customer_product, orders.ORDERED_BY_CUSTOMER_PRODUCT_SQL),
    (delivery.largest_order, orders.LARGEST_ORDER_SQL),
    (delivery.changes_by_customer, orders.CHANGES_BY_CUSTOMER_SQL),
    (delivery.delivered_with_both_changes, orders.DELIVERED_WITH_BOTH_CHANGES_SQL),
    (delivery.volume_by_hour, orders.VOLUME_BY_HOUR_SQL),
    (delivery.daily_order_summary, orders.DAILY_ORDER_SUMMARY_SQL),
    (delivery.customer_delivery_profile, orders.CUSTOMER_DELIVERY_PROFILE_SQL),
    (delivery.weekly_signups, couriers.WEEKLY_SIGNUPS_SQL),
    (delivery.anchored_weekly_signups, couriers.ANCHORED_WEEKLY_SIGNUPS_SQL),
    (delivery.avg_pickup_exact, couriers.AVG_PICKUP_EXACT_SQL),
    (delivery.avg_pickup_minutes, couriers.AVG_PICKUP_MINUTES_SQL),
    (delivery.prep_time_by_order_size, couriers.PREP_TIME_BY_ORDER_SIZE_SQL),
    (delivery.avg_distance_by_customer, couriers.AVG_DISTANCE_BY_CUSTOMER_SQL),
    (delivery.duration_range, couriers.DURATION_RANGE_SQL),
    (delivery.speed_by_courier, couriers.SPEED_BY_COURIER_SQL),
    (delivery.success_rate, couriers.SUCCESS_RATE_SQL),
    (delivery.courier_scorecard, couriers.COURIER_SCORECARD_SQL),
    (delivery.delivery_duration_model, couriers.DELIVERY_DURATION_MODEL_SQL),
    (delivery.record_delivery_ratings, ratings.KEPT_RATINGS_SQL),
    (delivery.delivery_report, ratings.DELIVERY_REPORT_SQL),
    (delivery.number_lines, ingredients.NUMBER_LINES_SQL),
    (delivery.recipe_ingredients, ingredients.RECIPE_INGREDIENTS_SQL),
    (delivery.recipe_lists, ingredients.RECIPE_LISTS_SQL),
    (delivery.top_extra, ingredients.TOP_EXTRA_SQL), (delivery.top_exclusion, ingredients.TOP_EXCLUSION_SQL),
    (delivery.exclusion_names, ingredients.EXCLUSION_NAMES_SQL),
    (delivery.extra_names, ingredients.EXTRA_NAMES_SQL),
    (delivery.unmodified_lines, ingredients.UNMODIFIED_LINES_SQL),
    (delivery.distinct_order_labels, ingredients.DISTINCT_ORDER_LABELS_SQL),
    (delivery.order_labels, ingredients.ORDER_LABELS_SQL),
    (delivery.line_ingredients, ingredients.LINE_INGREDIENTS_SQL),
    (delivery.ingredient_usage, ingredients.INGREDIENT_USAGE_SQL),
    (delivery.topping_demand_by_week, ingredients.TOPPING_DEMAND_BY_WEEK_SQL),
    (delivery.approx_top_toppings, ingredients.APPROX_TOP_TOPPINGS_EXACT_SQL),
    (delivery.revenue_by_product, pricing.REVENUE_BY_PRODUCT_SQL),
    (delivery.revenue_with_topping_count, pricing.REVENUE_WITH_TOPPING_COUNT_SQL),
    (delivery.revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    (delivery.net_revenue, pricing.NET_REVENUE_SQL),
    (maintenance.load_raw_tables, maintenance.LOAD_RAW_TABLES_SQL),
    (maintenance.refresh_cleaned_layer, maintenance.REFRESH_CLEANED_LAYER_SQL),
    (maintenance.append_cleaned_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    (maintenance.retype_column, maintenance.RETYPE_COLUMN_SQL),
    (maintenance.add_product, maintenance.ADD_PRODUCT_SQL),
    (live.stream_clean_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    (live.stream_courier_outcomes, stream.STREAM_COURIER_OUTCOMES_SQL),
    (live.stream_member_points, loyalty.LOYALTY_POINTS_SQL),
    (live.stream_order_volume, stream.STREAM_ORDER_VOLUME_SQL),
    (live.stream_order_status, stream.STREAM_ORDER_STATUS_SQL),
    (lj.pre_member_purchases, loyalty.PRE_MEMBER_PURCHASES_SQL),
    (lj.monthly_sales_report, loyalty.MONTHLY_SALES_REPORT_SQL),
    (delivery.comment_words, ratings.COMMENT_WORDS_SQL),
    (maintenance.audit_raw_feeds, audit.AUDIT_RAW_FEEDS_SQL),
    (delivery.days_to_next_order, orders.DAYS_TO_NEXT_ORDER_SQL),
    (delivery.courier_speed_trend, couriers.COURIER_SPEED_TREND_SQL),
    (delivery.courier_orders_at_once, couriers.COURIER_ORDERS_AT_ONCE_SQL),
    (delivery.courier_service_slips, ratings.COURIER_SERVICE_SLIPS_SQL),
]
ORDERED = {delivery.speed_by_delivery, delivery.volume_by_weekday}


def folders():
    out = [os.path.join(data_dir(), "sf0.01")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, con, job, sql):
    assert_matches(job(spark, folder), con, sql)


@pytest.mark.parametrize("job,sql", [(delivery.speed_by_delivery, couriers.SPEED_BY_DELIVERY_SQL),
                                     (delivery.volume_by_weekday, orders.VOLUME_BY_WEEKDAY_SQL)],
                         ids=["speed_by_delivery", "volume_by_weekday"])
def test_sorted_jobs(spark, folder, con, job, sql):
    df = job(spark, folder)
    assert_matches(df, con, sql)
    rows = df.collect()
    if job is delivery.speed_by_delivery:
        ids = [r.runner_id for r in rows]
        assert ids == sorted(ids)
    else:
        order = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
        names = [r.weekday for r in rows]
        assert names == sorted(names, key=lambda n: -1 if n is None else order.index(n))


def test_ledger_order(spark, folder):
    rows = lj.member_ranking(spark, folder).collect()
    keys = [(r.customer_id is not None, r.customer_id or "", r.order_date is not None,
             r.order_date or 0, r.product_name) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2], str(k[3]), k[4]))
