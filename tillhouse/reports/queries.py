"""Report queries that read from a folder of raw tables or from published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import EMPLOYEE_FEED, EMPLOYEES, ORDER_FEED
from tillhouse.marts.labor import get_non_deleted_entries
from tillhouse.marts.views import Source, open_marts
from tillhouse.reports import (
    labor,
    menu,
    modifiers,
    payments,
    people,
    sales,
    trends,
    turnover,
)
from tillhouse.sources.responses import build_feed_rows


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Tickets, net sales and tax by month, business and type, with subtotals and a grand total."""
    return sales.rollup(open_marts(spark, source).tickets())


def order_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's monthly tickets and sales by sales channel and daypart."""
    marts = open_marts(spark, source)
    return sales.channel_mix(marts.tickets(), marts.rules)


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's daily payments by type, from the latest version of each order in the feed."""
    marts = open_marts(spark, source)
    return payments.payment_types(marts.tables[ORDER_FEED.response_table], marts.rules)


def approx_ticket_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate median and upper percentiles of ticket amounts per location and daypart."""
    marts = open_marts(spark, source)
    return sales.amount_percentiles(marts.tickets(), marts.rules)


def approx_distinct_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate distinct orders and servers per location and month, unaffected by replays."""
    marts = open_marts(spark, source)
    return sales.distinct_order_estimates(marts.tables["pos_orders"], marts.rules)


def sales_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's daily sales with trailing, month-to-date and prior-year metrics."""
    return trends.trailing_sales(open_marts(spark, source).sales_series())


def holiday_sales_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's holiday sales compared with the same weekday in surrounding weeks."""
    marts = open_marts(spark, source)
    return trends.holiday_lift(marts.sales_series(), marts.tables["us_holidays"])


def zero_sales_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Streaks of consecutive days without tickets, which suggest closures or missed loads."""
    return trends.find_zero_ticket_streaks(open_marts(spark, source).sales_series())


def unusual_sales_days(spark: SparkSession, source: Source) -> DataFrame:
    """Trading days whose sales are outliers for the location and weekday."""
    marts = open_marts(spark, source)
    return trends.find_outlier_days(marts.sales_series(), marts.tables["us_holidays"])


def top_items(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's ten best-selling items per month by revenue."""
    return menu.top_items_by_revenue(open_marts(spark, source).current_lines())


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Weekly revenue, orders and distinct items per location and sales category."""
    return menu.weekly_categories(open_marts(spark, source).current_lines())


def item_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Unit price history per item and location, with the date and amount of each change."""
    return menu.price_periods(
        open_marts(spark, source).current_lines("receipt_line_price")
    )


def voids_and_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Each server's voids and discounts with the location's void rate, for loss prevention."""
    return menu.server_voids_and_discounts(open_marts(spark, source).current_lines())


def item_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Item pairs that co-occur in the same order, with their lift."""
    return menu.pair_affinity(open_marts(spark, source).current_lines())


def frequent_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Frequent itemsets across orders, as candidates for set menus."""
    return menu.find_frequent_bundles(open_marts(spark, source).current_lines())


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Items on at least one percent of all order lines, with estimated counts."""
    return menu.heavy_hitters(
        open_marts(spark, source).tables["order_check_selections"]
    )


def selection_modifier_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Each order line's nested modifiers at any depth, with the total price of each subtree."""
    return modifiers.build_modifier_tree(
        open_marts(spark, source).tables[ORDER_FEED.response_table]
    )


def labor_vs_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's daily labor cost ratio, sales per hour and tickets per shift."""
    marts = open_marts(spark, source)
    holidays = marts.tables["us_holidays"]
    return labor.daily_productivity(
        marts.sales_series(), marts.labor_series(), holidays
    )


def till_day_labor_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Sales and wages by POS business day, plus the sales the summary attributes to another day."""
    marts = open_marts(spark, source)
    orders = marts.tables["pos_orders"]
    checks = marts.tables["order_checks"]
    return labor.business_day_productivity(orders, checks, marts.entries(), marts.rules)


def hourly_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Clocked-in staff versus orders opened, per location and local hour."""
    marts = open_marts(spark, source)
    entries = get_non_deleted_entries(marts.tables["time_entries"], marts.rules)
    return labor.staffing_by_hour(entries, marts.tickets())


def server_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Each employee's monthly orders, sales, hours and wages, ranked by sales within the location."""
    marts = open_marts(spark, source)
    return labor.server_months(marts.tickets(), marts.entries())


def order_shift_match(spark: SparkSession, source: Source) -> DataFrame:
    """Each order with its server's active time entry, to identify off-the-clock orders."""
    marts = open_marts(spark, source)
    return labor.match_orders_to_shifts(
        marts.tables["pos_orders"], marts.entries(), marts.rules
    )


def weekly_staff_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Each employee's weekly hours, pay and tips, including the overtime that the marts exclude."""
    return labor.weekly_pay(open_marts(spark, source).tables["time_entries"])


def staff_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Each location's monthly headcount, new hires, returning staff, departures and transfers."""
    marts = open_marts(spark, source)
    entries = get_non_deleted_entries(marts.tables["time_entries"], marts.rules)
    return turnover.monthly_turnover(entries, marts.run_date, marts.rules)


def employee_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Groups of employee ids that belong to the same person, across locations and rehires."""
    responses = open_marts(spark, source).tables[EMPLOYEE_FEED.response_table]
    return people.resolve_identity_groups(
        build_feed_rows(responses, EMPLOYEE_FEED, [EMPLOYEES])["employees"]
    )
