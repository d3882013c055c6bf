"""Entry points that bind each analysis to the source tables under one folder.

Every function takes ``(spark, path)``, reads the tables it needs from
``path/<table>.parquet`` with their declared schemas and returns the analysis as a lazy
DataFrame. Jobs that write tables write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.plans import (
    approx,
    cadence,
    customer360,
    geography,
    lifecycle,
    models,
    product_churn,
    products,
    quality,
    report,
    service,
    substitution,
    tiers,
    value,
    worklist,
)
from lapsekit.operators.orders import anchor_value
from lapsekit.session import run_folder
from lapsekit.sources import preview, validate
from lapsekit.sources.sinks import table_location, write_table
from lapsekit.sources.tables import load_tables, read_table, table_path
from lapsekit.streaming import activity, dormancy, last_order


def _t(spark: SparkSession, path: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, path, n) for n in names]


# Cadence and dormancy


def avg_order_gap(spark: SparkSession, path: str) -> DataFrame:
    return cadence.avg_order_gap(*_t(spark, path, "purchase_orders"))


def buyer_segment_gaps(spark: SparkSession, path: str) -> DataFrame:
    return cadence.buyer_segment_gaps(*_t(spark, path, "purchase_orders"))


def _with_anchor(spark: SparkSession, path: str, *names: str):
    """The tables plus the anchor resolved to one value, so recent-window filters reach
    the scan as literals."""
    tables = _t(spark, path, *names)
    orders = tables[names.index("purchase_orders")]
    return tables, anchor_value(orders)


def recent_order_counts(spark: SparkSession, path: str) -> DataFrame:
    tables, now = _with_anchor(spark, path, "accounts", "purchase_orders")
    return cadence.recent_order_counts(*tables, as_of=now)


def below_avg_frequency(spark: SparkSession, path: str) -> DataFrame:
    tables, now = _with_anchor(spark, path, "accounts", "purchase_orders")
    return cadence.below_avg_frequency(*tables, as_of=now)


def dormancy_status_literal(spark: SparkSession, path: str) -> DataFrame:
    return cadence.dormancy_status_literal(*_t(spark, path, "purchase_orders"))


def dormancy_status(spark: SparkSession, path: str) -> DataFrame:
    return cadence.dormancy_status(*_t(spark, path, "purchase_orders"))


def recency_churn(spark: SparkSession, path: str) -> DataFrame:
    return cadence.recency_churn(*_t(spark, path, "purchase_orders"))


def recency_churn_gap_quantile(spark: SparkSession, path: str) -> DataFrame:
    return cadence.recency_churn_gap_quantile(*_t(spark, path, "purchase_orders"))


def dormancy_rule_backtest(spark: SparkSession, path: str) -> DataFrame:
    return cadence.dormancy_rule_backtest(*_t(spark, path, "purchase_orders"))


def order_frequency_decline(spark: SparkSession, path: str) -> DataFrame:
    tables, now = _with_anchor(spark, path, "purchase_orders")
    return cadence.order_frequency_decline(*tables, as_of=now)


def reactivated_customers(spark: SparkSession, path: str) -> DataFrame:
    return cadence.reactivated_customers(*_t(spark, path, "purchase_orders"))


# Tiers and selections


def customer_risk_category(spark: SparkSession, path: str) -> DataFrame:
    return tiers.customer_risk_category(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def customer_risk_category_order_grain(spark: SparkSession, path: str) -> DataFrame:
    return tiers.customer_risk_category(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines"), grain="order"
    )


def campaign_targets(spark: SparkSession, path: str) -> DataFrame:
    return tiers.campaign_targets(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def loyalty_candidates(spark: SparkSession, path: str) -> DataFrame:
    return tiers.loyalty_candidates(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def high_activity_customers(spark: SparkSession, path: str) -> DataFrame:
    return tiers.high_activity_customers(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def loyalty_two_tier(spark: SparkSession, path: str) -> DataFrame:
    return tiers.loyalty_two_tier(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def loyalty_three_tier(spark: SparkSession, path: str) -> DataFrame:
    return tiers.loyalty_three_tier(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def customer_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return tiers.customer_scorecard(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def rfm_segments(spark: SparkSession, path: str) -> DataFrame:
    return tiers.rfm_segments(*_t(spark, path, "purchase_orders", "order_lines"))


# Value


def order_value_by_churn(spark: SparkSession, path: str) -> DataFrame:
    return value.order_value_by_churn(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def order_value_distribution(spark: SparkSession, path: str) -> DataFrame:
    return value.order_value_distribution(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return value.customer_lifetime_value(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def customer_lifetime_value_order_grain(spark: SparkSession, path: str) -> DataFrame:
    return value.customer_lifetime_value_order_grain(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines")
    )


def churn_revenue_impact(spark: SparkSession, path: str) -> DataFrame:
    return value.churn_revenue_impact(*_t(spark, path, "purchase_orders", "order_lines"))


def vip_revenue_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return value.vip_revenue_at_risk(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def at_risk_high_value_accounts(spark: SparkSession, path: str) -> DataFrame:
    return value.at_risk_high_value_accounts(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return value.cohort_retention(*_t(spark, path, "purchase_orders", "order_lines"))


def retention_monthly_summary(spark: SparkSession, path: str) -> DataFrame:
    return value.retention_monthly_summary(*_t(spark, path, "purchase_orders", "order_lines"))


def order_size_trend(spark: SparkSession, path: str) -> DataFrame:
    return value.order_size_trend(*_t(spark, path, "purchase_orders", "order_lines"))


# Products and categories


def churn_only_categories(spark: SparkSession, path: str) -> DataFrame:
    return products.churn_only_categories(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines", "products")
    )


def category_counts_by_churn(spark: SparkSession, path: str) -> DataFrame:
    return products.category_counts_by_churn(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def customer_product_purchases(spark: SparkSession, path: str) -> DataFrame:
    return products.customer_product_purchases(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines", "products")
    )


def campaign_product_offers(spark: SparkSession, path: str) -> DataFrame:
    return products.campaign_product_offers(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines", "products")
    )


def category_sales(spark: SparkSession, path: str) -> DataFrame:
    return products.category_sales(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def category_sales_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return products.category_sales_monthly_trend(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def category_abandonment(spark: SparkSession, path: str) -> DataFrame:
    tables, now = _with_anchor(spark, path, "purchase_orders", "order_lines", "products")
    return products.category_abandonment(*tables, as_of=now)


def discontinued_product_churn(spark: SparkSession, path: str) -> DataFrame:
    return products.discontinued_product_churn(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def product_buyer_churn(spark: SparkSession, path: str) -> DataFrame:
    return products.product_buyer_churn(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def purchase_pain_points(spark: SparkSession, path: str) -> DataFrame:
    return products.purchase_pain_points(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines", "products")
    )


# Places, segments and territories


def churn_rate_by_location(spark: SparkSession, path: str) -> DataFrame:
    return geography.churn_rate_by_location(*_t(spark, path, "accounts", "purchase_orders", "order_statuses"))


def purchases_by_location(spark: SparkSession, path: str) -> DataFrame:
    return geography.purchases_by_location(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def overall_churn_rate(spark: SparkSession, path: str) -> DataFrame:
    return geography.overall_churn_rate(*_t(spark, path, "accounts", "purchase_orders"))


def late_shipment_rate_by_destination(spark: SparkSession, path: str) -> DataFrame:
    return geography.late_shipment_rate_by_destination(*_t(spark, path, "purchase_orders"))


def churn_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return geography.churn_by_segment(*_t(spark, path, "accounts", "purchase_orders", "order_lines", "products"))


def territory_churn(spark: SparkSession, path: str) -> DataFrame:
    return geography.territory_churn(*_t(spark, path, "purchase_orders", "employees"))


# Service


def orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return service.orders_by_status(*_t(spark, path, "purchase_orders", "order_statuses"))


def employee_shipping_performance(spark: SparkSession, path: str) -> DataFrame:
    return service.employee_shipping_performance(*_t(spark, path, "purchase_orders", "employees"))


def shipping_delay_attrition(spark: SparkSession, path: str) -> DataFrame:
    return service.shipping_delay_attrition(*_t(spark, path, "purchase_orders"))


def freight_ratio_churn(spark: SparkSession, path: str) -> DataFrame:
    return service.freight_ratio_churn(*_t(spark, path, "purchase_orders", "order_lines"))


# Flagship alert job, checks, previews and wide tables


def dormancy_alert(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the dormancy alert table (replacing the previous run) and return it."""
    alerts = cadence.dormancy_alerts(read_table(spark, path, "purchase_orders"))
    return write_table(alerts, target or table_location(spark, "dormancy_alert"))


def order_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.order_quality_report(
        *_t(spark, path, "accounts", "purchase_orders", "order_lines", "products", "order_statuses")
    )


def table_preview(spark: SparkSession, path: str) -> DataFrame:
    return preview.table_preview(read_table(spark, path, "accounts"), 5)


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    return customer360.customer_360(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def source_load_validate(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Validate the six tables, write clean and quarantine tables, return the counts."""
    return validate.source_load_validate(spark, path, target or table_location(spark, "source_load_validate"))


# Sketches and models


def approx_distinct_buyers_monthly(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def order_value_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.order_value_percentiles(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_products(read_table(spark, path, "order_lines"))


def customer_segments_kmeans(spark: SparkSession, path: str) -> DataFrame:
    return models.customer_segments_kmeans(*_t(spark, path, "purchase_orders", "order_lines"))


def churn_propensity_model(spark: SparkSession, path: str) -> DataFrame:
    return models.churn_propensity_model(*_t(spark, path, "accounts", "purchase_orders", "order_lines"))


def recency_threshold_selection(spark: SparkSession, path: str) -> DataFrame:
    return models.recency_threshold_selection(read_table(spark, path, "purchase_orders"))


# Substitutes and status changes


def stockout_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return substitution.stockout_outcomes(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def discontinued_product_replacements(spark: SparkSession, path: str) -> DataFrame:
    return substitution.discontinued_product_replacements(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def dormancy_status_transitions(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.dormancy_status_transitions(*_t(spark, path, "purchase_orders"))


def price_rise_churn(spark: SparkSession, path: str) -> DataFrame:
    return product_churn.price_rise_churn(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def churn_by_first_category(spark: SparkSession, path: str) -> DataFrame:
    return product_churn.churn_by_first_category(*_t(spark, path, "purchase_orders", "order_lines", "products"))


def churn_by_place_subtotals(spark: SparkSession, path: str) -> DataFrame:
    return geography.churn_by_place_subtotals(*_t(spark, path, "accounts", "purchase_orders"))


def buyers_over_any_period(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Store a sketch of the buyers of every month, then answer every period from the stored ones."""
    sketches = approx.monthly_buyer_sketches(read_table(spark, path, "purchase_orders"))
    return approx.buyers_over_any_period(write_table(sketches, target or table_location(spark, "monthly_buyers")))


def retention_worklist(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the contact list, a folder for each employee, in place of the last one, and return it."""
    found = worklist.retention_worklist(*_t(spark, path, "accounts", "purchase_orders", "order_lines", "products"))
    return write_table(found, target or table_location(spark, "retention_worklist"), partition_by="employee_id")


# Incremental jobs over the order stream


def daily_order_activity_stream(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream ``purchase_orders`` into the daily activity table and return it."""
    return activity.daily_order_activity_stream(
        spark, table_path(path, "purchase_orders"), folder or run_folder(spark, "daily_order_activity")
    )


def customer_last_order_stream(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream ``purchase_orders`` into the per-customer latest-order table and return it."""
    return last_order.customer_last_order_stream(
        spark, table_path(path, "purchase_orders"), folder or run_folder(spark, "customer_last_order")
    )


def dormancy_alert_stream(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream ``purchase_orders`` into the per-customer dormancy status table and return it."""
    return dormancy.dormancy_alert_stream(
        spark, table_path(path, "purchase_orders"), folder or run_folder(spark, "dormancy_alert_stream")
    )


def churn_analysis_report(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write every analysis as its own table and return where each went and its size."""
    return report.churn_analysis_report(load_tables(spark, path), target or run_folder(spark, "report"))


# Plain scans and previews of the raw tables


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Every account row, all columns, with the declared schema."""
    return read_table(spark, path, "accounts")


def scan_employees(spark: SparkSession, path: str) -> DataFrame:
    """Every sales employee row, all columns, with the declared schema."""
    return read_table(spark, path, "employees")


def orders_preview(spark: SparkSession, path: str) -> DataFrame:
    """The three orders with the smallest ids (copies of an order shown once)."""
    orders = read_table(spark, path, "purchase_orders").dropDuplicates(["id"])
    return preview.table_preview(orders, 3)
