"""Run every churn and retention analysis over the whole database and write each result
as its own Parquet table, for BI tools and downstream jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.plans import approx, cadence, customer360, geography, models, products, quality, service, tiers, value
from lapsekit.session import run_folder
from lapsekit.sources.tables import Tables
from lapsekit.streaming.order_log import buckets_for_rows

LINES_PER_BUCKET = 250_000


def _analyses() -> dict[str, Callable[[Tables], DataFrame]]:
    """Name of each report table and how to compute it from the source tables."""
    return {
        "avg_order_gap": lambda t: cadence.avg_order_gap(t.purchase_orders),
        "buyer_segment_gaps": lambda t: cadence.buyer_segment_gaps(t.purchase_orders),
        "recent_order_counts": lambda t: cadence.recent_order_counts(t.accounts, t.purchase_orders),
        "below_avg_frequency": lambda t: cadence.below_avg_frequency(t.accounts, t.purchase_orders),
        "dormancy_status": lambda t: cadence.dormancy_status(t.purchase_orders),
        "dormancy_status_literal": lambda t: cadence.dormancy_status_literal(t.purchase_orders),
        "recency_churn": lambda t: cadence.recency_churn(t.purchase_orders),
        "recency_churn_gap_quantile": lambda t: cadence.recency_churn_gap_quantile(t.purchase_orders),
        "dormancy_rule_backtest": lambda t: cadence.dormancy_rule_backtest(t.purchase_orders),
        "order_frequency_decline": lambda t: cadence.order_frequency_decline(t.purchase_orders),
        "reactivated_customers": lambda t: cadence.reactivated_customers(t.purchase_orders),
        "customer_risk_category": lambda t: tiers.customer_risk_category(t.accounts, t.purchase_orders, t.order_lines),
        "customer_risk_category_order_grain": lambda t: tiers.customer_risk_category(
            t.accounts, t.purchase_orders, t.order_lines, grain="order"
        ),
        "loyalty_candidates": lambda t: tiers.loyalty_candidates(t.accounts, t.purchase_orders, t.order_lines),
        "campaign_targets": lambda t: tiers.campaign_targets(t.accounts, t.purchase_orders, t.order_lines),
        "high_activity_customers": lambda t: tiers.high_activity_customers(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "loyalty_two_tier": lambda t: tiers.loyalty_two_tier(t.accounts, t.purchase_orders, t.order_lines),
        "loyalty_three_tier": lambda t: tiers.loyalty_three_tier(t.accounts, t.purchase_orders, t.order_lines),
        "customer_scorecard": lambda t: tiers.customer_scorecard(t.accounts, t.purchase_orders, t.order_lines),
        "rfm_segments": lambda t: tiers.rfm_segments(t.purchase_orders, t.order_lines),
        "order_value_by_churn": lambda t: value.order_value_by_churn(t.accounts, t.purchase_orders, t.order_lines),
        "order_value_distribution": lambda t: value.order_value_distribution(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "customer_lifetime_value": lambda t: value.customer_lifetime_value(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "customer_lifetime_value_order_grain": lambda t: value.customer_lifetime_value_order_grain(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "churn_revenue_impact": lambda t: value.churn_revenue_impact(t.purchase_orders, t.order_lines),
        "vip_revenue_at_risk": lambda t: value.vip_revenue_at_risk(t.accounts, t.purchase_orders, t.order_lines),
        "at_risk_high_value_accounts": lambda t: value.at_risk_high_value_accounts(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "cohort_retention": lambda t: value.cohort_retention(t.purchase_orders, t.order_lines),
        "retention_monthly_summary": lambda t: value.retention_monthly_summary(t.purchase_orders, t.order_lines),
        "order_size_trend": lambda t: value.order_size_trend(t.purchase_orders, t.order_lines),
        "churn_only_categories": lambda t: products.churn_only_categories(
            t.accounts, t.purchase_orders, t.order_lines, t.products
        ),
        "category_counts_by_churn": lambda t: products.category_counts_by_churn(
            t.purchase_orders, t.order_lines, t.products
        ),
        "category_sales": lambda t: products.category_sales(t.purchase_orders, t.order_lines, t.products),
        "category_sales_monthly_trend": lambda t: products.category_sales_monthly_trend(
            t.purchase_orders, t.order_lines, t.products
        ),
        "category_abandonment": lambda t: products.category_abandonment(t.purchase_orders, t.order_lines, t.products),
        "discontinued_product_churn": lambda t: products.discontinued_product_churn(
            t.purchase_orders, t.order_lines, t.products
        ),
        "product_buyer_churn": lambda t: products.product_buyer_churn(t.purchase_orders, t.order_lines, t.products),
        "campaign_product_offers": lambda t: products.campaign_product_offers(
            t.accounts, t.purchase_orders, t.order_lines, t.products
        ),
        "churn_rate_by_location": lambda t: geography.churn_rate_by_location(
            t.accounts, t.purchase_orders, t.order_statuses
        ),
        "purchases_by_location": lambda t: geography.purchases_by_location(
            t.accounts, t.purchase_orders, t.order_lines
        ),
        "overall_churn_rate": lambda t: geography.overall_churn_rate(t.accounts, t.purchase_orders),
        "late_shipment_rate_by_destination": lambda t: geography.late_shipment_rate_by_destination(t.purchase_orders),
        "churn_by_segment": lambda t: geography.churn_by_segment(
            t.accounts, t.purchase_orders, t.order_lines, t.products
        ),
        "territory_churn": lambda t: geography.territory_churn(t.purchase_orders, t.employees),
        "orders_by_status": lambda t: service.orders_by_status(t.purchase_orders, t.order_statuses),
        "employee_shipping_performance": lambda t: service.employee_shipping_performance(
            t.purchase_orders, t.employees
        ),
        "shipping_delay_attrition": lambda t: service.shipping_delay_attrition(t.purchase_orders),
        "freight_ratio_churn": lambda t: service.freight_ratio_churn(t.purchase_orders, t.order_lines),
        "order_quality_report": lambda t: quality.order_quality_report(
            t.accounts, t.purchase_orders, t.order_lines, t.products, t.order_statuses
        ),
        "customer_360": lambda t: customer360.customer_360(t.accounts, t.purchase_orders, t.order_lines),
        "approx_distinct_buyers_monthly": lambda t: approx.approx_distinct_buyers_monthly(
            t.purchase_orders, t.order_lines, t.products
        ),
        "customer_product_purchases": lambda t: products.customer_product_purchases(
            t.accounts, t.purchase_orders, t.order_lines, t.products
        ),
        "purchase_pain_points": lambda t: products.purchase_pain_points(
            t.accounts, t.purchase_orders, t.order_lines, t.products
        ),
        "recency_threshold_selection": lambda t: models.recency_threshold_selection(t.purchase_orders),
        "customer_segments_kmeans": lambda t: models.customer_segments_kmeans(t.purchase_orders, t.order_lines),
        "churn_propensity_model": lambda t: models.churn_propensity_model(t.accounts, t.purchase_orders, t.order_lines),
        "approx_top_products": lambda t: approx.approx_top_products(t.order_lines),
        "order_value_percentiles": lambda t: approx.order_value_percentiles(
            t.accounts, t.purchase_orders, t.order_lines
        ),
    }


@contextmanager
def laid_out_by_order(tables: Tables) -> Iterator[Tables]:
    """The same tables, with orders and lines stored in matching buckets by order id.

    Most analyses first de-duplicate the orders and join them with their lines. Each would shuffle both
    tables for that; with this layout they are shuffled once for all. The catalogue knows the stored
    tables only inside the ``with`` block.
    """
    spark = tables.accounts.sparkSession
    folder = run_folder(spark, "report_input")
    buckets = buckets_for_rows(tables.order_lines.count(), LINES_PER_BUCKET)
    names = []

    def store(df: DataFrame, key: str) -> DataFrame:
        names.append(f"by_order_{uuid4().hex}")
        writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
        writer.option("path", f"{folder}/{names[-1]}").saveAsTable(names[-1])
        return spark.table(names[-1])

    try:
        yield replace(
            tables, purchase_orders=store(tables.purchase_orders, "id"), order_lines=store(tables.order_lines, "order_id")
        )
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def churn_analysis_report(tables: Tables, target: str, parallel_jobs: int = 8) -> DataFrame:
    """Write each analysis to ``target/<name>`` (replacing earlier runs) and return one row
    per table with its name, location and row count.

    Up to ``parallel_jobs`` tables are written at once; Spark runs their jobs side by side,
    which keeps executors busy while small analyses finish.
    """
    spark = tables.accounts.sparkSession

    def write(item):
        name, build = item
        location = f"{target}/{name}"
        build(stored).write.mode("overwrite").parquet(location)
        return name, location

    with laid_out_by_order(tables) as stored, ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(write, _analyses().items()))
    summary = None
    for name, location in written:
        rows = spark.read.parquet(location).agg(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(
            F.lit(name).alias("table_name"), F.lit(location).alias("location"), rows.alias("rows")
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary
