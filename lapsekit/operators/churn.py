"""Churn rules that classify each ordering customer.

The reference analyses use several incompatible meanings of "churned"; each analysis
names the rule it uses. The recency rule is the shared default: a customer is churned
when the calendar days from its last order to the anchor exceed a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions import calendar_days
from lapsekit.operators.orders import anchor as anchor_of


def recency(purchase_orders: DataFrame, days: int | Column = 90) -> DataFrame:
    """Per non-null customer: last order date, days dormant and ``is_churned``.

    ``days`` may be a literal or a column expression (for example a data-driven
    threshold computed as a scalar subquery).
    """
    threshold = days if isinstance(days, Column) else F.lit(days)
    return (
        purchase_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .withColumn("days_dormant", calendar_days(anchor_of(purchase_orders), "last_order_date"))
        .withColumn("is_churned", F.col("days_dormant") > threshold)
    )


def exceeds(days: Column, total: Column, count: Column, multiple: float) -> Column:
    """days > multiple x total / count, decided exactly: days x count > multiple x total.

    ``total / count`` is a mean gap; comparing cross-multiplied decimals avoids a double
    rounding that could flip a status exactly at the threshold. NULL when count is 0.
    """
    factor = F.lit(str(multiple)).cast("decimal(8,4)")
    lhs = days.cast("decimal(18,0)") * count.cast("decimal(18,0)")
    rhs = factor * total.cast("decimal(18,0)")
    return F.when(count > 0, lhs > rhs)


def dormancy_label(
    days_dormant: Column, gap_total: Column, gap_count: Column, high: float = 3.0, warn: float = 1.5
) -> Column:
    """Three-way status against the customer's own mean gap ``gap_total / gap_count``;
    no gap (a single order) is 'Active'."""
    return (
        F.when(exceeds(days_dormant, gap_total, gap_count, high), F.lit("High Risk / Churned"))
        .when(exceeds(days_dormant, gap_total, gap_count, warn), F.lit("Warning Tier"))
        .otherwise(F.lit("Active"))
    )
