"""How the way a product was bought goes with leaving: its price, and the first category bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions import calendar_days, pct, plain_name
from lapsekit.operators.churn import recency
from lapsekit.operators.orders import anchor, distinct_orders
from lapsekit.operators.sequence import with_previous


def price_rise_churn(
    purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame, churn_days: int = 90
) -> DataFrame:
    """Repurchases by whether the product cost more, the same or less than the account's last purchase of it.

    An order's price for a product is its highest unit price above 0. A repurchase counts as lost if it is
    on the last order of a customer who has been silent for more than ``churn_days`` since.
    """
    orders = distinct_orders(
        purchase_orders.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "order_date")
    )
    last = orders.groupBy("customer_id").agg(F.max(F.struct("order_date", "id")).alias("last"))
    silent = calendar_days(anchor(purchase_orders), F.col("last.order_date")) > churn_days
    final = last.where(silent).select(F.col("last.id").alias("id"), F.lit(True).alias("lost"))
    prices = (
        order_lines.where((F.col("unit_price") > 0) & F.col("product_id").isNotNull())
        .select("order_id", "product_id", "unit_price")
        .join(orders.join(final, "id", "left"), F.col("order_id") == F.col("id"), "inner")
        .groupBy("order_id", "product_id", "customer_id", "order_date", "lost")
        .agg(F.max("unit_price").alias("price"))
    )
    bought = with_previous(prices, ["customer_id", "product_id"], "order_date", "order_id", "price", "last_price")
    change = F.when(F.col("price") > F.col("last_price"), "higher").when(F.col("price") < F.col("last_price"), "lower")
    catalogue = products.select(F.col("id").alias("product_id"), plain_name("category").alias("category"))
    return (
        bought.where(F.col("last_price").isNotNull())
        .groupBy("product_id", change.alias("price_change"))
        .agg(F.count(F.lit(1)).alias("repurchases"), F.count_if("lost").alias("lost"))
        .join(catalogue, "product_id", "inner")
        .groupBy("category", F.coalesce("price_change", F.lit("same")).alias("price_change"))
        .agg(F.sum("repurchases").alias("repurchases"), F.sum("lost").alias("lost"))
        .withColumn("lost_pct", pct("lost", "repurchases"))
    )


def churn_by_first_category(
    purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame, churn_days: int = 90
) -> DataFrame:
    """Churn of customers by the categories on their first order (of two at the same time, the smaller id).

    A customer whose first order has several categories counts once in each; one without known products
    on it counts nowhere.
    """
    first = (
        purchase_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "id")).alias("first"))
        .join(recency(purchase_orders, churn_days).select("customer_id", "is_churned"), "customer_id", "inner")
        .select(F.col("first.id").alias("order_id"), "is_churned")
    )
    catalogue = products.select(F.col("id").alias("product_id"), plain_name("category").alias("category"))
    return (
        order_lines.select("order_id", "product_id")
        .join(first, "order_id", "inner")
        .join(catalogue, "product_id", "inner")
        .select("order_id", "category", "is_churned")  # an order stands for its customer
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("is_churned").alias("churned"))
        .withColumn("churn_rate", pct("churned", "customers"))
    )


# Reference SQL (DuckDB dialect).

_ANCHOR = "(SELECT max(order_date) FROM purchase_orders)"
_CATALOGUE = "(SELECT id, lower(regexp_replace(category, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS category FROM products)"

PRICE_RISE_CHURN_SQL = f"""
WITH o AS (SELECT DISTINCT id, customer_id, order_date FROM purchase_orders WHERE customer_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, id DESC) = 1
                AND {_ANCHOR}::DATE - order_date::DATE > 90 AS final FROM o),
p AS (
  SELECT n.customer_id, n.id, n.order_date, n.final, l.product_id, c.category, max(l.unit_price) AS price
  FROM order_lines l JOIN n ON n.id = l.order_id JOIN {_CATALOGUE} c ON c.id = l.product_id WHERE l.unit_price > 0 GROUP BY ALL),
r AS (SELECT *, lag(price) OVER (PARTITION BY customer_id, product_id ORDER BY order_date, id) AS last_price FROM p)
SELECT category, CASE sign(price - last_price) WHEN 1 THEN 'higher' WHEN 0 THEN 'same' ELSE 'lower' END AS price_change,
       count(*) AS repurchases, count(*) FILTER (WHERE final) AS lost,
       ((20000 * count(*) FILTER (WHERE final) + count(*)) // (2 * count(*))) / 100.0 AS lost_pct
FROM r WHERE last_price IS NOT NULL GROUP BY ALL
"""

CHURN_BY_FIRST_CATEGORY_SQL = f"""
WITH f AS (
  SELECT customer_id, id, {_ANCHOR}::DATE - (max(order_date) OVER (PARTITION BY customer_id))::DATE > 90 AS churned
  FROM purchase_orders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, id) = 1),
c AS (SELECT DISTINCT f.customer_id, f.churned, c.category
      FROM f JOIN order_lines l ON l.order_id = f.id JOIN {_CATALOGUE} c ON c.id = l.product_id)
SELECT category, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
       ((20000 * count(*) FILTER (WHERE churned) + count(*)) // (2 * count(*))) / 100.0 AS churn_rate
FROM c GROUP BY category
"""
