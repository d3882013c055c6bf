"""The contact list of every sales employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ranking import with_group_row_number
from lapsekit.plans.cadence import DORMANCY_STATUS_SQL, dormancy_alerts
from lapsekit.plans.value import CUSTOMER_LIFETIME_VALUE_ORDER_GRAIN_SQL, customer_lifetime_value_order_grain


def retention_worklist(
    accounts: DataFrame, purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Accounts going silent, with the employee to contact them, their rank on that employee's list and an offer.

    The employee is that of the account's latest order (of two at the same time, the one with the larger
    id). ``priority`` numbers each employee's accounts by lifetime value, highest first and unknown last;
    accounts without an employee share a list. The offer is the available product on most of the
    account's order lines.
    """
    silent = dormancy_alerts(purchase_orders).join(
        accounts.select(F.col("id").alias("customer_id"), "company"), "customer_id", "inner"
    )
    orders = purchase_orders.join(silent.select("customer_id"), "customer_id", "left_semi")
    latest = orders.groupBy("customer_id").agg(F.max_by("employee_id", F.struct("order_date", "id")).alias("employee_id"))
    worth = customer_lifetime_value_order_grain(accounts, purchase_orders, order_lines)
    available = products.where(F.col("discontinued") == 0).select(F.col("id").alias("product_id"))
    bought = (
        order_lines.select("order_id", "product_id")
        .join(orders.select("id", "customer_id").distinct(), F.col("order_id") == F.col("id"), "inner")
        .join(available, "product_id", "left_semi")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    offers = bought.groupBy("customer_id").agg(
        F.max_by("product_id", F.struct("lines", -F.col("product_id"))).alias("offer_product_id")
    )
    listed = (
        silent.join(latest, "customer_id", "left").join(worth, "customer_id", "left").join(offers, "customer_id", "left")
    )
    ranked = with_group_row_number(
        listed, "employee_id", [F.col("cltv").desc_nulls_last(), F.col("customer_id").asc()], "priority"
    )
    return ranked.select(
        "employee_id", "priority", "customer_id", "company", "account_status", "days_dormant", "cltv", "offer_product_id"
    )


# Reference SQL (DuckDB dialect).
RETENTION_WORKLIST_SQL = f"""
WITH s AS ({DORMANCY_STATUS_SQL}),
v AS ({CUSTOMER_LIFETIME_VALUE_ORDER_GRAIN_SQL}),
o AS (SELECT DISTINCT id, customer_id, employee_id, order_date FROM purchase_orders),
e AS (SELECT customer_id, employee_id FROM o QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, id DESC) = 1),
p AS (
  SELECT o.customer_id, l.product_id FROM order_lines l JOIN o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
  WHERE p.discontinued = 0 GROUP BY o.customer_id, l.product_id
  QUALIFY row_number() OVER (PARTITION BY o.customer_id ORDER BY count(*) DESC, l.product_id) = 1)
SELECT e.employee_id, row_number() OVER (PARTITION BY e.employee_id ORDER BY v.cltv DESC NULLS LAST, s.customer_id) AS priority,
       s.customer_id, a.company, s.account_status, s.days_dormant, v.cltv, p.product_id AS offer_product_id
FROM s JOIN accounts a ON a.id = s.customer_id JOIN e ON e.customer_id = s.customer_id
LEFT JOIN v ON v.customer_id = s.customer_id LEFT JOIN p ON p.customer_id = s.customer_id
WHERE s.account_status <> 'Active'
"""
