"""How customers' dormancy develops over time, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.orders import anchor, distinct_orders

STATUSES = ("Active", "Warning Tier", "High Risk / Churned")


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def dormancy_status_transitions(purchase_orders: DataFrame, high: int = 6, warn: int = 3) -> DataFrame:
    """Customers by dormancy status at the end of the previous month and of this one.

    ``high`` and ``warn`` are the limits of ``cadence.dormancy_status`` in halves of the mean gap.
    Months run to the last one that is over by the latest order. ``from_status`` is NULL in a customer's
    first month.

    While a customer is silent its mean gap stands still, so the days on which the silence crosses each
    limit are known in advance. A month with orders therefore gives at most three stretches of months
    with one status, and a stretch is counted by where it begins and ends; no row per customer and month
    is made.
    """
    orders = distinct_orders(
        purchase_orders.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "order_date")
    )
    now = F.to_date(anchor(purchase_orders))
    over = _month(F.date_add(now, 1))  # the first month that isn't over yet
    day = F.to_date("order_date")
    months = (
        orders.groupBy("customer_id", _month(day).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .where(F.col("month") < over)
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    months = months.select(
        "customer_id", "month", "last_day",
        (F.sum("n").over(history) - 1).alias("gaps"),
        F.datediff("last_day", F.first("first_day").over(history)).cast("long").alias("span"),
        F.coalesce(F.lead("month").over(history), over).alias("until"),
    )

    def reached(halves: int) -> Column:
        """The first month at whose end the silence exceeds so many halves of the mean gap."""
        days = F.floor(F.try_divide(F.lit(halves) * F.col("span"), 2 * F.col("gaps"))).cast("int") + 1
        crossing = F.greatest("month", _month(F.date_add("last_day", days)))
        return F.when(F.col("gaps") > 0, F.least("until", crossing)).otherwise(F.col("until"))

    months = months.withColumn("warned", reached(warn)).withColumn("lapsed", reached(high))
    last_status = (
        F.when(F.col("lapsed") < F.col("until"), STATUSES[2]).when(F.col("warned") < F.col("lapsed"), STATUSES[1]).otherwise(STATUSES[0])
    )
    months = months.withColumn("before", F.lag(last_status).over(history))

    def stretch(status: int, start: Column, end: Column, before: Column) -> Column:
        return F.struct(F.lit(STATUSES[status]).alias("status"), start.alias("start"), end.alias("end"), before.alias("before"))

    month, warned, lapsed = F.col("month"), F.col("warned"), F.col("lapsed")
    stretches = F.array(
        stretch(0, month, warned, F.col("before")),
        stretch(1, warned, lapsed, F.when(month < warned, STATUSES[0]).otherwise(F.col("before"))),
        stretch(2, lapsed, F.col("until"), F.when(warned < lapsed, STATUSES[1]).when(month < warned, STATUSES[0]).otherwise(F.col("before"))),
    )
    stretches = months.select(F.inline(stretches)).where(F.col("start") < F.col("end"))
    entered = stretches.groupBy("start", "before", "status").agg(F.count(F.lit(1)).alias("customers"))
    # Those who stay join the month after they entered and leave with the end of their stretch.
    moves = stretches.select(
        "status", F.inline(F.array(*(F.struct(at.alias("month"), F.lit(n).alias("n")) for at, n in ((F.col("start") + 1, 1), (F.col("end"), -1)))))
    )
    balance = moves.groupBy("status", "month").agg(F.sum("n").alias("n"))
    by_month = Window.partitionBy("status").orderBy("month")
    staying = balance.select(
        "status", "month", F.sum("n").over(by_month).alias("customers"), (F.lead("month").over(by_month) - 1).alias("last")
    ).where(F.col("customers") > 0)
    stayed = staying.select(F.explode(F.sequence("month", "last")).alias("start"), F.col("status").alias("before"), "status", "customers")
    first_day = F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1))
    return (
        entered.unionByName(stayed)
        .groupBy("start", "before", "status")
        .agg(F.sum("customers").alias("customers"))
        .select(first_day.alias("month"), F.col("before").alias("from_status"), F.col("status").alias("to_status"), "customers")
    )


# Reference SQL (DuckDB dialect), which looks at every customer at the end of every month.
DORMANCY_STATUS_TRANSITIONS_SQL = """
WITH o AS (SELECT DISTINCT id, customer_id, order_date::DATE AS day FROM purchase_orders WHERE customer_id IS NOT NULL),
m AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE AS month
  FROM purchase_orders),
e AS (SELECT month, last_day(month) AS stop FROM m WHERE last_day(month) <= (SELECT max(order_date)::DATE FROM purchase_orders)),
c AS (
  SELECT e.month, e.stop, o.customer_id, count(*) - 1 AS gaps, max(day) - min(day) AS span, e.stop - max(day) AS silent
  FROM e JOIN o ON o.day <= e.stop GROUP BY e.month, e.stop, o.customer_id),
s AS (
  SELECT month, customer_id, CASE WHEN gaps > 0 AND silent * gaps > 3 * span THEN 'High Risk / Churned'
                                  WHEN gaps > 0 AND 2 * silent * gaps > 3 * span THEN 'Warning Tier' ELSE 'Active' END AS status
  FROM c)
SELECT s.month, b.status AS from_status, s.status AS to_status, count(*) AS customers
FROM s LEFT JOIN s b ON b.customer_id = s.customer_id AND b.month = s.month - INTERVAL 1 MONTH GROUP BY ALL
"""
