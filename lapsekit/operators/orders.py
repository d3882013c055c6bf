"""Order-level building blocks: de-duplication, the anchor date, order values and
per-customer order statistics.

``purchase_orders`` may hold exact copies of a row (double export); copies share the
order id, so de-duplicating on ``id`` is exact. Aggregates that copies cannot change
(``min``, ``max``, ``count_distinct``) skip the de-duplication and its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions import amount, calendar_days


def distinct_orders(purchase_orders: DataFrame) -> DataFrame:
    """One row per order id (copies of a row are identical, so any copy will do)."""
    return purchase_orders.dropDuplicates(["id"])


def anchor(purchase_orders: DataFrame) -> Column:
    """The analysis date "now": the latest ``order_date`` of all orders.

    Returned as a scalar-subquery column, so it is computed once inside the same plan
    and never handed to the Python driver.
    """
    return purchase_orders.agg(F.max("order_date")).scalar()


def anchor_value(purchase_orders: DataFrame):
    """The anchor as one Python value (a single scalar job). Passing it back as a literal
    lets date filters reach the Parquet scan and skip row groups, which a scalar subquery
    cannot do."""
    return purchase_orders.agg(F.max("order_date")).collect()[0][0]


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime (wall-clock, no zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_view(purchase_orders: DataFrame, as_of=None) -> tuple[DataFrame, Column]:
    """(orders known at ``as_of``, the anchor column).

    Without ``as_of`` the anchor is the latest order date (a scalar subquery) and all
    orders count; with it, later orders are excluded and the anchor is a literal.
    """
    if as_of is None:
        return purchase_orders, anchor(purchase_orders)
    lit = ts_literal(as_of)
    return purchase_orders.where(F.col("order_date") <= lit), lit


def months_before(ts: Column, months: int) -> Column:
    """``ts`` minus whole calendar months, keeping the time of day and clamping to the
    end of a shorter month (31 August minus 6 months is 29 February in a leap year)."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id: line rows, amount sum (NULL when no non-null term) and amount sum with
    NULL as 0. Partial aggregation runs before the shuffle, so one order's many lines and
    a hot product never travel row by row."""
    amt = amount()
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(amt).alias("amount"),
    )


def order_values(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """De-duplicated orders that have at least one line, with their summed line amount
    (NULL amounts count as 0) and line count."""
    totals = line_totals(order_lines)
    return (
        distinct_orders(purchase_orders)
        .join(totals, F.col("id") == F.col("order_id"), "inner")
        .drop("order_id")
        .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0)))
    )


def customer_order_stats(purchase_orders: DataFrame, include_null_customer: bool = False) -> DataFrame:
    """Per customer: ``n_orders`` distinct orders, first and last ``order_date``, and the
    calendar-day span between them.

    Calendar-day gaps between consecutive orders telescope, so their mean is
    ``span / (n_orders - 1)`` and no per-customer sort is needed; a customer holding a
    third of all orders is then just one more partial aggregate.
    """
    orders = purchase_orders
    if not include_null_customer:
        orders = orders.where(F.col("customer_id").isNotNull())
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count_distinct("id").alias("n_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("span_days", calendar_days("last_order_date", "first_order_date"))
    )


def mean_gap(span_days: str | Column = "span_days", n_orders: str | Column = "n_orders") -> Column:
    """Mean calendar-day gap from the telescoped span; NULL for a single order."""
    span = F.col(span_days) if isinstance(span_days, str) else span_days
    n = F.col(n_orders) if isinstance(n_orders, str) else n_orders
    return F.when(n > 1, span.cast("double") / (n - 1).cast("double"))
