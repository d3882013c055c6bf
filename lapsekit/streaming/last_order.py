"""Each customer's latest order and order count, kept current as orders stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.streaming.customer_figures import add_orders, customer_figures
from lapsekit.streaming.order_log import folder_buckets, order_stream, run_available, source_rows


def customer_last_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current table under ``folder``."""
    return customer_figures(spark, folder).select("customer_id", "n_orders", "last_order_id", "last_order_date")


def customer_last_order_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    buckets: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert, per customer, the distinct order count and the latest order (ties: larger
    id) into a table keyed by customer_id; a back-dated row only wins if it is later.
    ``buckets`` fixes the customer-hash bucket count of a new ``folder``; by default it is
    sized to the rows already in ``source``."""
    buckets = folder_buckets(spark, folder, buckets, lambda: source_rows(spark, source))
    stream = order_stream(spark, source, max_files_per_trigger)
    run_available(stream, lambda batch, batch_id: add_orders(batch, batch_id, folder, buckets), f"{folder}/_checkpoint")
    return customer_last_orders(spark, folder)


# Reference SQL (DuckDB dialect): the table after every row has arrived.
CUSTOMER_LAST_ORDER_STREAM_SQL = """
SELECT customer_id, n AS n_orders, id AS last_order_id, order_date AS last_order_date FROM (
  SELECT customer_id, id, order_date, count(*) OVER (PARTITION BY customer_id) AS n,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, id DESC) AS rn
  FROM (SELECT DISTINCT id, customer_id, order_date FROM purchase_orders WHERE customer_id IS NOT NULL))
WHERE rn = 1
"""
