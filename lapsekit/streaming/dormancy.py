"""Dormancy statuses kept current as orders stream in.

Each batch adds to stored per-customer figures (orders, first and last order). The anchor is the latest order date seen in the whole stream;
when its calendar date moves, every status is re-derived from the per-customer table,
otherwise only the touched buckets are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import calendar_days
from lapsekit.operators.churn import dormancy_label
from lapsekit.operators.orders import mean_gap, ts_literal
from lapsekit.streaming.customer_figures import add_orders, customer_figures
from lapsekit.streaming.order_log import (
    folder_buckets,
    order_stream,
    read_or_none,
    replace_buckets,
    run_available,
    source_rows,
)

STATUS_SCHEMA = (
    "customer_id long, n_orders long, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
    "avg_days_between double, days_dormant long, account_status string, bucket int"
)


def _statuses(figures: DataFrame, anchor_value) -> DataFrame:
    state = figures.withColumn("span_days", calendar_days("last_order_date", "first_order_date"))
    dormant = calendar_days(ts_literal(anchor_value), "last_order_date")
    m = mean_gap()
    return state.select(
        "customer_id",
        "n_orders",
        "first_order_date",
        "last_order_date",
        m.alias("avg_days_between"),
        dormant.alias("days_dormant"),
        dormancy_label(dormant, F.col("span_days"), F.col("n_orders") - 1).alias("account_status"),
        "bucket",
    )


def _process(folder: str, buckets: int):
    anchor_path, status_path = f"{folder}/anchor", f"{folder}/statuses"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = add_orders(batch, batch_id, folder, buckets)
        previous = read_or_none(spark, anchor_path, "anchor timestamp_ntz")
        prev_value = previous.collect()[0][0] if previous is not None else None
        batch_max = batch.agg(F.max("order_date")).collect()[0][0]
        values = [v for v in (prev_value, batch_max) if v is not None]
        if not values:
            return
        new_anchor = max(values)
        figures = customer_figures(spark, folder)
        if prev_value is None or new_anchor.date() != prev_value.date():
            _statuses(figures, new_anchor).write.mode("overwrite").partitionBy("bucket").parquet(status_path)
        elif touched:
            replace_buckets(_statuses(figures.where(F.col("bucket").isin(touched)), new_anchor), status_path, "bucket")
        # The anchor is recorded last: a batch replayed after a failure still sees the
        # old anchor and re-derives every status against the new one.
        if new_anchor != prev_value:
            spark.createDataFrame([(new_anchor,)], "anchor timestamp_ntz").write.mode("overwrite").parquet(
                anchor_path
            )

    return process


def dormancy_statuses(spark: SparkSession, folder: str) -> DataFrame:
    df = read_or_none(spark, f"{folder}/statuses", STATUS_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], STATUS_SCHEMA)
    return df.drop("bucket")


def dormancy_alert_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    buckets: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every customer's dormancy status current in a table keyed by customer_id as
    orders arrive (late rows count as if they had arrived in date order). ``buckets``
    fixes the customer-hash bucket count of a new ``folder``; by default it is sized to
    the rows already in ``source``."""
    buckets = folder_buckets(spark, folder, buckets, lambda: source_rows(spark, source))
    stream = order_stream(spark, source, max_files_per_trigger)
    run_available(stream, _process(folder, buckets), f"{folder}/_checkpoint")
    return dormancy_statuses(spark, folder)


# Reference SQL (DuckDB dialect): the status table after every row has arrived.
DORMANCY_ALERT_STREAM_SQL = """
WITH c AS (
  SELECT customer_id, count(*) AS n, min(order_date) AS f, max(order_date) AS l,
         date_diff('day', min(order_date)::DATE, max(order_date)::DATE) AS span,
         date_diff('day', max(order_date)::DATE, (SELECT max(order_date) FROM purchase_orders)::DATE) AS d
  FROM (SELECT DISTINCT id, customer_id, order_date FROM purchase_orders)
  WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, n AS n_orders, f AS first_order_date, l AS last_order_date,
       CASE WHEN n > 1 THEN span / (n - 1) END::DOUBLE AS avg_days_between, d::BIGINT AS days_dormant,
       CASE WHEN n > 1 AND d * (n - 1) > 3 * span THEN 'High Risk / Churned'
            WHEN n > 1 AND 2 * d * (n - 1) > 3 * span THEN 'Warning Tier' ELSE 'Active' END AS account_status
FROM c
"""
