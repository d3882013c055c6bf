"""Per-customer order figures that each batch of orders adds to.

The table has one row per customer, in buckets by a hash of the customer. A batch is reduced to one row
per customer, added to the stored rows of the buckets it touches, and written in their place, so the
work follows the batch and the customers of those buckets, not their order history.

Adding twice would count twice. A batch that was tried before therefore derives its buckets from the
order log again, which gives the same figures however far the earlier attempt had come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.streaming.order_log import customer_bucket, log_new_orders, read_or_none, replace_buckets

SCHEMA = (
    "customer_id long, n_orders long, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
    "last_order_id long, bucket int"
)


def _totals(figures: DataFrame) -> DataFrame:
    """Add up rows of the same customer."""
    last = F.max(F.struct("last_order_date", "last_order_id")).alias("last")
    return (
        figures.groupBy("customer_id", "bucket")
        .agg(F.sum("n_orders").alias("n_orders"), F.min("first_order_date").alias("first_order_date"), last)
        .select("customer_id", "n_orders", "first_order_date", "last.last_order_date", "last.last_order_id", "bucket")
    )


def _figures(orders: DataFrame, buckets: int) -> DataFrame:
    return _totals(
        orders.select(
            "customer_id",
            F.lit(1).cast("long").alias("n_orders"),
            F.col("order_date").alias("first_order_date"),
            F.col("order_date").alias("last_order_date"),
            F.col("id").alias("last_order_id"),
            customer_bucket(buckets).alias("bucket"),
        )
    )


def add_orders(batch: DataFrame, batch_id: int, folder: str, buckets: int) -> list[int]:
    """Add the orders of ``batch`` to the figures under ``folder`` and return the buckets that changed.

    Repeated orders, within the batch or from earlier ones, count once; orders without a customer don't
    count. Adding the same batch again changes nothing.
    """
    spark = batch.sparkSession
    log, path = f"{folder}/order_log", f"{folder}/customer_figures"
    rows = batch.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "order_date")
    logged = log_new_orders(rows, log, batch_id)
    if logged is None:
        return []
    added = _figures(logged.fresh, buckets).persist()
    try:
        touched = [x["bucket"] for x in added.select("bucket").distinct().collect()]
        if logged.retried and touched:
            every = spark.read.parquet(log).where(customer_bucket(buckets).isin(touched)).dropDuplicates(["id"])
            replace_buckets(_figures(every, buckets), path, "bucket")
        elif touched:
            stored = customer_figures(spark, folder).where(F.col("bucket").isin(touched))
            replace_buckets(_totals(stored.unionByName(added)), path, "bucket")
    finally:
        added.unpersist()
    return touched


def customer_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of every customer with an order."""
    stored = read_or_none(spark, f"{folder}/customer_figures", SCHEMA)
    return stored if stored is not None else spark.createDataFrame([], SCHEMA)
