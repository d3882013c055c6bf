"""A stored per-account order profile, merged batch by batch.

A batch's lines are totalled per order and matched with the batch's own orders first. The
result is stored under the batch's id, lines without an order apart from the rest: they may
belong to an order of an earlier batch, or wait for one that has yet to arrive.

What a batch adds is then summed per customer and added to the stored profile, in buckets by
a hash of the customer, so the work follows the batch and not the history. Earlier orders
are only read to recognise repeats (those between the batch's own days) and to place lines
that came without their order.

Adding twice would count twice. A batch that was tried before therefore derives the buckets
it touches from all stored orders and lines, which gives the same profile however far the
earlier attempt had come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import amount
from lapsekit.streaming.order_log import customer_bucket, folder_buckets, read_or_none, replace_buckets

# Amounts stay decimal in the stored tables, so that adding them batch by batch is exact.
PROFILE_SCHEMA = (
    "customer_id long, n_orders long, n_lines long, first_order_date timestamp_ntz, "
    "last_order_date timestamp_ntz, spent decimal(38,8), bucket int"
)
# The day repeats order_date, as Parquet files can be skipped by a date but not by a timestamp without zone.
ARRIVED_SCHEMA = "id long, customer_id long, order_date timestamp_ntz, order_day date, n_lines long, spent decimal(38,8)"

EVERY_BATCH = "*"


def _new_orders(orders: DataFrame, arrived: str, batch_id: int) -> DataFrame:
    """The batch's orders, each once, without those that another batch brought.

    Copies of an order share its date, so only orders between the batch's own days are compared.
    """
    rows = orders.groupBy("id").agg(F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"))
    seen = read_or_none(orders.sparkSession, arrived, f"{ARRIVED_SCHEMA}, batch_id long, has_order boolean")
    if seen is None:
        return rows
    first, last = orders.agg(F.min("order_date").cast("date"), F.max("order_date").cast("date")).first()
    same_days = F.col("order_day").between(F.lit(first), F.lit(last)) | F.col("order_day").isNull()
    others = seen.where(F.col("has_order") & (F.col("batch_id") != batch_id) & same_days)
    return rows.join(others.select("id"), "id", "left_anti")


def _store_batch(orders: DataFrame, lines: DataFrame, arrived: str, batch_id: int) -> None:
    """Store the batch's new orders with the totals of their lines, and the totals of its other lines."""
    new = _new_orders(orders, arrived, batch_id).withColumn("has_order", F.lit(True))
    totals = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(amount()).cast("decimal(38,8)").alias("spent")
    )
    rows = new.join(totals, F.col("id") == F.col("order_id"), "full_outer").select(
        F.coalesce("id", "order_id").alias("id"),
        "customer_id",
        "order_date",
        F.col("order_date").cast("date").alias("order_day"),
        "n_lines",
        "spent",
        F.coalesce("has_order", F.lit(False)).alias("has_order"),
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("has_order").parquet(
        f"{arrived}/batch_id={batch_id}"
    )


def _totals(figures: DataFrame) -> DataFrame:
    """Add up rows of the same customer."""
    return figures.groupBy("customer_id", "bucket").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("spent").alias("spent"),
    )


def _added_by(spark: SparkSession, arrived: str, batch: int | str, buckets: int) -> DataFrame:
    """What a stored batch, or ``EVERY_BATCH``, adds to the profile: rows to be totalled by customer."""

    def stored(which: int | str, has_order: bool) -> DataFrame | None:
        # Each kind is read from its own folders, so that Spark knows how few lines lack an order.
        return read_or_none(spark, f"{arrived}/batch_id={which}/has_order={str(has_order).lower()}", ARRIVED_SCHEMA)

    def figures(rows: DataFrame, n_orders: int) -> DataFrame:
        return rows.where(F.col("customer_id").isNotNull()).select(
            "customer_id",
            customer_bucket(buckets).alias("bucket"),
            F.lit(n_orders).cast("long").alias("n_orders"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.col("order_date").alias("first_order_date"),
            F.col("order_date").alias("last_order_date"),
            "spent",
        )

    own = stored(batch, True)
    parts = [figures(own, 1)] if own is not None else []
    # Lines of this batch with orders of any, and lines of any batch with orders of this one.
    for lines_of, orders_of in {(batch, EVERY_BATCH), (EVERY_BATCH, batch)}:
        lines, orders = stored(lines_of, False), stored(orders_of, True)
        if lines is not None and orders is not None:
            placed = lines.select("id", "n_lines", "spent").join(orders.select("id", "customer_id", "order_date"), "id")
            parts.append(figures(placed, 0))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], PROFILE_SCHEMA)


def _tried_before(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether a merge of this batch was begun before; notes that one is begun now."""
    path = f"{folder}/_begun/{batch_id}"
    if read_or_none(spark, path) is not None:
        return True
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(path)
    return False


def merge_profile_batch(
    folder: str,
    batch_id: int,
    orders: DataFrame,
    lines: DataFrame,
    buckets: int | None = None,
) -> None:
    """Merge one batch of ``purchase_orders`` and ``order_lines`` rows into the profile
    stored under ``folder``. Merging the same ``batch_id`` again changes nothing.

    ``buckets`` fixes the customer-hash bucket count when ``folder`` is new (size it to
    the orders the profile will hold); by default it is sized to this first batch."""
    spark, batch_id = orders.sparkSession, int(batch_id)
    buckets = folder_buckets(spark, folder, buckets, orders.count)
    arrived, profile = f"{folder}/arrived", f"{folder}/profile"
    again = _tried_before(spark, folder, batch_id)
    _store_batch(orders, lines, arrived, batch_id)
    added = _totals(_added_by(spark, arrived, batch_id, buckets)).persist()
    try:
        changed = added.select("bucket")
        if again:  # an order that counted in the earlier attempt may have come with another batch since
            changed = changed.union(orders.where(F.col("customer_id").isNotNull()).select(customer_bucket(buckets)))
        touched = [x["bucket"] for x in changed.distinct().collect()]
        if not touched:
            return
        if again:
            rows = _added_by(spark, arrived, EVERY_BATCH, buckets)
        else:
            stored = read_or_none(spark, profile, PROFILE_SCHEMA)
            rows = added if stored is None else stored.unionByName(added)
        replace_buckets(_totals(rows.where(F.col("bucket").isin(touched))), profile, "bucket")
    finally:
        added.unpersist()


def current_profile(spark: SparkSession, folder: str, accounts: DataFrame) -> DataFrame:
    """The merged profile for every account (accounts without orders get zeros); orders
    of customers that match no account are left out."""
    stored = read_or_none(spark, f"{folder}/profile", PROFILE_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], PROFILE_SCHEMA)
    return accounts.select(F.col("id").alias("customer_id")).join(stored.drop("bucket"), "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("spent"),
    )
