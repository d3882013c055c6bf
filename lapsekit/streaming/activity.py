"""Running daily order activity kept current as orders stream in, late rows included.

A batch counts anew the days that it has orders of, from the logged orders of those days: distinct
customers can't be added up. The table is partitioned by order month; the other days of a month are
copied, not counted again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.streaming.order_log import log_new_orders, order_stream, read_or_none, replace_buckets, run_available

RESULT_SCHEMA = "order_day date, orders long, customers long, freight double, order_month date"


def _process(folder: str):
    log, result = f"{folder}/order_log", f"{folder}/daily_activity"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day, month = F.to_date("order_date"), F.to_date(F.trunc("order_date", "month"))
        logged = log_new_orders(batch.select("id", "order_date", "customer_id", "shipping_fee"), log, batch_id)
        if logged is None:
            return
        days = [x[0] for x in logged.fresh.select(day).distinct().collect()]
        if not days:
            return
        # The plain years let the scan skip the others.
        orders = spark.read.parquet(log).where(F.col("order_year").isin({x.year for x in days}) & day.isin(days)).dropDuplicates(["id"])
        daily = orders.groupBy(month.alias("order_month"), day.alias("order_day")).agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("shipping_fee"), F.lit(0)).cast("double").alias("freight"),
        )
        counted = read_or_none(spark, result, RESULT_SCHEMA)
        if counted is not None:
            months = {x.replace(day=1) for x in days}
            others = counted.where(F.col("order_month").isin(months) & ~F.col("order_day").isin(days))
            daily = daily.unionByName(others)
        replace_buckets(daily, result, "order_month")

    return process


def daily_order_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The current daily activity table kept under ``folder``."""
    df = read_or_none(spark, f"{folder}/daily_activity", RESULT_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], RESULT_SCHEMA)
    return df.select("order_day", "orders", "customers", "freight")


def daily_order_activity_stream(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all orders available at ``source`` into per-day distinct orders, distinct
    customers and freight (once per order), then return the current table.

    Back-dated rows update days already written; replayed or repeated rows count once.
    Calling again with the same ``folder`` resumes from its checkpoint.
    """
    stream = order_stream(spark, source, max_files_per_trigger)
    run_available(stream, _process(folder), f"{folder}/_checkpoint")
    return daily_order_activity(spark, folder)


# Reference SQL (DuckDB dialect): the table after every row has arrived.
DAILY_ORDER_ACTIVITY_STREAM_SQL = """
SELECT order_date::DATE AS order_day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(shipping_fee), 0)::DOUBLE AS freight
FROM (SELECT DISTINCT id, order_date, customer_id, shipping_fee FROM purchase_orders)
GROUP BY 1
"""
