"""What customers do when a product is missing, and what could take a product's place.

Follow-ups within some days of an event need no join of events with later orders: purchases are
first reduced to one row per customer and day, and a window over the following days then tells
each event what was bought in them. The largest account thus brings a window at most one row per
day, however much it orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import amount, pct, plain_name
from lapsekit.operators.orders import anchor, distinct_orders


def _product_days(purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, known product and day: whether it was bought, and the orders with a line of amount 0 for it."""
    orders = distinct_orders(
        purchase_orders.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "order_date")
    ).select("id", "customer_id", F.unix_date(F.to_date("order_date")).alias("day"))
    catalogue = products.select(F.col("id").alias("product_id"), plain_name("category").alias("category"))
    lines = order_lines.select("order_id", "product_id", amount().alias("amount"))
    per_order = (
        lines.join(orders, F.col("order_id") == F.col("id"), "inner")
        .join(catalogue, "product_id", "inner")
        .groupBy("order_id", "customer_id", "product_id", "category", "day")
        .agg(F.bool_or(F.col("amount") != 0).alias("bought"), F.bool_or(F.col("amount") == 0).alias("missing"))
    )
    return per_order.groupBy("customer_id", "product_id", "category", "day").agg(
        F.coalesce(F.bool_or("bought"), F.lit(False)).alias("bought"), F.count_if("missing").alias("events")
    )


def stockout_outcomes(
    purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame, days: int = 90
) -> DataFrame:
    """What customers did in the ``days`` after a product was unavailable (a line of amount 0), per category.

    An event is an order and a known product; it counts once, under the first that holds: the product
    was bought later (``same_product``), another product of its category was (``alternative``), there was
    any later order (``other``), none (``lost``). Events without ``days`` of history after them are left
    out. Products without a category form one group and have no alternatives.
    """
    per_day = _product_days(purchase_orders, order_lines, products)
    product_id = F.when(F.col("bought"), F.col("product_id"))

    def later(*keys: str):
        return Window.partitionBy(*keys).orderBy("day").rangeBetween(1, days)

    followed = per_day.withColumn("same", F.bool_or("bought").over(later("customer_id", "product_id")))
    # Another product was bought if the smallest or the largest product id of those days is another one.
    alternatives = (
        per_day.where(F.col("category").isNotNull())
        .groupBy("customer_id", "category", "day")
        .agg(F.min(product_id).alias("least"), F.max(product_id).alias("most"))
        .withColumn("least", F.min("least").over(later("customer_id", "category")))
        .withColumn("most", F.max("most").over(later("customer_id", "category")))
    )
    order_day = F.unix_date(F.to_date("order_date"))
    returns = (
        purchase_orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", order_day.alias("day"))
        .distinct()
        .withColumn("next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    )
    latest = F.unix_date(F.to_date(anchor(purchase_orders)))
    outcome = (
        F.when(F.col("same"), "same_product")
        .when((F.col("least") != F.col("product_id")) | (F.col("most") != F.col("product_id")), "alternative")
        .when(F.col("next_day") <= F.col("day") + days, "other")
        .otherwise("lost")
    )
    events = (
        followed.where((F.col("events") > 0) & (F.col("day") <= latest - days))
        .join(alternatives, ["customer_id", "category", "day"], "left")
        .join(returns, ["customer_id", "day"], "left")
        .select("category", "events", outcome.alias("outcome"))
    )

    def total(name: str):
        return F.sum(F.when(F.col("outcome") == name, F.col("events")).otherwise(0)).alias(name)

    outcomes = ("same_product", "alternative", "other", "lost")
    return (
        events.groupBy("category")
        .agg(F.sum("events").alias("events"), *map(total, outcomes))
        .withColumn("lost_pct", pct("lost", "events"))
    )


def discontinued_product_replacements(
    purchase_orders: DataFrame, order_lines: DataFrame, products: DataFrame, most: int = 3
) -> DataFrame:
    """For each discontinued product, the available products of its category that most of its buyers know.

    The buyers of a product form a bitmap, cut into words of 64 customers. Two products share the buyers
    whose bits both have set, so customers are compared 64 at a time, and one who buys everything adds a
    bit per product instead of a row per pair of products.
    """
    orders = purchase_orders.where(F.col("customer_id").isNotNull()).select("id", "customer_id")
    bit = F.expr("shiftleft(1L, cast(customer_id & 63 AS int))")
    buyers = (  # copies of orders and lines set the same bit again
        order_lines.select("order_id", "product_id")
        .join(orders, F.col("order_id") == F.col("id"), "inner")
        .groupBy("product_id", F.shiftright("customer_id", 6).alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    catalogue = products.select(F.col("id").alias("product_id"), plain_name("category").alias("category"), "discontinued")
    known = buyers.join(catalogue, "product_id", "inner")
    gone = known.where(F.col("discontinued") == 1)
    available = known.where(F.col("discontinued") == 0).select(
        F.col("product_id").alias("replacement_id"), "category", "word", F.col("bits").alias("other_bits")
    )
    shared = (
        gone.join(available, ["category", "word"], "inner")
        .groupBy("product_id", "replacement_id")
        .agg(F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))).alias("shared_buyers"))
        .where(F.col("shared_buyers") > 0)
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "replacement_id")
    totals = gone.groupBy("product_id").agg(F.sum(F.bit_count("bits")).alias("buyers"))
    return (
        shared.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= most)
        .join(totals, "product_id", "inner")
        .select("product_id", "position", "replacement_id", "shared_buyers", pct("shared_buyers", "buyers").alias("shared_pct"))
    )


# Reference SQL (DuckDB dialect), which compares every event with every later order.

_ANCHOR = "(SELECT max(order_date) FROM purchase_orders)"
_CATALOGUE = "(SELECT id, discontinued, lower(regexp_replace(category, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS category FROM products)"

STOCKOUT_OUTCOMES_SQL = f"""
WITH o AS (SELECT DISTINCT id, customer_id, order_date::DATE AS day FROM purchase_orders WHERE customer_id IS NOT NULL),
l AS (
  SELECT o.id, o.customer_id, o.day, p.id AS product_id, p.category, l.quantity * l.unit_price AS amount
  FROM order_lines l JOIN o ON o.id = l.order_id JOIN {_CATALOGUE} p ON p.id = l.product_id),
e AS (SELECT DISTINCT id, customer_id, day, product_id, category FROM l
      WHERE amount = 0 AND day <= {_ANCHOR}::DATE - 90),
b AS (SELECT DISTINCT customer_id, day, product_id, category FROM l WHERE amount <> 0),
j AS (
  SELECT e.id, e.product_id, e.category,
         CASE WHEN bool_or(b.product_id = e.product_id) THEN 'same_product'
              WHEN bool_or(b.category = e.category) THEN 'alternative' END AS bought
  FROM e LEFT JOIN b ON b.customer_id = e.customer_id AND b.day BETWEEN e.day + 1 AND e.day + 90 GROUP BY ALL),
r AS (SELECT DISTINCT e.id FROM e JOIN o ON o.customer_id = e.customer_id AND o.day BETWEEN e.day + 1 AND e.day + 90),
c AS (SELECT category, coalesce(bought, CASE WHEN id IN (SELECT id FROM r) THEN 'other' ELSE 'lost' END) AS outcome FROM j)
SELECT category, count(*) AS events, count(*) FILTER (WHERE outcome = 'same_product') AS same_product,
       count(*) FILTER (WHERE outcome = 'alternative') AS alternative, count(*) FILTER (WHERE outcome = 'other') AS other,
       count(*) FILTER (WHERE outcome = 'lost') AS lost,
       ((20000 * count(*) FILTER (WHERE outcome = 'lost') + count(*)) // (2 * count(*))) / 100.0 AS lost_pct
FROM c GROUP BY category
"""

DISCONTINUED_PRODUCT_REPLACEMENTS_SQL = f"""
WITH b AS (SELECT DISTINCT l.product_id, o.customer_id FROM order_lines l JOIN purchase_orders o ON o.id = l.order_id
           WHERE o.customer_id IS NOT NULL),
s AS (
  SELECT d.id AS product_id, a.id AS replacement_id, count(*) AS shared_buyers,
         (SELECT count(*) FROM b WHERE b.product_id = d.id) AS buyers
  FROM {_CATALOGUE} d JOIN {_CATALOGUE} a ON a.category = d.category AND d.discontinued = 1 AND a.discontinued = 0
  JOIN b x ON x.product_id = d.id JOIN b y ON y.product_id = a.id AND y.customer_id = x.customer_id GROUP BY d.id, a.id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, replacement_id) AS position,
       replacement_id, shared_buyers, ((20000 * shared_buyers + buyers) // (2 * buyers)) / 100.0 AS shared_pct
FROM s QUALIFY position <= 3
"""
