"""Follow-ups, substitutes and status changes, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapsekit import jobs
from lapsekit.plans import  lifecycle, product_churn, substitution
from tests.compare import duck


def _orders(spark, *rows):
    """Orders given as (id, customer, day)."""
    dated = [(i, customer, dt.datetime.fromisoformat(day)) for i, customer, day in rows]
    return spark.createDataFrame(dated, "id long, customer_id long, order_date timestamp_ntz")


def _lines(spark, *rows):
    """Lines given as (order, product, unit price), one unit each."""
    priced = [(order, product, Decimal(1), None if price is None else Decimal(str(price))) for order, product, price in rows]
    return spark.createDataFrame(priced, "order_id long, product_id long, quantity decimal(12,4), unit_price decimal(14,4)")


def _products(spark, *rows):
    return spark.createDataFrame(rows, "id long, category string, discontinued int")


def _rows(df, *columns):
    return {tuple(x) for x in df.select(*columns).collect()}


def test_what_follows_a_missing_product(spark):
    catalogue = _products(spark, (1, "Tea", 0), (2, " TEA", 0), (3, "Oil", 0), (4, None, 0), (5, None, 0))
    orders = _orders(
        spark,
        (1, 1, "2024-01-01"), (2, 1, "2024-03-31"),  # 90 days later: bought
        (3, 2, "2024-01-01"), (4, 2, "2024-03-31"),  # another tea
        (5, 3, "2024-01-01"), (6, 3, "2024-03-31"),  # only oil
        (7, 4, "2024-01-01"), (8, 4, "2024-04-01"),  # 91 days later: lost
        (9, 5, "2024-01-01"), (10, 5, "2024-01-01"),  # the same day doesn't count
        (11, 6, "2024-01-01"), (12, 6, "2024-01-02"),  # no category, so no alternative
        (13, 7, "2024-01-03"), (14, 7, "2024-01-05"),  # no 90 days to judge by
        (2, 1, "2024-03-31"),
    )
    lines = _lines(
        spark, (1, 1, 0), (1, 1, 0), (1, 1, 5), (2, 1, 5), (3, 1, 0), (4, 2, 5), (4, 1, 0), (5, 1, 0), (6, 3, 5), (6, 1, None), (7, 1, 0), (8, 1, 5),
        (9, 2, 0), (10, 2, 5), (11, 4, 0), (12, 5, 5), (13, 1, 0), (14, 1, 5), (13, 99, 0),
    )
    found = substitution.stockout_outcomes(orders, lines, catalogue)
    assert _rows(found, "category", "events", "same_product", "alternative", "other", "lost", "lost_pct") == {
        ("tea", 5, 1, 1, 1, 2, 40.0), (None, 1, 0, 0, 1, 0, 0.0)
    }


def test_replacements_share_most_buyers(spark):
    catalogue = _products(spark, (1, "Tea", 1), (2, "tea ", 0), (3, "Tea", 0), (4, "Tea", 0), (5, "Tea", 0), (6, "Oil", 0), (7, None, 1), (8, None, 0))
    buyers = {1: [0, 63, 64, -1, 10**12], 2: [64, -1], 3: [0, 63, -1], 4: [64, 10**12], 5: [5], 6: [0, 63, 64], 7: [0], 8: [0]}
    bought = [(k, customer) for k, customers in buyers.items() for customer in customers]
    orders = _orders(spark, *((i, customer, "2024-01-01") for i, (_, customer) in enumerate(bought) for _ in (1, 2)), (999, None, "2024-01-01"))
    lines = _lines(spark, *((i, product, None) for i, (product, _) in enumerate(bought) for _ in (1, 2)), (999, 5, 1), (999, 1, 1))
    found = substitution.discontinued_product_replacements(orders, lines, catalogue)
    assert _rows(found, "product_id", "position", "replacement_id", "shared_buyers", "shared_pct") == {
        (1, 1, 3, 3, 60.0), (1, 2, 2, 2, 40.0), (1, 3, 4, 2, 40.0)
    }


def test_status_at_the_end_of_each_month(spark):
    # A mean gap of 20 days: more than 30 days of silence warn, more than 60 alarm. The month of the last order is not over.
    orders = _orders(spark, (1, 1, "2024-01-01 23:00"), (2, 1, "2024-01-21 01:00"), (3, 1, "2024-05-31"), (4, 2, "2024-02-29"), (5, None, "2024-06-29"), (2, 1, "2024-01-21 01:00"))
    found = lifecycle.dormancy_status_transitions(orders)
    active, warned, lapsed = lifecycle.STATUSES
    days = [dt.date(2024, i, 1) for i in range(1, 6)]
    assert _rows(found, "month", "from_status", "to_status", "customers") == {
        (days[0], None, active, 1), (days[1], active, warned, 1), (days[1], None, active, 1), (days[2], warned, lapsed, 1), (days[2], active, active, 1),
        (days[3], lapsed, lapsed, 1), (days[3], active, active, 1), (days[4], lapsed, active, 1), (days[4], active, active, 1),
    }


def test_prices_against_the_last_purchase(spark):
    catalogue = _products(spark, (1, "Tea", 0))
    orders = _orders(spark, (1, 1, "2024-01-01 10:00"), (2, 1, "2024-01-01 10:00"), (3, 1, "2024-01-01 12:00"), (4, 1, "2024-01-09"), (5, None, "2024-05-01"))
    lines = _lines(spark, (1, 1, 5), (1, 1, 4), (2, 1, 5), (2, 1, 0), (3, 1, None), (4, 1, 6), (4, 1, 6), (4, 9, 6))
    found = product_churn.price_rise_churn(orders, lines, catalogue)
    assert _rows(found, "category", "price_change", "repurchases", "lost", "lost_pct") == {("tea", "same", 1, 0, 0.0), ("tea", "higher", 1, 1, 100.0)}


def test_one_employees_worklist_is_read_alone_and_replaced(spark, data_dir, scratch):
    for dataset in ("sf0.01", "sf0.001"):
        found = jobs.retention_worklist(spark, f"{data_dir}/{dataset}", scratch)
        assert found.where("priority = 1").count() == found.select("employee_id").distinct().count()
    someone = found.where("employee_id is not null").first()["employee_id"]
    files = found.where(F.col("employee_id") == someone).select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all(f"employee_id={someone}/" in x["f"] for x in files)
    assert spark.read.parquet(scratch).count() == found.count()


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_buyers_of_any_period(spark, data_dir, dataset, scratch):
    folder = f"{data_dir}/{dataset}"
    exact = duck(
        """WITH b AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m, customer_id FROM purchase_orders WHERE customer_id IS NOT NULL),
           m AS (SELECT DISTINCT m FROM b)
           SELECT x.m AS a, y.m AS z, (SELECT count(DISTINCT customer_id) FROM b WHERE b.m BETWEEN x.m AND y.m) AS n FROM m x JOIN m y ON x.m <= y.m""",
        folder,
    )  # every period, counted one by one
    expected = {(a.date(), z.date()): n for a, z, n in exact.itertuples(index=False)}
    found = {(x["first_month"], x["last_month"]): x["buyers_estimate"] for x in jobs.buyers_over_any_period(spark, folder, scratch).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= (5 if n < 100 else n / 20) for k, n in expected.items())
