"""A hand-sized database whose expected results were worked out by hand.

It exercises what generated data rarely hits: NULL fees and categories, orders just
before and after midnight, the six-month cut-off clamped to 29 February, repeated lines,
orders without lines and accounts without orders.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from lapsekit import jobs
from lapsekit.sources.tables import SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


ACCOUNTS = [
    (1, "Alpha", "Seattle", "WA", "USA"),
    (2, "Beta", "Seattle", "WA", "USA"),
    (3, "Gamma", "Boise", "ID", "USA"),
    (4, "Delta", "Boise", "ID", "USA"),
    (5, "Epsilon", None, None, "USA"),
]
PRODUCTS = [
    (10, "Tea", "Beverages", 0, D("1")),
    (11, "Cheese", "Dairy", 1, D("1")),
    (12, "Mystery", None, 0, D("1")),
]
# id, customer, employee, ordered, required, shipped, status, fee, taxes, ship city, ship country
ORDERS = [
    (100, 1, 1, ts("2020-01-01 23:59"), None, ts("2020-01-03 00:00"), 3, D(10), D(1), "Seattle", "USA"),
    (101, 1, 1, ts("2020-01-11 00:01"), None, ts("2020-01-12 00:00"), 2, D(20), D(0), "Seattle", "USA"),
    (102, 2, 2, ts("2020-02-29 09:00"), None, None, 0, D(0), D(0), "Seattle", "USA"),
    (103, 2, 2, ts("2020-02-29 10:00"), None, ts("2020-03-01 00:00"), 2, D(5), D(0), "Seattle", "USA"),
    (104, 2, 2, ts("2020-08-31 10:00"), None, None, 0, D(0), D(0), "Seattle", "USA"),
    (105, 3, 3, ts("2020-06-01 00:00"), None, None, 1, D(4), D(0), "Boise", "USA"),
    (106, 4, 3, ts("2020-07-01 00:00"), None, None, 0, None, None, "Boise", "USA"),
]
# order, product, quantity, unit price, discount, copies
LINES = [
    (100, 10, "10", "50", "0", 1),
    (100, 11, "5", "60", "0.1", 1),
    (101, 12, "2", "100", "0", 1),
    (103, 10, "100", "50", "0", 1),
    (103, 10, "1", "0", "0", 1),
    (104, 10, "1", "0.25", "0", 4),
    (105, 10, "1", "250", "0", 3),
    (105, 10, "1", "249.50", "0", 1),
]
STATUSES = [(0, "New"), (1, "Invoiced"), (2, "Shipped"), (3, "Closed")]
EMPLOYEES = [(1, "Ann North", "North"), (2, "Bo South", "South"), (3, "Cy West", None)]


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture-db"))
    lines = [
        (o, p, D(q), D(u), D(d)) for (o, p, q, u, d, copies) in LINES for _ in range(copies)
    ]
    tables = {
        "accounts": ACCOUNTS,
        "products": PRODUCTS,
        "purchase_orders": ORDERS,
        "order_lines": lines,
        "order_statuses": STATUSES,
        "employees": EMPLOYEES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(spark, db, job, key="customer_id"):
    rows = job(spark, db).collect()
    return {r[key]: r.asDict() for r in rows}


def test_avg_order_gap(spark, db):
    r = result(spark, db, jobs.avg_order_gap)
    assert {k: v["average_time_gap"] for k, v in r.items()} == {1: 10.0, 2: 92.0, 3: None, 4: None}


def test_buyer_segment_gaps_pools_gaps(spark, db):
    r = result(spark, db, jobs.buyer_segment_gaps, "segment")
    assert {k: v["avg_time_gap"] for k, v in r.items()} == {"Frequent Buyer": 10.0, "Infrequent Buyer": 92.0}


def test_order_value_by_churn_weights_by_orders(spark, db):
    r = result(spark, db, jobs.order_value_by_churn, "churn_status")
    assert list(r) == ["non-churning"]
    assert r["non-churning"]["avg_order_value"] == pytest.approx(18002.5 / 6)


def test_order_value_distribution(spark, db):
    r = result(spark, db, jobs.order_value_distribution, "order_value_category")
    assert {k: v["customer_count"] for k, v in r.items()} == {
        "Low order value": 2,
        "high order value": 1,
        "Null order value": 2,
    }


def test_recent_counts_use_clamped_cutoff(spark, db):
    r = result(spark, db, jobs.recent_order_counts)
    assert {k: v["total_orders_last_6_months"] for k, v in r.items()} == {2: 2, 3: 1, 4: 1}
    below = result(spark, db, jobs.below_avg_frequency)
    assert set(below) == {3, 4}


def test_lifetime_value_both_grains(spark, db):
    line = result(spark, db, jobs.customer_lifetime_value)
    assert {k: v["cltv"] for k, v in line.items()} == {1: 928.0, 2: 4991.0, 3: 983.5}
    order = result(spark, db, jobs.customer_lifetime_value_order_grain)
    assert {k: v["cltv"] for k, v in order.items()} == {1: 939.0, 2: 4996.0, 3: 995.5}


def test_risk_category_holes(spark, db):
    r = result(spark, db, jobs.customer_risk_category)
    assert {k: (v["total_orders"], v["risk_category"]) for k, v in r.items()} == {
        1: (3, "High Risk"),
        2: (7, "Low Risk"),
        3: (4, "High Risk"),
        4: (1, "High Risk"),
        5: (0, "High Risk"),
    }
    assert r[4]["total_spent"] is None


def test_selections_and_tiers(spark, db):
    for job in (jobs.campaign_targets, jobs.loyalty_candidates, jobs.high_activity_customers):
        r = result(spark, db, job)
        assert {k: (v["total_orders"], v["total_spent"]) for k, v in r.items()} == {2: (7, 5001.0)}
    two = result(spark, db, jobs.loyalty_two_tier)
    assert {k: v["loyalty_tier"] for k, v in two.items()} == {1: "Silver", 2: "Gold", 3: "Silver", 4: "Silver", 5: "Silver"}
    assert two[4]["total_spent"] == 0.0 and two[5]["total_spent"] == 0.0
    three = result(spark, db, jobs.loyalty_three_tier)
    assert {k: v["loyalty_tier"] for k, v in three.items()} == {1: "Copper", 2: "Gold", 3: "Copper", 4: "Copper", 5: "Copper"}


def test_scorecard_weights_fees_by_lines(spark, db):
    r = result(spark, db, jobs.customer_scorecard)
    got = {k: (v["avg_shipping_fee"], v["avg_taxes"], v["total_orders"], v["loyalty_tier"]) for k, v in r.items()}
    assert got == {
        1: (13.33, 0.67, 2, "Silver"),
        2: (1.43, 0.0, 3, "Silver"),
        3: (4.0, 0.0, 1, "Silver"),
        4: (0.0, 0.0, 1, "Silver"),
        5: (0.0, 0.0, 0, "Silver"),
    }


def test_orders_by_status_and_overall_rate(spark, db):
    r = result(spark, db, jobs.orders_by_status, "status_name")
    assert {k: v["total_orders"] for k, v in r.items()} == {"New": 3, "Shipped": 2, "Invoiced": 1, "Closed": 1}
    (row,) = jobs.overall_churn_rate(spark, db).collect()
    assert (row.total_customers, row.churned_customers, row.churn_rate) == (5, 1, 20.0)


def test_dormancy_literal_uses_day_field_and_whole_days(spark, db):
    r = result(spark, db, jobs.dormancy_status_literal)
    got = {k: (v["avg_days_between"], v["days_dormant"], v["account_status"]) for k, v in r.items()}
    assert got == {
        1: (9.0, 20, "Warning Tier"),
        2: (92.0, 0, "Active"),
        3: (None, 30, "Active"),
        4: (None, 30, "Active"),
    }


def test_dormancy_status_uses_calendar_days(spark, db):
    r = result(spark, db, jobs.dormancy_status)
    got = {k: (v["avg_days_between"], v["days_dormant"], v["account_status"]) for k, v in r.items()}
    assert got == {
        1: (10.0, 233, "High Risk / Churned"),
        2: (92.0, 0, "Active"),
        3: (None, 91, "Active"),
        4: (None, 61, "Active"),
    }
    alerts = result(spark, db, jobs.dormancy_alert)
    assert set(alerts) == {1}


def test_churn_only_categories(spark, db):
    rows = [tuple(r) for r in jobs.churn_only_categories(spark, db).collect()]
    assert rows == [(1, "Alpha", "Dairy", "Active")]


def test_category_counts_by_churn(spark, db):
    r = result(spark, db, jobs.category_counts_by_churn, "category")
    assert {k: (v["churned_count"], v["active_count"]) for k, v in r.items()} == {
        "Beverages": (1, 10),
        "Dairy": (1, 0),
        None: (1, 0),
    }


def test_churn_rate_by_location(spark, db):
    rows = jobs.churn_rate_by_location(spark, db).collect()
    got = {r.city: (r.churned_count, r.active_count, r.churn_rate) for r in rows}
    assert got == {"Seattle": (2, 0, 100.0), "Boise": (0, 2, 0.0), None: (0, 1, 0.0)}


def test_purchases_by_location(spark, db):
    rows = jobs.purchases_by_location(spark, db).collect()
    got = {r.city: (r.total_orders, r.total_quantity, r.total_revenue) for r in rows}
    assert got == {"Seattle": (9, 122.0, 6001.0), "Boise": (4, 4.0, 999.5)}


def test_product_purchases_and_pain_points(spark, db):
    rows = jobs.customer_product_purchases(spark, db).collect()
    got = {(r.customer_id, r.product_name): r.purchases for r in rows}
    assert got == {(2, "Tea"): 6, (3, "Tea"): 4, (1, "Tea"): 1, (1, "Cheese"): 1, (1, "Mystery"): 1}
    pains = jobs.purchase_pain_points(spark, db).collect()
    labels = sorted((r.purchase_category, r.reason_for_change) for r in pains)
    assert labels == [
        ("Discontinued product", "Discontinued Product"),
        ("High value", "Quality Issue"),
        ("High value", "Quality Issue"),
        ("High value", "Quality Issue"),
        ("Product Unavailable", "product Unavailable"),
    ]


def test_category_sales_over_shipped_orders(spark, db):
    r = result(spark, db, jobs.category_sales, "category")
    assert {k: v["total_sales"] for k, v in r.items()} == {None: 200.0, "Beverages": 5000.0}


def test_territory_of_latest_order(spark, db):
    r = result(spark, db, jobs.territory_churn, "territory")
    assert {k: v["customers"] for k, v in r.items()} == {"North": 1, "South": 1, None: 2}
