"""Sketches, clusters and the churn model, checked against their stated guarantees."""

import math

import numpy as np
import pyspark.sql.functions as F
import pytest

from lapsekit import jobs
from tests.compare import duck


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_buyers_estimate_within_tolerance(spark, folder):
    got = {(r.month, r.category): r.buyers_estimate for r in jobs.approx_distinct_buyers_monthly(spark, folder).collect()}
    exact = duck(
        """
        SELECT date_trunc('month', o.order_date)::DATE AS month, p.category, count(DISTINCT o.customer_id) AS n
        FROM order_lines l JOIN purchase_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
        WHERE o.customer_id IS NOT NULL GROUP BY 1, 2
        """,
        folder,
    )
    want = {(r.month.date(), None if r.category is None else r.category): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for key, n in want.items():
        tol = 5 if n < 100 else 0.05 * n
        assert abs(got[key] - n) <= tol, key


def test_percentiles_are_values_near_the_exact_rank(spark, folder):
    got = {r.country_region: r for r in jobs.order_value_percentiles(spark, folder).collect()}
    values = duck(
        """
        SELECT a.country_region, coalesce(sum(l.quantity * l.unit_price), 0)::DOUBLE AS v
        FROM (SELECT DISTINCT id, customer_id FROM purchase_orders) o
        JOIN order_lines l ON l.order_id = o.id JOIN accounts a ON a.id = o.customer_id
        GROUP BY o.id, a.country_region
        """,
        folder,
    )
    for country, grp in values.groupby("country_region", dropna=False):
        key = None if (isinstance(country, float) and math.isnan(country)) else country
        v = np.sort(grp["v"].to_numpy())
        n = len(v)
        row = got[key]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = np.nonzero(np.isclose(v, est, rtol=0, atol=1e-6))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= slack, (key, q)


def test_kmeans_is_a_fixed_point(spark, folder):
    rows = jobs.customer_segments_kmeans(spark, folder).collect()
    feats = duck(
        """
        WITH o AS (SELECT DISTINCT id, customer_id, order_date FROM purchase_orders WHERE customer_id IS NOT NULL),
        v AS (SELECT order_id, sum(quantity * unit_price) AS amt FROM order_lines GROUP BY order_id),
        c AS (SELECT o.customer_id,
                     date_diff('day', max(o.order_date)::DATE, (SELECT max(order_date) FROM purchase_orders)::DATE) AS r,
                     count(*) AS f, coalesce(sum(v.amt), 0) AS m
              FROM o LEFT JOIN v ON v.order_id = o.id GROUP BY o.customer_id)
        SELECT customer_id, ln(1 + r) AS r, ln(1 + f) AS f, ln(1 + m::DOUBLE) AS m FROM c
        """,
        folder,
    ).set_index("customer_id")
    x = feats[["r", "f", "m"]].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    index = {cid: i for i, cid in enumerate(feats.index)}
    assert len(rows) == len(index)
    labels = np.array([0] * len(rows))
    centres = {}
    for r in rows:
        labels[index[r.customer_id]] = r.cluster
        centres[r.cluster] = np.array([r.c_recency, r.c_frequency, r.c_monetary])
    assert sorted(centres) == [0, 1, 2, 3]
    assert [centres[k][2] for k in range(4)] == sorted(centres[k][2] for k in range(4))
    c = np.stack([centres[k] for k in range(4)])
    for k in range(4):
        members = z[labels == k]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c[k], atol=1e-6)
    d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-6)


def test_churn_model_scores_every_ordering_account(spark, folder):
    df = jobs.churn_propensity_model(spark, folder)
    rows = df.collect()
    ordering = duck(
        "SELECT count(DISTINCT o.customer_id) AS n FROM purchase_orders o JOIN accounts a ON a.id = o.customer_id",
        folder,
    )["n"][0]
    assert len(rows) == ordering
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    # Held-out customers are ranked far better than chance.
    assert rows[0].holdout_auc > 0.7


def test_top_products_meet_the_error_bound(spark, folder):
    rows = jobs.approx_top_products(spark, folder).collect()
    exact = duck(
        "SELECT product_id, count(*) AS n FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY n DESC",
        folder,
    )
    total = exact["n"].sum()
    counts = dict(zip(exact["product_id"], exact["n"]))
    assert len(rows) == min(20, len(counts))
    for r in rows:
        assert abs(r.lines_estimate - counts[r.product_id]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    returned = {r.product_id for r in rows}
    for pid, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert pid in returned
