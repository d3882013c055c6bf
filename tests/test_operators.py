"""Shared operators against brute-force versions on small inputs the tests build."""

import calendar
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pyspark.sql.functions as F

from lapsekit.functions import age_day_field, calendar_days, pct, ratio_round, whole_days
from lapsekit.operators.orders import months_before


def _skewed(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one value, some values are NULL.
        v = 7 if i % 3 == 0 else (None if i % 97 == 0 else rnd.randint(0, 200))
        rows.append((i, v, float(rnd.random())))
    return spark.createDataFrame(rows, "id long, v long, x double")


def test_rounding_is_exact_half_away_from_zero(spark):
    rnd = random.Random(2)
    pairs = [(rnd.randint(-5000, 5000), rnd.randint(1, 400)) for _ in range(2000)]
    pairs += [(1, 8), (-1, 8), (5, 1000), (3, 2), (-3, 2), (0, 5), (7, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", ratio_round("n", "d", 2).alias("r"), pct(F.abs("n"), "d").alias("p")).collect()
    for r in rows:
        if r.d == 0:
            assert r.r is None and r.p is None
            continue
        exact = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(r.r)) == exact, (r.n, r.d, r.r)
        exact_pct = (Decimal(abs(r.n)) * 100 / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(r.p)) == exact_pct


def _age_day(hi, lo):
    d = hi.day - lo.day - (1 if hi.time() < lo.time() else 0)
    if d < 0:
        d += calendar.monthrange(lo.year, lo.month)[1]
    return d


def test_day_counts_and_age_day_field(spark):
    rnd = random.Random(4)
    base = dt.datetime(2019, 1, 1)
    pairs = []
    for _ in range(1500):
        lo = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 2000))
        hi = lo + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 800))
        pairs.append((hi, lo))
    pairs += [
        (dt.datetime(2021, 3, 1, 0, 0), dt.datetime(2020, 3, 1, 0, 0)),  # exactly a year: day field 0
        (dt.datetime(2020, 1, 2, 0, 1), dt.datetime(2020, 1, 1, 23, 59)),  # 1 calendar day, 0 whole days
        (dt.datetime(2020, 3, 1, 9, 0), dt.datetime(2020, 1, 31, 10, 0)),
    ]
    df = spark.createDataFrame(pairs, "hi timestamp_ntz, lo timestamp_ntz")
    rows = df.select(
        "hi",
        "lo",
        age_day_field("hi", "lo").alias("age_day"),
        calendar_days("hi", "lo").alias("cal"),
        whole_days("hi", "lo").alias("whole"),
    ).collect()
    for r in rows:
        assert r.age_day == _age_day(r.hi, r.lo), (r.hi, r.lo)
        assert r.cal == (r.hi.date() - r.lo.date()).days
        assert r.whole == (r.hi - r.lo) // dt.timedelta(days=1)
    assert rows[-3].age_day == 0 and rows[-2].cal == 1 and rows[-2].whole == 0


def test_months_before_clamps_to_month_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 8, 31, 10, 0),), (dt.datetime(2021, 3, 31, 23, 59),), (dt.datetime(2021, 7, 15, 1, 2),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(months_before(F.col("t"), 6)).collect()]
    assert got == [dt.datetime(2020, 2, 29, 10, 0), dt.datetime(2020, 9, 30, 23, 59), dt.datetime(2021, 1, 15, 1, 2)]
