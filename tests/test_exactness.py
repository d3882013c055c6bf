"""Results that must not depend on how many rows there are or on how wide a decimal is."""

import datetime as dt
from decimal import Decimal

import pyspark.sql.functions as F
import pytest
from lapsekit.functions import difference_round2, mean_round2


def test_amounts_are_rounded_once(spark):
    one = spark.range(1)
    def wide(x):
        return F.lit(Decimal(x)).cast("decimal(38,12)")

    row = one.select(
        difference_round2(wide("11.00499999"), F.lit(Decimal("1")).cast("decimal(38,4)")),
        mean_round2(wide("4.01999900"), F.lit(4)),
        mean_round2(wide("1004999.995"), F.lit(1_000_000)),
        mean_round2(wide("-2.01"), F.lit(2)),
        mean_round2(wide("1"), F.lit(0)),
    ).first()
    assert tuple(row) == (10.0, 1.0, 1.0, -1.01, None)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id long, customer_id long, order_date timestamp_ntz")


def _lines(spark, rows):
    return spark.createDataFrame(
        [(o, p, Decimal(q), Decimal(u), Decimal(0)) for o, p, q, u in rows],
        "order_id long, product_id long, quantity decimal(12,4), unit_price decimal(14,4), discount decimal(5,4)",
    )
