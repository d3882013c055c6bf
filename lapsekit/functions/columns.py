"""Column expressions shared by the analyses.

Money stays decimal until the last step: sums and rounding happen on exact decimals and
only the result is cast to double. Division that may hit zero uses ``try_divide`` so a
zero denominator yields NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Line amount before discount: quantity x unit price (exact decimal)."""
    return _c(quantity) * _c(unit_price)


def net_amount(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount",
) -> Column:
    """Line amount after discount: quantity x unit price x (1 - discount)."""
    return _c(quantity) * _c(unit_price) * (F.lit(1) - _c(discount))


def money(col: str | Column) -> Column:
    """Cast an exact amount to double for output."""
    return _c(col).cast("double")


def round2(col: str | Column) -> Column:
    """Round half away from zero to 2 places on the exact value, then cast to double."""
    return F.round(_c(col), 2).cast("double")


def difference_round2(a: str | Column, b: str | Column) -> Column:
    """``a - b`` of two exact amounts, rounded once.

    Spark would narrow the difference of the widest decimals to 6 places before rounding;
    one digit less before the point leaves room for all 12.
    """
    return round2(_c(a).cast("decimal(37,12)") - _c(b).cast("decimal(37,12)"))


def mean_round2(total: str | Column, n: str | Column) -> Column:
    """``total / n`` rounded half away from zero to 2 places on the exact quotient.

    The hundredths are counted by whole division, since Spark narrows decimal quotients.
    NULL when either is NULL or ``n`` is not positive.
    """
    exact, count = _c(total).cast("decimal(30,12)"), _c(n).cast("decimal(18,0)")
    hundredths = F.call_function("div", F.abs(exact) * F.lit(200) + count, count * F.lit(2))
    return F.when(count > 0, F.when(exact < 0, -hundredths).otherwise(hundredths) / F.lit(100.0))


def ratio_round(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """Integer numerator / positive integer denominator rounded half away from zero.

    Uses exact integer arithmetic, ``sign(n) * floor((2 * 10^places * |n| + d) / (2 * d))``,
    so no intermediate rounding can tip a value across a half. NULL when the denominator
    is 0 or NULL.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    scale = 10**places
    x = F.abs(n) * F.lit(2 * scale) + d
    y = d * F.lit(2)
    units = (x - F.pmod(x, y)) / y
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d != 0, signed / F.lit(float(scale)))


def pct(numerator: str | Column, denominator: str | Column, places: int | None = 2) -> Column:
    """100 x numerator / denominator for counts, NULL when the denominator is 0.

    With ``places`` the quotient is rounded half away from zero exactly (see
    ``ratio_round``); ``places=None`` returns the unrounded double.
    """
    if places is None:
        return F.try_divide(_c(numerator).cast("double") * 100.0, _c(denominator).cast("double"))
    return ratio_round(_c(numerator).cast("long") * F.lit(100), denominator, places)


def plain_name(col: str | Column) -> Column:
    """A name without surrounding white space and in lower case, to compare spellings."""
    return F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))


def composed(col: str | Column) -> Column:
    """Text with every accent composed with its letter (Unicode NFC), by the ICU library that Spark brings."""
    text = _c(col)
    return F.when(text.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)))


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``, ignoring time of day (23:59 to 00:01 is 1)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date")).cast("long")


def whole_days(end: str | Column, start: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated (23:59 to 00:01 is 0)."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def _micros_of_day(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ts.cast("date").cast("timestamp_ntz"), ts)


def age_day_field(hi: str | Column, lo: str | Column) -> Column:
    """Day field of the calendar age from ``lo`` to ``hi`` (years and months removed).

    ``d = day(hi) - day(lo)``, less one when ``hi``'s time of day is earlier than
    ``lo``'s; a negative ``d`` borrows the length of ``lo``'s month. The result lies in
    0..30, so an age of exactly one year has a day field of 0.
    """
    hi_c, lo_c = _c(hi), _c(lo)
    d = F.dayofmonth(hi_c) - F.dayofmonth(lo_c) - F.when(
        _micros_of_day(hi_c) < _micros_of_day(lo_c), F.lit(1)
    ).otherwise(F.lit(0))
    return F.when(d < 0, d + F.dayofmonth(F.last_day(lo_c))).otherwise(d).cast("long")
