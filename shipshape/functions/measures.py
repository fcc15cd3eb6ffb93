"""Measure expressions shared by the views and reports.

Ratios are rounded to two places with halves away from zero. Spark keeps only
six decimal places in a quotient of wide decimals, so rounding that quotient
would round twice; ``ratio2`` instead divides exact whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipshape.functions.cleaning import _col


def _whole(c: Column) -> Column:
    # Inputs carry at most two decimal places (money, counts, day sums), so
    # scaling by 100 gives an exact whole number.
    return (c * F.lit(100)).cast("decimal(38,0)")


def ratio2(num: Column | str, den: Column | str) -> Column:
    """num / den rounded to two places, halves away from zero; null on a zero or null den."""
    n = _whole(_col(num))
    d = _whole(_col(den))
    an, ad = F.abs(n), F.abs(d)
    # floor((200|n| + |d|) / 2|d|) is |n|/|d| in hundredths, rounded half up, computed exactly.
    scaled = F.when(ad != 0, F.call_function("div", an * 200 + ad, ad * 2))
    signed = F.when((n < 0) != (d < 0), -scaled).otherwise(scaled)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)")


def pct2(num: Column | str, den: Column | str) -> Column:
    """100 x num / den, rounded to two places, halves away from zero."""
    return ratio2(_col(num) * F.lit(100), den)


def customer_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def delay_days(real: Column | str, scheduled: Column | str) -> Column:
    """Real minus scheduled shipping days; negative means early."""
    return (_col(real) - _col(scheduled)).cast("int")


def delivery_category(flag: Column | str) -> Column:
    """'Late' for a late flag of 1, otherwise 'On Time' (a null flag included)."""
    return F.when(_col(flag) == 1, F.lit("Late")).otherwise(F.lit("On Time"))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(value: Column | str, cond: Column) -> Column:
    """Sum of value over rows where cond is true."""
    return F.sum(F.when(cond, _col(value)))
