"""Column functions on small, deliberately odd values."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shipshape.functions.cleaning import (
    is_missing,
    present,
    product_key,
    read_decimal,
    read_double,
    read_integer,
    read_money,
    trim_space,
)
from shipshape.functions.dates import order_day, order_timestamp, year_month
from shipshape.functions.measures import customer_name, delivery_category, pct2, ratio2


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_missing_markers(spark):
    values = ["", "NA", "N/A", "#N/A", "nan", "NULL", "None", "-1.#IND", None, " NA", "na", "0"]
    got = [r[0] for r in one_column(spark, values).select(is_missing("v")).collect()]
    assert got == [True] * 9 + [False, False, False]
    assert one_column(spark, ["NaN"]).select(present("v")).first()[0] is None


def test_trim_unicode_space_and_product_key(spark):
    values = ["\tBall ", "Ball ", " ", "nan", " nan ", "NaN", "Net", None, "  Big  Ball "]
    df = one_column(spark, values)
    keys = [r[0] for r in df.select(product_key("v")).collect()]
    assert keys == ["Ball", "Ball", None, None, None, None, "Net", None, "Big  Ball"]
    assert df.select(trim_space("v")).first()[0] == "Ball"


def test_number_reading(spark):
    values = [" 12.7 ", "12345.0", "-2.7", "2.7", "abc", "1,234.50", "NaN", "", "\t7 ", ".5", "5.",
              "+3", "1e3", "31.100000381469727", "2.675", "-0.005"]
    df = one_column(spark, values)
    row = df.select(read_integer("v").alias("i"), read_money("v").alias("m"),
                    read_double("v").alias("d"), read_decimal("v").alias("x")).collect()
    ints = [r["i"] for r in row]
    assert ints == [12, 12345, -2, 2, None, None, None, None, 7, 0, 5, 3, 1000, 31, 2, 0]
    money = [r["m"] for r in row]
    assert money[0] == Decimal("12.70")
    assert money[13] == Decimal("31.10")
    assert money[14] == Decimal("2.68")  # half away from zero, read exactly from the text
    assert money[15] == Decimal("-0.01")
    assert row[4]["d"] is None and row[5]["x"] is None


@pytest.mark.parametrize("text,ym,day", [
    ("1/2/2015 3:04", "2015-01", dt.date(2015, 1, 2)),
    ("12/31/2017 23:59", "2017-12", dt.date(2017, 12, 31)),
    ("2/30/2017 10:15", None, None),
    ("2017-03-05 14:20", None, None),
    ("9/9/2015", "2015-09", dt.date(2015, 9, 9)),
    ("", None, None),
    ("13/1/2016 1:00", None, None),
])
def test_dates(spark, text, ym, day):
    df = one_column(spark, [text])
    row = df.select(year_month("v").alias("ym"), order_day("v").alias("d")).first()
    assert row["ym"] == ym
    assert row["d"] == day


def test_order_timestamp(spark):
    df = one_column(spark, ["1/2/2015 3:04", "1/2/2015", "2/30/2017 10:15"])
    got = [r[0] for r in df.select(order_timestamp("v")).collect()]
    assert got == [dt.datetime(2015, 1, 2, 3, 4), dt.datetime(2015, 1, 2, 0, 0), None]


def test_ratio2_is_exact(spark):
    rows = [(Decimal("49999.99"), Decimal("1000000000.00")), (Decimal("1.00"), Decimal("8.00")),
            (Decimal("-1.00"), Decimal("8.00")), (Decimal("2.00"), Decimal("3.00")),
            (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
    got = [(r[0], r[1]) for r in df.select(ratio2("n", "d"), pct2("n", "d")).collect()]
    assert got == [
        (Decimal("0.00"), Decimal("0.00")),
        (Decimal("0.13"), Decimal("12.50")),
        (Decimal("-0.13"), Decimal("-12.50")),
        (Decimal("0.67"), Decimal("66.67")),
        (None, None),
        (None, None),
    ]


def test_labels_and_names(spark):
    df = spark.createDataFrame([(1, "A", "Lee"), (0, "A", None), (None, "", "")],
                               "f int, a string, b string")
    got = df.select(delivery_category("f"), customer_name("a", "b")).collect()
    assert [tuple(r) for r in got] == [("Late", "A Lee"), ("On Time", None), ("On Time", " ")]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_no_python_in_cleaning_plans(spark):
    df = one_column(spark, ["1"]).select(read_money("v"), year_month(F.col("v")))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ratio2_matches_exact_decimal_rounding(spark):
    import decimal
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(7)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**12, 10**12)) / 100
        d = Decimal(rng.choice([rng.randint(-10**6, 10**6), rng.randint(-10**12, 10**12)])) / 100
        rows.append((n, d))
    rows += [(Decimal("0.05"), Decimal("1.00")), (Decimal("-0.05"), Decimal("2.00")), (Decimal("1.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in df.select(ratio2("n", "d")).collect()]
    for (n, d), value in zip(rows, got):
        if d == 0:
            assert value is None
            continue
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            exact = (abs(n) / abs(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if (n < 0) != (d < 0):
            exact = -exact
        assert value == exact, (n, d, value, exact)
