"""Forecast monthly units per product category and market.

A group's forecast lies between its own units of the same month a year earlier and its mean
month times the season that all groups share. How much the former weighs is learned: both are
made for the last months before the cut-off, from what was known before those, and the weight
with the smallest error there is kept. No fact from the cut-off on is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import lookup_join
from shipshape.operators.star import Star
from shipshape.session import checkpoint

WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def months_from(first: dt.date, count: int) -> list[dt.date]:
    """``count`` first days of months, from ``first`` on; a negative count gives those before it."""
    at = first.year * 12 + first.month - 1
    span = range(at, at + count) if count >= 0 else range(at + count, at)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in span]


def unit_history(star: Star, cutoff: dt.date) -> DataFrame:
    """Units per group and month before ``cutoff``: category_name, market, units (month to units)."""
    facts = star.orders.where(F.col("year_month") < cutoff.strftime("%Y-%m")).select(
        "product_id", "market", "year_month", "order_quantity")
    sold = lookup_join(facts, star.products.select("product_id", "category_name"), "product_id")
    monthly = sold.groupBy("category_name", "market", F.to_date(F.concat("year_month", F.lit("-01"))).alias("month")).agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units"))
    return monthly.groupBy("category_name", "market").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units"))


def _units(month: dt.date) -> Column:
    return F.coalesce(F.element_at("units", F.lit(month)), F.lit(0)).cast("double")


def _seasons(history: DataFrame, cutoff: dt.date) -> dict[int, float]:
    """How busy each month of the year is against the mean month, over all groups before ``cutoff``."""
    totals = history.select(F.explode("units").alias("month", "units")).where(F.col("month") < F.lit(cutoff)) \
        .groupBy("month").agg(F.sum("units").alias("units"))
    by_month: dict[int, list[int]] = {}
    for row in totals.collect():  # one row per calendar month
        by_month.setdefault(row["month"].month, []).append(row["units"])
    known = {m: sum(u) / len(u) for m, u in by_month.items()}
    mean = sum(known.values()) / max(1, len(known))
    return {m: known.get(m, mean) / mean if mean else 1.0 for m in range(1, 13)}


def _guesses(history: DataFrame, cutoff: dt.date, months: Sequence[dt.date]) -> list[tuple[Column, Column]]:
    """Per month the units a year earlier, and the mean month in its season."""
    seasons = _seasons(history, cutoff)
    level = sum((_units(m) for m in months_from(cutoff, -12)), F.lit(0.0)) / 12
    return [(_units(months_from(m, -12)[0]), level * F.lit(seasons[m.month])) for m in months]


def learn_weight(history: DataFrame, cutoff: dt.date, months: int = 6) -> float:
    """The weight of last year's month that did best over the last ``months`` before ``cutoff``."""
    tested = months_from(cutoff, -months)
    known = history.where(F.exists(F.map_keys("units"), lambda m: m < F.lit(tested[0])))
    guesses = _guesses(known, tested[0], tested)
    errors = known.agg(*[F.sum(sum((F.abs(w * own + (1 - w) * shared - _units(m))
                                    for m, (own, shared) in zip(tested, guesses, strict=True)), F.lit(0.0)))
                         for w in WEIGHTS]).first()
    return min(zip(WEIGHTS, errors, strict=True), key=lambda e: (e[1] or 0.0, e[0]))[0]


def train(star: Star, cutoff: dt.date, months: int = 6) -> DataFrame:
    """The forecast model: per group and month its two guesses, with the learned weight and the cut-off."""
    history = checkpoint(unit_history(star, cutoff))
    weight = learn_weight(history, cutoff, months)
    ahead = months_from(cutoff, months)
    rows = [F.struct(F.lit(m.strftime("%Y-%m")).alias("year_month"), own.alias("last_year"), shared.alias("seasonal"))
            for m, (own, shared) in zip(ahead, _guesses(history, cutoff, ahead), strict=True)]
    return history.select("category_name", "market", F.explode(F.array(*rows)).alias("_m")).select(
        "category_name", "market", "_m.*", F.lit(weight).alias("last_year_weight"),
        F.lit(cutoff.strftime("%Y-%m")).alias("training_cutoff"))


def forecast(model: DataFrame) -> DataFrame:
    """Forecast units per category_name, market and year_month."""
    weight = F.col("last_year_weight")
    return model.select("category_name", "market", "year_month",
                        (weight * F.col("last_year") + (1 - weight) * F.col("seasonal")).alias("forecast_units"))
