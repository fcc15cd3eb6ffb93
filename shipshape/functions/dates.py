"""Date expressions for the export's month/day/year text.

Order dates arrive as unpadded ``M/d/yyyy H:mm`` text. A date is read from a
leading month/day/four-digit-year with one- or two-digit fields; whatever
follows is ignored, and an impossible date such as 2/30 reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipshape.functions.cleaning import ident

_MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_MDY_HM = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}))?"


def order_day_sql(x: str) -> str:
    parts = ", ".join(f"regexp_extract({x}, '{_MDY}', {i})" for i in (3, 1, 2))
    return f"try_to_date(concat_ws('-', {parts}), 'y-M-d')"


def year_month_sql(x: str) -> str:
    return f"date_format({order_day_sql(x)}, 'yyyy-MM')"


def order_day(c: Column | str) -> Column:
    """Calendar date of a month/day/year text, or null when it is not a real date."""
    if isinstance(c, str):
        return F.expr(order_day_sql(ident(c)))
    parts = [F.regexp_extract(c, _MDY, i) for i in (3, 1, 2)]
    return F.try_to_date(F.concat_ws("-", *parts), "y-M-d")


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' of the order date, or null when the date is unreadable."""
    if isinstance(c, str):
        return F.expr(year_month_sql(ident(c)))
    return F.date_format(order_day(c), "yyyy-MM")


def order_timestamp(c: Column | str) -> Column:
    """Timestamp of a month/day/year text with an optional hour:minute (midnight if absent)."""
    c = F.col(c) if isinstance(c, str) else c
    day = order_day(c)
    hour = F.regexp_extract(c, _MDY_HM, 4)
    minute = F.regexp_extract(c, _MDY_HM, 5)
    clock = F.when(hour != "", F.concat_ws(":", hour, minute)).otherwise(F.lit("0:00"))
    stamp = F.try_to_timestamp(F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock),
                               F.lit("yyyy-MM-dd H:mm"))
    return F.when(day.isNotNull(), stamp.cast("timestamp_ntz"))
