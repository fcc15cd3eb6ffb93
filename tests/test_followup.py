"""Pairs, alerts, folder imports, versions and forecasts on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import rows_of
from shipshape import jobs
from shipshape.plans import forecast, history
from shipshape.plans.associations import pair_counts
from shipshape.plans.drilldown import Request, drilldown, measure_groups
from shipshape.plans.warehouse import star_for
from shipshape.schema import EXPORT_HEADER
from shipshape.sources import csv_folder
from shipshape.streaming import overdue


@pytest.mark.parametrize("block", [3, 200])
def test_pairs_of_small_and_very_large_baskets(spark, block):
    baskets = {1: range(60), 2: [5, 7, 9], 3: [7, 5], 4: [1]}
    items = spark.createDataFrame([(b, p) for b, ps in baskets.items() for p in ps], "basket long, product_id long")
    expected = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    assert {(r[0], r[1]): r[2] for r in pair_counts(items, block).collect()} == expected


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DUE = [(1, 11, "2017-01-05", 10), (2, 12, "2017-01-05", None), (3, 13, "2017-01-05", 30), (4, 14, "2017-03-01", 40),
       (5, 15, "2017-01-05", 50)]
FEED = "order_item_id long, ingested_at timestamp_ntz, days_for_shipping_real int, delivery_status string"


def test_alerts_once_and_settled_after_a_restart(spark, tmp_path):
    due = spark.createDataFrame([(i, o, day(at), s and Decimal(s)) for i, o, at, s in DUE],
                                "order_item_id long, order_id long, due_at timestamp_ntz, sales decimal(18,2)")
    feed = str(tmp_path / "feed")

    def deliver(*reports):
        """Add one file of reports, run the stream from its checkpoint, and read the alerts."""
        spark.createDataFrame([(i, day(at), d, s) for i, at, d, s in reports], FEED).coalesce(1) \
            .write.mode("append").parquet(feed)
        stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(feed)
        overdue.follow_overdue(stream, due, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
        found = overdue.read_alerts(spark, str(tmp_path / "alerts")).collect()
        assert len(found) == len({r["order_item_id"] for r in found})
        return {r["order_item_id"]: r["settled_at"] for r in found}

    first = [(1, "2017-01-02", None, "Shipping on time"), (2, "2017-01-02", None, None), (3, "2017-01-03", 2, None),
             (4, "2017-01-03", None, None), (99, "2017-01-03", None, None)]
    assert deliver(*first) == {}
    # Time passes: only a report on another line comes in, exactly when the others are due.
    assert deliver((4, "2017-01-05", None, None)) == {1: None, 2: None}
    settled = day("2017-01-09")
    assert deliver((1, "2017-01-09", 7, None), (1, "2017-01-10", 7, None), (5, "2017-01-10", None, None)) \
        == {1: settled, 2: None, 5: None}
    assert deliver((2, "2017-02-01", None, "Shipping canceled"), (1, "2017-02-01", 7, None)) \
        == {1: settled, 2: day("2017-02-01"), 5: None}
    raised = spark.read.parquet(str(tmp_path / "alerts")).groupBy("order_item_id").count()
    assert {r[0]: r[1] for r in raised.collect()} == {1: 2, 2: 2, 5: 1}


def test_reports_passed_on_very_late_still_count(spark, tmp_path):
    due = spark.createDataFrame([(i, o, day(at), Decimal(1)) for i, o, at, _ in DUE],
                                "order_item_id long, order_id long, due_at timestamp_ntz, sales decimal(18,2)")
    feed = str(tmp_path / "feed")
    for reports in ([(4, "2017-06-01", None, None)], [(1, "2017-01-02", None, None), (2, "2017-01-03", 2, None)]):
        spark.createDataFrame([(i, day(at), d, s) for i, at, d, s in reports], FEED).coalesce(1) \
            .write.mode("append").parquet(feed)
        overdue.follow_overdue(spark.readStream.schema(FEED).parquet(feed), due, str(tmp_path / "alerts"),
                               str(tmp_path / "checkpoint"))
    found = overdue.read_alerts(spark, str(tmp_path / "alerts")).collect()
    assert sorted(r["order_item_id"] for r in found) == [1, 4]


def csv_file(*records: dict) -> bytes:
    """A delivered file with some of the export's columns."""
    columns = [h for h, c in EXPORT_HEADER if c in {
        "customer_id", "product_name", "order_item_id", "order_date_dateorders", "order_item_quantity",
        "sales_per_customer", "days_for_shipping_real"}]
    names = dict(EXPORT_HEADER)
    lines = [",".join(columns)] + [",".join(str(r.get(names[c], "")) for c in columns) + r.get("more", "") for r in records]
    return "\r\n".join(lines).encode("latin-1")


GOOD = {"customer_id": 7, "product_name": "Caf\xe9", "order_item_id": 1, "order_date_dateorders": "1/2/2018 0:00",
        "order_item_quantity": 1, "sales_per_customer": "3.50", "days_for_shipping_real": 2}


def test_import_accounts_for_every_record(spark, tmp_path):
    files = {"b/2.csv": csv_file(GOOD, GOOD | {"days_for_shipping_real": -1}), "a 1%.csv": csv_file(
        GOOD | {"more": ",x"}, GOOD | {"customer_id": ""}, GOOD, GOOD | {"product_name": ""},
        GOOD | {"order_item_quantity": 0}), "c.csv": csv_file()}
    rows = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    assert csv_folder.write_files(rows, str(tmp_path / "in")) == 3
    for path, content in files.items():
        assert (tmp_path / "in" / path).read_bytes() == content
    found = jobs.load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "star"))
    assert sorted(tuple(r) for r in found.select("path", "record_no", "outcome", "order_id", "shipped").collect()) == [
        ("a 1%.csv", 1, "malformed", None, False), ("a 1%.csv", 2, "no_customer", None, False),
        ("a 1%.csv", 3, "accepted", 1, True), ("a 1%.csv", 4, "no_product", None, False),
        ("a 1%.csv", 5, "error", None, False), ("b/2.csv", 1, "accepted", 2, True), ("b/2.csv", 2, "accepted", 3, False)]
    assert jobs.read_star(spark, str(tmp_path / "star")).products.first()["product_name"] == "Caf\xe9"
    with pytest.raises(AnalysisException):
        jobs.load_csv_folder(spark, str(tmp_path / "missing"), str(tmp_path / "other"))
    with pytest.raises(Exception, match="leads out of the folder"):
        csv_folder.write_files(rows.select(F.lit("../x.csv").alias("path"), "content"), str(tmp_path / "in"))


def test_delivered_files_import_like_they_are_read(spark, sf_dir):
    found = jobs.import_csv_folder(spark, sf_dir)
    records = jobs.read_drop_files(spark, sf_dir).select("path", "record_no")
    malformed = jobs.drop_file_quarantine(spark, sf_dir).select("path", "record_no")
    assert rows_of(found.where("outcome = 'malformed'").select("path", "record_no")) == rows_of(malformed)
    assert rows_of(found.where("outcome <> 'malformed'").select("path", "record_no")) == rows_of(records)
    accepted = found.where("outcome = 'accepted'").orderBy("path", "record_no").collect()
    assert [r["order_id"] for r in accepted] == list(range(1, len(accepted) + 1))


def test_drilldown_takes_any_request(spark):
    facts = spark.createDataFrame(
        [(1, "a", "x", 10.0, 1.0, 1, 3), (1, "a", "y", 20.0, None, 0, None), (2, None, "x", None, 2.0, None, 5)],
        "customer_id long, market string, mode string, sales double, profit_per_order double, "
        "late_delivery_risk int, days_for_shipping_real int").withColumns(
        {c: F.col(c).cast("decimal(18,2)") for c in ("sales", "profit_per_order")})
    found = drilldown(facts, Request("r", ["customers", "revenue"], ["market", "mode"], subtotals=True))
    customers = {tuple(r[1:4]): int(r[5]) for r in found.where("measure = 'customers'").collect()}
    assert customers == {(0, "a", "x"): 1, (0, "a", "y"): 1, (0, None, "x"): 1, (1, "a", None): 1, (1, None, None): 1,
                         (2, None, None): 2}
    assert drilldown(facts, Request("r", ["orders"], ["mode"], "sales > 15")).collect()[0][2:] == ("y", None, "orders", 1)
    assert drilldown(facts, Request("r", ["orders"], where="sales > 99")).count() == 0
    with pytest.raises(ValueError, match="unknown measures: tips"):
        measure_groups(facts, ["tips"], [])


def test_versions_carry_values_over_months(spark):
    lines = [("f", 1, "7", "1/5/2017 10:00", "Home", "Rome"), ("f", 2, "7", "4/5/2017 10:00", "", None),
             ("f", 3, "7", "4/5/2017 10:00", None, "Bern"), ("f", 4, "7", "4/6/2017 9:00", "Home", "Bern"),
             ("f", 5, "7", "9/9/2017 9:00", "Office", ""), ("f", 5, "7", "9/9/2017 9:00", "Office", ""),
             ("g", 1, "8.0", "1/1/2017 0:00", None, None), ("g", 2, "x", "1/1/2017 0:00", "Home", "Rome"),
             ("g", 3, "8", "2/30/2017 0:00", "Home", "Rome")]
    staging = spark.createDataFrame(lines, "src_file string, src_line long, customer_id string, "
                                           "order_date_dateorders string, customer_segment string, customer_city string")
    staging = staging.withColumns({c: F.lit(None).cast("string") for c in ("customer_state", "customer_country")})
    found = history.customer_history(staging).orderBy("source_customer_id", "version").select(
        "source_customer_id", "version", "customer_segment", "customer_city", "valid_from", "valid_to", "lines")
    a, b, c = day("2017-01-05 10:00"), day("2017-04-05 10:00"), day("2017-09-09 09:00")
    assert [tuple(r) for r in found.collect()] == [
        (7, 1, "Home", "Rome", a, b, 1), (7, 2, "Home", "Bern", b, c, 3), (7, 3, "Office", "Bern", c, None, 1),
        (8, 1, None, None, day("2017-01-01"), None, 1)]


def test_forecast_beats_last_years_month(spark, sf_dir):
    star = star_for(spark, sf_dir)
    found = jobs.demand_forecast(spark, sf_dir).collect()
    later = forecast.unit_history(star, dt.date(2018, 1, 1)).collect()
    units = {(r["category_name"], r["market"]): r["units"] for r in later}
    own = plain = 0.0
    for category, market, month, guess in found:
        at = dt.date.fromisoformat(f"{month}-01")
        real = units[category, market].get(at, 0)
        assert guess >= 0
        own += abs(guess - real)
        plain += abs(units[category, market].get(at.replace(year=at.year - 1), 0) - real)
    assert len(found) == len({r[:3] for r in found}) > 0 and own <= plain
