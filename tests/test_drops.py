"""Delivered CSV files: record splitting on made-up text, and a brute-force check per file."""

from __future__ import annotations

import csv
import io

import pandas as pd

from shipshape import jobs
from shipshape.schema import EXPORT_HEADER
from shipshape.sources.drops import aligned, drop_file_quarantine, drop_records, read_drop_files, split_records


def test_split_records_quotes_and_line_ends():
    # Made-up file: quoted comma, doubled quote, quoted line break, CRLF, blank line, no last newline.
    text = 'A,B,C\r\n1,"x, y",3\r\n\r\n2,"say ""hi""","multi\nline"\n3,,\n4,5'
    header, records = split_records(text)
    assert header == ["A", "B", "C"]
    assert [f for f, _ in records] == [["1", "x, y", "3"], ["2", 'say "hi"', "multi\nline"],
                                       ["3", "", ""], ["4", "5"]]
    assert records[1][1] == '2,"say ""hi""","multi\nline"'


def test_header_only_file():
    assert split_records("A,B\n") == (["A", "B"], [])


def _drops(spark, files):
    rows = [(path, None, len(content), content.encode("latin-1")) for path, content in files]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")
    return df


def test_columns_by_header_name(spark):
    # Made-up file whose columns are reordered, one missing and one unknown.
    names = dict(EXPORT_HEADER)
    text = ("Order Id,Extra,Customer Id,Product Name\n"
            "7,zz,12,Ball\n"
            "8,zz,13\n"
            "9,zz,14,Net,surplus\n")
    out = read_drop_files(_drops(spark, [("f.csv", text)])).orderBy("record_no").collect()
    assert [(r["record_no"], r["order_id"], r["customer_id"], r["product_name"]) for r in out] == [
        (1, "7", "12", "Ball"), (2, "8", "13", None)]
    assert out[0]["sales"] is None
    assert names["Order Id"] == "order_id"
    bad = drop_file_quarantine(_drops(spark, [("f.csv", text)])).collect()
    assert [(r["record_no"], r["field_count"], r["header_count"]) for r in bad] == [(3, 5, 4)]


def test_matches_pandas_per_file(spark, sf_dir):
    got = jobs.read_drop_files(spark, sf_dir).groupBy("path").count().collect()
    counts = {r["path"]: r["count"] for r in got}
    table = pd.read_parquet(f"{sf_dir}/order_drops.parquet")
    for path, content in zip(table["path"], table["content"]):
        text = bytes(content).decode("latin-1")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        header, body = rows[0], [r for r in rows[1:] if r]
        expected = sum(1 for r in body if len(r) <= len(header))
        assert counts.get(path, 0) == expected


def test_append_staging_keeps_duplicates(spark, sf_dir):
    base = spark.read.parquet(f"{sf_dir}/order_lines.parquet").count()
    drops = jobs.read_drop_files(spark, sf_dir).count()
    appended = jobs.append_staging(spark, sf_dir)
    assert appended.count() == base + drops
    again = jobs.append_staging(spark, sf_dir)
    assert again.count() == base + drops


def test_header_drift_against_brute_force(spark, sf_dir):
    from shipshape.sources.drops import header_drift

    got = {r["path"]: (set(r["missing_columns"]), set(r["unknown_columns"]))
           for r in header_drift(spark.read.parquet(f"{sf_dir}/order_drops.parquet")).collect()}
    known = [h for h, _ in EXPORT_HEADER]
    table = pd.read_parquet(f"{sf_dir}/order_drops.parquet")
    for path, content in zip(table["path"], table["content"]):
        header = next(csv.reader(io.StringIO(bytes(content).decode("latin-1"), newline="")))
        assert got[path] == (set(known) - set(header), set(header) - set(known))


def test_files_are_parsed_one_by_one(spark):
    # Made-up files: two share a path, one has no records. A task never takes several files at once.
    files = [("a.csv", "Order Id\n1\n2\n"), ("b.csv", "Order Id\n3\n"), ("b.csv", "Order Id\n4\n"), ("c.csv", "Order Id\n")]
    records = drop_records(_drops(spark, files).coalesce(1))
    assert "FlatMapGroupsInPandas" in records._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["path"], r["record_no"], r["fields"][0]) for r in records.collect()) == [
        ("a.csv", 1, "1"), ("a.csv", 2, "2"), ("b.csv", 1, "3"), ("b.csv", 1, "4")]


def test_header_names_are_looked_up_once_per_file(spark):
    # Made-up file: the places come with the records, so no record is searched for its columns' names.
    records = drop_records(_drops(spark, [("a.csv", "Extra,Order Id\nz,1\n\n")]))
    places = dict(zip(EXPORT_HEADER, records.first()["places"], strict=True))
    assert {column: at for (_, column), at in places.items() if at >= 0} == {"order_id": 1}
    plan = aligned(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan
