"""Dense numbering and tiles agree with a plain row_number / ntile, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipshape.operators.dedupe import first_present
from shipshape.operators.keys import assign_dense_ids, dense_ids_in_place
from shipshape.operators.ranking import tiles


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_match_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"f{rng.randint(0, 20):02d}.csv", rng.randint(1, 10_000)) for _ in range(500)]
    df = spark.createDataFrame(list(set(rows)), "src_file string, src_line bigint").repartition(5)
    got = assign_dense_ids(df, ["src_file", "src_line"], "id", partitions)
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("src_file", "src_line")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dense_ids_descending_with_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 5.0), (4, -1.0)], "k int, v double")
    got = assign_dense_ids(df, [F.desc_nulls_last("v"), F.asc("k")], "r", 3)
    assert {r["k"]: r["r"] for r in got.collect()} == {1: 1, 3: 2, 4: 3, 2: 4}


@pytest.mark.parametrize("n_rows", [1, 9, 10, 23, 100])
def test_tiles_match_ntile(spark, n_rows):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(n_rows)], "k int, v double")
    order = [F.desc("v"), F.asc("k")]
    got = {r["k"]: r["t"] for r in tiles(df, order, 10, "t").collect()}
    expected = {r["k"]: r["t"] for r in df.withColumn("t", F.ntile(10).over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_first_present_takes_each_column_independently(spark):
    # Made-up lines of one key whose attributes arrive in different lines.
    rows = [("k", "b.csv", 1, None, "x"), ("k", "a.csv", 9, "early", None), ("k", "a.csv", 2, None, None),
            ("k", "c.csv", 1, "late", "y"), ("j", "a.csv", 1, None, None)]
    df = spark.createDataFrame(rows, "key string, src_file string, src_line bigint, p string, q string")
    got = {r["key"]: (r["p"], r["q"]) for r in first_present(df, ["key"], ["p", "q"], ["src_file", "src_line"]).collect()}
    assert got == {"k": ("early", "x"), "j": (None, None)}


def test_in_place_numbering_of_a_subset(spark):
    rows = [(i, i % 3 == 0) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "k bigint, keep boolean").repartition(4)
    numbered = assign_dense_ids(df, ["k"], "id", 5)
    subset, total = dense_ids_in_place(numbered.where("keep"), "sub_id")
    got = sorted((r["k"], r["sub_id"]) for r in subset.collect())
    assert total == 100
    assert got == [(k, n) for n, k in enumerate(range(3, 301, 3), start=1)]


def test_lookup_join_split_path_matches_broadcast(spark):
    from shipshape.operators.joins import lookup_join

    # Made-up facts where one key holds half of all rows, plus keys the lookup lacks.
    facts = spark.createDataFrame([(1 if i % 2 == 0 else i % 50, i) for i in range(2000)] + [(None, -1)],
                                  "k bigint, v bigint")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)], "k bigint, name string")
    expected = sorted(map(tuple, lookup_join(facts, lookup, "k", "left").select("v", "k", "name").collect()))
    previous = spark.conf.get("spark.shipshape.broadcastRows", None)
    spark.conf.set("spark.shipshape.broadcastRows", "0")
    try:
        split = lookup_join(facts, lookup, "k", "left").select("v", "k", "name")
        got = sorted(map(tuple, split.collect()))
    finally:
        if previous is None:
            spark.conf.unset("spark.shipshape.broadcastRows")
        else:
            spark.conf.set("spark.shipshape.broadcastRows", previous)
    assert got == expected
    assert len(got) == 2001
