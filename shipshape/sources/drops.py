"""Delivered CSV files: split into records, align columns by header name.

Each delivered file is a Latin-1 CSV with its own header, whose columns may come
in another order, lack a column or add an unknown one. Spark's CSV reader maps
columns by position and takes one header for all files, so files are split into
records per file instead: a small Python helper runs the standard ``csv`` parser
over one file's text inside ``applyInPandas`` (files are bounded, about 3,000 lines
each, and are spread over all tasks). It returns the header and each record's
fields as arrays, with the place of every export column in that header. Names are so
looked up once per file; picking the columns, padding short records and setting aside
long ones is done in Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.schema import EXPORT_HEADER

RECORD_SCHEMA = ("path string, record_no bigint, header array<string>, fields array<string>, "
                 "raw string, places array<int>")


def split_records(text: str) -> tuple[list[str], list[tuple[list[str], str]]]:
    """(header, [(fields, raw text)]) of one CSV file; empty lines are skipped."""
    buf = io.StringIO(text, newline="")
    consumed: list[str] = []

    def lines() -> Iterator[str]:
        for line in buf:
            consumed.append(line)
            yield line

    reader = csv.reader(lines(), delimiter=",", quotechar='"', doublequote=True, strict=False)
    header: list[str] | None = None
    records: list[tuple[list[str], str]] = []
    for fields in reader:
        raw = "".join(consumed)
        consumed.clear()
        if not fields:
            continue
        if header is None:
            header = fields
            continue
        records.append((fields, raw.rstrip("\r\n")))
    return header or [], records


def _places(header: list[str]) -> np.ndarray:
    """Where each export column stands in ``header``, from 0; -1 when it is missing."""
    return np.array([header.index(name) if name in header else -1 for name, _ in EXPORT_HEADER], dtype=np.int32)


def _parse_files(files: pd.DataFrame) -> pd.DataFrame:
    parsed = [(path, *split_records(bytes(content).decode("latin-1")))
              for path, content in zip(files["path"], files["content"])]
    return pd.DataFrame(
        [(path, number, header, fields, raw, places) for path, header, records in parsed
         for places in [_places(header)] for number, (fields, raw) in enumerate(records, 1)],
        columns=["path", "record_no", "header", "fields", "raw", "places"])


def drop_records(drops: DataFrame) -> DataFrame:
    """One row per record after the header: path, record_no, header, fields, raw text, places.

    Files are grouped by path, so a task holds one file at a time, however many there are,
    and files that are stored together are parsed by all tasks.
    """
    return drops.select("path", "content").groupBy("path").applyInPandas(_parse_files, RECORD_SCHEMA)


def _field(number: int) -> Column:
    # Outside the record's fields, also at -1, there is no value.
    value = F.get(F.col("fields"), F.get(F.col("places"), F.lit(number)))
    return F.when(value != "", value)


def aligned(records: DataFrame) -> DataFrame:
    """Records with no more fields than their header, as the 53 export text columns."""
    ok = records.where(F.size("fields") <= F.size("header"))
    return ok.select("path", "record_no",
                     *[_field(number).alias(column) for number, (_, column) in enumerate(EXPORT_HEADER)])


def read_drop_files(drops: DataFrame) -> DataFrame:
    """Export-shaped rows of every delivered file, matched by header name."""
    return aligned(drop_records(drops))


def quarantined(records: DataFrame) -> DataFrame:
    """Records with more fields than their header, with counts and raw text."""
    return records.where(F.size("fields") > F.size("header")).select(
        "path", "record_no", F.size("fields").alias("field_count"),
        F.size("header").alias("header_count"), "raw")


def drop_file_quarantine(drops: DataFrame) -> DataFrame:
    return quarantined(drop_records(drops))


def header_drift(drops: DataFrame) -> DataFrame:
    """Per delivered file: export columns its header lacks and header names it adds.

    Reads only each file's first record, so it checks a feed before a load.
    """
    known = F.array(*[F.lit(h) for h, _ in EXPORT_HEADER])
    headers = drops.select("path", "content").mapInPandas(_parse_headers, "path string, header array<string>")
    return headers.select(
        "path",
        F.size("header").alias("header_count"),
        F.array_except(known, F.col("header")).alias("missing_columns"),
        F.array_except(F.col("header"), known).alias("unknown_columns"),
    )


def _parse_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers = []
        for content in batch["content"]:
            text = bytes(content).decode("latin-1")
            first = next(csv.reader(io.StringIO(text, newline="")), [])
            headers.append(first)
        yield pd.DataFrame({"path": list(batch["path"]), "header": headers})
