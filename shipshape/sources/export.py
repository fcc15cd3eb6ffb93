"""CSV export of views for outside reporting tools.

Each view becomes one folder of CSV part files with a header row. Fields holding
a comma, quote or line break are quoted with quotes doubled, nulls are empty
fields, and decimals keep their two places. Spark writes the parts in parallel,
so an export never passes through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The writer trims white space around values unless told not to; exports keep text exact.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header to the folder ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back as text columns (header names kept)."""
    return (spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                               encoding="UTF-8").csv(path))


def export_views(views: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write every view to ``target/<view name>``; returns the folder of each view."""
    folders = {}
    for name, df in views.items():
        folder = f"{target.rstrip('/')}/{name}"
        write_csv(df, folder)
        folders[name] = folder
    return folders
