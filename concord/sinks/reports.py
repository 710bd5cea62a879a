"""Semicolon-separated reconciliation reports.

A report is a folder of numbered runs, and the last complete run is the report, so a
second run into the same folder replaces the first without removing anything.  A run
is a folder of CSV part files; the first in order of name holds the header alone, so
the files joined in that order are the report.  The header is written last and marks
the run as complete.  ``read_report`` reads the data lines back.

Fields holding ';', a double quote or a line break are quoted with inner quotes
doubled; NULL and '' are both written as nothing; leading and trailing spaces are
kept.  An empty report is written header-only unless ``skip_empty`` is set.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("concord.reports")

HEADER_FILE = "part-0-header.csv"

REPORT_OPTIONS: dict[str, str] = {
    "sep": ";",
    "comment": "\u0001",  # else a first field that starts with # is quoted
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

STATUS_DISCREPANCY_REPORT = "status_discrepancy_report.csv"
SIC_MATCHES_SUMMARY = "sic_matches_summary.csv"
SIC_MISMATCHES_SUMMARY = "sic_mismatches_summary.csv"
NAME_MISMATCHES_SUMMARY = "name_mismatches_summary.csv"
ADDRESS_MISMATCHES = "address_mismatches.csv"
DATE_MISMATCHES = "incorporation_date_mismatches.csv"
CHARGES_MISMATCHES = "charges_mismatches.csv"


def csv_line(df: DataFrame) -> Column:
    """One data line of ``df`` as the report writer formats it."""
    return F.to_csv(F.struct(*[F.col(c) for c in df.columns]), REPORT_OPTIONS)


def report_lines(report: str, df: DataFrame) -> DataFrame:
    """``(report, line)`` rows: the exact text of each data line of the report (header excluded)."""
    return df.select(F.lit(report).alias("report"), csv_line(df).alias("line"))


def _runs(spark: SparkSession, out_dir: str, report: str, marker: str = "") -> list[int]:
    """Numbers of the report's runs, in order; with ``marker``, of those that hold this file."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{report}/run-*{marker}")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
    names = [(f.getPath().getParent() if marker else f.getPath()).getName() for f in files]
    return sorted(int(name.removeprefix("run-")) for name in names)


def write_report(df: DataFrame, out_dir: str, report: str, skip_empty: bool = False) -> str | None:
    """Write ``df`` as the newest run of ``report`` under ``out_dir`` and return its path (None when skipped).

    Row order is kept: an ordered ``df`` is range-partitioned, so the part
    files in name order hold the rows in order.
    """
    if skip_empty and df.isEmpty():
        return None
    spark = df.sparkSession
    path = f"{out_dir.rstrip('/')}/{report}/run-{max(_runs(spark, out_dir, report), default=0) + 1:06d}"
    df.write.options(**REPORT_OPTIONS).csv(path)
    first = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{HEADER_FILE}")
    out = first.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(first, True)
    out.write(bytearray((REPORT_OPTIONS["sep"].join(df.columns) + "\n").encode()))
    out.close()
    log.info("%s written to %s", report, path)
    return path


def read_report(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """The rows of the last complete run of ``report``, every field as text; '' reads as NULL."""
    runs = _runs(spark, out_dir, report, f"/{HEADER_FILE}")
    if not runs:
        raise FileNotFoundError(f"no complete run of {report} under {out_dir}")
    path = f"{out_dir.rstrip('/')}/{report}/run-{runs[-1]:06d}"
    names = spark.read.text(f"{path}/{HEADER_FILE}").first()[0].split(REPORT_OPTIONS["sep"])
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    options = REPORT_OPTIONS | {"multiLine": "true", "pathGlobFilter": "part-[0-9][0-9]*"}
    return spark.read.options(**options).schema(schema).csv(path)
