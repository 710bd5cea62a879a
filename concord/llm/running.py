"""Running totals over an order that is too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.session import new_run_dir, shared_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the session's checkpoint folder and read from there."""
    shared_dir(df.sparkSession)  # names a checkpoint folder where the session has none
    return df.checkpoint()


def written(df: DataFrame, path: str) -> DataFrame:
    """The rows, written to the new Parquet folder ``path`` and read from there.

    Spark removes the write's shuffle files as soon as it ends.  Otherwise they stay
    until the driver happens to collect garbage, next to those of all later steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written to a new Parquet folder in the session's shared folder and read from there."""
    return written(df, new_run_dir(df.sparkSession, label))


def with_running_total(rows: DataFrame, value: str, order: list[Column], groups: list[str] | None = None) -> DataFrame:
    """``rows`` plus ``before``: the total of ``value`` over the earlier rows of the same group.

    Rows are dealt out by ranges of (groups, order), so a large group spans many
    tasks.  Each range sums itself, and the ranges' totals, one row for each
    range and group, give where it starts.  ``groups`` columns must not be null.
    """
    groups = groups or []
    ranges = checkpointed(
        rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id())
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("_range", *groups)
        .agg(F.sum(value).alias("_total"))
        .select("_range", *groups, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, ["_range", *groups])
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_range", "_start", "_inside")
    )
