"""Changes along an ordered history whose longest part is too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.session import shared_dir


def numbered_changes(rows: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """``rows`` plus previous (the value before, per ``key``), changed and change_no (changes so far).

    A key's first row has no previous value and is no change; NULL equals NULL and
    differs from any value.  Rows are dealt out by ranges of (key, order), so one
    busy key spans many tasks.  Each range numbers its own rows, and takes over the
    last value and count of a key that began in an earlier range.  Only keys on a
    border need that: two for each range at most.
    """
    shared_dir(rows.sparkSession)  # names a checkpoint folder where the session has none
    ranges = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", key).orderBy(*order)
    differs = (F.row_number().over(inside) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(inside))
    local = (
        ranges.withColumn("_first", F.row_number().over(inside) == 1)
        .withColumn("_before", F.lag(value).over(inside))
        .withColumn("_differs", differs)
        .withColumn("_changes", F.sum(F.col("_differs").cast("bigint")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    )

    place = F.struct(*order)
    held = F.struct(F.col(value).alias("value"))  # never null, so that a null value is taken over too
    parts = Window.partitionBy(key).orderBy("_range")
    ends = ranges.groupBy(key, "_range").agg(F.min_by(held, place).alias("_opens"), F.max_by(held, place).alias("_closes"))
    on_border = ends.withColumn("_parts", F.count("*").over(Window.partitionBy(key))).where("_parts > 1")
    counts = local.join(F.broadcast(on_border.select(key, "_range")), [key, "_range"], "left_semi").groupBy(key, "_range").agg(F.max("_changes").alias("_within"))
    carried = (
        on_border.join(counts, [key, "_range"])
        .withColumn("_last", F.lag("_closes").over(parts))
        .withColumn("_turns", (F.col("_last").isNotNull() & ~F.col("_opens.value").eqNullSafe(F.col("_last.value"))).cast("bigint"))
        .withColumn("_sum", F.sum(F.col("_within") + F.col("_turns")).over(parts.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_within"))
        .select(key, "_range", "_last", "_turns", "_sum")
    )
    starts = F.col("_first") & F.col("_last").isNotNull()
    return (
        local.join(F.broadcast(carried), [key, "_range"], "left")
        .withColumn("previous", F.when(starts, F.col("_last.value")).otherwise(F.col("_before")))
        .withColumn("changed", F.when(starts, F.col("_turns") == 1).otherwise(F.col("_differs")))
        .withColumn("change_no", F.col("_changes") + F.coalesce("_sum", F.lit(0)))
        .select(*rows.columns, "previous", "changed", "change_no")
    )
