"""The first ``n`` rows of a DataFrame in a total order, for trial runs and capped refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.session import shared_dir

# Up to this many rows, a top-n (per-partition top-n, then one final top-n
# task) is cheapest.  Beyond it the final task would hold too many rows, so
# the rows are ranked in a distributed sort instead.
TOP_N_LIMIT = 100_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def first_rows(df: DataFrame, order: list[Column | str], n: int | None, top_n_limit: int = TOP_N_LIMIT) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; ``n`` of None or 0 means every row.

    Rows tied on ``order`` may be cut at the boundary in any order.
    """
    if not n:
        return df
    if n <= top_n_limit:
        return df.orderBy(*order).limit(n)
    return _ranked_prefix(df, order, n)


def _ranked_prefix(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """Exact prefix without a single-task top-n: range-partition and sort, then rank by partition offsets.

    The sorted rows are checkpointed (to the session's checkpoint folder) so
    partition membership and row ids stay fixed between the count and the
    filter.  Only one count per partition reaches the driver.
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    cols = list(df.columns)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted((r["_part"], r["count"]) for r in ordered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    position = F.col("_offset") + (F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
    # One row per partition: a bounded side, safe to broadcast.
    return ordered.join(F.broadcast(offset_df), "_part").where(position < n).select(*cols)


def prefix_cutoff(df: DataFrame, order: list[str], n: int, top_n_limit: int = TOP_N_LIMIT) -> tuple | None:
    """The ``n``-th smallest distinct value of the ``order`` columns, or None when there are fewer than ``n``.

    Rows may repeat (copies of one line).  Only these columns are shuffled, and
    one row comes back.  The columns must not be NULL.
    """
    first = first_rows(df.select(*order).distinct(), list(order), n, top_n_limit)
    found = first.agg(F.max(F.struct(*order)).alias("last"), F.count(F.lit(1)).alias("n")).first()
    return tuple(found["last"]) if found["n"] >= n else None


def up_to(order: list[str], cutoff: tuple) -> Column:
    """Rows whose ``order`` values sort at or before ``cutoff`` (lexicographic, columns not NULL)."""
    cond = None
    for i in reversed(range(len(order))):
        col, value = F.col(order[i]), F.lit(cutoff[i])
        cond = (col <= value) if cond is None else ((col < value) | ((col == value) & cond))
    return cond
