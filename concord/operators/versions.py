"""Every version of each company's register record across successive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.schemas import REGISTER_COLUMNS


def add_delivery(history: DataFrame | None, register: DataFrame, number: int) -> DataFrame:
    """``history`` with the register of delivery ``number``: one row per company and run of equal records.

    first_delivery and last_delivery bound each run.  Only runs that reach the
    delivery before are grouped with the new rows; closed ones pass by unshuffled.
    NULL equals NULL alone.  The last delivery can be added again: what it had
    added is taken back first.
    """
    new = register.select(*REGISTER_COLUMNS, F.lit(number).alias("first_delivery"), F.lit(number).alias("last_delivery"))
    if history is None:
        return new
    before = history.where(F.col("first_delivery") < number).withColumn("last_delivery", F.least("last_delivery", F.lit(number - 1)))
    is_open = F.col("last_delivery") == number - 1
    runs = (
        before.where(is_open)
        .unionByName(new)
        .groupBy(*REGISTER_COLUMNS)
        .agg(F.min("first_delivery").alias("first_delivery"), F.max("last_delivery").alias("last_delivery"))
    )
    return before.where(~is_open).unionByName(runs)
