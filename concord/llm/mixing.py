"""Mix a corpus so that its sources reach target shares of all words.

Sources, in code-point order with the missing source last, weigh 1, 2, 3, 1, 2,
3 and so on, and share as many words as the corpus has.  No source is asked for
more than MOST times its own words; what that frees is shared again by weight.

Documents are then drawn by systematic sampling.  Every document of a source
expects the same number of copies.  Laid end to end in order of size, from one
random offset, these expectations cross whole numbers; each crossing takes the
document once.  So copies differ by at most one, and large and small documents
are taken alike, which keeps a source's words near its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.running import stored, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_no, source_size, target) from the rows (source, size) of all documents.

    Targets are the smaller of MOST times the source's size and a common level
    times its weight; the level is where they add up to all words.  The windows
    here see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS) + 1))
        .withColumn("most", F.col("source_size") * MOST)
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    everywhere = Window.partitionBy()
    by_level = Window.orderBy("full_at", "source_no")
    rest = F.sum("source_size").over(everywhere) - F.coalesce(
        F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    level = rest / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere))
        .select(
            "source",
            "source_no",
            "source_size",
            F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _drawn(docs: DataFrame, seed: int, carried: list[Column]) -> DataFrame:
    """``docs`` (doc_id, text, source) as their sizes, targets and copies, with the ``carried`` columns."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"), *carried)
    targets = source_targets(sizes)
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")]
    counted = with_running_total(placed.withColumn("one", F.lit(1)), "one", order, ["source_no"])
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    crossed = F.floor((F.col("before") + 1) * rate + offset) - F.floor(F.col("before") * rate + offset)
    return counted.withColumn("copies", crossed.cast("long"))


def document_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for each row of ``docs`` (doc_id, text, source).

    A null text has size 0.  Repeated rows are drawn each on their own.  The
    same rows and seed give the same copies.
    """
    return _drawn(docs, seed, []).select("doc_id", "size", "source", "source_size", "target", "copies")


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; rows with one doc_id, or none, are drawn each on their own."""
    numbered = stored(docs.select(F.struct(*docs.columns).alias("_row"), F.monotonically_increasing_id().alias("_number")), "numbered")
    copies = _drawn(numbered.select("_row.doc_id", "_row.text", "_row.source", "_number"), seed, [F.col("_number")])
    taken = copies.where("copies > 0").select("_number", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return numbered.join(taken, "_number").select("_row.*")
