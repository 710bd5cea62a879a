"""Register companies whose names resemble those of live companies that the register lacks.

Names are compared by their distinct three-character parts, listed from the rarest to
the most common.  If two names share at least a given share of all their parts, the
first one that they share comes early in both lists.  So only names that meet in such
a part are compared: no pair is lost, and parts that most names have, as in
"LIMITED", bring few names together.

The higher the share, the fewer names meet.  So the search starts with very similar
names, and goes on to a lower share only for those that found none.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.json import field_text
from concord.functions.text import UNICODE_WHITESPACE, strip_ws
from concord.operators.fetches import evaluate_once
from concord.operators.pairing import KEY, live_documents
from concord.session import shared_dir

PART = 3
# Least similarity of each search, in hundredths; below the last there is no link.
LEVELS = (90, 80, 65, 50)


def comparable(name: str) -> Column:
    """The name in lower case with single spaces; NULL when it is too short to have a part."""
    text = strip_ws(F.regexp_replace(F.lower(name), f"[{UNICODE_WHITESPACE}]+", " "))
    return F.when(F.length(text) >= PART, text)


def parts(text: str) -> Column:
    """The distinct parts of a text, each as one number made of its code points (21 bits each)."""
    code = lambda at: F.ascii(F.substring(F.col(text), at, F.lit(1))).cast("bigint")
    starts = F.sequence(F.lit(1), F.length(text) - (PART - 1))
    return F.array_distinct(F.transform(starts, lambda at: reduce(lambda a, b: a * 2**21 + b, [code(at + i) for i in range(PART)])))


def with_parts(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names`` with their parts, the rarest first, and the number of parts."""
    part = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "part")
    return (
        names.withColumn("part", F.explode(parts("text")))
        .join(counts, "part", "left")
        .groupBy(*names.columns)
        .agg(F.sort_array(F.collect_list(part))["part"].alias("parts"))
        .withColumn("size", F.size("parts"))
    )


def _first_shared(names: DataFrame, least: int) -> DataFrame:
    """A row for each part that can be the first one shared with a name of at least this similarity."""
    return names.select("*", F.posexplode("parts").alias("at", "part")).where((F.col("size") - F.col("at")) * 100 >= least * F.col("size"))


def compared_names(wanted: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """The pairs of names that may reach ``least`` hundredths, with the parts they share.

    Rows are dealt by part and size into a fixed number of tasks: they are few bytes
    but much work, so tasks must not be merged by size.
    """
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = F.sequence(F.ceil(F.col("live_size") * least / 100).cast("int"), F.floor(F.col("live_size") * 100 / least).cast("int"))
    ours = _first_shared(wanted, least).withColumnsRenamed({c: f"live_{c}" for c in ("text", "parts", "size", "at")})
    ours = ours.withColumn("size", F.explode(sizes)).repartition(tasks, "part", "size")
    theirs = _first_shared(known.drop("text"), least).repartition(tasks, "part", "size")
    can_share = F.least(F.col("live_size") - F.col("live_at"), F.col("size") - F.col("at"))
    met = theirs.join(ours, ["part", "size"]).where(can_share * (100 + least) >= least * (F.col("size") + F.col("live_size")))
    keep = ["live_text", "live_size", "size", "company", "companies", "part"]
    pairs = evaluate_once(met, keep, [F.array_intersect("parts", "live_parts").alias("shared")])
    return pairs.where(F.col("shared")[0] == F.col("part"))  # names that meet in several parts count once


def _closest(wanted: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """For each wanted name that some known name resembles at least this much: the greatest similarity and who has it."""
    shared = F.size("shared")
    either = F.col("size") + F.col("live_size") - shared
    return (
        compared_names(wanted, known, least)
        .where(shared * 100 >= least * either)
        .groupBy(F.col("live_text").alias("text"), (shared / either).alias("similarity"))
        .agg(F.min("company").alias("company"), F.sum("companies").alias("equally_close"))
        .groupBy("text")
        .agg(F.max(F.struct("similarity", "company", "equally_close")).alias("best"))
    )


def similar_register_names(register: DataFrame, live: DataFrame) -> DataFrame:
    """For each live company that the register lacks, the register company with the most similar name.

    Similarity is the share of parts that both names have among those that either
    has.  Below one half there is no link.  Ties go to the smallest number, and
    equally_close counts the companies that reach the greatest similarity.  Equal
    names are compared once, however many companies bear them.
    """
    shared_dir(register.sparkSession)  # names a checkpoint folder where the session has none
    missing = live_documents(live).join(register.select(KEY), KEY, "left_anti")
    unlinked = missing.select(KEY, field_text(F.col("profile"), "$.company_name").alias("name_api")).withColumn("text", comparable("name_api"))
    company = F.struct(F.col(KEY).alias("register_number"), F.col("company_name").alias("register_name"))
    names = (
        register.select(comparable("company_name").alias("text"), company.alias("company"))
        .where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("company").alias("company"), F.count("*").alias("companies"))
    )
    counts = names.select(F.explode(parts("text")).alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    known = with_parts(names, counts).persist(StorageLevel.MEMORY_AND_DISK)
    wanted = with_parts(unlinked.where(F.col("text").isNotNull()).select("text").distinct(), counts).checkpoint()
    found = []
    try:
        for least in LEVELS:
            found.append(_closest(wanted, known, least).checkpoint())
            wanted = wanted.join(found[-1], "text", "left_anti")
    finally:
        known.unpersist()
    return unlinked.join(reduce(DataFrame.unionByName, found), "text", "left").select(
        KEY, "name_api", "best.company.register_number", "best.company.register_name", "best.similarity",
        F.coalesce("best.equally_close", F.lit(0)).alias("equally_close"),
    )
