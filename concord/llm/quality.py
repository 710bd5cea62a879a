"""Quality rules, and how much a text's wording resembles trusted documents.

Words and pairs of neighbouring words are hashed into BUCKETS buckets.  Two
multinomial models count them: one over the whole corpus, one over the trusted
documents in it.  A text's score is the mean logarithm of how much likelier its
words and pairs are under the trusted model.  Ordinary texts score about 0; texts
below LEAST_SCORE are rejected, and so are those that fail the rules.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEATED = 8  # words in a window that counts as repeated when found twice
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words in repeated windows
BUCKETS = 1 << 18
PRIOR = 20  # counts of each bucket taken to be split like the whole, so that few counts weigh little
TRUST = 20_000  # trusted documents that the model counts, at most
LEAST_SCORE = -0.15  # good texts that the model hasn't counted as trusted score down to about -0.14
REPORT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
SCALE = 1_000_000  # weights are whole millionths, so sums don't depend on their order


def _joined(hashes: str, apart: int) -> Column:
    """A hash of every two elements that stand ``apart`` in an array of hashes."""
    count = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), count), F.slice(hashes, F.lit(apart + 1), count), lambda a, b: F.xxhash64(a, b))


def _word_hashes(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the text's words as hashes: one array of single words, one of neighbouring pairs."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return docs.select(*keep, F.transform(words, lambda word: F.xxhash64(word)).alias("ones")).withColumn("twos", _joined("ones", 1))


def bucket_weights(docs: DataFrame, trusted: DataFrame, name: str = "doc_id") -> list[int]:
    """The log likelihood ratio of each bucket, trusted documents against all of ``docs`` (doc_id, text).

    ``trusted`` has the doc_ids of trusted documents; TRUST of them, chosen by hash,
    are counted.  ``name`` is where ``docs`` have that id.
    """
    chosen = trusted.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(TRUST)
    known = docs.join(F.broadcast(chosen), F.col(name) == F.col("_id"), "left").withColumn("known", F.col("_id").isNotNull().cast("long"))
    counts = (
        _word_hashes(known, "known")
        .select("known", F.explode(F.concat("ones", "twos")).alias("hash"))
        .groupBy(F.pmod("hash", F.lit(BUCKETS)).alias("bucket"))
        .agg(F.count("*").alias("n"), F.sum("known").alias("trusted"))
        .toArrow()  # BUCKETS rows at most, which take ten times the memory as Row objects
    )
    buckets, n, of_trusted = (column.to_pylist() for column in counts.columns)
    share = sum(of_trusted) / max(1, sum(n))
    weights = [0] * BUCKETS
    for bucket, total, part in zip(buckets, n, of_trusted) if share else ():
        weights[bucket] = round(SCALE * math.log((part + PRIOR * share) / (total + PRIOR) / share))
    return weights


def quality_report(docs: DataFrame, trusted: DataFrame, name: str = "doc_id") -> DataFrame:
    """Counts, score and verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in windows of REPEATED words found twice or more in the text),
    base_failed (fewer than LEAST_WORDS words, or more than MOST_REPEATED percent
    of them repeated), kept and score.  A null text has no words.  Without trusted
    documents every score is 0.  doc_id may hold a whole row; ``name`` then tells
    where in it the id that ``trusted`` (doc_id) refers to is.
    """
    weights = ",".join(map(str, bucket_weights(docs, trusted, name)))
    weight = F.split(F.lit(weights), ",").cast("array<int>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))

    # One use of the weights only: the plan, which Spark keeps for each query, spells them out wherever they are used.
    total = F.aggregate(F.concat("ones", "twos"), F.lit(0).cast("long"), lambda sum_, h: sum_ + weight[F.pmod(h, F.lit(BUCKETS)).cast("int")])

    counted = (
        _word_hashes(docs, "doc_id", "text")
        .withColumn("fours", _joined("twos", 2))
        .withColumn("windows", _joined("fours", 4))
        .select(
            "doc_id",
            F.size("ones").cast("long").alias("n_words"),
            F.char_length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            lines.alias("lines"),
            "windows",
            F.coalesce(F.try_divide(total, F.size("ones") + F.size("twos")) / SCALE, F.lit(0.0)).alias("score"),
        )
    )
    # Windows with their places, in order of hash: equal ones are neighbours.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    covered = F.zip_with("places", F.slice("places", F.lit(2), F.size("places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEATED)), F.lit(REPEATED)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        counted.withColumn("placed", F.when(some, placed))
        .withColumn("places", F.when(F.col("placed").isNotNull(), places))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda sum_, n: sum_ + n), F.lit(0)).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))
        # A generator, so that a filter on the verdict isn't moved below the steps above, which would repeat them.
        .select("doc_id", F.inline(F.array(F.struct(*REPORT))))
    )
