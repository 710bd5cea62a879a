"""Score texts with a Katz backoff model of word pairs, learned from the same corpus.

Texts are lower-cased (A-Z), cut at ASCII white space and closed by an end token,
which is also the context of a text's first word.

* The lowest order gives a word (its count + 1) / (all tokens + distinct tokens + 1).
* Pairs seen in training have their Good-Turing discounted share of their first
  word's count.  What the discounts leave goes to the words never seen after it,
  in proportion to the lower order, so that the probabilities add up to 1.

Counts are kept as Parquet tables and looked up with joins.  What most texts need
travels to all workers: tokens and pairs that make up at least SHARE of the training
tokens, which are 1 / SHARE at most.  That only saves lookups; scores don't depend on it.

A text's score is summed in two steps.  First every token is scored as if its pair
were unseen, which needs single words alone.  Then each pair that was seen adds
the difference, which is a property of the pair and is stored with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.running import stored
from concord.llm.texts import mixed, utf8, word_hashes

SHARE = 1 / 2_000_000
DISCOUNTED = 5  # pairs seen more often keep their count
BLOCK = 1 << 20  # tokens handled at once
END = np.uint64(0)
SIGN = np.uint64(1 << 63)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches in parts of about BLOCK tokens, with each token and the row of its text."""
    for batch in batches:
        first, held, tokens = 0, 0, []
        for number, text in enumerate(utf8(batch.column("text"))):
            words = text.lower().split()
            tokens.append(np.append(word_hashes(words, len(words)), END))
            held += len(words) + 1
            if held >= BLOCK or number == batch.num_rows - 1:
                rows = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
                yield batch.slice(first, len(tokens)), np.concatenate(tokens), rows
                first, held, tokens = number + 1, 0, []


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _codes(common: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of the word before each token, and of the token.

    Common words, which are in order, have their place from 1; the end token is the
    first.  Other words have their hash as a negative number.
    """
    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
    codes = np.where(common[at] == tokens, at + 1, _signed(tokens | SIGN))
    return np.append(1, codes[:-1]), codes


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of codes: both places, or a negative hash where a word is not common."""
    hashes = mixed(mixed(first.view(np.uint64)) + second.view(np.uint64)) | SIGN
    return np.where((first > 0) & (second > 0), (first << 32) | second, _signed(hashes))


def _discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing discounts of the counts 1 to DISCOUNTED, given how many pairs have each count."""
    of = [times.get(r, 0) for r in range(DISCOUNTED + 2)]
    out = []
    beyond = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / of[1] if of[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * of[r + 1] / (r * of[r]) if of[r] else 1.0
        discount = (turing - beyond) / (1 - beyond) if beyond < 1 else 1.0
        out.append(discount if 0 < discount < 1 else (r - 0.5) / r)  # too few pairs to tell: half a count
    return out


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (doc_id, text) under models of ``training`` (text).

    Returns doc_id, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (add-one counts of single tokens) and score (the backoff model).
    A null text is its end token alone; repeated rows are scored alike.  With
    nothing to learn from, every token is as likely as all others.
    """
    spark = docs.sparkSession

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _blocks(batches):
            found, n = np.unique(tokens, return_counts=True)
            yield pa.record_batch([pa.array(_signed(found)), pa.array(n)], ["token", "n"])

    tokens = stored(training.select("text").mapInArrow(count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "tokens")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = (F.col("n") >= SHARE * total) | (F.col("token") == 0)
    found = tokens.where(is_common).toPandas()
    hashes, counts = found["token"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    if not total:  # the end token is always known
        hashes, counts = np.zeros((2, 1), np.int64)
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    common = spark.sparkContext.broadcast((hashes[order], counts[order]))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _ = common.value
        for _, tokens, _ in _blocks(batches):
            first, second = _codes(known, tokens)
            rare = (first < 0) | (second < 0)
            pairs, n = np.unique(_pair_keys(first[~rare], second[~rare]), return_counts=True)
            columns = [(pairs >> 32, first[rare]), (pairs & 0xFFFFFFFF, second[rare]), (n, np.ones(rare.sum(), np.int64))]
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], ["first", "second", "n"])

    pairs = stored(training.select("text").mapInArrow(count_pairs, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n")), "pairs")
    # Pairs with the count of their second word, where that isn't at hand everywhere.
    rare = tokens.where(~is_common).select(F.col("token").bitwiseOR(F.lit(-(1 << 63))).alias("second"), F.col("n").alias("n_second"))
    rare_seconds = stored(pairs.where("second < 0").join(rare, "second").select("first", "second", "n", "n_second"), "rare-seconds")
    counted = pairs.where("second > 0").withColumn("n_second", F.lit(0).cast("long")).union(rare_seconds)

    mass = total + distinct + 1
    times = {r["n"]: r["times"] for r in pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("times")).collect()}
    discounts = np.append(_discounts(times), 1.0)

    def discounted(n: np.ndarray) -> np.ndarray:
        return n * discounts[np.minimum(n, DISCOUNTED + 1) - 1]

    def lower(second: np.ndarray, n_second: np.ndarray) -> np.ndarray:
        """The lowest order's probability of each word."""
        _, known_counts = common.value
        return (np.where(second > 0, known_counts[np.maximum(second, 1) - 1], n_second) + 1) / mass

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, n, n_second = (c.to_numpy() for c in batch.columns)
            yield pa.record_batch([pa.array(c) for c in (first, n, discounted(n), lower(second, n_second))], ["first", "n", "kept", "lower"])

    # By first word: what a discounted count is divided by, and the weight of the lower order after it.
    n, kept, unseen = F.col("n"), F.col("kept"), 1 - F.col("lower")
    over = (
        F.when(unseen <= 1e-12, kept)  # nothing unseen: all goes to the pairs
        .when(n - kept > 1e-9 * n, n)
        .otherwise(n + 1)  # nothing discounted: one more count for what is unseen
    )
    contexts = stored(
        counted.mapInArrow(weigh, "first long, n long, kept double, lower double")
        .groupBy("first")
        .agg(*(F.sum(c).alias(c) for c in ("n", "kept", "lower")))
        .withColumn("over", over)
        .select("first", "n", F.log10("over").alias("divide"), F.when(unseen > 1e-12, F.log10((1 - kept / F.col("over")) / unseen)).otherwise(0.0).alias("backoff")),
        "contexts",
    )
    found = contexts.where("first > 0").toPandas()
    divide, backoff = np.zeros((2, len(counts) + 1))  # by place; 0 stands for words that are not common
    divide[found["first"].to_numpy(np.int64)] = found["divide"].to_numpy(float)
    backoff[found["first"].to_numpy(np.int64)] = found["backoff"].to_numpy(float)
    model = spark.sparkContext.broadcast((np.append(0, np.log10(counts[order] + 1)), divide, backoff))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each pair adds to a score that took it as unseen; ``weight`` is that of first words that are not common."""
        _, divide, backoff = model.value
        for batch in batches:
            first, second, n, n_second, weight = (c.to_numpy() for c in batch.columns)
            place = np.maximum(first, 0)
            more = np.log10(discounted(n)) - weight - divide[place] - backoff[place] - np.log10(lower(second, n_second))
            yield pa.record_batch([pa.array(_pair_keys(first, second)), pa.array(more)], ["key", "more"])

    # A frequent pair has two common words.
    is_frequent = F.col("n") >= SHARE * total
    after_common = counted.where("first > 0").withColumn("weight", F.lit(0.0))
    after_rare = counted.where("first < 0").join(contexts.where("first < 0").select("first", (F.col("divide") + F.col("backoff")).alias("weight")), "first")
    often = after_common.where(is_frequent).mapInArrow(seen, "key long, more double").toPandas().sort_values("key")
    frequent = spark.sparkContext.broadcast((often["key"].to_numpy(np.int64), often["more"].to_numpy(float)))
    less_often = after_common.where(~is_frequent).union(after_rare).mapInArrow(seen, "key long, more double")

    def at_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sums over common words and frequent pairs."""
        log_counts, _, backoff = model.value
        keys, more = frequent.value
        known, known_counts = common.value
        for batch, tokens, rows in _blocks(batches):
            count = lambda weights: np.bincount(rows, weights, batch.num_rows)
            first, second = _codes(known, tokens)
            place = np.maximum(second, 0)
            base = log_counts[place]
            score = base + backoff[place]  # each token is also what another one follows
            if len(keys):
                pair = _pair_keys(first, second)
                at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
                score = score + np.where(keys[at] == pair, more[at], 0)
            has = np.append(0, known_counts > 0)[place]
            columns = [count(None).astype(np.int64), count(has).astype(np.int64), count(base), count(score)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("row"), *map(pa.array, columns)], ["doc_id", "row", "n_tokens", "n_common", "base", "score"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's other words (their hashes, from 1 << 62) and pairs, to be looked up."""
        keys, _ = frequent.value
        known, _ = common.value
        for batch, tokens, rows in _blocks(batches):
            first, second = _codes(known, tokens)
            pair = _pair_keys(first, second)
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            less = keys[at] != pair if len(keys) else np.ones(len(pair), bool)
            rare = second < 0
            wanted = np.concatenate([_signed(second[rare].view(np.uint64) >> np.uint64(1)), pair[less]])
            of = np.concatenate([rows[rare], rows[less]])
            yield pa.record_batch([batch.column("row").take(pa.array(of)), pa.array(wanted)], ["row", "key"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    summed = keyed.mapInArrow(at_least, f"doc_id {id_type}, row long, n_tokens long, n_common long, base double, score double")
    log_count = F.log10(F.col("n") + 1)
    rare_words = contexts.where("first < 0").select(F.shiftrightunsigned("first", 1).alias("key"), (log_count + F.col("backoff")).alias("more"), log_count.alias("word"))
    table = rare_words.union(less_often.select("key", "more", F.lit(0.0).alias("word")))
    looked_up = (
        keyed.select("row", "text").mapInArrow(others, "row long, key long")
        .join(table, "key")
        .groupBy("row")
        .agg(F.count_if(F.col("word") > 0).alias("known"), F.sum("word").alias("words"), F.sum("more").alias("more"))
    )
    copies = F.count("*").over(Window.partitionBy("row"))
    found_in = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))
    return (
        summed.withColumn("copies", copies)
        .join(looked_up, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + found_in("known").cast("long")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + found_in("words") - F.col("n_tokens") * math.log10(mass)).alias("base_score"),
            (F.col("score") + found_in("more") - F.col("n_tokens") * math.log10(mass)).alias("score"),
        )
    )
