"""Group spelling variants: words one letter apart, of which one is far more frequent.

Words that differ by one inserted, deleted or replaced letter share all that comes
before it and all that comes after.  They are found in a trie of the vocabulary,
kept as a table of edges (node, step, child), once for words read forwards and
once for words read backwards; an edit in the first half of a word is one in the
second half of the word read backwards.

1. A word follows its own path to its middle.  From each node on, it spends its
   edit: it steps to another child than its own, or leaves out a letter.
2. The frontier of states (word, node, letters ahead) then joins the edge table
   level by level; a level is twice as long as the one before.  States that leave
   the trie are gone.
3. States that end on a word's last node are neighbours.

A node's number combines those of its letters and their places, so a step is one
exclusive or.  Neighbours are compared letter by letter at the end.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.running import stored
from concord.llm.texts import mixed, utf8

LEAST_LETTERS = 7
LEAST_TIMES = 2
MORE_FREQUENT = 10
FLUSH_WORDS = 500_000  # distinct words counted in a Python worker before they go back to Spark
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, lose_one_in: int = 0) -> DataFrame:
    """(word, n): the words of at least ``least_letters`` letters in ``docs`` (doc_id, text), and how often they occur.

    Words are runs of ASCII letters and U+00C0 to U+00FF, with A-Z lower-cased.
    Null and empty texts have none; repeated rows count each.  With
    ``lose_one_in``, one in so many occurrences loses a letter, chosen by the crc32
    of ``<doc_id>:<word>``, which gives variants whose right form is known.
    """
    runs = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf]){%d,}" % least_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("id"), utf8(batch.column("text"))):
                words = runs.findall(text.lower())
                if lose_one_in:
                    start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                    for number, word in enumerate(words):
                        chance = zlib.crc32(word, start)
                        if not chance % lose_one_in:
                            letters = word.decode()
                            at = chance % len(letters)
                            words[number] = (letters[:at] + letters[at + 1 :]).encode() if len(letters) > least_letters else None
                counts.update(words)
                if len(counts) > FLUSH_WORDS:
                    counts.pop(None, None)
                    yield rows(counts)
                    counts = Counter()
        counts.pop(None, None)
        yield rows(counts)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Paths:
    """The ways of many words through the trie, as flat arrays over all their letters."""

    def __init__(self, words: pa.Array, backwards: bool) -> None:
        texts = [w[::-1] for w in words.to_pylist()] if backwards else words.to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(texts)), self.lengths)
        self.place = np.arange(len(self.word)) - self.first[self.word]
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        seed = self.place.astype(np.uint64) * np.uint64(2) + np.uint64(backwards)
        self.steps, earlier = (mixed(mixed(letters + s * _PLACE) + s) for s in (seed, seed - np.uint64(2)))
        none = np.zeros(1, np.uint64)
        self.total, self.total_earlier = (np.concatenate([none, np.bitwise_xor.accumulate(x)]) for x in (self.steps, earlier))
        self.nodes = self.total[:-1] ^ self.total[self.first[self.word]]  # before each letter
        self.ends = self.total[self.first + self.lengths] ^ self.total[self.first]
        self.late = np.flatnonzero(self.place >= (self.lengths[self.word] + backwards) // 2)

    def ahead(self, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What leads from behind each late letter to its word's end, in levels of 1, 2, 4 and more letters; and how many levels."""
        rest = (self.lengths[self.word] - self.place - 1)[self.late]
        levels = np.ceil(np.log2(rest + 1)).astype(np.int64)
        of = np.repeat(np.arange(len(rest)), levels)
        level = np.arange(len(of)) - (np.cumsum(levels) - levels)[of]
        start, stop = ((1 << level) - 1, np.minimum((2 << level) - 1, rest[of]))
        behind = self.late[of] + 1
        return total[behind + start] ^ total[behind + stop], levels


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct ``words`` (word) that are one edit apart, both ways round."""
    named = stored(words.select("word", F.monotonically_increasing_id().alias("id")), "vocabulary")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for backwards in (False, True):
                paths = Paths(batch.column("word"), backwards)
                late = np.flatnonzero(paths.place >= paths.lengths[paths.word] // 2)
                yield pa.record_batch([_signed(paths.nodes[late]), _signed(paths.steps[late])], ["node", "step"])

    def last_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for backwards in (False, True):
                yield pa.record_batch([_signed(Paths(batch.column("word"), backwards).ends), batch.column("id")], ["node", "near"])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for backwards in (False, True):
                paths = Paths(batch.column("word"), backwards)
                ids, nodes = batch.column("id").take(pa.array(paths.word[paths.late])), _signed(paths.nodes[paths.late])
                for total, own in ((paths.total, paths.steps[paths.late]), (paths.total_earlier, np.zeros(len(paths.late), np.uint64))):
                    ahead, levels = paths.ahead(total)
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(levels)]), pa.int32()), _signed(ahead))
                    yield pa.record_batch([ids, nodes, _signed(own), lists], ["id", "node", "own", "ahead"])

    trie = stored(named.mapInArrow(edges, "node long, step long").distinct(), "trie")
    child = F.col("node").bitwiseXOR(F.col("step"))
    nodes = trie.select(child.alias("node"))
    ends = named.mapInArrow(last_nodes, "node long, near long")

    starts = named.mapInArrow(edited, "id long, node long, own long, ahead array<long>")
    replaced = starts.where("own <> 0").join(trie, "node").where("step <> own").select("id", child.alias("node"), "ahead")
    frontier = replaced.union(starts.where("own = 0").select("id", "node", "ahead"))  # 0: the letter is left out
    found = []
    while True:
        further = frontier.where("size(ahead) > 0").select("id", F.col("node").bitwiseXOR(F.col("ahead")[0]).alias("node"), F.expr("slice(ahead, 2, size(ahead))").alias("ahead"))
        arrived = frontier.where("size(ahead) = 0").join(ends, "node").select("id", "near")
        found.append(stored(arrived.where("id <> near"), "neighbours"))
        frontier = stored(further.join(nodes, "node", "left_semi"), "frontier")
        if frontier.isEmpty():
            break
    one_way = reduce(DataFrame.union, found)
    both = one_way.union(one_way.select("near", "id")).distinct()
    texts = named.select(F.col("id").alias("near"), F.col("word").alias("near_word"))
    pairs = both.join(named, "id").join(texts, "near").select("word", F.col("near_word").alias("near"))
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(counts: DataFrame, least_times: int = LEAST_TIMES, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``counts`` (word, n) with n of at least ``least_times``.

    ``n_near`` counts the words one edit apart.  ``form`` is the most frequent of
    them, the first in code-point order among equals, if it is at least
    ``more_frequent`` times as frequent as the word.  ``root`` is where a chain of
    forms ends; a word without a form is its own root.
    """
    words = stored(counts.where(F.col("n") >= least_times).select("word", "n"), "words")
    near_counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = neighbours(words).join(near_counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= more_frequent * F.col("n")
    rows = stored(
        words.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "forms",
    )
    # Each round doubles the part of a chain that is known; a form is more frequent, so chains end.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
