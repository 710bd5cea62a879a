"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

Terms are words that toxic documents have far more often than others.  They form
a trie; a Levenshtein automaton for each word of a text runs through it and finds
terms within MISSPELLED edits.  The words around a match tell quoted terms from
abuse.  A logistic regression weighs exact, misspelled and quoted matches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import plain_words

LEARN_FROM = 20_000  # labelled documents at most
MOST_TERMS = 2_000
LEAST_ODDS = 3.0  # logarithm of how much more often toxic documents have a term
MISSPELLED = 1
FUZZY_LETTERS = 5  # shorter terms must match exactly
CONTEXT = 5  # words on either side
KEPT_WORDS = 500_000  # remembered in each Python worker; then it starts afresh
QUOTES = re.compile("[\"“”„«»‘’]")


def lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms and their log odds from ``sample`` (text, toxic), MOST_TERMS at most."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{b"", *plain_words((text.as_py() or "").lower().encode())} for text in batch.column("text")]
            words = pa.array([word for words in found for word in words], pa.binary())
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(words) for words in found])
            yield pa.record_batch([words.cast(pa.string()), pa.array(toxic, pa.int64())], ["word", "toxic"])

    counts = (
        sample.select("text", "toxic")
        .mapInArrow(distinct_words, "word string, toxic long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    documents = counts.where("word = ''").first()  # every document counts once for the empty word
    if documents is None:
        return {}
    toxic, clean = documents["toxic"], documents["clean"]
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    often = min(5, max(2, toxic // 10))
    terms = counts.withColumn("odds", odds).where((F.col("toxic") >= often) & (F.col("odds") >= LEAST_ODDS) & (F.length("word") > 2))
    return {r["word"]: r["odds"] for r in terms.orderBy(F.desc("odds"), "word").limit(MOST_TERMS).collect()}


def _within(trie: dict, word: str) -> Iterator[str]:
    """Terms of a trie that are MISSPELLED edits or fewer away from ``word``.

    A state (place, edits) of the word's automaton says that the trie's letters
    so far match the word up to that place with so many edits.
    """
    stack = [(trie, {(0, 0)})]
    while stack:
        node, states = stack.pop()
        for letter, child in node.items():
            if not letter:
                if any(edits + len(word) - place <= MISSPELLED for place, edits in states):
                    yield from child
                continue
            after = set()
            for place, edits in states:
                for skipped in range(MISSPELLED - edits + 1):
                    if word[place + skipped : place + skipped + 1] == letter:
                        after.add((place + skipped + 1, edits + skipped))
                if edits < MISSPELLED:
                    after.update({(place, edits + 1), (min(place + 1, len(word)), edits + 1)})
            if after:
                stack.append((child, after))


class Terms:
    """The lexicon as tries, searched with Levenshtein automata.

    One edit leaves either the first or the second half of a term as it was.  So
    terms with the same first half share a trie of their second halves, and the
    other way round, and the automaton runs through few of them.
    """

    def __init__(self, odds: dict[str, float]) -> None:
        self.odds, self.begins, self.ends = odds, {}, {}
        for term in odds:
            half = len(term) // 2
            if len(term) >= FUZZY_LETTERS:
                for tries, same, other in ((self.begins, term[:half], term[half:]), (self.ends, term[half:], term[:half])):
                    node = tries.setdefault(same, {})
                    for letter in other:
                        node = node.setdefault(letter, {})
                    node.setdefault("", []).append(term)
        self.begin_sizes, self.end_sizes = ({len(same) for same in tries} for tries in (self.begins, self.ends))
        self.known: dict[bytes, tuple[float, bool] | None] = {}

    def nearest(self, word: str) -> str | None:
        """The term of most weight that is MISSPELLED edits or fewer away."""
        found: list[str] = []
        for size in self.begin_sizes:
            if trie := self.begins.get(word[:size]):
                found += _within(trie, word[size:])
        for size in self.end_sizes:
            if trie := self.ends.get(word[-size:]):
                found += _within(trie, word[:-size])
        return max(found, key=lambda term: (self.odds[term], term), default=None)

    def match(self, word: bytes) -> tuple[float, bool] | None:
        """The weight of the term that a word stands for, and whether it is spelled as such."""
        if word not in self.known:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            text, found = word.decode("utf-8", "replace"), None
            if text in self.odds:
                found = self.odds[text], True
            elif len(text) >= FUZZY_LETTERS - MISSPELLED:
                term = self.nearest(text)
                found = term and (self.odds[term], False)
            self.known[word] = found
        return self.known[word]

    def features(self, text: str) -> list[float]:
        """Weights of exact, misspelled and quoted matches, how dense the exact ones are, and whether there are any."""
        lowered = text.lower()
        words = plain_words(lowered.encode())
        matched = {word: found for word in set(words) if (found := self.match(word))}
        if not matched:
            return [0.0] * 5
        exact = misspelled = quoted = 0.0
        in_quotes = self._quoted(lowered, matched) if QUOTES.search(lowered) else {}
        for word in filter(matched.__contains__, words):
            weight, spelled = matched[word]
            if in_quotes.get(word):
                in_quotes[word] -= 1
                quoted += weight
            elif spelled:
                exact += weight
            else:
                misspelled += weight
        return [math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), 100 * exact / len(words), float(exact > 0)]

    def _quoted(self, text: str, matched: Iterable[bytes]) -> dict[bytes, int]:
        """How often each matched word has quotation marks on both sides of it within CONTEXT words."""
        tokens, found = text.split(), {}
        for i, token in enumerate(tokens):
            for word in plain_words(token.encode()):
                if word in matched:
                    before, _, after = token.partition(word.decode("utf-8", "replace"))
                    left = " ".join([*tokens[max(0, i - CONTEXT) : i], before])
                    right = " ".join([after, *tokens[i + 1 : i + 1 + CONTEXT]])
                    if QUOTES.search(left) and QUOTES.search(right):
                        found[word] = found.get(word, 0) + 1
        return found


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for each row of ``docs`` (doc_id, text); score is from 0 to 1.

    Terms and weights are learned from the documents that ``labels`` (doc_id,
    toxic) names, or from LEARN_FROM of them, chosen by a hash of their id.  Rows
    without a label are not learned from; without any, every score is 0.5.  Null
    and empty texts score as texts without matches do.
    """
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LEARN_FROM)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    odds = lexicon(sample)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(odds)
        for batch in batches:
            rows = [terms.features(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [batch.schema.names[0], "features"])

    learned = sample.select("toxic", "text").mapInArrow(measured, "toxic long, features array<double>").toPandas()
    weights = _fit(np.array(learned["features"].tolist()), learned["toxic"].to_numpy()) if len(learned) else np.zeros(6)

    scored = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")
    total = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return scored.select("doc_id", (1 / (1 + F.exp(-total))).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
