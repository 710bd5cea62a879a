"""Find licence notices in documents with a positional index of rare words.

The index holds, for each licence text, its words that fewest documents have,
with their places in that text.  Where a document has such words, each one votes
for the place at which the licence text would have to begin.  A place with
enough votes is a candidate; it counts if every key phrase of that licence
stands there word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import plain_words, utf8

# Names of licences; wherever one stands, the document mentions that licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of licence notices, each with the phrases that it must keep.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["permission is hereby granted free of charge", "obtaining a copy of this software"]),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ["except in compliance with the license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", ["redistribute it and or modify it under the terms of the gnu general public license"]),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ["gnu lesser general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["for any purpose with or without fee is hereby granted"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software released into the public domain"]),
    ("cc", "This work is licensed under a Creative Commons Attribution", ["licensed under a creative commons"]),
    ("cc", "Licensed under CC BY", ["licensed under cc by"]),
]
RARE_WORDS = 6  # of each notice, in the index
ENOUGH = 0.5  # of their weight, voting for one place


@dataclass
class Template:
    label: str
    words: list[bytes]
    phrases: list[tuple[int, list[bytes]]]  # where each key phrase begins, and its words
    name: bool  # one of NAMES


def _place(words: list[bytes], phrase: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def templates() -> list[Template]:
    names = [Template(label, words := plain_words(name.encode()), [(0, words)], True) for name, label in NAMES.items()]
    notices = []
    for label, text, phrases in NOTICES:
        words = plain_words(text.encode())
        keys = [plain_words(p.encode()) for p in phrases]
        notices.append(Template(label, words, [(_place(words, key), key) for key in keys], False))
    return names + notices


def word_rarity(docs: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each of these words over ``docs`` (text); one number for each comes back."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for text in utf8(batch.column("text")):
                found.update(words.intersection(plain_words(text)))
                total += 1
        rows = [*found.items(), (b"", total)]
        yield pa.record_batch({"word": pa.array([w for w, _ in rows], pa.binary()), "n": pa.array([n for _, n in rows], pa.int64())})

    rows = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(r["word"]): r["n"] for r in rows}
    total = counts.pop(b"", 0)
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1 for word in words}


class RareWordIndex:
    """Postings (template, place in it, weight) of the rarest words of every template."""

    def __init__(self, known: list[Template], rarity: dict[bytes, float]) -> None:
        self.templates = known
        self.postings: dict[bytes, list[tuple[int, int, float]]] = defaultdict(list)
        self.weight = []
        for number, template in enumerate(known):
            places = sorted(range(len(template.words)), key=lambda i: (-rarity[template.words[i]], i))
            chosen = places[: 1 if template.name else RARE_WORDS]
            for place in chosen:
                word = template.words[place]
                self.postings[word].append((number, place, rarity[word]))
            self.weight.append(sum(rarity[template.words[place]] for place in chosen))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, start, share of its rare words in place) for every licence text in these words."""
        if self.postings.keys().isdisjoint(words):
            return []
        votes: dict[tuple[int, int], float] = defaultdict(float)
        for at, word in enumerate(words):
            for number, place, weight in self.postings.get(word, ()):
                votes[number, at - place] += weight
        found = []
        for (number, start), weight in votes.items():
            share = min(1.0, weight / self.weight[number])
            if share >= ENOUGH and all(
                start + at >= 0 and words[start + at : start + at + len(phrase)] == phrase
                for at, phrase in self.templates[number].phrases
            ):
                found.append((number, start, share))
        return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence names and notices in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where one of NAMES stands),
    first_word and last_word (the first and last of these places, in words from
    0; null without any), base_labels (their licences), labels (with those of
    the notices found; both distinct, sorted, comma-joined, empty without any)
    and score (the largest share of a found text's rare words that are in place;
    0 without any).  Null and empty texts have no words.
    """
    known = templates()
    index = RareWordIndex(known, word_rarity(docs, {word for template in known for word in template.words}))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
        "last_word long, base_labels string, labels string, score double"
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column("text")):
                words = plain_words(text)
                found = index.find(words)
                named = [start for number, start, _ in found if known[number].name]
                base = {known[number].label for number, _, _ in found if known[number].name}
                labels = {known[number].label for number, _, _ in found}
                rows.append((len(words), len(named), min(named, default=None), max(named, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), max((share for *_, share in found), default=0.0)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(scanned, schema)
