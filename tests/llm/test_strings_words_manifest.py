"""Repeated byte strings, spelling variants and the Merkle manifest, each against a plain version of itself."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from concord.llm import merkle, repeated_strings, spelling

DOCS = "doc_id long, text string"


def _without_repeats(texts: list[bytes], window: int) -> list[tuple[int, int, int, bytes]]:
    starts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if starts[text[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("window, per_range", [(16, repeated_strings._PER_RANGE), (40, repeated_strings._PER_RANGE), (40, 20)])
def test_repeated_strings_equal_a_count_of_every_window(spark, monkeypatch, window, per_range):
    monkeypatch.setattr(repeated_strings, "_PER_RANGE", per_range)
    rng = random.Random(window)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (window - 1, window, window + 3, 3 * window, 9 * window)]
    texts = [letters(rng.randrange(60)) + rng.choice(shared) + letters(rng.randrange(60)) + rng.choice(shared) for _ in range(60)]
    texts += [None, "", "a", "x" * 300, "x" * window, "ab" * 100, texts[0], texts[0], shared[3] * 4]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, texts[0]), (None, texts[2]), (None, None)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], DOCS + ", spans string").repartition(5)
    found = repeated_strings.remove_repeated_strings(docs, window).collect()
    expected = _without_repeats([(t or "").encode() for _, t in rows], window)
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=key) == sorted(((r[0], *e) for r, e in zip(rows, expected)), key=key)


def test_one_string_in_a_third_of_all_documents(spark):
    common = "the same notice in many documents, word for word"
    docs = spark.range(600).selectExpr("id AS doc_id", f"concat(md5(string(id)), IF(id % 3 = 0, '{common}', ''), sha1(string(id))) AS text")
    found = repeated_strings.remove_repeated_strings(docs, 40)
    assert found.groupBy("n_removed").count().orderBy("n_removed").collect()[0]["count"] == 400
    assert found.where("doc_id % 3 = 0").agg(F.min("n_removed")).first()[0] >= len(common)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert repeated_strings.remove_repeated_strings(docs).count() == 0
    assert spelling.spelling_variants(spelling.count_words(docs)).count() == 0
    assert merkle.manifest(docs, ["doc_id", "text"], "text", "doc_id").count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    base = ["notwendig", "separate", "réservation", "aaaaaaaa", "aaaaaaa", "abababab", "q" * 300]
    counts = {word: 1000 for word in base}
    for word in base * 12:
        at, letter = rng.randrange(len(word)), rng.choice("abé")
        counts[rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] = rng.choice([1, 2, 9, 100, 101])
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if kept[f] >= 10 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert sorted(map(tuple, found)) == sorted((w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items())


def test_words_are_whole_runs_and_lost_letters_are_known(spark):
    docs = spark.createDataFrame([(1, "Straße-Übungen MOTORWAY motorway1 short"), (1, "motorway"), (2, None), (None, "")], DOCS)
    # U+00C0 to U+00FF holds ß and Ü; only A-Z is lower-cased.
    assert dict(map(tuple, spelling.count_words(docs, 6).collect())) == {"straße": 1, "Übungen": 1, "motorway": 3}
    every = spelling.count_words(docs, 6, lose_one_in=1)
    assert {len(w) for w, _ in map(tuple, every.collect())} == {6, 7}  # straße is too short without a letter


def _plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    witnesses, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for child in run:
                for leaf in below[child]:
                    witnesses[leaf].append(("".join(nodes[run[0] : child]), "".join(nodes[child + 1 : run[-1] + 1])))
        nodes, below = [merkle.digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], witnesses


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9, 63, 64, 65, 513, 1100])
def test_growing_tree_equals_one_built_level_by_level(size):
    leaves = [merkle.digest(str(i)) for i in range(size)]
    tree = merkle.Appender()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.root()
    assert (root, tree.witnesses) == _plain_tree(leaves)
    assert all(merkle.fold(leaf, witness) == root for leaf, witness in zip(leaves, tree.witnesses))


def test_trees_of_many_blocks_equal_one_tree(spark):
    sizes = {"a": 1, "b": 8, "c": 65, "d": 700}
    leaves = {t: [merkle.digest(t, str(i)) for i in range(n)] for t, n in sizes.items()}
    rows = spark.createDataFrame([(t, i, leaf) for t, some in leaves.items() for i, leaf in enumerate(some)], "tree string, place long, leaf string")
    found = merkle.witnessed(rows, block_levels=1).collect()
    assert len(found) == sum(sizes.values())
    for tree, some in leaves.items():
        root, witnesses = _plain_tree(some)
        mine = sorted((r for r in found if r["tree"] == tree), key=lambda r: r["place"])
        assert {(r["subroot"], r["root"]) for r in mine} == {(root, root)}
        assert [[tuple(step) for step in r["witness"]] for r in mine] == witnesses


def test_manifest_finds_changed_rows_only(spark):
    rows = [(i, f"Text {i}" if i % 5 else None, ["de", "en", None][i % 3], "x") for i in range(200)]
    rows += [(3, "Text 3", "de", "x"), (3, "Text 3", "de", "x"), (None, "", None, "x")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, leaf string")
    received = {"text": F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text"))}
    found = merkle.manifest(docs, ["doc_id", "text", "lang"], "lang", "doc_id", received).collect()
    assert len(found) == len(rows) and len({r["root"] for r in found}) == 1 and len({r["subroot"] for r in found}) == 3
    assert {r["doc_id"] for r in found if not r["verified"]} == {i for i in range(0, 200, 7) if i % 5}
    value = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    assert {r["leaf"] for r in found} == {sha256("".join(map(value, r[:3])).encode()).hexdigest() for r in rows}
