"""Every operator against a plain Python version, on small texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from concord.llm import (
    backoff_model,
    decontaminate,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
)
from concord.llm.components import connected_components

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Extra columns whose names the operators also use.
SCHEMA = "doc_id long, text string, source string, n_words string, score string, row string"
LETTERS = random.Random(5)
VOCABULARY = ["".join(LETTERS.choices("abcdefgh", k=LETTERS.randint(2, 7))) for _ in range(150)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def texts():
    """Invented texts by id: plain ones, copies, near copies, shared passages, and odd ones."""
    base, passage = prose(1, 120), prose(2, 50)
    near = base.split()
    near[60] = "changed"
    found = [prose(i, 30 + i) for i in range(20, 50)]
    found += [base, base, " ".join(near), base.upper(), f"{prose(3, 40)} {passage}\n{prose(4, 30)}", f"{passage} {prose(5, 60)}"]
    found += [None, "", " \t\n", "one", "One two three", "one  two three", "é Ü\x00ß <|endoftext|> 'S 12a b c  ", "same line\nsame line\n\nsame line"]
    found += [f"{prose(6, 9)} {prose(6, 9)} {prose(6, 9)} tail", prose(7, 30_000), "x" * 50_000]
    return dict(enumerate(found))


TEXTS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 4}", "x", "y", "z") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_licenses(spark, none):
    mit = licenses.NOTICES[0][1]
    rows = [(1, "The MIT License. See the mit/license!"), (2, f"# {mit}\n# MIT"), (3, None), (4, "GNU General Public License, Apache License"), (5, "license mit"), (5, "license mit")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(licenses.scan_licenses(table).collect())
    assert [tuple(r)[:7] for r in found] == [
        (1, 7, 2, 1, 5, "mit", "mit"),
        (2, len(PLAIN.findall(mit)) + 1, 0, None, None, "", "mit"),
        (3, 0, 0, None, None, "", ""),
        (4, 6, 2, 1, 4, "apache,gpl", "apache,gpl"),
        (5, 2, 0, None, None, "", ""),
        (5, 2, 0, None, None, "", ""),
    ]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert licenses.scan_licenses(none).count() == 0


def test_mix_reaches_targets(spark, docs, none):
    rows = [(i, prose(i, 5 + i % 40), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.document_copies(table).collect()
    assert sorted(copies) == sorted(mixing.document_copies(table.repartition(7)).collect())
    sizes, taken, targets = Counter(), Counter(), {}
    for r in copies:
        assert r["size"] == 5 + r["doc_id"] % 40 and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    # Weights 1, 2, 3, 1 in order a, b, c, none; what a source can't give is shared again.
    weights, expected, total = {"a": 1, "b": 2, "c": 3, None: 1}, {}, sum(sizes.values())
    while open_ := set(weights) - set(expected):
        level = (total - sum(expected.values())) / sum(weights[s] for s in open_)
        full = {s: 3 * sizes[s] for s in open_ if level * weights[s] > 3 * sizes[s]}
        expected |= full or {s: level * weights[s] for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) < 0.03 * targets[s] for s in targets)
    mixed = Counter(r["doc_id"] for r in mixing.mix(docs).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in mixing.document_copies(docs).collect() if r["copies"]})
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(none).count() == 0


@pytest.mark.parametrize("part", [decontaminate.ITEMS_BYTES, 300])
def test_benchmark_passages(spark, docs, none, monkeypatch, part):
    monkeypatch.setattr(decontaminate, "ITEMS_BYTES", part)
    words = TEXTS[34].split()
    items = {1: " ".join(words[45:60]).upper(), 2: "One-two", 3: None, 4: "", 5: " ".join(words[45:54]), 6: prose(99, 40), 7: "never found at all"}
    benchmark = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    got = by_id(decontaminate.contamination(docs, benchmark))
    for i, text in TEXTS.items():
        text_words, hit, names = PLAIN.findall(lowered(text)), set(), set()
        for name, item in items.items():
            item_words = PLAIN.findall(lowered(item))
            length = min(10, len(item_words))
            windows = {tuple(item_words[k : k + length]) for k in range(len(item_words) - length + 1)} if length else ()
            for k in range(len(text_words) - length + 1):
                if tuple(text_words[k : k + length]) in windows:
                    hit.update(range(k, k + length))
                    names.add(name)
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(text_words), len(hit), len(names), digest, bool(hit))
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert not any(r["contaminated"] for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())


def test_token_files_read_back(spark, docs, none, scratch):
    from tokenizers import Tokenizer

    token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), f"{scratch}/ids")
    stored = token_files.read_token_files(spark, f"{scratch}/ids")
    got, start, encoder = by_id(token_files.token_manifest(stored)), 0, Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for i, text in TEXTS.items():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert stored.where("doc_id = 3").first()["ids"][-1] == 2
    token_files.write_token_files(none, tokenizer("word_bpe_49k.json"), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_counts(docs, none, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "PART_BYTES", 1000)
    got, encoder = by_id(token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), 100)), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for i, text in TEXTS.items():
        n = len(encoder.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(none, tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_accented_words_are_encoded_once(name):
    from tokenizers import Tokenizer

    # Made-up wording: accents alone, combined ones, signs among letters, and letters of other alphabets.
    odd = ["\u00c9t\u00e9", "\u00e9t\u00e9", "e\u0301t\u00e9", "\u00e9\u0301", "a\u00d7b\u00f7", "\u00b5m", "\u00aa", "\u00df", "\u0130i", "\u03a3\u03a3", "\u0436", "O'\u00c9'S", "\u00fc1\u00fc", "\u0301", "\u00a0", "\u3000", "x"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(odd) + rng.choice(["", " ", "  ", "\n", ".", ", ", "'s ", "!\t"]) for _ in range(12)) for _ in range(2000)]
    whole, learned = Tokenizer.from_file(tokenizer(name)), token_counts.Remembered(open(tokenizer(name), encoding="utf-8").read(), list)
    found, order, ends = learned.of(pa.array(texts))
    for text, start, end in zip(texts, ends, ends[1:]):
        assert [i for at in order[start:end] for i in found[at]] == whole.encode(text, add_special_tokens=False).ids

    learned.clear()
    learned.of(pa.array(["un \u00e9t\u00e9. un \u00e9t\u00e9, un \u00e9t\u00e9!"]))
    assert sum("\u00e9" in fragment for fragment in learned) == 1


def test_quality_counts(spark, docs, none):
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    got = by_id(quality.quality_report(docs, trusted))
    for i, text in TEXTS.items():
        words, lines = (text or "").encode().split(), [line for line in (text or "").split("\n") if line.encode().split()]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected = (i, len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(got[i])[:7] == expected
        assert not (failed and got[i]["kept"])
    assert quality.quality_report(none, trusted).count() == 0
    assert {r["score"] for r in quality.quality_report(docs, trusted.limit(0)).collect()} == {0.0}


def test_quality_plan_has_its_weights_once(docs, none):
    plan = quality.quality_report(docs, none)._jdf.queryExecution().analyzed().toString()
    assert 2 * quality.BUCKETS < len(plan) < 3 * quality.BUCKETS  # each weight is "0,"


def test_quality_rejects_other_wording(spark):
    rows = [(i, prose(i, 100)) for i in range(60)] + [(100 + i, re.sub(r"(\w+)", r"\1$$$", prose(200 + i, 100))) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    kept = {r["doc_id"] for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string"), trusted).where("kept").collect()}
    assert kept == set(range(60))


def test_quality_rejects_symbols_in_a_minority_language(spark):
    # Both languages are invented, and so are the texts with symbols put in for the test.
    rng = random.Random(11)
    common = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(20_000)]
    rows = [(i, " ".join(rng.choices(common, k=300))) for i in range(600)]
    rows += [(1000 + i, " ".join(rng.choices(VOCABULARY, k=100)).upper()) for i in range(40)]
    good = {i for i, _ in rows}
    rows += [(2000 + i, re.sub(r"(\w+)", lambda m: m[0] + rng.choice(["***", "&&&", ",$$$", "###"]), " ".join(rng.choices(VOCABULARY, k=100)).upper())) for i in range(40)]
    trusted = spark.createDataFrame([(i,) for i in good if i % 2 == 0], "doc_id long")
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string"), trusted)
    assert {r["doc_id"] for r in report.where("kept").collect()} == good


@pytest.mark.parametrize("block", [near_duplicates.LIST_BLOCK, 3])
def test_near_duplicates(spark, docs, none, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 300 * block)
    sets = {}
    for i, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_near_duplicates_without_ids(spark):
    rows = [(None, prose(1, 50)), (7, prose(1, 50)), (7, prose(1, 50)), (9, prose(1, 50))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got) == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_near_duplicates_leave_no_shuffle_files(spark):
    """The sketches of all texts are shuffled several times; what one step shuffled is gone before the result is read."""

    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        paths = [files.apply(i).getPath() for i in range(files.size())]
        return {p: os.path.getsize(p) for p in paths if "shuffle_" in p and os.path.exists(p)}

    docs = spark.createDataFrame([(i, prose(i, 100)) for i in range(1500)], "doc_id long, text string")
    before = shuffled()
    groups = near_duplicates.near_duplicate_groups(docs)
    for _ in range(50):  # files are removed in the background
        left = sum(size for path, size in shuffled().items() if path not in before)
        if left < 100_000:
            break
        time.sleep(0.2)
    assert left < 100_000 < 1500 * 8 * near_duplicates.KEPT
    assert groups.count() == 1500


def test_components_of_a_long_path(spark):
    order = random.Random(3).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order[:150], order[1:150]), (order[0], order[0]), (order[160], order[161])], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    path, pair = order[:150], order[160:162]
    assert got == {n: min(path) for n in path if n != min(path)} | {max(pair): min(pair)}


@pytest.mark.parametrize("window, edge", [(35, 18), (6, 3)])
def test_repeated_passages(docs, none, window, edge):
    words = {i: (text or "").encode().split() for i, text in TEXTS.items()}
    counts = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = by_id(repeated_passages.remove_repeated_passages(docs, window, edge))
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if counts[tuple(w[k : k + window])] > 1 for j in range(window)}
        assert tuple(got[i]) == (i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_equal_rows_repeat_each_other(spark):
    rows = [(1, prose(1, 40)), (1, prose(1, 40)), (None, prose(2, 40)), (None, prose(3, 40))]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (0, 0), (1, 40), (1, 40)]


@pytest.mark.parametrize("share", [backoff_model.SHARE, 1 / 300])
def test_backoff_base_scores(docs, none, monkeypatch, share):
    monkeypatch.setattr(backoff_model, "SHARE", share)
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text in TEXTS.items()}
    counts = Counter(t for i, found in tokens.items() if i % 3 for t in found)
    total, mass = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    got = by_id(backoff_model.score_texts(docs, docs.where("doc_id % 3 <> 0")))
    for i, found in tokens.items():
        assert tuple(got[i])[1:4] == (len(found), sum(counts[t] > 0 for t in found), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / mass) for t in found))
    assert backoff_model.score_texts(none, docs).count() == 0
    assert all(math.isfinite(r["score"]) for r in backoff_model.score_texts(docs, none).collect())


@pytest.mark.parametrize("share", [backoff_model.SHARE, 1 / 60])
def test_backoff_probabilities_add_up(spark, monkeypatch, share):
    """After any word, the probabilities of all words, the end and one unknown word are 1 together."""
    monkeypatch.setattr(backoff_model, "SHARE", share)
    words = VOCABULARY[:12]
    training = spark.createDataFrame([(" ".join(random.Random(i).choices(words, range(1, 13), k=9)),) for i in range(25)], "text string")
    vocabulary = [*sorted({w for r in training.collect() for w in r["text"].split()}), "unknown"]
    rows = list(enumerate(["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)]))
    scores = by_id(backoff_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training))
    p = np.array([10 ** scores[i]["score"] for i, _ in rows])
    n = len(vocabulary)
    one, two = p[1 : n + 1], p[n + 1 :].reshape(n, n)
    # With e(v) for the chance that a text ends after v, p("v w") / p("v") is P(w | v) e(w) / e(v).  If what follows v
    # adds up to 1, then 1 / e(v) is 1 plus the sum of these ratios times 1 / e(w); that gives every e.
    ends = 1 / np.linalg.solve(np.eye(n) - two / one[:, None], np.ones(n))
    assert ((0 < ends) & (ends < 1)).all()
    assert p[0] + (one / ends).sum() == pytest.approx(1)  # what a text can begin with


@pytest.mark.parametrize("share", [backoff_model.SHARE, 1 / 300, 1])
def test_backoff_scores_rare_pairs(docs, monkeypatch, share):
    """Every pair has its own count, whichever words and pairs count as common."""
    monkeypatch.setattr(backoff_model, "SHARE", share)
    tokens = {i: [None, *(text or "").encode().lower().split(), None] for i, text in TEXTS.items()}
    counts = Counter(t for i, found in tokens.items() if i % 3 for t in found[1:])
    pairs = Counter(p for i, found in tokens.items() if i % 3 for p in zip(found, found[1:]))
    mass, discounts = sum(counts.values()) + len(counts) + 1, backoff_model._discounts(Counter(pairs.values()))
    kept = {p: n * discounts[n - 1] if n <= len(discounts) else n for p, n in pairs.items()}
    left, unseen = Counter(counts), dict.fromkeys(counts, 1.0)
    for (a, b), n in kept.items():
        left[a] -= n
        unseen[a] -= (counts[b] + 1) / mass
    over = {a: n if left[a] > 1e-9 * n else n + 1 for a, n in counts.items()}

    def p(a, b):
        if (a, b) in kept:
            return kept[a, b] / over[a]
        return (counts[b] + 1) / mass * ((left[a] + over[a] - counts[a]) / over[a] / unseen[a] if a in counts else 1)

    got = by_id(backoff_model.score_texts(docs, docs.where("doc_id % 3 <> 0")))
    for i, found in tokens.items():
        assert got[i]["score"] == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(found, found[1:])))


def test_toxicity(spark, none):
    # Invented texts: two made-up insults mark the toxic ones.
    def text(i):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for at in (10, 30, 50):
                words[at] = ["grumblak", "zorvex"][(i + at) % 2]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(900, prose(900, 50) + " grumblakk zorvx grumbla"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(docs, labels))
    assert all(got[i]["predicted"] == int(i % 4 == 0) and 0 <= got[i]["score"] <= 1 for i in range(200))
    assert got[901]["score"] == got[902]["score"] < 0.5
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_misspelled_and_quoted_terms():
    terms = toxicity.Terms({"grumblak": 4.0, "zorvex": 5.0, "bad": 3.0})
    near = {"grumblak": (4.0, True), "grumblk": (4.0, False), "grumblaks": (4.0, False), "grumplak": (4.0, False), "grmplak": None, "orvex": (5.0, False), "zorvexes": None, "bat": None}
    assert {w: terms.match(w.encode()) for w in near} == near
    abuse, quoted = terms.features("you are a zorvex indeed"), terms.features('they said "you zorvex" to me')
    assert abuse[0] > 0 == abuse[2] and quoted[2] > 0 == quoted[0]
