"""Find passages of benchmark items inside training documents.

Every run of WINDOW consecutive words of an item is a test string; an item with
fewer words is one test string as a whole.  Documents are searched for all of
them at once, in the manner of Wu and Manber: a block of the last few words
under the search position tells how far the search may jump, or, where a test
string may end, which test strings end and begin like the text; comparing their
words decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.running import checkpointed
from concord.llm.texts import plain_words, utf8

WINDOW = 10
BLOCK = 3
ITEMS_BYTES = 4 << 20  # item text that a worker holds at once


class Search:
    """Test strings of one length, with their shift table and buckets."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[tuple[list, int, set]]]] = defaultdict(lambda: defaultdict(list))

    def add(self, words: list[bytes], start: int, item: int) -> None:
        """Take in the test string that begins at ``start`` of an item's words."""
        end = start + self.length
        for last in range(start + self.block, end + 1):
            block = tuple(words[last - self.block : last])
            self.shift[block] = min(self.shift.get(block, self.furthest), end - last)
        bucket = self.buckets[tuple(words[end - self.block : end])][tuple(words[start : start + self.block])]
        for other, at, items in bucket:
            if other[at : at + self.length] == words[start:end]:
                items.add(item)
                return
        bucket.append((words, start, {item}))

    def ends(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Where test strings end in a text's words, with the items they come from."""
        end, block, length, shift, furthest = self.length, self.block, self.length, self.shift, self.furthest
        while end <= len(words):
            last = tuple(words[end - block : end])
            jump = shift.get(last, furthest)
            if jump:
                end += jump
                continue
            start = end - length
            for other, at, items in self.buckets[last].get(tuple(words[start : start + block]), ()):
                if other[at : at + length] == words[start:end]:
                    yield end, items
            end += 1


def _searches(texts: list[str], window: int) -> list[Search]:
    searches: dict[int, Search] = {}
    for item, text in enumerate(texts):
        words = plain_words((text or "").encode())
        length = min(window, len(words))
        if length:
            search = searches.setdefault(length, Search(length))
            for start in range(len(words) - length + 1):
                search.add(words, start, item)
    return list(searches.values())


def _item_blocks(benchmark: DataFrame) -> Iterator[list]:
    """The distinct items (item_id, text) in parts of about ITEMS_BYTES of text each."""
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEMS_BYTES
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans, item_ids) for each row of ``docs`` (doc_id, text).

    ``spans`` are the passages found, as (start, end) in words, apart from each
    other and in order; ``item_ids`` are the items (item_id, text) of
    ``benchmark`` that they come from, distinct and in order.  Words are runs of
    ASCII letters, digits and non-ASCII characters; the case of A-Z doesn't
    matter.  Null and empty texts have no words and no passages; an item without
    an id marks passages but isn't named.  Items are searched for in parts of
    bounded size, one pass over the documents for each.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.selectExpr("doc_id", "text", "0L AS n_words", "CAST(array() AS array<struct<start:int,end:int>>) AS spans", f"CAST(array() AS array<{item_type}>) AS item_ids")
    columns = rows.schema
    for number, items in enumerate(_item_blocks(benchmark)):
        known = rows.sparkSession.sparkContext.broadcast([(i["item_id"], i["text"]) for i in items])

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            ids, texts = zip(*known.value) if known.value else ((), ())
            searches = _searches(texts, window)
            for batch in batches:
                counts, all_spans, all_items = [], [], []
                for text, spans, items in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()):
                    words = plain_words(text)
                    found = [(s["start"], s["end"]) for s in spans]
                    names = set(items)
                    for one in searches:
                        for end, of in one.ends(words):
                            found.append((end - one.length, end))
                            names.update(ids[i] for i in of)
                    counts.append(len(words))
                    all_spans.append(_joined(found))
                    all_items.append(sorted(names - {None}))
                values = {"n_words": counts, "spans": all_spans, "item_ids": all_items}
                yield pa.record_batch([pa.array(values[f.name], f.type) if f.name in values else batch.column(f.name) for f in batch.schema], schema=batch.schema)

        if number:  # each pass ends before the next begins, so a worker holds one part of the items
            rows = checkpointed(rows)
        rows = rows.mapInArrow(search, columns)
    return rows.drop("text")


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching spans made one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each row of ``docs``."""
    found = find_benchmark_passages(docs, benchmark, window)
    return found.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, s) -> total + s.end - s.start) AS n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(array_sort(transform(item_ids, i -> CAST(i AS string))), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )
