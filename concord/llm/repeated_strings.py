"""Remove strings of WINDOW or more bytes that occur more than once in a corpus.

A suffix array of the whole corpus would have one row for each byte.  Here only
some suffixes are sorted, as deep as WINDOW bytes, by refining buckets:

1. Of the places inside a window, those with the smallest hash are its anchors,
   so equal windows have anchors at the same places.  About one byte in eighty is
   an anchor.  The GRAM bytes from there put its suffix into a first bucket.
2. A suffix alone in its bucket is finished.  The others are sorted by their own
   bucket and that of the furthest anchor within their known bytes; the place in
   this order is the new bucket.  The next round finds these new buckets at later
   anchors, so the known length doubles with every round.
3. Suffixes that still share a bucket, and are WINDOW bytes deep by now, are
   repeated strings.
4. Windows that have a shared anchor but reach beyond these strings are compared
   as a whole, by their hashes, with each other and with the first copy of every
   repeated string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.running import stored
from concord.llm.texts import mixed, utf8

WINDOW = 400
KEY = ["doc_id", "row"]
_SHORT = 16  # bytes whose hash decides on anchors
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
_NONE = np.iinfo(np.uint32).max
_PER_RANGE = 30_000  # anchors, with up to 200 windows each, that are compared in one group
_PARTS = 2  # windows are compared in so many parts, by their hashes, as each part's shuffle needs disk


def gram_length(window: int) -> int:
    """Bytes of a first bucket: over half of a window, so that neighbouring anchors leave no byte between them out."""
    return window // 2 + 1


class Hashed:
    """A text's bytes, prepared so that the hash of any part costs the same."""

    def __init__(self, text: bytes) -> None:
        values = _BYTES[np.frombuffer(text, np.uint8)]
        powers = np.full(len(text) + 1, _STEP, np.uint64)
        powers[0] = 1
        self.totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:-1])])
        powers[1:] = _BACK
        self.back = np.cumprod(powers)

    def parts(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.totals[ends] - self.totals[starts]) * self.back[starts])


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The best of every ``width`` consecutive values."""
    count, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:count], values[width - reach : width - reach + count])


def _lowest(hashed: Hashed, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The deciding hash of every place where a gram can start, and the smallest of each window."""
    gram, short = gram_length(window), min(_SHORT, window // 2)
    places = len(hashed.totals) - gram
    order = (hashed.parts(slice(0, places), slice(short, places + short)) >> np.uint64(33)).astype(np.uint32)
    return order, _sliding(order, window - gram + 1, np.minimum)


def _anchors(hashed: Hashed, window: int) -> np.ndarray:
    """Places that are the lowest of any window, and the text's first and last gram."""
    gram = gram_length(window)
    order, lowest = _lowest(hashed, window)
    pad = np.zeros(window - gram, np.uint32)
    chosen = _sliding(np.concatenate([pad, lowest, pad]), window - gram + 1, np.maximum) == order
    chosen[[0, -1]] = True
    return np.flatnonzero(chosen)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie between a start and its end."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays]).astype(kind, copy=False)


def _packed(numbers: np.ndarray, starts: np.ndarray, hashes: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Windows by range of their hashes, one row for each range, so that a shuffle moves little more than the hashes.

    Two equal windows tell that all of their kind are repeated.  Any further ones have
    the hash 0 and go anywhere, so a very common passage doesn't fill its ranges.
    """
    hashes = hashes | np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    further = order[2:][in_order[2:] == in_order[:-2]]
    of = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    of[further] = further % ranges
    hashes[further] = 0
    order = np.argsort(of, kind="stable")
    found, first = np.unique(of[order], return_index=True)
    bounds = np.append(first, len(of))

    def column(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])])

    return pa.record_batch([pa.array(found), *map(column, (numbers, starts, hashes))], ["range", "numbers", "starts", "hashes"])


def _found_again(packed: pa.Table) -> pa.Table:
    """The windows of one range that are repeated."""
    numbers, starts, hashes = (np.frombuffer(b"".join(packed.column(name).to_pylist()), kind) for name, kind in (("numbers", np.int64), ("starts", np.int32), ("hashes", np.uint64)))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = order[np.append(same, False) | np.append(False, same) | (hashes[order] == 0)]
    return pa.table({"number": numbers[repeated], "start": starts[repeated]})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's ``spans`` without those that touch or overlap: one for each run of bytes."""
    for batch in batches:
        starts, ends = [], []
        for spans in batch.column("spans"):
            start, end = (spans.values.field(i).to_numpy() for i in range(2))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.ones(len(start), bool)
            new[1:] = start[1:] > reach[:-1]
            starts.append(start[new])
            ends.append(reach[np.roll(new, -1)])
        offsets = np.cumsum([0, *map(len, starts)])
        runs = pa.StructArray.from_arrays([pa.array(_joined(x, np.int32)) for x in (starts, ends)], ["start", "end"])
        yield pa.record_batch([*(batch.column(k) for k in KEY), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], [*KEY, "spans"])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows with one doc_id but different texts apart, and is never null."""
    return docs.select(F.struct("doc_id").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))


def _shared(rows: DataFrame, *sort_key: Column) -> DataFrame:
    """The sort keys that several ``rows`` have, with their place in sorted order as ``bucket`` and one row as ``first``."""
    names = [f"_{number}" for number in range(len(sort_key))]
    several = rows.groupBy(*(key.alias(name) for key, name in zip(sort_key, names))).agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "at")).alias("first")).where("n > 1")
    in_order = several.repartitionByRange(*names).sortWithinPartitions(*names)
    return stored(in_order.select(*names, "first", F.monotonically_increasing_id().alias("bucket")), "buckets")


def _refined(suffixes: DataFrame, gram: int) -> DataFrame:
    """``suffixes`` (key, at, end, bucket) sorted one round deeper, without those alone in their bucket; ``first`` marks one of each."""
    near = Window.partitionBy(*KEY).orderBy("at").rangeBetween(0, gram)
    rows = suffixes.select(*KEY, "at", F.col("bucket").alias("own"), F.last(F.struct("at", "end", "bucket")).over(near).alias("later"))
    sort_key = [F.col("own"), F.col("later.at") - F.col("at"), F.col("later.bucket")]
    shared = _shared(rows, *sort_key)
    same = [key == shared[f"_{number}"] for number, key in enumerate(sort_key)]
    first = F.struct(*KEY, "at") == F.col("first")
    return stored(rows.join(shared, same).select(*KEY, "at", F.col("later.end").alias("end"), "bucket", first.alias("first")), "suffixes")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, row, spans) of the keyed ``docs``: places (start, end), in bytes, that windows found more than once cover."""
    gram = gram_length(window)
    key_types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long"

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, grams = [], [], []
            for number, text in enumerate(utf8(batch.column("text"))):
                if len(text) >= window:
                    hashed = Hashed(text)
                    at = _anchors(hashed, window)
                    rows.append(np.full(len(at), number))
                    places.append(at)
                    grams.append(hashed.parts(at, at + gram))
            of = pa.array(_joined(rows, np.int64))
            yield pa.record_batch(
                [*(batch.column(k).take(of) for k in KEY), pa.array(_joined(places, np.int32)), _signed(_joined(grams, np.uint64))],
                [*KEY, "at", "gram"],
            )

    anchors = docs.mapInArrow(find_anchors, f"{key_types}, at int, gram long")
    shared = _shared(anchors, F.col("gram"))
    suffixes = stored(
        anchors.join(shared, F.col("gram") == F.col("_0")).select(*KEY, "at", (F.col("at") + gram).alias("end"), "bucket"), "suffixes"
    )
    deeper = suffixes
    for _ in range(2):  # twice a gram is more than a window
        deeper = _refined(deeper, gram)
    known = (
        suffixes.select(*KEY, "at", F.lit(0).alias("end"), F.lit(False).alias("first"))
        .union(deeper.where(F.col("end") - F.col("at") >= window).select(*KEY, "at", "end", "first"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("at", "end", "first")).alias("known"))
    )
    known = stored(known.withColumn("number", F.monotonically_increasing_id()), "repeated-strings")
    anchored = known.agg(F.coalesce(F.sum(F.size("known")), F.lit(0))).first()[0]
    ranges = anchored // _PER_RANGE + 1

    def find_windows(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for number, (text, known) in enumerate(zip(utf8(batch.column("text")), batch.column("known"))):
                at, end, first = (known.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                hashed = Hashed(text)
                order, lowest = _lowest(hashed, window)
                anchored = np.full(len(order), _NONE)
                anchored[at] = order[at]
                inside = lambda some: _covered(at[some], end[some] - window + 1, len(lowest))
                open_ended = (_sliding(anchored, window - gram + 1, np.minimum) == lowest) & ~inside(end > 0)
                start = np.flatnonzero(open_ended | inside(first))
                rows.append(np.full(len(start), number))
                starts.append(start)
                hashes.append(hashed.parts(start, start + window))
            numbers = batch.column("number").to_numpy()[_joined(rows, np.int64)]
            windows = numbers, _joined(starts, np.int32), _joined(hashes, np.uint64)
            now = (windows[2] >> np.uint64(1)) % np.uint64(_PARTS) == part
            yield _packed(*(values[now] for values in windows), ranges)

    def found_again(part: int) -> DataFrame:
        packed = docs.join(known, KEY).select("number", "text", "known").mapInArrow(partial(find_windows, part=part), "range long, numbers binary, starts binary, hashes binary")
        return stored(packed.groupBy("range").applyInArrow(_found_again, "number long, start int"), "repeated-windows")

    again = reduce(DataFrame.union, map(found_again, range(_PARTS))).groupBy("number").agg(F.collect_list("start").alias("starts"))
    sure = F.transform(F.filter("known", lambda k: k["end"] > 0), lambda k: F.struct(k["at"].alias("start"), k["end"].alias("end")))
    compared = F.transform(F.coalesce("starts", F.array().cast("array<int>")), lambda s: F.struct(s.alias("start"), (s + window).alias("end")))
    found = known.join(again, "number", "left").select(*KEY, F.concat(sure, compared).alias("spans"))
    return stored(found.mapInArrow(_merged, f"{key_types}, spans array<struct<start: int, end: int>>"), "spans")


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes.  Every byte inside a string of ``window`` bytes that
    also starts anywhere else, in this document or another, is removed; ``kept``
    are the others, which may cut a character in two, and ``n_spans`` counts the
    runs removed.  Null and empty texts have no bytes.  Equal rows count as two
    documents, so they lose all of a text that is long enough.  Other columns are
    ignored.
    """
    keyed = _keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(utf8(batch.column("text")), batch.column("spans")):
                places = spans.values.flatten() if spans.is_valid else [np.empty(0, np.int64)] * 2
                gone = _covered(*map(np.asarray, places), len(text))
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            columns = [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
            yield pa.record_batch([batch.column("doc_id").field(0), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return keyed.join(repeated_spans(keyed, window), KEY, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
