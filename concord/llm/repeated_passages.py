"""Remove passages of WINDOW or more words that occur more than once in a corpus.

Counting every window of the corpus would shuffle one row for each word.  A
de Bruijn graph needs fewer:

1. Runs of EDGE words are the graph's edges.  Of the edges inside a window, the
   one whose hash is smallest represents it, so equal windows have the same
   edge at the same place.  About one edge in nine represents any window.
2. Edges that occur once end the matter for their windows.  For each other edge,
   the graph tells whether all its occurrences continue alike, and whether they
   are preceded alike.
3. Such nonbranching edges join into paths.  A path's text is the same at each of
   its occurrences, so windows that lie on the path of their edge are repeated.
4. Windows where paths branch or end are verified at their source: they are
   hashed and counted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.running import stored
from concord.llm.texts import mixed, utf8, window_hashes, word_hashes

WINDOW = 35
EDGE = 18
KEY = ["doc_id", "row"]


def _edges(words: list[bytes], window: int, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, edge hashes, each window's edge, and the places of these edges."""
    hashes = word_hashes(words, len(words))
    edges = window_hashes(hashes, edge)
    if len(words) < window:
        return hashes, edges, np.empty(0, np.int64), np.empty(0, np.int64)
    smallest = np.lib.stride_tricks.sliding_window_view(edges, window - edge + 1).argmin(axis=1)
    chosen = smallest + np.arange(len(smallest))
    return hashes, edges, chosen, np.unique(chosen)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows with one doc_id but different texts apart."""
    return docs.select("text", "doc_id", F.xxhash64("doc_id", "text").alias("row"))


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the column that ``found`` has for their key, or null."""
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["row"] == found["row"])
    return docs.join(found, same, "left").select(*(docs[c] for c in docs.columns), found[found.columns[-1]])


def repeated_spans(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """(doc_id, row, spans) of the keyed ``docs``: the places (start, end), in words, of windows that occur more than once.

    ``edge`` must be at least half of ``window``, so that neighbouring edges leave
    no word between them out.
    """

    key_types = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long"

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, values, previous, following = [], [], [], [], []
            for text in utf8(batch.column("text")):
                _, edges, _, at = _edges(text.split(), window, edge)
                value = edges[at]
                gap = np.diff(at).astype(np.uint64)
                none = np.zeros(min(1, len(at)), np.uint64)
                counts.append(len(at))
                places.append(at)
                values.append(value)
                previous.append(np.concatenate([none, mixed(value[:-1] + gap)]))
                following.append(np.concatenate([mixed(value[1:] + gap), none]))
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            joined = [np.concatenate(x) if x else np.empty(0) for x in (places, values, previous, following)]
            yield pa.record_batch(
                [*(batch.column(k).take(rows) for k in KEY), pa.array(joined[0].astype(np.int32)), *map(_signed, joined[1:])],
                [*KEY, "at", "edge", "previous", "following"],
            )

    edges = docs.mapInArrow(find_edges, f"{key_types}, at int, edge long, previous long, following long")
    repeated = (
        edges.groupBy("edge")
        .agg(
            F.count("*").alias("n"),
            (F.min("previous") == F.max("previous")).alias("from_one"),
            (F.min("following") == F.max("following")).alias("to_one"),
        )
        .where("n > 1")
        .select("edge", "from_one", "to_one")
    )
    on_paths = stored(
        edges.select(*KEY, "at", "edge").join(repeated, "edge").groupBy(*KEY).agg(F.collect_list(F.struct("at", "from_one", "to_one")).alias("edges")),
        "repeated-edges",
    )

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, sure, hashes = [], [], [], [], []
            for number, (text, known) in enumerate(zip(utf8(batch.column("text")), batch.column("edges"))):
                if not known.is_valid:
                    continue
                words, _, chosen, at = _edges(text.split(), window, edge)
                place = np.searchsorted(at, known.values.field("at").to_numpy())
                occurs_again, from_one, to_one = np.zeros((3, len(at)), bool)
                occurs_again[place] = True
                from_one[place] = known.values.field("from_one").to_numpy(zero_copy_only=False)
                to_one[place] = known.values.field("to_one").to_numpy(zero_copy_only=False)
                # The path of an edge: back to the first edge that follows a branch, on to the next that precedes one.
                number_of = np.arange(len(at))
                first = np.maximum.accumulate(np.where(from_one & (number_of > 0), 0, number_of))
                last = np.minimum.accumulate(np.where(to_one & (number_of < len(at) - 1), len(at) - 1, number_of)[::-1])[::-1]
                mine = np.searchsorted(at, chosen)
                start = np.arange(len(chosen))
                again = occurs_again[mine]
                inside = again & (at[first[mine]] <= start) & (at[last[mine]] + edge >= start + window)
                open_start = np.flatnonzero(again & ~inside)
                run = np.flatnonzero(inside)
                breaks = np.flatnonzero(np.diff(run) > 1)
                run_start = run[np.concatenate([[0], breaks + 1])] if len(run) else run
                run_end = run[np.concatenate([breaks, [-1]])] + window if len(run) else run
                rows.append(np.full(len(run_start) + len(open_start), number))
                starts += [run_start, open_start]
                ends += [run_end, open_start + window]
                sure += [np.ones(len(run_start), bool), np.zeros(len(open_start), bool)]
                hashes += [mixed(run_start.astype(np.uint64) + words[0]) if len(words) else run_start, window_hashes(words, window)[open_start]]
            joined = [np.concatenate([np.empty(0, kind), *x]) for kind, x in ((np.int64, rows), (np.int32, starts), (np.int32, ends), (bool, sure), (np.uint64, hashes))]
            yield pa.record_batch(
                [*(batch.column(k).take(pa.array(joined[0])) for k in KEY), pa.array(joined[1].astype(np.int32)), pa.array(joined[2].astype(np.int32)), pa.array(joined[3]), _signed(joined[4])],
                [*KEY, "start", "end", "sure", "window"],
            )

    windows = stored(_with(docs, on_paths).mapInArrow(find_windows, f"{key_types}, start int, end int, sure boolean, window long"), "windows")
    unsure = windows.where("NOT sure")
    verified = unsure.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return (
        unsure.join(verified, "window")
        .select(*KEY, "start", "end")
        .union(windows.where("sure").select(*KEY, "start", "end"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text).

    Every word inside a window of ``window`` words that also starts anywhere else,
    in this document or another, is removed; the words kept are joined by one
    space.  Words are separated by ASCII white space.  Null and empty texts have
    no words.  Equal rows count as two documents, so they lose what they share.
    """
    keyed = _keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(utf8(batch.column("text")), batch.column("spans")):
                words = text.split()
                keep = np.ones(len(words), bool)
                if spans.is_valid:
                    for start, end in zip(spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()):
                        keep[start:end] = False
                counts.append(len(words))
                removed.append(int((~keep).sum()))
                kept.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return _with(keyed, repeated_spans(keyed, window, edge)).mapInArrow(cut, schema)
