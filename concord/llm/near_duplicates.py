"""Groups of near-duplicate documents: word shingles with a Jaccard similarity of SIMILAR percent or more.

1. Every text becomes its set of shingles, one 64-bit hash each, and a sketch of
   the KEPT smallest hashes.  Texts with equal sets are copies; one of them, a
   node, stands for all from here on.
2. Inverted lists hold the nodes that retain a value.  Similar sketches share
   most of their values, so it is enough to list a node under the rarer half of
   its values: a phrase that many unrelated documents use brings none together.
3. Within a list, sketches are compared.  Two sketches estimate the similarity of
   their sets from the values below the smaller of their limits.  Pairs well
   below SIMILAR are dropped; of the others a list passes on a spanning forest,
   never all pairs.
4. Nodes connected so far form a neighbourhood.  Within it, full sets are compared
   and links confirmed; again a spanning forest is enough.  Its connected
   components are the groups.

Lists and neighbourhoods of any size are cut into blocks, and each pair of blocks
is a group of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.components import connected_components
from concord.llm.running import stored
from concord.llm.texts import utf8, window_hashes, word_hashes

WORDS = 5
SIMILAR = 75
KEPT = 64
DOUBTFUL = 50  # sketches that promise less, in percent, are 4.5 standard errors below SIMILAR
LIST_BLOCK = 2_000  # nodes
SET_BLOCK = 1_000_000  # shingles


def shingles(text: bytes, width: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text in ascending order; fewer words than ``width`` are one shingle."""
    words = text.lower().split()
    hashes = window_hashes(word_hashes(words, len(words)), min(width, len(words))) if words else np.empty(0, np.uint64)
    return np.unique(hashes >> np.uint64(1)).astype(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) for each row of ``docs``; set_id is equal for equal sets, null for empty ones."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, kept = [], [], []
            for text in utf8(batch.column("text")):
                found = shingles(text)
                sizes.append(len(found))
                ids.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                kept.append(found[:KEPT])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), _lists(kept)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def _forest(sizes: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, as two arrays of positions, of the similar pairs among sets or their sketches.

    Set i has ``sizes[i]`` elements, of which the smallest are
    ``values[offsets[i]:offsets[i + 1]]``.  The search is breadth first, so a set
    is compared only with those not yet reached.
    """
    lengths = np.diff(offsets)
    whole = lengths == sizes
    limits = np.where(whole, np.iinfo(np.int64).max, values[offsets[1:] - 1])
    codes = np.unique(values, return_inverse=True)[1]
    own = np.zeros(codes.max() + 1, np.int32)
    rest, rest_codes, rest_values = np.arange(len(sizes)), codes, values
    starts, ends, queue = [], [], []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at, rest = rest[0], rest[1:]
            rest_codes, rest_values = rest_codes[lengths[at] :], rest_values[lengths[at] :]
            if not len(rest):
                break
        mine = slice(offsets[at], offsets[at + 1])
        own[codes[mine]] = 1
        firsts = np.concatenate([[0], np.cumsum(lengths[rest])[:-1]])
        both = np.add.reduceat(own[rest_codes], firsts)
        own[codes[mine]] = 0
        below = lengths[rest]
        if not whole[at]:
            below = np.where(limits[rest] <= limits[at], below, np.add.reduceat((rest_values <= limits[at]).astype(np.int32), firsts))
        union = np.searchsorted(values[mine], np.minimum(limits[rest], limits[at]), "right") + below - both
        near = 100 * both >= np.where(whole[rest] & whole[at], SIMILAR, DOUBTFUL) * union
        if near.any():
            found = rest[near]
            starts.append(np.full(len(found), at))
            ends.append(found)
            queue.extend(found.tolist())
            keep = np.repeat(~near, lengths[rest])
            rest, rest_codes, rest_values = rest[~near], rest_codes[keep], rest_values[keep]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def _similar_within(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """Edges (a, b) that connect the similar among ``rows`` (group, node, n_shingles, values) of each group.

    A group is cut into ``parts`` blocks, and every two of its blocks are compared.
    """
    blocks = (
        rows.withColumn("_parts", parts)
        .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_parts")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .groupBy(group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
        # In order, so that lists of the same nodes give the same forest.
        .agg(F.sort_array(F.collect_list(F.struct("node", "n_shingles", "values"))).alias("members"))
        .where("size(members) > 1")
    )

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members in batch.column("members"):
                members = members.values
                node, sizes, sets = (members.field(i) for i in range(3))
                node = node.to_numpy()
                offsets = sets.offsets.to_numpy()
                start, end = _forest(sizes.to_numpy(), sets.values.to_numpy()[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64))
                a.append(node[start])
                b.append(node[end])
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return blocks.select("members").mapInArrow(connected, "a long, b long")


def _listed(nodes: DataFrame) -> DataFrame:
    """(value, n, node, n_shingles, values): ``nodes`` under the rarer half of their sketches; n is the length of the value's list."""
    values = nodes.select("node", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (
        values.join(shared, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
    )
    # The values that no other node retains come first in order of rarity; they need no list.
    kept = F.size("sketch")
    half = F.when(F.col("n_shingles") <= KEPT * SIMILAR // 100, kept - F.ceil(kept * SIMILAR / 100) + 1).otherwise(KEPT // 2)
    listed = half - (kept - F.size("shared"))
    return (
        nodes.join(ranked, "node")
        .withColumn("_listed", listed.cast("int"))
        .where("_listed > 0")
        .select("node", "n_shingles", F.col("sketch").alias("values"), F.explode(F.slice("shared", F.lit(1), F.col("_listed"))).alias("_at"))
        .select("_at.value", "_at.n", "node", "n_shingles", "values")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that a chain of similar documents leads
    to, and the document with that id is kept.  Texts without words, null ones
    too, have no shingles and are linked with nothing.  Rows that repeat a doc_id
    count as one document; rows without one stand alone: their component_id is
    null and they are kept.
    """
    rows = stored(sketches(docs), "sketches")
    copies = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    nodes = rows.join(copies.select("node", F.col("set_id").alias("_set")), (F.col("doc_id") == F.col("node")) & (F.col("set_id") == F.col("_set")))
    nodes = stored(nodes.select("node", "n_shingles", "sketch"), "distinct-sketches")

    alike = _similar_within(_listed(nodes), "value", F.ceil(F.col("n") / LIST_BLOCK))
    near = connected_components(alike)
    near = stored(near.union(near.selectExpr("component", "component").distinct()), "neighbourhoods")
    sizes = near.join(nodes, "node").groupBy("component").agg(F.sum("n_shingles").alias("n"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text) for text in utf8(batch.column("text"))]
            columns = [batch.column("component"), batch.column("n"), batch.column("node"), pa.array([len(f) for f in found], pa.int64()), _lists(found)]
            yield pa.record_batch(columns, ["component", "n", "node", "n_shingles", "values"])

    members = docs.select(F.col("doc_id").alias("node"), "text").join(near.join(sizes, "component"), "node")
    sets = members.select("component", "n", "node", "text").mapInArrow(full_sets, "component long, n long, node long, n_shingles long, values array<long>")
    links = _similar_within(sets.where("n_shingles > 0"), "component", F.ceil(F.col("n") / SET_BLOCK))
    groups = connected_components(links)

    named = copies.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
