"""A Merkle manifest of a dataset: one root for all rows, and a proof that each row belongs to it.

Rows are leaves in the order of their ids, one tree for each part of the dataset,
and the parts' roots are the leaves of a last tree.  A node is the SHA-256 of its
FANOUT children, or of what is left of them at the end of a level.

A leaf's witness is what its proof needs: the siblings at every level up to the
root.  Witnesses grow while leaves are appended.  Each open subtree holds the
partial witnesses of its leaves, and as soon as its siblings are complete they are
extended.  Leaves are appended in aligned blocks, one task for each; the roots of
the blocks are then appended in the same way, which gives the witnesses that all
leaves of a block have in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.llm.running import checkpointed, with_running_total

FANOUT = 8
BLOCK_LEVELS = 4  # a block has FANOUT ** BLOCK_LEVELS leaves
Step = tuple[str, str]  # the siblings on the left and on the right of a node, each as one text


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Appender:
    """A tree that grows by one leaf at a time, with a witness for each leaf."""

    def __init__(self, fanout: int = FANOUT) -> None:
        self.fanout = fanout
        self.witnesses: list[list[Step]] = []
        self.open: list[list[tuple[str, int, int]]] = [[]]  # by level: nodes without a parent, and the leaves below them

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, (leaf, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == self.fanout:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Close the run of siblings: extend the witnesses below them and pass their parent up."""
        run, self.open[level] = self.open[level], []
        names = [name for name, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            step = "".join(names[:place]), "".join(names[place + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, (digest(*names), run[0][1], run[-1][2]))

    def root(self, levels: int | None = None) -> str:
        """Close all runs up to ``levels``, or until one node is left, and return that node."""
        level = 0
        while level != levels and (levels or len(self.open) > level + 1 or len(self.open[level]) > 1):
            if level < len(self.open) and self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def fold(leaf: str, witness: Iterable[Step]) -> str:
    """The root that a leaf and its witness lead to."""
    for left, right in witness:
        leaf = digest(left, leaf, right)
    return leaf


WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
Finish = Callable[[pa.Table, list[list[Step]]], pa.Table]


def _plain(table: pa.Table, witnesses: list[list[Step]]) -> pa.Table:
    return table.append_column("witness", pa.array([[{"left": a, "right": b} for a, b in w] for w in witnesses], WITNESS))


def witnessed(
    leaves: DataFrame,
    above: Callable[[DataFrame], DataFrame] | None = None,
    finish: Finish = _plain,
    added: str = "witness array<struct<left:string,right:string>>",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """``leaves`` (tree, place, leaf, ...) with what ``finish`` makes of their witnesses, ``subroot`` and ``root``.

    ``place`` counts each tree's leaves from 0; ``tree`` is never null.  ``above``
    turns the trees' own roots (tree, place, leaf) into the same rows with the
    witness and root of a higher tree; without it, each tree stands alone.
    """
    rows = leaves.withColumn("_block", F.floor(F.col("place") / FANOUT**block_levels))
    block = ["tree", "_block"]

    def appended(table: pa.Table) -> tuple[Appender, str]:
        tree = Appender()
        for leaf in table.column("leaf").to_pylist():
            tree.append(leaf)
        # A first block ends where one node is left: it is full, or the only one. Later blocks are as high as full ones.
        return tree, tree.root(block_levels if table.column("_block")[0].as_py() else None)

    def block_root(table: pa.Table) -> pa.Table:
        _, root = appended(table.sort_by("place"))
        return table.slice(0, 1).select(block).append_column("leaf", pa.array([root]))

    tree_type = leaves.schema["tree"].dataType.simpleString()
    roots = rows.select(*block, "place", "leaf").groupBy(*block).applyInArrow(block_root, f"tree {tree_type}, _block long, leaf string")
    roots = checkpointed(roots.withColumnRenamed("_block", "place"))
    if not roots.where("place > 0").isEmpty():
        higher = witnessed(roots, above, block_levels=block_levels)
    elif above:
        higher = above(roots).withColumn("subroot", F.col("leaf"))
    else:
        higher = roots.select("*", F.array().cast("array<struct<left:string,right:string>>").alias("witness"), F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))
    higher = higher.select("tree", F.col("place").alias("_block"), "witness", "subroot", "root")

    def extended(table: pa.Table, shared: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, _ = appended(table)
        rest = [(step["left"], step["right"]) for step in shared.column("witness")[0].as_py()]
        out = finish(table.drop_columns(["_block"]), [witness + rest for witness in tree.witnesses])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.repeat(shared.column(name)[0], len(table)))
        return out

    schema = T.StructType([*leaves.schema, *T._parse_datatype_string(f"{added}, subroot string, root string")])
    return rows.groupBy(*block).cogroup(higher.groupBy(*block)).applyInArrow(extended, schema)


def _in_one_tree(subroots: DataFrame) -> DataFrame:
    """Witnesses of the parts' roots, one row for each part, as the leaves of one tree."""
    ranked = subroots.select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"), "leaf", F.col("tree").alias("part"))
    return witnessed(ranked).select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "leaf", "witness", "root")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, columns: list[str], part: str, order: str, received: dict[str, Column] | None = None) -> DataFrame:
    """Prove that each row of ``rows`` belongs to the dataset with a given root.

    Leaves are the digests of ``columns``.  Rows with one value of ``part`` make a
    tree, in ascending ``order``; parts follow each other by the bytes of their
    names, the missing one first.  ``received`` says which columns arrived with
    other values: the root folded from those shows whether the row was tampered with.

    Returns ``order``, leaf, subroot, root, proof_sha256 (of all siblings, level by
    level), folded_root and verified.  Rows without an id come first; rows that
    share one are ordered by their digests, so repeated rows are leaves of their own.
    An empty table has no root and no rows.
    """
    leaf = row_digest(*(F.col(c) for c in columns))
    other = row_digest(*((received or {}).get(c, F.col(c)) for c in columns))
    hashed = rows.select(
        F.col(order).alias("_id"),
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("leaf"),
        other.alias("received"),
        F.lit(1).alias("one"),
    )
    leaves = with_running_total(hashed, "one", [F.col("_id"), F.col("leaf")], ["tree"]).withColumnRenamed("before", "place").drop("one")

    def prove(table: pa.Table, witnesses: list[list[Step]]) -> pa.Table:
        proofs = [digest(*(text for step in witness for text in step)) for witness in witnesses]
        folded = list(map(fold, table.column("received").to_pylist(), witnesses))
        return table.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))

    proven = witnessed(checkpointed(leaves), _in_one_tree, prove, "proof_sha256 string, folded_root string")
    return proven.select(
        F.col("_id").alias(order), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
