"""A manifest that proves which documents a dataset holds, and that none has changed.

The documents of each source are the leaves of a hash tree, and the sources'
trees are the leaves of one more tree; every node is the hash of up to three
nodes below it. A document is proven by the hashes beside its path to the root.

Proofs are made for whole partitions of leaves at once. A partition works out
which nodes its proofs need that its own leaves don't give, the least such set,
and fetches each of them once. Nodes that several proofs share are derived from
the leaves, and each proof is read off the levels so gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.identity import number_rows
from .scratch import materialise

ARITY = 3
#: Levels of a tree that one task derives at a time, and the number of leaves of such a block.
STEP = 7
BLOCK = ARITY ** STEP
#: Number of the tree that has the sources' trees as leaves; those count from 0.
TOP = -1

_NODE = "tree long, level int, pos long, n long, hash string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(documents: DataFrame, text: Column) -> Column:
    """Hash of a document's fields, each as its length in bytes and its value; ``-`` stands for null."""
    fields = [documents.doc_id, documents.source, documents.lang, documents.n_chars, text]
    marked = [F.coalesce(F.concat(F.octet_length(s), F.lit(":"), s), F.lit("-")) for s in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*marked), 256)


def above(hashes: list[str]) -> list[str]:
    """The next level of a tree."""
    return [digest("".join(hashes[i:i + ARITY])) for i in range(0, len(hashes), ARITY)]


def missing_nodes(held: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The nodes that proofs of some leaves need beyond those leaves: (level, position).

    ``held`` has the positions of the leaves, ``n`` is the number of all leaves of the tree.
    """
    level, out = 0, []
    while n > 1:
        runs = np.unique(held // ARITY)
        members = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        out += [(level, int(p)) for p in np.setdiff1d(members[members < n], held)]
        held, n, level = runs, -(-n // ARITY), level + 1
    return out


@dataclass(frozen=True)
class Manifest:
    """Numbered leaves, the nodes from level STEP up, the number of sources and the root (null without documents).

    ``leaves`` has tree, pos, n (leaves of the tree), doc_id, leaf and found_leaf;
    ``nodes`` has tree, level, pos, n (nodes of that level) and hash. Leaves of the
    tree TOP are among the nodes.
    """

    leaves: DataFrame
    nodes: DataFrame
    n_sources: int
    root: str | None


def _climb(nodes: DataFrame, whole: bool) -> DataFrame:
    """The nodes of up to STEP levels above one level of some trees; only the highest ones unless ``whole``."""
    def run(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        tree, level, n, pos = first["tree"], first["level"], first["n"], first["pos"] // BLOCK * BLOCK
        hashes = block.sort_by("pos").column("hash").to_pylist()
        out, top = [], level + STEP
        while n > 1 and level < top:
            hashes, pos, n, level = above(hashes), pos // ARITY, -(-n // ARITY), level + 1
            if whole or n == 1 or level == top:
                out += [(tree, level, pos + i, n, h) for i, h in enumerate(hashes)]
        columns = list(zip(*out)) or [()] * 5
        types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "level", "pos", "n", "hash"])

    block = F.floor(F.col("pos") / BLOCK).alias("block")
    return nodes.select("tree", "level", "pos", "n", "hash").groupBy("tree", block).applyInArrow(run, _NODE)


def _grow(leaves: DataFrame, whole: bool) -> DataFrame:
    """All nodes above the leaves of some trees, from level STEP on unless ``whole``; always with each tree's last."""
    levels = grown = materialise(_climb(leaves, whole))
    while True:
        levels = materialise(_climb(levels.where((F.col("level") % STEP == 0) & (F.col("n") > 1)), True))
        if levels.isEmpty():
            return grown
        grown = grown.unionAll(levels)


def build(documents: DataFrame, found_text: str = "text") -> Manifest:
    """The manifest of ``documents`` (doc_id, source, lang, n_chars, text).

    Trees follow the order of their sources, null first; leaves that of their
    doc_id, null first, then of their hash, so repeated rows are leaves of their
    own. ``found_text`` names the column with the texts of a copy to compare.
    """
    hashed = documents.select("doc_id", "source", F.struct(
        "source", "doc_id", leaf_hash(documents, F.col("text")).alias("leaf"),
        leaf_hash(documents, F.col(found_text)).alias("found_leaf")).alias("place"))
    numbered = materialise(number_rows(hashed, "place", "row_no").select("row_no", "place.*"))
    sources = numbered.groupBy("source").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("n"))
    # Spark broadcasts the sources where their table is small, and splits a large source's rows where it isn't.
    sources = materialise(number_rows(sources, "first", "tree").withColumn("tree", F.col("tree") - 1))
    leaves = materialise(numbered.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                         .select("tree", (F.col("row_no") - F.col("first")).alias("pos"), "n", "doc_id", "leaf", "found_leaf"))

    low = leaves.select("tree", F.lit(0).alias("level"), "pos", "n", F.col("leaf").alias("hash"))
    nodes = _grow(low, whole=False)
    n_sources = sources.count()
    tops = materialise(low.unionAll(nodes).where("n = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos"),
        F.lit(n_sources).cast("long").alias("n"), "hash"))
    nodes = nodes.unionAll(tops).unionAll(_grow(tops, whole=True))
    root = nodes.where(f"tree = {TOP} and n = 1").select("hash").first()
    return Manifest(leaves, nodes, n_sources, root and root.hash)


def _requests(manifest: Manifest) -> DataFrame:
    """The nodes each block of leaves has to fetch: tree, block, of_tree, level, pos."""
    n_sources = manifest.n_sources

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                tree, block, n = row["tree"], row["block"], row["n"]
                held = np.arange(block * BLOCK, min(block * BLOCK + BLOCK, n))
                out += [(tree, block, tree, *node) for node in missing_nodes(held, n)]
                out += [(tree, block, TOP, *node) for node in missing_nodes(np.array([tree]), n_sources)]
            types = pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, types)],
                                             ["tree", "block", "of_tree", "level", "pos"])

    trees = manifest.leaves.where("pos = 0").select("tree", "n")
    blocks = trees.select("tree", "n", F.explode(F.expr(f"sequence(0L, (n - 1) div {BLOCK})")).alias("block"))
    return blocks.mapInArrow(run, "tree long, block long, of_tree long, level int, pos long")


def _paths(held: dict[int, str], n: int, fetched: dict[int, dict[int, str]]) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """For each level of a tree of ``n`` leaves, the hashes before and after each held node in its run; and the root."""
    levels, height = [], 0
    while n > 1:
        known = held | fetched.get(height, {})
        runs = {p // ARITY: [q for q in range(p // ARITY * ARITY, p // ARITY * ARITY + ARITY) if q in known] for p in held}
        levels.append({p: ("".join(known[q] for q in runs[p // ARITY] if q < p),
                           "".join(known[q] for q in runs[p // ARITY] if q > p)) for p in held})
        held = {run: digest("".join(known[q] for q in members)) for run, members in runs.items()}
        n, height = -(-n // ARITY), height + 1
    (root,) = held.values()
    return levels, root


def check(manifest: Manifest) -> DataFrame:
    """Prove every leaf: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``proof_sha256`` is the hash of a leaf's siblings, from the leaf up to the
    root and from left to right. ``folded_root`` is the root that they give with
    the found leaf, and ``verified`` says whether it is the manifest's.
    """
    true_root, n_sources = manifest.root, manifest.n_sources

    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        own, top = {}, {}
        for r in fetched.to_pylist():
            (top if r["of_tree"] == TOP else own).setdefault(r["level"], {})[r["pos"]] = r["hash"]
        tree, n = leaves.column("tree")[0].as_py(), leaves.column("n")[0].as_py()
        places, hashes = leaves.column("pos").to_pylist(), leaves.column("leaf").to_pylist()
        levels, subroot = _paths(dict(zip(places, hashes)), n, own)
        upper, _ = _paths({tree: subroot}, n_sources, top)
        shared = [beside for level in upper for beside in level.values()]
        proofs, folded = [], []
        for p, now in zip(places, leaves.column("found_leaf").to_pylist()):
            path = []
            for level in levels:
                path.append(level[p])
                p //= ARITY
            path += shared
            proofs.append(digest("".join(before + after for before, after in path)))
            for before, after in path:
                now = digest(before + now + after)
            folded.append(now)
        text = lambda values: pa.array(values, pa.string())
        return pa.table([leaves.column("doc_id"), text(hashes), text([subroot] * len(places)), text([true_root] * len(places)),
                         text(proofs), text(folded), pa.array([f == true_root for f in folded])],
                        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    fetched = _requests(manifest).join(manifest.nodes.select(F.col("tree").alias("of_tree"), "level", "pos", "hash"),
                                       ["of_tree", "level", "pos"])
    block = F.floor(F.col("pos") / BLOCK).alias("block")
    leaves = manifest.leaves.select("tree", block, "pos", "n", "doc_id", "leaf", "found_leaf")
    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(run, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                               "folded_root string, verified boolean"))
