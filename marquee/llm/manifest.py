"""A Merkle manifest of documents, and proofs for many of them at once.

Each document is a leaf. The leaves of a source form a tree in which every three
consecutive nodes (the last run of a level may be shorter) hash to one, and so do the
sources' roots in a tree of their own, whose number is TOP. The manifest holds every
node under its coordinates (tree, level, at).

To prove documents, they are split into leaf partitions. Each works out the smallest
set of nodes that it lacks to reach the root from all of its leaves together, fetches
these nodes once, derives the inner nodes that its leaves share, and expands every
leaf's own proof from them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

#: Consecutive nodes that hash to one.
RUN = 3

#: The levels of a tree that one task builds, and so how many leaves it takes at most.
LEVELS = 8
BLOCK = RUN**LEVELS

TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(text: Column | None = None) -> Column:
    """A document's hash: of each field its length in bytes, a colon and the value, or a dash for NULL.

    ``text`` takes the place of the document's own text.
    """
    values = [text if f == "text" and text is not None else F.col(f).cast("string") for f in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def level_sizes(leaves: int) -> list[int]:
    """How many nodes each level of a tree has, from its leaves to its root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // RUN))
    return sizes


def lacking(at: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, at) that lead from the leaves ``at`` to the root of a tree."""
    found, known = [], np.unique(at)
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        parents = np.unique(known // RUN)
        children = (parents[:, None] * RUN + np.arange(RUN)).ravel()
        found += [(level, i) for i in np.setdiff1d(children[children < size], known).tolist()]
        known = parents
    return found


def paths(known: list[dict[int, str]], leaves: int) -> tuple[str, dict[int, list[tuple[str, str]]]]:
    """A tree's root, and for each known leaf what stands before and after its node in every run on the way there.

    ``known`` holds the hashes of nodes by level, enough to derive the root.
    """
    sizes = level_sizes(leaves)
    levels = [dict(known[i]) if i < len(known) else {} for i in range(len(sizes))]
    runs: list[dict[int, list[str]]] = []
    for level, size in enumerate(sizes[:-1]):
        here = levels[level]
        runs.append({p: [here[i] for i in range(p * RUN, min(size, p * RUN + RUN))] for p in {i // RUN for i in here}})
        levels[level + 1].update({p: digest(*run) for p, run in runs[level].items()})
    above: dict[int, list[tuple[str, str]]] = {0: []}
    for level in range(len(runs) - 1, -1, -1):
        above = {
            p * RUN + i: [("".join(run[:i]), "".join(run[i + 1 :])), *above[p]]
            for p, run in runs[level].items() for i in range(len(run))
        }
    return levels[-1][0], above


def numbered(rows: DataFrame, order: list[str], work: WorkTables, group: str | None = None, about: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``at``, their number from 0 in the given order, within each ``group`` if one is named.

    The rows are sorted in ranges, so a group of any size spreads over many tasks; only
    one row for each group in each range is brought together. ``about`` adds its columns
    to the rows of the group it names.
    """
    keys = [group] if group else []
    in_order = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # The upper bits of this id name the range, and the lower ones count its rows.
    ranged = in_order.withColumn("_id", F.monotonically_increasing_id())
    saved = work.save(ranged.withColumn("_range", F.shiftright("_id", 33)))
    starts = saved.groupBy("_range", *keys).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    starts = starts.selectExpr("*", f"sum(_rows) OVER (PARTITION BY {group or '1'} ORDER BY _range) - _rows AS _before")
    if about is not None:
        starts = starts.join(about.withColumnRenamed(group, "_group"), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    starts = starts.withColumnsRenamed({"_range": "_of", **({group: "_group"} if group else {})})
    same = F.col("_range") == F.col("_of")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_group"))
    placed = saved.join(starts, same).withColumn("at", F.col("_id") - F.col("_first") + F.col("_before"))
    return placed.drop("_id", "_range", "_first", "_rows", "_before", "_of", "_group")


def build(nodes: pa.Table) -> pa.Table:
    """Up to LEVELS levels above neighbouring nodes (tree, at, hash, size) of one tree, ``size`` being the level's."""
    pairs = sorted(zip(nodes["at"].to_pylist(), nodes["hash"].to_pylist(), strict=True))
    first, hashes = pairs[0][0], [h for _, h in pairs]
    tree, size = nodes["tree"][0].as_py(), nodes["size"][0].as_py()
    found: list[tuple] = []
    for level in range(1, LEVELS + 1):
        if size == 1:
            break
        hashes = [digest(*hashes[i : i + RUN]) for i in range(0, len(hashes), RUN)]
        first, size = first // RUN, -(-size // RUN)
        found += [(tree, level, first + i, h, size) for i, h in enumerate(hashes)]
    columns = list(zip(*found, strict=True)) or [[]] * 5
    types = (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["tree", "level", "at", "hash", "size"])


def grow(leaves: DataFrame, work: WorkTables) -> DataFrame:
    """Every node (tree, level, at, hash, size) of the trees over ``leaves`` (tree, at, hash, size)."""
    below = leaves.select("tree", F.lit(0).alias("level"), "at", "hash", "size")
    tables, most = [below], below.agg(F.max("size")).first()[0] or 0
    while most > 1:
        blocks = below.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")
        built = work.save(blocks.applyInArrow(build, "tree long, level int, at long, hash string, size long"))
        lower = LEVELS * (len(tables) - 1)
        tables.append(built.withColumn("level", F.col("level") + lower))
        below, most = built.where(f"level = {LEVELS} AND size > 1"), -(-most // BLOCK)
    return reduce(DataFrame.unionByName, tables)


class Manifest:
    """The trees over ``leaves`` (doc_id, source, hash), which may have more columns.

    Leaves are ordered by doc_id, then by hash, and sources by their bytes; in both a
    missing value comes first. ``leaves`` then also holds each one's coordinates (tree,
    at) and the number of leaves of its tree (size). ``root`` is None without any.
    """

    def __init__(self, leaves: DataFrame, work: WorkTables):
        self.work = work
        rows = work.save(leaves)
        sources = numbered(rows.groupBy("source").agg(F.count(F.lit(1)).alias("size")), ["source"], work)
        sources = work.save(sources.withColumnRenamed("at", "tree"))
        self.sources = sources.count()
        self.leaves = work.save(numbered(rows, ["doc_id", "hash"], work, "source", sources))
        trees = grow(self.leaves, work)
        roots = trees.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), "hash")
        top = grow(work.save(roots.withColumn("size", F.lit(self.sources).cast("long"))), work)
        root = top.where("size = 1").first()
        self.root = root.hash if root else None
        self.nodes = trees.unionByName(top).select("tree", "level", "at", "hash")

    def prove(self, chosen: DataFrame, block: int = BLOCK) -> DataFrame:
        """Proofs of ``chosen``, rows of ``leaves`` with a ``claim``, the hash that is to be checked.

        Returns (doc_id, leaf, subroot, siblings, folded_root): the root of the leaf's
        source, a proof's hashes from the leaf to the root, and the root that follows
        from the claim and these. ``block`` bounds the leaves of a partition.
        """
        sources = self.sources

        def wanted(leaves: pa.Table) -> pa.Table:
            tree, part = leaves["tree"][0].as_py(), leaves["part"][0].as_py()
            own = lacking(leaves["at"].to_numpy(), leaves["size"][0].as_py())
            found = [(tree, *x) for x in own] + [(TOP, *x) for x in lacking(np.array([tree]), sources)]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            arrays = [pa.array([v] * len(found), pa.int64()) for v in (tree, part)]
            arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()), strict=True)]
            return pa.table(arrays, names=["for_tree", "part", "tree", "level", "at"])

        def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
            tree, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
            own: list[dict[int, str]] = [{} for _ in level_sizes(size)]
            top: list[dict[int, str]] = [{} for _ in level_sizes(sources)]
            for of, level, at, found in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "at", "hash")), strict=True):
                (top if of == TOP else own)[level][at] = found
            own[0].update(zip(leaves["at"].to_pylist(), leaves["hash"].to_pylist(), strict=True))
            subroot, ways = paths(own, size)
            top[0][tree] = subroot
            onwards = paths(top, sources)[1][tree]
            rows = []
            for doc_id, at, leaf, claim in zip(*(leaves[c].to_pylist() for c in ("doc_id", "at", "hash", "claim")), strict=True):
                way = ways[at] + onwards
                folded = reduce(lambda h, beside: digest(beside[0], h, beside[1]), way, claim)
                rows.append((doc_id, leaf, subroot, "".join(map("".join, way)), folded))
            types = (pa.int64(), *[pa.string()] * 4)
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.table(arrays, names=["doc_id", "leaf", "subroot", "siblings", "folded_root"])

        parts = chosen.select("doc_id", "tree", "at", "size", "hash", "claim").withColumn("part", F.expr(f"at div {block}"))
        wants = parts.select("tree", "part", "at", "size").groupBy("tree", "part").applyInArrow(
            wanted, "for_tree long, part long, tree long, level int, at long"
        )
        fetched = wants.join(self.nodes, ["tree", "level", "at"])
        return parts.groupBy("tree", "part").cogroup(fetched.groupBy("for_tree", "part")).applyInArrow(
            expand, "doc_id long, leaf string, subroot string, siblings string, folded_root string"
        )


def verify(docs: DataFrame, received: Column) -> DataFrame:
    """A manifest of ``docs`` (doc_id, source, lang, n_chars, text), and whether each document's
    text, when it arrives as ``received``, still leads to the root.

    Rows with equal or missing ids are leaves of their own, other columns are left out,
    and no rows give no rows.
    """
    work = WorkTables(docs.sparkSession)
    leaves = docs.select(F.col("doc_id").cast("long"), "source", leaf_hash().alias("hash"), leaf_hash(received).alias("claim"))
    manifest = Manifest(leaves, work)
    proofs = manifest.prove(manifest.leaves)
    root = F.lit(manifest.root).cast("string")
    return proofs.select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof, where half of the documents arrive without their line breaks."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return verify(Catalogue(spark, root).raw("documents"), received)
