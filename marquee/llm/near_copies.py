"""Groups of documents whose word shingles overlap: a Jaccard similarity join.

Shingles are put in one order for all documents, rare ones first. Two sets that
are similar enough share a shingle among the first few of both, so only those
*prefixes* are joined. Cheap exact bounds then rule out most pairs (length,
position of the shared shingle, shingles that no other prefix holds, and a
parity sketch that bounds how much two whole sets differ), and each pair left is
compared once.

Only groups are asked for, so pairs inside a group that is already connected
are left out: first every prefix shingle's documents are compared with one of
them, the one with fewest shingles of its own. That joins a group of thousands
of near copies with as many comparisons as it has members. Then all pairs that
still lie in different groups are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import by_text
from marquee.llm.row_keys import keyed, staying
from marquee.llm.shingles import mix, shingle_sets
from marquee.operators.graph import link_components
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

#: Cells of the table of shingle frequencies: its size is fixed, so tasks can share it.
CELLS = 1 << 20
#: 64-bit words of the parity sketch.
PARITY = 8


def fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit value for a whole set, whatever its order."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips: two sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Roughly how many documents share each shingle, by the shingle's cell.

    Each task counts the shingles that several of the texts before it hold, so
    passages that many documents share stand out and the many shingles that
    occur once don't fill the cells. Any figures here give the same groups; good
    ones leave fewer pairs to look at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, size=16 << 20):
            shingles = np.sort(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch["text"].to_pylist(), words)]))
            starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])) if len(shingles) else np.empty(0, np.int64)
            times = np.diff(np.append(starts, len(shingles)))
            cells = (shingles[starts[times > 1]] % np.uint64(CELLS)).astype(np.int64)
            found = np.bincount(cells, weights=times[times > 1], minlength=1).astype(np.int64)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["cell", "times"])

    cells = docs.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    frequencies = np.zeros(CELLS, dtype=np.int32)
    frequencies[cells["cell"].to_numpy()] = np.minimum(cells["times"].to_numpy(), np.iinfo(np.int32).max)
    return frequencies


def prefixes(docs: DataFrame, words: int, percent: int, frequencies: Broadcast) -> DataFrame:
    """Each document's set in short: (doc_id, set_id, n, parity, prefix)."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in by_text(batches):
            ids, sizes, sketches, firsts = [], [], [], []
            for shingles in shingle_sets(batch["text"].to_pylist(), words):
                n = len(shingles)
                order = np.argsort(counts[(shingles % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                firsts.append(shingles[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
                ids.append(fingerprint(shingles))
                sizes.append(n)
                sketches.append(parity(shingles))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate(firsts))
            sketch = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * PARITY, np.concatenate(sketches))
            arrays = [batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), sketch, lists]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "set_id", "n", "parity", "prefix"])

    schema = "doc_id long, set_id long, n long, parity array<long>, prefix array<long>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(shorten, schema)


def may_link(percent: int) -> Column:
    """Whether rows a and b of one prefix shingle can belong to similar sets, by bounds that never rule out a link."""
    n, m = F.col("a.n"), F.col("b.n")
    needed = F.ceil(percent * (n + m) / F.lit(100 + percent))
    apart = n + m - 2 * needed
    differ = sum((F.bit_count(F.col(f"a.p{k}").bitwiseXOR(F.col(f"b.p{k}"))) for k in range(1, PARITY)), F.bit_count(F.col("a.p0").bitwiseXOR(F.col("b.p0"))))
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (F.col("a.own") + F.col("b.own") <= apart)
        # The first shingle that two similar sets share leaves room for all they need.
        & (1 + F.least(n - F.col("a.place") - 1, m - F.col("b.place") - 1) >= needed)
        & (differ <= apart)
    )


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int, work: WorkTables) -> DataFrame:
    """Those of the stored, distinct ``pairs`` (a, b) of set ids that are similar, by comparing their whole sets."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(sets.select("set_id", "doc_id"), "set_id")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches):
            found = list(shingle_sets(batch["text"].to_pylist(), words))
            # Another row may carry the same id with another text.
            own = [i for i, (s, x) in enumerate(zip(found, batch["set_id"].to_pylist(), strict=True)) if fingerprint(s) == x]
            lists = pa.array([found[i].view(np.int64) for i in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["set_id"].take(pa.array(own, pa.int64())), lists], names=["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id").select("set_id", "text")
    whole_sets = work.save(texts.mapInArrow(whole, "set_id long, shingles array<long>"))
    both = pairs.join(whole_sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("_a")), "a")
    both = both.join(whole_sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("_b")), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    links = work.save(both.where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b").distinct())
    work.drop(whole_sets)
    return links


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its group: (doc_id, n_shingles, component_id).

    Two documents link when their sets of ``words``-word shingles share at least
    ``percent`` percent of all shingles in either; a group is everything that
    links reach, named by its smallest doc_id. Texts without words link with
    nothing. Rows with the same set link, whatever their ids; a set found only in
    rows without an id has no name and links with no other. No rows give no rows.
    """
    spark, work = docs.sparkSession, WorkTables(docs.sparkSession)
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(docs, words))
    short = work.save(prefixes(docs, words, percent, frequencies))
    alike = F.first(F.struct("n", "parity", "prefix")).alias("_s")
    sets = work.save(short.where(F.col("n") > 0).groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), alike).select("set_id", "doc_id", "_s.*"))
    rows_of_sets = work.save(short.select("doc_id", "set_id", "n"))
    work.drop(short)

    named = sets.where(F.col("doc_id").isNotNull())
    posted = named.select("set_id", F.posexplode("prefix").alias("place", "shingle"))
    lists = work.save(posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1).select("shingle"))
    shared = work.save(posted.join(lists, "shingle"))
    # Shingles of a set that come before a shared one and are in no other prefix can't be in
    # any set that has the shared one: it would hold them in its own prefix too.
    earlier = F.row_number().over(Window.partitionBy("set_id").orderBy("place")) - 1
    sketch = [F.col("parity")[k].alias(f"p{k}") for k in range(PARITY)]
    rows = shared.withColumn("own", F.col("place") - earlier).join(named.select("set_id", "n", *sketch), "set_id")
    rows, names_of_sets = work.save(rows), work.save(sets.select("set_id", "doc_id"))
    work.drop(sets, lists, shared)

    key = F.struct("own", F.xxhash64("shingle", "set_id"), "set_id", "n", "place", *[f"p{k}" for k in range(PARITY)])
    centre = work.save(rows.groupBy("shingle").agg(F.min(key).alias("_c")).select("shingle", "_c.*"))
    links = rows.alias("a").join(centre.alias("b"), "shingle").where((F.col("a.set_id") != F.col("b.set_id")) & may_link(percent))
    ordered = (F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))
    compared = work.save(links.select(*ordered).distinct())
    links = verified(compared, names_of_sets, docs, words, percent, work)

    groups = work.save(link_components(links))
    component = F.coalesce("component", "set_id").alias("component")
    groups = groups.withColumnRenamed("id", "set_id")
    split = rows.select("shingle", "set_id").join(groups, "set_id", "left").groupBy("shingle").agg(F.min(component).alias("_low"), F.max(component).alias("_high"))
    split = work.save(split.where(F.col("_low") < F.col("_high")).select("shingle"))
    open_rows = work.save(rows.join(split, "shingle").join(groups, "set_id", "left").select(*rows.columns, component))
    work.drop(rows, centre)
    across = open_rows.alias("a").join(open_rows.alias("b"), "shingle")
    across = across.where((F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component")) & may_link(percent))
    left = work.save(across.select(*ordered).distinct().join(compared, ["a", "b"], "left_anti"))
    more = verified(left, names_of_sets, docs, words, percent, work)

    groups = work.save(link_components(links.union(more)).withColumnRenamed("id", "set_id"))
    members = names_of_sets.join(groups, "set_id", "left").select("set_id", "doc_id", component)
    names = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = work.save(members.join(names, "component").select("set_id", "component_id"))
    found = rows_of_sets.join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return found


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Ids may be missing or repeated; a row without one stays only when no row of
    its group has any. Texts without words all stay.
    """
    work, rows = WorkTables(docs.sparkSession), keyed(docs)
    found = near_copies(rows.select(F.col("_row").alias("doc_id"), "_doc.text"))
    linked = F.max(F.col("n_shingles") > 0).alias("linked")
    # Rows with the same key have the same text, and so the same group.
    groups = found.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("group"), linked, F.count(F.lit(1)).alias("rows"))
    ids = rows.groupBy("_row").agg(F.min("_doc.doc_id").alias("doc_id"))
    groups = work.save(groups.join(ids, "_row"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = groups.where("linked").groupBy("group").agg(F.min(order).alias("_first")).select("_first._row", F.lit(1).alias("_one"))
    stay = F.when(F.col("linked"), F.coalesce("_one", F.lit(0))).otherwise(F.col("rows")).alias("stay")
    return staying(docs, groups.join(first, "_row", "left").select("_row", "rows", stay), work)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by three-word shingles that overlap by 90 percent."""
    return near_copies(Catalogue(spark, root).raw("documents"), words=3, percent=90)
