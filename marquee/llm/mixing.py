"""A mixture of sources in given proportions, scheduled without randomness.

Every source's documents are shuffled (put in the order of a hash) and joined
into one stream, which starts again when it is used up. The schedule maps the
points of the golden-ratio sequence through the sources' cumulative shares:
slot after slot, each source gets its part of every stretch of the mixture. The
n-th slot of a source takes the n-th of its blocks, all of equal size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.row_keys import copied, keyed, one_of_each
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue

#: Points of the golden-ratio sequence are multiples of STEP modulo GRID; STEP is GRID
#: divided by the golden ratio, made odd so that every point comes once in GRID slots.
GRID = 1 << 31
STEP = 1327217885
CELLS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def total_before(df: DataFrame, group: str, chunk: Column, order: Sequence[str], value: Column) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of its group.

    ``chunk`` cuts each group's order into stretches. Sums run inside a stretch,
    and only the stretches' totals are added up per group, so a group holding
    most of the rows is spread over many tasks.
    """
    df = df.withColumn("_chunk", chunk).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(group, "_chunk").agg(F.sum("_value").alias("_sum"))
    chunks = chunks.select(group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = df.join(chunks, [group, "_chunk"]).withColumn("before", F.col("_base") + F.col("_inside"))
    return joined.drop("_chunk", "_value", "_inside", "_base")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Words to take from each source: (source, source_size, source_no, target).

    Sources in code-point order, NULL last, have ``weights`` in turn and share
    ``share`` of all words. A source gives ``repeats`` times its size at most;
    the excess goes to the others by weight. With the sources in the order in
    which they fill up, each one's level (words per unit of weight, were all
    before it full) tells where filling up ends. One row per source is sorted
    in one task; the documents aren't.
    """
    by_name, by_fill = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("full_at", "source_no")
    number = F.row_number().over(by_name)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    sources = sources.withColumn("full_at", F.col("most") / F.col("weight"))
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    sources = sources.withColumn("level", level)
    final = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    target = F.least("most", F.coalesce(final * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", "source_no", target.alias("target"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mixture's slots in order: (slot, source_no, turn), turn counting a source's own slots from 0."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = spark.range(-int(-total // block)).select(F.col("id").alias("slot"), (F.col("id") % GRID * STEP % GRID).alias("point"))
    to_here = F.sum("target").over(Window.orderBy("source_no"))
    ends = targets.where(F.col("target") > 0).withColumn("high", F.round(to_here / F.lit(float(total or 1)) * GRID).cast("bigint"))
    shares = ends.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0)))
    # Cells make the search for a point's share an equi-join that never compares all with all.
    size = GRID // CELLS
    cells = F.sequence(F.floor(F.col("low") / size), F.floor((F.greatest("high", F.col("low") + 1) - 1) / size))
    shares = shares.select("source_no", "low", "high", F.explode(cells).alias("cell"))
    slots = slots.withColumn("cell", F.floor(F.col("point") / size)).join(shares, "cell")
    slots = slots.where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))).select("slot", "source_no")
    # A source whose share is smaller than a slot still gets one, at the end.
    missed = targets.where(F.col("target") > 0).join(slots, "source_no", "left_anti")
    slots = slots.union(missed.select((F.lit(-int(-total // block)) + F.col("source_no")).alias("slot"), "source_no"))
    chunk = F.floor(F.col("slot") / 65536)
    return total_before(slots, "source_no", chunk, ["slot"], F.lit(1)).withColumnRenamed("before", "turn")


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0, block: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Mix documents (doc_id, source, size) to the sources' target weights.

    Returns the placed documents (doc_id, size, source_no, source_size, target,
    first: where the document starts in its source's stream) and the mixture's
    pieces (slot, source_no, first, start, length): words ``start`` to ``start +
    length`` of the document at ``first``. A source gives its target, rounded to
    a word, and a document at most ``repeats`` passes. Documents without words,
    and sources without any, give nothing. Rows with equal or missing ids are
    documents of their own; a ``_row`` column that tells them apart is carried
    along. No rows give no pieces.
    """
    work = WorkTables(docs.sparkSession)
    sizes = work.save(docs.select(*[c for c in docs.columns if c == "_row"], "doc_id", "source", "size"))
    targets = work.save(source_targets(sizes, weights, share, repeats))
    same = sizes["source"].eqNullSafe(targets["source"])
    # Documents without an id are told apart by key or size, so that they don't all share a place.
    named = [c for c in sizes.columns if c == "_row"] or [F.coalesce("doc_id", "size")]
    placed = sizes.join(targets, same).drop("source").withColumn("shuffled", F.xxhash64(*named, F.lit("mixing")))
    chunk = F.shiftrightunsigned("shuffled", 52)
    placed = total_before(placed, "source_no", chunk, ["shuffled", "doc_id", "size"], F.col("size"))
    placed = work.save(placed.drop("shuffled").withColumnRenamed("before", "first"))

    slots = work.save(schedule(targets, block))
    turns = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("turns"))
    blocks = targets.join(turns, "source_no").select(
        "source_no", F.round("target").cast("bigint").alias("_end"), F.ceil(F.col("target") / F.col("turns")).alias("_block")
    )
    # A document lies in the stream once for each pass over its source.
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(-(-repeats // 1)) - 1))).alias("_pass")
    lying = placed.where(F.col("size") > 0).join(work.save(blocks), "source_no").select("*", passes)
    lying = lying.withColumn("_from", F.col("first") + F.col("_pass") * F.col("source_size"))
    lying = lying.withColumn("_to", F.least(F.col("_from") + F.col("size"), "_end")).where(F.col("_from") < F.col("_to"))
    turn = F.explode(F.sequence(F.floor(F.col("_from") / F.col("_block")), F.floor((F.col("_to") - 1) / F.col("_block"))))
    cut = lying.select("source_no", "first", "_from", "_to", "_block", turn.alias("turn"))
    begin = F.greatest("_from", F.col("turn") * F.col("_block"))
    end = F.least("_to", (F.col("turn") + 1) * F.col("_block"))
    cut = cut.select("source_no", "turn", "first", (begin - F.col("_from")).alias("start"), (end - begin).alias("length"))
    return placed, cut.join(slots, ["source_no", "turn"]).select("slot", "source_no", "first", "start", "length")


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """Per document (doc_id, size, source_size, target, taken): the words that the mixture takes from it.

    A ``_row`` column of ``docs`` comes first.
    """
    placed, pieces = mix(docs, **settings)
    taken = pieces.groupBy("source_no", "first").agg(F.sum("length").alias("taken"))
    # A document without words starts where the next one does and gives nothing itself.
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    key = [c for c in docs.columns if c == "_row"]
    return placed.join(taken, ["source_no", "first"], "left").select(*key, "doc_id", "size", "source_size", "target", own.alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as the mixture takes it, to the nearest whole time; ids may be missing or repeated."""
    work, rows = WorkTables(docs.sparkSession), keyed(docs)
    sized = rows.select("_row", "_doc.doc_id", "_doc.source", word_count(F.col("_doc.text")).alias("size"))
    own = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    times = taken_words(sized).groupBy("_row").agg(F.count(F.lit(1)).alias("_rows"), F.sum(own).alias("_times"))
    times = work.save(times.where(F.col("_times") > 0))
    found = rows.join(times.where(F.col("_rows") == 1), "_row")
    repeated = times.where(F.col("_rows") > 1)
    if not repeated.isEmpty():
        found = found.unionByName(one_of_each(rows, repeated))
    return copied(found, "_times")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much the mixture of all sources takes from every document."""
    docs = Catalogue(spark, root).raw("documents")
    return taken_words(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
