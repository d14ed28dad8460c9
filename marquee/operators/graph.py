"""The co-credit graph: people linked by being credited on the same title.

No job pairs up all the people of a title or all the titles of a person.
Connected components, distances and PageRank propagate over the bipartite
person-title graph (each round is joins and grouped aggregations over the
credits), so a title with very many people, or a person with very many titles,
adds rows linearly, not quadratically. Measures defined on pairs sharing
several items (shared-title counts, cast overlap, PageRank's correction for
pairs linked by more than one title) use exact prefix filtering, which never
generates pairs from an item that is the largest of its members.

Iterative jobs cut their lineage at each materialised round by writing it to
the session's checkpoint folder and reading it back, so a lost executor
recomputes at most the rounds since then, not the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.analytics import valid_credits
from marquee.session import WorkTables, materialise

PERFORMING = ("actor", "actress", "self")

#: 64-bit words of the bitmap that tells which members can share several items.
BITMAP_WORDS = 4

#: Items with at most so many members generate all their pairs.
SMALL_ITEM = 32

#: Pairs of items whose members meet at most so many members on average are counted without bitmaps.
FEW_MEMBERS = 10

#: People and titles of a bucket of a stored table, at most about so many.
BUCKET_IDS = 500_000


def title_people(principals: DataFrame, categories=None) -> DataFrame:
    """Distinct (tconst, nconst) of well-formed credits, optionally of some categories."""
    credits = valid_credits(principals)
    if categories is not None:
        credits = credits.where(F.col("category").isin(list(categories)))
    return credits.select("tconst", "nconst").distinct()


def _cut(df: DataFrame) -> DataFrame:
    return materialise(df)


def _numbered(values: DataFrame, column: str, id_name: str) -> DataFrame:
    """Distinct values of ``column`` with unique 64-bit ids."""
    return _cut(values.select(column).distinct().select(column, F.monotonically_increasing_id().alias(id_name)))


def numbered_incidence(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (tconst, nconst) incidence as (tid, pid) ids, and the (pid, nconst) map.

    Iterative rounds then join and aggregate on longs instead of strings.
    """
    people = _numbered(edges, "nconst", "pid")
    titles = _numbered(edges, "tconst", "tid")
    numbered = _cut(edges.join(people, "nconst").join(titles, "tconst").select("tid", "pid"))
    return numbered, people


def _rooted(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by their roots, if they have one."""
    own = roots.select(F.col("id").alias(column), F.col("root").alias("_root"))
    return table.join(own, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")


def link_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id reachable.

    Each round hooks every id that has a smaller neighbour onto the smallest
    one, shortens the resulting trees by pointer jumping until every id points
    at its root, and replaces the links by links between different roots. The
    roots left are ids smaller than all their neighbours, so the links shrink
    fast, and a chain of n ids needs about log2(n) jumps. The tables joined are
    stored ones, so adaptive execution can split the rows of a busy root.
    """
    work = WorkTables(links.sparkSession)
    edges = work.save(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    ids = edges.select(F.col("low").alias("id")).union(edges.select("high")).distinct()
    labels = ids.select("id", F.col("id").alias("component"))
    edges = edges.where(F.col("low") < F.col("high"))
    while not edges.isEmpty():
        hooks = edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root"))
        roots = work.save(hooks.withColumn("moved", F.lit(True)))
        while not roots.where("moved").isEmpty():
            jumped = roots.select("id", "root").join(roots.select(F.col("id").alias("root"), F.col("root").alias("up")), "root", "left")
            jumped = jumped.select("id", F.coalesce("up", "root").alias("root"), F.col("up").isNotNull().alias("moved"))
            before, roots = roots, work.save(jumped)
            work.drop(before)
        labels = work.save(_rooted(labels, "component", roots))
        left = _rooted(_rooted(edges, "low", roots), "high", roots).where(F.col("low") != F.col("high"))
        edges = work.save(left.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct())
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every person: the smallest nconst reachable from them.

    ``edges`` is the distinct (tconst, nconst) incidence table. Linking every
    person of a title to its smallest nconst connects the same people as linking
    all its pairs, with one link per credit.
    """
    edges = materialise(edges)
    first = materialise(edges.groupBy("tconst").agg(F.min("nconst").alias("a")))
    links = edges.join(first, "tconst").select("a", F.col("nconst").alias("b"))
    return link_components(links).select(F.col("id").alias("nconst"), "component")


def degrees_of_separation(edges: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest co-credit links from ``source`` to every reachable person.

    Breadth-first search over the incidence table: each round finds the titles
    of the people reached last, then those titles' people not reached before. A
    round stores only the people and titles new in it; the search ends with the
    round that reaches nobody. ``source`` defaults to the smallest nconst.
    """
    spark = edges.sparkSession
    incidence, people = numbered_incidence(edges)
    if source is None:
        source = people.agg(F.min("nconst")).first()[0]
        if source is None:
            return spark.createDataFrame([], "nconst string, distance int")
    frontier = materialise(people.where(F.col("nconst") == source).select("pid", F.lit(0).alias("distance")))
    reached = [frontier]
    while not frontier.isEmpty():
        # Everyone on a title reached before is at most one step behind the last
        # frontier, so only the last two rounds can meet the new people again.
        titles = incidence.join(frontier.select("pid"), "pid").select("tid").distinct()
        known = reduce(DataFrame.union, [x.select("pid") for x in reached[-2:]])
        found = incidence.join(titles, "tid").select("pid").distinct().join(known, "pid", "left_anti")
        frontier = materialise(found.withColumn("distance", F.lit(len(reached))))
        reached.append(frontier)
    return reduce(DataFrame.union, reached).join(people, "pid").select("nconst", F.col("distance").cast("int"))


def _member_bitmaps(inc: DataFrame) -> DataFrame:
    """(member, hidden, bits) of each member of ``inc`` (item, member): a bitmap in which each of its items sets a bit.

    ``hidden`` items set a bit that another one had set, so two members share no more
    items than their bitmaps have bits in common, plus the smaller ``hidden``.
    """
    bit = F.pmod(F.xxhash64("item"), F.lit(64 * BITMAP_WORDS)).cast("int")
    one = F.expr("shiftleft(1L, bit % 64)")
    words = [F.bit_or(F.when(F.floor(F.col("bit") / 64) == i, one).otherwise(F.lit(0).cast("bigint"))).alias(f"_{i}") for i in range(BITMAP_WORDS)]
    sums = inc.withColumn("bit", bit).groupBy("member").agg(F.count(F.lit(1)).alias("n"), *words)
    names = [f"_{i}" for i in range(BITMAP_WORDS)]
    return sums.select("member", (F.col("n") - sum(F.bit_count(x) for x in names)).alias("hidden"), F.struct(*names).alias("bits"))


def pairs_sharing(incidence: DataFrame, item: str, member: str, min_shared: int) -> DataFrame:
    """Every pair of members (a < b) sharing at least ``min_shared`` items, with
    the exact number of shared items, without pairing up all members of an item.

    Prefix filtering: items are ordered by how many members they have (then by
    id), and each member's ``min_shared - 1`` largest items are left out of its
    *prefix*, unless they are small. Two members sharing at least ``min_shared`` items always share an
    item inside both prefixes (the smallest shared item in that order), so pairs
    generated from prefix items alone find every answer. An item holding a large
    share of all rows is the largest item of all its members and never generates
    pairs. Items in both prefixes are counted as pairs meet on them, and those left
    out of one are then looked up for the other member.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    inc = _cut(incidence.select(F.col(item).alias("item"), F.col(member).alias("member")).distinct())
    return _sharing(inc, min_shared).select(F.col("a").alias(member + "_a"), F.col("b").alias(member + "_b"), "shared")


def _sharing(inc: DataFrame, min_shared: int) -> DataFrame:
    """(a, b, shared) as by :func:`pairs_sharing`, of a stored ``inc`` (item, member) without repeated rows."""
    sizes = _cut(inc.groupBy("item").agg(F.count(F.lit(1)).alias("size")))
    ranked = inc.join(sizes, "item")
    # Top rows per member: filtered row numbers are planned with a partial
    # group limit before the shuffle, so a member with very many items
    # sends at most ``min_shared - 1`` rows per task.
    largest_first = Window.partitionBy("member").orderBy(F.desc("size"), F.desc("item"))
    large = ranked.where(F.col("size") > SMALL_ITEM).withColumn("_r", F.row_number().over(largest_first))
    left_out = _cut(large.where(F.col("_r") < min_shared).select("member", "item"))
    complete = left_out.isEmpty()
    prefix = inc if complete else inc.join(left_out, ["member", "item"], "left_anti")
    company = sizes.agg(F.sum(F.col("size") * F.col("size")) / F.sum("size")).first()[0] or 0
    if complete and company <= FEW_MEMBERS:
        # So few pairs take less room than bitmaps would.
        a, b = prefix.select("item", F.col("member").alias("a")), prefix.select("item", F.col("member").alias("b"))
        met = a.join(b, "item").where(F.col("a") < F.col("b")).select("a", "b")
    else:
        # Most pairs that meet on an item share no other, which their members' bitmaps tell.
        known = prefix.join(_member_bitmaps(inc), "member").select("item", F.struct("member", "hidden", "bits").alias("x"))
        a, b = known.select("item", F.col("x").alias("a")), known.select("item", F.col("x").alias("b"))
        common = sum(F.bit_count(F.col("a.bits")[f"_{i}"].bitwiseAND(F.col("b.bits")[f"_{i}"])) for i in range(BITMAP_WORDS))
        met = a.join(b, "item").where(F.col("a.member") < F.col("b.member")).where(common + F.least("a.hidden", "b.hidden") >= min_shared)
        met = met.select(F.col("a.member").alias("a"), F.col("b.member").alias("b"))
    pairs = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    if complete:
        return _cut(pairs.where(F.col("shared") >= min_shared))
    pairs = _cut(pairs)

    def also_shared(one: str, other: str) -> DataFrame:
        """Items left out of the prefix of ``one`` that ``other`` has too."""
        looked_up = pairs.select("a", "b").join(left_out.withColumnRenamed("member", one), one)
        return looked_up.join(inc.withColumnRenamed("member", other), [other, "item"], "left_semi").select("a", "b", "item")

    others = also_shared("a", "b").union(also_shared("b", "a")).distinct()
    counts = pairs.union(others.select("a", "b", F.lit(1).cast("bigint")))
    return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)


def coappearance_pairs(edges: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of people sharing at least ``min_shared`` titles."""
    pairs = pairs_sharing(edges, "tconst", "nconst", min_shared)
    return pairs.select("nconst_a", "nconst_b", F.col("shared").alias("shared_titles"))


def bucket_count(spark: SparkSession, ids: int) -> int:
    """Buckets for the credits of ``ids`` people and titles; with fewer than a shuffle has partitions, Spark would shuffle them again."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), ids // BUCKET_IDS + 1)


def _single(x: F.Column) -> F.Column:
    """``x`` in single precision, far finer than any useful tolerance: the zeros left need no room in a shuffle."""
    return x.cast("float").cast("double")


def _settle_ranks(work: WorkTables, flow, nodes: DataFrame, buckets: int, damping: float, tolerance: float) -> DataFrame:
    """The (pid, rank) table that a step of PageRank maps to itself, to ``tolerance`` of each rank.

    ``nodes`` is (pid, titles, deg), and ``flow`` sums x (pid, x) over the people of each person's titles,
    the person included once per title. With y = rank / deg and A the links, the ranks solve deg * y - damping * A y = (1 - damping) / n.
    Links go both ways, so this system is symmetric and positive definite, and conjugate gradients
    settle it in about a third of the rounds that fixed weights take. ``rest`` is what y leaves of the
    right side: how far a step would move the rank. A round is stored once.
    """
    n, total = nodes.agg(F.count(F.lit(1)), F.sum("deg")).first()
    rest = (1 - damping) * (F.lit(1.0 / n) - F.col("deg") / total)
    state = nodes.select("pid", "titles", "deg", F.lit(1.0 / total).alias("y"), rest.alias("rest"), _single(rest / F.col("deg")).alias("x"))
    stored = None
    # Every rank is at rest when none would move by more than its share.
    left = (F.sum(F.col("rest") * F.col("rest") / F.col("deg")), F.max(F.abs("rest") - tolerance * F.col("deg") * F.col("y")))
    size, excess = state.agg(*left).first()
    while excess > 0:
        turned = F.col("deg") * F.col("x") - damping * (F.col("flow") - F.col("titles") * F.col("x"))
        last, stored = stored, work.save_bucketed(state.join(flow(state.select("pid", "x")), "pid").withColumn("turned", turned).drop("flow"), "pid", buckets)
        if last is not None:
            work.drop(last)
        length = size / stored.agg(F.sum(F.col("x") * F.col("turned"))).first()[0]
        y, rest = F.col("y") + length * F.col("x"), F.col("rest") - length * F.col("turned")
        state = stored.select("pid", "titles", "deg", y.alias("y"), rest.alias("rest"), "x")
        before, (size, excess) = size, state.agg(*left).first()
        state = state.withColumn("x", _single(F.col("rest") / F.col("deg") + size / before * F.col("x")))
    return state.select("pid", (F.col("deg") * F.col("y")).alias("rank"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """PageRank of people over the simple co-credit graph: each linked pair
    counts once, however many titles it shares.

    Ranks flow over the person-title incidence: with x(u) = rank(u) / deg(u), a
    person receives the sum of x over the people of each of their titles, minus
    their own x once per title, minus (m - 1) x(u) for every person u sharing
    m >= 2 titles with them (pairs from :func:`pairs_sharing`); degrees are
    corrected the same way. Each round is linear in the credits, and shuffles only
    sums: the incidence is stored once by title and once by person.

    The run stops once a step moves no person's rank by more than ``tolerance``
    of itself, so small corners of a large graph settle too.
    """
    spark = edges.sparkSession
    work = WorkTables(spark)
    people, titles = _numbered(edges, "nconst", "pid"), _numbered(edges, "tconst", "tid")
    buckets = bucket_count(spark, people.count() + titles.count())
    by_title = work.save_bucketed(edges.join(people, "nconst").join(titles, "tconst").select("tid", "pid").repartition(buckets, "tid"), "tid", buckets)
    repeated = _sharing(by_title.select(F.col("tid").alias("item"), F.col("pid").alias("member")), 2)
    # Both directions of each repeated pair: (from, to, extra shared titles).
    ways = F.explode(F.array(F.struct(F.col("a").alias("pid"), F.col("b").alias("to")), F.struct(F.col("b").alias("pid"), F.col("a").alias("to"))))
    extra = repeated.select(ways.alias("way"), (F.col("shared") - 1).alias("extra")).select("way.*", "extra")
    extra = work.save_bucketed(extra.repartition(buckets, "pid"), "pid", buckets)
    # A title of one person links nobody.
    shared = by_title.groupBy("tid").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    by_person = work.save_bucketed(by_title.join(shared, "tid").repartition(buckets, "pid"), "pid", buckets)
    per_person = by_person.groupBy("pid").agg(F.count(F.lit(1)).alias("titles"), F.sum(F.col("size") - 1).alias("slots"))
    over_count = extra.groupBy("pid").agg(F.sum("extra").alias("over"))
    degree = F.col("slots") - F.coalesce("over", F.lit(0))
    nodes = work.save_bucketed(per_person.join(over_count, "pid", "left").select("pid", "titles", degree.alias("deg")), "pid", buckets)
    if nodes.isEmpty():
        return spark.createDataFrame([], "nconst string, rank double")

    def flow(x: DataFrame) -> DataFrame:
        per_title = by_person.select("pid", "tid").join(x, "pid").groupBy("tid").agg(F.sum("x").alias("x"))
        gathered = by_title.join(per_title, "tid").select("pid", _single(F.col("x")).alias("x"))
        corrections = extra.join(x, "pid").select(F.col("to").alias("pid"), (-F.col("extra") * F.col("x")).alias("x"))
        return gathered.union(corrections).groupBy("pid").agg(F.sum("x").alias("flow"))

    ranks = _settle_ranks(work, flow, nodes, buckets, damping, tolerance)
    return ranks.join(people, "pid").select("nconst", "rank")


def similar_titles(edges: DataFrame, titles: DataFrame, k: int = 5, min_shared: int = 2) -> DataFrame:
    """For each title in ``titles`` (one tconst column), its ``k`` most similar
    other titles by Jaccard overlap of credited people, among pairs sharing at
    least ``min_shared`` people.

    Candidate pairs come from :func:`pairs_sharing` (prefix filtering over
    people ordered by how many titles they hold), so the most prolific people,
    whose titles would pair up quadratically, never generate candidates, and
    every pair is counted exactly.
    """
    members = _cut(edges.join(titles, "tconst"))
    sizes = _cut(members.groupBy("tconst").agg(F.count(F.lit(1)).alias("size")))
    shared = pairs_sharing(members, "nconst", "tconst", min_shared).select(
        F.col("tconst_a").alias("t_a"), F.col("tconst_b").alias("t_b"), "shared"
    )
    scored = (
        shared.join(sizes.select(F.col("tconst").alias("t_a"), F.col("size").alias("size_a")), "t_a")
        .join(sizes.select(F.col("tconst").alias("t_b"), F.col("size").alias("size_b")), "t_b")
        .withColumn("jaccard", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    )
    both_ways = scored.select(F.col("t_a").alias("tconst"), F.col("t_b").alias("similar_tconst"), "shared", "jaccard").unionByName(
        scored.select(F.col("t_b").alias("tconst"), F.col("t_a").alias("similar_tconst"), "shared", "jaccard")
    )
    best = Window.partitionBy("tconst").orderBy(F.desc("jaccard"), F.desc("shared"), F.asc("similar_tconst"))
    return (
        both_ways.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(
            "tconst",
            F.col("rank").cast("int"),
            "similar_tconst",
            F.col("shared").cast("bigint"),
            F.col("jaccard").cast("double"),
        )
    )
