"""People who are listed twice under differently spelt names.

Two entries are compared when they are known for the same title and their names differ
by one letter more, less or changed, or by two neighbouring letters in the other order.
Such names agree once the right letter is left out of each, so they meet on that
shortened name and no title's people are compared with each other.

How much each further agreement says is learned: for strangers it follows from how often
each value occurs, for doubles from the candidates themselves by expectation maximisation.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_items
from marquee.session import WorkTables

MISSING, EQUAL, DIFFERENT = 0, 1, 2

#: Values that candidates are compared by: their agreement is one of the three above.
COMPARED = ("primaryProfession", "birthYear", "deathYear")


def one_letter_apart(a: Column, b: Column) -> Column:
    """Whether two different texts are one edit or one swap of neighbouring letters apart."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b,
    )
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


def close_names(known: DataFrame) -> DataFrame:
    """Pairs (title, a, b) of different names, a before b, that are one letter apart and known for one title."""
    names = known.select("title", "name").distinct()
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    keys = F.explode(F.array_distinct(F.concat(F.array("name"), shortened)))
    # A hash of the shortened name is enough to meet on; the names are compared afterwards.
    keyed = names.where("name <> ''").select("title", "name", keys.alias("short")).select("title", "name", F.xxhash64("short").alias("key"))
    # Gathered in one grouping, as a join of the names with themselves would shuffle them twice.
    groups = keyed.groupBy("title", "key").agg(F.collect_list("name").alias("names")).where(F.size("names") > 1)
    met = groups.select("title", "names", F.explode("names").alias("a"))
    met = met.select("title", "a", F.explode(F.filter("names", lambda b: b > F.col("a"))).alias("b")).distinct()
    return met.where(one_letter_apart(F.col("a"), F.col("b")))


def agreement(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).otherwise(DIFFERENT)


def strangers(people: DataFrame, column: str) -> np.ndarray:
    """How often two people taken at random lack a value of ``column``, agree or differ in it."""
    counts = people.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("n"))
    row = counts.agg(F.sum("n"), F.sum(F.when(F.col(column).isNotNull(), F.col("n"))), F.sum(F.when(F.col(column).isNotNull(), F.col("n") * F.col("n")))).first()
    total, filled, squares = (x or 0.0 for x in row)
    both = (filled / total) ** 2 if total else 0.0
    equal = squares / total**2 if total else 0.0
    return np.clip([1 - both, equal, both - equal], 1e-6, None)


def learn_weights(patterns: list[tuple[int, ...]], counts: Iterable[int], u: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each pattern of agreements the probability of a double, by expectation maximisation.

    ``u`` holds for each compared value how often strangers show each kind of agreement.
    """
    seen, n = np.array(patterns), np.array(list(counts), float)
    places = np.arange(seen.shape[1])
    m, share = np.tile([0.2, 0.7, 0.1], (len(places), 1)), 0.5
    for _ in range(rounds):
        double = share * m[places, seen].prod(axis=1)
        double /= double + (1 - share) * u[places, seen].prod(axis=1)
        share = min((double @ n + 1) / (n.sum() + 2), 1 - 1e-6)
        for place in places:
            m[place] = np.bincount(seen[:, place], double * n, minlength=3) + 0.1
            m[place] /= m[place].sum()
    return double


def same_person_candidates(people: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Pairs of entries that are probably one person: (nconst_a, nconst_b, probability), the smaller id first.

    ``people`` is the clean table of names. Case and outer spaces don't make names
    differ, ids play no part, and entries without a name or a known-for title have no pairs.
    """
    work = WorkTables(people.sparkSession)
    known = people.where("primaryName IS NOT NULL").select(
        "nconst", F.lower(F.trim("primaryName")).alias("name"), F.explode(distinct_items("knownForTitles")).alias("title")
    )
    close = work.save(close_names(known))
    one, other = (known.select(F.col("nconst").alias(f"nconst_{i}"), F.col("name").alias(i), "title") for i in "ab")
    pairs = close.join(one, ["title", "a"]).join(other, ["title", "b"])
    first, second = F.least("nconst_a", "nconst_b"), F.greatest("nconst_a", "nconst_b")
    pairs = pairs.select(first.alias("nconst_a"), second.alias("nconst_b")).distinct()
    for i in "ab":
        pairs = pairs.join(people.select(F.col("nconst").alias(f"nconst_{i}"), F.struct(*COMPARED).alias(i)), f"nconst_{i}")
    compared = work.save(pairs.select("nconst_a", "nconst_b", *[agreement(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in COMPARED]))
    # At most three to the power of the compared values.
    patterns = compared.groupBy(*COMPARED).count().orderBy(*COMPARED).collect()
    if not patterns:
        return people.sparkSession.createDataFrame([], "nconst_a string, nconst_b string, probability double")
    u = np.array([strangers(people, c) for c in COMPARED])
    found = learn_weights([tuple(p)[:-1] for p in patterns], [p["count"] for p in patterns], u)
    weights = [(*tuple(p)[:-1], float(x)) for p, x in zip(patterns, found, strict=True)]
    learned = people.sparkSession.createDataFrame(weights, ", ".join(f"{c} int" for c in COMPARED) + ", probability double")
    return compared.join(F.broadcast(learned), list(COMPARED)).where(F.col("probability") >= at_least).select("nconst_a", "nconst_b", "probability")
