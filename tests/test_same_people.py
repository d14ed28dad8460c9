"""Doubles with misspelt names, planted among made-up people."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.same_people import close_names, one_letter_apart, same_person_candidates

SCHEMA = "nconst string, primaryName string, birthYear int, deathYear int, primaryProfession string, knownForTitles string"


def misspelt(rng, name):
    i = rng.randrange(1, len(name) - 1)
    letter = rng.choice("abcdefghij")
    changed = [name[:i] + name[i + 1 :], name[:i] + letter + name[i:], name[:i] + letter + name[i + 1 :], name[:i] + name[i + 1] + name[i] + name[i + 2 :]]
    return rng.choice([c for c in changed if c != name] or [name + "x"])


def test_planted_doubles(spark):
    rng = random.Random(7)
    part = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "sto", "vel", "qui"]) for _ in range(rng.randint(2, 4)))
    people, doubles = [], set()
    for i in range(4000):
        titles = [f"tt{min(rng.randrange(3000), rng.randrange(3000))}" for _ in range(rng.randint(1, 4))] + (["tt-hot"] if i % 3 == 0 else [])
        name = f"{part()} {part()}".title()
        people.append((f"nm{i}", name, rng.choice([None, rng.randint(1900, 2000)]), None, rng.choice(["actor", "writer", "director", None]), ",".join(titles)))
        if i % 8 == 0:
            people.append((f"x{i}", misspelt(rng, name), None, None, people[-1][4], titles[0]))
            doubles.add((f"nm{i}", f"x{i}"))
    people += [("nm-a", None, None, None, None, "tt1"), ("nm-b", "A", None, None, None, None), ("nm-c", "", None, None, None, "tt1,,tt1")]
    got = same_person_candidates(spark.createDataFrame(people, SCHEMA)).collect()
    found = {(r.nconst_a, r.nconst_b) for r in got}
    assert len(found) == len(got)
    assert len(found & doubles) >= 0.95 * len(doubles)
    assert len(found & doubles) >= 0.95 * len(found)
    assert all(0 <= r.probability <= 1 for r in got)


@pytest.mark.parametrize(
    ("a", "b", "near"),
    [("abcd", "abd", True), ("abcd", "abxcd", True), ("abcd", "abxd", True), ("abcd", "acbd", True), ("ab", "ba", True), ("abcd", "bcda", False), ("abcd", "abdcx", False), ("a", "b", True), ("abcd", "dcba", False)],
)
def test_one_letter_apart(spark, a, b, near):
    assert spark.range(1).select(one_letter_apart(F.lit(a), F.lit(b))).first()[0] is near


def test_no_people(spark):
    assert same_person_candidates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_close_names_are_not_joined_with_themselves(spark):
    known = spark.createDataFrame([("t", "anna"), ("t", "ana"), ("t", "hanna"), ("u", "anna"), ("u", "bob")], "title string, name string")
    close = close_names(known)
    assert sorted(map(tuple, close.collect())) == [("t", "ana", "anna"), ("t", "anna", "hanna")]
    assert "Join" not in close._jdf.queryExecution().optimizedPlan().toString()
