"""Communities planted among made-up credits."""

import random
from collections import Counter

from marquee.operators.communities import communities


def pairs(groups):
    return sum(n * (n - 1) // 2 for n in groups.values())


def test_planted_groups_are_found(spark):
    rng = random.Random(11)
    group = {f"nm{rng.randrange(10**6)}": i % 25 for i in range(1000)}
    credits = [(f"tt{g}-{rng.randrange(12)}" if rng.random() < 0.9 else f"tt{rng.randrange(2000)}", p) for p, g in group.items() for _ in range(rng.randint(2, 8))]
    credits += [(f"tt{g}-0", "nm-everywhere") for g in range(25)] + [("tt-own", "nm-alone"), ("tt-own", "nm-alone"), (None, "nm1"), ("tt1", None)]
    frame = lambda rows: spark.createDataFrame(rows, "tconst string, nconst string")
    got = dict(map(tuple, communities(frame(credits)).collect()))
    assert got.keys() == group.keys() | {"nm-everywhere", "nm-alone"}
    assert got["nm-alone"] == "nm-alone" and Counter(got.values())["nm-alone"] == 1
    both = pairs(Counter((group[p], got[p]) for p in group))
    assert both >= 0.8 * pairs(Counter(group.values()))
    assert both >= 0.8 * pairs(Counter(got[p] for p in group))
    rng.shuffle(credits)
    assert dict(map(tuple, communities(frame(credits + credits[:50]).repartition(5)).collect())) == got


def test_no_credits(spark):
    assert communities(spark.createDataFrame([], "tconst string, nconst string")).collect() == []
