"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import documents, empty

from marquee.llm import collocations as C
from marquee.session import WorkTables


def plain(rows, longest=5, at_least=100, best=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and p in [q[i : i + len(p)] for i in range(len(q) - len(p) + 1)] for q, b in candidates.items()):
                continue
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r, n))
        for rank, (s, a, p, l, r, n) in enumerate(sorted(rows)[:best], start=1):
            found.append((lang, rank, p.decode(), -a, l, r, n, -s))
    return sorted(found)


def made_up(seed, count):
    """Made-up texts in which some phrases return, with odd spacing and punctuation."""
    rng = random.Random(seed)
    phrases = ["alpha beta", "New York City", "to be or not to", "a\ta a", "über alles x", "x y. z", "one two three four five six"]
    words = [*"abcdefgh", "Alpha", "to", "be", "a"]
    joins = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", " "]
    return [
        (rng.choice(["en", "de", None, "und"]), "".join(rng.choice(phrases if rng.random() < 0.3 else words) + rng.choice(joins) for _ in range(rng.randint(0, 60))))
        for _ in range(count)
    ]


@pytest.mark.parametrize("shard", [2_000, 24 << 20])
def test_equal_to_a_plain_count(spark, shard):
    rows = made_up(3, 400) + [("en", None), ("en", ""), ("fr", "to be " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for at_least, best in ((20, 2000), (3, 30)):
        got = sorted(map(tuple, C.collocations(docs, at_least=at_least, best=best, shard_bytes=shard).collect()))
        assert got == plain(rows, at_least=at_least, best=best)


def test_a_file_holds_one_shard(spark):
    """Parquet holds many rows of a file in memory, and a shard is a row of many megabytes."""
    saved = []

    class Recorded(WorkTables):
        def save(self, df, **options):
            saved.append(super().save(df, **options))
            return saved[-1]

    docs = spark.range(0, 6000, 1, 1).selectExpr("'en' AS lang", "concat('to be ', id) AS text")
    C.frequent_phrases(docs, 1, 20, 500, Recorded(spark))
    shards = saved[0].select(C.F.input_file_name().alias("file")).groupBy("file").count().collect()
    assert len(shards) > 5 and {r["count"] for r in shards} == {1}


def test_registered_job(spark, tmp_path):
    docs = documents(spark, 400)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = plain([(r.lang, r.text) for r in docs.collect()])
    assert want and sorted(map(tuple, C.document_collocations(spark, str(tmp_path)).collect())) == want


def test_scores_beyond_64_bits(spark):
    from marquee.llm.collocations import F

    row = spark.range(1).select(*[F.lit(v).cast("decimal(18,0)").alias(c) for c, v in (("a", 10**12), ("n", 10**13), ("b", 10**12 - 1))])
    top = F.lit(1000).cast("decimal(4,0)") * F.col("a") * F.col("n")
    found = row.withColumn("top", top).withColumn("bottom", F.col("b") * F.col("b")).selectExpr("top div bottom").first()[0]
    assert found == 1000 * 10**25 // (10**12 - 1) ** 2


def test_transform_sorts_by_depth():
    rng = np.random.default_rng(1)
    numbers = np.append(rng.integers(0, 3, 200), 0).astype(np.int32)
    for depth in (1, 2, 3, 5, 6):
        padded = [*numbers.tolist(), *[0] * depth]
        order = sorted(range(len(numbers)), key=lambda i: (padded[i : i + depth], i))
        assert C.transform(numbers, depth).tolist() == [int(numbers[i - 1]) for i in order]


def test_no_rows(spark):
    assert C.collocations(empty(spark)).collect() == []
