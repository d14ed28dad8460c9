"""Graph measures, title matching and approximate aggregates, checked against
brute-force Python over the same rows."""

import random
import unicodedata
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from marquee.operators import approx, graph, search
from marquee.session import materialise
from marquee.sources.catalogue import Catalogue


@pytest.fixture(scope="module")
def catalogue(spark):
    return Catalogue(spark, data_root("sf0.01"))


@pytest.fixture(scope="module")
def incidence(catalogue):
    return [(r.tconst, r.nconst) for r in graph.title_people(catalogue.clean("title_principals")).collect()]


def people_by_title(pairs):
    by_title = defaultdict(set)
    for t, n in pairs:
        by_title[t].add(n)
    return by_title


def test_degrees_match_bfs(spark, catalogue):
    edges = graph.title_people(catalogue.clean("title_principals"), graph.PERFORMING)
    pairs = [(r.tconst, r.nconst) for r in edges.collect()]
    by_title = people_by_title(pairs)
    titles_of = defaultdict(set)
    for t, n in pairs:
        titles_of[n].add(t)
    source = min(titles_of)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for t in titles_of[u]:
            for v in by_title[t]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
    got = {r.nconst: r.distance for r in graph.degrees_of_separation(edges).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, incidence):
    neighbours = defaultdict(set)
    for members in people_by_title(incidence).values():
        for a in members:
            neighbours[a] |= members - {a}
    nodes = sorted(n for n in neighbours if neighbours[n])
    index = {n: i for i, n in enumerate(nodes)}
    rank = np.full(len(nodes), 1.0 / len(nodes))
    deg = np.array([len(neighbours[n]) for n in nodes], dtype=float)
    src = np.array([index[a] for a in nodes for b in neighbours[a]])
    dst = np.array([index[b] for a in nodes for b in neighbours[a]])
    for _ in range(300):
        new = np.full(len(nodes), 0.15 / len(nodes))
        np.add.at(new, dst, 0.85 * rank[src] / deg[src])
        rank = new
    edges = graph.title_people(Catalogue(spark, data_root("sf0.01")).clean("title_principals"))
    got = {r.nconst: r.rank for r in graph.pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n in nodes:
        assert abs(got[n] - rank[index[n]]) <= 1e-3 * rank[index[n]]


def normalise(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def test_title_search_matches_python(spark, catalogue):
    basics = catalogue.clean("title_basics").collect()
    akas = catalogue.clean("title_akas").collect()
    for q in ["über", "ÜBER", "  the  ", "ﬁ", ""]:
        needle = normalise(q)
        aka_hit = {a.titleId for a in akas if a.title is not None and needle in normalise(a.title)}
        want = {
            b.tconst
            for b in basics
            if needle == ""
            or any(t is not None and needle in normalise(t) for t in (b.primaryTitle, b.originalTitle))
            or b.tconst in aka_hit
        }
        got = {r.tconst for r in search.title_search(catalogue.clean("title_basics"), catalogue.clean("title_akas"), q).collect()}
        assert got == want, q


def test_duplicate_titles_match_python(spark, catalogue):
    basics = catalogue.clean("title_basics").collect()
    groups = defaultdict(list)
    for b in basics:
        if b.primaryTitle is not None and b.startYear is not None:
            groups[(normalise(b.primaryTitle), b.titleType, b.startYear)].append(b.tconst)
    want = {t: (k[0], len(ts)) for k, ts in groups.items() if len(ts) >= 2 for t in ts}
    got = {r.tconst: (r.norm_title, r.group_size) for r in search.duplicate_titles(catalogue.clean("title_basics")).collect()}
    assert got == want


def test_runtime_quantiles_within_rank_error(catalogue):
    basics = catalogue.clean("title_basics")
    runtimes = defaultdict(list)
    for r in basics.where(F.col("runtimeMinutes").isNotNull()).select("titleType", "runtimeMinutes").collect():
        runtimes[r.titleType].append(r.runtimeMinutes)
    rows = approx.runtime_quantiles(basics).collect()
    assert {r.titleType for r in rows} == set(runtimes)
    for r in rows:
        values = np.sort(np.array(runtimes[r.titleType]))
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in values
            at_most = np.searchsorted(values, v, side="right")
            below = np.searchsorted(values, v, side="left")
            # any rank of a tied value counts: some rank in (below, at_most] is near q*n
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_distinct_people_within_five_percent(catalogue):
    credits = graph.title_people(catalogue.clean("title_principals"))
    genres = catalogue.clean("title_basics").select("tconst", F.explode(F.array_distinct(F.filter(F.split("genres", ","), lambda x: x != ""))).alias("genre"))
    exact = {r.genre: r.n for r in credits.join(genres, "tconst").groupBy("genre").agg(F.count_distinct("nconst").alias("n")).collect()}
    got = {r.genre: r.people for r in approx.distinct_people_per_genre(catalogue.clean("title_basics"), catalogue.clean("title_principals")).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_heavy_hitters(catalogue):
    credits = [r.nconst for r in graph.title_people(catalogue.clean("title_principals")).collect()]
    principals = catalogue.clean("title_principals")
    kept = principals.where(F.col("tconst").rlike("^tt[0-9]+$") & F.col("nconst").rlike("^nm[0-9]+$"))
    counts = Counter(r.nconst for r in kept.select("nconst").collect())
    total = sum(counts.values())
    got = {r.nconst: r.approx_credits for r in approx.heavy_hitter_people(principals).collect()}
    assert credits
    for n, c in counts.items():
        if c >= 0.01 * total:
            assert n in got
        if c < 0.005 * total:
            assert n not in got
    for n, c in got.items():
        assert abs(c - counts[n]) <= 0.001 * total


def test_pairs_sharing_with_a_huge_item(spark):
    # made-up incidence: one item holds most members, a few small items overlap
    rows = [("big", f"m{i:03d}") for i in range(120)]
    rows += [("s1", "m001"), ("s1", "m002"), ("s1", "m003"), ("s2", "m001"), ("s2", "m002"), ("s3", "m002"), ("s3", "m003"),
             ("s4", "m001"), ("s4", "m002"), ("s5", "x1"), ("s5", "x2"), ("s6", "x1"), ("s6", "x2"), ("s6", "x1")]
    df = spark.createDataFrame(rows, "tconst string, nconst string")
    members = defaultdict(set)
    for t, n in set(rows):
        members[n].add(t)
    for k in (2, 3, 4):
        want = {}
        names = sorted(members)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                shared = len(members[a] & members[b])
                if shared >= k:
                    want[(a, b)] = shared
        got = {(r.nconst_a, r.nconst_b): r.shared for r in graph.pairs_sharing(df, "tconst", "nconst", k).collect()}
        assert got == want, k


def test_coappearance_pairs_match_brute_force(catalogue, incidence):
    by_title = people_by_title(incidence)
    shared = Counter()
    for members in by_title.values():
        members = sorted(members)
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                shared[(a, b)] += 1
    want = {k: v for k, v in shared.items() if v >= 3}
    edges = graph.title_people(catalogue.clean("title_principals"))
    got = {(r.nconst_a, r.nconst_b): r.shared_titles for r in graph.coappearance_pairs(edges).collect()}
    assert got == want


def test_pagerank_is_exact_per_person_in_a_small_corner(spark):
    """A star of six people among 2,000 separate pairs has a closed form."""
    pairs = spark.range(2_000).select(
        F.concat(F.lit("tt"), F.col("id")).alias("tconst"),
        F.explode(F.array(F.concat(F.lit("a"), F.col("id")), F.concat(F.lit("b"), F.col("id")))).alias("nconst"),
    )
    star = spark.createDataFrame([(f"s{i}", n) for i in range(5) for n in ("hub", f"leaf{i}")], "tconst string, nconst string")
    ranks = graph.pagerank(pairs.union(star)).where(F.col("nconst").isin("hub", "leaf3")).collect()
    got = {r.nconst: r["rank"] for r in ranks}
    base = 0.15 / 4_006
    hub = base * (1 + 5 * 0.85) / (1 - 0.85**2)
    assert got["hub"] == pytest.approx(hub, rel=1e-3)
    assert got["leaf3"] == pytest.approx(base + 0.85 * hub / 5, rel=1e-3)


def test_components_of_a_long_chain(spark):
    links = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = graph.link_components(links).agg(F.count("*"), F.max("component")).first()
    assert tuple(rows) == (5001, 0)


def test_pairs_sharing_one_item_are_not_stored(spark, monkeypatch):
    """A chain in which neighbours share one item each, and one pair that shares two."""
    stored = []
    monkeypatch.setattr(graph, "_cut", lambda df: stored.append(materialise(df)) or stored[-1])
    rows = [(i + k, i) for i in range(300) for k in (0, 1)] + [(0, 1000), (1, 1000)]
    found = graph.pairs_sharing(spark.createDataFrame(rows, "item long, member long"), "item", "member", 2)
    assert [tuple(r) for r in found.collect()] == [(0, 1000, 2)]
    pairs = [table for table in stored if "item" not in table.columns]
    assert pairs and all(table.count() < 30 for table in pairs)


def test_pagerank_settles_in_few_rounds(spark, monkeypatch):
    """People on random titles: the rounds stay few, and match plain repetition."""
    rounds = []
    settle = graph._settle_ranks

    def counted(work, flow, *rest):
        return settle(work, lambda x: rounds.append(1) or flow(x), *rest)

    monkeypatch.setattr(graph, "_settle_ranks", counted)
    draw = random.Random(5)
    titles = [sorted(draw.sample(range(60), 4)) for _ in range(150)]
    edges = spark.createDataFrame([(f"tt{t}", f"nm{p}") for t, people in enumerate(titles) for p in people], "tconst string, nconst string")
    found = {r.nconst: r.rank for r in graph.pagerank(edges).collect()}
    links = {p: {q for people in titles if p in people for q in people} - {p} for people in titles for p in people}
    ranks = dict.fromkeys(links, 1 / len(links))
    for _ in range(100):
        ranks = {p: 0.15 / len(links) + 0.85 * sum(ranks[q] / len(links[q]) for q in links[p]) for p in links}
    assert found == pytest.approx({f"nm{p}": rank for p, rank in ranks.items()}, rel=1e-3)
    assert len(rounds) <= 9
