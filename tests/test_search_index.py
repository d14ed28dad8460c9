"""The stored title index against a plain computation of the same scores."""

import math
import unicodedata
from collections import Counter

import pytest
import regex

from marquee.operators.search_index import TitleIndex


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text).casefold())


def plain(basics, akas, queries, k):
    names = {t: {p, o} for t, p, o in basics}
    for t, name in akas:
        if t in names:
            names[t].add(name)
    docs = {t: Counter(w for n in found if n is not None for w in words(n)) for t, found in names.items()}
    docs = {t: d for t, d in docs.items() if d}
    mean, found = sum(sum(d.values()) for d in docs.values()) / len(docs), []
    for q in dict.fromkeys(queries):
        scores = Counter()
        for w in sorted(set(words(q))):
            n = sum(w in d for d in docs.values())
            for t, d in docs.items():
                if w in d:
                    scores[t] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * d[w] / (d[w] + 0.3 + 0.9 * sum(d.values()) / mean)
        ranked = sorted((-round(s, 6), t) for t, s in scores.items())[:k]
        found += [(q, i, t, -s) for i, (s, t) in enumerate(ranked, start=1)]
    return sorted(found)


def test_an_index_that_grows_answers_like_one_built_at_once(spark, tmp_path):
    # Made-up titles with odd widths, cases and names.
    rows = [("tt1", "Silent River", "Rio"), ("tt2", "SILENT  night", None), ("tt3", "ＲＩＶＥＲ", "river"), ("tt4", None, "?!"), ("tt5", "Straße 7", "River river")]
    basics = spark.createDataFrame(rows, "tconst string, primaryTitle string, originalTitle string")
    akas = spark.createDataFrame([("tt2", "River of nights"), ("tt2", "River of nights"), ("tt9", "river")], "titleId string, title string")
    once, steps = TitleIndex(spark, str(tmp_path / "a")), TitleIndex(spark, str(tmp_path / "b"))
    once.add(basics, akas)
    for part in (basics.where("tconst < 'tt3'"), basics.where("tconst > 'tt1'"), basics):
        steps.add(part, akas)
    asked = ["river silent", "Silent RIVER", "STRASSE", "nothing"]
    got = sorted(map(tuple, steps.search(asked).collect()))
    assert got == sorted(map(tuple, once.search(asked).collect()))
    assert got == plain(rows, [tuple(r) for r in akas.collect()], asked, 20)
    assert [r[1:] for r in got if r[0] == asked[0]] == [r[1:] for r in got if r[0] == asked[1]]
