"""Language, near copies, neighbours and toxicity against brute force or held-out rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F
from rows import documents, empty

from marquee.llm import language, near_copies, neighbours, toxicity


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_groups(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[find(i)] = find(j)
    names = {}
    for i, (doc, _) in enumerate(rows):
        names[find(i)] = min(doc, names.get(find(i), doc))
    return Counter((doc, len(sets[i]), names[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, size, percent):
    """A text edited more and more, so that some copies link only through others."""
    rng = np.random.default_rng(size)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    texts = []
    for edits in list(range(12)) * 6:
        words = list(base)
        for at in rng.integers(0, len(words), edits):
            words[at] = f"e{rng.integers(0, 10**6)}"
        texts.append(" ".join(words))
    rows = [(r.doc_id, r.text) for r in documents(spark, count=40).collect() if r.doc_id is not None]
    rows += [(1000 + i, t) for i, t in enumerate(texts)] + [(2000, "One two"), (2001, "one  TWO"), (2002, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_copies.near_copies(docs, size, percent).collect())) == brute_groups(rows, size, percent)


def test_near_copies_of_odd_tables(spark):
    assert near_copies.near_copies(empty(spark)).count() == 0
    docs = documents(spark)
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(docs).count() == docs.count()


def test_one_row_stays_of_near_copies_with_any_ids(spark):
    base = [f"w{i}" for i in range(100)]
    near, other = " ".join(base), " ".join(reversed(base))
    rows = [(7, near), (7, near), (7, other), (8, near + " end"), (None, near + " stop"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_copies.drop_near_copies(docs).collect())) == Counter([(7, near), (7, other), (None, "alone")])


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))
    rows = language.document_languages(spark, data_root("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    docs = documents(spark)
    found = language.identify(docs, language.fit(docs)).collect()
    assert len(found) == docs.count()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert language.with_language(empty(spark)).count() == 0
    assert language.with_language(docs).columns == docs.columns


def test_languages_of_few_labelled_texts(spark):
    few = ["hyvää päivää kaikille ystäville", "päivää ystäville ja hyvää yötä"]
    texts = [(i, f"the weather of day {i} was good for all the people", "en") for i in range(40)] + [(100 + i, t, "fi") for i, t in enumerate(few)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert all(r.lang == r.lang_pred for r in language.identify(docs, language.fit(docs)).collect())


def test_texts_with_letters_stay_when_no_language_is_known(spark):
    texts = ["Some words.", "漢字", "12 34", "", None]
    for label in (None, "en"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert [r.text for r in language.with_language(docs).orderBy("doc_id").collect()] == texts[:2]


def test_neighbours_recall(spark):
    vectors = spark.read.parquet(os.path.join(data_root("sf0.1"), "embeddings.parquet")).select("vec_id", F.col("embedding").alias("vector"))
    rows = vectors.collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows], dtype=float)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), block=700).collect()
    hits = 0
    for query in ids[ids % 20 == 0]:
        scores = matrix @ matrix[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        hits += len({r.vec_id for r in own} & set(ids[order]))
    assert hits / (20 * (ids % 20 == 0).sum()) > 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(100, [3.0, 0.5]), (101, None), (102, [0.0, 0.0]), (103, [float("nan"), 1.0])]
    rows += [(104, [1.0, None]), (105, [1.0]), (None, [1.0, 1.0]), (106, [float("inf"), 1.0]), (107, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = sorted(map(tuple, neighbours.nearest(vectors, vectors.where("vec_id in (0, 100, 101, 102)"), k=3).collect()))
    assert found == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, 5.0), (100, 1, 0, 4.0), (100, 2, 1, 4.0), (100, 3, 2, 4.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_neighbours_among_repeated_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(200)]
    find = lambda rows: Counter(map(tuple, neighbours.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), queries, part=1.0).collect()))
    queries = spark.createDataFrame(rows[:5], "vec_id long, vector array<double>")
    once = find(rows)
    assert len(once) == 100 and find(rows * 2) == once
    # Many rows of one id: with the same vector as other ids, and with vectors of its own.
    equal = [(i, [9.0] * 8) for i in range(300, 305)]
    assert find([(299, [9.0] * 8)] * 50 + equal + rows) == find([(299, [9.0] * 8)] + equal + rows)
    query, many = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id long, vector array<double>"), [(1, [9.0 + i / 1000, 1.0]) for i in range(500)]
    vectors = spark.createDataFrame(many + [(i, [1.0, float(i)]) for i in range(2, 30)], "vec_id long, vector array<double>")
    found = neighbours.nearest(vectors, query, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5] and found[0].score == 9.499


def test_toxicity_of_texts_not_learned_from(spark):
    root = data_root("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    categories = ("quality", "toxic")
    chain = toxicity.fit(docs, labels.where("doc_id % 4 > 0"), categories)
    rows = toxicity.predict(docs, chain, categories).join(labels.where("doc_id % 4 = 0").select("doc_id", F.col("toxic").alias("label")), "doc_id").collect()
    caught = [r.toxic >= toxicity.THRESHOLD for r in rows if r.label]
    spared = [r.toxic < toxicity.THRESHOLD for r in rows if not r.label]
    assert np.mean(caught) > 0.85 and np.mean(spared) > 0.99


def test_toxicity_whatever_parts_the_words(spark):
    """Texts made up for the test: "vile" stands for words that only toxic texts have."""
    rows = [(i, f"plain{i % 9} words and more{i % 7} of them" + " vile insult" * (i % 2)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    text = "plain1 words and more1 of them vile insult"
    tests = spark.createDataFrame([(i, text.replace(" ", s)) for i, s in enumerate([" ", "\n", "\t", "\r\n", "\u00a0", " \n ", "/", "-", "...", " – "])], "doc_id long, text string")
    for space in (" ", "\n"):
        docs = spark.createDataFrame([(i, t.replace(" ", space)) for i, t in rows], "doc_id long, text string")
        found = [r.toxic for r in toxicity.predict(tests, toxicity.fit(docs, labels, ["toxic"]), ["toxic"]).collect()]
        assert min(found) > 0.7 and max(found) - min(found) < 1e-9


def test_toxicity_of_long_words(spark):
    """Made up for the test: a word of 60 letters that only toxic texts have."""
    rows = [(i, f"plain{i % 9} words" + f" {'vile' * 15}" * (i % 2)) for i in range(400)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.predict(docs, toxicity.fit(docs, labels, ["toxic"]), ["toxic"]).collect()}
    assert all((found[i] > 0.5) == bool(i % 2) for i in found)


def test_toxicity_of_odd_tables(spark):
    docs, labels = documents(spark), spark.createDataFrame([(i, i % 2, None if i == 5 else i % 3 % 2) for i in range(30)], "doc_id long, a int, b int")
    chain = toxicity.fit(docs, labels, ("a", "b"))
    assert toxicity.predict(docs, chain, ("a", "b")).count() == docs.count()
    assert toxicity.fit(empty(spark), labels, ("a", "b")) is None
