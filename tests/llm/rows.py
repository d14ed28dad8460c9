"""Small tables made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string, label double"

ODD_TEXTS = [None, "", " ", "  two  spaces ", "a", "\t\n", "one\ttab", "x" * 30_000, "Zürich ▁ 漢字 🎉 <s> </s> it's\x00", "word " * 6000, "a <|endoftext|> b<|endoftext|>, c,, d., e", "It's DON'T. É, x\n\ny."]


def documents(spark, count=60, seed=1):
    """Random prose and the odd texts, some rows twice, with extra columns whose names an operator may use itself."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) + rng.choice(["", ".", "\n"]) for _ in range(count)] + ODD_TEXTS
    sources = ["a", "b", None, "", "Ä"]
    rows = [(i, t, rng.choice(["en", None]), sources[min(i % 7, 4)], 1, "s", "i", 0.5) for i, t in enumerate(texts)]
    rows += [(len(rows), texts[0], "en", "a", 1, None, None, None), (None, texts[1], None, None, None, None, None, None), rows[2]]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
