"""The whole corpus pipeline on rows made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_document_of_each_group(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0].replace(" ", "  "), "en", "a", 1), (101, texts[1] + " end", "en", "a", 1), (102, "12 34", "en", "a", 1), (103, None, None, "a", None), rows[2]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source gives one and a half times its words, so every document comes once or twice.
    assert {r.doc_id for r in found} == set(range(30))
    whole = sum(r.length / r.doc_tokens for r in found)
    assert 40 < whole < 50
