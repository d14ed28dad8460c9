"""Exact copies, mixing, packing and token counts against plain Python over the same rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from rows import documents, empty

from marquee.llm import exact_copies, mixing, packing, row_keys, token_counts
from marquee.llm.exact_copies import DigestIndex
from marquee.session import WorkTables

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(spark, tmp_path):
    docs = documents(spark)
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, hashlib.sha256(text.encode()).digest(), keep, len(ids), False] += 1
        want[keep, hashlib.sha256(text.encode()).digest(), keep, len(ids), False] -= 1
        want[keep, hashlib.sha256(text.encode()).digest(), keep, len(ids), True] += 1
    want = +want
    read = lambda df: Counter((r.doc_id, bytes(r.digest), r.keep_id, r.group_size, r.kept) for r in df.collect())
    assert read(index.add(docs)) == want
    assert read(index.add(docs)) == want
    again = DigestIndex(spark, str(tmp_path / "index"), buckets=9)
    assert again.buckets == 4
    later = spark.createDataFrame([(900, rows[5].text), (901, "new"), (902, "new")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.add(later).collect()} == {900: (5, False), 901: (901, True), 902: (901, False)}
    assert exact_copies.drop_copies(empty(spark)).count() == 0
    assert exact_copies.drop_copies(docs).columns == docs.columns


def test_one_row_stays_of_each_text_with_any_ids(spark):
    rows = [(7, "copied"), (7, "copied"), (7, "unique"), (3, "copied"), (None, "copied"), (None, "no id"), (None, "no  id")]
    found = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, plain(r.text)) for r in found) == Counter([(3, "copied"), (7, "unique"), (None, "no id")])


def test_copies_of_an_earlier_corpus_go(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    index.add(spark.createDataFrame([(1, "old")], "doc_id long, text string"))
    docs = spark.createDataFrame([(5, "old", 1), (6, "new", 2), (6, "new", 2), (6, "new", 3)], "doc_id long, text string, _row int")
    assert [r.text for r in exact_copies.drop_copies(docs, index).collect()] == ["new"]


def test_rows_stay_or_repeat_by_key(spark):
    """Equal rows can stand for each other, and as many stay as asked for."""
    docs = spark.createDataFrame([(None, "a"), ("a", None)] + [("b", "c")] * 5, "_row string, _doc string")
    keys = row_keys.keyed(docs).selectExpr("_row", "_doc._row name").groupBy("_row", "name").count()
    times = keys.selectExpr("_row", "count rows", "CASE name WHEN 'b' THEN 3 WHEN 'a' THEN 0 ELSE 1 END stay")
    found = row_keys.staying(docs, times, WorkTables(spark))
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == {(None, "a"): 1, ("b", "c"): 3}


def water_filled(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by sharing the excess again until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


@pytest.mark.parametrize("block", [7, 1024, 10**9])
def test_mixture_meets_its_targets(spark, block):
    docs = documents(spark)
    docs = docs.withColumn("size", mixing.word_count(docs["text"]))
    rows = mixing.taken_words(docs.select("doc_id", "source", "size"), block=block).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert all(r["size"] == words[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
    assert {s: t for s, t in target.items()} == pytest.approx(water_filled(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mixture_pieces_interleave_sources(spark):
    docs = spark.range(300).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source", "100L size")
    placed, pieces = mixing.mix(docs, block=50)
    order = [r.source_no for r in pieces.groupBy("slot", "source_no").count().orderBy("slot").collect()]
    share = order.count(1) / len(order)
    for start in range(0, len(order) - 100, 50):
        assert abs(order[start : start + 100].count(1) / 100 - share) < 0.05
    assert mixing.mixed_documents(empty(spark)).count() == 0
    assert mixing.mixed_documents(documents(spark)).columns == documents(spark).columns


def test_mixture_takes_rows_with_any_ids(spark):
    """One source, of which the mixture takes one and a half passes: every row once or twice, by its own share."""
    rows = [(None if i % 2 else i % 3, f"text{i} " * (i + 1), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(map(tuple, mixing.mixed_documents(docs).collect()))
    assert set(found) == set(rows) and set(found.values()) == {1, 2}
    assert abs(sum(len(t.split()) * n for (_, t, _), n in found.items()) - 1.5 * sum(range(41))) <= 40


def test_sequences_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark)
    got = defaultdict(list)
    rows = packing.pack(docs, path, end_id=2, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert r.length in {1 << k for k in range(9)} and len(r.ids) == 4 * r.length and r.offset == 0
        got[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in docs.collect())
    seen = Counter()
    for (doc, ids), times in want.items():
        data = b"".join(x.to_bytes(4, "little") for x in ids)
        for start, piece, total in got[doc]:
            assert total == len(ids) and data[4 * start : 4 * start + len(piece)] == piece
            seen[doc, ids] += len(piece)
        assert seen[doc, ids] == 4 * len(ids) * times
    assert packing.packed(empty(spark)).count() == 0


def test_ids_of_words_equal_the_tokenizer_on_any_letters():
    """Random words of letters from many scripts, marks and punctuation."""
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(5)
    letters = [c for c in map(chr, range(33, 0x3100)) if c.isalpha() or rng.random() < 0.1] + list("'.,\u0307\u093c\u1160") * 50
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) + rng.choice(["", ".", ",", "',"]) for _ in range(40)) for _ in range(500)]
    texts += ["MECLİSİ, Ankara", "\u0958. \u095a, x", "".join(f"{c}, {c}. " for c in letters)]
    encoder = packing.WordTokens(path, most=900, common=300)
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        ids, bounds = encoder.encode(pa.array(part))
        for text, begin, end in zip(part, bounds[:-1], bounds[1:], strict=True):
            assert ids[begin:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_a_few_at_a_time():
    encoder, sizes = packing.WordTokens(os.path.join(TOKENIZERS, "word_bpe_49k.json")), []

    class Recorded:
        def encode_batch_fast(self, texts, tokenizer=encoder.tokenizer, **options):
            sizes.append(sum(text.count(" ") for text in texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorded()
    encoder.encode(pa.array([" ".join(f"word{i}" for i in range(20_000))]))
    assert len(sizes) == 20 and max(sizes) <= 2000


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    docs = documents(spark)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == want
    assert token_counts.count_tokens(empty(spark), path).count() == 0
