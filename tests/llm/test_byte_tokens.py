import hashlib
import os
import random
from collections import Counter

import numpy as np
import tiktoken
from rows import documents, empty

from marquee.llm import byte_tokens as B

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library_ids(texts):
    ranks = B.ByteTokens(RANKS).whole._mergeable_ranks
    library = tiktoken.Encoding("test", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    want = Counter(zip([r.doc_id for r in rows], library_ids([r.text for r in rows]), [(r.text or "").encode() for r in rows]))
    for chunk, overlap in ((32_768, 2_048), (40, 16)):
        got = B.decode(B.encode(docs, RANKS, chunk=chunk, overlap=overlap), RANKS).collect()
        assert Counter((r.doc_id, bytes(r.ids), bytes(r.data)) for r in got) == want


def test_chunks_of_random_text(spark):
    rng = random.Random(5)
    # Made-up texts of characters that the split pattern treats differently.
    texts = ["".join(rng.choices("aB 's'll\n\t   19٣.,é漢🎉", k=rng.randint(30, 400))) for _ in range(300)]
    texts += ["a" * 500, " " * 300 + "x", "word " * 50 + "b" * 200 + " end", "\n" * 41]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.ids) for r in B.encode(docs, RANKS, chunk=32, overlap=12).collect()}
    assert [got[i] for i in range(len(texts))] == library_ids(texts)


def test_registered_job(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    digests = [(len(i) // 4, hashlib.sha256(i).hexdigest()) for i in library_ids([r.text for r in rows])]
    want = Counter((r.doc_id, *d, hashlib.sha256((r.text or "").encode()).hexdigest()) for r, d in zip(rows, digests, strict=True))
    assert Counter(map(tuple, B.document_round_trips(spark, str(tmp_path)).collect())) == want


def test_no_rows(spark):
    assert B.decode(B.encode(empty(spark), RANKS), RANKS).collect() == []
