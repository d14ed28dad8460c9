"""Merkle proofs against a plain computation of the same trees."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
from rows import documents, empty

from marquee.llm import manifest as M
from marquee.session import WorkTables


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(leaves):
    """The root over ``leaves``, and each one's siblings as (before, after) by level."""
    ways, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 3)
        for r in runs:
            for i in range(r, min(r + 3, len(leaves))):
                for leaf in members[i]:
                    ways[leaf].append(("".join(leaves[r:i]), "".join(leaves[i + 1 : r + 3])))
        members = [sum(members[r : r + 3], []) for r in runs]
        leaves = [H(*leaves[r : r + 3]) for r in runs]
    return leaves[0], ways


def plain(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append((r.doc_id is not None, r.doc_id or 0, plain_leaf(r, r.text), r))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        by_source[s].sort(key=lambda x: x[:3])
        trees[s] = plain_proofs([x[2] for x in by_source[s]])
    root, tops = plain_proofs([trees[s][0] for s in names])
    want = Counter()
    for s, top in zip(names, tops, strict=True):
        for (_, _, leaf, r), way in zip(by_source[s], trees[s][1], strict=True):
            tampered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and r.text is not None
            folded = plain_leaf(r, r.text.replace("\n", "")) if tampered else leaf
            for before, after in way + top:
                folded = H(before, folded, after)
            proof = H(*(b + a for b, a in way + top))
            want[r.doc_id, leaf, trees[s][0], root, proof, folded, folded == root] += 1
    return want


def test_every_document_is_proved(spark, tmp_path):
    docs = documents(spark, 150)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = plain(docs.collect())
    assert {verified for *_, verified in want} == {True, False}
    assert Counter(map(tuple, M.document_proofs(spark, str(tmp_path)).collect())) == want


def test_trees_taller_than_a_task_builds(spark):
    sizes = {"a": M.BLOCK * 3 + 5, "b": 1, None: M.BLOCK}
    rows = [(i, s, H(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, hash string")
    manifest = M.Manifest(leaves.withColumn("claim", leaves.hash), WorkTables(spark))
    roots = [plain_proofs([h for _, s, h in rows if s == name])[0] for name in (None, "a", "b")]
    assert manifest.root == plain_proofs(roots)[0]
    # A few leaves, in partitions that don't follow the trees' runs.
    chosen = manifest.leaves.where("doc_id % 97 = 5 OR source = 'b'")
    proofs = manifest.prove(chosen, block=1000).collect()
    assert len(proofs) == chosen.count() > 200
    assert {p.folded_root for p in proofs} == {manifest.root}


def test_a_partition_lacks_no_more_than_it_must():
    assert M.lacking(np.arange(9), 9) == []
    assert M.lacking(np.array([0]), 1) == []
    assert M.lacking(np.array([0, 1, 4]), 10) == [(0, 2), (0, 3), (0, 5), (1, 2), (2, 1)]


def test_no_rows(spark):
    assert M.verify(empty(spark), M.F.col("text")).collect() == []
