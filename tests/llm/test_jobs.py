"""The corpus jobs on small made-up tables, odd rows included, against plain versions of what they return."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, merkle, negatives, sharding

WORDS = "the river runs past the old mill and children walk home through a wide green field of tall grass".split()
rng = np.random.default_rng(4)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _fold(key, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of one large, some small and a null source, with copies, a long text and nulls; labelled vectors."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for i in range(330):
        source = "big" if i % 3 else [None, "é", "a", "single"][min(i % 5, 3) if i != 9 else 3]
        text = " ".join(rng.choice(WORDS, int(rng.integers(1, 60)))).title()
        rows.append((1000 - i, text, "en" if i % 2 else "de", source, len(text)))
    rows += [(2000, None, None, None, None), (2001, "", "en", "big", 0), (2002, "AbÉ " * 5000, None, "big", None), (2003, rows[0][1], "en", "only", 3), (2004, rows[0][1], "en", "big", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], r[0] % 2, 0) for r in rows[::2]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = rng.normal(size=(6, 12))[rng.integers(0, 6, 700)] + 0.3 * rng.normal(size=(700, 12))
    vectors[50:120] = vectors[50]
    vectors[300] = 0
    good = [(i, i % 10 if i % 4 else 3, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, 1, None), (1000, None, good[0][2]), (1100, 1, []), (1200, 1, [float("nan")] * 12), (1300, 1, [None] * 12)]
    spark.createDataFrame(good + odd, "vec_id long, label int, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows, good


def test_shards_are_contiguous_and_equal(spark, tables):
    folder, rows, _ = tables
    found = jobs.document_shards(spark, folder).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {k: (len(t) + 16, zlib.crc32(t)) for k, t in texts.items()}
    assert len(found) == len(rows) and {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
    order = sorted(found, key=lambda r: r.doc_id)
    assert [(r.shard, r.slot) for r in order] == sorted((r.shard, r.slot) for r in found)
    shards = defaultdict(list)
    for r in order:
        shards[r.shard].append(r)
    assert all([r.slot for r in mine] == list(range(len(mine))) for mine in shards.values())
    target, longest = sum(r.size for r in found) / 40, max(r.size for r in found)
    assert 0 <= min(shards) and max(shards) <= 39
    assert all(abs(sum(r.size for r in mine) - target) <= longest for mine in shards.values())


def test_shards_of_odd_tables(spark, scratch):
    rows = spark.createDataFrame([(1, "x", 7), (1, "x", 7), (None, None, 8), (None, "x", 9)], "doc_id long, text string, slot int")
    found = sharding.balanced_shards(rows, F.lit(1), [F.col("doc_id")], 2)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted((r.shard, r.slot, r.doc_id) for r in found.collect() if r.doc_id) == [(1, 0, 1), (1, 1, 1)]
    assert sharding.balanced_shards(rows.where("false"), F.lit(1), [F.col("doc_id")]).count() == 0
    sharding.write_shards(rows, scratch + "/shards", 3)
    back = spark.read.parquet(scratch + "/shards")
    assert back.count() == 4 and sorted(os.listdir(scratch + "/shards"))[-1] == "shard=2"


def _tree(nodes: list[str], run: int = 16) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the digests to its left and right on every level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(members):
            first = i // run * run
            for leaf in leaves:
                proofs[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + run])))
        members = [sum(members[i : i + run], []) for i in range(0, len(nodes), run)]
        nodes = [_digest(*nodes[i : i + run]) for i in range(0, len(nodes), run)]
    return nodes[0], proofs


@pytest.mark.parametrize("digits", [3, 1])
def test_manifest_matches_plain_trees(spark, tables, monkeypatch, digits):
    """With one digit to a block even this small table takes several layers of blocks."""
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 16**digits)
    folder, rows, _ = tables

    def leaf(key, text, lang, source, size):
        fields = [None if x is None else str(x) for x in (key, source, lang, size, text)]
        return _digest(*["-" if x is None else f"{len(x.encode())}:{x}" for x in fields])

    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[3]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [_tree([leaf(*r) for r in trees[s]]) for s in order]
    root, above = _tree([subroot for subroot, _ in subtrees])
    want = []
    for source, (subroot, proofs), up in zip(order, subtrees, above, strict=True):
        for row, proof in zip(trees[source], proofs, strict=True):
            proof = proof + up
            text = row[1]
            if text and _fold(row[0], 5) == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf(row[0], text, *row[2:])
            for left, right in proof:
                node = _digest(left, node, right)
            want.append((row[0], leaf(*row), subroot, root, _digest(*[x for step in proof for x in step]), node, node == root))
    found = jobs.document_manifest(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert 200 < sum(w[-1] for w in want) < len(want)


def test_manifest_of_odd_tables(spark):
    leaves = spark.createDataFrame([(None, 1, "a", 5), (None, 1, "a", 5), ("x", None, "b", 6)], "tree string, place int, leaf string, below int")
    found = merkle.with_proofs(leaves, "tree", ["place"]).collect()
    pair = _digest("a", "a")
    assert sorted((r.leaf, r.subroot, r.root, r.below) for r in found) == [("a", pair, _digest(pair, "b"), 5)] * 2 + [("b", "b", _digest(pair, "b"), 6)]
    assert merkle.with_proofs(leaves.where("false"), "tree", ["place"]).count() == 0
    alone = merkle.with_proofs(leaves.where("place is null"), "tree", ["place"]).first()
    assert (alone.subroot, alone.root, alone.proof) == ("b", "b", [])


def _plain_negatives(rows: list[tuple[int, int, list[float]]]) -> list[tuple[int, ...]]:
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    whole = np.floor(np.array([r[2] for r in rows]) * 256).astype(np.int64)
    found = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[a]
        ranked = np.lexsort((ids, -scores))
        for p in [i for i in ranked if i != a and labels[i] == labels[a]][:5]:
            hard = [i for i in ranked if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(hard)]
    return found


def test_hard_negatives_match_brute_force(spark, tables):
    folder, _, good = tables
    want = _plain_negatives(good)
    assert sorted(map(tuple, jobs.embedding_hard_negatives(spark, folder).collect())) == sorted(want) and len(want) > 50


def test_hard_negatives_over_several_shards(spark, tables):
    rows = spark.createDataFrame([(i, (k + 1) % 10 if i % 7 == 0 else k, v) for i, k, v in tables[2]], "vec_id long, label int, embedding array<double>")
    found = negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"), rows_per_shard=100, anchors_per_block=3)
    assert sorted(map(tuple, found.collect())) == sorted(_plain_negatives(tables[2]))
    assert negatives.hard_negatives(rows, rows.where("false")).count() == 0
    assert negatives.hard_negatives(rows.where("false"), rows).count() == 0


def test_score_bounds_hold_and_exclude(spark):
    rows = np.floor(256 * (rng.normal(size=(8, 16))[rng.integers(0, 8, 2000)] + 0.2 * rng.normal(size=(2000, 16))))
    tiles = negatives.build_tiles({"ids": np.arange(2000), "label": rng.integers(0, 3, 2000), "mark": np.arange(2000), "rows": rows})
    least, most = negatives.score_bounds(tiles, rows[:50])
    scores = rows[:50] @ tiles["rows"].T
    begin = np.arange(0, 2000, negatives.TILE)
    assert (np.minimum.reduceat(scores, begin, axis=1) >= least).all() and (np.maximum.reduceat(scores, begin, axis=1) <= most).all()
    tenth = np.sort(scores, axis=1)[:, -10, None]
    assert (most < tenth).mean() > 0.5


def test_held_out_folds_and_scores(spark, tables):
    folder, rows, _ = tables
    for job, folds, out in ((jobs.document_languages, 4, 2), (jobs.document_quality, 3, 1)):
        found = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in found} == {r[0]: _fold(r[0], folds) == out for r in rows}
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)


def test_digests_of_documents(spark, tables):
    from tokenizers import Tokenizer

    folder, rows, _ = tables
    texts = {r[0]: r[1] or "" for r in rows}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = jobs.document_sequences(spark, folder).collect()
    for r in pieces:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and len(ids) == r.length
    assert {r.doc_id for r in pieces} == set(texts)
    prints = {r.doc_id: r for r in jobs.document_near_duplicates(spark, folder).collect()}
    assert prints[2000].fingerprint == prints[2001].fingerprint == "0" * 16 and prints[2003].component_id == 1000
    cut = {r.doc_id: r for r in jobs.document_repeated_strings(spark, folder).collect()}
    assert {k: r.n_bytes for k, r in cut.items()} == {k: len(t.encode()) for k, t in texts.items()}
    assert cut[2002].n_removed == len(texts[2002].encode()) and cut[2002].kept_sha256 == _digest("")
    licenses = jobs.document_licenses(spark, folder).collect()
    assert len(licenses) == len(rows) and {r.n_base for r in licenses} == {0}
    rates = jobs.document_mixing_rates(spark, folder).collect()
    assert {r.doc_id: r.tokens for r in rates} == {k: len(t.split()) for k, t in texts.items()}
