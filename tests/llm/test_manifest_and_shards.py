"""Hash-tree manifests, shards and whitening, each against a plain version on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import merkle
from parcelflow.llm.sharding import contiguous_shards, plan_shards, shard_documents
from parcelflow.llm.whitening import whiten


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of it on the way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for leaf in below[i]:
                paths[leaf].append(("", nodes[i + 1]))
            for leaf in below[i + 1]:
                paths[leaf].append((nodes[i], ""))
        if len(nodes) % 2:
            for leaf in below[-1]:
                paths[leaf].append(("", ""))
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def test_manifest_equals_plain_hash_trees(spark):
    # Parts of 1, 2, 5 and 7 rows, among them rows without a part, without a key and with one key twice.
    rows = ([(i, "b", f"x{i}") for i in range(7)] + [(i, "é", f"y{i}") for i in (9, 8)] + [(3, "a", "z")]
            + [(None, None, "n"), (1, None, "m"), (1, None, "k"), (5, None, "j"), (4, None, None)])
    docs = spark.createDataFrame(rows, "key long, part string, text string").withColumn("tree", F.lit("other"))
    leaf = merkle.row_digest(F.col("key"), F.col("text"))
    claim = F.when(F.col("text") == "x3", merkle.row_digest(F.col("key"), F.lit("x4"))).otherwise(leaf)
    found = merkle.dataset_manifest(docs.withColumn("leaf", leaf).withColumn("claim", claim)).select(
        "leaf", "subroot", "root", merkle.path_digest(F.col("path")), merkle.climb(F.col("path"), F.col("claim")))

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts = defaultdict(list)
    for key, part, text in rows:
        parts[part].append((key is not None, key or 0, _hash(field(key), field(text))))
    trees = [_tree([x[2] for x in sorted(parts[p])]) for p in (None, "a", "b", "é")]
    root, upper = _tree([t[0] for t in trees])
    expected = []
    for part, (subroot, paths), above in zip((None, "a", "b", "é"), trees, upper):
        for (_, _, digest), path in zip(sorted(parts[part]), paths):
            node = _hash(field(3), field("x4")) if digest == _hash(field(3), field("x3")) else digest
            for left, right in path + above:
                node = _hash(left, node, right)
            expected.append((digest, subroot, root, _hash(*(s for step in path + above for s in step)), node))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(e[4] != root for e in expected) == 1


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "f" * 64, "f" * 64)], "key long, part string, leaf string, claim string")
    assert [(r.root, r.subroot, r.path) for r in merkle.dataset_manifest(one).collect()] == [("f" * 64, "f" * 64, [])]
    assert merkle.dataset_manifest(one.limit(0)).count() == 0


def _smallest_capacity(sizes: list[int], shards: int) -> int:
    if shards == 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), _smallest_capacity(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


@pytest.mark.parametrize("seed", range(20))
def test_largest_shard_is_as_small_as_can_be(seed):
    rng = np.random.default_rng(seed)
    sizes, shards = rng.integers(0, 50, 9).tolist(), int(rng.integers(1, 5))
    placed = contiguous_shards(sizes, shards)
    assert placed == sorted(placed) and len(placed) == len(sizes)
    filled = [sum(s for s, p in zip(sizes, placed) if p == k) for k in range(shards)]
    assert max(filled) == _smallest_capacity(sizes, shards)


def test_oversized_blocks_leave_the_other_shards_even():
    sizes = [10] * 50 + [5000] + [10] * 50 + [900]
    filled = defaultdict(int)
    for size, shard in zip(sizes, plan_shards(sizes, 12)):
        filled[shard] += size
    assert sorted(filled.values()) == [100] * 10 + [900, 5000]


def test_shards_keep_copies_together_and_number_their_rows(spark):
    # Four tenths of the rows are copies of one text; two rows have no text and one row comes twice.
    rows = [(i, "same text again") for i in range(400)] + [(i, f"text {i} " + "é" * (i % 40)) for i in range(400, 996)] \
        + [(996, None), (997, ""), (998, "twice"), (998, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("other")).repartition(7)
    out = shard_documents(docs, 8).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows)
    texts, shards, slots = dict(rows), defaultdict(set), defaultdict(list)
    for r in out:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        shards[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    filled = sorted(sum(r.size for r in out if r.shard == k) for k in range(8))
    assert filled[6] - filled[0] <= 2 * 100
    assert shard_documents(docs.limit(0)).count() == 0


def test_whitened_vectors_match_a_local_decomposition(spark):
    rng = np.random.default_rng(3)
    table = (rng.normal(size=(300, 6)) * [40, 25, 15, 8, 5, 3] @ rng.normal(size=(6, 6))).astype(int) + 1_000_000
    table[0] = table[1]
    vectors = spark.createDataFrame([(i % 299, x.tolist()) for i, x in enumerate(table)], "vec_id long, vector array<long>")
    out = whiten(vectors, 4).collect()
    n, total = len(table), table.sum(0)
    centred = (n * table - total) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4]))
    assert len(out) == 4 * n and out[0].identity_error < 1e-9
    found = sorted((r.vec_id, r.component, int(r.deviation), round(abs(r.whitened), 6)) for r in out)
    deviation = ((n * table - total) ** 2).sum(1)
    assert found == sorted((i % 299, k + 1, int(deviation[i]), round(expected[i, k], 6))
                           for i in range(n) for k in range(4))
    assert {r.component: r.explained for r in out} == pytest.approx(
        {k + 1: variance[::-1][k] / variance.sum() for k in range(4)})


def test_vectors_without_variance_have_no_components(spark):
    def components(rows) -> list[int]:
        return sorted({r.component for r in whiten(
            spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()})

    assert components([]) == [] and components([(1, [3, 4])]) == [] and components([(1, [3, 4]), (2, [3, 4])]) == []
    # The short vector counts as [7, 0], so both directions vary.
    assert components([(1, [3, 4]), (2, [5, 6]), (3, [7])]) == [1, 2]
