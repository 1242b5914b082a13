"""Links, groups and neighbours against brute force, odd rows included."""

import re

import numpy as np
import pytest
import xxhash

from price_trends.llm.binary_codes import near_duplicate_vectors
from price_trends.llm.graph import connected_components
from price_trends.llm.simhash import (
    covering_masks,
    finer_masks,
    fingerprint,
    fingerprint_links,
    keep_one_per_group,
    near_duplicate_groups,
    word_blocks,
)
from price_trends.llm.vector_tree import nearest_vectors


def components(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loose_ends(spark):
    chance = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (300, 301), (301, 300)]
    links += [tuple(map(int, x)) for x in chance.integers(400, 460, (40, 2))]
    chance.shuffle(links)
    df = spark.createDataFrame([*map(lambda x: (int(x[0]), int(x[1])), links), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == components(nodes, links)
    assert connected_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_fingerprint_links_connect_what_all_pairs_would(spark, bits):
    chance = np.random.default_rng(bits)
    prints = set()
    for _ in range(12):
        value = int(chance.integers(0, 2 ** 63))
        for _ in range(6):
            prints.add(value - (1 << 63))
            value ^= 1 << int(chance.integers(0, 63))
            value ^= 1 << int(chance.integers(0, 63))
    prints = sorted(prints)
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= bits]
    found = [(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits).collect()]
    assert components(prints, found) == components(prints, pairs)


def test_covering_masks_leave_out_any_two_positions():
    masks = covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_large_buckets_are_split_without_losing_links(spark, monkeypatch, bits):
    monkeypatch.setattr("price_trends.llm.simhash.BUCKET_ROWS", 20)
    chance = np.random.default_rng(20 + bits)
    # Values that differ in 14 bits only, so that most tables hold many of them in one bucket.
    places = chance.choice(63, 14, replace=False)
    prints = sorted({sum(1 << int(p) for p in places[chance.random(14) < 0.5]) for _ in range(400)})
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if (a ^ b).bit_count() <= bits]
    found = [(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits).collect()]
    assert all((a ^ b) and a in prints and b in prints for a, b in found)
    assert components(prints, found) == components(prints, pairs)


def test_finer_masks_leave_out_any_two_ignored_positions():
    for mask in covering_masks(2):
        ignored = [i for i in range(64) if not mask >> i & 1]
        assert all(any(not (m & ~mask) & (1 << i | 1 << j) for m in finer_masks(mask, 2)) for i in ignored for j in ignored)


@pytest.mark.parametrize("text", ["The cat sat on THE cat sat on the mat", "a b c", "Été À la", "one", "x\u00a0y z\x1cw v"])
def test_a_fingerprint_is_the_majority_of_each_bit(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) % (1 << 64) == expected


def test_near_duplicate_documents(spark):
    words = [f"word{i}" for i in range(400)]
    text = " ".join(words)
    rows = [(5, text), (3, text.upper()), (9, " ".join([*words[:-1], "other"])), (4, "something else entirely here"), (1, None), (2, ""),
            (7, " \n"), (8, "one two"), (6, "ONE\ttwo"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "'x' AS id", "2 AS component_id")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 1: 1, 2: 1, 7: 1, 8: 6, 6: 6, None: 6}
    kept = keep_one_per_group(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "6", "None"] and kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_fingerprint_does_not_depend_on_blocks(monkeypatch):
    text = ("alpha  beta\ngamma " + "long" * 60 + " delta\tepsilon ").encode() * 30
    whole = fingerprint(text, 3)
    monkeypatch.setattr(word_blocks, "__defaults__", (50,))
    assert fingerprint(text, 3) == whole != 0
    assert fingerprint(b" ", 3) == fingerprint(None, 3) == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, near and exact copies, and broken ones."""
    chance = np.random.default_rng(4)
    rows = chance.normal(size=(1500, 24))
    rows[400:460] = rows[7] + chance.normal(size=(60, 24)) * 0.12
    rows[500:540] = rows[8]
    rows[600] = 3 * rows[9]
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    data[20] = (20, None)
    data[21] = (21, [0.0] * 24)
    data[22] = (22, [float("nan"), *[1.0] * 23])
    data[23] = (23, [None, *[1.0] * 23])
    data[24] = (24, [float("inf"), *[1.0] * 23])
    data[25] = (25, [1.0])
    return rows, spark.createDataFrame(data, "vec_id long, embedding array<double>").repartition(5)


def test_vector_links_match_all_pairs(vectors):
    rows, table = vectors
    usable = [i for i in range(len(rows)) if not 20 <= i <= 25]
    unit = rows[usable] / np.linalg.norm(rows[usable], axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    pairs = [(usable[i], usable[j]) for i, j in zip(a, b)]
    root = components(range(len(rows)), pairs)
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    counts = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in found) >= 0.995 * counts.sum()
    assert all(found[i].n_links <= counts[i] for i in found)
    assert all(found[i].component_id == root[i] and found[i].kept == (root[i] == i) for i in found)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vector_links_of_vectors_with_a_common_direction(spark, monkeypatch):
    monkeypatch.setattr("price_trends.llm.binary_codes.BUCKET_ROWS", 12)
    chance = np.random.default_rng(9)
    rows = chance.normal(size=(3000, 48)) / np.sqrt(48)
    rows[:, 0] += 1.5
    # Pairs just above the limit.
    for i in range(0, 3000, 2):
        unit, other = rows[i] / np.linalg.norm(rows[i]), chance.normal(size=48)
        other -= other @ unit * unit
        rows[i + 1] = 0.951 * unit + np.sqrt(1 - 0.951 ** 2) * other / np.linalg.norm(other)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    counts = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in near_duplicate_vectors(table).collect())
    assert 0.995 * counts.sum() <= found <= counts.sum()
    same = spark.createDataFrame([(i, [1.0 + i, 2.0 + 2 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.n_links for r in near_duplicate_vectors(same).collect()} == {4}


@pytest.mark.parametrize("crowded", [4000, 70])
def test_queries_in_small_leaves_get_full_answers(spark, monkeypatch, crowded):
    monkeypatch.setattr("price_trends.llm.vector_tree.LEAF_ROWS", 60)
    monkeypatch.setattr("price_trends.llm.vector_tree.CROWDED_ROWS", crowded)
    chance = np.random.default_rng(10)
    # Crowded directions, and one that only three vectors share.
    centres = np.repeat(np.arange(8), [120] * 7 + [3])
    rows = 10 * np.eye(8)[centres] + chance.normal(size=(len(centres), 8)) * 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, f"vec_id % 50 = 0 OR vec_id = {len(rows) - 3}", k=10).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys([*range(0, len(rows) - 3, 50), len(rows) - 3], 10)


@pytest.mark.parametrize("most_leaves, crowded", [(2048, 4000), (6, 100)])
def test_nearest_vectors_are_mostly_the_true_ones(vectors, monkeypatch, most_leaves, crowded):
    """With one tree, and with few leaves that are split again."""
    rows, table = vectors
    monkeypatch.setattr("price_trends.llm.vector_tree.LEAF_ROWS", 60)
    monkeypatch.setattr("price_trends.llm.vector_tree.MOST_LEAVES", most_leaves)
    monkeypatch.setattr("price_trends.llm.vector_tree.CROWDED_ROWS", crowded)
    usable = np.array([i for i in range(len(rows)) if not 20 <= i <= 25])
    found = {}
    for r in nearest_vectors(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [i for i in usable if i % 20 == 0]
    right = 0
    for query, near in found.items():
        others = usable[usable != query]
        scores = (rows[others] * rows[query]).sum(1)
        best = others[np.lexsort((others, -scores))[:10]]
        right += len(set(best) & {v for v, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 10
        assert all(np.isclose(s, rows[v] @ rows[query]) for v, s in near)
    assert right >= 0.9 * 10 * len(found)
    assert nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0
