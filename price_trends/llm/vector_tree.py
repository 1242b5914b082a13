"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then indexed in the leaf
it descends to.  A query walks the tree best bin first: a priority queue holds
the branches not yet taken, nearest centre first, and the walk goes on until
enough leaves are visited.  How many are enough is calibrated: for some queries
the true neighbours are found by comparing all vectors, and visits widen until
the share of them in visited leaves reaches the target.  A walk goes on where the
visited leaves hold too few vectors for a full answer.

One sample can tell only so many leaves apart.  In a larger table some of them are
crowded; each of these is split again by a tree of its own, fitted on a sample of
its vectors and calibrated alike, so that leaves keep their size as a table grows.

Nearness is the largest inner product.  One more component makes all vectors
equally long, which turns it into the smallest distance that the tree needs.
Vectors and queries meet per leaf, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage
from price_trends.llm.vectors import is_usable, matrix, sample, usual_length

TRAINING_ROWS = 20_000
# Most leaves of one tree; a leaf with more than CROWDED_ROWS vectors gets a tree of its own.
LEAF_ROWS, MOST_LEAVES, CROWDED_ROWS, BRANCHES = 800, 2048, 4000, 8
CALIBRATION_QUERIES, TARGET_RECALL = 200, 0.97
# Rows of either side that one comparison of a leaf holds on average.
BLOCK_ROWS = 1500


@dataclass(frozen=True)
class Tree:
    """Centres of all nodes; children by node, and the leaf's number where there are none."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]
    longest: float

    def _extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        points, found = self._extended(vectors), np.zeros(len(vectors), np.int32)
        open_ = [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            nearest = ((centres ** 2).sum(1) - 2 * points[rows] @ centres.T).argmin(1)
            open_ += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return found

    def visits(self, query: np.ndarray, count: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves of a best-bin-first walk, and more until they
        hold ``least`` vectors by the ``sizes`` of the leaves."""
        point = np.append(query, 0.0)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(self.leaf[node])
                held += 0 if sizes is None else int(sizes[self.leaf[node]])
                continue
            distances = ((self.centres[self.children[node]] - point) ** 2).sum(1)
            for distance, child in zip(distances.tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def build_tree(vectors: np.ndarray, leaves: int, longest: float, seed: int = 5, rounds: int = 8) -> Tree:
    """Split the sample by k-means again and again until there are about ``leaves`` parts."""
    tree = Tree(np.zeros((1, vectors.shape[1] + 1)), [[]], [-1], longest)
    points, centres, chance = tree._extended(vectors), [np.zeros(vectors.shape[1] + 1)], np.random.default_rng(seed)
    open_, leaf_count = [(0, np.arange(len(vectors)), leaves)], 0
    while open_:
        node, rows, wanted = open_.pop()
        own = points[rows]
        distinct = np.unique(own[:4 * BRANCHES], axis=0) if len(own) else own
        k = min(BRANCHES, wanted, len(distinct))
        if k < 2:
            tree.leaf[node], leaf_count = leaf_count, leaf_count + 1
            continue
        middle = distinct[chance.choice(len(distinct), k, replace=False)]
        for _ in range(rounds):
            nearest = ((middle ** 2).sum(1) - 2 * own @ middle.T).argmin(1)
            middle = np.stack([own[nearest == c].mean(0) if (nearest == c).any() else middle[c] for c in range(k)])
        nearest = ((middle ** 2).sum(1) - 2 * own @ middle.T).argmin(1)
        for c in range(k):
            part = rows[nearest == c]
            tree.children[node].append(len(centres))
            centres.append(middle[c])
            tree.children.append([])
            tree.leaf.append(-1)
            open_.append((len(centres) - 1, part, max(1, round(wanted * len(part) / len(rows)))))
    return Tree(np.stack(centres), tree.children, tree.leaf, longest)


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors of a block: query rows, vector rows and inner
    products, best first, ties to the smaller id."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    k = min(k, len(ids))
    limit = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
    # A matrix product may round equal vectors differently: leave room, then compute
    # every score in one order of addition.
    q, v = np.nonzero((rough >= (limit - 1e-9 * np.maximum(1, np.abs(limit)))[:, None]) & (rough > -np.inf))
    scores = np.concatenate([(queries[q[s:s + 50_000]] * vectors[v[s:s + 50_000]]).sum(1) for s in range(0, len(q), 50_000)] or [np.zeros(0)])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], scores[place < k]


def _calibrated_visits(table: DataFrame, tree: Tree, queries: np.ndarray, k: int, leaves: int) -> int:
    """Leaves to visit so that the calibration queries find ``TARGET_RECALL`` of their
    true neighbours, which one pass over all vectors determines."""
    shared = table.sparkSession.sparkContext.broadcast((tree, queries))

    def scan(batches):
        tree, queries = shared.value
        nobody = np.full(len(queries), -1)
        best = [(np.zeros(0), np.zeros(0, np.int32))] * len(queries)
        for batch in batches:
            vectors = matrix(batch.column(0))
            leaf = tree.leaves_of(vectors)
            q, v, scores = best_pairs(queries, nobody, vectors, np.arange(len(vectors)), k)
            for i in range(len(queries)):
                own = q == i
                merged, where = np.concatenate([best[i][0], scores[own]]), np.concatenate([best[i][1], leaf[v[own]]])
                top = np.argsort(-merged, kind="stable")[:k]
                best[i] = merged[top], where[top]
        yield pa.RecordBatch.from_pydict({
            "query": pa.array([i for i, b in enumerate(best) for _ in b[0]], pa.int32()),
            "score": pa.array(np.concatenate([b[0] for b in best]), pa.float64()),
            "leaf": pa.array(np.concatenate([b[1] for b in best]), pa.int32())})

    found = table.select("vector").mapInArrow(scan, "query int, score double, leaf int")
    true = (found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "leaf"))), 1, k).alias("b"))
            .collect())
    ranks = []
    for row in true:
        place = {leaf: i + 1 for i, leaf in enumerate(tree.visits(queries[row["query"]], leaves))}
        ranks += [place[b["leaf"]] for b in row["b"]]
    return int(np.quantile(ranks, TARGET_RECALL, method="higher")) if ranks else leaves


def _grown(rows: pa.Table, longest: float, k: int) -> tuple[Tree, int]:
    """A tree for a crowded leaf from a sample of it, and how many of its leaves to visit."""
    vectors, total = matrix(rows.column("vector")), rows.column("rows")[0].as_py()
    tree = build_tree(vectors, rows.column("parts")[0].as_py(), longest)
    leaves, where = max(tree.leaf) + 1, tree.leaves_of(vectors)
    asked = np.arange(0, len(vectors), max(1, len(vectors) // CALIBRATION_QUERIES))[:CALIBRATION_QUERIES]
    # The k nearest of all vectors are about this many of the sample.
    near = max(1, round(k * len(vectors) / total))
    q, v, _ = best_pairs(vectors[asked], asked, vectors, np.arange(len(vectors)), near)
    places = [{leaf: i + 1 for i, leaf in enumerate(tree.visits(vectors[a], leaves))} for a in asked]
    ranks = [places[i][where[j]] for i, j in zip(q, v)]
    return tree, int(np.quantile(ranks, TARGET_RECALL, method="higher")) if ranks else leaves


def _split_crowded(indexed: DataFrame, asking: DataFrame, sizes: np.ndarray, longest: float, k: int) -> tuple[DataFrame, DataFrame]:
    """Move the vectors and queries of crowded leaves to the leaves of these leaves' own trees.

    New leaves are numbered above 2 ** 32, by the leaf that they split.
    """
    # One row per leaf of the first tree, about MOST_LEAVES of them at most.
    crowded = F.broadcast(indexed.sparkSession.createDataFrame(
        [(leaf, int(rows), int(max(1, min(MOST_LEAVES, rows // LEAF_ROWS)))) for leaf, rows in enumerate(sizes) if rows > CROWDED_ROWS],
        "leaf long, rows long, parts int"))
    kind = dict(indexed.dtypes)["vector"]

    def grow(rows: pa.Table) -> pa.Table:
        tree, visits = _grown(rows.sort_by("key"), longest, k)
        return pa.table({"leaf": rows.column("leaf")[:1], "tree": [pickle.dumps(tree)], "visits": pa.array([visits], pa.int32())})

    # Vectors and queries must meet the same trees, also after an executor is lost.
    trees = cut_lineage(indexed.join(crowded, "leaf").where(F.rand(5) < TRAINING_ROWS / F.col("rows"))
                        .groupBy("leaf").applyInArrow(grow, "leaf long, tree binary, visits int"))

    def through(rows: DataFrame, trees: DataFrame, place, schema: str) -> DataFrame:
        rows = rows.join(trees.select("leaf"), "leaf", "left_semi")
        blocks = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / TRAINING_ROWS).cast("int").alias("blocks"))
        left = rows.join(F.broadcast(blocks), "leaf").withColumn("block", (F.rand(6) * F.col("blocks")).cast("int")).drop("blocks")
        right = trees.join(F.broadcast(blocks), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return left.groupBy("leaf", "block").cogroup(right.groupBy("leaf", "block")).applyInArrow(place, schema)

    def settle(rows: pa.Table, trees: pa.Table) -> pa.Table:
        leaves = np.zeros(0, np.int64)
        if rows.num_rows:
            tree = pickle.loads(trees.column("tree")[0].as_py())
            leaves = (rows.column("leaf")[0].as_py() + 1 << 32) + tree.leaves_of(matrix(rows.column("vector"))).astype(np.int64)
        return pa.table({"key": rows.column("key"), "vector": rows.column("vector"), "leaf": leaves})

    def walk(rows: pa.Table, trees: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows:
            tree, visits, first = pickle.loads(trees.column("tree")[0].as_py()), trees.column("visits")[0].as_py(), rows.column("leaf")[0].as_py() + 1 << 32
            sizes = np.zeros(max(tree.leaf) + 1, np.int64)
            for part in trees.column("parts")[0].as_py():
                sizes[part["leaf"] - first] = part["rows"]
            found = [[first + leaf for leaf in tree.visits(q, visits, sizes, k + own)]
                     for q, own in zip(matrix(rows.column("vector")), rows.column("own").to_pylist())]
        return pa.table({"key": rows.column("key"), "vector": rows.column("vector"), "leaves": pa.array(found, pa.list_(pa.int64()))})

    settled = cut_lineage(through(indexed, trees, settle, f"key long, vector {kind}, leaf long"))
    parts = (settled.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy((F.shiftright("leaf", 32) - 1).alias("leaf")).agg(F.collect_list(F.struct("leaf", "rows")).alias("parts")))
    walked = cut_lineage(through(asking, trees.join(parts, "leaf"), walk, f"key long, vector {kind}, leaves array<long>"))
    return (indexed.join(crowded, "leaf", "left_anti").select("key", "vector", "leaf").union(settled),
            asking.join(crowded, "leaf", "left_anti").select("key", "vector", "leaf")
            .union(walked.select("key", "vector", F.explode("leaves"))))


def nearest_vectors(table: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``is_query`` is a SQL condition on ``table``; every other row is a candidate,
    queries too.  Returns ``query_id``, ``rank`` (from 1, nearest first, ties to
    the smaller key), the key and ``score``, the inner product of the original
    vectors in double precision.  Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part.  Rows that
    repeat a query's key are not its neighbours.  Without candidates or queries
    the result is empty; keys are integers, null ones take no part.
    """
    length = usual_length(table, vector)
    usable = cut_lineage(table.where(is_usable(vector, length) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.expr(is_query).alias("asks")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, longest = usable.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not total:
        return table.sparkSession.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    wanted = max(1, min(MOST_LEAVES, total // LEAF_ROWS))
    fitted = sample(usable, "key", "vector", TRAINING_ROWS, total)
    tree = build_tree(fitted if len(fitted) else matrix(usable.select("vector").limit(1).toArrow().column(0)), wanted, longest)
    leaves = max(tree.leaf) + 1
    step = max(1, len(fitted) // CALIBRATION_QUERIES)
    visits = _calibrated_visits(usable, tree, fitted[::step][:CALIBRATION_QUERIES], k + 1, leaves) if leaves > 1 else 1
    shared = table.sparkSession.sparkContext.broadcast(tree)
    kind = dict(usable.dtypes)["vector"]

    def index(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.leaves_of(matrix(batch.column(1))), pa.int64())],
                                             ["key", "vector", "leaf"])

    def walk(batches):
        for batch in batches:
            found = [shared.value.visits(q, visits, sizes, k + own) for q, own in zip(matrix(batch.column(1)), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], ["key", "vector", "own", "leaves"])

    indexed = cut_lineage(usable.select("key", "vector").mapInArrow(index, f"key long, vector {kind}, leaf long"))
    # One number per leaf, at most about MOST_LEAVES of them.
    sizes = np.zeros(leaves, np.int64)
    for row in indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).collect():
        sizes[row["leaf"]] = row["rows"]
    # Rows with the query's own key are no neighbours, so that many more are needed.
    repeated = indexed.groupBy("key").agg(F.count(F.lit(1)).alias("own")).where("own > 1")
    asked = cut_lineage(usable.where("asks").join(repeated, "key", "left").select("key", "vector", F.coalesce("own", F.lit(1)).alias("own"))
                        .mapInArrow(walk, f"key long, vector {kind}, own long, leaves array<long>"))
    asking = asked.select("key", "vector", "own", F.explode("leaves").alias("leaf"))
    crowded = bool((sizes > CROWDED_ROWS).any())
    if crowded:
        indexed, asking = _split_crowded(indexed, asking, sizes, longest, k)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    plan = blocks(indexed, "v_blocks").join(blocks(asking, "q_blocks"), "leaf")
    # One row per leaf: few, unless leaves were split.
    plan = plan if crowded else F.broadcast(plan)
    own, every = (lambda n: F.pmod(F.xxhash64("key"), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    left = asking.join(plan, "leaf").select("leaf", own("q_blocks").alias("q"), every("v_blocks").alias("v"), "key", "vector")
    right = indexed.join(plan, "leaf").select("leaf", every("q_blocks").alias("q"), own("v_blocks").alias("v"), "key", "vector")

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        kinds = {"query_id": pa.int64(), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({n: pa.array([], t) for n, t in kinds.items()})
        asked, ids = queries.column("key").to_numpy(), vectors.column("key").to_numpy()
        q, v, scores = best_pairs(matrix(queries.column("vector")), asked, matrix(vectors.column("vector")), ids, k)
        rows, starts = np.unique(q, return_index=True)
        offsets = pa.array(np.append(starts, len(q)), pa.int32())
        return pa.table({"query_id": asked[rows], "ids": pa.ListArray.from_arrays(offsets, pa.array(ids[v])),
                         "scores": pa.ListArray.from_arrays(offsets, pa.array(scores))})

    found = left.groupBy("leaf", "q", "v").cogroup(right.groupBy("leaf", "q", "v")).applyInArrow(
        compare, "query_id long, ids array<long>, scores array<double>")
    # A query gathers k rows from each block it visited.
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda p: F.struct((-p["scores"]).alias("s"), p["ids"].alias("id")))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("b.id").alias(key), (-F.col("b.s")).alias("score"))
