"""Near-duplicate vectors through learnt binary codes.

Iterative quantisation rotates the principal components of the vectors so that
the signs of the rotated components, the bits of a code, lose as little as
possible and split the vectors evenly.  Codes are cut into substrings, one hash
table each: two similar vectors differ in few bits, so some substring is equal.
Only ids and codes travel to the tables.  There the codes of a bucket are compared
by their Hamming distance, and the original vectors are fetched and compared for
those rows alone that have a close partner.

The width of a substring follows the number of vectors, so that buckets keep
their size, and the number of tables follows from the width and the required
similarity, so that a pair right at the limit is missed with a probability of
at most ``MISSED``; more alike pairs are missed far more rarely.  Codes see the
vectors from their mean, from where a pair looks further apart than from the
origin, so the number of tables also follows from the length of the mean.

Where the mean itself is as long as the required similarity, the average pair of
vectors is a link; then one bucket holds all, and the work grows with the links.

Exact copies are collapsed first.  A bucket is compared in blocks, each pair of
blocks on its own, and reports counts and one connecting link per vector, never
its pairs.  A pair counts in the first table that holds it and nowhere else.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage
from price_trends.llm.graph import connected_components, lowest_reachable
from price_trends.llm.vectors import is_usable, matrix, sample, usual_length

MISSED = 0.0005
TRAINING_ROWS = 10_000
# Vectors that an average bucket holds, and that one block of a bucket holds at most on average.
BUCKET_ROWS, BLOCK_ROWS = 400, 1000
# A code has at least so many bits, and a pair at the limit may differ in so many
# standard deviations more of them than expected.
LEAST_BITS, DEVIATIONS = 128, 5


def learn_codes(vectors: np.ndarray, width: int, tables: int, seed: int = 11, rounds: int = 30) -> Callable[[np.ndarray], np.ndarray]:
    """Fit rotations on a sample and return a function from vectors to their codes,
    packed into bytes; the substrings of all tables come first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre = unit.mean(0)
    axes = np.linalg.eigh((unit - centre).T @ (unit - centre))[1][:, ::-1]
    projected = (unit - centre) @ axes
    chance, turns = np.random.default_rng(seed), []
    # No substring takes bits of two rotations.
    each, bits = len(axes) // max(1, width) * max(1, width), max(LEAST_BITS, tables * width)
    for _ in range(math.ceil(bits / each)):
        turn = np.linalg.qr(chance.normal(size=axes.shape))[0]
        for _ in range(rounds):
            # The rotation that brings the components nearest to their signs.
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
            turn = left @ right
        turns.append((axes @ turn)[:, :each])
    rotation = np.concatenate(turns, axis=1)[:, :bits]

    def codes(rows: np.ndarray) -> np.ndarray:
        return np.packbits((rows / np.linalg.norm(rows, axis=1, keepdims=True) - centre) @ rotation > 0, axis=1)

    return codes


def code_bits(codes: pa.ChunkedArray) -> np.ndarray:
    """A column of packed codes as a matrix of bits."""
    return np.unpackbits(np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1), axis=1)


def substrings(bits: np.ndarray, tables: int, width: int) -> np.ndarray:
    """The value of every table's substring, one column each."""
    return (bits[:, :tables * width].reshape(len(bits), tables, width) @ (1 << np.arange(width))).astype(np.int32)


def in_first_table(bits: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, width: int) -> np.ndarray:
    """Whether the pairs ``a``, ``b`` of rows share no substring of the tables before ``table``."""
    values, new = substrings(bits, table, width), np.ones(len(a), bool)
    for earlier in range(table):
        new &= values[a, earlier] != values[b, earlier]
    return new


def difference_limit(bits: int, similarity: float, shared: float) -> float:
    """Bits in which a pair of at least ``similarity`` differs at most, but for a few in a million."""
    if similarity <= shared:
        return bits
    differ = math.acos((similarity - shared) / (1 - shared)) / math.pi
    return bits * differ + DEVIATIONS * math.sqrt(bits * differ * (1 - differ))


def table_shape(vectors: int, length: int, similarity: float, shared: float = 0.0) -> tuple[int, int]:
    """Bits of a substring and number of tables for so many vectors, the mean of
    whose directions has the squared length ``shared``."""
    if similarity <= shared:
        # Seen from the mean, a pair at the limit is at a right angle or more, which
        # no bit tells from chance: one bucket holds all.
        return 0, 1
    equal = 1 - math.acos((similarity - shared) / (1 - shared)) / math.pi

    def tables(width: int) -> int:
        return math.ceil(math.log(MISSED) / math.log(1 - equal ** width))

    # Shorter substrings need fewer tables but fill their buckets.
    most = min(20, length, max(1, round(math.log2(max(2, vectors / BUCKET_ROWS)))))
    width = min(range(most, 0, -1), key=lambda w: tables(w) * (BUCKET_ROWS + vectors / 2 ** w))
    return width, tables(width)


def close_codes(width: int, limit: float) -> Callable[[pa.Table], pa.Table]:
    """The rows of two blocks of one bucket (or of one block) that have a partner
    within ``limit`` bits which no earlier table holds."""
    def close(rows: pa.Table) -> pa.Table:
        table, i, j = (rows.column(c)[0].as_py() for c in ("t", "i", "j"))
        bits, block = code_bits(rows.column("codes")), rows.column("block").to_numpy()
        signs = bits.astype(np.float32) * 2 - 1
        # Equal bits less different ones.
        a, b = np.nonzero(np.triu(signs @ signs.T >= bits.shape[1] - 2 * limit, 1))
        if i != j:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        new = in_first_table(bits, a, b, table, width)
        return rows.drop_columns("codes").take(np.unique(np.concatenate([a[new], b[new]])))

    return close


def compare_bucket(similarity: float, width: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the original vectors of such rows."""
    def compare(rows: pa.Table) -> pa.Table:
        table, i, j = (rows.column(c)[0].as_py() for c in ("t", "i", "j"))
        vectors, bits = matrix(rows.column("vector")), code_bits(rows.column("codes"))
        first, copies, block = (rows.column(c).to_numpy() for c in ("first", "copies", "block"))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
        if i != j:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        # The pair belongs to the first table in which both have the same substring.
        links, new = np.zeros(len(first), np.int64), in_first_table(bits, a, b, table, width)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        root, found = lowest_reachable(len(first), a, b), np.unique(np.concatenate([a, b]))
        return pa.table({"first": first[found], "links": links[found], "to": first[root[found]]})

    return compare


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           similarity: float = 0.95) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``similarity``.

    Returns for every row of ``table`` its key, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest key reachable over links, its own
    included) and ``kept`` (whether that is its own).  Vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    link with nothing.  Repeated vectors link with each other.  Keys are
    integers; other columns are not read.  An empty table gives an empty result.
    """
    length = usual_length(table, vector)
    rows = table.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"),
                        is_usable(vector, length).alias("usable"))
    alone = rows.where(~F.col("usable")).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    usable = rows.where("usable").select("key", "vector")
    distinct = cut_lineage(usable.groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")))
    total = distinct.count()
    if not total:
        return _named(alone, key)
    fitted = sample(distinct, "first", "vector", TRAINING_ROWS, total)
    mean = (fitted / np.linalg.norm(fitted, axis=1, keepdims=True)).mean(0) if len(fitted) else np.zeros(length)
    shared = float(mean @ mean)
    width, tables = table_shape(total, length, similarity, shared)
    find = learn_codes(fitted if len(fitted) else np.eye(length), width, tables)

    def encode(batches):
        for batch in batches:
            codes = find(matrix(batch.column(0)))
            buckets = substrings(np.unpackbits(codes, axis=1), tables, width)
            offsets = np.arange(0, buckets.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.ListArray.from_arrays(offsets, buckets.ravel())],
                ["vector", "first", "copies", "codes", "buckets"])

    kind = dict(distinct.dtypes)["vector"]
    coded = cut_lineage(distinct.select("vector", "first", "copies").mapInArrow(
        encode, f"vector {kind}, first long, copies long, codes binary, buckets array<int>"))
    placed = coded.select("first", "codes", F.posexplode("buckets").alias("t", "bucket"))
    # Blocks of a bucket by its size; every block meets every other and itself.
    blocks = (placed.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
              .select("t", "bucket", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")))
    met = (placed.join(blocks, ["t", "bucket"])
           .withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("t", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                   "block", "first", "codes"))
    group = ["t", "bucket", "i", "j"]
    limit = difference_limit(max(LEAST_BITS, tables * width), similarity, shared)
    close = met.groupBy(group).applyInArrow(close_codes(width, limit), "t int, bucket int, i int, j int, block int, first long")
    compared = cut_lineage(close.join(coded.select("first", "copies", "codes", "vector"), "first").groupBy(group).applyInArrow(
        compare_bucket(similarity, width), "first long, links long, to long"))
    links = compared.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("first", "to"))
    groups = (distinct.join(links, "first", "left").join(components, distinct["first"] == components["node"], "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return _named(usable.join(groups, "vector").select("key", "n_links", "component_id").unionByName(alone), key)


def _named(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
