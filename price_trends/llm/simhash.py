"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint holds, for every bit, the majority over the
hashes of its word shingles.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked; a group is what links connect.

**Covering tables.**  Each of the 64 bit positions carries a non-zero vector of
``max_bits + 1`` binary digits.  For every non-zero vector ``v`` one table keys
the fingerprints by the bits whose vector has an odd product with ``v``.  Any
``max_bits`` positions span too few dimensions to reach every ``v``, so for
each pair within the distance at least one table ignores all its differing
bits: the pair shares that table's bucket with certainty, not just probably.

**Buckets of any size.**  Fingerprints are compared within their bucket.  A bucket
that holds more than ``BUCKET_ROWS`` is first split again in the same manner: its
fingerprints differ only in the bits that its table ignores, and of ``max_bits + 1``
parts of these at least one is equal in every pair within the distance.  Each
split leaves fewer bits that can differ, so that no bucket stays large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage
from price_trends.llm.graph import connected_components, lowest_reachable

BITS = 64
HASH_SEED = 42
# Bytes of text split into words at a time, so that a very long text needs little memory.
BLOCK_BYTES = 1 << 20
MAX_BITS_SUPPORTED = 4
# Fingerprints of a bucket that are compared at once; at least 256, the values of the bits left in the end.
BUCKET_ROWS = 512


def word_blocks(text: bytes, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` (separated by ASCII white space) in bounded lists."""
    start = 0
    while start < len(text):
        end = min(start + block, len(text))
        if end < len(text):
            cuts = [text.rfind(c, start, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")]
            while max(cuts) < start and end < len(text):
                # A word longer than the block stays whole.
                end = min(end + block, len(text))
                cuts = [text.rfind(c, start, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")]
            end = max(cuts) + 1 if max(cuts) >= start and end < len(text) else end
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 without any word."""
    ones = np.zeros(BITS, np.int64)
    total, digest, carried = 0, xxhash.xxh64_intdigest, []
    for found in word_blocks((text or b"").lower()):
        words = carried + found
        shingles = [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(shingle_words)))]
        carried = words[-(shingle_words - 1):] if shingle_words > 1 else []
        for i in range(0, len(shingles), 1 << 16):
            hashes = np.array(shingles[i:i + (1 << 16)], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(shingles)
    if not total and carried:
        # Fewer words than one shingle: the whole sequence is hashed.
        hashes = np.array([digest(b" ".join(carried), HASH_SEED)], "<u8")
        ones, total = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.int64), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (signed 64-bit) of every row of ``docs``."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def scan(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return source.mapInArrow(scan, f"id {dict(source.dtypes)['id']}, fingerprint long")


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of which, for any ``max_bits`` positions, one leaves them all out."""
    vectors = 2 ** (max_bits + 1) - 1
    position = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that add one part of the bits that ``mask`` ignores.  For any
    ``max_bits`` of these bits, one of the masks leaves them all out."""
    ignored = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in ignored[part::max_bits + 1]) for part in range(max_bits + 1)]


def links_in_buckets(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each bucket, one for every fingerprint that
    reaches an earlier one; ``ends`` tells where each fingerprint's bucket ends."""
    bits, at, step = prints.view(np.uint64), np.arange(len(prints)), 1
    a, b = [at[:0]], [at[:0]]
    # Every fingerprint meets the next of its bucket, then the one after that, and so on.
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
        step += 1
    root = lowest_reachable(len(prints), np.concatenate(a), np.concatenate(b))
    found = np.flatnonzero(root != np.arange(len(prints)))
    return prints[root[found]], prints[found]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the values of ``fingerprint``, each given once,
    exactly as all pairs within ``max_bits`` differing bits would."""
    if not 0 <= max_bits <= MAX_BITS_SUPPORTED:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS_SUPPORTED}")

    def compare(batches):
        for batch in batches:
            # Few buckets at a time bound the pairs that are held.
            for start in range(0, batch.num_rows, 32):
                buckets = batch.column(0).slice(start, 32)
                sizes = buckets.value_lengths().to_numpy()
                a, b = links_in_buckets(buckets.flatten().to_numpy(), np.repeat(np.cumsum(sizes), sizes), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    masks = covering_masks(max_bits)
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(_signed(m)).alias("mask")) for t, m in enumerate(masks)])
    placed, links = prints.select("fingerprint", F.inline(tables)), None
    while True:
        keyed = placed.select("fingerprint", "t", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))
        sizes = keyed.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        shared = cut_lineage(keyed.join(sizes, ["t", "bucket"]))
        found = (shared.where(F.col("rows") <= BUCKET_ROWS).groupBy("t", "bucket").agg(F.collect_list("fingerprint").alias("prints"))
                 .select("prints").mapInArrow(compare, "a long, b long"))
        links = found if links is None else links.unionByName(found)
        large = shared.where(F.col("rows") > BUCKET_ROWS).select("fingerprint", F.col("t").alias("parent"))
        # At most one number per table.
        parents = [r["parent"] for r in large.select("parent").distinct().collect()]
        if not parents:
            return links
        finer = [(parent, mask) for parent in sorted(parents) for mask in finer_masks(masks[parent], max_bits)]
        masks = [mask for _, mask in finer]
        numbered = prints.sparkSession.createDataFrame(
            [(parent, t, _signed(mask)) for t, (parent, mask) in enumerate(finer)], "parent int, t int, mask long")
        placed = large.join(F.broadcast(numbered), "parent").select("fingerprint", "t", "mask")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group every row of ``docs`` with its near duplicates.

    Returns the id column, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable over links; a row without
    partners is its own component.  Null and empty texts have fingerprint zero
    and are grouped with each other.  Repeated rows stay repeated.  A null id
    takes part but never names a component unless all its members' ids are
    null.  Other columns of ``docs`` are not read.  An empty table gives an
    empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    # Exact copies collapse here, before any linking.
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
