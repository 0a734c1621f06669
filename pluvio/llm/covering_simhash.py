"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form groups.  The tables' bit
masks are structured so that no link can be missed: every bit gets a non-zero
vector of radius + 1 binary digits, and the table of a non-zero vector v keeps
the bits whose vector has an odd product with v.  Any ``radius`` differing bits
leave some v with even products throughout, and in v's table the two
fingerprints are equal.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.session import stored_table

HASH_SEED = 42
# Larger buckets are dealt out once more by the bits that their table ignores.
BUCKET_LIMIT = 16_384
_ALL_BITS = (1 << 64) - 1
_BIT_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; without words it is 0.

    Words are lower-cased (A-Z) runs without ASCII white space.  A text with fewer
    words than a shingle is one shingle.  A bit is 1 if it is set in over half the
    shingles' hashes, repeats included.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    counts = np.zeros(2048, np.int64)
    for i in range(0, n, 65_536):
        each = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(each.ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BIT_OF_BYTE
    return int(np.packbits(2 * ones > n, axis=None, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, fingerprint long")


def covering_masks(bits: int, radius: int, seed: int = 7) -> list[int]:
    """2^(radius + 1) - 1 masks over ``bits``; any ``radius`` bits are outside one of them."""
    places = [i for i in range(64) if bits >> i & 1]
    random.Random(seed).shuffle(places)
    vectors = range(1, 2 ** (radius + 1))
    vector_of = {p: vectors[i % len(vectors)] for i, p in enumerate(places)}
    return [sum(1 << p for p in places if (vector_of[p] & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_links(members: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all members of a bucket which near ones connect: fewer than members."""
    left, right = [], []
    rest = members
    while len(rest) > 1:
        open_ends, rest = [rest[0]], rest[1:]
        while open_ends and len(rest):
            x = open_ends.pop()
            near = np.bitwise_count(rest ^ x) <= radius
            found = rest[near]
            if len(found):
                left.append(np.full(len(found), x))
                right.append(found)
                open_ends.extend(found)
                rest = rest[~near]
    return left, right


def fingerprint_links(distinct: DataFrame, radius: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds each fingerprint once.  A bucket with more than
    ``bucket_limit`` of them is covered again over the bits its table ignores;
    what then shares a bucket differs in about 15 bits at most, so no bucket can
    grow without bound.
    """
    masks = covering_masks(_ALL_BITS, radius)
    column = F.col("fingerprint")

    def dealt(rows: DataFrame, tables: list[tuple[int, int]]) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(t).alias("bucket_table"), column.bitwiseAND(F.lit(_signed(m))).alias("bucket")) for t, m in tables))
        return rows.select("fingerprint", F.inline(keys))

    key = ["bucket_table", "bucket"]
    first = dealt(distinct, list(enumerate(masks)))
    sizes = stored_table(first.groupBy(key).count().where("count > 1"), "fingerprint_buckets")
    groups = first.join(sizes.where(F.col("count") <= bucket_limit).select(key), key)
    crowded = sizes.where(F.col("count") > bucket_limit)
    for t in sorted(r[0] for r in crowded.select("bucket_table").distinct().collect()):  # one of 15 tables
        inner = covering_masks(_ALL_BITS & ~masks[t], radius)
        members = dealt(distinct, [(t, masks[t])]).join(crowded.select(key), key, "left_semi").select("fingerprint")
        groups = groups.unionByName(dealt(members, [(100 * (t + 1) + i, masks[t] | m) for i, m in enumerate(inner)]))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                # Unsigned, as numpy counts the bits of absolute values.
                a, b = _bucket_links(members.values.to_numpy().view(np.uint64), radius)
                left += a
                right += b
            if left:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})

    buckets = groups.groupBy(key).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return buckets.select("members").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Texts without words (null, empty, white space) share fingerprint 0
    and so one group.  Rows with a null doc_id are grouped too, but name a group
    only if no other row does.
    """
    rows = stored_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius, bucket_limit))
    labelled = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    names = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(labelled.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
