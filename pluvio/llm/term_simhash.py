"""SimHash fingerprints of weighted terms, and their search by permuted blocks.

A term is a word with the word after it; its weight is the length of the first
word.  Every term's 64-bit hash votes with its weight on each bit.  Everything
is done by built-in functions: two bits are counted in the halves of one
64-bit sum, which can't overflow as weights add up to the text's length.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import stored_table

_HALVES = (1 << 32) + 1
_LOW = (1 << 32) - 1
_ALL_BITS = (1 << 64) - 1
# Larger buckets are dealt out once more by the bits that their table ignores.
BUCKET_LIMIT = 2_048


def fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """Replace column ``text`` by ``fingerprint``; the other columns must name a row.

    Rows that agree in them count as one text.  Texts without words (null, empty,
    white space) have fingerprint 0.
    """
    keys = [c for c in texts.columns if c != text]
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    rows = texts.select(*keys, words.alias("_words"))
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.struct(F.xxhash64(a, b).alias("h"), F.length(a).cast("long").alias("w")))
    terms = rows.select(*keys, F.inline_outer(pairs).alias("_hash", "_weight"))
    votes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_HALVES)) * F.col("_weight")).alias(f"_{i}") for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)

    def bit(i: int) -> Column:
        both = F.col(f"_{i % 32}")
        ones = F.shiftrightunsigned(both, 32) if i >= 32 else both.bitwiseAND(F.lit(_LOW))
        return F.when(2 * ones > F.col("_all"), F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long")).otherwise(F.lit(0).cast("long"))

    value = bit(0)
    for i in range(1, 64):
        value = value.bitwiseOR(bit(i))
    return counted.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints' differing bits stand for, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (math.pi / 64)))


def block_masks(bits: int, radius: int, blocks: int) -> list[int]:
    """Masks of which one is equal in any two values that differ in at most ``radius`` of ``bits``.

    The bits are cut into ``blocks``.  If at most ``radius`` bits differ, as many
    blocks at most do, so some choice of the other blocks is equal: there is one
    mask for each choice.
    """
    places = [i for i in range(64) if bits >> i & 1]
    edges = [round(len(places) * i / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << p for p in places[a:b]) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(rows: DataFrame, masks: list[int], first: int = 0) -> DataFrame:
    """Each row once for each mask from number ``first`` on, with the bits that it keeps."""
    value = F.col("fingerprint")
    keys = F.array(*(F.struct(F.lit(i).alias("block_table"), value.bitwiseAND(F.lit(_signed(m))).alias("blocks")) for i, m in enumerate(masks) if i >= first))
    return rows.select("*", F.inline(keys))


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) within ``radius`` bits.

    Both tables have a column ``fingerprint``; repeats count once.
    """
    masks = block_masks(_ALL_BITS, radius, blocks)
    asked = _dealt(queries.select("fingerprint").distinct(), masks).withColumnRenamed("fingerprint", "query")
    pairs = asked.join(_dealt(table.select("fingerprint").distinct(), masks), ["block_table", "blocks"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))).alias("distance")
    return pairs.select("query", "fingerprint", distance).where(F.col("distance") <= radius).distinct()


def _bucket_sums(dealt: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """For each row of each bucket the sum of ``copies`` and the least ``first_id`` of its near ones there.

    Two fingerprints can share several buckets; they count in the first table that
    has them together.
    """
    members = F.collect_list(F.struct("fingerprint", "first_id", "copies")).alias("members")
    buckets = dealt.groupBy("block_table", "blocks").agg(members)
    earlier = F.slice(F.array(*(F.lit(_signed(m)) for m in masks)), F.lit(1), F.col("block_table"))

    def near(x: Column, y: Column) -> Column:
        changed = x["fingerprint"].bitwiseXOR(y["fingerprint"])
        return (changed != 0) & (F.bit_count(changed) <= radius) & F.forall("earlier", lambda m: changed.bitwiseAND(m) != 0)

    def summed(x: Column) -> Column:
        start = F.struct(x["fingerprint"].alias("fingerprint"), x["first_id"].alias("near_id"), F.lit(0).cast("long").alias("near_copies"))
        added = lambda s, y: F.struct(s["fingerprint"].alias("fingerprint"), F.least(s["near_id"], y["first_id"]).alias("near_id"), (s["near_copies"] + y["copies"]).alias("near_copies"))
        return F.aggregate("members", start, lambda s, y: F.when(near(x, y), added(s, y)).otherwise(s))

    return buckets.select("members", earlier.alias("earlier")).select(F.inline(F.transform("members", summed))).where("near_copies > 0")


def near_documents(docs: DataFrame, radius: int = 3, blocks: int = 6, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """For each fingerprint of ``docs`` (doc_id, fingerprint) the documents within ``radius`` bits.

    Returns fingerprint, ``n_within`` (how many documents, its own included) and
    ``first_within`` (the smallest doc_id of them).  Near fingerprints are counted
    inside their buckets, so no table of pairs arises.  A bucket with more than
    ``bucket_limit`` fingerprints is cut into blocks again over the bits its table
    ignores; what then shares a bucket differs in about 16 bits at most.
    """
    distinct = stored_table(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct_fingerprints")
    masks = block_masks(_ALL_BITS, radius, blocks)
    key = ["block_table", "blocks"]
    dealt = _dealt(distinct, masks)
    sizes = stored_table(_dealt(distinct.select("fingerprint"), masks).groupBy(key).count().where("count > 1"), "fingerprint_blocks")
    crowded = sizes.where(F.col("count") > bucket_limit)
    sums = _bucket_sums(dealt.join(sizes.where(F.col("count") <= bucket_limit).select(key), key), masks, radius)
    for t in sorted(r[0] for r in crowded.select("block_table").distinct().collect()):  # one of 20 tables
        inner = masks[:t] + [masks[t] | m for m in block_masks(_ALL_BITS & ~masks[t], radius, blocks)]
        members = dealt.where(F.col("block_table") == t).join(crowded.select(key), key, "left_semi").select(distinct.columns)
        sums = sums.unionByName(_bucket_sums(_dealt(members, inner, t), inner, radius))
    near = sums.groupBy("fingerprint").agg(F.min("near_id").alias("near_id"), F.sum("near_copies").alias("near_copies"))
    return distinct.join(near, "fingerprint", "left").select(
        "fingerprint",
        (F.col("copies") + F.coalesce("near_copies", F.lit(0))).alias("n_within"),
        F.least("first_id", "near_id").alias("first_within"),
    )


def next_ids(ids: DataFrame, key: str) -> DataFrame:
    """Add ``next_id``, the next larger ``key``; the largest is followed by the smallest.

    Keys are sorted in ranges side by side; only the ranges' first keys meet.
    """
    ranges = stored_table(ids.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "key_ranges")
    firsts = ranges.groupBy("_range").agg(F.min(key).alias("_first"))
    order = Window.orderBy("_range")
    smallest = F.min("_first").over(Window.partitionBy())
    firsts = firsts.select("_range", F.coalesce(F.lead("_first").over(order), smallest).alias("_after"))
    following = F.lead(key).over(Window.partitionBy("_range").orderBy(key))
    return ranges.withColumn("next_id", following).join(firsts, "_range").withColumn("next_id", F.coalesce("next_id", "_after")).drop("_range", "_after")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare every text of ``docs`` (doc_id, text) with an edited copy, the next text and all others.

    In the copy the last quarter of the characters gives way to the first as many
    of the next document by doc_id.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next and, of all documents
    whose fingerprints differ in at most 3 bits from this one's, ``n_near`` (how many
    others) and ``first_near`` (the smallest doc_id, its own included).  A null text
    is empty.  Of rows with equal doc_id the smallest text counts; a null doc_id is
    left out, as it has no place in the order.
    """
    named = docs.where("doc_id IS NOT NULL")
    rows = named.groupBy("doc_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    lengths = named.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("longest"))
    order = stored_table(next_ids(lengths, "doc_id"), "document_order")

    # Each text sends its start to the document before it, no more than that needs.
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("previous_id"), F.floor(F.col("longest") / 4).cast("int").alias("need"))
    heads = rows.join(before, "doc_id").select(F.col("previous_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("need")).alias("head"))
    n = F.length("text")
    changed = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - changed), F.substring("head", F.lit(1), changed))
    texts = rows.join(heads, "doc_id").select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = F.array(
        F.struct(F.lit(None).cast("binary").alias("digest"), F.col("text").alias("version")),
        F.struct(F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("digest"), F.col("edited").alias("version")),
    )
    found = stored_table(fingerprints(texts.select("doc_id", "n_chars", F.inline(versions)), "version"), "fingerprints")

    own = found.where("digest IS NULL").select("doc_id", "n_chars", "fingerprint")
    copy = found.where("digest IS NOT NULL").select("doc_id", F.lower(F.hex("digest")).alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        own.join(copy, "doc_id")
        .join(order.select("doc_id", "next_id"), "doc_id")
        .join(following, "next_id")
        .join(near_documents(own), "fingerprint")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
            (F.col("n_within") - 1).alias("n_near"),
            F.col("first_within").alias("first_near"),
        )
    )
