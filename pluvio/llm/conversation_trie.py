"""The trie of conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns.  It is known by its depth and by the
XOR of its turns' hashes, each taken with its place, so that beginnings of a
conversation are numbered and hashed in blocks side by side, however long it is.

Subtree totals follow a depth-band rollup.  The trie is cut into bands of
``BAND`` depths.  Totals of band roots are found first, on the trie of band roots
alone, which is ``BAND`` times less deep; then every node explodes to its
ancestors within its band, and every band root to those in the band above.  So a
row explodes to ``BAND`` rows at most, and rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.busy_keys import join_by_busy_keys
from pluvio.session import stored_table

WORD = r"[^\x20\x09-\x0D]+"
BAND = 16
# Turns of a conversation, or conversations of a node, that are put in order together.
TURN_BLOCK = 50_000
NAME_BLOCK = 50_000
ROOT = 0


def _carried(rows: DataFrame, key: str, total: Column, merged: Column, alias: str) -> DataFrame:
    """For each (key, block): ``total`` of the key's earlier blocks; none for a first block."""
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "block").agg(total.alias("own"))
    return blocks.select(key, "block", merged.over(earlier).alias(alias)).where(F.col(alias).isNotNull())


def number_turns(turns: DataFrame, tie: Column) -> DataFrame:
    """Add ``place``, from 1 in each conv_id: by ``turn``, null first, then by ``tie``.

    ``turns`` is read twice, so it should be a stored table.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(2**62))).cast("long")
    rows = turns.withColumn("block", block)
    before = _carried(rows, "conv_id", F.count("*"), F.sum("own"), "before")
    number = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", tie))
    table = rows.withColumn("place", number).join(before, ["conv_id", "block"], "left")
    return table.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("block", "before")


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words) for every beginning of every conversation but the empty one.

    ``turns`` has (conv_id, place, content, words).
    """
    hashed = F.xxhash64("place", "content")
    rows = turns.select("conv_id", F.col("place").alias("depth"), "words", hashed.alias("own_hash"), F.floor((F.col("place") - 1) / TURN_BLOCK).alias("block"))
    before = _carried(rows, "conv_id", F.bit_xor("own_hash"), F.bit_xor("own"), "before")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    table = rows.withColumn("node", F.bit_xor("own_hash").over(so_far)).join(before, ["conv_id", "block"], "left")
    node = F.col("node").bitwiseXOR(F.coalesce("before", F.lit(0).cast("long")))
    return table.select("conv_id", "depth", node.alias("node"), node.bitwiseXOR(F.col("own_hash")).alias("parent"), "words")


def _subtree_sums(paths: DataFrame, values: DataFrame, sums: list[str]) -> DataFrame:
    """(node, sums) with the values of each node's whole subtree.

    ``paths`` has (conv_id, depth, node) for every beginning of every conversation,
    the root at depth 0 included; ``values`` has (node, sums) once for each node.
    """
    band = F.floor(F.col("depth") / BAND)
    own = F.struct(band.alias("band"), F.lit(False).alias("below"))
    above = F.struct((band - 1).alias("band"), F.lit(True).alias("below"))
    # A band root also ends the band above it, where its total goes.
    ends = F.when((F.col("depth") % BAND == 0) & (F.col("depth") > 0), F.array(own, above)).otherwise(F.array(own))
    members = paths.select("conv_id", "depth", "node", F.inline(ends))
    upwards = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lines = members.select("conv_id", "node", "below", F.collect_list(F.when(~F.col("below"), F.col("node"))).over(upwards).alias("up"))
    # All conversations through a node share its ancestors.
    lines = stored_table(lines.groupBy("node", "below").agg(F.min_by("up", "conv_id").alias("up")), "trie_bands")

    inside = lines.where("NOT below").join(values, "node").select("up", *sums)
    if not lines.where("below").isEmpty():
        roots = inside.groupBy(F.element_at("up", 1).alias("node")).agg(*(F.sum(c).alias(c) for c in sums))
        shorter = paths.where(F.col("depth") % BAND == 0).select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "node")
        totals = _subtree_sums(shorter, stored_table(roots, "trie_roots"), sums)
        inside = inside.unionByName(lines.where("below").join(totals, "node").select("up", *sums))
    exploded = inside.select(F.explode("up").alias("node"), *sums)
    return stored_table(exploded.groupBy("node").agg(*(F.sum(c).alias(c) for c in sums)), "trie_sums")


def _name_hashes(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the ascending, comma-joined conv_ids of each node in ``members``.

    Ids are joined in blocks; a node's blocks pass one task one after the other,
    which keeps no more than a hash state.
    """
    blocks = members.groupBy("node", F.floor(F.col("conv_id") / NAME_BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    text = F.array_join(F.col("ids").cast("array<string>"), ",")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, hashes = [], []
            for new, names in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and new == node:
                    state.update(b"," + names.encode())
                    continue
                if state is not None:
                    nodes.append(node)
                    hashes.append(state.hexdigest())
                node, state = new, hashlib.sha256(names.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    ordered = blocks.select("node", "block", text.alias("names")).repartition("node").sortWithinPartitions("node", "block")
    return ordered.select("node", "names").mapInArrow(digest, "node long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    * conv_id: smallest conversation that begins so; depth: turns of the beginning;
    * parent_conv_id: the same for the beginning one turn shorter; null for the root;
    * n_convs: conversations that begin so; n_children: beginnings one turn longer;
    * n_leaves: beginnings in the subtree that nothing continues;
    * saved_tokens: words that storing each turn of the subtree once saves;
    * ends_sha256: hash of the conversations that are nothing but this beginning.

    Turns follow each other by ``turn``, null first, equal ones by a hash of what they
    say.  A null role or text is an empty one; every row counts, repeated ones too.
    ``conversations`` (conv_id) may name more of them, without turns.  Rows without a
    conv_id belong to no conversation.  No conversations give no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    slim = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("content"), words.alias("words"))
    slim = stored_table(slim, "conversation_turns")
    named = slim.select("conv_id") if conversations is None else slim.select("conv_id").union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    zero, nothing = F.lit(0).cast("long"), F.lit(None).cast("long")
    start = named.distinct().select("conv_id", zero.alias("depth"), F.lit(ROOT).cast("long").alias("node"), nothing.alias("parent"), zero.alias("words"))
    # Depth is part of a node's name, as two depths may give one hash.
    parent = F.when(F.col("depth") > 1, F.xxhash64(F.col("depth") - 1, "parent")).otherwise(ROOT)
    later = _beginnings(stored_table(number_turns(slim, F.col("content")), "conversation_turns"))
    later = later.select("conv_id", "depth", F.xxhash64("depth", "node").alias("node"), parent.alias("parent"), "words")
    paths = stored_table(start.unionByName(later), "conversation_paths")

    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("words").alias("words")
    )
    nodes = stored_table(nodes, "trie_nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored_table(nodes.join(children, "node", "left").fillna(0, "n_children"), "trie_nodes")

    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = _subtree_sums(paths.select("conv_id", "depth", "node"), values, ["n_leaves", "saved_tokens"])

    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # One beginning may have very many continuations.
    rows = join_by_busy_keys(nodes.where("parent IS NOT NULL"), parents, "parent")
    rows = rows.unionByName(nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")))
    rows = rows.join(totals, "node").join(_name_hashes(last), "node", "left")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    )
