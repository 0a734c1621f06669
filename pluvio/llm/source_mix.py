"""Mix sources to target weights by Sainte-Laguë apportionment of token blocks.

Every source gets a target of words; the mix is made of blocks of equally many
words.  Blocks are seats: sources get whole numbers of them by highest
quotients, and each source deals its seats to its shards the same way.  A shard
is a bounded part of a source in a seeded order, and the mix takes its first
blocks, going round again where it needs more than the shard holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import stored_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size): words the mix should hold of each.

    Sources by code point, null last, take ``weights`` in turn and share
    ``share`` of all words.  No target exceeds ``max_repeat`` of its source; what
    is over is shared anew by weight.  One row per source passes one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    total = F.sum("source_size").over(Window.partitionBy()) * share
    table = sources.withColumns({"total": total, "weight": F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))})
    cap = F.col("source_size") * max_repeat
    # By cap for a weight of one: a source is full if the level reaches its cap
    # although all sources before it are full.
    order = Window.orderBy(cap / F.col("weight"), "source")
    full_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (F.col("total") - full_before) / open_weight)
    is_open = cap / F.col("weight") > F.col("level")
    level = F.max(F.when(is_open, F.col("level"))).over(Window.partitionBy())
    return table.withColumn("target", F.coalesce(F.least(cap, level * F.col("weight")), cap)).select("source", "source_size", "target")


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, order: str) -> DataFrame:
    """Add ``quota``: the group's ``seats`` dealt to its parties by Sainte-Laguë.

    Seat k of a party has the quotient votes / (2k - 1); the highest quotients win,
    ties by ``order``.  A party's result is near its rounded share, so the seats
    well below that are sure and only the quotients around it are ranked: about
    three for each party.
    """
    within = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) / F.sum(votes).over(within), F.lit(0.0))
    near = F.floor(F.col(seats) * share + 0.5).cast("long")
    reach = F.ceil(share * F.count("*").over(within) / 2).cast("long") + 1
    table = parties.withColumns({"_near": near, "_reach": reach})
    table = table.withColumn("_sure", F.greatest(F.lit(0).cast("long"), F.col("_near") - F.col("_reach")))
    table = table.withColumn("_open", F.col(seats) - F.sum("_sure").over(within))
    tried = table.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_near") + F.col("_reach"))))
    rank = F.row_number().over(within.orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc(), order, "_seat"))
    won = (F.col("_rank") <= F.col("_open")).cast("long")
    return (
        tried.withColumn("_rank", rank)
        .groupBy(*parties.columns, "_sure")
        .agg(F.sum(won).alias("_won"))
        .select(*parties.columns, (F.col("_sure") + F.col("_won")).alias("quota"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 32,
    shard_words: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """How much of every row of ``docs`` (doc_id, source, others) the mix takes.

    Returns one row per row of ``docs``: ``doc`` (the whole row), ``size`` and
    ``source_size`` in words, ``target`` of the source, ``rounds`` (how often the
    whole text is taken), ``part`` (words taken once more from its start) and
    ``taken`` (all words taken).  ``size`` gives a row's words; a null source is a
    source of its own.  The order within a shard follows from ``seed`` and doc_id,
    so that runs agree; rows with equal doc_id lie side by side.
    """
    source, seeded = F.col("doc.source"), F.xxhash64(F.col("doc.doc_id"), F.lit(seed))
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"))
    rows = rows.withColumns({"source": source, "place": seeded})

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeat).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    )
    sources = apportion(targets, [], "target", "blocks", "source").withColumnRenamed("quota", "source_blocks")
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long")
    sources = stored_table(sources.select("source", "source_size", "target", "source_blocks", shards.alias("shards")), "source_mix")

    by_source = sources.withColumnRenamed("source", "of_source")
    dealt = rows.join(by_source, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("shard", F.pmod("place", "shards"))
    party = dealt.groupBy("source", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(party, ["source", "source_blocks"], "shard_size", "source_blocks", "shard").select(
        F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size", "quota"
    )
    # Blocks that a shard can't hold go to the next ones of its source with room.
    held = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words)).cast("long")
    own_source = Window.partitionBy("in_source")
    room = F.col("held") * max_repeat - F.col("quota")
    over = F.sum(F.greatest(F.lit(0), -room)).over(own_source)
    room_before = F.coalesce(F.sum(F.greatest(F.lit(0), room)).over(own_source.orderBy("in_shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotas = quotas.withColumn("held", held).withColumn("more", F.when(room > 0, F.least(room, F.greatest(F.lit(0), over - room_before))).otherwise(room))
    quotas = quotas.select("in_source", "in_shard", "held", (F.col("quota") + F.col("more")).alias("blocks"))

    match = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard"))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("place"), "place", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    first_words = F.col("blocks") % F.col("held") * block_words
    return (
        dealt.join(quotas, match)
        .withColumns({"rounds": F.floor(F.col("blocks") / F.col("held")), "part": F.greatest(F.lit(0), F.least(F.col("size"), first_words - before))})
        .select("doc", "size", "source_size", "target", "rounds", "part", (F.col("rounds") * F.col("size") + F.col("part")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a text is taken.

    Texts stay whole: where a shard's last block ends within a text, the text is taken
    if at least half of it lies before that end.  Rows that the mix doesn't take are
    left out, as are texts without words.
    """
    mix = mix_sources(docs, word_count(F.col("text")), **settings)
    times = F.col("rounds") + F.when((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)
    taken = mix.where(F.col("size") > 0).select("doc", F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
    return taken.select(*(F.col("doc")[c].alias(c) for c in docs.columns))
