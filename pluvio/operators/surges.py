"""Words that suddenly become frequent, from their counts in small panes of time.

A word's count in a sliding window changes only where a pane enters the window or
leaves it.  So every pane adds its count at one window start and takes it away at a
later one, and the running sum between is the window's count.  The window one
length earlier has the same steps, one length later.  The sums run within spans of
``SPAN`` lengths, so that no task has to hold all of a common word's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.words import SLIDING_LENGTH, SLIDING_SLIDE, SPAN

MIN_COUNT = 10
FACTOR = 3
# A task sorts three steps for each of its panes.
PANES_PER_TASK = 150_000


def join_pieces(pieces: DataFrame, slide: int = SLIDING_SLIDE) -> DataFrame:
    """``pieces`` (word, first, last, peak) that follow each other without a gap, as one."""
    order = Window.partitionBy("word").orderBy("first")
    new = F.coalesce((F.col("first") > F.lag("last").over(order) + slide).cast("int"), F.lit(1))
    runs = pieces.withColumn("new", new).withColumn("run", F.sum("new").over(order))
    return runs.groupBy("word", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("peak").alias("peak")).drop("run")


def surges(
    panes: DataFrame,
    length: int = SLIDING_LENGTH,
    slide: int = SLIDING_SLIDE,
    min_count: int = MIN_COUNT,
    factor: float = FACTOR,
    since: int = -(2**62),
    until: int = 2**62,
) -> DataFrame:
    """(word, first, last, peak): runs of windows in which a word surges.

    ``panes`` has (word, pane, count), a pane being ``slide`` seconds long and named by
    its first second.  A word surges in a window if it occurs ``min_count`` times or
    more there, and ``factor`` times as often as in the window ``length`` seconds
    earlier.  ``first`` and ``last`` are starts of windows, in epoch seconds.  Only
    windows that start from ``since`` to ``until`` are looked at.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    pane, count, none = F.col("pane"), F.col("count"), F.lit(0).cast("long")

    span = SPAN * length
    starts = F.array(*(bound - F.pmod(bound, F.lit(span)) for bound in (pane - length + slide, pane + length)))
    placed = panes.select("word", "pane", "count", F.explode(F.array_distinct(starts)).alias("span"))
    within = ["word", "span"]

    def step(start, now, before):
        return F.struct(F.greatest(start, "span").alias("first"), now.alias("now"), before.alias("before"))

    steps = F.array(step(pane - length + slide, count, none), step(pane + slide, -count, count), step(pane + length + slide, none, -count))
    placed = placed.repartition(panes.count() // PANES_PER_TASK + 1, *within).select(*within, F.inline(steps)).where(F.col("first") < F.col("span") + span)
    changes = placed.groupBy(*within, "first").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    order = Window.partitionBy(*within).orderBy("first")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    following = F.coalesce(F.lead("first").over(order), F.col("span") + span)
    spans = changes.select("word", "first", (following - slide).alias("last"), F.sum("now").over(so_far).alias("peak"), F.sum("before").over(so_far).alias("before"))
    found = spans.where((F.col("peak") >= min_count) & (F.col("peak") >= factor * F.col("before")))
    inside = found.select("word", F.greatest("first", F.lit(since)).alias("first"), F.least("last", F.lit(until)).alias("last"), "peak")
    return join_pieces(inside.where("first <= last"), slide)
