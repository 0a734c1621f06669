"""Frequent words in bounded memory, by Spark's frequent-items sketch.

Words are dealt to ``WORD_GROUPS`` groups by hash, and each group has a sketch of
its own.  A word lies in one group only, so no task merges the sketches of all
words, and a group's estimates hold for the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SUPPORT = 0.001
DEFAULT_ERROR = 0.0001
WORD_GROUPS = 16
# A sketch of n slots, three quarters of them used, errs by at most 3.5 / n of its input.
SKETCH_ERROR = 3.5
SLOTS_USED = 0.75


def frequent_words(words: DataFrame, support: float = DEFAULT_SUPPORT, error: float = DEFAULT_ERROR) -> DataFrame:
    """``word, est_count`` for the frequent words of ``words`` (column ``word``).

    Of N words, all with at least ``support`` x N occurrences are returned and none
    with fewer than (``support`` - ``error``) x N.  Estimates are within ``error`` x N.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # The sketches err by half of the error at most, so a threshold halfway keeps both promises.
    tracked = math.ceil(SLOTS_USED * SKETCH_ERROR / (error / 2))
    most = math.ceil(1 / (support - error))
    groups = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)).alias("word_group")).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())  # one row per group
    found = groups.withColumn("total", total).select("total", F.inline("top").alias("word", "est_count"))
    return found.where(F.col("est_count") >= (support - error / 2) * F.col("total")).select("word", "est_count")
