"""Global order without a single task: positions, running sums and dense ranks by ranges.

Rows are dealt into ranges of the wanted order, each in a task of its own; a small
table with one row per range carries over what earlier ranges hold.  Rows that are
equal in the order may fall on both sides of a border between ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import stored_table

_RANGE = "_range"


def _dealt(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` stored with the number of their range; ties are spread by the whole row."""
    spread = F.xxhash64(*rows.columns)
    return stored_table(rows.repartitionByRange(*order, spread).withColumn(_RANGE, F.spark_partition_id()), "ranges")


def _with_carried(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``ranges``, which has a row for each range and so is small."""
    return rows.join(F.broadcast(ranges), _RANGE).drop(_RANGE)


def running_sum_by_range(rows: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` (whole numbers) over all rows before each, by ``order``."""
    dealt = _dealt(rows, order)
    earlier = Window.unboundedPreceding, -1
    sums = dealt.groupBy(_RANGE).agg(F.sum(amount).alias("own"))
    carried = F.coalesce(F.sum("own").over(Window.orderBy(_RANGE).rowsBetween(*earlier)), F.lit(0))
    before = F.coalesce(F.sum(amount).over(Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    table = _with_carried(dealt.withColumn(name, before), sums.select(_RANGE, carried.alias("_carried")))
    return table.withColumn(name, (F.col(name) + F.col("_carried")).cast("long")).drop("_carried")


def dense_rank_by_range(rows: DataFrame, by: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``name``: the dense rank of each row by column ``by``, as a window over all rows gives it."""
    order = F.desc(by) if descending else F.asc(by)
    dealt = _dealt(rows, [order])
    ranked = dealt.withColumn(name, F.dense_rank().over(Window.partitionBy(_RANGE).orderBy(order)))
    value = F.struct(by)  # a struct, so that null is a value like others
    ends = ranked.groupBy(_RANGE).agg(F.max(name).alias("values"), F.min_by(value, name).alias("first"), F.max_by(value, name).alias("last"))
    ranges = Window.orderBy(_RANGE)
    # A value that goes on from the range before has been counted there.
    shared = F.coalesce((F.col("first") == F.lag("last").over(ranges)).cast("int"), F.lit(0))
    new = ends.withColumn("shared", shared).withColumn("new", F.col("values") - F.col("shared"))
    so_far = F.coalesce(F.sum("new").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("shared")
    return _with_carried(ranked, new.select(_RANGE, so_far.alias("_carried"))).withColumn(name, (F.col(name) + F.col("_carried")).cast("int")).drop("_carried")
