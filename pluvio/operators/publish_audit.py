"""Completeness of station files published line by line to a message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_RECORDS = 1_000_000
LOG = ("topic", "partition")


def publish_audit(messages: DataFrame, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """One row per publish: where it lies in the log, and which of its lines are missing or repeated.

    Within a log partition a line number below the one before it starts a new
    publish.  A busy partition is worked on in blocks of ``block_records``
    offsets; a small table of blocks carries over what each leaves to the next.
    """
    key = F.col("key").cast("string")
    line = F.when(key.rlike(r"^[0-9]{1,9}\z"), key.try_cast("int"))
    block = F.floor(F.col("offset") / block_records).alias("block")
    records = messages.where("value IS NOT NULL").select(*LOG, "offset", block, line.alias("line")).where("line >= 1")

    group = [*LOG, "block"]
    in_block, blocks = Window.partitionBy(*group).orderBy("offset"), Window.partitionBy(*LOG).orderBy("block")
    ends = records.groupBy(*group).agg(F.max_by("line", "offset").alias("last_line"))
    ends = ends.select(*group, F.lag("last_line").over(blocks).alias("line_before"))
    before = F.coalesce(F.lag("line").over(in_block), F.col("line_before"))
    # A copied row has the offset of the row before it.
    copy = F.lag("offset").over(in_block).eqNullSafe(F.col("offset"))
    marked = records.join(ends, group).select(*group, "offset", "line", before.alias("before"), copy.alias("copy")).where("NOT copy")
    start = F.when(F.col("before").isNull() | (F.col("line") < F.col("before")), F.col("offset"))
    marked = marked.select(*group, "offset", "line", start.alias("start"))

    starts = marked.groupBy(*group).agg(F.max("start").alias("last_start"))
    earlier = F.last("last_start", ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select(*group, earlier.alias("start_before"))
    begun = F.coalesce(F.last("start", ignorenulls=True).over(in_block), F.col("start_before"))
    lines = marked.join(starts, group).select(*LOG, begun.alias("first_offset"), "offset", "line")

    # Records of a line first, so that no task holds all lines of a publish.
    publish = [*LOG, "first_offset"]
    lines = lines.groupBy(*publish, "line").agg(F.max("offset").alias("offset"), F.count("*").alias("records"))
    last, distinct = F.max("line").cast("long"), F.count("*")
    return lines.groupBy(*publish).agg(
        F.max("offset").alias("last_offset"),
        last.alias("last_line"),
        distinct.alias("lines"),
        (last - distinct).alias("missing_lines"),
        (F.sum("records") - distinct).alias("repeated_lines"),
    )
