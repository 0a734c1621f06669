"""Totals of each station as they stood after every delivery.

A version of a station-month counts from the delivery that brings it until the one
that replaces it, so a maximum can fall again.  Rather than adding up all months for
each delivery, every such stretch of deliveries is cut into aligned blocks of 1, 2,
4, ... deliveries.  Totals are built per block, and a delivery adds up the few
blocks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.ranges import running_sum_by_range

BLOCK = ("city", "level", "block")


def _blocks_of_stretch(start: Column, end: Column, levels: int) -> Column:
    """The largest aligned blocks that make up the deliveries from ``start`` to before ``end``."""
    found = []
    for level in range(levels):
        first, last = F.shiftright(start + (2**level - 1), level), F.shiftright(end, level)
        for odd, block in ((first, first), (last, last - 1)):
            wanted = (first < last) & (odd % 2 == 1)
            found.append(F.when(wanted, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def totals_after_each(files: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per file of ``files`` (file_path, city): its station's months on record, latest
    year, lowest, highest and total rain once this file has been delivered.

    ``versions`` are the ``month_versions`` of these files.  Files are delivered in the
    order of their paths.  A station without any month has no year and no rain.
    """
    placed = running_sum_by_range(files, [F.col("file_path")], F.lit(1), "place")
    places = placed.select("file_path", "place")
    total = placed.count()
    levels = total.bit_length() + 1

    starts, ends = (places.select(F.col("file_path").alias(c), F.col("place").alias(name)) for c, name in (("valid_from", "start"), ("valid_to", "end")))
    stretches = versions.join(starts, "valid_from").join(ends, "valid_to", "left").withColumn("end", F.coalesce("end", F.lit(total)))
    blocks = stretches.select("city", "year", "rain", F.inline(_blocks_of_stretch(F.col("start"), F.col("end"), levels)))
    rain = F.col("rain")
    blocks = blocks.groupBy(*BLOCK).agg(
        F.count("*").alias("months"), F.max("year").alias("latest_year"), F.min(rain).alias("min_rain"), F.max(rain).alias("max_rain"), F.sum(rain.cast("double")).alias("total_rain")
    )

    holding = F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright("place", k).alias("block")) for k in range(levels)))
    found = placed.select("file_path", "city", F.inline(holding)).join(blocks, list(BLOCK), "left")
    return found.groupBy("file_path", "city").agg(
        F.coalesce(F.sum("months"), F.lit(0)).alias("months"),
        F.max("latest_year").alias("latest_year"),
        F.min("min_rain").alias("min_rain"),
        F.max("max_rain").alias("max_rain"),
        F.sum("total_rain").alias("total_rain"),
    )
