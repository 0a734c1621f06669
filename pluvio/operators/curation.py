"""Curated station-month table and the quality and climate queries built on it.

Deliveries overlap: a station-month arrives in many files, sometimes revised.
The curated table keeps one row per (city, year, mm), the row from the
latest delivery.  Winners are chosen with ``max`` over a struct whose leading
fields are the ordering key, which Spark aggregates partially on the map
side, so duplicates of a busy station collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.station_tokens import MEASURES, to_int

KEY = ("city", "year", "mm")
DEFAULT_TOP_K = 3


def keyed_typed_rows(typed: DataFrame) -> DataFrame:
    """Typed rows with ``year`` = yyyy as int, keeping only usable month keys."""
    return (
        typed.withColumn("year", to_int(F.col("yyyy")))
        .where(F.col("year").isNotNull() & F.col("mm").between(1, 12))
        .drop("yyyy")
    )


def latest_per_key(rows: DataFrame, order: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    payload = [c for c in rows.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in [*payload, *order]]
    )


def curated_observations(typed_with_position: DataFrame) -> DataFrame:
    """Merge all deliveries: latest file path (paths start with the delivery
    date), then greatest line number, wins per station-month."""
    rows = keyed_typed_rows(typed_with_position)
    merged = latest_per_key(rows, ("file_path", "line_no"))
    return merged.select(*KEY, *MEASURES, "file_path", "line_no")


def duplicate_conflicts(typed: DataFrame) -> DataFrame:
    """Station-months delivered with differing values: n_rows and n_versions
    (distinct measure tuples, nulls equal) where there are at least two."""
    rows = keyed_typed_rows(typed)
    version = F.struct(*[F.col(c) for c in MEASURES])
    return (
        rows.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def year_coverage(curated: DataFrame) -> DataFrame:
    """Months on record per station-year, and whether all twelve are there."""
    return (
        curated.groupBy("city", "year")
        .agg(F.count(F.lit(1)).alias("months"))
        .withColumn("complete", F.col("months") == F.lit(12))
    )


def gap_months(curated: DataFrame) -> DataFrame:
    """First and last month on record per station and the months missing between."""
    idx = F.col("year").cast("long") * 12 + F.col("mm") - 1
    agg = curated.groupBy("city").agg(
        F.min(idx).alias("_first"), F.max(idx).alias("_last"), F.count(F.lit(1)).alias("present_months")
    )
    span = F.col("_last") - F.col("_first") + 1
    return agg.select(
        "city",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.pmod(F.col("_first"), F.lit(12)) + 1).cast("int").alias("first_mm"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.pmod(F.col("_last"), F.lit(12)) + 1).cast("int").alias("last_mm"),
        span.cast("long").alias("span_months"),
        "present_months",
        (span - F.col("present_months")).cast("long").alias("missing_months"),
    )


def month_climatology(curated: DataFrame) -> DataFrame:
    """Long-term mean rain per station and calendar month."""
    return curated.groupBy("city", "mm").agg(
        F.count(F.lit(1)).alias("years"), F.avg(F.col("rain").cast("double")).alias("avg_rain")
    )


def compared_feeds(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Station-months of two curated tables side by side, as structs ``files`` and ``messages``.

    One of them is null for a month that only the other has; ``differing`` tells
    months on both sides with unequal measures.
    """
    sides = [t.select(*KEY, F.struct(*MEASURES).alias(name)) for t, name in ((files, "files"), (messages, "messages"))]
    both = F.col("files").isNotNull() & F.col("messages").isNotNull()
    return sides[0].join(sides[1], [*KEY], "full").withColumn("differing", both & (F.col("files") != F.col("messages")))


def feed_counts(compared: DataFrame) -> DataFrame:
    """Per station, how many months each feed has, both have, and differ."""
    in_files, in_messages = F.col("files").isNotNull(), F.col("messages").isNotNull()
    return compared.groupBy("city").agg(
        F.count_if(in_files).alias("in_files"),
        F.count_if(in_messages).alias("in_messages"),
        F.count_if(in_files & in_messages).alias("in_both"),
        F.count_if("differing").alias("differing"),
    )


def month_anomaly(curated: DataFrame) -> DataFrame:
    """Each station-month's rain against the station's mean for that calendar month."""
    means = month_climatology(curated).select("city", "mm", F.col("avg_rain").alias("mean_rain"))
    anomaly = (F.col("rain").cast("double") - F.col("mean_rain")).alias("anomaly")
    return curated.join(means, ["city", "mm"]).select("city", "year", "mm", "rain", "mean_rain", anomaly)


def year_typed_summary(curated: DataFrame) -> DataFrame:
    """Numeric yearly summary per station (aggregates ignore nulls)."""
    return curated.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("tmax").alias("max_tmax"),
        F.min("tmin").alias("min_tmin"),
        F.sum(F.col("af").cast("double")).alias("frost_days"),
        F.sum(F.col("rain").cast("double")).alias("total_rain"),
        F.sum(F.col("sun").cast("double")).alias("total_sun"),
        F.min("sun").alias("min_sun"),
    )


def wettest_months_top(curated: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Per station the ``k`` wettest months (ties: earlier year, then month).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each map task ships at most ``k`` rows per station.
    """
    w = Window.partitionBy("city").orderBy(F.desc("rain"), F.asc("year"), F.asc("mm"))
    return (
        curated.where(F.col("rain").isNotNull())
        .select("city", "year", "mm", "rain", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= F.lit(int(k)))
        .select("city", "rank", "year", "mm", "rain")
    )
