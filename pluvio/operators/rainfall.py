"""Rain in time and space: dry spells, and estimates for missing months.

Rows are curated station-months with ``missing_rain``, set where the file has no
rain for the month.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.curation import keyed_typed_rows, latest_per_key

EARTH_KM = 6371.0
MIN_DRY_MONTHS = 3
NEIGHBOUR_KM = 100.0
LEAST_KM = 1.0


def _month_number() -> Column:
    return (F.col("year").cast("long") * 12 + F.col("mm") - 1).alias("month")


def _year_and_month(month: str, year: str = "year", mm: str = "mm") -> list[Column]:
    return [F.floor(F.col(month) / 12).cast("int").alias(year), (F.pmod(month, F.lit(12)) + 1).cast("int").alias(mm)]


def monthly_rain(typed_with_position: DataFrame) -> DataFrame:
    """``city, month, mm, rain`` of each curated station-month; ``month`` counts from year 0, rain is null if missing."""
    latest = latest_per_key(keyed_typed_rows(typed_with_position), ("file_path", "line_no"))
    return latest.select("city", _month_number(), "mm", F.when(~F.col("missing_rain"), F.col("rain").cast("double")).alias("rain"))


def dry_spells(rain: DataFrame, min_months: int = MIN_DRY_MONTHS) -> DataFrame:
    """Longest runs of at least ``min_months`` months that each had less rain than the station's mean for the time of year.

    A month without a value ends a run.
    """
    known = rain.where("rain IS NOT NULL")
    normal = known.groupBy("city", "mm").agg(F.avg("rain").alias("normal"))
    dry = known.join(normal, ["city", "mm"]).where("rain < normal")
    # Months in a row are as far from their position among the dry ones.
    run = F.col("month") - F.row_number().over(Window.partitionBy("city").orderBy("month"))
    runs = dry.select("city", "month", (F.col("normal") - F.col("rain")).alias("lack"), run.alias("run")).groupBy("city", "run")
    spells = runs.agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months"), F.sum("lack").alias("deficit"))
    start, end = _year_and_month("first", "start_year", "start_mm"), _year_and_month("last", "end_year", "end_mm")
    return spells.where(F.col("months") >= min_months).select("city", *start, *end, "months", "deficit")


def neighbours(roster: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """``city, neighbour, km`` for every two stations within ``radius_km`` on the globe.

    Stations are put into cubes as wide as the radius, so only those of adjoining
    cubes are compared, also at the poles and across the date line.
    """
    chord = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = roster.select("station", lat.alias("lat"), lon.alias("lon"), *(F.floor(v / chord).alias(k) for k, v in axes.items()))
    around = placed.select(F.col("station").alias("city"), F.col("lat").alias("lat0"), F.col("lon").alias("lon0"), *axes)
    for axis in axes:
        others = [c for c in around.columns if c != axis]
        around = around.select(*others, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis))
    pairs = around.join(placed, list(axes)).where("city <> station")
    half = F.pow(F.sin((F.col("lat") - F.col("lat0")) / 2), 2) + F.cos("lat") * F.cos("lat0") * F.pow(F.sin((F.col("lon") - F.col("lon0")) / 2), 2)
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return pairs.select("city", F.col("station").alias("neighbour"), km.alias("km")).where(F.col("km") <= radius_km)


def infill(rain: DataFrame, roster: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """An estimate for each missing month between a listed station's first and last.

    It is the mean of the neighbours' rain, weighted by one over the squared
    distance (at least ``LEAST_KM``), and null without neighbours.
    """
    listed = rain.join(roster.select(F.col("station").alias("city")), "city", "left_semi").select("city", "month", "rain")
    known = listed.where("rain IS NOT NULL")
    span = listed.groupBy("city").agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    missing = span.select("city", F.explode("months").alias("month")).join(known, ["city", "month"], "left_anti")
    near = known.withColumnRenamed("city", "neighbour")
    weight = 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), 2)
    found = missing.join(neighbours(roster, radius_km), "city").join(near, ["neighbour", "month"])
    found = found.groupBy("city", "month").agg(F.count("*").alias("neighbours"), (F.sum(weight * F.col("rain")) / F.sum(weight)).alias("est_rain"))
    return missing.join(found, ["city", "month"], "left").select(
        "city", *_year_and_month("month"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "est_rain"
    )
