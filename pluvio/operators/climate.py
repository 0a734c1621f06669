"""Climate series over the curated station-months: temperature trends and regional rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.curation import keyed_typed_rows, latest_per_key


def warming_trend(typed_with_position: DataFrame) -> DataFrame:
    """Each station's temperature trend in degrees per decade, over its complete years.

    Rows are typed observations with the flag ``missing_temp``.  A year counts if all
    its months have both temperatures; a single year gives a mean but no trend.
    """
    months = latest_per_key(keyed_typed_rows(typed_with_position), ("file_path", "line_no")).where("NOT missing_temp")
    temperature = (F.col("tmax").cast("double") + F.col("tmin").cast("double")) / 2
    years = months.groupBy("city", "year").agg(F.count(temperature).alias("months"), F.avg(temperature).alias("temp")).where("months = 12")
    return years.groupBy("city").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("temp").alias("mean_temp"),
        (F.regr_slope("temp", F.col("year").cast("double")) * 10).alias("trend"),
    )


def region_month_rain(rain: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean rain per region, year and month, and its share of what is normal for the stations there.

    ``rain`` has (city, month, mm, rain), ``month`` counting from year 0.  A region is
    a square of one degree; stations that the roster lacks are in none.
    """
    places = roster.select(F.col("station").alias("city"), *(F.floor(c).cast("int").alias(c) for c in ("lat", "lon")))
    known = rain.where("rain IS NOT NULL").join(places, "city")
    normal = known.groupBy("city", "mm").agg(F.avg("rain").alias("normal"))
    year = F.floor(F.col("month") / 12).cast("int").alias("year")
    months = known.join(normal, ["city", "mm"]).groupBy("lat", "lon", year, "mm")
    return months.agg(
        F.count("*").alias("stations"), F.avg("rain").alias("mean_rain"), (100 * F.try_divide(F.sum("rain"), F.sum("normal"))).alias("percent_of_normal")
    )
