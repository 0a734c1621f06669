"""What each delivered file did to the station-months: versions and revisions.

Files are deliveries in the order of their paths, which start with the delivery
day.  Both reports need every delivery's own rows, so a file that comes late
still finds its place between the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.station_tokens import MEASURES
from pluvio.operators.curation import KEY, keyed_typed_rows, latest_per_key
from pluvio.sources.station_lines import is_station_file, station_of_file

DELIVERY_KEY = (*KEY, "file_path")
DELIVERY_SCHEMA = "city string, year int, mm int, tmax float, tmin float, af float, rain float, sun float, file_path string, line_no long"


def delivered_months(typed_with_position: DataFrame) -> DataFrame:
    """One row per file and station-month; the last of several lines counts."""
    rows = latest_per_key(keyed_typed_rows(typed_with_position), ("line_no",), DELIVERY_KEY)
    return rows.select(*KEY, *MEASURES, "file_path", "line_no")


def _against_last(months: DataFrame) -> DataFrame:
    """``months`` with ``known``, if an earlier delivery has the month, and ``same``, if the last one agrees."""
    order = Window.partitionBy(*KEY).orderBy("file_path")
    measures = F.struct(*MEASURES)
    last = F.lag(measures).over(order)
    return months.select("*", last.isNotNull().alias("known"), last.eqNullSafe(measures).alias("same"))


def month_versions(months: DataFrame) -> DataFrame:
    """One row per version of a station-month, from its first delivery to the next version's."""
    order = Window.partitionBy(*KEY).orderBy("file_path")
    return _against_last(months).where(~F.col("same")).select(
        *KEY,
        F.row_number().over(order).alias("version"),
        *MEASURES,
        F.col("file_path").alias("valid_from"),
        F.lead("file_path").over(order).alias("valid_to"),
    )


def delivery_revisions(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Station-months that each file of ``lines`` added, changed or repeated; all zero for a file without any."""
    known, same = F.col("known"), F.col("same")
    counts = _against_last(months).groupBy("file_path").agg(
        F.count("*").alias("station_months"),
        F.count_if(~known).alias("added"),
        F.count_if(known & ~same).alias("changed"),
        F.count_if(same).alias("unchanged"),
    )
    files = lines.where(is_station_file(F.col("file_path"))).select("file_path").distinct()
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]]
    return files.join(counts, "file_path", "left").select("file_path", station_of_file(F.col("file_path")).alias("city"), *numbers)
