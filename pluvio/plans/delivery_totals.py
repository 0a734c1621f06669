"""Each station's totals, kept current in stored tables while deliveries come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import deliveries, ingest
from pluvio.operators.running_totals import totals_after_each
from pluvio.session import stored_table
from pluvio.sources.curated_table import CuratedTable
from pluvio.sources.station_lines import is_station_file, station_of_file

FILES = "file_path string, city string, run long"
TOTALS = "file_path string, city string, months long, latest_year int, min_rain float, max_rain float, total_rain double, run long"


class DeliveryTotals:
    """Totals after every delivered file, stored at ``path`` with the months they follow from.

    A delivery updates the rows of its own stations only, from its first new file on;
    one that comes late also corrects the files after it.
    """

    def __init__(self, spark: SparkSession, path: str):
        by_file = {"order": ("run",), "key": ("file_path",)}
        self._months = CuratedTable(spark, f"{path}/months", deliveries.DELIVERY_SCHEMA, ("line_no",), key=deliveries.DELIVERY_KEY)
        self._files = CuratedTable(spark, f"{path}/files", FILES, **by_file)
        self._totals = CuratedTable(spark, f"{path}/totals", TOTALS, **by_file)

    def add(self, lines: DataFrame, run: int) -> None:
        """Take in the station lines of new files.  Adding a ``run`` again replaces its first attempt."""
        names = lines.where(is_station_file(F.col("file_path"))).select("file_path").distinct()
        new = stored_table(names.select("file_path", station_of_file(F.col("file_path")).alias("city"), F.lit(run).cast("long").alias("run")), "new_files")
        self._files.merge(new, run)
        self._months.merge(ingest.typed_observations(lines, keep_position=True).transform(deliveries.delivered_months), run)

        touched = new.groupBy("city").agg(F.min("file_path").alias("first_new"))
        files, months = (t.read(run).join(touched.select("city"), "city", "left_semi") for t in (self._files, self._months))
        totals = totals_after_each(files.select("file_path", "city"), deliveries.month_versions(months))
        later = totals.join(touched, "city").where("file_path >= first_new").withColumn("run", F.lit(run).cast("long"))
        self._totals.merge(later.select(*self._totals.schema.names), run)

    def read(self) -> DataFrame:
        """One row per delivered file."""
        return self._totals.read().drop("run")
