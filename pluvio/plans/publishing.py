"""Publishing all delivered files to one topic, in order and without sending a line twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.ranges import running_sum_by_range
from pluvio.plans.station_jobs import DEFAULT_TOPIC, keyed_records
from pluvio.session import stored_table
from pluvio.streaming.runner import committed_children

RECORDS_TOGETHER = 50_000_000
LOG_SCHEMA = "offset long, key binary, value binary, topic string, file_path string"


class StoredLog:
    """A log with a single partition, stored at ``path``: one folder for each part sent.

    A part counts once it is complete.  Records are numbered 0, 1, 2, ... in the order sent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _parts(self) -> list[int]:
        return committed_children(self.spark, self.path, "from=")

    def read(self) -> DataFrame:
        parts = [f"{self.path}/from={i}" for i in self._parts()]
        return self.spark.read.schema(LOG_SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], LOG_SCHEMA)

    def end(self) -> int:
        """The number that the next record gets."""
        parts = self._parts()
        if not parts:
            return 0
        last = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/from={parts[-1]}")
        return last.agg(F.max("offset")).first()[0] + 1

    def send(self, records: DataFrame, first: int) -> None:
        """Append ``records``, whose offsets start at ``first``; an incomplete attempt is replaced."""
        records.write.mode("overwrite").parquet(f"{self.path}/from={first}")


def publish_in_order(lines: DataFrame, log: StoredLog, topic: str = DEFAULT_TOPIC, together: int = RECORDS_TOGETHER, most_parts: int | None = None) -> None:
    """Send every line that ``log`` lacks: files by path, their lines from first to last.

    Lines are sent in parts of ``together`` records; a run that stops, or is told to
    after ``most_parts``, goes on where the last complete part ended.  A failed write
    fails the job.  Files that come later follow those already sent, and so do lines
    that a known file has gained.
    """
    spark = lines.sparkSession
    sent = log.read().groupBy("file_path").agg(F.count("*").alias("sent"))
    files = lines.groupBy("file_path").agg(F.count_distinct("byte_offset").alias("lines")).join(sent, "file_path", "left").fillna(0, "sent")
    unsent = files.where(F.col("lines") > F.col("sent"))
    start = log.end()
    placed = running_sum_by_range(unsent, [F.col("file_path")], F.col("lines") - F.col("sent"), "before")
    end = start + (placed.agg(F.sum(F.col("lines") - F.col("sent"))).first()[0] or 0)

    records = keyed_records(lines).join(placed.select("file_path", "sent", "before"), "file_path")
    line = F.col("key").cast("long")
    offset = F.lit(start) + F.col("before") + line - F.col("sent") - 1
    records = records.where(line > F.col("sent")).select(
        offset.alias("offset"), F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"), "file_path"
    )
    if end > start:
        records = stored_table(records, "unsent_records")
    for i, first in enumerate(range(start, end, together)):
        if i == most_parts:
            break
        part = records.where((F.col("offset") >= first) & (F.col("offset") < first + together))
        log.send(part.repartitionByRange("offset").sortWithinPartitions("offset"), first)


def published_files(log: StoredLog) -> DataFrame:
    """One row per file in the log: its lines and the numbers of its first and last one."""
    return log.read().groupBy("file_path").agg(F.count("*").alias("lines"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
