"""Loading observations from a message log, each run taking only records past the last one's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.session import bounded_broadcast
from pluvio.streaming.runner import committed_children
from pluvio.streaming.station_stream import message_observations

LOG = ("topic", "partition")
LEDGER = "topic string, partition int, first_offset long, last_offset long, records long, observations long"
OBSERVATIONS = "topic string, partition int, offset long, city string, yyyy string, mm string, tmax string, tmin string, af string, rain float, sun string"


class LogLoad:
    """Observations of a message log at ``path``, with a ledger of the offsets read.

    A run writes its observations first and its part of the ledger last.  What a
    stopped run left behind is in no ledger, so the next run reads those records again
    and replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _runs(self) -> list[int]:
        return committed_children(self.spark, f"{self.path}/ledger", "run=")

    def _read(self, name: str, schema: str) -> DataFrame:
        runs = self._runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{name}/run={i}" for i in runs))

    def load(self, messages: DataFrame) -> None:
        """Take the records of ``messages`` whose offset no earlier run has read.

        A log partition is read on from its greatest offset so far.
        """
        own = f"run={max([-1, *self._runs()]) + 1}"
        read = self._read("ledger", LEDGER).groupBy(*LOG).agg(F.max("last_offset").alias("read_to"))
        new = messages.join(bounded_broadcast(read), list(LOG), "left").where("read_to IS NULL OR offset > read_to").drop("read_to")
        message_observations(new).write.mode("overwrite").parquet(f"{self.path}/observations/{own}")
        loaded = self.spark.read.schema(OBSERVATIONS).parquet(f"{self.path}/observations/{own}")

        # Copies of a record are one record of the log.
        offsets = new.select(*LOG, "offset").distinct().groupBy(*LOG)
        offsets = offsets.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"))
        counts = loaded.groupBy(*LOG).agg(F.count("*").alias("observations"))
        ledger = offsets.join(counts, list(LOG), "left").fillna(0, "observations")
        ledger.write.mode("overwrite").parquet(f"{self.path}/ledger/{own}")

    def observations(self) -> DataFrame:
        """The observations of all complete runs."""
        return self._read("observations", OBSERVATIONS)

    def state(self) -> DataFrame:
        """Per log partition: the offsets read, the records among them, those missing, and the observations."""
        total = self._read("ledger", LEDGER).groupBy(*LOG).agg(
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"), F.sum("observations").alias("observations")
        )
        missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
        return total.select(*LOG, "first_offset", "last_offset", "records", missing.alias("missing_offsets"), "observations")
