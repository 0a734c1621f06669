"""Observation lines of the message log, stored once although they are sent again.

Records of one line less than a day apart are one sending.  A micro-batch stores the
stretches of time in which it saw each line; stretches are joined when they are
read, so neither the split into micro-batches nor late records change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pluvio.functions import station_tokens as st
from pluvio.sources.messages import station_of_topic
from pluvio.streaming.runner import path_exists
from pluvio.streaming.station_stream import parsed_records

LINE = ("topic", "key", "value")
DAY = 24 * 3600 * 1_000_000  # microseconds
STRETCHES = "topic string, key string, value string, first_sent long, last_sent long, copies long"


def stretches(messages: DataFrame) -> DataFrame:
    """When each valid observation line was sent: one row per line and half a day, in microseconds.

    Records in the same half day always belong together, so a line sent very often
    is combined before any shuffle.
    """
    sent = F.unix_micros("timestamp")
    rows = parsed_records(messages).select("topic", F.col("key").cast("string").alias("key"), F.col("line").alias("value"), sent.alias("sent"))
    half_day = F.floor(F.col("sent") / (DAY // 2)).alias("half_day")
    return rows.groupBy(*LINE, half_day).agg(F.min("sent").alias("first_sent"), F.max("sent").alias("last_sent"), F.count("*").alias("copies")).drop("half_day")


def sendings(parts: DataFrame) -> DataFrame:
    """Join ``parts`` of the same line that are less than a day apart."""
    order = Window.partitionBy(*LINE).orderBy("first_sent", "last_sent")
    before = F.max("last_sent").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("first_sent") - before >= DAY).cast("int"), F.lit(1))
    runs = parts.withColumn("new", new).withColumn("run", F.sum("new").over(order))
    return runs.groupBy(*LINE, "run").agg(F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent"), F.sum("copies").alias("copies")).drop("run")


def once_stream(messages: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Store when each observation line was sent; a repeated micro-batch replaces its first attempt."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stretches(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/micro_batch={batch_id}")

    return messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def read_once(spark: SparkSession, path: str) -> DataFrame:
    """One row per sending of an observation line, with the observation itself."""
    parts = spark.read.schema(f"{STRETCHES}, micro_batch long").parquet(path).drop("micro_batch") if path_exists(spark, path) else spark.createDataFrame([], STRETCHES)
    found = sendings(parts).select(*LINE, *(F.timestamp_micros(c).alias(c) for c in ("first_sent", "last_sent")), "copies")
    parsed = found.select("*", *st.cleaned_fields(st.raw_tokens(F.col("value"))))
    return parsed.select(*found.columns, station_of_topic(F.col("topic")).alias("city"), *st.text_observation())
