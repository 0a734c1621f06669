"""Loading a folder of station text files, each run taking only new files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import ingest
from pluvio.session import stored_table
from pluvio.sources.station_lines import file_splits, number_split_lines, station_of_file, stream_station_text_files, with_line_order
from pluvio.streaming.runner import path_exists, run_available

RECORD_SCHEMA = "file_path string, city string, bytes long, lines long, observations long, rejected long"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_new_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Add the files of ``folder`` that no earlier run has loaded to the table at ``table``.

    ``table`` gets ``lines`` (observations and rejected lines, partitioned by micro-batch
    and ``status``), ``loaded`` (one row per file) and the checkpoint that tells new
    files from loaded ones.  Returns the record of all loaded files, with paths
    relative to ``folder``.  Each file is opened once; its lines are then read from a stored table.
    """
    table = table.rstrip("/")
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        own = f"micro_batch={batch_id}"
        lines = with_line_order(batch, F.col("_metadata.file_size").alias("bytes"))
        # Spark reads the largest files together; dealt anew, no task gets more lines than others.
        lines = stored_table(lines.repartition("file_path", "byte_offset.split_start"), "new_station_lines")
        splits = stored_table(file_splits(lines, F.max("bytes").alias("bytes")), "new_station_files")
        parsed = ingest.split_parsed(ingest.parse_station_lines(lines, number=partial(number_split_lines, splits=splits)))
        parsed.write.mode("overwrite").partitionBy("status").parquet(f"{table}/lines/{own}")
        stored = spark.read.schema(parsed.schema).parquet(f"{table}/lines/{own}")
        counts = stored.groupBy("file_path").agg(
            F.count_if(F.col("status") == "valid").alias("observations"), F.count_if(F.col("status") == "rejected").alias("rejected")
        )
        files = splits.groupBy("file_path").agg(F.max("bytes").alias("bytes"), F.sum("lines").alias("lines"))
        numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("observations", "rejected")]
        record = files.join(counts, "file_path", "left").select(
            F.element_at(F.split("file_path", F.concat(F.lit(r"\Q"), F.lit(f"{root}/"), F.lit(r"\E")), 2), 2).alias("file_path"),
            station_of_file(F.col("file_path")).alias("city"),
            "bytes",
            "lines",
            *numbers,
        )
        record.write.mode("overwrite").parquet(f"{table}/loaded/{own}")

    # By default Spark looks up new files with a task for each, which takes longer than reading them.
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(tasks), spark.sparkContext.defaultParallelism))
    try:
        stream = stream_station_text_files(spark, folder)
        run_available(stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{table}/checkpoint"))
    finally:
        spark.conf.set(LISTING_TASKS, tasks)
    if not path_exists(spark, f"{table}/loaded"):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{table}/loaded").drop("micro_batch")


def loaded_observations(spark: SparkSession, table: str) -> DataFrame:
    """The observations of all loaded files."""
    stored = spark.read.option("basePath", f"{table}/lines").parquet(f"{table}/lines/micro_batch=*")
    return stored.where("status = 'valid'").select(*ingest.OBSERVATION_COLUMNS)
