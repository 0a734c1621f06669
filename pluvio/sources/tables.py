"""Read the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_LINES = "station_lines"
STATION_MESSAGES = "station_messages"
TEXT_LINES = "text_lines"
STATION_ROSTER = "station_roster"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (filters and columns push down)."""
    return spark.read.parquet(table_path(folder, name))
