"""Station file lines: numbering within a file and the station name of a file.

Input rows are physical lines ``(file_path, byte_offset, value)``, as a line
reader returns them.  A line's number is its 1-based position in its file by
byte offset.  Spark gives no ordering guarantee across a table, so numbering
is a window partitioned by file: one shuffle keyed by file path.  Files are
small (a station history is a few thousand lines), and a busy station is
spread over many delivered files, so no task receives an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER_LINES = 7
STATION_FILE_SUFFIX = "data.txt"
# Lines that a task sorts when it numbers files.
LINES_PER_TASK = 500_000


def file_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def is_station_file(path: Column, suffix: str = STATION_FILE_SUFFIX) -> Column:
    """True for files whose name ends in ``data.txt``; ``.partial`` uploads are not."""
    return path.endswith(suffix)


def station_of_file(path: Column, suffix: str = STATION_FILE_SUFFIX) -> Column:
    """Station name: the file name minus ``data.txt``, case and Unicode kept."""
    name = file_name(path)
    return F.left(name, F.length(name) - F.lit(len(suffix)))


def number_lines(
    lines: DataFrame,
    file_col: str = "file_path",
    order_cols: Sequence[str] = ("byte_offset",),
    n_lines: int | None = None,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Add ``line_no`` (1-based position in the file) to every line.

    Copies of one physical line (same file and offset) are kept once.  The
    dense rank and the copy test share one window, so the plan has one
    exchange on the file column and one sort.  ``n_lines`` is about how many lines
    there are (default: they are counted).  If the session's shuffle partitions would
    get more than ``lines_per_task`` each, there will be more of them, so a task's
    memory doesn't grow with the table.
    """
    tasks = (lines.count() if n_lines is None else n_lines) // lines_per_task + 1
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        lines = lines.repartition(tasks, file_col)
    w = Window.partitionBy(file_col).orderBy(*order_cols)
    key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    return (
        lines.select(
            "*",
            F.dense_rank().over(w).cast("long").alias("line_no"),
            F.lag(key).over(w).alias("_prev"),
        )
        .where(F.col("_prev").isNull() | (F.col("_prev") != key))
        .drop("_prev")
    )


def number_long_files(lines: DataFrame, block: Column | None = None) -> DataFrame:
    """``number_lines`` for files too large for one task.

    Lines are numbered within each ``block`` of their file (default: the split they were
    read from), and a row per block carries over how many lines the earlier ones hold.
    The lines are read twice.
    """
    rows = lines.withColumn("_block", F.col("byte_offset.split_start") if block is None else block)
    part = F.struct("file_path", "_block").alias("_part")
    numbered = number_lines(rows.withColumn("_part", part), "_part", n_lines=0)
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("file_path", "_block").agg(F.max("line_no").alias("lines"))
    before = blocks.select("file_path", "_block", F.sum("lines").over(earlier).alias("_before")).where("_before IS NOT NULL")
    table = numbered.drop("_part").join(before, ["file_path", "_block"], "left")
    return table.withColumn("line_no", F.col("line_no") + F.coalesce("_before", F.lit(0))).select(*lines.columns, "line_no")


def file_splits(lines: DataFrame, *more: Column) -> DataFrame:
    """One row for each split of the files in ``lines`` (see ``with_line_order``): how many
    lines it has, its first row, and the aggregates ``more``."""
    split = F.col("byte_offset.split_start").alias("split_start")
    return lines.groupBy("file_path", split).agg(F.count("*").alias("lines"), F.min("byte_offset.row_id").alias("first_row"), *more)


def number_split_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """``number_lines`` for lines with their ``file_splits``, without sorting them.

    The rows of a split are numbered without gaps, so a line's place follows from its
    row, the split's first row and the lines of the splits before.
    """
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_row") + 1
    starts = splits.select("file_path", "split_start", before.alias("_before"))
    numbered = lines.withColumn("split_start", F.col("byte_offset.split_start")).join(starts, ["file_path", "split_start"])
    return numbered.select(*lines.columns, (F.col("byte_offset.row_id") + F.col("_before")).alias("line_no"))


def read_station_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read station text files into ``(file_path, byte_offset, value)``.

    Lines end at a line feed only; a carriage return before it is kept.
    """
    text = spark.read.option("lineSep", "\n").text(list(paths))
    return with_line_order(text.select("value", "_metadata"))


def stream_station_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of all station files below ``folder`` as ``value, _metadata``.

    The checkpoint of the stream remembers every file it has read, however old.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    return reader.option("pathGlobFilter", f"*{STATION_FILE_SUFFIX}").text(folder).select("value", "_metadata")


def read_path() -> Column:
    """Path of the file that a row was read from; Spark gives it with escapes such as ``%20``."""
    path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path).alias("file_path")


def with_line_order(text: DataFrame, *more: Column) -> DataFrame:
    """``file_path, byte_offset, value`` and ``more`` of text rows with their ``_metadata``.

    Spark gives no line position, so ``byte_offset`` orders lines by the start of their
    split and, as a split is read in order, by row within it.
    """
    return text.select(
        read_path(),
        F.struct(
            F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("row_id")
        ).alias("byte_offset"),
        "value",
        *more,
    )
