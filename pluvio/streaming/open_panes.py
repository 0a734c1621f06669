"""Stream jobs over text lines that keep only the counts of unfinished time.

A job's clock is the newest time it has seen, less a delay for late lines.  What
lies before the clock is finished: it is written once and leaves the state.  State,
results and clock are written for every micro-batch, under its number and in this
order, so a restart goes on from the last complete one and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pluvio.functions.time_buckets import bucket_seconds
from pluvio.operators import surges as S
from pluvio.operators import words as W
from pluvio.streaming.runner import committed_children
from pluvio.streaming.word_stream import print_batch_lines

# Seconds that lines may come after newer ones and still count in unfinished time.
DELAY = 1800
_NEVER = -(2**62)


class OpenPanes:
    """Counts of words per pane (``seconds`` long), as far as a job at ``path`` still needs them.

    ``kept`` is how many seconds before the clock are needed.
    """

    SCHEMA = "pane long, word string, count long"

    def __init__(self, spark: SparkSession, path: str, seconds: int, delay: int, kept: int = 0):
        if delay % seconds:
            raise ValueError("delay must be a multiple of the panes' length")
        self.spark, self.path = spark, path.rstrip("/")
        self.seconds, self.delay, self.kept = seconds, delay, kept

    def latest(self) -> int:
        """Number of the last complete micro-batch, -1 before the first."""
        return max([-1, *committed_children(self.spark, f"{self.path}/clock", "micro_batch=")])

    def clock(self, micro_batch: int) -> int:
        """The second before which all was finished after ``micro_batch``."""
        if micro_batch < 0:
            return _NEVER
        return self.spark.read.schema("finished long").parquet(f"{self.path}/clock/micro_batch={micro_batch}").first()[0]

    def _stored(self, micro_batch: int) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/open/micro_batch={micro_batch}")

    def read(self, micro_batch: int) -> DataFrame:
        """The panes that are still needed after ``micro_batch``."""
        if micro_batch < 0:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self._stored(micro_batch).where(F.col("pane") + self.seconds > self.clock(micro_batch) - self.kept)

    def add(self, new: DataFrame, micro_batch: int) -> tuple[DataFrame, int]:
        """Take in the pane counts of a micro-batch; returns all panes and the new clock."""
        panes = self.read(micro_batch - 1).unionByName(new.select("pane", "word", "count"))
        panes.groupBy("pane", "word").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(f"{self.path}/open/micro_batch={micro_batch}")
        panes = self._stored(micro_batch)
        newest = panes.agg(F.max("pane")).first()[0]
        before = self.clock(micro_batch - 1)
        return panes, before if newest is None else max(before, newest + self.seconds - self.delay)

    def close(self, micro_batch: int, clock: int) -> None:
        """Complete ``micro_batch``, once its results are written."""
        row = self.spark.range(1).select(F.lit(clock).cast("long").alias("finished"))
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/clock/micro_batch={micro_batch}")


def finished_minutes_stream(
    lines: DataFrame, path: str, checkpoint: str, seconds: int = W.BATCH_SECONDS, delay: int = DELAY, echo: bool = True
) -> DataStreamWriter:
    """Print and store the word counts of each minute once, when it is finished.

    A minute is finished when a line has come that is ``delay`` seconds newer.  Lines
    of a finished minute are set aside under ``late`` and count nowhere.  Minutes
    still open when the stream stops wait for its next run.  If a run breaks off
    while it prints, the next one prints these minutes again from the start.
    """
    panes = OpenPanes(lines.sparkSession, path, seconds, delay)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"micro_batch={batch_id}"
        minute = bucket_seconds(F.col("timestamp"), seconds)
        late = minute + seconds <= panes.clock(batch_id - 1)
        batch.where(late).write.mode("overwrite").parquet(f"{panes.path}/late/{own}")
        counted, clock = panes.add(W.pane_word_count(batch.where(~late), seconds, seconds), batch_id)
        done = counted.where(F.col("pane") + seconds <= clock).select(F.timestamp_seconds("pane").alias("batch_start"), "word", "count")
        done.write.mode("overwrite").parquet(f"{panes.path}/finished/{own}")
        if echo:
            print_batch_lines(panes.spark.read.schema(done.schema).parquet(f"{panes.path}/finished/{own}"))
        panes.close(batch_id, clock)

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _results(panes: OpenPanes, name: str, schema: str) -> DataFrame:
    """What all complete micro-batches wrote under ``name``."""
    rows = panes.spark.read.schema(f"{schema}, micro_batch long").parquet(f"{panes.path}/{name}")
    return rows.where(F.col("micro_batch") <= panes.latest()).drop("micro_batch")


def read_finished_minutes(spark: SparkSession, path: str) -> DataFrame:
    """``batch_start, word, count`` of all finished minutes."""
    return _results(OpenPanes(spark, path, 1, 0), "finished", "batch_start timestamp, word string, count long")


def read_late_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value, timestamp`` of the lines that came after their minute was finished."""
    return _results(OpenPanes(spark, path, 1, 0), "late", "value string, timestamp timestamp")


class SurgeJob:
    """Words that suddenly become frequent, kept up to date at ``path``.

    The state holds the panes of the last two windows before the clock, however long
    the stream runs.  A micro-batch adds its panes and looks at the windows that have
    been finished since the one before.  Words of lines that come after that are noted,
    and found anew from the stored counts of all micro-batches when the surges are read.
    """

    PIECES = "word string, first long, last long, peak long"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = W.SLIDING_LENGTH,
        slide: int = W.SLIDING_SLIDE,
        min_count: int = S.MIN_COUNT,
        factor: float = S.FACTOR,
        delay: int = DELAY,
    ):
        self.panes = OpenPanes(spark, path, slide, delay, kept=2 * length)
        self.rule = (length, slide, min_count, factor)

    def stream(self, lines: DataFrame, checkpoint: str) -> DataStreamWriter:
        panes, (length, slide, *_) = self.panes, self.rule

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            own = f"micro_batch={batch_id}"
            W.pane_word_count(batch, length, slide).write.mode("overwrite").parquet(f"{panes.path}/counts/{own}")
            new = panes.spark.read.schema(panes.SCHEMA).parquet(f"{panes.path}/counts/{own}")
            before = panes.clock(batch_id - 1)
            new.where(F.col("pane") + slide <= before).select("word").distinct().write.mode("overwrite").parquet(f"{panes.path}/late/{own}")
            counted, clock = panes.add(new, batch_id)
            pieces = S.surges(counted, *self.rule, since=before - length + slide, until=clock - length)
            pieces.write.mode("overwrite").parquet(f"{panes.path}/surges/{own}")
            panes.close(batch_id, clock)

        return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)

    def read(self) -> DataFrame:
        """``word, first_start, last_start, peak`` of all surges so far, those in unfinished windows included."""
        panes, (length, slide, *_) = self.panes, self.rule
        last = panes.latest()
        since = panes.clock(last) - length + slide
        found = S.surges(panes.read(last), *self.rule, since=since)
        if last >= 0:
            late = _results(panes, "late", "word string").distinct()
            anew = _results(panes, "counts", panes.SCHEMA).join(late, "word", "left_semi")
            anew = anew.groupBy("pane", "word").agg(F.sum("count").alias("count"))
            found = S.join_pieces(found.unionByName(_results(panes, "surges", self.PIECES)).join(late, "word", "left_anti"), slide)
            found = found.unionByName(S.surges(anew, *self.rule))
        return found.select("word", F.timestamp_seconds("first").alias("first_start"), F.timestamp_seconds("last").alias("last_start"), "peak")
