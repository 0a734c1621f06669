"""An index of text lines in levelled sorted runs, and the removal of common lines.

The index knows a line by the hash of its key: in how many documents it was found,
and the largest doc_id among them.  Documents come in batches.  A new batch is
merge-anti-joined with the runs, which drops the lines that they already know to
be common, and adds the others as a run of its own.  Runs are bucketed and sorted
by hash, so a new batch meets them without shuffling them.  Whenever a few runs of one level have
gathered, they are merged into one of the next level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.busy_keys import join_by_busy_keys
from pluvio.session import run_folder, stored_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MERGED_AT = 3
BUCKET_LINES = 4_000_000


class LineRuns:
    """Runs of (line, docs, last_doc): a line's hash, its number of documents and their largest id.

    Every run is a bucketed table of the session's catalog.  A line may be in several
    runs; its documents are then added up.  Merged runs stay until their owner drops
    them, for readers that still use them.
    """

    def __init__(self, spark: SparkSession, least_docs: int, buckets: int):
        self.spark, self.least_docs, self.buckets = spark, least_docs, buckets
        self.folder = run_folder(spark, "line_runs")
        self._levels: list[tuple[int, str]] = []  # of each run, oldest first

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = rows.repartition(self.buckets, "line")
        dealt.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        self._levels.append((level, name))

    def _merged(self, names: list[str]) -> DataFrame:
        # From the files: Spark 4.1 takes a union of bucketed tables for bucketed, and groups it wrongly.
        rows = self.spark.read.schema("line long, docs long, last_doc long").parquet(*(f"{self.folder}/{name}" for name in names))
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents: (line, doc_id), once for each document that holds it."""
        own = batch.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        own = own.repartition(self.buckets, "line")
        for _, name in self._levels:
            common = self.spark.table(name).where(F.col("docs") >= self.least_docs)
            # A later document than the run knows still has to be added.
            known = common.select(F.col("line").alias("known"), F.col("last_doc").alias("known_last"))
            own = own.join(known, (F.col("line") == F.col("known")) & (F.col("last_doc") <= F.col("known_last")), "left_anti")
        self._write(own, 0)
        while len(last := self._levels[-MERGED_AT:]) == MERGED_AT and len({level for level, _ in last}) == 1:
            del self._levels[-MERGED_AT:]
            self._write(self._merged([name for _, name in last]), last[0][0] + 1)

    def common(self) -> DataFrame:
        """(line, last_doc) of every line found in ``least_docs`` documents or more."""
        if not self._levels:
            return self.spark.createDataFrame([], "line long, last_doc long")
        return self._merged([name for _, name in self._levels]).where(F.col("docs") >= self.least_docs).drop("docs")


def _line_hashes(text: str, least_chars: int) -> list[int | None]:
    """For each line the hash of its key: trimmed and A-Z lower-cased; none for a short one."""
    from xxhash import xxh64_intdigest

    # As bytes, lower() changes A-Z only.
    keys = [x.strip(WHITE_SPACE) for x in text.encode().lower().split(b"\n")]
    return [xxh64_intdigest(k) - 2**63 if len(k) >= least_chars and len(k.decode()) >= least_chars else None for k in keys]


def hashed_lines(rows: DataFrame, least_chars: int) -> DataFrame:
    """(of_doc, of_text, hashes) for each row of ``rows`` (of_doc, of_text, text)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_line_hashes(t.as_py(), least_chars) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(hashes, pa.list_(pa.int64()))], ["of_doc", "of_text", "hashes"])

    return rows.select("of_doc", "of_text", "text").mapInArrow(each, "of_doc long, of_text long, hashes array<long>")


def _marks(places: Column) -> Column:
    """An array that is true at ``places`` (ascending, from 0) and false before and between them."""

    def one(place: Column, i: Column) -> Column:
        gap = place - F.coalesce(F.get(places, i - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    return F.flatten(F.transform(places, one))


def drop_common_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, batches: int = 4) -> DataFrame:
    """``docs`` (doc_id, text, others) without the lines that many documents share.

    A line is common if its key has ``least_chars`` code points and ``least_docs``
    documents hold it; it stays in the one with the largest doc_id only.  Adds
    ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced.

    A null or empty text is one empty line and comes back as an empty text.  Every
    row is a document of its own; a null doc_id counts as the smallest.  Rows that
    share the largest doc_id all keep the line.  Keys are compared by 64-bit hashes:
    a rare line is taken for a given common one once in 2^64.
    """
    text = F.coalesce("text", F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    keep = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Rows are told apart by their text too, should a doc_id be repeated.
    rows = docs.select(F.struct(*keep).alias("doc"), text.alias("text"), number.alias("of_doc"), F.xxhash64(text).alias("of_text"))

    lines = stored_table(hashed_lines(rows, least_chars), "line_hashes")
    total = lines.agg(F.sum(F.size("hashes"))).first()[0] or 0
    runs = LineRuns(docs.sparkSession, least_docs, 8 + total // BUCKET_LINES)
    for i in range(batches):
        own = lines.where(F.pmod("of_text", F.lit(batches)) == i).select(F.col("of_doc").alias("doc_id"), F.explode(F.array_distinct("hashes")).alias("line"))
        runs.add(own.where("line IS NOT NULL"))

    found = lines.select("of_doc", "of_text", F.posexplode("hashes").alias("place", "line")).where("line IS NOT NULL")
    found = join_by_busy_keys(found, stored_table(runs.common(), "common_lines"), "line").where("of_doc < last_doc")
    dropped = found.groupBy("of_doc", "of_text").agg(F.array_sort(F.collect_set("place")).alias("places"))

    marks = _marks(F.col("places"))
    marked = rows.join(dropped, ["of_doc", "of_text"], "left").select("doc", F.split("text", "\n").alias("lines"), "text", "places", marks.alias("marks"))
    kept = F.array_join(F.filter("lines", lambda x, i: ~F.coalesce(F.get("marks", i), F.lit(False))), "\n")
    new = {"text": F.when(F.col("places").isNull(), F.col("text")).otherwise(kept)}
    return marked.select(
        *(new.get(c, F.col("doc")[c]).alias(c) for c in keep),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
