"""All deliveries of a station merged into one text file that loads like them together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators import curation, ingest
from pluvio.session import stored_table
from pluvio.sources.station_lines import HEADER_LINES, STATION_FILE_SUFFIX, is_station_file, number_lines, station_of_file


def compacted_lines(lines: DataFrame) -> DataFrame:
    """``city, line_no, value``: the lines of one file for each station with usable months.

    The header comes from the latest file that has a whole one; then each station-month
    follows in order of time, as its winning delivery wrote it.
    """
    files = lines.where(is_station_file(F.col("file_path")))
    numbered = stored_table(number_lines(files).select("file_path", "line_no", "value", station_of_file(F.col("file_path")).alias("city")), "numbered_lines")
    winners = curation.curated_observations(ingest.typed_observations(lines, keep_position=True))
    order = F.row_number().over(Window.partitionBy("city").orderBy("year", "mm")) + HEADER_LINES
    winners = stored_table(winners.select("city", "file_path", "line_no", order.cast("long").alias("place")), "winning_lines")
    body = numbered.drop("city").join(winners, ["file_path", "line_no"]).select("city", F.col("place").alias("line_no"), "value")

    whole = numbered.where(F.col("line_no") == HEADER_LINES).groupBy("city").agg(F.max("file_path").alias("file_path"))
    whole = whole.join(winners.select("city").distinct(), "city", "left_semi").select("file_path")
    header = numbered.where(F.col("line_no") <= HEADER_LINES).join(whole, "file_path", "left_semi").select("city", "line_no", "value")
    return header.unionByName(body)


def write_station_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``lines`` (city, line_no, value) as ``<city>data.txt`` files in ``folder``.

    Returns ``city, lines``.  A station's lines pass one task: one for each month on record.
    """
    store, root = fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))
        city, out, written = None, None, []
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None or own != city:
                    if out:
                        out.close()
                    city, out = own, store.open_output_stream(f"{root}/{own}{STATION_FILE_SUFFIX}")
                    written.append([city, 0])
                out.write(f"{value}\n".encode())
                written[-1][1] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*written)], ["city", "lines"])

    ordered = lines.repartition("city").sortWithinPartitions("city", "line_no")
    return stored_table(ordered.select("city", "value").mapInArrow(write, "city string, lines long"), "written_files")
