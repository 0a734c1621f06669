"""Binary shards of token ids: Simple-8b coded files in ascending document order.

A shard file is a sequence of segments, each a fixed header of eight unsigned
64-bit counts followed by its arrays: document ids, ids per document, first word
of each block, words, and the places and values of escaped ids (see
``simple8b``).  Readers take whole segments, or single blocks by their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.shared_files import new_file, open_file
from pluvio.llm.simple8b import Coded, decode, encode
from pluvio.llm.token_ids import TEXTS_TOGETHER, tokenizer
from pluvio.session import run_folder, stored_table

MAGIC = 0x31_53_44_49_42_38_53  # "S8BIDS1"
SEGMENT_IDS = 1_000_000


def _write_segment(out, doc_ids: list[int], ids: list[bytes]) -> None:
    coded = encode(np.frombuffer(b"".join(ids), "<u4"))
    lengths = np.array([len(x) // 4 for x in ids], "<u8")
    arrays = [np.array(doc_ids, "<i8"), lengths, coded.block_offsets, coded.words, coded.escape_at, coded.escape_ids]
    out.write(np.array([MAGIC, coded.n_ids, *map(len, arrays)], "<u8").tobytes())
    for a in arrays:
        out.write(a.astype("<i8" if a.dtype.kind == "i" else "<u8").tobytes())


def _read_segments(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, ids per document, and all ids, segment by segment."""
    while header := file.read(64):
        magic, n_ids, *sizes = (int(x) for x in np.frombuffer(header, "<u8"))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        docs, lengths, offsets, words, at, values = (np.frombuffer(file.read(8 * n), "<u8") for n in sizes)
        ids = decode(Coded(n_ids, words, offsets.astype(np.int64), at.astype(np.int64), values))
        yield docs.astype(np.int64), lengths.astype(np.int64), ids


def write_token_shards(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write shards in ascending doc_id order.

    Returns the shards' table: shard, path, n_ids, start (ids in all shards
    before).  Every document ends with ``end_id``; a null or empty text is that id
    alone.  A null doc_id comes first and is stored as the smallest integer.
    Rows with equal doc_id are separate documents, neighbours in any order.
    """
    folder = run_folder(docs.sparkSession, "token_shards") + "/files"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, path = 0, None
        with new_file(folder, "shard.ids") as (out, path):
            doc_ids: list[int] = []
            ids: list[bytes] = []
            held = 0
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_TOGETHER):
                    part = batch.slice(at, TEXTS_TOGETHER)
                    for d, x in zip(part.column(0).to_pylist(), tokenizer(tokenizer_path).encode(part.column(1).to_pylist())):
                        doc_ids.append(d)
                        ids.append(x + end)
                        held += len(x) // 4 + 1
                        if held >= SEGMENT_IDS:
                            _write_segment(out, doc_ids, ids)
                            total, held, doc_ids, ids = total + held, 0, [], []
            if ids:
                _write_segment(out, doc_ids, ids)
                total += held
        if total:
            shard = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_ids": [total]})

    smallest = F.lit(-(2**63)).cast("long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored_table(ordered.mapInArrow(write, "shard long, path string, n_ids long"), "token_shards")
    # One row per file: small enough to be numbered in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Documents of the shards: doc_id, start (ids of all documents before), n_tokens,
    ids (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with open_file(row["path"]) as file:
                    for docs, lengths, ids in _read_segments(file):
                        ends = np.cumsum(lengths)
                        data = ids.astype("<u4").tobytes()
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": docs,
                                "start": start + ends - lengths,
                                "n_tokens": lengths,
                                "ids": [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())],
                            }
                        )
                        start += len(ids)

    # One task per file, whatever the size of this list.
    spread = shards.select("path", "start").repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
