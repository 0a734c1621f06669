"""Pack tokenised documents into sequences of a fixed length with few gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.packing_plan import Configuration, packing_plan
from pluvio.llm.token_ids import TEXTS_TOGETHER, tokenizer

# Items of one length that are numbered together in one task.
RANKED_TOGETHER = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), cut into pieces of ``capacity`` ids.

    Returns doc_id, piece (from 0), start, length and ids (little-endian unsigned
    32-bit integers).  Every document ends with ``end_id``; a null or empty text is
    that id alone.  Only documents longer than ``capacity`` are cut.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer(tokenizer_path).encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        for column, value in zip(out.values(), (doc_id, piece, start, len(own) // 4, own)):
                            column.append(value)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class _Seats:
    """Where the k-th item of a length goes, for every length of a plan."""

    def __init__(self, plan: dict[Configuration, int]):
        rows, taken, first_sequence = [], {}, 0
        for items, sequences in plan.items():
            offset = 0
            for length, each in items:
                rank = taken.get(length, 0)
                rows.append((length, rank, each, first_sequence, offset))
                taken[length] = rank + each * sequences
                offset += length * each
            first_sequence += sequences
        self._rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._keys = self._key(self._rows[:, 0], self._rows[:, 1])

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 44 | rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each item."""
        _, first, each, sequence, offset = self._rows[np.searchsorted(self._keys, self._key(length, rank), side="right") - 1].T
        turn, slot = np.divmod(rank - first, each)
        return sequence + turn, offset + slot * length


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, which have a ``length`` from 1 to ``capacity``.

    ``items`` is read three times, so it should be a stored table.  The plan is
    made from the numbers of items per length, at most ``capacity`` of them.  Items
    are then numbered within their length; those of a common length in parts, so
    that no length gathers in one task.
    """
    histogram = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    seats = _Seats(packing_plan(histogram, capacity))
    parts = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER

    keep = [c for c in items.columns if c not in ("sequence_id", "offset")]
    order = F.xxhash64(*keep)
    rows = items.select(F.struct(*keep).alias("item"), F.col("length").cast("long").alias("length"), F.pmod(order, F.lit(parts)).alias("part"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "part").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("item"))
    ranked = rows.withColumn("number", number).join(starts, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = seats.of(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.column(0).flatten(), pa.array(sequence), pa.array(offset)], [*keep, "sequence_id", "offset"])

    schema = T.StructType([*items.select(*keep).schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select("item", "length", F.col("first") + F.col("number") - 1).mapInArrow(place, schema)
