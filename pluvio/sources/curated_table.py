"""A stored table with one row per key that later deliveries and micro-batches extend.

A merge only appends its own rows as ``change=<id>``; reading picks the latest
row of each key.  Every ``compact_every`` merges the whole table is written anew as
``base=<id>``, and readers start from the newest one, so a merge costs what it
brings and a read stays bounded.  Older folders stay for readers that still use
them and can be expired by the table's owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pluvio.operators.curation import KEY, latest_per_key
from pluvio.streaming.runner import committed_children

COMPACT_EVERY = 20


class CuratedTable:
    """The table at ``path`` with ``schema``; the row with the greatest ``order`` wins its ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | T.StructType,
        order: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        key: Sequence[str] = KEY,
    ):
        self.spark, self.path, self.compact_every = spark, path.rstrip("/"), compact_every
        self.order, self.key = tuple(order), tuple(key)
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def _folders(self, until: float) -> tuple[list[int], list[int]]:
        """The newest base (or none) and the changes after it, up to merge ``until``."""
        base = [i for i in committed_children(self.spark, self.path, "base=") if i <= until][-1:]
        changes = committed_children(self.spark, self.path, "change=")
        return base, [i for i in changes if i <= until and (not base or i > base[0])]

    def read(self, until: float = float("inf")) -> DataFrame:
        """The table after all merges, or after merge ``until``."""
        base, changes = self._folders(until)
        paths = [f"{self.path}/base={i}" for i in base] + [f"{self.path}/change={i}" for i in changes]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # Each folder is named itself, so its number doesn't become a column.
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        # A single folder has each key once already.
        return latest_per_key(rows, self.order, self.key).select(*self.schema.names) if len(paths) > 1 else rows

    def merge(self, updates: DataFrame, merge_id: int | None = None) -> None:
        """Add ``updates``: new keys, and later rows of known ones.

        Merging the same ``merge_id`` again replaces its first attempt.
        """
        if merge_id is None:
            merge_id = max([-1, *committed_children(self.spark, self.path, "change=")]) + 1
        rows = latest_per_key(updates, self.order, self.key).select(*self.schema.names)
        rows.write.mode("overwrite").parquet(f"{self.path}/change={merge_id}")
        if len(self._folders(merge_id)[1]) >= self.compact_every:
            self.read(merge_id).write.mode("overwrite").parquet(f"{self.path}/base={merge_id}")
