"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import stored_table

# Keys that are looked up by broadcast, and how many a task follows to find them.
BUSY_KEYS = 10_000
FOLLOWED_KEYS = 100_000


def join_by_busy_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each ``key`` once, where they match.

    A frequent-items sketch finds the commonest keys of ``rows``, ten thousand at
    most.  Their part of ``table`` is broadcast, so that their rows stay where they
    are; all other rows, of which no key has many, are joined by a shuffle.  Both
    inputs are read more than once, so they should be stored tables.
    """
    top = F.expr(f"approx_top_k({key}, {BUSY_KEYS}, {FOLLOWED_KEYS})")
    busy = stored_table(rows.select(key).agg(top.alias("top")).select(F.explode("top.item").alias(key)), "busy_keys")
    near = rows.join(F.broadcast(table.join(F.broadcast(busy), key, "left_semi")), key)
    rest = rows.join(F.broadcast(busy), key, "left_anti").join(table, key)
    return near.unionByName(rest)
