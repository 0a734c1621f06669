"""Word splitting, counts, windows and the frequent-word sketch."""

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators import sketches

SPLITS = [
    ("a b a", ["a", "b", "a"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a b  \r", ["a b", "", "\r"]),
]


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty pieces dropped; "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines(spark, items):
    return spark.createDataFrame(items, "value string, timestamp timestamp")


T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def test_frequent_words_with_more_words_than_the_sketches_hold(spark):
    # Made-up stream: every third word is one of 20, the others are all different.
    n = 900_000
    word = F.when(F.col("id") % 3 == 0, F.concat(F.lit("often"), F.col("id") % 20)).otherwise(F.concat(F.lit("once"), F.col("id")))
    got = {r.word: r.est_count for r in sketches.frequent_words(spark.range(n).select(word.alias("word")), 0.01, 0.001).collect()}
    assert sorted(got) == sorted(f"often{i}" for i in range(20))
    assert all(abs(count - n / 60) <= 0.001 * n for count in got.values())
