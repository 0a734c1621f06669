"""Order over all rows by ranges, against windows in one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pluvio.operators import ranges


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    # One value holds a third of the rows, and some are null.
    values = [7] * 100 + [rng.choice([None, *range(40)]) for _ in range(200)]
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int").repartition(6)


@pytest.mark.parametrize("descending", [True, False])
def test_dense_ranks_equal_the_window_form(spark, rows, descending):
    order = F.desc("v") if descending else F.asc("v")
    want = rows.select("id", "v", F.dense_rank().over(Window.orderBy(order)).alias("rank"))
    got = ranges.dense_rank_by_range(rows, "v", descending=descending)
    assert got.schema["rank"].dataType == want.schema["rank"].dataType
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert ranges.dense_rank_by_range(rows.limit(0), "v").count() == 0


@pytest.fixture
def many_ranges(spark):
    """Small ranges that Spark doesn't join to larger ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("common", [3, None])
def test_ties_go_on_over_range_borders(spark, many_ranges, common):
    value = F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(F.lit(common)).cast("int")
    rows = spark.range(1, 500).select("id", value.alias("v"))
    assert ranges._dealt(rows, [F.col("v")]).select(ranges._RANGE).distinct().count() > 4
    want = rows.select("id", "v", F.dense_rank().over(Window.orderBy("v")).alias("rank"))
    assert sorted(map(tuple, ranges.dense_rank_by_range(rows, "v", descending=False).collect())) == sorted(map(tuple, want.collect()))


def test_running_sums_equal_the_window_form(rows, many_ranges):
    got = ranges.running_sum_by_range(rows, [F.col("id")], F.col("id") * 2, "before")
    assert {r.id: r.before for r in got.collect()} == {i: i * (i - 1) for i in range(300)}
