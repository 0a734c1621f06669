"""Station queries on a small invented delivery with known answers."""

import pytest
from pyspark.sql import functions as F

from pluvio.operators import ingest
from pluvio.sources.curated_table import CuratedTable
from pluvio.plans import station_jobs
from tests.fixtures import lines_df, station_file_rows


@pytest.fixture(scope="module")
def obs(spark):
    return ingest.observations(lines_df(spark, station_file_rows())).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_typed_observations(spark, obs):
    typed = ingest.typed_observations(lines_df(spark, station_file_rows()))
    got = {(r.city, r.yyyy, r.mm): r for r in typed.collect()}
    assert got[("aberporth", "1942", 5)].sun == pytest.approx(210.0)
    assert got[("aberporth", "1941", 1)].tmax == 0.0
    assert typed.schema["mm"].dataType.simpleString() == "int"
    assert {f.dataType.simpleString() for f in typed.schema if f.name in ("tmax", "tmin", "af", "rain", "sun")} == {"float"}


def test_catalog_table_round_trip(spark, obs):
    back = station_jobs.write_catalog_table(obs, "stn_table_test")
    again = station_jobs.write_catalog_table(obs, "stn_table_test")
    assert sorted(again.collect()) == sorted(obs.collect())
    assert back.columns == obs.columns
    assert spark.sql("SELECT city, count(*) AS n FROM stn_table_test GROUP BY city").count() == 4


def test_catalog_table_replaces_the_stations_of_a_delivery_only(spark, obs):
    nameless = obs.where("city = 'armagh'").withColumn("city", F.lit(""))
    station_jobs.write_catalog_table(obs.unionByName(nameless), "stn_table_parts")
    assert station_jobs.read_catalog_table(spark, "stn_table_parts").where("city = ''").count() == 3
    revised = obs.where("city = 'armagh'").limit(1).withColumn("rain", F.lit(1.5).cast("float"))
    got = station_jobs.replace_catalog_stations(revised.unionByName(nameless.limit(2)), "stn_table_parts")
    want = obs.where("city <> 'armagh'").collect() + revised.collect() + nameless.limit(2).collect()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))


def test_station_list_and_union(spark, obs):
    lines = lines_df(spark, station_file_rows())
    some = ingest.observations(lines, stations=["armagh", "cambridge"])
    assert sorted({r.city for r in some.collect()}) == ["armagh", "cambridge"]
    rest = ingest.observations(lines, stations=["aberporth", "bradford"])
    both = ingest.union_observations(some, rest)
    assert sorted(both.collect()) == sorted(obs.collect())


def test_merging_deliveries_one_by_one_equals_all_at_once(spark, scratch):
    # Made-up deliveries: a later file revises 1942-05 and adds a new month.
    first = station_file_rows(day="2020/01/01")
    later = station_file_rows(
        {"aberporth": ["   1942   5   14.1     7.7       0   130.0   210.0", "   1943   1    5.0     1.0       9    80.0    40.0"]},
        day="2021/06/01",
    )
    whole = station_jobs.curated_station_months(lines_df(spark, first + later))
    table = CuratedTable(spark, f"{scratch}/table", whole.schema, ("file_path", "line_no"))
    step1 = station_jobs.merge_delivery(table, lines_df(spark, first))
    step2 = station_jobs.merge_delivery(table, lines_df(spark, later))
    assert sorted(step2.collect()) == sorted(whole.collect())
    may42 = [r for r in step2.collect() if (r.city, r.year, r.mm) == ("aberporth", 1942, 5)]
    assert may42[0].rain == 130.0 and may42[0].file_path.startswith("landing/2021")
    assert step2.count() == step1.count() + 1
