"""Curated station-months, markers and keyed records on small invented files with known answers."""

import pytest

from pluvio.operators import curation, ingest
from pluvio.plans import station_jobs
from tests.fixtures import file_rows, lines_df, station_file_rows


@pytest.fixture(scope="module")
def curated(spark):
    return station_jobs.curated_station_months(lines_df(spark, station_file_rows())).cache()


def rows(df, *cols):
    """The rows in order, with floats as they are written in the files."""
    return sorted(tuple(round(r[c], 2) if isinstance(r[c], float) else r[c] for c in cols or df.columns) for r in df.collect())


def test_conflicts_need_differing_values(spark):
    # Made-up second delivery: one month revised, one repeated unchanged.
    again = {"bradford": ["   1941   5   12.2     4.9       3    44.9   140.0", "   1941  10   12.5     6.6       0     9.9    80.7"]}
    lines = lines_df(spark, station_file_rows() + station_file_rows(again, day="2021/01/01"))
    got = rows(curation.duplicate_conflicts(ingest.typed_observations(lines)), "city", "year", "mm", "n_rows", "n_versions")
    assert got == [("bradford", 1941, 5, 2, 2)]


def test_year_coverage(spark, curated):
    full = {"lerwick": [f"   1950  {m:2}    7.0     2.0       1    10.0    20.0" for m in range(1, 13)]}
    whole = station_jobs.curated_station_months(lines_df(spark, station_file_rows(full)))
    assert rows(curation.year_coverage(whole), "city", "year", "months", "complete") == [("lerwick", 1950, 12, True)]
    got = rows(curation.year_coverage(curated), "city", "year", "months", "complete")
    assert got == [
        ("aberporth", 1941, 2, False),
        ("aberporth", 1942, 3, False),
        ("armagh", 1941, 1, False),
        ("armagh", 1942, 2, False),
        ("bradford", 1941, 2, False),
        ("bradford", 1943, 1, False),
        ("cambridge", 1942, 1, False),
    ]


def test_gap_months_count_from_first_to_last_month(curated):
    assert rows(curation.gap_months(curated)) == [
        ("aberporth", 1941, 1, 1942, 12, 24, 5, 19),
        ("armagh", 1941, 5, 1942, 11, 19, 3, 16),
        ("bradford", 1941, 5, 1943, 5, 25, 3, 22),
        ("cambridge", 1942, 7, 1942, 7, 1, 1, 0),
    ]


def test_month_climatology(curated):
    got = [r for r in rows(curation.month_climatology(curated), "city", "mm", "years", "avg_rain") if r[1] == 5]
    assert got == [("aberporth", 5, 2, 85.9), ("armagh", 5, 2, 60.25), ("bradford", 5, 2, 52.75)]


def test_year_typed_summary(curated):
    got = [r for r in rows(curation.year_typed_summary(curated)) if r[0] == "aberporth"]
    # city, year, months, max_tmax, min_tmin, frost_days, total_rain, total_sun, min_sun
    assert got == [("aberporth", 1941, 2, 12.6, 0.0, 1.0, 126.0, 198.4, 0.0), ("aberporth", 1942, 3, 17.0, -0.4, 6.0, 229.0, 354.7, 45.2)]


def test_wettest_months_ties_go_to_the_earlier_month(spark, curated):
    got = [r for r in rows(curation.wettest_months_top(curated, 2)) if r[0] == "aberporth"]
    assert got == [("aberporth", 1, 1942, 5, 120.5), ("aberporth", 2, 1942, 12, 88.0)]
    even = {"lerwick": [f"   {y}   {m}    7.0     2.0       1    10.0    20.0" for y, m in ((1951, 1), (1950, 3), (1950, 2))]}
    tied = station_jobs.curated_station_months(lines_df(spark, station_file_rows(even)))
    assert rows(curation.wettest_months_top(tied, 2), "rank", "year", "mm") == [(1, 1950, 2), (2, 1950, 3)]


def test_keyed_records_number_each_file(spark):
    lines = lines_df(spark, file_rows("a.txt", ["x", "", "z"]) + file_rows("b.txt", ["y"]))
    got = sorted((r.key, r.value) for r in station_jobs.keyed_records(lines).select("key", "value").collect())
    assert got == [("1", "x"), ("1", "y"), ("2", ""), ("3", "z")]
