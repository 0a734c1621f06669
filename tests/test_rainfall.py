"""Dry spells, estimates from neighbours, and record alerts, on small invented rows."""

import datetime as dt

import pytest

from pluvio.operators import rainfall

RAIN = "city string, month long, mm int, rain double"


def test_dry_spells_end_at_normal_and_missing_months(spark):
    dry, wet = 1990 * 12, 1991 * 12
    # Months 11, 12 and 1 to 4 are drier than in the other year, but March is missing.
    first = [("a", dry + m, m % 12 + 1, None if m == 14 else 10.0) for m in range(10, 16)]
    other = [("a", wet + 12 + m, m % 12 + 1, 30.0) for m in range(10, 16)]
    got = rainfall.dry_spells(spark.createDataFrame(first + other, RAIN)).collect()
    assert [tuple(r) for r in got] == [("a", 1990, 11, 1991, 2, 4, 40.0)]


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    places = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 0.0, 170.0), ("f", 0.0, 179.9)]
    found = rainfall.neighbours(spark.createDataFrame(places, "station string, lat double, lon double"))
    km = {(r.city, r.neighbour): r.km for r in found.collect()}
    assert set(km) == {(x, y) for x, y in ["ab", "ba", "cd", "dc", "af", "fa", "bf", "fb"]}
    assert km["a", "b"] == pytest.approx(22.239, abs=1e-3) and km["a", "f"] == 0


def test_infill_weighs_near_stations_more(spark):
    roster = spark.createDataFrame([("a", 50.0, 0.0), ("b", 50.1, 0.0), ("c", 49.8, 0.0)], "station string, lat double, lon double")
    rain = [("a", 24000, 1, 5.0), ("a", 24001, 2, None), ("a", 24004, 5, 5.0), ("b", 24001, 2, 10.0), ("c", 24001, 2, 20.0), ("b", 24002, 3, 7.0), ("x", 24001, 2, 99.0)]
    got = {(r.city, r.year, r.mm): (r.neighbours, r.est_rain) for r in rainfall.infill(spark.createDataFrame(rain, RAIN), roster).collect()}
    assert set(got) == {("a", 2000, 2), ("a", 2000, 3), ("a", 2000, 4)}
    assert got["a", 2000, 2] == (2, pytest.approx(12.0))
    assert got["a", 2000, 3] == (1, 7.0) and got["a", 2000, 4] == (0, None)
