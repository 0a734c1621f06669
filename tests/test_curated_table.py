"""Merging deliveries into a stored table, loading text files, publishing and anomalies."""

import pytest

from pluvio.operators import curation, ingest
from pluvio.plans import station_jobs
from pluvio.sources.curated_table import CuratedTable
from pluvio.sources.station_lines import read_station_text_files
from tests.fixtures import HEADER, STATIONS, file_rows, lines_df

SCHEMA = "city string, year int, mm int, tmax float, tmin float, af float, rain float, sun float, file_path string, line_no long"


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_later_deliveries_extend_the_stored_table(spark, scratch, compact_every):
    table = CuratedTable(spark, f"{scratch}/table", SCHEMA, ("file_path", "line_no"), compact_every)
    assert table.read().count() == 0
    # Made-up stations whose names look like a number and like nothing.
    deliveries = [
        ("2020/01/01", "007", ["   1941   5   12.6     6.1       1    51.3   198.4", "   1941   6   12.6     6.1       1    10.0   198.4"]),
        ("2020/03/01", "007", ["   1941   5   12.6     6.1       1    99.9   198.4"]),
        ("2020/02/01", "007", ["   1941   5   12.6     6.1       1    77.7   198.4"]),
        ("2020/02/01", "", ["   1941   5   12.6     6.1       1     1.5   198.4"]),
    ]
    for day, name, body in deliveries:
        rows = station_jobs.merge_delivery(table, lines_df(spark, file_rows(f"landing/{day}/u/{name}data.txt", HEADER + body)))
    found = {(r.city, r.year, r.mm): round(r.rain, 1) for r in rows.collect()}
    assert found == {("007", 1941, 5): 99.9, ("007", 1941, 6): 10.0, ("", 1941, 5): 1.5}


def test_text_files_load_in_line_order(spark, scratch, tmp_path):
    body = [f"   {1900 + i // 12}   {i % 12 + 1}   12.6     6.1       1    {i}.5   198.4" for i in range(600)]
    (tmp_path / "hilldata.txt").write_bytes("\r\n".join(HEADER + body).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_station_text_files(spark, [str(tmp_path)])
        assert lines.rdd.getNumPartitions() > 3
        rows = ingest.observations(lines, keep_position=True).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.rain for r in rows] == [i + 0.5 for i in range(600)]
    assert {r.city for r in rows} == {"hill"} and rows[0].line_no == 8


def test_report_lines_of_files_with_carriage_returns(spark, scratch):
    lines = lines_df(spark, file_rows("landing/2020/01/01/u/hilldata.txt", HEADER + STATIONS["aberporth"], crlf=True))
    report = station_jobs.station_sql_reports(ingest.observations(lines), f"{scratch}/reports")
    assert report.groupBy("report").count().where("report = 'MaxRain.txt'").first()["count"] == 2


def test_published_records(spark, scratch):
    lines = lines_df(spark, file_rows("landing/a/xdata.txt", ["one", "two"], crlf=True))
    station_jobs.publish_keyed_lines(lines, "weather", sink="parquet", path=f"{scratch}/sent")
    sent = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/sent").select("key", "value", "topic").collect())
    assert sent == [(b"1", b"one", "weather"), (b"2", b"two", "weather")]


def test_month_anomaly(spark):
    rows = [("a", 2000, 5, 10.0), ("a", 2001, 5, 20.0), ("a", 2002, 5, None), ("a", 2000, 6, 7.0), ("b", 2000, 5, None)]
    curated = spark.createDataFrame(rows, "city string, year int, mm int, rain float")
    found = {tuple(r)[:3]: tuple(r)[4:] for r in curation.month_anomaly(curated).collect()}
    assert found == {
        ("a", 2000, 5): (15.0, -5.0), ("a", 2001, 5): (15.0, 5.0), ("a", 2002, 5): (15.0, None),
        ("a", 2000, 6): (7.0, 0.0), ("b", 2000, 5): (None, None),
    }
