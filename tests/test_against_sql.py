"""Every query at sf0.01 against its plain-SQL statement run in DuckDB."""

import contextlib
import io

import pytest

from pluvio.operators import station_sql as S, word_sql as WS
from pluvio.plans import folder_jobs as J
from tests.compare import diff, duckdb_rows, spark_rows

CASES = [
    ("station_files_ingest", J.station_files_ingest, S.STATION_FILES_INGEST),
    ("station_files_validate", J.station_files_validate, S.STATION_FILES_VALIDATE),
    ("station_typed_ingest", J.station_typed_ingest, S.STATION_TYPED_INGEST),
    ("station_catalog_table", J.station_catalog_table, S.STATION_CATALOG_TABLE),
    ("station_sql_reports", J.station_sql_reports, S.STATION_SQL_REPORTS),
    ("station_dataframe_summaries", J.station_dataframe_summaries, S.STATION_DATAFRAME_SUMMARIES),
    ("keyed_line_publish", J.keyed_line_publish, S.KEYED_LINE_PUBLISH),
    ("station_observations_upsert", J.station_observations_upsert, S.STATION_OBSERVATIONS_UPSERT),
    ("station_duplicate_conflicts", J.station_duplicate_conflicts, S.STATION_DUPLICATE_CONFLICTS),
    ("roster_station_counts", J.roster_station_counts, S.ROSTER_STATION_COUNTS),
    ("station_year_coverage", J.station_year_coverage, S.STATION_YEAR_COVERAGE),
    ("station_gap_months", J.station_gap_months, S.STATION_GAP_MONTHS),
    ("station_missing_markers", J.station_missing_markers, S.STATION_MISSING_MARKERS),
    ("station_year_typed_summary", J.station_year_typed_summary, S.STATION_YEAR_TYPED_SUMMARY),
    ("station_month_climatology", J.station_month_climatology, S.STATION_MONTH_CLIMATOLOGY),
    ("station_wettest_months_top", J.station_wettest_months_top, S.STATION_WETTEST_MONTHS_TOP),
    ("stream_station_ingest", J.stream_station_ingest, S.STREAM_STATION_INGEST),
    ("stream_observations_upsert", J.stream_observations_upsert, S.STREAM_OBSERVATIONS_UPSERT),
    ("stream_station_reports", J.stream_station_reports, S.STREAM_STATION_REPORTS),
    ("station_rank_by_count", J.station_rank_by_count, S.STATION_RANK_BY_COUNT),
    ("station_year_extremes", J.station_year_extremes, S.STATION_YEAR_EXTREMES),
    ("station_rank_by_rain", J.station_rank_by_rain, S.STATION_RANK_BY_RAIN),
    ("station_year_min_rain", J.station_year_min_rain, S.STATION_YEAR_MIN_RAIN),
    ("station_latest_year_min_rain", J.station_latest_year_min_rain, S.STATION_LATEST_YEAR_MIN_RAIN),
    ("month_avg_rain_sorted", J.month_avg_rain_sorted, S.MONTH_AVG_RAIN_SORTED),
    ("observations_with_count", J.observations_with_count, S.OBSERVATIONS_WITH_COUNT),
    ("station_min_rain", J.station_min_rain, S.STATION_MIN_RAIN),
    ("month_avg_rain_by_year", J.month_avg_rain_by_year, S.MONTH_AVG_RAIN_BY_YEAR),
    ("station_year_rain_rank", J.station_year_rain_rank, S.STATION_YEAR_RAIN_RANK),
    ("station_running_totals", J.station_running_totals, S.STATION_RUNNING_TOTALS),
    ("station_publish_resume", J.station_publish_resume, S.STATION_PUBLISH_RESUME),
    ("station_log_load", J.station_log_load, S.STATION_LOG_LOAD),
    ("stream_observations_once", J.stream_observations_once, S.STREAM_OBSERVATIONS_ONCE),
    ("station_warming_trend", J.station_warming_trend, S.STATION_WARMING_TREND),
    ("region_month_rain", J.region_month_rain, S.REGION_MONTH_RAIN),
    ("station_files_compact", J.station_files_compact, S.STATION_FILES_COMPACT),
    ("word_count", J.word_count, WS.WORD_COUNT),
    ("socket_word_count_stream", J.socket_word_count_stream, WS.SOCKET_WORD_COUNT_STREAM),
    ("stream_tumbling_word_count", J.stream_tumbling_word_count, WS.STREAM_TUMBLING_WORD_COUNT),
    ("stream_word_surges", J.stream_word_surges, WS.STREAM_WORD_SURGES),
    ("top_words", J.top_words, WS.TOP_WORDS),
    ("top_words_per_minute", J.top_words_per_minute, WS.TOP_WORDS_PER_MINUTE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, job, sql):
    with contextlib.redirect_stdout(io.StringIO()):
        got = spark_rows(job(spark, sf001))
    want = duckdb_rows(sql, sf001)
    assert diff(got, want, ordered=(name == "month_avg_rain_sorted")) is None


def test_sliding_window_matches_sql_by_digest(spark, sf001):
    out = J.stream_sliding_word_count(spark, sf001)
    out.createOrReplaceTempView("sliding_out")
    got = spark.sql(
        "SELECT count(*) AS n, sum(count) AS c, sum((unix_seconds(window_start) % 100003) * count) AS s, "
        "sum(length(word) * count) AS l, min(unix_seconds(window_end) - unix_seconds(window_start)) AS lo, "
        "max(unix_seconds(window_end) - unix_seconds(window_start)) AS hi FROM sliding_out"
    ).first()
    want = duckdb_rows(
        "SELECT count(*) AS n, sum(count) AS c, sum((epoch(window_start)::BIGINT % 100003) * count) AS s, "
        "sum(length(word) * count) AS l FROM (" + WS.STREAM_SLIDING_WORD_COUNT + ")",
        sf001,
    ).iloc[0]
    assert (got.n, got.c, got.s, got.l) == (int(want.n), int(want.c), int(want.s), int(want.l))
    assert got.lo == got.hi == 600


def test_approx_top_words_bounds(spark, sf001):
    got = {r.word: r.est_count for r in J.approx_top_words(spark, sf001).collect()}
    exact = duckdb_rows(WS.WORD_COUNT, sf001)
    n = int(exact["count"].sum())
    counts = dict(zip(exact.word, exact["count"]))
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * n


def test_approx_distinct_per_minute_within_five_percent(spark, sf001):
    got = {r.batch_start: r.distinct_words for r in J.approx_distinct_words_per_minute(spark, sf001).collect()}
    exact = duckdb_rows(
        "WITH " + WS.WORDS + ", b AS (SELECT make_timestamp(CAST(floor(epoch_us(\"timestamp\") / 60000000) AS BIGINT) * 60000000) AS s, word FROM w) "
        "SELECT s, count(DISTINCT word) AS d FROM b GROUP BY s",
        sf001,
    )
    want = {s.to_pydatetime(): d for s, d in zip(exact.s, exact.d)}
    assert set(got) == set(want)
    for s, d in want.items():
        assert abs(got[s] - d) <= 0.05 * d
