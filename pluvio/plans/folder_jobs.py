"""Every job as a function of ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet`` (``station_lines``,
``station_messages``, ``text_lines``, ``station_roster``).  Batch jobs return
their result DataFrame; stream jobs replay the stored table as a stream,
run to completion with a fresh checkpoint under the session's work folder,
and return their output read back.  Jobs that write files put them in a new
run folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import climate, curation, deliveries, ingest, publish_audit, rainfall, sketches, station_queries as sq, words as W
from pluvio.plans import station_jobs
from pluvio.plans.compaction import compacted_lines, write_station_files
from pluvio.plans.delivery_totals import DeliveryTotals
from pluvio.plans.publishing import StoredLog, publish_in_order, published_files
from pluvio.session import run_folder, stored_table
from pluvio.sources.curated_table import CuratedTable
from pluvio.sources.streams import replay_table
from pluvio.sources.tables import (
    STATION_LINES,
    STATION_MESSAGES,
    STATION_ROSTER,
    TEXT_LINES,
    read_table,
    table_path,
)
from pluvio.streaming import open_panes, sendings, station_stream, word_stream
from pluvio.streaming.log_load import LogLoad
from pluvio.streaming.runner import run_available


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATION_LINES)


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.observations(_lines(spark, folder))


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    return station_jobs.curated_station_months(_lines(spark, folder))


# --- station files: ingest and storage -------------------------------------


def station_files_ingest(spark: SparkSession, folder: str, on_malformed: str = "drop") -> DataFrame:
    """Write the observation table and the quarantine; return the observations."""
    out = run_folder(spark, "station_files_ingest")
    obs, _ = station_jobs.ingest_station_files(_lines(spark, folder), out, on_malformed)
    return obs


def station_files_validate(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejected_lines(_lines(spark, folder))


def station_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.typed_observations(_lines(spark, folder))


def station_catalog_table(spark: SparkSession, folder: str, name: str = station_jobs.DEFAULT_TABLE) -> DataFrame:
    return station_jobs.write_catalog_table(_obs(spark, folder), name)


def station_sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    return station_jobs.station_sql_reports(_obs(spark, folder), run_folder(spark, "station_sql_reports"))


def station_dataframe_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return station_jobs.station_dataframe_summaries(_obs(spark, folder))


def keyed_line_publish(
    spark: SparkSession, folder: str, topic: str = station_jobs.DEFAULT_TOPIC, bootstrap_servers: str | None = None
) -> DataFrame:
    """Publish every line as a keyed record and return the records.

    Without a broker they are written to Parquet files in the schema of the topic.
    """
    lines = _lines(spark, folder)
    if bootstrap_servers:
        station_jobs.publish_keyed_lines(lines, topic, **{"kafka.bootstrap.servers": bootstrap_servers})
    else:
        station_jobs.publish_keyed_lines(lines, topic, sink="parquet", path=run_folder(spark, "keyed_line_publish"))
    return station_jobs.keyed_records(lines)


def station_publish_resume(spark: SparkSession, folder: str, log_path: str | None = None, topic: str = station_jobs.DEFAULT_TOPIC) -> DataFrame:
    """Send all lines that the log at ``log_path`` (default: a new one) lacks, and return where each file lies in it."""
    log = StoredLog(spark, log_path or run_folder(spark, "station_publish_resume"))
    publish_in_order(_lines(spark, folder), log, topic)
    return published_files(log)


def station_log_load(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Load the records that the table at ``table_path`` (default: a new one) lacks, and return what it has read."""
    job = LogLoad(spark, table_path or run_folder(spark, "station_log_load"))
    job.load(read_table(spark, folder, STATION_MESSAGES))
    return job.state()


# --- station queries ---------------------------------------------------------


def station_rank_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_rank_by_count(_obs(spark, folder))


def station_year_extremes(spark: SparkSession, folder: str, limit: int = sq.DEFAULT_LIMIT) -> DataFrame:
    return sq.station_year_extremes(_obs(spark, folder), limit)


def station_rank_by_rain(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_rank_by_rain(_obs(spark, folder))


def station_year_min_rain(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_year_min_rain(_obs(spark, folder))


def station_latest_year_min_rain(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_latest_year_min_rain(_obs(spark, folder))


def month_avg_rain_sorted(spark: SparkSession, folder: str, month: str = sq.DEFAULT_MONTH) -> DataFrame:
    return sq.month_avg_rain_sorted(_obs(spark, folder), month)


def observations_with_count(spark: SparkSession, folder: str) -> DataFrame:
    return sq.observations_with_count(_obs(spark, folder))


def station_min_rain(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_min_rain(_obs(spark, folder))


def month_avg_rain_by_year(spark: SparkSession, folder: str, month: str = sq.DEFAULT_MONTH) -> DataFrame:
    return sq.month_avg_rain_by_year(_obs(spark, folder), month)


def station_year_rain_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_year_rain_rank(_obs(spark, folder))


def roster_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sq.roster_station_counts(_obs(spark, folder), read_table(spark, folder, STATION_ROSTER))


def station_missing_markers(spark: SparkSession, folder: str) -> DataFrame:
    return sq.station_missing_markers(ingest.parse_station_lines(_lines(spark, folder)))


# --- curated station-months ----------------------------------------------------


def station_observations_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge all deliveries of ``folder`` into the curated table at ``table_path`` (default: a new one)."""
    schema = (
        "city string, year int, mm int, tmax float, tmin float, af float, rain float, sun float, file_path string, line_no long"
    )
    path = table_path or run_folder(spark, "station_observations_upsert")
    return station_jobs.merge_delivery(CuratedTable(spark, path, schema, ("file_path", "line_no")), _lines(spark, folder))


def station_month_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return curation.month_anomaly(_curated(spark, folder))


def station_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return curation.duplicate_conflicts(ingest.typed_observations(_lines(spark, folder)))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return curation.year_coverage(_curated(spark, folder))


def station_gap_months(spark: SparkSession, folder: str) -> DataFrame:
    return curation.gap_months(_curated(spark, folder))


def station_month_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return curation.month_climatology(_curated(spark, folder))


def station_year_typed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return curation.year_typed_summary(_curated(spark, folder))


def station_wettest_months_top(spark: SparkSession, folder: str, k: int = curation.DEFAULT_TOP_K) -> DataFrame:
    return curation.wettest_months_top(_curated(spark, folder), k)


def station_month_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Every version of each station-month, after adding the deliveries of ``folder`` to the
    history stored at ``table_path`` (default: a new one).

    The history keeps what each delivery said, so one that comes late can still
    split a version; versions open and close as it is read.
    """
    path = table_path or run_folder(spark, "station_month_history")
    table = CuratedTable(spark, path, deliveries.DELIVERY_SCHEMA, ("line_no",), key=deliveries.DELIVERY_KEY)
    table.merge(ingest.typed_observations(_lines(spark, folder), keep_position=True).transform(deliveries.delivered_months))
    return deliveries.month_versions(table.read())


def station_running_totals(spark: SparkSession, folder: str, table_path: str | None = None, run: int = 0) -> DataFrame:
    """Each station's totals after every file, with the deliveries of ``folder`` added as ``run``
    to the totals stored at ``table_path`` (default: new ones)."""
    totals = DeliveryTotals(spark, table_path or run_folder(spark, "station_running_totals"))
    totals.add(_lines(spark, folder), run)
    return totals.read()


def station_delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How many station-months each delivered file added or changed."""
    lines = _lines(spark, folder)
    months = deliveries.delivered_months(ingest.typed_observations(lines, keep_position=True))
    return deliveries.delivery_revisions(lines, months)


def station_feed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the station-months that files and messages give differently; return the counts per station."""
    rows = station_stream.message_typed_rows(read_table(spark, folder, STATION_MESSAGES))
    messages = curation.latest_per_key(rows, station_stream.RECORD_ORDER)
    out = run_folder(spark, "station_feed_reconcile")
    compared = curation.compared_feeds(_curated(spark, folder), messages)
    compared.write.partitionBy("differing").parquet(out)
    return curation.feed_counts(spark.read.schema(compared.schema).parquet(out))


def station_publish_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost or sent twice in every publish of a station file."""
    return publish_audit.publish_audit(read_table(spark, folder, STATION_MESSAGES))


def _rain(spark: SparkSession, folder: str) -> DataFrame:
    return rainfall.monthly_rain(ingest.typed_observations(_lines(spark, folder), keep_position=True, flags=["missing_rain"]))


def station_dry_spells(spark: SparkSession, folder: str, min_months: int = rainfall.MIN_DRY_MONTHS) -> DataFrame:
    return rainfall.dry_spells(_rain(spark, folder), min_months)


def station_rain_infill(spark: SparkSession, folder: str, radius: float = rainfall.NEIGHBOUR_KM) -> DataFrame:
    """Estimated rain of missing months, from stations at most ``radius`` km away."""
    rain = stored_table(_rain(spark, folder), "monthly_rain")
    return rainfall.infill(rain, read_table(spark, folder, STATION_ROSTER), radius)


def station_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    return climate.warming_trend(ingest.typed_observations(_lines(spark, folder), keep_position=True, flags=["missing_temp"]))


def region_month_rain(spark: SparkSession, folder: str) -> DataFrame:
    return climate.region_month_rain(_rain(spark, folder), read_table(spark, folder, STATION_ROSTER))


def station_files_compact(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one text file per station to ``out_dir`` (default: a new folder) and return their lines."""
    lines = stored_table(compacted_lines(_lines(spark, folder)), "compacted_lines")
    write_station_files(lines, out_dir or run_folder(spark, "station_files_compact"))
    return lines


# --- station message streams ---------------------------------------------------


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_table(spark, table_path(folder, STATION_MESSAGES))


def stream_station_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_station_ingest")
    run_available(station_stream.ingest_stream(_message_stream(spark, folder), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table")


def stream_observations_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_observations_upsert")
    run_available(station_stream.upsert_stream(_message_stream(spark, folder), f"{run}/curated", f"{run}/checkpoint"))
    return station_stream.curated_messages(spark, f"{run}/curated").read()


def stream_station_reports(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_station_reports")
    run_available(station_stream.report_stream(_message_stream(spark, folder), f"{run}/reports", f"{run}/checkpoint"))
    return station_stream.read_stream_reports(spark, f"{run}/reports")


def stream_observations_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation line of the message stream once for every day or so that it was sent."""
    run = run_folder(spark, "stream_observations_once")
    run_available(sendings.once_stream(_message_stream(spark, folder), f"{run}/sendings", f"{run}/checkpoint"))
    return sendings.read_once(spark, f"{run}/sendings")


def stream_rain_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the message stream that are wetter than any in the station's files."""
    run = run_folder(spark, "stream_rain_record_alerts")
    peaks = stored_table(station_stream.rain_peaks(_curated(spark, folder)), "rain_peaks")
    messages = _message_stream(spark, folder)
    run_available(station_stream.record_alert_stream(messages, peaks, f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/alerts")


# --- text lines: words ---------------------------------------------------------


def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_table(spark, table_path(folder, TEXT_LINES))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.word_count(_text(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = W.DEFAULT_TOP_K) -> DataFrame:
    return W.top_words(_text(spark, folder), k)


def top_words_per_minute(spark: SparkSession, folder: str, k: int = W.DEFAULT_TOP_K_PER_BATCH) -> DataFrame:
    return W.top_words_per_batch(_text(spark, folder), k)


def approx_distinct_words_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return W.approx_distinct_words_per_batch(_text(spark, folder))


def approx_top_words(
    spark: SparkSession, folder: str, support: float = sketches.DEFAULT_SUPPORT, error: float = sketches.DEFAULT_ERROR
) -> DataFrame:
    return sketches.frequent_words(W.words(_text(spark, folder)), support, error)


def socket_word_count_stream(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    run = run_folder(spark, "socket_word_count_stream")
    run_available(
        word_stream.batch_word_count_stream(_line_stream(spark, folder), f"{run}/counts", f"{run}/checkpoint", echo=echo)
    )
    if echo:
        word_stream.print_remaining(spark, f"{run}/counts")
    return word_stream.read_batch_word_lines(spark, f"{run}/counts")


def stream_tumbling_word_count(spark: SparkSession, folder: str, size: int = W.BATCH_SECONDS) -> DataFrame:
    run = run_folder(spark, "stream_tumbling_word_count")
    run_available(
        word_stream.tumbling_word_count_stream(_line_stream(spark, folder), f"{run}/counts", f"{run}/checkpoint", size)
    )
    return word_stream.read_tumbling_word_count(spark, f"{run}/counts")


def stream_sliding_word_count(
    spark: SparkSession, folder: str, length: int = W.SLIDING_LENGTH, slide: int = W.SLIDING_SLIDE
) -> DataFrame:
    run = run_folder(spark, "stream_sliding_word_count")
    stream = _line_stream(spark, folder)
    run_available(word_stream.sliding_word_count_stream(stream, f"{run}/panes", f"{run}/checkpoint", length, slide))
    return word_stream.read_sliding_word_count(spark, f"{run}/panes", length, slide)


def stream_distinct_words_window(
    spark: SparkSession, folder: str, length: int = W.SLIDING_LENGTH, slide: int = W.SLIDING_SLIDE
) -> DataFrame:
    """Approximate number of distinct words in every sliding window."""
    run = run_folder(spark, "stream_distinct_words_window")
    run_available(word_stream.distinct_word_stream(_line_stream(spark, folder), f"{run}/panes", f"{run}/checkpoint", slide))
    return word_stream.read_distinct_words(spark, f"{run}/panes", length, slide)


def stream_word_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Words that suddenly become frequent, compared with the ten minutes before."""
    run = run_folder(spark, "stream_word_surges")
    job = open_panes.SurgeJob(spark, f"{run}/surges")
    run_available(job.stream(_line_stream(spark, folder), f"{run}/checkpoint"))
    return job.read()


def stream_minutes_finished(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """Word counts of every finished minute, each printed once."""
    run = run_folder(spark, "stream_minutes_finished")
    run_available(open_panes.finished_minutes_stream(_line_stream(spark, folder), f"{run}/minutes", f"{run}/checkpoint", echo=echo))
    return open_panes.read_finished_minutes(spark, f"{run}/minutes")
