"""Batch jobs over station files: ingest, reports, summaries, catalog table,
curated table and keyed-line publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.formatting import report_line
from pluvio.operators import curation, ingest, reports, station_queries
from pluvio.session import stored_table, work_root
from pluvio.sources.curated_table import CuratedTable
from pluvio.sources.station_lines import number_lines

OBSERVATION_VIEW = "stn_table"
STATION_YEARS_VIEW = "stn_years"
DEFAULT_TABLE = "stn_table"
DEFAULT_TOPIC = "spark-topic1"


def ingest_station_files(lines: DataFrame, out_dir: str, on_malformed: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Load station lines into an observation table and a quarantine, in one pass.

    Both outcomes are written as one Parquet dataset partitioned by
    ``status`` (``valid`` / ``rejected``), so the lines are read, numbered and
    parsed once.  With ``on_malformed='fail'`` any invalid body line fails the
    job before the write commits.  Returns ``(observations, rejected)`` read
    back from ``out_dir`` (partition pruning reads one side each).
    """
    parsed = ingest.parse_station_lines(lines)
    if on_malformed == "fail":
        parsed = ingest._checked(parsed, "fail")
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be one of {ingest.ON_MALFORMED}")
    split = ingest.split_parsed(parsed).hint("rebalance", "status")
    split.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = lines.sparkSession.read.parquet(out_dir)
    obs = stored.where(F.col("status") == "valid").select(*ingest.OBSERVATION_COLUMNS)
    rejected = stored.where(F.col("status") == "rejected").select("file_path", "line_no", "value", "reason")
    return obs, rejected


def register_observations(obs: DataFrame, view: str = OBSERVATION_VIEW) -> None:
    obs.createOrReplaceTempView(view)


def sql_report_queries(obs: DataFrame, limit: int = station_queries.DEFAULT_LIMIT) -> dict[str, DataFrame]:
    """Register the observations as ``stn_table`` and run the queries of the four reports in SQL.

    The observations are read once, for a stored table of station-years that all of them
    follow from."""
    spark = obs.sparkSession
    register_observations(obs)
    stored_table(spark.sql(station_queries.STATION_YEARS_SQL), "station_years").createOrReplaceTempView(STATION_YEARS_VIEW)
    return {name: spark.sql(text.format(limit=int(limit))) for name, text in station_queries.STATION_YEAR_REPORTS_SQL.items()}


def station_sql_reports(obs: DataFrame, out_dir: str, limit: int = station_queries.DEFAULT_LIMIT) -> DataFrame:
    """Register ``stn_table``, run the report queries in SQL and write the four
    single-file text reports under ``out_dir``.  Returns ``report, line`` read
    back from the written files."""
    spark = obs.sparkSession
    lines = stored_table(_sql_report_lines(sql_report_queries(obs, limit)), "station_report_lines")
    reports.write_report_folders(lines, out_dir)
    parts = [
        spark.read.option("lineSep", "\n").text(f"{out_dir.rstrip('/')}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in reports.REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_report_lines(q: dict[str, DataFrame]) -> DataFrame:
    nothing = F.lit(None).cast("string")

    def lines(df: DataFrame, name: str, fields: list[str], yyyy=nothing) -> DataFrame:
        return df.select(
            F.lit(name).alias("report"),
            report_line(*[F.col(f) for f in fields]).alias("line"),
            "city",
            yyyy.alias("yyyy"),
        )

    return (
        lines(q["rank_by_count"], reports.BY_ONLINE, ["city", "count", "rank"])
        .unionByName(
            lines(q["year_extremes"], reports.MAX_RAIN, ["city", "yyyy", "best_rain", "worst_sun", "rank"], F.col("yyyy"))
        )
        .unionByName(lines(q["rank_by_rain"], reports.RANK_BY_RAIN, ["city", "max_rain", "rank"]))
        .unionByName(lines(q["latest_year_min_rain"], reports.WORSE_RAIN, ["city", "rain"]))
    )


def station_dataframe_summaries(obs: DataFrame, month: str = "5", preview_rows: int = 20) -> DataFrame:
    """Print 20-row previews of the observations with station counts and of the
    lowest rain per station, and return the mean rain of ``month`` per
    station-year.

    The job reads the observations three times, so it parses them once into a
    reliable checkpoint (a written table in the session's shared folder).
    """
    work_root(obs.sparkSession)
    obs = obs.checkpoint(eager=True)
    station_queries.observations_with_count(obs).show(preview_rows)
    station_queries.station_min_rain(obs).show(preview_rows)
    return station_queries.month_avg_rain_by_year(obs, month)


def write_catalog_table(obs: DataFrame, name: str = DEFAULT_TABLE) -> DataFrame:
    """Create or replace catalog table ``name`` partitioned by city, and read it back.

    The rebalance hint lets adaptive execution pack small stations into one
    file and split a busy station over several, instead of one file per task
    and station.
    """
    spark = obs.sparkSession
    (
        obs.hint("rebalance", "city")
        .sortWithinPartitions("city")
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy("city")
        .saveAsTable(name)
    )
    return read_catalog_table(spark, name)


def read_catalog_table(spark: SparkSession, name: str = DEFAULT_TABLE) -> DataFrame:
    """The observations in catalog table ``name``.

    A file named just ``data.txt`` has an empty station, which partition folders store as null.
    """
    return spark.table(name).select(*ingest.OBSERVATION_COLUMNS).fillna("", "city")


def replace_catalog_stations(obs: DataFrame, name: str = DEFAULT_TABLE) -> DataFrame:
    """Replace the rows of the stations in ``obs`` in catalog table ``name``; other stations stay untouched."""
    spark, mode = obs.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    rows = obs.hint("rebalance", "city").select(*spark.table(name).columns).sortWithinPartitions("city")
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")  # a catalog table takes it from the session only
    try:
        rows.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode, before)
    return read_catalog_table(spark, name)


def keyed_records(lines: DataFrame) -> DataFrame:
    """Every line of every file as ``file_path, key, value``: key is the
    1-based line number as text, value the line with one trailing CR removed
    (headers, blank and invalid lines included)."""
    numbered = number_lines(lines)
    return numbered.select(
        "file_path",
        F.col("line_no").cast("string").alias("key"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("value"),
    )


def publish_keyed_lines(lines: DataFrame, topic: str = DEFAULT_TOPIC, sink: str = "kafka", **options: str) -> None:
    """Write every keyed line to ``topic`` through Spark's Kafka sink.

    Each task sends its records and the job fails when any send fails (no
    record is silently skipped).  Needs the ``spark-sql-kafka`` package and the
    option ``kafka.bootstrap.servers``.  Another ``sink`` (a file format with its
    ``path``) gets the same records: binary key and value, and the topic.
    """
    writer = (
        keyed_records(lines)
        .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))
        .write.format(sink)
        .options(**options)
    )
    writer.save()


def curated_station_months(lines: DataFrame) -> DataFrame:
    """One row per station-month from all deliveries, the latest delivery winning."""
    return curation.curated_observations(ingest.typed_observations(lines, keep_position=True))


def merge_delivery(table: CuratedTable, new_lines: DataFrame) -> DataFrame:
    """Merge newly delivered station lines into a stored curated table and return it.

    New keys are inserted, a key is replaced when the delivery orders later (file
    path, then line number), and keys that the delivery lacks are kept."""
    table.merge(curated_station_months(new_lines))
    return table.read()


__all__ = [
    "ingest_station_files",
    "station_sql_reports",
    "station_dataframe_summaries",
    "write_catalog_table",
    "keyed_records",
    "publish_keyed_lines",
    "curated_station_months",
    "merge_delivery",
]
