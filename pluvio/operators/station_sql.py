"""Plain-SQL statements of what the station queries return (DuckDB dialect).

Each constant computes one query directly from the raw tables
(``station_lines``, ``station_messages``, ``station_roster``), with its own
line numbering, tokenising and cleaning written in SQL, so it checks the
Spark operators independently.  Tests run them in DuckDB over the same
Parquet tables and compare results.
"""

# Numbered body lines of station files, their raw and cleaned tokens and their validity.
PARSED_LINES = r"""
numbered AS (
  SELECT file_path, value,
         row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS line_no
  FROM station_lines WHERE ends_with(file_path, 'data.txt')
),
body AS (
  SELECT file_path, line_no, value,
         regexp_extract(file_path, '([^/]*)data\.txt$', 1) AS city,
         list_filter(string_split(value, ' '), lambda x: x <> '') AS raw
  FROM numbered WHERE line_no > 7
),
parsed AS (
  SELECT *,
         len(raw) >= 7 AND coalesce(regexp_full_match(tok[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS valid
  FROM (
    SELECT *, list_transform(raw, lambda x:
             CASE WHEN regexp_full_match(x, '[\x00-\x20]*---[\x00-\x20]*') THEN '0'
                  WHEN contains(x, '#') OR contains(x, '*') THEN left(x, length(x) - 1)
                  ELSE x END) AS tok
    FROM body)
),
obs AS (
  SELECT city, tok[1] AS yyyy, tok[2] AS mm, tok[3] AS tmax, tok[4] AS tmin, tok[5] AS af,
         CAST(tok[6] AS FLOAT) AS rain, tok[7] AS sun, file_path, line_no, raw
  FROM parsed WHERE valid
)
"""

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _num(x: str, kind: str) -> str:
    t = _TRIM.format(x=x)
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)" if kind == "FLOAT" else r"[+-]?[0-9]+"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {kind}) END"


TYPED = f"""
typed AS (
  SELECT city, yyyy, {_num('mm', 'INTEGER')} AS mm, {_num('tmax', 'FLOAT')} AS tmax,
         {_num('tmin', 'FLOAT')} AS tmin, {_num('af', 'FLOAT')} AS af, rain,
         {_num('sun', 'FLOAT')} AS sun, {_num('yyyy', 'INTEGER')} AS year, file_path, line_no
  FROM obs
),
keyed AS (SELECT * FROM typed WHERE year IS NOT NULL AND mm BETWEEN 1 AND 12),
curated AS (
  SELECT city, year, mm, tmax, tmin, af, rain, sun, file_path, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY city, year, mm ORDER BY file_path DESC, line_no DESC) AS pick
    FROM keyed) WHERE pick = 1
)
"""

_WITH = "WITH " + PARSED_LINES
_WITH_TYPED = "WITH " + PARSED_LINES + "," + TYPED

STATION_FILES_INGEST = _WITH + "SELECT city, yyyy, mm, tmax, tmin, af, rain, sun FROM obs"

STATION_FILES_VALIDATE = _WITH + """
SELECT file_path, line_no, value,
       CASE WHEN len(raw) < 7 THEN 'too_few_tokens' ELSE 'bad_rain' END AS reason
FROM parsed WHERE NOT valid
"""

STATION_TYPED_INGEST = _WITH_TYPED + "SELECT city, yyyy, mm, tmax, tmin, af, rain, sun FROM typed"

STATION_RANK_BY_COUNT = _WITH + """
SELECT city, count(*) AS "count", CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS "rank"
FROM obs GROUP BY city
"""

STATION_YEAR_EXTREMES = _WITH + """
SELECT city, yyyy, max(rain) AS best_rain, min(sun) AS worst_sun,
       CAST(dense_rank() OVER (PARTITION BY yyyy ORDER BY city DESC) AS INTEGER) AS "rank"
FROM obs GROUP BY city, yyyy ORDER BY city, yyyy LIMIT 200
"""

STATION_RANK_BY_RAIN = _WITH + """
SELECT city, max(rain) AS max_rain, CAST(dense_rank() OVER (ORDER BY max(rain) DESC) AS INTEGER) AS "rank"
FROM obs GROUP BY city
"""

STATION_YEAR_MIN_RAIN = _WITH + "SELECT city, yyyy, min(rain) AS min_rain FROM obs GROUP BY city, yyyy"

STATION_LATEST_YEAR_MIN_RAIN = _WITH + "SELECT city, max(yyyy) AS yyyy, min(rain) AS rain FROM obs GROUP BY city"

MONTH_AVG_RAIN_SORTED = _WITH + """
SELECT city, avg(CAST(rain AS DOUBLE)) AS avg_rain FROM obs WHERE mm = '5'
GROUP BY city, yyyy ORDER BY city, yyyy
"""

MONTH_AVG_RAIN_BY_YEAR = _WITH + """
SELECT city, yyyy, avg(CAST(rain AS DOUBLE)) AS avg_rain FROM obs WHERE mm = '5' GROUP BY city, yyyy
"""

OBSERVATIONS_WITH_COUNT = _WITH + """
SELECT city, yyyy, mm, tmax, tmin, af, rain, sun, count(rain) OVER (PARTITION BY city) AS "count" FROM obs
"""

STATION_MIN_RAIN = _WITH + "SELECT city, min(rain) AS min_rain FROM obs GROUP BY city"

STATION_YEAR_RAIN_RANK = _WITH + """
SELECT city, yyyy, max(rain) AS max_rain,
       CAST(dense_rank() OVER (PARTITION BY yyyy ORDER BY max(rain) DESC) AS INTEGER) AS "rank"
FROM obs GROUP BY city, yyyy
"""

ROSTER_STATION_COUNTS = _WITH + """
, counts AS (SELECT city, count(*) AS n FROM obs GROUP BY city)
SELECT station, coalesce(n, 0) AS observations,
       CAST(dense_rank() OVER (ORDER BY coalesce(n, 0) DESC) AS INTEGER) AS "rank"
FROM station_roster LEFT JOIN counts ON station = city
"""

_MISSING = r"regexp_full_match(raw[{i}], '[\x00-\x20]*---[\x00-\x20]*')"

STATION_MISSING_MARKERS = _WITH + f"""
SELECT city, count(*) AS "rows",
       count(*) FILTER (WHERE {_MISSING.format(i=6)}) AS missing_rain,
       count(*) FILTER (WHERE {_MISSING.format(i=7)}) AS missing_sun,
       count(*) FILTER (WHERE {' OR '.join(_MISSING.format(i=i) for i in range(3, 8))}) AS missing_any,
       count(*) FILTER (WHERE {' OR '.join(f"contains(raw[{i}], '*')" for i in range(3, 8))}) AS estimated,
       count(*) FILTER (WHERE contains(raw[7], '#')) AS sensor_sun
FROM obs GROUP BY city
"""

STATION_OBSERVATIONS_UPSERT = _WITH_TYPED + "SELECT * FROM curated"

STATION_DUPLICATE_CONFLICTS = _WITH_TYPED + """
SELECT city, year, mm, count(*) AS n_rows,
       count(DISTINCT struct_pack(tmax, tmin, af, rain, sun)) AS n_versions
FROM keyed GROUP BY city, year, mm
HAVING count(DISTINCT struct_pack(tmax, tmin, af, rain, sun)) >= 2
"""

STATION_YEAR_COVERAGE = _WITH_TYPED + """
SELECT city, year, count(*) AS months, count(*) = 12 AS complete FROM curated GROUP BY city, year
"""

STATION_GAP_MONTHS = _WITH_TYPED + """
, idx AS (SELECT city, year * 12 + mm - 1 AS m FROM curated)
SELECT city,
       CAST(floor(min(m) / 12) AS INTEGER) AS first_year, CAST(min(m) % 12 + 1 AS INTEGER) AS first_mm,
       CAST(floor(max(m) / 12) AS INTEGER) AS last_year, CAST(max(m) % 12 + 1 AS INTEGER) AS last_mm,
       max(m) - min(m) + 1 AS span_months, count(*) AS present_months,
       max(m) - min(m) + 1 - count(*) AS missing_months
FROM idx GROUP BY city
"""

STATION_MONTH_CLIMATOLOGY = _WITH_TYPED + """
SELECT city, mm, count(*) AS years, avg(CAST(rain AS DOUBLE)) AS avg_rain FROM curated GROUP BY city, mm
"""

STATION_YEAR_TYPED_SUMMARY = _WITH_TYPED + """
SELECT city, year, count(*) AS months, max(tmax) AS max_tmax, min(tmin) AS min_tmin,
       sum(CAST(af AS DOUBLE)) AS frost_days, sum(CAST(rain AS DOUBLE)) AS total_rain,
       sum(CAST(sun AS DOUBLE)) AS total_sun, min(sun) AS min_sun
FROM curated GROUP BY city, year
"""

STATION_WETTEST_MONTHS_TOP = _WITH_TYPED + """
SELECT city, "rank", year, mm, rain FROM (
  SELECT city, year, mm, rain,
         CAST(row_number() OVER (PARTITION BY city ORDER BY rain DESC, year, mm) AS INTEGER) AS "rank"
  FROM curated WHERE rain IS NOT NULL) WHERE "rank" <= 3
"""

KEYED_LINE_PUBLISH = r"""
SELECT file_path,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS VARCHAR) AS key,
       regexp_replace(value, '\r$', '') AS value
FROM station_lines
"""

# Report lines: the float text is DuckDB's shortest round-trip form.
_REPORT_ROWS = """
, by_city AS (SELECT city, count(*) AS n, max(rain) AS hi, min(rain) AS lo, max(yyyy) AS y FROM obs GROUP BY city),
years AS (
  SELECT city, yyyy, max(rain) AS best_rain, min(sun) AS worst_sun,
         dense_rank() OVER (PARTITION BY yyyy ORDER BY city DESC) AS rk
  FROM obs GROUP BY city, yyyy ORDER BY city, yyyy LIMIT 200)
SELECT 'byOnline.txt' AS report, city || ', ' || n || ',' || dense_rank() OVER (ORDER BY n DESC) AS line FROM by_city
UNION ALL
SELECT 'MaxRain.txt', city || ', ' || yyyy || ',' || CAST(best_rain AS VARCHAR) || ',' || worst_sun || ',' || rk FROM years
UNION ALL
SELECT 'rankStnByRainFall.txt', city || ', ' || CAST(hi AS VARCHAR) || ',' || dense_rank() OVER (ORDER BY hi DESC) FROM by_city
UNION ALL
SELECT 'worseRain.txt', city || ', ' || CAST(lo AS VARCHAR) FROM by_city
"""

STATION_SQL_REPORTS = _WITH + _REPORT_ROWS

STATION_DATAFRAME_SUMMARIES = MONTH_AVG_RAIN_BY_YEAR

STATION_CATALOG_TABLE = STATION_FILES_INGEST

# Station messages: records past the header, parsed like file lines.
PARSED_MESSAGES = r"""
recs AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN starts_with(topic, 'stn.') THEN substr(topic, 5) ELSE topic END AS city,
         list_filter(string_split(decode(value), ' '), lambda x: x <> '') AS raw
  FROM station_messages
  WHERE key IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(decode(key), '[+-]?[0-9]+')
    AND TRY_CAST(decode(key) AS HUGEINT) > 7
),
mparsed AS (
  SELECT *, len(raw) >= 7 AND coalesce(regexp_full_match(tok[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS valid
  FROM (
    SELECT *, list_transform(raw, lambda x:
             CASE WHEN regexp_full_match(x, '[\x00-\x20]*---[\x00-\x20]*') THEN '0'
                  WHEN contains(x, '#') OR contains(x, '*') THEN left(x, length(x) - 1)
                  ELSE x END) AS tok
    FROM recs)
),
mobs AS (
  SELECT topic, "partition", "offset", "timestamp", city, tok[1] AS yyyy, tok[2] AS mm, tok[3] AS tmax,
         tok[4] AS tmin, tok[5] AS af, CAST(tok[6] AS FLOAT) AS rain, tok[7] AS sun
  FROM mparsed WHERE valid
)
"""

STREAM_STATION_INGEST = "WITH " + PARSED_MESSAGES + """
SELECT topic, "partition", "offset", city, yyyy, mm, tmax, tmin, af, rain, sun FROM mobs
"""

STREAM_OBSERVATIONS_UPSERT = "WITH " + PARSED_MESSAGES + f"""
, mtyped AS (
  SELECT city, {_num('yyyy', 'INTEGER')} AS year, {_num('mm', 'INTEGER')} AS mm,
         {_num('tmax', 'FLOAT')} AS tmax, {_num('tmin', 'FLOAT')} AS tmin, {_num('af', 'FLOAT')} AS af,
         rain, {_num('sun', 'FLOAT')} AS sun, "timestamp", "partition", "offset"
  FROM mobs)
SELECT city, year, mm, tmax, tmin, af, rain, sun, "timestamp", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY city, year, mm
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS pick
  FROM mtyped WHERE year IS NOT NULL AND mm BETWEEN 1 AND 12) WHERE pick = 1
"""

STREAM_STATION_REPORTS = "WITH " + PARSED_MESSAGES + """
, b AS (SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) * 1000000) AS batch_start FROM mobs),
by_city AS (SELECT batch_start, city, count(*) AS n, max(rain) AS hi, min(rain) AS lo FROM b GROUP BY batch_start, city),
years AS (
  SELECT * FROM (
    SELECT batch_start, city, yyyy, max(rain) AS best_rain, min(sun) AS worst_sun,
           dense_rank() OVER (PARTITION BY batch_start, yyyy ORDER BY city DESC) AS rk,
           row_number() OVER (PARTITION BY batch_start ORDER BY city, yyyy) AS pos
    FROM b GROUP BY batch_start, city, yyyy) WHERE pos <= 200)
SELECT batch_start, 'byOnline.txt' AS report,
       city || ', ' || n || ',' || dense_rank() OVER (PARTITION BY batch_start ORDER BY n DESC) AS line FROM by_city
UNION ALL
SELECT batch_start, 'MaxRain.txt', city || ', ' || yyyy || ',' || CAST(best_rain AS VARCHAR) || ',' || worst_sun || ',' || rk FROM years
UNION ALL
SELECT batch_start, 'rankStnByRainFall.txt',
       city || ', ' || CAST(hi AS VARCHAR) || ',' || dense_rank() OVER (PARTITION BY batch_start ORDER BY hi DESC) FROM by_city
UNION ALL
SELECT batch_start, 'worseRain.txt', city || ', ' || CAST(lo AS VARCHAR) FROM by_city
"""

# The curated station-months as they stood after each file, added up.
STATION_RUNNING_TOTALS = _WITH_TYPED + """
, files AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)data\\.txt$', 1) AS city
            FROM station_lines WHERE ends_with(file_path, 'data.txt')),
state AS (
  SELECT f.file_path, k.year, k.rain,
         row_number() OVER (PARTITION BY f.file_path, k.year, k.mm ORDER BY k.file_path DESC, k.line_no DESC) AS pick
  FROM files f JOIN keyed k ON k.city = f.city AND k.file_path <= f.file_path)
SELECT f.file_path, f.city, count(s.year) AS months, max(s.year) AS latest_year,
       min(s.rain) AS min_rain, max(s.rain) AS max_rain, sum(CAST(s.rain AS DOUBLE)) AS total_rain
FROM files f LEFT JOIN (SELECT * FROM state WHERE pick = 1) s USING (file_path) GROUP BY f.file_path, f.city
"""

# Every file's place in a log that holds all files by path.
STATION_PUBLISH_RESUME = """
SELECT file_path, lines, CAST(total - lines AS BIGINT) AS first_offset, CAST(total - 1 AS BIGINT) AS last_offset FROM (
  SELECT file_path, count(*) AS lines, sum(count(*)) OVER (ORDER BY file_path) AS total FROM station_lines GROUP BY file_path)
"""

STATION_LOG_LOAD = "WITH " + PARSED_MESSAGES + """
, loaded AS (SELECT topic, "partition", count(*) AS observations FROM mobs GROUP BY topic, "partition")
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, coalesce(any_value(observations), 0) AS observations
FROM station_messages LEFT JOIN loaded USING (topic, "partition") GROUP BY topic, "partition"
"""

# A record a day or more after the one before it starts a new sending of its line.
STREAM_OBSERVATIONS_ONCE = "WITH " + PARSED_MESSAGES + """
, sent AS (
  SELECT topic, decode(key) AS key, decode(value) AS value, "timestamp" AS t, m.* EXCLUDE (topic, "partition", "offset", "timestamp")
  FROM station_messages JOIN mobs m USING (topic, "partition", "offset", "timestamp")),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 24 HOUR, true) AS new FROM sent WINDOW w AS (PARTITION BY topic, key, value ORDER BY t)),
runs AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY topic, key, value ORDER BY t) AS run FROM marked)
SELECT topic, key, value, min(t) AS first_sent, max(t) AS last_sent, count(*) AS copies,
       city, yyyy, mm, tmax, tmin, af, rain, sun
FROM runs GROUP BY topic, key, value, run, city, yyyy, mm, tmax, tmin, af, rain, sun
"""

# Least squares through the mean temperatures of complete years.
STATION_WARMING_TREND = _WITH_TYPED + f"""
, months AS (
  SELECT c.city, c.year, (CAST(c.tmax AS DOUBLE) + CAST(c.tmin AS DOUBLE)) / 2 AS temp
  FROM curated c JOIN obs o USING (file_path, line_no)
  WHERE NOT {_MISSING.format(i=3)} AND NOT {_MISSING.format(i=4)}),
years AS (SELECT city, year, avg(temp) AS temp FROM months GROUP BY city, year HAVING count(temp) = 12)
SELECT city, count(*) AS years, min(year) AS first_year, max(year) AS last_year, avg(temp) AS mean_temp,
       CASE WHEN count(*) > 1 THEN regr_slope(temp, year) * 10 END AS trend
FROM years GROUP BY city
"""

REGION_MONTH_RAIN = _WITH_TYPED + f"""
, known AS (
  SELECT c.city, c.year, c.mm, CAST(c.rain AS DOUBLE) AS rain, CAST(floor(lat) AS INTEGER) AS lat, CAST(floor(lon) AS INTEGER) AS lon
  FROM curated c JOIN obs o USING (file_path, line_no) JOIN station_roster ON station = c.city
  WHERE c.rain IS NOT NULL AND NOT {_MISSING.format(i=6)}),
compared AS (SELECT *, avg(rain) OVER (PARTITION BY city, mm) AS normal FROM known)
SELECT lat, lon, year, mm, count(*) AS stations, avg(rain) AS mean_rain, 100 * sum(rain) / nullif(sum(normal), 0) AS percent_of_normal
FROM compared GROUP BY lat, lon, year, mm
"""

STATION_FILES_COMPACT = _WITH_TYPED + """
, header AS (
  SELECT regexp_extract(file_path, '([^/]*)data\\.txt$', 1) AS city, max(file_path) AS file_path FROM numbered WHERE line_no = 7 GROUP BY 1)
SELECT city, line_no, value FROM header JOIN numbered USING (file_path) WHERE line_no <= 7 AND city IN (SELECT city FROM curated)
UNION ALL
SELECT city, 7 + row_number() OVER (PARTITION BY city ORDER BY year, mm), value FROM curated JOIN numbered USING (file_path, line_no)
"""
