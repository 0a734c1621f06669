"""Line-level parsing rules: tokens, fill, marker strip, validity, typing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.functions import station_tokens as st
from pluvio.operators import ingest
from pluvio.plans import station_jobs
from pluvio.sources.station_lines import number_lines, number_long_files, read_station_text_files
from tests.fixtures import HEADER, file_rows, lines_df

CASES = [
    # (line, expected (yyyy, mm, tmax, tmin, af, rain, sun) or reason)
    ("1950 05 1 1 0 2.0 3.0", ("1950", "05", "1", "1", "0", 2.0, "3.0")),
    ("1950 5 x y z 2.0 w", ("1950", "5", "x", "y", "z", 2.0, "w")),
    ("1950 5 1 1 0 2.0 ---*", ("1950", "5", "1", "1", "0", 2.0, "---")),
    ("1950 5 1 1 0 2.0 *3.5", ("1950", "5", "1", "1", "0", 2.0, "*3.")),
    ("1950 5 1 1 0 2.0 ---\r", ("1950", "5", "1", "1", "0", 2.0, "0")),
    ("1950 5 1 1 0 5. 3.0", ("1950", "5", "1", "1", "0", 5.0, "3.0")),
    ("1950 5 1 1 0 -.5 3.0", ("1950", "5", "1", "1", "0", -0.5, "3.0")),
    ("1950 5 1 1 0 .5* 3.0", ("1950", "5", "1", "1", "0", 0.5, "3.0")),
    ("1950 5 1 1 0 . 3.0", "bad_rain"),
    ("1950 5 1 1 0 1.2.3 3.0", "bad_rain"),
    ("1950 5 1 1 0 ---* 3.0", "bad_rain"),
    ("1950 5 1 1 0 1.5*# 3.0", "bad_rain"),
    ("1950 5 1 1 0 1,5 3.0", "bad_rain"),
    ("1950 5 1 1 0 2.0", "too_few_tokens"),
    ("Site closed", "too_few_tokens"),
    ("", "too_few_tokens"),
    ("1950\t5\t1\t1\t0\t2.0\t3.0", "too_few_tokens"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = file_rows("landing/2020/01/01/u1/testdata.txt", HEADER + [c[0] for c in CASES])
    return lines_df(spark, rows)


def test_valid_lines_parse_as_specified(parsed):
    got = [tuple(r)[1:] for r in ingest.observations(parsed, keep_position=True).orderBy("line_no").collect()]
    want = [c[1] for c in CASES if isinstance(c[1], tuple)]
    assert [g[:7] for g in got] == want


def test_rejected_lines_carry_position_and_reason(parsed):
    got = [(r.line_no, r.value, r.reason) for r in ingest.rejected_lines(parsed).orderBy("line_no").collect()]
    want = [(i + 8, c[0], c[1]) for i, c in enumerate(CASES) if isinstance(c[1], str)]
    assert got == want


def test_fail_mode_raises(spark, parsed):
    with pytest.raises(Exception, match="malformed station line"):
        ingest.observations(parsed, on_malformed="fail").count()
    with pytest.raises(Exception, match="malformed station line"):
        ingest.observations(parsed, on_malformed="fail").select("city").count()


def test_fail_mode_passes_clean_files(spark):
    rows = file_rows("landing/2020/01/01/u1/okdata.txt", HEADER + ["1950 5 1 1 0 2.0 3.0"], crlf=True)
    assert ingest.observations(lines_df(spark, rows), on_malformed="fail").count() == 1


def test_typed_reads_trimmed_numbers(spark):
    body = ["1950 05 1.5 -2 3 2.0 198.4", "1950 13 a 1 0 2.0 198.4#", "1950 14 7. -.5 . .5 +3."]
    rows = file_rows("landing/2020/01/01/u1/tdata.txt", HEADER + body, crlf=True)
    got = ingest.typed_observations(lines_df(spark, rows)).orderBy("mm").collect()
    assert got[0].mm == 5 and got[0].tmax == 1.5 and got[0].tmin == -2.0 and got[0].sun == pytest.approx(198.4)
    # '198.4#\r' loses the CR as its last character and keeps the '#': not a number
    assert got[1].mm == 13 and got[1].tmax is None and got[1].sun is None
    assert tuple(got[2])[3:] == (7.0, -0.5, None, 0.5, 3.0)


def test_numbers_and_markers_are_read_without_rewriting_by_pattern(spark):
    cases = [
        ("1e5", None, None), ("1f", None, None), ("0x1p3", None, None), ("NaN", None, None), ("inf", None, None), ("", None, None),
        ("\t7\r", 7.0, 7), ("7\x7f", None, None), ("+.5", 0.5, None), ("5.", 5.0, None), ("2147483648", 2.0**31, None), ("6*", 6.0, 6),
    ]
    token = F.col("token")
    read = spark.createDataFrame([(c[0],) for c in cases], "token string").select("token", st.clean_token(token).alias("clean"))
    read = read.select("token", st.to_float(F.col("clean")), st.to_int(F.col("clean")))
    assert {tuple(r) for r in read.collect()} == set(cases)
    # Rewriting every token by a pattern takes longer than all else that is done to a line.
    assert "regexp_" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_headers_short_files_and_partial_uploads(spark):
    rows = file_rows("landing/2020/01/01/u1/shortdata.txt", HEADER[:3])
    rows += file_rows("landing/2020/01/01/u2/cutdata.txt.partial", HEADER + ["1950 5 1 1 0 2.0 3.0"])
    rows += file_rows("landing/2020/01/01/u3/Dûnedata.txt", HEADER + ["1950 5 1 1 0 2.0 3.0"])
    got = ingest.observations(lines_df(spark, rows)).collect()
    assert [r.city for r in got] == ["Dûne"]


def test_ingest_job_splits_outcomes(spark, parsed, scratch):
    obs, rejected = station_jobs.ingest_station_files(parsed, f"{scratch}/ingest")
    assert obs.count() == sum(isinstance(c[1], tuple) for c in CASES)
    assert rejected.count() == sum(isinstance(c[1], str) for c in CASES)
    with pytest.raises(Exception):
        station_jobs.ingest_station_files(parsed, f"{scratch}/ingest_fail", on_malformed="fail")


def test_copies_of_a_line_count_once(spark):
    rows = file_rows("landing/2020/01/01/u1/cdata.txt", HEADER + ["1950 5 1 1 0 2.0 3.0", "1950 6 1 1 0 2.0 3.0"])
    got = ingest.observations(lines_df(spark, rows + rows[-1:])).count()
    assert got == 2


def test_numbering_does_not_depend_on_split_size(spark, scratch):
    lines = [f"{1900 + i // 12} {i % 12 + 1} 1 1 0 {i}.5 3.0" for i in range(3000)]
    path = f"{scratch}/files"
    import os

    os.makedirs(path)
    for name in ("a", "b"):
        with open(f"{path}/{name}data.txt", "w") as fh:
            fh.write("\n".join(HEADER + lines) + "\n")
    results = []
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        for number in (number_lines, number_long_files):
            numbered = number(read_station_text_files(spark, [f"{path}/adata.txt", f"{path}/bdata.txt"]))
            results.append(sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.value) for r in numbered.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r == results[0] for r in results)
    first_a = [r for r in results[0] if r[0] == "adata.txt"]
    assert [r[1] for r in first_a] == list(range(1, len(HEADER) + 3001))
    assert first_a[len(HEADER)][2] == lines[0]


def test_blocks_of_a_file_count_copies_of_a_line_once(spark):
    rows = file_rows("a/xdata.txt", [str(i) for i in range(40)]) + file_rows("a/ydata.txt", ["only"])
    lines = lines_df(spark, rows + rows[5:9])
    got = number_long_files(lines, F.floor(F.col("byte_offset") / 10)).collect()
    assert sorted((r.file_path, r.line_no, r.value) for r in got) == sorted([("a/xdata.txt", i + 1, str(i)) for i in range(40)] + [("a/ydata.txt", 1, "only")])


def test_file_lines_are_split_once(spark):
    lines = lines_df(spark, file_rows("a/xdata.txt", ["1950 5 1 1 0 2.0 3.0"]))
    for rows in (ingest.typed_observations(lines), ingest.split_parsed(ingest.parse_station_lines(lines))):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_many_lines_are_numbered_by_more_tasks(spark):
    rows = [(f"file{i % 20}", i) for i in range(100)]
    numbered = number_lines(spark.createDataFrame(rows, "file_path string, byte_offset long"), lines_per_task=5)
    assert numbered.rdd.getNumPartitions() == 21
    assert sorted(tuple(r) for r in numbered.collect()) == sorted((f, i, i // 20 + 1) for f, i in rows)
