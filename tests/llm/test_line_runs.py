"""Removal of common lines against a plain count."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pluvio.llm.line_runs import LineRuns, drop_common_lines

LICENSE = "This made-up license line stands in many texts."


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def expected(rows, least_docs=3, least_chars=20):
    """What stays of each (doc_id, text), by scanning all lines."""
    number = lambda d: -(2**63) if d is None else d
    holders = defaultdict(list)
    for d, t in rows:
        for k in {key_of(x) for x in (t or "").split("\n")}:
            holders[k].append(number(d))
    out = []
    for d, t in rows:
        lines = (t or "").split("\n")
        common = lambda x: len(key_of(x)) >= least_chars and len(holders[key_of(x)]) >= least_docs
        kept = [x for x in lines if not common(x) or number(d) == max(holders[key_of(x)])]
        out.append((d, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(1)
    pool = [f"a repeated line number {i} of the pool" for i in range(30)] + ["short", "", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", "ééééééééééééééééééé"]
    rows = [(None, LICENSE), (None, None), (5, ""), (5, "\n\n"), (-3, LICENSE.upper() + " \t\r\n" + LICENSE)]
    for i in range(150):
        lines = rng.choices(pool, k=rng.randint(0, 6)) + [f"only in text {i}, once, and not in others"] * rng.randint(0, 2)
        lines += [LICENSE] if i % 3 else []
        rng.shuffle(lines)
        rows.append((i * 7, "\n".join("  " * rng.randint(0, 1) + x for x in lines)))
    rows.append((3, "\n".join(pool * 300)))
    return rows + rows[20:22] + [(700, "another text with a known id\n" + LICENSE)]


@pytest.mark.parametrize("batches", [1, 7])
def test_common_lines_stay_in_the_last_document_only(spark, batches):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x")).withColumn("batch", F.lit("y"))
    got = drop_common_lines(docs.repartition(5), batches=batches)
    assert got.columns == ["doc_id", "text", "batch", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == expected(rows)


def test_no_documents_and_no_long_lines(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(empty).count() == 0
    short = spark.createDataFrame([(i, "a\nb") for i in range(5)], "doc_id long, text string")
    assert {(r.text, r.n_dropped) for r in drop_common_lines(short).collect()} == {("a\nb", 0)}


def test_runs_merge_by_level_and_leave_out_known_lines(spark):
    runs = LineRuns(spark, least_docs=3, buckets=2)
    for i in range(5):
        # Line 1 is in all documents, line 2 in one of each batch.
        rows = [(1, 10 * (9 - i) + j) for j in range(4)] + [(2, 10 * (9 - i)), (100 + i, 5)]
        runs.add(spark.createDataFrame(rows, "line long, doc_id long"))
    assert [level for level, _ in runs._levels] == [1, 0, 0]
    newest = spark.table(runs._levels[-1][1])
    assert {r.line for r in newest.collect()} == {104}
    assert sorted(map(tuple, runs.common().collect())) == [(1, 93), (2, 90)]
    runs.add(spark.createDataFrame([(1, 500)], "line long, doc_id long"))
    assert sorted(map(tuple, runs.common().collect())) == [(1, 500), (2, 90)]
