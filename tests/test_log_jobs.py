"""Loading from and publishing to a log, over several runs and broken ones."""

import datetime as dt
import random

import pytest

from pluvio.plans import publishing
from tests.fixtures import  file_rows, lines_df, station_file_rows


def test_a_stopped_publish_goes_on_without_repeats(spark, scratch):
    rows = station_file_rows()
    lines = lines_df(spark, rows + rows[:1]).repartition(3)
    log = publishing.StoredLog(spark, f"{scratch}/log")
    publishing.publish_in_order(lines, log, together=7, most_parts=2)
    assert log.end() == 14
    # An incomplete part, as a broken run leaves it.
    log.read().limit(3).write.parquet(f"{scratch}/log/from=14")
    import os

    os.rename(f"{scratch}/log/from=14/_SUCCESS", f"{scratch}/left_over")
    publishing.publish_in_order(lines, log, together=20)
    publishing.publish_in_order(lines, log)
    want = [(i, str(n + 1).encode(), v.encode()) for i, (n, v) in enumerate((n, v) for p in sorted({r[0] for r in rows}) for n, v in enumerate(r[2] for r in rows if r[0] == p))]
    assert sorted((r.offset, bytes(r.key), bytes(r.value)) for r in log.read().collect()) == want
    files = sorted(map(tuple, publishing.published_files(log).collect()))
    assert files[0][2] == 0 and all(b[2] == a[3] + 1 for a, b in zip(files, files[1:]))
    # A file that comes later, though its path is the first, follows the others.
    publishing.publish_in_order(lines.unionByName(lines_df(spark, file_rows("a/xdata.txt", ["1", "2"]))), log)
    assert ("a/xdata.txt", 2, len(want), len(want) + 1) in set(map(tuple, publishing.published_files(log).collect()))
