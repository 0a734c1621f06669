"""Small invented station files and helpers that turn them into input rows."""

from __future__ import annotations

import datetime as dt

HEADER = [
    "Example station",
    "Location: invented",
    "A trailing * marks an estimate.",
    "A missing value is written as ---.",
    "A trailing # marks an automatic sensor.",
    "   yyyy  mm   tmax    tmin      af    rain     sun",
    "              degC    degC    days      mm   hours",
]

# Invented monthly values for four stations; they exercise ties, missing
# values, markers, a trailing note and a station with no May.
STATIONS = {
    "aberporth": [
        "   1941   1    ---     ---     ---    74.7     ---",
        "   1941   5   12.6     6.1       1    51.3   198.4",
        "   1942   5   14.1     7.7       0   120.5   210.0#",
        "   1942   6   17.0*   10.2*      0    20.5*   99.5",
        "   1942  12    9.3    -0.4       6    88.0    45.2#  Provisional",
    ],
    "armagh": [
        "   1941   5   13.9     5.8       2     ---   160.1",
        "   1942   5   15.2     6.4       0   120.5   171.3",
        "   1942  11    8.0     1.9       9    30.2    62.0",
    ],
    "bradford": [
        "   1941   5   12.2     4.9       3    44.5   140.0",
        "   1941  10   12.5     6.6       0     9.9    80.7",
        "   1943   5   15.8     6.9       0    61.0   205.9",
    ],
    "cambridge": ["   1942   7   21.4    11.8       0    55.5   180.2"],
    "braemar": [],
}


def file_rows(path: str, lines: list[str], crlf: bool = False) -> list[tuple]:
    """``(file_path, byte_offset, value)`` for the lines of one file."""
    rows, offset = [], 0
    for line in lines:
        value = line + ("\r" if crlf else "")
        rows.append((path, offset, value))
        offset += len(value.encode("utf-8")) + 1
    return rows


def station_file_rows(stations: dict[str, list[str]] = STATIONS, day: str = "2020/01/01") -> list[tuple]:
    rows = []
    for name, body in stations.items():
        rows += file_rows(f"landing/{day}/u1/{name}data.txt", HEADER + body)
    return rows


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, byte_offset long, value string")


def message_rows(topic: str, lines: list[str], start: dt.datetime, per_second: int, offset0: int = 0) -> list[tuple]:
    """Records of one published file: key = line number, one second per ``per_second`` records."""
    out = []
    for i, line in enumerate(lines):
        ts = start + dt.timedelta(seconds=i // per_second)
        out.append((str(i + 1).encode(), line.encode(), topic, 0, offset0 + i, ts, 0))
    return out


MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
)
