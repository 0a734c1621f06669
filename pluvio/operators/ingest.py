"""Station-file ingest: header skip, tokenising, cleaning, validation, typing.

``parse_station_lines`` does the shared work once per line: it keeps the
lines of files named ``<station>data.txt``, numbers them within their file
(one shuffle by file path), skips the header and adds the cleaned tokens and
the validity check.  The public operators then project that:

* ``observations``       -- the text observation table (rain as float);
* ``rejected_lines``     -- invalid lines with their position and reason;
* ``typed_observations`` -- month as int, all measures as 32-bit floats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import station_tokens as st
from pluvio.sources.station_lines import (
    HEADER_LINES,
    STATION_FILE_SUFFIX,
    file_name,
    is_station_file,
    number_lines,
    station_of_file,
)

OBSERVATION_COLUMNS = ("city", "yyyy", "mm", "tmax", "tmin", "af", "rain", "sun")
POSITION_COLUMNS = ("file_path", "line_no")
ON_MALFORMED = ("drop", "fail")


def parse_station_lines(
    lines: DataFrame,
    header_lines: int = HEADER_LINES,
    stations: Sequence[str] | None = None,
    number: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Body lines of station files with ``city``, cleaned ``_t_*`` fields, marker
    flags, ``valid`` and ``reason``; ``value`` stays for rejected lines only.  Input columns: ``file_path, byte_offset, value``.

    Lines are tokenised before they are numbered: the parse is computed once
    per line below the numbering window, so later filters on its results
    cannot be inlined back into repeated copies of the parse, and column
    pruning drops whatever a query does not need before the shuffle.
    ``stations`` keeps only the files of those stations (default: all); ``number``
    adds the line numbers (default: ``number_lines``; ``number_long_files`` where a file may exceed a task).
    """
    files = lines.where(is_station_file(F.col("file_path")))
    if stations is not None:
        names = [f"{name}{STATION_FILE_SUFFIX}" for name in stations]
        files = files.where(file_name(F.col("file_path")).isin(names))
    # Tokens, rain and validity are each the one row of an array: explode keeps their many uses
    # from splitting and cleaning the line anew.
    tokens = files.select(
        "file_path",
        "byte_offset",
        "value",
        station_of_file(F.col("file_path")).alias("city"),
        F.explode(F.array(st.raw_tokens(F.col("value")))).alias("_raw"),
    )
    raw, rain = F.col("_raw"), F.col(st.cleaned_name("rain"))
    fields = dict(zip(st.FIELDS, st.cleaned_fields(raw)))
    cleaned = tokens.select("*", F.explode(F.array(fields.pop("rain"))).alias(st.cleaned_name("rain")))
    judged = cleaned.select("*", F.explode(F.array(st.is_valid(raw, rain))).alias("valid"))
    checked = judged.select("*", *fields.values(), *st.marker_flags(raw), st.reject_reason(raw, rain).alias("reason"))
    # Only rejected lines are shown again, so only their text goes through the shuffle.
    number = number or partial(number_lines, n_lines=files.count())
    numbered = number(checked.withColumn("value", F.when(~F.col("valid"), F.col("value"))).drop("_raw"))
    return numbered.where(F.col("line_no") > F.lit(header_lines)).drop("byte_offset")


def _checked(parsed: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    if on_malformed == "drop":
        return parsed.where(F.col("valid"))
    # raise_error inside the filter survives column pruning, so any invalid
    # body line fails the job even when no column of it is read.
    message = F.concat(
        F.lit("malformed station line "),
        F.col("file_path"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    return parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def observations(
    lines: DataFrame,
    on_malformed: str = "drop",
    keep_position: bool = False,
    header_lines: int = HEADER_LINES,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """One row per valid body line: city, yyyy, mm, tmax, tmin, af (text),
    rain (float), sun (text); repeated lines are kept."""
    ok = _checked(parse_station_lines(lines, header_lines, stations), on_malformed)
    extra = [F.col(c) for c in POSITION_COLUMNS] if keep_position else []
    return ok.select("city", *st.text_observation(), *extra)


def typed_observations(
    lines: DataFrame,
    on_malformed: str = "drop",
    keep_position: bool = False,
    header_lines: int = HEADER_LINES,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Same rows as ``observations``; mm as int and the measures as floats
    (a token that is not a decimal number after trimming becomes null).
    ``flags`` names marker flags to keep, such as ``missing_rain``."""
    ok = _checked(parse_station_lines(lines, header_lines), on_malformed)
    extra = [F.col(c) for c in (*(POSITION_COLUMNS if keep_position else ()), *flags)]
    return ok.select("city", *st.typed_observation(), *extra)


def rejected_lines(lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Invalid body lines: file_path, line_no, value (unchanged) and reason."""
    parsed = parse_station_lines(lines, header_lines)
    return parsed.where(~F.col("valid")).select("file_path", "line_no", "value", "reason")


def split_parsed(parsed: DataFrame) -> DataFrame:
    """One dataset holding both outcomes, for a single-pass write partitioned by
    ``status``: observation columns for valid lines, the raw line and reason
    for rejected ones."""
    valid = F.col("valid")
    return parsed.select(
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        "city",
        *[F.when(valid, st.text_field(n)).alias(n) for n in st.FIELDS],
        "file_path",
        "line_no",
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
    )


def union_observations(*tables: DataFrame) -> DataFrame:
    """Observation tables loaded separately, as one table; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), tables)
