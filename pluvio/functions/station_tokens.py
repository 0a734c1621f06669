"""Expressions that tokenise, clean, validate and type one station-file line.

A station line holds year, month, mean max and min temperature, air-frost
days, rain and sunshine, separated by runs of the space character.  The
cleaning rules are:

1. split on the space character only (tab, CR and no-break space are not
   separators) and drop empty tokens;
2. a token equal to ``---`` once code points up to U+0020 are trimmed from
   both ends becomes ``"0"`` (missing value);
3. a token that then contains ``#`` or ``*`` loses its last character
   (quality marker);
4. a line is valid with at least 7 tokens and the rain token (the 6th) a
   plain decimal number (``5.`` and ``.5`` are); the rain becomes a 32-bit float.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation fields in token order; city comes from the file or topic name.
FIELDS = ("yyyy", "mm", "tmax", "tmin", "af", "rain", "sun")
MEASURES = ("tmax", "tmin", "af", "rain", "sun")
MIN_TOKENS = 7
RAIN_INDEX = 5

# Code points up to U+0020, the set that Java's String.trim removes.  Patterns
# end in \z: Java's $ would also match before a trailing CR.
_LOW = r"[\x00-\x20]"
MISSING_TOKEN = rf"^{_LOW}*---{_LOW}*\z"
# An optional sign and digits with at most one point among, before or behind them.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL = rf"^{_DECIMAL}\z"
INTEGER = r"^[+-]?[0-9]+\z"

REASON_TOO_FEW = "too_few_tokens"
REASON_BAD_RAIN = "bad_rain"


def raw_tokens(line: Column) -> Column:
    """Tokens of a line split on U+0020 with empty tokens removed."""
    return F.array_remove(F.split(line, " +"), "")


def is_missing(token: Column) -> Column:
    """True when the raw token is the missing marker ``---`` (trimmed)."""
    # Patterns take most of a line's time, so only tokens that may match are tried.
    return token.contains("---") & token.rlike(MISSING_TOKEN)


def clean_token(token: Column) -> Column:
    """Missing fill, then quality-marker strip, in that order."""
    marked = token.contains("#") | token.contains("*")
    return F.when(is_missing(token), F.lit("0")).when(marked, F.left(token, F.length(token) - 1)).otherwise(token)


def token(tokens: Column, index: int) -> Column:
    """0-based element, null when the array is too short."""
    return F.get(tokens, index)


def cleaned_name(field: str) -> str:
    """Column name of a cleaned token."""
    return f"_t_{field}"


def cleaned_fields(raw: Column) -> list[Column]:
    """The seven cleaned tokens as separate columns (``_t_yyyy`` ... ``_t_sun``),
    so column pruning keeps only the fields a query reads."""
    return [clean_token(token(raw, i)).alias(cleaned_name(f)) for i, f in enumerate(FIELDS)]


def marker_flags(raw: Column) -> list[Column]:
    """What the raw measure tokens say beside their values: missing rain, sun, temperature
    or any measure, an estimate, a sensor's sunshine."""
    measures = [token(raw, i) for i in range(2, MIN_TOKENS)]
    rain, sun = measures[3:]
    return [
        is_missing(rain).alias("missing_rain"),
        is_missing(sun).alias("missing_sun"),
        (is_missing(measures[0]) | is_missing(measures[1])).alias("missing_temp"),
        reduce(or_, map(is_missing, measures)).alias("missing_any"),
        reduce(or_, [t.contains("*") for t in measures]).alias("estimated"),
        sun.contains("#").alias("sensor_sun"),
    ]


def is_valid(raw: Column, rain: Column) -> Column:
    """At least seven tokens and a decimal (cleaned) rain token."""
    return (F.size(raw) >= MIN_TOKENS) & F.coalesce(rain.rlike(DECIMAL), F.lit(False))


def reject_reason(raw: Column, rain: Column) -> Column:
    """Why a line is rejected, or null for a valid line."""
    return (
        F.when(F.size(raw) < MIN_TOKENS, F.lit(REASON_TOO_FEW))
        .when(~rain.rlike(DECIMAL), F.lit(REASON_BAD_RAIN))
    )


def to_float(text: Column) -> Column:
    """32-bit float of a trimmed decimal token, else null."""
    # Without letters (1e5, 1f, 0x1p3, NaN) the cast takes the same numbers as ``DECIMAL``, and trims as we do.
    return F.when(F.lower(text) == F.upper(text), text.try_cast("float"))


def to_int(text: Column) -> Column:
    """Integer of a trimmed integer token, else null."""
    # The cast alone would also trim U+007F.
    return F.when(~text.contains("\x7f"), text.try_cast("int"))


def text_field(name: str) -> Column:
    """One observation field from its cleaned column: rain as float, others as text."""
    c = F.col(cleaned_name(name))
    return c.try_cast("float") if name == "rain" else c


def text_observation() -> list[Column]:
    """The seven text/float observation columns from the cleaned columns."""
    return [text_field(name).alias(name) for name in FIELDS]


def typed_observation() -> list[Column]:
    """yyyy as text, mm as int, the five measures as 32-bit floats."""
    cols = [F.col(cleaned_name("yyyy")).alias("yyyy"), to_int(F.col(cleaned_name("mm"))).alias("mm")]
    for name in MEASURES:
        cols.append(to_float(F.col(cleaned_name(name))).alias(name))
    return cols
