"""Lenient and strict parsing of interval bounds and measures.

Both parsers are plain Catalyst expressions (regular expressions and
``try_make_timestamp``), so they stay inside whole-stage code generation and
never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 bound: date, 'T' or one space, HH:MM, optional :SS with an
# optional fraction, then an optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
)

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  'NaN', '1d', '2f' and '1,87' do not match.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Outer white space, Unicode white space (tab, no-break space) included.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text -> UTC timestamp, NULL when the text is not a readable bound.

    Only text matching :data:`TIMESTAMP_PATTERN` is read; text without a zone
    is UTC and an offset is converted to UTC.  Impossible dates or times
    (Feb 30, hour 24, second 60), empty and time-only text give NULL.

    Spark's native string-to-timestamp cast does the conversion.  It needs
    seconds before a zone and reads zone-less text in the session zone, so
    once the pattern has matched (fixed layout: 16 characters of date, hour and
    minute first) the text gets ':00' seconds and a 'Z' zone where they are
    missing, with plain substring operations.
    """
    c = _col(c)
    has_seconds = F.substring(c, 17, 1) == ":"
    has_zone = (F.substring(c, -1, 1) == "Z") | F.substring(c, -6, 1).isin("+", "-")
    text = F.concat(
        F.substring(c, 1, 16),
        F.when(has_seconds, F.lit("")).otherwise(F.lit(":00")),
        F.substr(c, F.lit(17)),
        F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(c.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def unreadable_timestamp(c) -> Column:
    """True when a non-NULL bound does not parse; NULL bounds are not errors."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def strict_timestamp(c, what: str = "bound") -> Column:
    """Like :func:`parse_timestamp`, but a non-NULL unreadable bound fails the job."""
    c = _col(c)
    return F.when(
        unreadable_timestamp(c),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)),
    ).otherwise(parse_timestamp(c))


# The number grammar with ASCII white space around it, which the cast trims itself.
_PADDED_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c) -> Column:
    """Text -> DOUBLE, NULL unless the stripped text is a plain decimal number.

    The common case (ASCII padding) is one pattern check and a native cast;
    only text padded with other Unicode white space is rewritten first.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, OUTER_SPACE_PATTERN, "")
    return (F.when(c.rlike(_PADDED_NUMBER), c.try_cast("double"))
            .when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double")))


def nan_to_null(c) -> Column:
    """NaN is not NULL in Spark: it is counted, kept by coalesce and sorts high."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def iso_text(c) -> Column:
    """Timestamp -> ISO-8601 text with seconds and a +00:00 offset, as in request paths."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ssxxx")
