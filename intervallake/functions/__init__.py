"""Column expressions: parsing, banding, calendar parts and name cleaning."""

from intervallake.functions.bands import (
    FACTOR_BANDS, INTENSITY_BANDS, band, factor_level, intensity_level,
)
from intervallake.functions.calendar import calendar_columns, weekday_name
from intervallake.functions.parsing import (
    iso_text, nan_to_null, parse_number, parse_timestamp, strict_timestamp,
    unreadable_timestamp,
)

__all__ = [
    "FACTOR_BANDS", "INTENSITY_BANDS", "band", "factor_level", "intensity_level",
    "calendar_columns", "weekday_name",
    "iso_text", "nan_to_null", "parse_number", "parse_timestamp",
    "strict_timestamp", "unreadable_timestamp",
]
