"""Threshold bands for intensity values and fuel factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intensity bands in gCO2/kWh: upper bounds (inclusive) and labels; values
# above the last bound are 'very high'.
INTENSITY_BANDS = ((100, "low"), (200, "moderate"), (300, "high"))
INTENSITY_TOP = "very high"

# Fuel factor bands in gCO2/kWh; values above 400 are 'high'.
FACTOR_BANDS = ((150, "low"), (400, "medium"))
FACTOR_TOP = "high"

MISSING_LABEL = "unknown"


def band(c, bounds: Sequence[tuple[float, str]], top: str, missing: str = MISSING_LABEL) -> Column:
    """Label a number by the first bound it does not exceed; NULL or NaN is ``missing``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull() | F.isnan(c), F.lit(missing))
    for bound, label in bounds:
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def intensity_level(c) -> Column:
    return band(c, INTENSITY_BANDS, INTENSITY_TOP)


def factor_level(c) -> Column:
    return band(c, FACTOR_BANDS, FACTOR_TOP)
