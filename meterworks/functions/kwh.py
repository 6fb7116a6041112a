"""Parse kWh values from text and detect missing or non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers: the two used by the provider, plus the common spreadsheet and pandas ones.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's cast also accepts '1d', '1f', 'inf' and hexadecimal, none of which are valid meter readings.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(kwh: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null input."""
    return F.abs(kwh) < math.inf


def finite_or_null(kwh: Column | str) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return F.when(is_finite(kwh), F.col(kwh) if isinstance(kwh, str) else kwh)


def is_missing_text(text: Column | str) -> Column:
    """Return true if the text is null or matches one of ``MISSING_TOKENS`` after trimming spaces."""
    return F.coalesce(F.trim(text).isin(*MISSING_TOKENS), F.lit(True))


def coerce_kwh(text: Column | str, strict: bool = False) -> Column:
    """Parse ``text`` as a finite double, or return null. If ``strict``, invalid non-missing values fail the job.

    The error message omits the text, since misaligned columns can put personal data in this field.
    """
    trimmed = F.trim(text)
    parsed = trimmed.try_cast("double")
    kwh = F.when(trimmed.rlike(_DECIMAL_PATTERN) & is_finite(parsed), parsed)
    return (
        kwh.when(~is_missing_text(text), F.raise_error("kWh text is not a number"))
        if strict
        else kwh
    )
