"""Run date calculations and the object names and labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.text import ascii_lower

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
OBJECT_SUFFIX = ".parquet"


def export_date_range(run_date: Column | str) -> tuple[Column, Column]:
    """Return the start and end dates of a run's export, which covers the two days before the run."""
    return F.date_sub(run_date, 2), landing_day_for_run(run_date)


def landing_day_for_run(run_date: Column | str) -> Column:
    """Return the date that a run ingests: the day before ``run_date``."""
    return F.date_sub(run_date, 1)


def day_key(day: Column | str) -> Column:
    """Format a date as a ``yyyyMMdd`` key, e.g. ``20210109``."""
    return F.date_format(day, "yyyyMMdd")


def form_text(day: Column | str) -> Column:
    """Format a date for the provider's export form, e.g. ``9 Jan 2021``."""
    return F.date_format(day, "d MMM yyyy")


def day_object_name(day: Column | str) -> Column:
    """``20210109.parquet``, the name under which a day is landed."""
    return F.concat(day_key(day), F.lit(OBJECT_SUFFIX))


def range_label(first_day: Column | str, last_day: Column | str) -> Column:
    """``20201003-20210110``, the label under which a history is landed."""
    return F.concat(day_key(first_day), F.lit("-"), day_key(last_day))


def parse_form_date(
    day: Column | str, month: Column | str, year: Column | str
) -> Column:
    """Parse a date from three form fields, e.g. ``03``, ``Aug`` and ``2020``. Return null if it is invalid.

    Surrounding spaces are ignored, the month is case-insensitive and the day's leading zero is optional.
    """
    day, year = F.trim(day), F.trim(year)
    month_number = F.array_position(
        F.lit(list(MONTH_NAMES)), ascii_lower(F.trim(month))
    )
    is_well_formed = (
        day.rlike(r"\A\d\d?\z") & year.rlike(r"\A(?!0000)\d{4}\z") & (month_number > 0)
    )
    return F.when(
        is_well_formed, F.concat_ws("-", year, month_number, day).try_cast("date")
    )
