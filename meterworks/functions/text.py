"""Normalise names and labels, and parse CSV text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack usage constant, regardless of input length.
_QUOTED_PATTERN = r'"[^"]*+(?:"|\z)'
_RECORD_PART_PATTERN = rf'(?:[^"\r\n]++|\r(?!\n)|{_QUOTED_PATTERN})'
_FIELD_PATTERN = rf'\G,((?:[^",]++|{_QUOTED_PATTERN})*+)'
_BYTE_ORDER_MARK = r"\A\uFEFF"


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` to block filter pushdown, which would otherwise repeat its parsing in every downstream filter."""
    return F.explode(F.array(value))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def snake_case(name: Column | str) -> Column:
    """``Net Consumption (kWh)`` as ``net_consumption_kwh``; null if no ASCII letter or digit remains."""
    normalised = F.btrim(
        F.regexp_replace(ascii_lower(name), "[^a-z0-9]+", "_"), F.lit("_")
    )
    return F.nullif(normalised, F.lit(""))


def clean_label(label: Column | str) -> Column:
    """Trim and lowercase a manually entered label. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))


def has_unclosed_quote(csv_text: Column | str) -> Column:
    """Return true if the text has an odd number of double quotes, which may indicate a truncated download."""
    return (
        F.octet_length(csv_text) - F.octet_length(F.replace(csv_text, F.lit('"')))
    ) % 2 == 1


def first_csv_record(csv_text: Column | str, skip_empty_lines: bool = False) -> Column:
    """Extract the text up to the first unquoted line ending, without any byte order mark. The result may be empty."""
    empty_lines_pattern = r"(?:\r?\n)*+" if skip_empty_lines else ""
    return F.regexp_extract(
        csv_text,
        rf"{_BYTE_ORDER_MARK}?+{empty_lines_pattern}({_RECORD_PART_PATTERN}*+)",
        1,
    )


def csv_records(csv_text: Column | str) -> Column:
    """Split CSV text into non-empty records on LF or CRLF. Quoted fields may contain line breaks."""
    return F.regexp_extract_all(
        F.regexp_replace(csv_text, _BYTE_ORDER_MARK, ""),
        F.lit(f"{_RECORD_PART_PATTERN}++"),
        0,
    )


def csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, r'"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        field.contains('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
