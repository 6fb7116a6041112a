"""Schema-valid edge-case rows for every table. All names, addresses and corrupted texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from meterworks.sources.tables import table_path
from tests.frames import INF, NAN, arrow_table

_PERSON = ("0001", 'Ann "Test" Example, Jr', "1 Sample Way")


def _day(meter_id: int, account_id: int, day: str, values: list) -> list[tuple]:
    return [
        (meter_id, account_id, f"{day} {hour:02}:00", value)
        for hour, value in enumerate(values)
    ]


_VARYING = [hour / 10 for hour in range(24)]

_READINGS = [
    # Positive and negative means that are exact rounding ties, and values with more than two decimal places.
    *_day(1, 1, "2020-12-01", [0.1, 0.15]),
    *_day(1, 1, "2020-12-02", [-0.1, -0.15]),
    *_day(1, 1, "2020-12-03", [1.005]),
    *_day(1, 1, "2020-12-04", [0.001, 0.002, 0.002, None]),
    *_day(1, 1, "2020-12-08", [123456789.12, -0.004, 1e-9]),
    # A meter with only null or non-finite values, and a meter that appears under two accounts.
    *_day(2, 1, "2020-12-01", [None, NAN, INF, -INF]),
    *_day(3, 1, "2020-12-01", [0.5, None]),
    *_day(3, 2, "2020-12-01", [0.7, None, 0.2]),
    # The autumn DST overlap with two and three distinct values, the spring DST gap, and non-hour-aligned timestamps.
    *[(4, 2, "2020-11-01 01:00", value) for value in (0.3, 0.3, 0.4)],
    *[(4, 2, "2020-11-01 01:30", value) for value in (0.1, 0.2, 0.3, NAN)],
    *[(4, 2, "2020-11-01 02:00", value) for value in (0.0, -0.0, None)],
    *[
        (5, 2, f"2021-03-14 {time}", 0.25)
        for time in ("01:59:59.999999", "02:00", "02:30", "03:00")
    ],
    # Negative IDs, with timestamps that start before the Unix epoch and cross a year boundary.
    (-6, -3, "1969-12-31 22:30", 1.0),
    (-6, -3, "1970-01-01 02:00", 2.0),
    # Duplicate days differing only in the sign of zero, a constant-value day, and stuck readings across midnight.
    *_day(7, 4, "2020-12-05", _VARYING),
    *_day(8, 4, "2020-12-05", [-0.0, *_VARYING[1:]]),
    *_day(8, 4, "2020-12-06", [2.3] * 24),
    *_day(7, 4, "2020-12-06", [2.3] * 24),
    # Gaps of exactly six and seven hours, containing null or NaN placeholders.
    *_day(9, 5, "2020-12-07", [1.0, *[None] * 6, 8.0, *[NAN] * 7, 2.0]),
    # Enough history for alerting, and a day whose only reading is deleted by a revision.
    *[
        row
        for day in range(10, 18)
        for row in _day(10, 6, f"2020-12-{day}", [1.0] * 23 + [2.0])
    ],
    (11, 7, "2021-02-20 05:00", 3.0),
]

_METERS = [
    (1, 1, " ÉCLUSE ", "House ", None, None, 1),
    (2, 1, "écluse", "house", "2020-12-01", "2020-12-01", 3),
    (3, 1, "ALL", "all", "2020-12-05", "2020-11-01", 2),
    (4, 2, "", "unknown", None, "2020-11-02", 2),
    (5, 2, None, None, "2021-01-14", None, 999),
    (7, 4, "Écluse", "house", "2020-12-06", "2021-01-13", 5),
    (8, 4, "Écluse", "house", "2030-01-01", None, 5),
    (10, 6, "Écluse", " HOUSE", None, None, 7),
]

_EXPORT_FILES = [
    (1, 1, "2021-01-12", "usage_export.csv", "2021-01-12 08:00"),
    (2, 1, "2021-01-12", "usage_export (1).csv", "2021-01-12 08:00"),
    (3, 1, "2021-01-12", "usage_export.csv\n", "2021-01-12 09:00"),
    (4, 1, "2021-01-13", "usage_export_b.csv", "2021-01-12 07:59:59.999999"),
    (5, 2, "2021-01-12", "report.csv", "2021-01-12 08:00"),
    (6, 3, "2021-01-12", "usage_export_empty.csv", "2021-01-12 08:00"),
    (7, 4, "2021-01-13", "usage_export_bad.csv", "2021-01-13 08:00"),
    (8, 10, "2021-01-17", "usage_export.csv", "2021-01-17 08:00"),
]

_EDGE_CASE_TIMES = [
    "2021-01-12 24:00",
    "2021-02-30 00:00",
    "2021-01-12 10:60",
    "2021-01-12 10:00\n",
    "2021-01-12 1:00",
    "",
    "２０２１-01-12 10:00",
    "2021-01-12 10:00Z",
    "13/01/2021 05:00",
    "1/12/2021 05:00",
    "01/12/2021 05:00",
    None,
    " 2021-01-12T7:05:09 ",
    "2021-01-12 10:00:60",
    "2021-01-12T",
    "2021-01-12",
    "\t2021-01-12 10:00",
]
_EDGE_CASE_KWH = [
    ".5",
    "5.",
    "+1e1",
    "1E-2",
    "-0",
    " 2 ",
    "1e999",
    "1d",
    "inf",
    "0x10",
    "1,5",
    "１.５",
    "1.5\n",
    "\t1",
    ".",
    "e5",
    "N/a",
    " N/A ",
    "#N/A N/A",
    "",
    "  ",
    None,
    "1e-999",
    'x ANN "test" example, JR',
    "0001",
]

_EXPORT_LINES = [
    (1, "2021-01-11 00:00", "0.50"),
    (1, "2021-01-11 01:00", "N/A"),
    (1, "2021-01-11 02:00", "1"),
    (2, "2021-01-11 00:00", "0.5"),
    (2, "2021-01-11 01:00", "0.2"),
    (2, "2021-01-11 01:00", "N/A"),
    (2, "2021-01-11 02:00", "n/a"),
    (2, "2021-01-11 02:00", "n/a"),
    (2, "2021-01-10 junk", "1"),
    (3, "2021-01-11 00:00", "9"),
    (4, "2021-01-11 02:00", "1.005"),
    (4, "2021-01-12 00:00", None),
    (4, "2021-01-12 00:00", None),
    (4, "2021-01-09 00:00", "1"),
    (5, "2021-01-11 00:00", "1"),
    (99, "2020-01-01 00:00", "1"),
    (99, "1 sample way", "1"),
    (8, "2021-01-16 00:00", "1.05"),
    (8, "2021-01-16 01:00", "1.051"),
    *[(7, time, "1") for time in _EDGE_CASE_TIMES],
    *[
        (4, f"2021-01-12 05:{minute:02}", text)
        for minute, text in enumerate(_EDGE_CASE_KWH)
    ],
]

_HISTORY_LINES = [
    *[(1, time, "1") for time in _EDGE_CASE_TIMES],
    *[(2, "2020-12-01 00:00", text) for text in _EDGE_CASE_KWH],
    *[
        (3, time, "0.3")
        for time in (
            "2020-11-01 01:00",
            "2020-11-01T01:00",
            "11/01/2020 01:00",
            "2020-11-01 01:59:59",
        )
    ],
    *[
        (3, time, "n/a")
        for time in (
            "2021-03-14 02:30",
            "03/14/2021 02:00",
            "2021-03-14 3:00",
            "2020-11-01 02:00",
        )
    ],
    *[
        (4, time, " 1e0 ")
        for time in (
            "2020-08-02 23:59:59",
            "2020-08-03",
            "2021-01-10 23:59:59",
            "2021-01-11",
        )
    ],
]

_REQUESTS = [
    (1, 1, " 1", "dEc ", "2020", "01", "Dec", "2020"),
    (2, 1, "30", "Nov", "2020", "3", "DEC", "2020"),
    (3, 1, "29", "Feb", "2021", "1", "Mar", "2021"),
    (4, 1, "001", "Dec", "2020", "1", "December", "2020"),
    (5, 1, "２", "Dec", "2020", None, "Dec", "2020"),
    (6, 2, "2", "Dec", "2020", "1", "Dec", "2020"),
    (7, -6, "31", "Dec", "1900", "31", "Dec", "2100"),
    (8, 1, "1\n", "Dec", "2020", "1", "12", "2020"),
]

_LANDING = [
    (1, "20210111.parquet", "2021-01-11 09:00", "2021-01-11 00:00", 9.0),
    (2, "20210111.parquet", "2021-01-11 09:00", "2021-01-11 00:00", INF),
    (2, "20210101-20210111.parquet", "2021-01-11 08:00", "2021-01-11 00:00", 1.005),
    (2, "20210101-20210111.parquet", "2021-01-11 09:00", "2021-01-10 00:00", None),
    (2, "20210101-20210111.parquet", "2021-01-11 08:00", "2021-01-10 00:00", 0.25),
    (3, "20210110.parquet", "2021-01-11 09:00", None, 1.0),
    (3, "20210110.parquet", "2021-01-11 09:00", "2021-01-10 00:00", NAN),
    (3, "a b=c/%41.parquet", "2021-01-11 08:00", "2021-01-10 00:00", 2.0),
    (3, "", "2021-01-11 09:00", "2021-01-10 00:00", None),
    (5, "20210314.parquet", "2021-03-15 09:00", "2021-03-14 02:30", -0.125),
]

_REVISIONS = [
    (1, 11, "2021-02-20 05:00", 1.0, True, "2021-02-21 00:00"),
    (2, 4, "2020-11-01 01:00", 5.0, False, "2020-11-03 00:00"),
    (2, 4, "2020-11-01 01:00", 5.0, False, "2020-11-03 00:00"),
    (3, 4, "2020-11-01 01:00", INF, False, "2020-11-03 00:00"),
    (4, 4, "2020-11-01 01:00", None, True, "2020-11-02 00:00"),
    (5, 12, "2021-03-14 02:30", 0.125, False, "2021-03-14 02:30"),
    (6, 12, "2021-04-01 00:00", 1.0, True, "2021-04-02 00:00"),
]

_MESSAGES = [
    # A message resent under a different account, and one resent with an invalid value.
    (1, 1, 1, "2021-01-16 00:00", 0.1, "2021-01-16 00:15"),
    (2, 1, 2, "2021-01-16 00:00", 0.0005, "2021-01-16 00:15"),
    (3, 1, 1, "2021-01-16 23:45", 0.3, "2021-01-17 00:00"),
    (4, 1, 1, "2021-01-16 23:45", NAN, "2021-01-17 01:00"),
    # Messages exactly at and just past the lateness and inactivity thresholds.
    (5, 2, 1, "2021-01-16 00:07", 0.2, "2021-01-16 03:00"),
    (6, 2, 1, "2021-01-16 00:07", 0.9, "2021-01-16 03:00:00.000001"),
    (6, 2, 1, "2021-01-16 00:07", 0.9, "2021-01-16 03:00:00.000001"),
    (7, 2, 1, "2021-01-16 01:00", 0.9, "2021-01-16 04:00:00.500001"),
    (8, 3, 1, None, None, "2021-01-16 00:00"),
    # Values at and just above the alert threshold, and hourly totals differing from the export by 0.05 and by more.
    (9, 10, 6, "2021-01-17 00:00", 1.0, "2021-01-17 00:15"),
    (10, 10, 6, None, 1.001, "2021-01-17 00:15"),
    (10, 10, 6, None, 1.001, "2021-01-17 00:15"),
    *[
        (
            20 + n,
            10,
            6,
            f"2021-01-16 0{n // 4}:{n % 4 * 15:02}",
            0.25,
            "2021-01-16 02:00",
        )
        for n in range(8)
    ],
]


def _build_numbered_rows(lines: list[tuple]) -> list[tuple]:
    return [
        (key, line_number, *_PERSON, time, kwh)
        for line_number, (key, time, kwh) in enumerate(lines, 1)
    ]


ROWS = {
    "readings": _READINGS,
    "meters": _METERS,
    "export_files": _EXPORT_FILES,
    "export_rows": _build_numbered_rows(_EXPORT_LINES),
    "history_rows": _build_numbered_rows(_HISTORY_LINES),
    "csv_files": [],
    "range_requests": _REQUESTS,
    "landing_rows": _LANDING,
    "reading_revisions": _REVISIONS,
    "meter_feed": _MESSAGES,
}


def copy_with_edge_cases(data_dir: str, target_dir: str) -> None:
    """Copy the tables from ``data_dir`` to ``target_dir``, appending the edge-case rows."""
    for table_name, rows in ROWS.items():
        edge_case_table = arrow_table(table_name, rows)
        source_table = pq.read_table(table_path(data_dir, table_name)).cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            table_path(target_dir, table_name),
        )
