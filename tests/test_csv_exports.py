"""Test the CSV reader against a character-by-character reference parser. All names and corrupt files are synthetic."""

import csv
import io
import random
import re

import pytest

from meterworks.jobs.ingest import scan_uploads
from meterworks.operators.csv_exports import normalize_columns
from meterworks.plans import exports
from meterworks.schemas import KWH_HEADER, TIME_HEADER
from meterworks.sinks.folders import get_audit_path
from meterworks.sources.tables import load_table, table_path
from tests.frames import arrow_table, append_parquet_file, create_df, tuples

HEADER = f"{TIME_HEADER},{KWH_HEADER}"


def reference_parse_csv(text):
    """Parse CSV text into one (fields, is_empty_line) tuple per record."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    in_quotes = False
    start = 0
    index = 0
    while index < len(text):
        char = text[index]
        line_ending = re.compile("\r?\n").match(text, index)
        if char == '"' and in_quotes and text[index + 1 : index + 2] == '"':
            fields[-1] += '"'
            index += 1
        elif char == '"':
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        elif line_ending and not in_quotes:
            records.append((fields, index == start))
            fields = [""]
            start = line_ending.end()
            index = line_ending.end() - 1
        else:
            fields[-1] += char
        index += 1
    return [*records, (fields, start == len(text))]


def expected_records(files):
    for file_id, _, name, text in files:
        if text is None or not name.endswith(".csv") or text.count('"') % 2:
            continue
        header, *records = [
            fields for fields, is_empty in reference_parse_csv(text) if not is_empty
        ] or [[]]
        if TIME_HEADER in header and KWH_HEADER in header:
            for row_number, fields in enumerate(records, 1):
                fields = fields + [""] * len(header)
                yield file_id, row_number, *(
                    fields[header.index(name)] or None
                    for name in (TIME_HEADER, KWH_HEADER)
                )


def expected_headers(files):
    for file_id, _, _, text in files:
        raw_names = reference_parse_csv(text)[0][0] if text else []
        names = [
            re.sub("[^A-Za-z0-9]+", "_", name).lower().strip("_") or None
            for name in raw_names
        ]
        for index, name in enumerate(names):
            yield file_id, index + 1, raw_names[
                index
            ], name, name is not None and names.count(name) > 1


@pytest.fixture(scope="module")
def files(spark, small_data):
    rng = random.Random(7)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "é",
        "\\",
        "$1",
        "\ufeff",
    ]
    prefixes = [
        "",
        "\ufeff",
        "\n",
        HEADER,
        HEADER + "\n",
        f'\ufeff\r\nx,"{KWH_HEADER}",{TIME_HEADER},{KWH_HEADER}\r\n',
    ]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    long_field = '"' + 'x"",\n' * 50_000 + '"'
    texts += [None, "", f"{HEADER}\n{long_field},1\n"]
    generated = [(file_id, 1, "upload.csv", text) for file_id, text in enumerate(texts)]
    return [
        *generated,
        (-1, 1, "upload.CSV", f"{HEADER}\na,b"),
        *tuples(load_table(spark, small_data, "csv_files")),
    ]


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    append_parquet_file(
        table_path(folder, "csv_files"), arrow_table("csv_files", files)
    )
    return folder


def test_records_match_reference_parser(spark, files, data_dir):
    assert tuples(exports.scan_raw_csv(spark, data_dir)) == sorted(
        expected_records(files)
    )


def test_headers_match_reference_parser(spark, files, data_dir):
    assert tuples(exports.normalize_columns(spark, data_dir)) == sorted(
        expected_headers(files)
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips_in_any_column_order(spark, space, quoting):
    values = [('x "y", z', " 1.5 "), ("line\nbreak", '"'), ("\r\n", ",")]
    uploads = []
    for file_id, columns in enumerate(
        [["Holder", TIME_HEADER, KWH_HEADER], [KWH_HEADER, "Holder", TIME_HEADER]]
    ):
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, columns, quoting=quoting)
        writer.writeheader()
        writer.writerows(
            {"Holder": 'Example, "Ann"', TIME_HEADER: time, KWH_HEADER: kwh}
            for time, kwh in values
        )
        uploads.append((file_id, 1, "upload.csv", buffer.getvalue()))
    records_df = scan_uploads(
        create_df(spark, "csv_files", uploads), space.root, "test"
    )
    assert tuples(records_df) == [
        (file_id, n, *pair) for file_id in (0, 1) for n, pair in enumerate(values, 1)
    ]


def test_rejected_files_are_audited_with_reason_and_missing_columns(spark, space):
    texts = [
        None,
        f'{HEADER}\n"cut off',
        f"Holder,{TIME_HEADER}\nAnn Example,x",
        "<html>",
        HEADER,
    ]
    uploads_df = create_df(
        spark, "csv_files", [(n, 1, "upload.csv", text) for n, text in enumerate(texts)]
    )
    scan_uploads(uploads_df, space.root, "test")
    assert tuples(spark.read.parquet(get_audit_path(space.root, "rejected_files"))) == [
        (0, "no_content", "test"),
        (1, "unclosed_quote", "test"),
        (2, f"absent_column: {KWH_HEADER}", "test"),
        (3, f"absent_column: {TIME_HEADER}, {KWH_HEADER}", "test"),
    ]


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    renamed_df = normalize_columns(df.toDF(TIME_HEADER, KWH_HEADER))
    assert renamed_df.columns == ["interval_start_date_time", "net_consumption_kwh"]
    with pytest.raises(ValueError, match="Account Number"):
        normalize_columns(df.toDF("Account Number", "account_number"))
