"""Test which raw downloads are safe to delete. All files are synthetic."""

from collections import Counter, defaultdict

from meterworks import cli
from meterworks.jobs.landing import staging
from meterworks.plans import exports
from meterworks.schemas import KWH, KWH_HEADER, METER_ID, TIME, TIME_HEADER
from meterworks.sources.tables import load_table
from tests.frames import NAN, at, create_df, local, tuples
from tests.test_chains import parse_day, parse_finite_decimals
from tests.test_csv_exports import expected_records
from tests.test_ingest import write_export, report


def test_purge_statuses_match_reference_implementation(spark, small_data):
    files = tuples(load_table(spark, small_data, "csv_files"))
    stored_kwh = defaultdict(set)
    for meter, time, kwh in tuples(
        load_table(spark, small_data, "readings"), METER_ID, TIME, KWH
    ):
        stored_kwh[meter, time].add(kwh)
    expected = []
    for file_id, meter, name, text in files:
        records = [
            record[2:] for record in expected_records([(file_id, meter, name, text)])
        ]
        kwh_pairs = [
            (stored_kwh[meter, at(time)], parse_finite_decimals([kwh]))
            for time, kwh in records
            if parse_day(time)
        ]
        n_stored = sum(
            bool(stored) and stored >= set(map(float, parsed))
            for stored, parsed in kwh_pairs
        )
        # Append a dummy record to distinguish a readable file with no records from an unreadable file.
        if any(expected_records([(file_id, meter, name, text and f"{text}\nx,x")])):
            status = "pending" if n_stored < len(records) else "purged"
            expected.append((file_id, meter, status, len(records), n_stored))
        else:
            expected.append(
                (
                    file_id,
                    meter,
                    "unreadable" if name.endswith(".csv") else "ignored",
                    None,
                    None,
                )
            )
    assert tuples(exports.purge_stored_downloads(spark, small_data)) == expected


def test_lists_only_fully_staged_files_without_deleting_any(spark, space):
    first_hour = "2021-01-11 00:00"
    second_hour = "2021-01-11 01:00"
    folder = space.path("downloads")
    readings = [
        (0, 0, first_hour, 1.5),
        (0, 0, first_hour, -0.0),
        (0, 0, second_hour, NAN),
        (7, 0, second_hour, 2.0),
    ]
    staging(space.table("staging")).replace(create_df(spark, "readings", readings))
    stored = {
        "a.csv": [
            (first_hour, " 15e-1"),
            (first_hour, "1.50"),
            (first_hour, "0"),
            (second_hour, "N/A"),
        ],
        "no records.csv": [],
    }
    stored["meter_id=7/a.csv"] = [(second_hour, "2")]
    pending = {
        "other number.csv": [(first_hour, "1.5"), (second_hour, "2")],
        "other hour.csv": [("2021-01-12 00:00", "")],
    }
    pending |= {
        "bad time.csv": [(f"{first_hour}:00", "1.5")],
        "meter_id=8/a.csv": [(first_hour, "1.5")],
    }
    paths = {
        name: write_export(folder, name, rows)
        for name, rows in {**stored, **pending, "a.CSV": []}.items()
    }
    (local(folder) / "cut off.csv").write_text(f'{TIME_HEADER},{KWH_HEADER}\n"')

    def get_deletable_paths(output_name):
        path_args = (
            "--downloads",
            folder,
            "--staging",
            space.table("staging"),
            "--audit",
            space.root,
        )
        cli.main(
            ["deletable-downloads", *path_args, "--output", space.path(output_name)]
        )
        return {
            local(path)
            for (path,) in tuples(spark.read.parquet(space.path(output_name)), "path")
        }

    assert get_deletable_paths("first") == {paths[name] for name in stored} and all(
        path.exists() for path in paths.values()
    )
    audit_rows = report(
        spark,
        space.root,
        "download_verdicts",
        "file_id",
        "status",
        "n_records",
        "n_stored",
    )
    assert Counter(row[1] for row in audit_rows) == {
        "stored": 3,
        "pending": 4,
        "ignored": 1,
        "unreadable": 1,
    }

    paths["a.csv"].unlink()
    assert get_deletable_paths("second") == {paths[name] for name in stored} - {
        paths["a.csv"]
    }
    assert (
        report(
            spark,
            space.root,
            "download_verdicts",
            "file_id",
            "status",
            "n_records",
            "n_stored",
        )
        == audit_rows
    )
