"""Streams end in the same tables however their input is ordered, cut into batches, interrupted and replayed."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterworks.plans import streams_sql
from meterworks.schemas import KWH, METER_ID, TABLE_SCHEMAS
from meterworks.sources.streams import file_stream
from meterworks.sources.tables import load_table, table_path
from meterworks.streaming import exports, feed, readings
from meterworks.streaming.runner import StreamRun
from tests import odd_rows
from tests.compare import assert_same_table, connect
from tests.frames import arrow_table, append_parquet_file, local, tuples

# For each job: the table it streams, the table it reads beside that, and the side tables it keeps.
JOBS = {
    readings.stream_daily_rollups: ("readings", None, []),
    readings.stream_apply_revisions: ("reading_revisions", None, ["winners"]),
    exports.stream_export_quality: ("export_rows", "export_files", ["exports"]),
    feed.stream_hourly_kwh: ("meter_feed", None, ["intervals", "late"]),
    feed.stream_rolling_demand: ("meter_feed", None, ["intervals"]),
    feed.stream_latest_reading: ("meter_feed", None, []),
    feed.stream_meter_silences: ("meter_feed", None, ["spans"]),
    feed.stream_usage_alerts: ("meter_feed", "readings", []),
}


class FailAfterWrite(StreamRun):
    """Fails once a batch is written but before Spark has noted that, so the next run replays it."""

    def start(self, stream, write_batch, output_mode="append"):
        def write_and_stop(batch, batch_id):
            write_batch(batch, batch_id)
            raise RuntimeError("stopped")

        return super().start(stream, write_and_stop, output_mode)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("streamed"))
    for name, rows in odd_rows.ROWS.items():
        pq.write_table(arrow_table(name, rows), table_path(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_order_batches_and_replays_do_not_matter(spark, space, data_dir, job):
    streamed, stored, side_tables = JOBS[job]
    inbox = space.path("inbox")
    run = space.stream_run()

    def catch_up(run):
        stream = file_stream(spark, inbox, TABLE_SCHEMAS[streamed])
        beside = [load_table(spark, data_dir, stored)] if stored else []
        job(
            stream, *beside, *map(space.table, [*side_tables, "result"]), run
        ).awaitTermination()

    # Neighbouring rows are copies, resends or corrections of each other; alternating them splits every such pair.
    rows = odd_rows.ROWS[streamed]
    first, second = random.Random(job.__name__).sample([rows[::2], rows[1::2]], 2)
    append_parquet_file(inbox, arrow_table(streamed, first))
    catch_up(run)
    append_parquet_file(inbox, arrow_table(streamed, second))
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up(FailAfterWrite(run.checkpoint_folder))
    catch_up(run)

    expected = (
        connect(data_dir)
        .sql(getattr(streams_sql, job.__name__.upper()))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_table(
        space.read("result").select(*expected.column_names).toArrow(), expected
    )
    if "late" in side_tables:
        assert tuples(space.read("late"), "message_id") == [(6,), (7,)]


def test_a_withdrawal_deletes_the_hour_and_an_older_revision_does_not_bring_it_back(
    spark, space
):
    def in_force_after(revision_id, withdrawn, issued_at):
        revision = (revision_id, 1, "2021-01-01 00:00", 1.0, withdrawn, issued_at)
        append_parquet_file(
            space.path("inbox"), arrow_table("reading_revisions", [revision])
        )
        stream = file_stream(
            spark, space.path("inbox"), TABLE_SCHEMAS["reading_revisions"]
        )
        tables = space.table("winners"), space.table("in_force")
        readings.stream_apply_revisions(
            stream, *tables, space.stream_run()
        ).awaitTermination()
        return tuples(space.read("in_force"), "revision_id")

    assert in_force_after(1, False, "2021-01-02") == [(1,)]
    assert in_force_after(2, True, "2021-01-04") == []
    assert in_force_after(3, False, "2021-01-03") == []


@pytest.mark.parametrize(
    "job, names",
    [
        (feed.stream_latest_reading, ["result"]),
        (feed.stream_meter_silences, ["spans", "result"]),
    ],
)
def test_a_batch_of_one_meter_leaves_older_files_alone(spark, space, job, names):
    def files_after(meters, *times):
        append_parquet_file(
            space.path("inbox"),
            arrow_table(
                "meter_feed", [(1, m, 1, t, 1.0, t) for m in meters for t in times]
            ),
        )
        stream = file_stream(spark, space.path("inbox"), TABLE_SCHEMAS["meter_feed"])
        job(stream, *map(space.table, names), space.stream_run()).awaitTermination()
        return set(space.read("result").inputFiles())

    before = files_after(range(40), "2021-01-01", "2021-01-02", "2021-01-03")
    assert len(before) > 1 and len(before - files_after([7], "2021-01-05")) <= 1


def test_between_merges_batches_only_append_and_readers_still_see_them(spark, space):
    name = space.table("latest")
    run = space.stream_run()
    expected = {}

    def catch_up(run):
        stream = file_stream(spark, space.path("inbox"), TABLE_SCHEMAS["meter_feed"])
        feed.stream_latest_reading(
            stream, name, run, n_buckets=4, merge_every=3
        ).awaitTermination()

    def files_after(day, meters, is_replayed=False):
        time = f"2021-01-0{day}"
        append_parquet_file(
            space.path("inbox"),
            arrow_table(
                "meter_feed", [(day, m, 1, time, float(day), time) for m in meters]
            ),
        )
        if is_replayed:
            with pytest.raises(StreamingQueryException, match="stopped"):
                catch_up(FailAfterWrite(run.checkpoint_folder))
        catch_up(run)
        expected.update(dict.fromkeys(meters, day))
        assert tuples(feed.read_current_readings(spark, name), METER_ID, KWH) == sorted(
            expected.items()
        )
        return set(space.read("latest").inputFiles())

    assert (
        files_after(1, range(40))
        == files_after(2, range(30), is_replayed=True)
        == files_after(3, [1, 2, 99])
    )
    files_after(4, [2, 3], is_replayed=True)
    assert tuples(space.read("latest"), METER_ID, KWH) == sorted(expected.items())
    assert space.read("latest__changes").isEmpty()
    # The merge reached into all buckets, so it replaced the table and left the one before it whole.
    assert tuples(space.read("latest__previous"), KWH) == [(1.0,)] * 40
    files_after(5, [2])


def test_a_backlog_splits_a_silence_without_opening_earlier_days(spark, space):
    def hear(meter, *times):
        append_parquet_file(
            space.path("inbox"),
            arrow_table("meter_feed", [(1, meter, 1, t, 1.0, t) for t in times]),
        )
        stream = file_stream(spark, space.path("inbox"), TABLE_SCHEMAS["meter_feed"])
        tables = space.table("spans"), space.table("result")
        feed.stream_meter_silences(
            stream, *tables, space.stream_run()
        ).awaitTermination()

    hear(1, "2021-01-01 00:00", "2021-01-02 00:00", "2021-01-05 00:00")
    files = [
        path for name in ("spans", "result") for path in space.read(name).inputFiles()
    ]
    earlier = {
        local(path): local(path).read_bytes()
        for path in files
        if "end_day=2021-01-02" in path
    }
    assert len(earlier) == 2
    for path in earlier:
        # A file that only pretends to be Parquet, made up for the test.
        path.write_text("not Parquet")
    hear(1, "2021-01-03 00:00", "2021-01-04 23:30")
    hear(2, "2021-01-05 02:00")
    for path, content in earlier.items():
        path.write_bytes(content)

    found = space.read("result").selectExpr(
        "meter_id", "string(silent_from)", "string(silent_until)", "silent_seconds"
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, "2021-01-01 00:00:00", "2021-01-02 00:00:00", 24 * 3600),
        (1, "2021-01-02 00:00:00", "2021-01-03 00:00:00", 24 * 3600),
        (1, "2021-01-03 00:00:00", "2021-01-04 23:30:00", 47 * 3600 + 1800),
        (1, "2021-01-05 00:00:00", None, 2 * 3600),
    ]
