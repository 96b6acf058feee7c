"""Tests for streaming jobs: late data, duplicates, and restarts between and within micro-batches."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from entrymart import schemas
from entrymart.maintenance.compaction import compact
from entrymart.storage.keyed import Buckets, KeyedTable
from entrymart.storage.partitioned import FactTable
from entrymart.streaming.fact_ingest import FactIngest
from entrymart.streaming.live_tables import (
    NewestCityFigures,
    OpenStays,
    PortDailyArrivals,
)
from entrymart.streaming.run import StreamRun, read_parquet_stream, read_text_stream
from tests.compare import assert_rows, data_files
from tests.faults import SimulatedCrash
from tests.samples import city_line, day_count, records

ARRIVAL = date(2016, 4, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands a records file and runs a job from its checkpoint until it catches up."""
    landing_dir = tmp_path / "landing"
    file_ids = count()

    def write_and_run(job, *overrides):
        records(spark, *overrides).coalesce(1).write.parquet(
            str(landing_dir / str(next(file_ids)))
        )
        stream_df = read_parquet_stream(spark, str(landing_dir), schemas.RECORDS)
        query = job.start(stream_df, StreamRun(spark, str(tmp_path / "checkpoint")))
        query.awaitTermination()
        return query

    return write_and_run


def test_fact_ingest_drops_late_duplicates_and_appends_late_versions(
    spark, dims, deliver, tmp_path
):
    ingest = FactIngest(FactTable(spark, str(tmp_path / "fact")), dims)
    deliver(
        ingest, {}, {}, {"cicid": 2, "i94res": 200.0, "arrdate": day_count(2030, 1, 1)}
    )
    deliver(
        ingest,
        {"arrdate": day_count(2016, 4, 1) + 0.5},
        {"i94port": "BBB"},
        {"cicid": 3, "i94port": "XXX"},
    )
    assert_rows(
        ingest.read().select("cicid", "port_code"),
        [(1, "AAA"), (1, "BBB"), (2, "AAA"), (2, "AAA")],
    )
    with pytest.raises(ValueError, match="fed by a stream"):
        compact(FactTable(spark, str(tmp_path / "fact")))


def test_port_that_becomes_skewed_mid_stream_is_written_by_multiple_tasks(
    spark, dims, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    ingest = FactIngest(FactTable(spark, str(tmp_path / "fact")), dims)
    checkpoint_dir = str(tmp_path / "checkpoint")
    query = ingest.start(
        read_parquet_stream(spark, str(landing_dir), schemas.RECORDS),
        StreamRun(spark, checkpoint_dir, "1 second"),
    )
    try:
        visits = [
            {"cicid": i % 1000, "i94port": "AAA" if i % 500 else "BBB"}
            for i in range(1500)
        ]
        records(spark, *visits).coalesce(1).write.parquet(str(tmp_path / "upload"))
        (tmp_path / "upload").rename(landing_dir / "first")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(ingest.read().select("cicid"), [(cicid,) for cicid in range(1000)])
    file_partitions = [file.parent.name for file in data_files(tmp_path / "fact")]
    assert (
        file_partitions.count("port_code=AAA") > 1
        and file_partitions.count("port_code=BBB") == 1
    )


def test_rejected_records_are_not_added_to_state_store(spark, dims, deliver, tmp_path):
    ingest = FactIngest(FactTable(spark, str(tmp_path / "fact")), dims)
    query = deliver(
        ingest,
        {"i94res": 200.0},
        {"cicid": 2, "i94port": "XXX"},
        {"cicid": 3, "i94addr": None},
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 1
    )


def test_batch_replay_after_crash_is_idempotent(spark, deliver, tmp_path, monkeypatch):
    arrivals = PortDailyArrivals(spark, str(tmp_path / "counts"), Buckets(2))
    original_merge = KeyedTable.merge
    deliver(arrivals, {"cicid": 1}, {"cicid": 1})
    assert_rows(arrivals.read(), [("AAA", ARRIVAL, 1, 2)])

    def merge_and_crash(*args):
        original_merge(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_and_crash)
        deliver(arrivals, {"cicid": 1}, {"cicid": 2})
    deliver(arrivals, {"cicid": 2, "i94port": "unlisted"})
    assert_rows(arrivals.read(), [("AAA", ARRIVAL, 2, 4), ("unlisted", ARRIVAL, 1, 1)])


def test_closed_stay_is_never_reopened(spark, deliver, tmp_path):
    stays = OpenStays(spark, str(tmp_path / "stays"), Buckets(2))
    deliver(stays, {"cicid": 1}, {"cicid": 2, "arrdate": 0.0})
    assert_rows(stays.read(), [(1, ARRIVAL, 1)])
    deliver(stays, {"cicid": 1, "depdate": day_count(2016, 4, 9)})
    assert_rows(stays.read(), [])
    deliver(stays, {"cicid": 1}, {"cicid": 2, "depdate": 0.0})
    assert_rows(stays.read(), [(2, ARRIVAL, 2)])


def test_ingests_late_city_files_without_overwriting_newer_records(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    cities = NewestCityFigures(spark, str(tmp_path / "cities"), Buckets(2))
    landing_dir.mkdir()
    lines_by_file = {
        "2.csv": [
            city_line("Alder", total=1),
            "",
            city_line("Alder", total=""),
            city_line("Alder", total="many"),
        ],
        "1.csv": [
            city_line("Alder", total=3),
            city_line("Birch", total=4),
            city_line("Oak", race=""),
        ],
    }
    for file_name, lines in lines_by_file.items():
        (landing_dir / file_name).write_text("\n".join(["header", *lines]))
        run_config = StreamRun(spark, str(tmp_path / "checkpoint"))
        cities.start(
            read_text_stream(spark, str(landing_dir)), run_config
        ).awaitTermination()
    latest_df = cities.read().select("city", "total_population", "file_name", "line_no")
    assert_rows(latest_df, [("Alder", None, "2.csv", 4), ("Birch", 4, "1.csv", 3)])
