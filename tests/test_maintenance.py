"""Tests that incremental table updates are idempotent, order-independent and equivalent to a full rebuild."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, expr

from entrymart import schemas
from entrymart.definitions import definition
from entrymart.maintenance.airports import AirportTable, build_airport_history
from entrymart.maintenance.code_lists import apply_revision
from entrymart.maintenance.compaction import compact, get_partition_file_stats
from entrymart.maintenance.current_fact import CurrentFact
from entrymart.maintenance.queries import fact_compaction
from entrymart.maintenance.reload import (
    record_full_load,
    reload_late_partitions,
    reload_month,
)
from entrymart.operators.unions import union_all
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import build_fact, rejected_records
from entrymart.plans.staging import stage_records
from entrymart.plans.star import FACT_TABLE
from entrymart.quality.quarantine import REJECTS_TABLE, quarantine_records
from entrymart.storage.keyed import Buckets
from entrymart.storage.partitioned import FactTable, PartitionedTable
from entrymart.warehouse.store import StarStore
from tests.compare import assert_matches_sql, assert_rows, data_files
from tests.faults import stop_instead_of
from tests.samples import (
    CODE_LIST,
    airport_line,
    delivery,
    fact,
    numbered_lines,
    records,
    table,
)


def test_reload_month_overwrites_only_target_month(spark, dims, tmp_path):
    fact_table = FactTable(spark, str(tmp_path))
    fact_table.overwrite(
        fact(
            spark,
            {"cicid": 1},
            {"cicid": 2, "entry_month": 5},
            {"cicid": 3, "entry_month": None},
        )
    )
    unaffected_files = {
        file for file in data_files(tmp_path) if "entry_month=4" not in file.parts
    }
    late_df = records(
        spark,
        {"cicid": 4, "i94port": "BBB", "i94mon": 4.5},
        {"cicid": 5, "i94mon": 5.0},
    )
    for _ in range(2):
        reload_month(fact_table, late_df, dims, 2016, 4)
        assert_rows(
            fact_table.read().select("cicid", "entry_month"),
            [(4, 4), (2, 5), (3, None)],
        )
    assert unaffected_files < data_files(tmp_path)
    with pytest.raises(ValueError, match="no month 13"):
        reload_month(fact_table, late_df, dims, 2016, 13)


def test_late_filings_reload_only_affected_partitions(spark, dims, tmp_path):
    fact_table = FactTable(spark, str(tmp_path))
    initial_rows = [{"cicid": 1}, {"cicid": 2, "i94port": "BBB", "dtadfile": None}]
    late_rows = [
        {"cicid": 3},
        {"cicid": 3},
        {"cicid": 4, "i94mon": None},
        {"cicid": 5, "i94port": "BBB", "i94addr": "99"},
    ]
    fact_table.overwrite(build_fact(stage_records(records(spark, *initial_rows)), dims))
    record_full_load(fact_table, records(spark, *initial_rows), dims)
    unaffected_files = {
        file for file in data_files(tmp_path) if "port_code=BBB" in file.parts
    }
    records_df = records(
        spark, *initial_rows, *({**row, "dtadfile": "20170101"} for row in late_rows)
    )
    for _ in range(2):
        reloaded_partitions = reload_late_partitions(
            fact_table, records_df, dims, date(2017, 1, 1)
        )
        assert_rows(reloaded_partitions, [(2016, 4, "AAA"), (2016, None, "AAA")])
        assert_rows(fact_table.read(), build_fact(stage_records(records_df), dims))
    assert unaffected_files < data_files(tmp_path)


@pytest.mark.parametrize("filed", [None, "", "n/a", "20161399"])
def test_filing_without_valid_date_is_loaded_once(spark, dims, tmp_path, filed):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    filings = [{}, {"cicid": 2, "i94port": "BBB"}]
    fact_table.overwrite(build_fact(stage_records(records(spark, *filings)), dims))
    # The second filing differs from the first only in a column that is not in the fact table.
    for late_filing in ({"dtadfile": filed}, {"dtadfile": filed, "visapost": "MEX"}):
        records_df = records(spark, *(filings := [*filings, late_filing]))
        assert_rows(
            reload_late_partitions(fact_table, records_df, dims, date(2030, 1, 1)),
            [(2016, 4, "AAA")],
        )
        assert_rows(fact_table.read(), build_fact(stage_records(records_df), dims))
    assert_rows(
        reload_late_partitions(fact_table, records_df, dims, date(2030, 1, 1)), []
    )
    assert fact_table.read().count() == 4


def test_daily_merge_writes_only_upserted_rows(spark, dims, tmp_path):
    current_fact = CurrentFact(spark, str(tmp_path), Buckets(4))
    initial_df = records(spark, {}).withColumn(
        "cicid", explode(expr("sequence(1L, 20000L)"))
    )
    current_fact.merge(
        initial_df.withColumn("insnum", expr("md5(string(cicid))")), dims
    )
    files_before = data_files(tmp_path)
    daily_df = records(
        spark,
        *(
            {"cicid": cicid, "dtadfile": "20160405"}
            for cicid in range(500, 25_001, 500)
        ),
    )
    current_fact.merge(daily_df.coalesce(1), dims)
    assert (
        spark.read.parquet(*map(str, data_files(tmp_path) - files_before)).count() == 50
    )
    assert_rows(
        current_fact.read().groupBy("filed_date").count(),
        [(date(2016, 4, 1), 19_960), (date(2016, 4, 5), 50)],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_keeps_latest_filing_per_visit(spark, dims, tmp_path, order):
    later_filing = {"dtadfile": "20160405"}
    first_batch = [
        {"cicid": 1},
        {"cicid": 2},
        {"cicid": 3},
        {"cicid": 4, "i94res": 200.0},
        {"cicid": 5, "dtadfile": "x"},
    ]
    second_batch = [
        {"cicid": 1, "i94port": "BBB", **later_filing},
        {"cicid": 2, "i94addr": "99", **later_filing},
        {"cicid": 3, "visapost": "a version that the fact's columns don't show"},
        {"cicid": 4, "i94res": 200.0},
        {"cicid": 5, "i94port": "BBB"},
        {"cicid": None},
    ]
    current_fact = CurrentFact(spark, str(tmp_path), Buckets(2))
    for batch_index in order:
        current_fact.merge(
            records(spark, *(first_batch, second_batch)[batch_index]), dims
        )
    earlier_date = date(2016, 4, 1)
    later_date = date(2016, 4, 5)
    expected = [
        (1, "BBB", later_date),
        *[(3, "AAA", earlier_date), (4, "AAA", earlier_date)] * 2,
        (5, "BBB", earlier_date),
    ]
    assert_rows(
        current_fact.read().select("cicid", "port_code", "filed_date"), expected
    )


def test_stale_airport_batch_does_not_overwrite_newer_data(spark, tmp_path):
    airport_table = AirportTable(spark, str(tmp_path), Buckets(2))
    initial_rows = [
        {"ident": ident, "name": name}
        for ident in ("K1", "K2", None)
        for name in ("one", "two")
    ]
    airport_table.overwrite(table(spark, schemas.AIRPORT_DIMENSION, initial_rows))
    lines = [
        airport_line("K1", "early"),
        airport_line("K1", ""),
        airport_line("K3"),
        airport_line("K2", elevation="?"),
    ]
    newer_df = delivery(spark, "2.csv", *lines)
    older_df = delivery(spark, "1.csv", airport_line("K3", "stale"))
    for batch_df in (newer_df, newer_df, older_df):
        airport_table.merge(batch_df)
    unchanged_rows = [
        (ident, name, "kept") for ident in ("K2", None) for name in ("one", "two")
    ]
    upserted_rows = [("K1", None, "updated"), ("K3", "Field", "inserted")]
    assert_rows(
        airport_table.read().select("ident", "name", "outcome"),
        unchanged_rows + upserted_rows,
    )


def test_airport_history_adds_version_only_on_change(spark):
    names_by_file = {
        "1.csv": ["Draft", "Old"],
        "2.csv": ["Old"],
        "3.csv": [""],
        "4.csv": ["Old"],
    }
    lines_df = union_all(
        delivery(
            spark, file, *(airport_line("K1", name) for name in names_by_file[file])
        )
        for file in names_by_file
    )
    history_df = build_airport_history(lines_df).select(
        "name", "version", "valid_from", "valid_until"
    )
    assert_rows(
        history_df,
        [
            ("Old", 1, "1.csv", "3.csv"),
            (None, 2, "3.csv", "4.csv"),
            ("Old", 3, "4.csv", None),
        ],
    )


def test_code_list_revision_matches_full_rebuild_after_interruption(
    spark, dims, tmp_path
):
    revised_text = (
        CODE_LIST.replace("'NOT REPORTED'", "'YEW, NY'")
        .replace("'BBB' =", "")
        .replace("200 = 'OLD NAME'", "")
    )
    revised_lines_df = numbered_lines(
        spark, revised_text.replace("007", "7").replace("NORLAND", "NORTHLAND")
    )
    records_df = records(
        spark,
        {"cicid": 1, "i94port": "XXX"},
        {"cicid": 2, "i94port": "BBB"},
        {"cicid": 3, "i94res": 200.0},
        {"cicid": 4, "i94res": 7.0, "i94mon": None},
        {"cicid": 5, "i94port": "XXX", "i94addr": None},
        {"cicid": 6},
        {"cicid": 7, "i94mon": 5.0},
    )
    store = StarStore(spark, str(tmp_path))
    store.write(
        {**dims.tables, FACT_TABLE: build_fact(stage_records(records_df), dims)}
    )
    quarantine_records(records_df, dims, store.path(REJECTS_TABLE))
    unaffected_files = {
        file for file in data_files(tmp_path) if "entry_month=5" in file.parts
    }

    with stop_instead_of(StarStore, "write"):
        apply_revision(store, records_df, revised_lines_df)
    changes_df = apply_revision(store, records_df, revised_lines_df).select(
        "cicid", "rows_before", "rows_after", "outcome"
    )

    assert_rows(
        changes_df,
        [(1, 0, 1, "released"), (2, 1, 0, "withdrawn"), (3, 2, 1, "recounted")],
    )
    revised_dims = CodeDimensions.from_lines(revised_lines_df)
    assert_rows(store.fact.read(), build_fact(stage_records(records_df), revised_dims))
    assert_rows(
        spark.read.parquet(store.path(REJECTS_TABLE)),
        rejected_records(records_df, revised_dims),
    )
    for name, dimension_df in revised_dims.tables.items():
        assert_rows(store.read(name), dimension_df)
    assert unaffected_files < data_files(tmp_path)


def test_compaction_recovers_from_interruption_and_skips_compact_partitions(
    spark, tmp_path
):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    fact_table.append(fact(spark, {"port_code": "BBB"}))
    unaffected_files = data_files(tmp_path)
    for _ in range(3):
        fact_table.append(fact(spark, {}, {}, {"entry_year": None}, {"port_code": ""}))
    rows_before = fact_table.read().collect()
    with stop_instead_of(PartitionedTable, "_save"):
        compact(fact_table)
    compact(fact_table)
    assert_rows(fact_table.read(), rows_before)
    assert len(data_files(tmp_path / "fact")) == 4 and unaffected_files < data_files(
        tmp_path
    )


def test_compaction_splits_large_partition_of_duplicates_into_multiple_files(
    spark, configure, tmp_path
):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    configure({"spark.sql.files.maxRecordsPerFile": "10"})
    fact_table.append(fact(spark, *[{}] * 300))
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    compact(
        fact_table,
        target_bytes=sum(file.stat().st_size for file in data_files(tmp_path)) // 6 + 1,
    )
    assert 1 < get_partition_file_stats(fact_table).first().files <= 6
    assert fact_table.read().count() == 300


def test_compaction_is_noop_for_empty_table(spark, tmp_path):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    fact_table.append(fact(spark))
    assert_rows(compact(fact_table), [])


def test_compaction_job_preserves_rows_in_every_partition(spark, dirty_folder):
    report_df = fact_compaction(spark, dirty_folder)
    assert_matches_sql(
        report_df.drop("files_before", "files_after"),
        definition("fact_partition_visits"),
        dirty_folder,
    )
    assert_rows(
        report_df.selectExpr(
            "max(files_before)", "min(files_after)", "max(files_after)"
        ),
        [(3, 1, 1)],
    )
