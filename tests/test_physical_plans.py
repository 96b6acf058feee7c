"""Check Spark physical plans for the optimizations that keep jobs efficient at scale."""

import re

import pytest

from entrymart.analytics.flows import top_ports
from entrymart.maintenance.reload import filter_to_partitions
from entrymart.operators.copies import FINGERPRINT_COLUMNS
from entrymart.plans.fact import rejected_records
from entrymart.plans.star import StarSchema
from entrymart.queries import named_queries
from entrymart.schemas import FACT_PARTITIONS
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.partitioned import FactTable
from tests.samples import LARGE_SCALE_OPTIONS, fact


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def _columns_read(plan, table_name):
    return {
        field.split(":")[0]
        for field in re.search(rf"{table_name}.*ReadSchema: struct<(.*?)>", plan)[
            1
        ].split(",")
    }


def test_fact_plan_has_one_shuffle_five_broadcast_joins_and_no_python_udfs(
    spark, dirty_folder, plan_of
):
    plan = plan_of(StarSchema.from_folder(spark, dirty_folder).fact)
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (1, 5)
    assert "IsNotNull(i94addr)" in plan and "Python" not in plan


def test_report_shuffles_only_required_columns(spark, dirty_folder, plan_of):
    plan = plan_of(StarSchema.from_folder(spark, dirty_folder).fact_of("gender"))
    shuffle_keys = re.search(r"Exchange hashpartitioning\((.*?)\)", plan)[1]
    assert re.findall(r"(\w+)#", shuffle_keys) == [*FINGERPRINT_COLUMNS, "gender"]


@pytest.mark.parametrize(
    "name",
    ["top_ports", "busiest_flights", "quality_gate", "warehouse_width_violations"],
)
def test_reports_deduplicate_with_hash_aggregation(spark, dirty_folder, plan_of, name):
    plan = plan_of(named_queries()[name](spark, dirty_folder))
    assert set(re.findall(r"(\w+)Aggregate\(keys?=\[[^]]*forward_hash", plan)) == {
        "Hash"
    }


def test_report_filter_runs_before_deduplication_shuffle(spark, dirty_folder, plan_of):
    plan = plan_of(named_queries()["busiest_flights"](spark, dirty_folder))
    after_shuffle, before_shuffle = re.split(
        r"Exchange hashpartitioning\([^)]*forward_hash", plan
    )
    assert "NOT (airline" in before_shuffle and "NOT (airline" not in after_shuffle


def test_late_filing_reload_pushes_down_year_and_month_filters(
    spark, dirty_folder, plan_of
):
    partitions_df = fact(spark, {"entry_month": 6}, {"entry_month": 12}).select(
        *FACT_PARTITIONS
    )
    plan = plan_of(
        filter_to_partitions(
            ParquetFolderInputs(spark, dirty_folder).records, partitions_df
        )
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)]", plan)[1]
    assert all(
        bound in pushed_filters
        for bound in ("(i94yr,2016.0)", "(i94mon,6.0)", "LessThan(i94mon,13.0)")
    )


def test_dimensions_above_broadcast_limit_use_salted_joins(
    spark, configure, dirty_folder, plan_of
):
    configure(LARGE_SCALE_OPTIONS)
    plan = plan_of(StarSchema.from_folder(spark, dirty_folder).fact)
    assert len(re.findall(r"SortMergeJoin .*_salt", plan)) == 5


def test_fact_with_duplicates_reads_five_columns_without_shuffle(
    spark, dirty_folder, plan_of
):
    plan = plan_of(
        StarSchema.from_folder(spark, dirty_folder).fact_with_copies.select("port_code")
    )
    assert _columns_read(plan, "i94_records") == {
        "i94res",
        "i94port",
        "i94addr",
        "i94visa",
        "i94mode",
    }
    assert "Exchange hashpartitioning" not in plan


def test_quarantine_shuffles_only_rejected_records(spark, dirty_folder, plan_of):
    star = StarSchema.from_folder(spark, dirty_folder)
    plan = plan_of(rejected_records(star.inputs.records, star.dims))
    assert plan.index("Exchange hashpartitioning(cicid") < plan.index("Filter")


def test_single_month_report_prunes_partitions_and_columns(
    spark, dims, tmp_path, plan_of
):
    fact_table = FactTable(spark, str(tmp_path / "stored_fact"))
    fact_table.overwrite(fact(spark, {}, {"entry_month": 5}))
    plan = plan_of(
        top_ports(
            fact_table.read().filter("entry_month = 4 AND port_code = 'AAA'"), dims
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*entry_month#\d+ = 4[^]]*port_code", plan
    )
    assert _columns_read(plan, "stored_fact") == {""}


@pytest.mark.parametrize(
    "name",
    ["load_reconciliation", "immigration_column_profile", "quality_distinct_codes"],
)
def test_audits_scan_records_once(spark, dirty_folder, plan_of, name):
    assert (
        plan_of(named_queries()[name](spark, dirty_folder)).count("i94_records.parquet")
        == 1
    )
