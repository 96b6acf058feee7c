"""Tests for table storage: write scope, atomicity and crash recovery."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode, expr

from entrymart import schemas
from entrymart.storage import keyed as keyed_module
from entrymart.storage import scratch as scratch_module
from entrymart.storage.files import Location
from entrymart.storage.keyed import Buckets, KeyedTable
from entrymart.storage.partitioned import FactTable, PartitionedTable, store
from entrymart.storage.scratch import scratch, get_checkpoint_root
from tests.compare import assert_rows, data_files
from tests.faults import SimulatedCrash, stop_instead_of
from tests.samples import LARGE_SCALE_OPTIONS, fact, table

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.BIGINT, value=schemas.TEXT)


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a table with keys 1 and 2 in one bucket and key 11 in another."""
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], Buckets(4, run_length=10)
    )
    keyed_table.overwrite(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (11, "d")])
    )
    return keyed_table


def test_merge_replaces_all_rows_per_key_and_writes_only_affected_buckets(
    spark, keyed, tmp_path
):
    files_before = data_files(tmp_path)
    keyed.merge(table(spark, KEY_VALUE_SCHEMA, [(1, "new"), (3, "added")]))
    assert_rows(keyed.read(), [(1, "new"), (2, "c"), (3, "added"), (11, "d")])
    assert {file.parent.name for file in data_files(tmp_path) - files_before} == {
        "bucket=0"
    }


def test_emptied_bucket_does_not_restore_stale_rows(spark, keyed):
    keyed.merge(table(spark, KEY_VALUE_SCHEMA, [(11, "e")]))
    keyed.merge(
        table(spark, KEY_VALUE_SCHEMA, [(11, "gone"), (1, "gone"), (25, "gone")]),
        remove_if=col("value") == "gone",
    )
    assert_rows(keyed.read(), [(2, "c")])
    keyed.merge(
        table(spark, KEY_VALUE_SCHEMA, [(12, None)]), remove_if=col("value") == "gone"
    )
    assert_rows(keyed.read(), [(2, "c"), (12, None)])


def test_merge_is_atomic_and_snapshot_isolated(spark, keyed, tmp_path):
    snapshot_df = keyed.read()
    updates_df = table(spark, KEY_VALUE_SCHEMA, [(1, "new"), (11, "new")])
    rows_before = snapshot_df.collect()
    with stop_instead_of(KeyedTable, "_commit"):
        keyed.merge(updates_df)
    assert_rows(keyed.read(), rows_before)
    keyed.merge(updates_df)
    assert_rows(snapshot_df, rows_before)
    assert_rows(keyed.read(), [(1, "new"), (2, "c"), (11, "new")])


@pytest.fixture
def large(spark, tmp_path):
    """Return a table with keys 0 to 19,999, large enough that small merges are written as deltas."""
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], Buckets(4)
    )
    keyed_table.overwrite(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    return keyed_table


def test_small_merge_across_all_buckets_writes_only_changed_keys(
    spark, large, tmp_path
):
    files_before = data_files(tmp_path)
    large.merge(
        spark.range(0, 20_000, 200, 1).selectExpr("id AS key", "'new' AS value")
    )
    assert files_before < data_files(tmp_path)
    assert (
        spark.read.parquet(*map(str, data_files(tmp_path) - files_before)).count()
        == 100
    )
    assert_rows(
        large.read().selectExpr("count(*)", "count_if(value = 'new')"), [(20_000, 100)]
    )


@pytest.mark.parametrize("options", [{}, LARGE_SCALE_OPTIONS])
def test_latest_delta_per_key_wins_before_and_after_compaction(
    spark, configure, large, monkeypatch, options
):
    configure(options)
    monkeypatch.setattr(keyed_module, "MAX_DELTAS", 2)
    batches = [
        [(1, "a"), (2, "gone"), (None, "a")],
        [(1, "gone"), (2, "b"), (2, "c")],
        [(None, "b")],
        [(1, "d")],
    ]
    snapshots = [
        [(1, "a"), (None, "a")],
        *([(2, "b"), (2, "c"), (None, value)] for value in "ab"),
    ]
    for changes, expected, num_deltas in zip(
        batches, [*snapshots, [*snapshots[-1], (1, "d")]], (1, 2, 0, 1)
    ):
        large.merge(
            table(spark, KEY_VALUE_SCHEMA, changes), remove_if=col("value") == "gone"
        )
        assert_rows(large.read().filter("key IS NULL OR key IN (1, 2)"), expected)
        assert len(large._manifest().deltas) == num_deltas
    assert large.read().count() == 20_002


def _with_failing_task(df):
    """Return the DataFrame with a task failure injected at the row whose first column is 2."""
    first_col = df.columns[0]
    return df.repartition(2).withColumn(
        first_col,
        expr(f"IF({first_col} = 2, raise_error('made-up failure'), {first_col})"),
    )


def test_failed_write_preserves_existing_rows(spark, keyed, tmp_path):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    new_df = fact(spark, {"cicid": 1}, {"cicid": 2})
    fact_table.overwrite(fact(spark, {"cicid": 7}))
    plain_path = str(tmp_path / "plain")
    key_value_df = table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")])
    store(key_value_df, plain_path)
    writes = [
        partial(fact_table.overwrite, _with_failing_task(new_df)),
        partial(fact_table.overwrite_branch, _with_failing_task(new_df), 2016, 4),
        partial(fact_table.overwrite_partitions, _with_failing_task(new_df)),
        partial(store, _with_failing_task(key_value_df), plain_path),
        partial(keyed.overwrite, _with_failing_task(key_value_df)),
    ]
    for write in writes:
        with pytest.raises(Exception, match="made-up failure"):
            write()
    assert_rows(fact_table.read().select("cicid"), [(7,)])
    assert_rows(spark.read.parquet(plain_path), key_value_df)
    assert keyed.read().count() == 4


@pytest.mark.parametrize("renames", [1, 2])
@pytest.mark.parametrize("branch", [(), (2016, 4)])
def test_next_write_completes_interrupted_directory_swap(
    spark, tmp_path, branch, renames
):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    original_rename = Location.rename
    allowed_renames = iter(range(renames))

    def rename_or_crash(source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_rename(source, target)

    fact_table.overwrite(fact(spark, {"cicid": 1}))
    with patch.object(Location, "rename", rename_or_crash), pytest.raises(
        SimulatedCrash
    ):
        (fact_table.overwrite_branch if branch else fact_table.overwrite)(
            fact(spark, {"cicid": 2}), *branch
        )
    fact_table.append(fact(spark, {"cicid": 3}))
    assert_rows(fact_table.read().select("cicid"), [(2,), (3,)])


def test_truncated_manifest_is_ignored(spark, keyed):
    rows_before = keyed.read().collect()
    original_write_text = Location.write_text
    with patch.object(
        Location, "write_text", lambda file, text: original_write_text(file, text[:-1])
    ):
        keyed.merge(table(spark, KEY_VALUE_SCHEMA, [(1, "lost")]))
    assert_rows(keyed.read(), rows_before)
    keyed.merge(table(spark, KEY_VALUE_SCHEMA, [(3, "added")]))
    assert_rows(keyed.read(), [*rows_before, (3, "added")])


def test_table_preserves_bucketing_when_opened_with_different_spec(spark, keyed):
    KeyedTable(spark, keyed.path, KEY_VALUE_SCHEMA, ["key"], Buckets(7)).merge(
        table(spark, KEY_VALUE_SCHEMA, [(1, "x"), (11, "y")])
    )
    assert_rows(keyed.read(), [(1, "x"), (2, "c"), (11, "y")])


@pytest.mark.parametrize("buckets", [Buckets(2), Buckets(2, run_length=10)])
def test_new_table_is_empty_and_supports_null_keys(spark, tmp_path, buckets):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets)
    keyed_table.merge(table(spark, KEY_VALUE_SCHEMA, []))
    assert (
        keyed_table.is_empty()
        and keyed_table.read().schema == KEY_VALUE_SCHEMA
        and keyed_table.read().isEmpty()
    )
    keyed_table.merge(
        table(spark, KEY_VALUE_SCHEMA, [(None, "first"), (-15, "negative")])
    )
    keyed_table.merge(table(spark, KEY_VALUE_SCHEMA, [(None, "second")]))
    assert_rows(keyed_table.read(), [(None, "second"), (-15, "negative")])
    keyed_table.overwrite(table(spark, KEY_VALUE_SCHEMA, []))
    assert keyed_table.is_empty()


def test_fact_table_round_trips_and_overwrite_removes_stale_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    fact_table.overwrite(fact(spark, {"entry_month": 12}))
    fact_df = fact(
        spark,
        {},
        {},
        {"entry_year": None},
        *({"port_code": code} for code in ("007", "", "A/B=%", " a ")),
    )
    fact_table.overwrite(fact_df)
    assert fact_table.read().dtypes == fact_df.dtypes
    assert_rows(fact_table.read(), fact_df)
    assert (tmp_path / "fact/entry_year=2016/entry_month=4/port_code=007").is_dir()
    assert_rows(fact_table.read(fact_table.folders_of(fact_df)), fact_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    visits_df = fact(spark, *[{}] * 8).withColumn(
        "cicid", explode(expr("sequence(1L, 20000L)"))
    )
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    fact_table.overwrite(visits_df)
    assert len(data_files(tmp_path)) > 1 and fact_table.read().count() == 160_000


def test_interrupted_rewrite_is_recovered_exactly_once(spark, tmp_path):
    fact_table = FactTable(spark, str(tmp_path / "fact"))
    fact_table.overwrite(
        fact(
            spark,
            {"cicid": 1},
            {"cicid": 2},
            {"cicid": 3, "port_code": "BBB"},
            {"entry_month": 5},
        )
    )
    april_partitions = fact_table.folders_of(
        fact_table.read().filter("entry_month = 4")
    )

    def clear_partition_and_crash(*_, **__):
        spark.range(0).write.mode("overwrite").parquet(
            (fact_table.location / min(april_partitions)).uri
        )
        raise SimulatedCrash

    with patch.object(
        PartitionedTable, "_save", clear_partition_and_crash
    ), pytest.raises(SimulatedCrash):
        fact_table.rewrite(
            fact_table.read(april_partitions).filter("cicid = 2"),
            replacing=april_partitions,
        )
    fact_table.append(fact(spark, {"cicid": 4}))
    fact_table.recover()
    assert_rows(
        fact_table.read().select("cicid", "entry_month"), [(2, 4), (4, 4), (1, 5)]
    )


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch(spark, "trial") as scratch_dir:
        assert scratch_dir.keep(spark.range(3)).count() == 3
        path = Path(scratch_dir.location.uri)
        assert path.is_dir() and path.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda *_: None)
    monkeypatch.setattr(type(session.sparkContext), "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(scratch_module, "runs_on_one_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
