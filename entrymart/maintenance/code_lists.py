"""Diff code list versions and apply revisions to the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from entrymart.functions.rows import any_of
from entrymart.operators.joins import join_lookup
from entrymart.operators.unions import union_with_label
from entrymart.plans.demographics import build_city_demographics_dimension
from entrymart.plans.dimensions import LOOKUPS, CodeDimensions, DimensionLookup
from entrymart.plans.fact import (
    build_fact,
    fact_rows,
    rejection_reasons,
    with_match_counts,
    with_partition_columns,
)
from entrymart.plans.staging import clean_records
from entrymart.quality.quarantine import REJECTS_TABLE
from entrymart.sources.codelist import parse_code_list
from entrymart.storage.partitioned import FactTable, PartitionedTable
from entrymart.storage.scratch import checkpoint_dataframe, create_workspace
from entrymart.warehouse.store import StarStore


def diff_code_lists(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed in the new code list, with their old and new values."""
    entries = union_with_label(
        "edition",
        {"old": parse_code_list(old_lines), "new": parse_code_list(new_lines)},
    )
    values_by_code = entries.groupBy("label", "code").agg(
        *(
            expr(
                f"sort_array(collect_set(value) FILTER (WHERE edition = '{e}')) AS {e}"
            )
            for e in ("old", "new")
        )
    )
    return values_by_code.filter("old != new").selectExpr(
        "label",
        "code",
        "CASE WHEN size(old) = 0 THEN 'added' WHEN size(new) = 0 THEN 'removed' ELSE 'changed' END AS outcome",
        "IF(size(old) > 0, array_join(old, ' | '), NULL) AS old_values",
        "IF(size(new) > 0, array_join(new, ' | '), NULL) AS new_values",
    )


def apply_revision(
    store: StarStore,
    records: DataFrame,
    revised_lines: DataFrame,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Update the fact table, dimensions and quarantine (if present) to match a full rebuild with a revised code list.

    ``records`` are the raw records the tables were built from. Only records whose lookup matches
    change are restaged, and only their partitions are rewritten. The dimensions are replaced last,
    so a run interrupted before then can be retried. If ``cities`` is given, the city dimension is
    also rebuilt, since it depends on the ports.

    Returns the staged records whose fact row count changed, with ``rows_before``,
    ``rows_after`` and ``outcome``: 'released', 'withdrawn' or 'recounted'.
    """
    old = store.dims()
    new = CodeDimensions.from_lines(revised_lines)
    changes = _LookupChanges(old, new)
    restaged = changes.select(clean_records(records), affected=True).distinct()
    before = with_match_counts(restaged, old).select(
        *records.columns, fact_rows().alias("rows_before")
    )
    after = with_match_counts(before, new).select(
        *before.columns, fact_rows().alias("rows_after"), rejection_reasons()
    )
    affected = create_workspace(store.spark, "revision").keep(after)

    _revise_fact(store.fact, affected, changes, new)
    rejected = affected.filter("rows_after = 0").select(*records.columns, "reasons")
    quarantine = PartitionedTable(
        store.spark, store.path(REJECTS_TABLE), rejected.schema
    )
    quarantine.recover()
    if quarantine.location.exists():
        quarantine.rewrite(
            changes.select(quarantine.read(), affected=False).unionByName(rejected)
        )
    if cities is not None:
        store.write(
            {"dim_city_demographics": build_city_demographics_dimension(cities, new)}
        )
    store.write(new.tables)

    outcome = expr(
        "IF(rows_before = 0, 'released', IF(rows_after = 0, 'withdrawn', 'recounted'))"
    )
    return (
        affected.filter("rows_before != rows_after")
        .drop("reasons")
        .withColumn("outcome", outcome)
    )


class _LookupChanges:
    """Tracks, per lookup, the join keys whose matching codes or match counts differ between two versions."""

    def __init__(self, old: CodeDimensions, new: CodeDimensions):
        def get_codes(dims: CodeDimensions, sign: int) -> DataFrame:
            codes_by_lookup = {
                lookup.name: dims[lookup].selectExpr(f"{lookup.code_column} AS code")
                for lookup in LOOKUPS
            }
            return union_with_label("lookup", codes_by_lookup).withColumn(
                "sign", lit(sign)
            )

        deltas = (
            get_codes(old, -1)
            .unionByName(get_codes(new, 1))
            .groupBy("lookup", "code")
            .agg(F.sum("sign").alias("gain"))
        )
        self._codes = checkpoint_dataframe(deltas.filter("gain != 0"))
        self._small = old.small and new.small

    def select(self, records: DataFrame, *, affected: bool) -> DataFrame:
        """Return rows with a changed key in any of the five lookup columns, or all other rows if not ``affected``."""
        joined = records
        for lookup in LOOKUPS:
            changed_keys = (
                self._codes.filter(col("lookup") == lookup.name)
                .select(lookup.key(col("code")))
                .distinct()
            )
            flagged_keys = changed_keys.withColumn(_change_flag_name(lookup), lit(True))
            joined = join_lookup(
                joined,
                flagged_keys,
                [lookup.record_column],
                "left",
                small=self._small,
                keys_from=records,
            )
        is_affected = any_of(isnotnull(_change_flag_name(lookup)) for lookup in LOOKUPS)
        return joined.filter(is_affected == affected).select(*records.columns)


def _change_flag_name(lookup: DimensionLookup) -> str:
    return f"{lookup.name}_changed"


def _revise_fact(
    table: FactTable, affected: DataFrame, changes: _LookupChanges, dims: CodeDimensions
) -> None:
    table.recover()
    in_old_or_new_fact = affected.filter("rows_before > 0 OR rows_after > 0")
    partition_dirs = table.folders_of(with_partition_columns(in_old_or_new_fact))
    existing = table.read(partition_dirs)
    with_join_keys = existing.select(
        "*", *(lookup.key(col(lookup.fact_column)) for lookup in LOOKUPS)
    )
    unaffected = changes.select(with_join_keys, affected=False).select(
        *existing.columns
    )
    table.rewrite(
        unaffected.unionByName(build_fact(affected, dims)), replacing=partition_dirs
    )
