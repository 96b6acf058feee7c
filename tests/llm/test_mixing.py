"""Tests for source targets against an iterative reference allocation, and for pivotal rounding guarantees."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from entrymart.definitions import definition
from entrymart.llm import queries
from entrymart.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
    weights_by_name,
    round_robin_weights,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    sql_rows,
    with_conflicting_columns,
)
from tests.samples import LARGE_SCALE_OPTIONS, table


def _reference_allocation(sizes, weights, rules):
    limits = {source: rules.max_repeats * size for source, size in sizes.items()}
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        remaining_budget = rules.total_share * sum(sizes.values()) - sum(
            capped.values()
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: limits[source]
                for source in uncapped
                if shares[source] > limits[source]
            }
        ):
            return capped | shares
        capped |= newly_capped
    return capped


def _make_corpus(spark, sizes_and_sources):
    rows = (
        (doc_id, "w " * size, None, source)
        for doc_id, (size, source) in enumerate(sizes_and_sources)
    )
    return table(spark, DOCUMENT_SCHEMA, rows)


def _assert_near_targets(plan_df):
    assert plan_df.filter(
        "size > 0 AND abs(copies - target / source_size) >= 1"
    ).isEmpty()
    deviations_df = plan_df.groupBy("source").agg(
        expr("abs(sum(size * copies) - max(target)) / max(size) AS miss")
    )
    assert deviations_df.agg(F.max("miss")).first()[0] <= 0.5 + 1e-9


@pytest.mark.parametrize("total_share", [0.0, 0.3, 1.5, 1.9, 5.0])
def test_redistributes_excess_from_capped_sources(spark, total_share):
    sizes = {"B": 100, "a": 5000, "b": 0, "src10": 700, "src2": 40, "é": 900, None: 300}
    config = MixConfig(total_share, max_repeats=2)
    sources_df = table(spark, "source string, source_size bigint", sizes.items())
    expected = _reference_allocation(sizes, dict(zip(sizes, (5, 2, 1) * 3)), config)
    targets_df = compute_source_targets(
        sources_df, round_robin_weights((5, 2, 1)), config
    ).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_computes_targets_for_many_sources_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = Random(3)
    config = MixConfig(total_share=1.5, max_repeats=2)
    sizes = {
        source: int(rng.lognormvariate(6, 2))
        for source in sorted(map(str, range(3000)))
    }
    sources_df = table(
        spark, "source string, source_size bigint", sizes.items()
    ).repartition(5)
    targets_df = compute_source_targets(
        sources_df, round_robin_weights((0.5, 0.2, 0.1)), config
    ).select("source", "target")
    expected = _reference_allocation(sizes, dict(zip(sizes, (5, 2, 1) * 1000)), config)
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_query_counts_words_and_meets_targets(spark, data_root, capsys):
    data_dir = data_root / "sf0.01"
    mix_df = queries.source_mix(spark, str(data_dir))
    assert_rows(
        mix_df.select("doc_id", "size", "source_size"),
        sql_rows(definition("document_sizes"), data_dir),
    )
    _assert_near_targets(mix_df)
    assert mix_df.filter("taken > 2 * size OR taken != size * copies").isEmpty()
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark, configure):
    rng = Random(7)
    config = MixConfig(total_share=0.9, fan_in=6)
    df = _make_corpus(
        spark,
        [
            (rng.randint(1, 80), rng.choice(["hot", "hot", "b", None]))
            for _ in range(2000)
        ],
    )
    weight = weights_by_name({"hot": 1, "b": 3}, others=1.5)
    plan_df = plan_mix(df, weight, config)
    _assert_near_targets(plan_df)
    configure(LARGE_SCALE_OPTIONS)
    copy_counts = Counter(
        row.doc_id for row in mix_documents(df.repartition(7), weight, config).collect()
    )
    assert copy_counts == Counter(dict(plan_df.select("doc_id", "copies").collect()))


def test_sampling_is_independent_of_document_length_and_varies_by_seed(spark):
    df = _make_corpus(spark, [(size, "a") for size in (1, 10, 100) * 3000])
    samples = []
    for seed in (0, 1):
        plan_df = plan_mix(df, lit(1), MixConfig(total_share=0.3, seed=seed))
        sampling_rates = dict(plan_df.groupBy("size").avg("copies").collect())
        assert sampling_rates == pytest.approx(
            dict.fromkeys((1, 10, 100), 0.3), abs=0.03
        )
        samples.append({row.doc_id for row in plan_df.filter("copies = 1").collect()})
    assert len(samples[0] & samples[1]) / len(samples[0]) == pytest.approx(
        0.3, abs=0.05
    )


@pytest.mark.parametrize("total_share", [0.4, 1.4])
def test_source_of_duplicate_rows_meets_target(spark, configure, total_share):
    duplicates = [(7, "w " * 10, f"l{i % 3}", "a") for i in range(101)] + [
        (None, "w w w", None, None)
    ] * 337
    df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*duplicates, (8, "w", None, "a")])
    )
    weight, config = lit(1), MixConfig(total_share)
    plan_df = plan_mix(df, weight, config)
    _assert_near_targets(plan_df)
    planned = plan_df.collect()
    mixed = mix_documents(df, weight, config).collect()
    assert len(planned) == df.count()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in planned for _ in range(row.copies)
    )
    configure(LARGE_SCALE_OPTIONS)
    assert_rows(mix_documents(df.repartition(7), weight, config), mixed)


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    config = MixConfig(total_share=9, max_repeats=2)
    weight = weights_by_name({"": 0}, others=1)
    sampled = [(4, 60_000, 2), (5, 40, 2), (5, 40, 2), (None, 40, 2)]
    excluded = [(1, 0, 0), (2, 0, 0), (3, 0, 0), (-(2**63), 5, 0)]
    assert_rows(
        plan_mix(df, weight, config).select("doc_id", "size", "copies"),
        sampled + excluded,
    )
    mixed_df = mix_documents(df, weight, config)
    sampled_df = df.filter("doc_id IS NULL OR doc_id > 3")
    assert mixed_df.dtypes == df.dtypes
    assert_rows(mixed_df, sampled_df.union(sampled_df))
    assert mix_documents(df.limit(0), weight).isEmpty()
