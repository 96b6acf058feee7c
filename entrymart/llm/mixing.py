"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

A source sampled at 1.4 times its word count emits each document once, plus an extra copy with probability
0.4. Independent sampling would miss the target. Instead, two undecided documents are paired and
probability mass, measured in words, is randomly transferred between them until one is decided. The
other is paired with the next document. Each node of a reduction tree passes one undecided document to
its parent, so only one remains per source and the error is at most half of that document's size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from entrymart.llm.corpus import null_to_empty
from entrymart.llm.rows import add_row_numbers, repeat_rows, with_group_values
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import ScratchFolder, create_workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_COLUMNS = (
    "doc_id",
    "source",
    "content_hash",
    "size",
    "rows",
    "source_size",
    "target",
)
_DOCUMENT_KEY = ("doc_id", "content_hash")


@dataclass(frozen=True)
class MixConfig:
    """The mix targets ``total_share`` times the corpus word count, capping each source at ``max_repeats`` times its own.

    ``fan_in`` is the approximate number of members per node of the reduction tree.
    """

    total_share: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_repeats < 0 or self.fan_in < 2:
            raise ValueError(
                "Mixing needs shares and repeats of at least 0 and a fan-in of at least 2"
            )


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up each source's weight, defaulting to ``others`` for unlisted and null sources."""
    cases = (
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(others)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_place") % len(weights)).cast("int"),
    )


def plan_mix(
    documents: DataFrame, weight: Column, rules: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    Sizes are in words. ``weight`` is evaluated once per source and may use ``source``, ``source_size`` and
    ``source_place``, the source's zero-based index in code point order, nulls last. The result depends only
    on the rows and the seed, not on row order or partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and gets no copies, nor do sources
    without a positive weight. Text is never truncated. Rows with the same id, source and text count as
    separate documents, so their copy counts may differ by one. Null ids are treated like any other id.
    Extra columns are ignored, and empty input returns no rows.
    """
    copies_expr = (
        "stack(2, copies + 1, extras, copies, rows - extras) AS (copies, times)"
    )
    allocations = _allocate_copies(documents, weight, rules)
    return repeat_rows(
        allocations.selectExpr(
            "doc_id", "source", "size", "source_size", "target", copies_expr
        ),
        "times",
    )


def mix_documents(
    documents: DataFrame, weight: Column, rules: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row as many times as `plan_mix` allocates, preserving all columns."""
    join_keys = [coalesce("doc_id", lit(0)).alias("doc_id"), "content_hash"]
    allocations = _allocate_copies(documents, weight, rules).select(
        *join_keys, "rows", "copies", "extras"
    )
    selected_df = allocations.filter("copies + extras > 0").selectExpr(
        *_DOCUMENT_KEY, "copies + extras DIV rows AS copies", "extras % rows AS extras"
    )
    keyed_df = _select_document_keys(
        documents, struct(documents["*"]).alias("row")
    ).select(*join_keys, "row")
    joined_df = join_lookup(
        keyed_df, selected_df, _DOCUMENT_KEY, small=fits_broadcast(selected_df)
    )
    mixed_df = (
        joined_df.filter("copies > 0")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row")
    )
    if not allocations.filter("rows > 1 AND extras % rows > 0").isEmpty():
        mixed_df = mixed_df.union(_select_extra_copies(joined_df.filter("extras > 0")))
    return mixed_df.select("row.*")


def compute_source_targets(
    sources: DataFrame, weight: Column, rules: MixConfig
) -> DataFrame:
    """Add ``target`` to a table with one row per source, redistributing the excess of capped sources by weight.

    Sources are never collected into a single task, so this scales to one source per web host.
    """
    folder = create_workspace(sources.sparkSession, "mix-sources")
    numbered_df = add_row_numbers(
        sources, asc_nulls_last("source"), "source_place", folder
    )
    weighted_df = folder.keep(
        numbered_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    uncapped_target = col("weight") * _solve_words_per_weight(weighted_df, rules)
    cap = col("source_size") * float(rules.max_repeats)
    return weighted_df.select(
        *sources.columns, least(uncapped_target, cap).alias("target")
    )


def _solve_words_per_weight(weighted_df: DataFrame, rules: MixConfig) -> float:
    """Find words per unit of weight by water-filling until no more sources hit their cap. Runs one aggregation per step."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (
            weight * words_per_weight >= size * float(rules.max_repeats)
        )
        # Sum the weights as decimals so the total is independent of row order.
        sum_terms = (
            size,
            when(is_capped, size),
            when(~is_capped, weight.cast("decimal(38, 18)")),
        )
        totals = weighted_df.agg(
            count_if(is_capped), *(zeroifnull(F.sum(term)) for term in sum_terms)
        )
        num_capped, total_words, capped_words, uncapped_weight = totals.first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        remaining_words = (
            total_words * rules.total_share - capped_words * rules.max_repeats
        )
        words_per_weight = max(
            words_per_weight, remaining_words / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _select_document_keys(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    doc_id = col("doc_id").cast("bigint")
    source = col("source").cast("string")
    content_hash = xxhash64(
        doc_id.isNull(), source.isNull(), source, null_to_empty("text")
    )
    return documents.select(
        doc_id.alias("doc_id"),
        source.alias("source"),
        content_hash.alias("content_hash"),
        *extra_columns,
    )


def _select_extra_copies(duplicates: DataFrame) -> DataFrame:
    """Return the ``row`` of ``extras`` duplicates per document, without collecting them into a single task.

    Duplicates may differ in other columns, so they are ranked by a full-row hash. The serial only breaks ties.
    """
    folder = create_workspace(duplicates.sparkSession, "mix-repeats")
    sort_key = struct(
        *_DOCUMENT_KEY,
        xxhash64(to_json("row")).alias("lot"),
        monotonically_increasing_id().alias("serial"),
    )
    numbered_df = add_row_numbers(
        folder.keep(duplicates.withColumn("rank", sort_key)),
        col("rank"),
        "place",
        folder,
    )
    grouped_df = with_group_values(
        numbered_df, _DOCUMENT_KEY, F.min("place").alias("first_place"), folder=folder
    )
    return grouped_df.filter("place - first_place < extras").select("row")


def _allocate_copies(
    documents: DataFrame, weight: Column, rules: MixConfig
) -> DataFrame:
    """Allocate copies per distinct document: all of its ``rows`` get ``copies``, and ``extras`` of them get one more."""
    folder = create_workspace(documents.sparkSession, "mix")
    word_counts = _select_document_keys(
        documents,
        regexp_count(null_to_empty("text"), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    distinct_df = folder.keep(
        word_counts.groupBy(*word_counts.columns).agg(count("*").alias("rows"))
    )

    num_leaves = ceil(count("*") / rules.fan_in).alias("leaves")
    totals = distinct_df.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), num_leaves
    )
    sources = folder.keep(compute_source_targets(totals, weight, rules))
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df, lookup_df = (
        df.withColumn("key", struct("source")) for df in (distinct_df, sources)
    )
    joined_df = join_lookup(
        keyed_df, lookup_df.drop("source"), ["key"], small=fits_broadcast(sources)
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    sampling_hash = xxhash64(lit(rules.seed), "doc_id", "content_hash")
    word_count = expr("double(size)")
    # Only the fractional part of a document's expected extra copies is sampled; the integer part is guaranteed.
    expected_extras = (rate - floor(rate)) * col("rows")
    members = joined_df.select(
        *_DOCUMENT_COLUMNS,
        pmod(sampling_hash, "leaves").alias("node"),
        sampling_hash.alias("lot"),
        word_count.alias("words"),
        floor(rate).alias("copies"),
        floor(expected_extras).alias("extras"),
        ((expected_extras - floor(expected_extras)) * word_count).alias("mass"),
    )
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    return _tree_reduce(
        members, 1 + math.ceil(math.log(max_leaves, rules.fan_in)), rules.fan_in, folder
    )


def _tree_reduce(
    members: DataFrame, num_levels: int, fan_in: int, folder: ScratchFolder
) -> DataFrame:
    """Round each member's ``mass``, the expected word count of its extra copy, to either 0 or ``words``."""
    is_undecided = expr("mass > 0 AND mass < words")
    decided_dfs = [members.filter(~is_undecided)]
    members = members.filter(is_undecided)
    for level in range(num_levels):
        paired_df = folder.keep(_pair_within_nodes(members, level))
        decided_dfs.append(paired_df.filter(~is_undecided))
        members = paired_df.filter(is_undecided).withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
    rounded_extras = expr("extras + int(mass > words / 2) AS extras")
    return reduce(DataFrame.unionByName, [*decided_dfs, members]).select(
        *_DOCUMENT_COLUMNS, "copies", rounded_extras
    )


def _pair_within_nodes(members: DataFrame, level: int) -> DataFrame:
    """Pair members until one per node is undecided. Sort longest first so that a short one is likely to remain."""
    fields = [
        name
        for name in members.columns
        if name not in ("source", "node", "words", "lot")
    ]
    sorted_members = sort_array(
        collect_list(struct("words", "lot", *fields)), asc=False
    )
    nodes = members.groupBy("source", "node").agg(sorted_members.alias("lineup"))

    def build_candidate(member: Column, position: Column) -> Column:
        uniform_draw = shiftrightunsigned(xxhash64(member.lot, lit(level)), 11) / float(
            1 << 53
        )
        mass_fields = (member[name].alias(name) for name in ("words", "mass"))
        return struct(
            position.alias("place"), *mass_fields, uniform_draw.alias("chance")
        )

    initial_state = _pivotal_sample(
        lit(-1), lit(0.0), lit(0.0), array().cast("array<int>")
    )
    sampled_df = nodes.withColumn(
        "pivot",
        aggregate(transform("lineup", build_candidate), initial_state, _transfer_mass),
    )

    exploded_df = sampled_df.select(
        "source", "node", "pivot", posexplode("lineup").alias("place", "member")
    )
    mass = expr(
        "IF(place = pivot.place, pivot.mass, IF(array_contains(pivot.filled, place), member.words, 0D))"
    )
    return exploded_df.withColumn(
        "member", col("member").withField("mass", mass)
    ).select("source", "node", "member.*")


def _pivotal_sample(
    position: Column, word_count: Column, mass: Column, selected_positions: Column
) -> Column:
    """Build a node's sampling state: its undecided member and the positions of those selected for an extra copy."""
    return struct(
        position.alias("place"),
        word_count.alias("words"),
        mass.alias("mass"),
        selected_positions.alias("filled"),
    )


def _transfer_mass(pivot: Column, challenger: Column) -> Column:
    """Transfer as much mass as fits between two members, sampling the direction to preserve both expected values."""

    def transfer(donor: Column, recipient: Column) -> Column:
        total_mass = donor.mass + recipient.mass
        saturated_state = _pivotal_sample(
            donor.place,
            donor.words,
            total_mass - recipient.words,
            array_append(pivot.filled, recipient.place),
        )
        return when(total_mass >= recipient.words, saturated_state).otherwise(
            _pivotal_sample(recipient.place, recipient.words, total_mass, pivot.filled)
        )

    gain = least(pivot.words - pivot.mass, challenger.mass)
    loss = least(challenger.words - challenger.mass, pivot.mass)
    pivot_gains = challenger.chance * (gain + loss) < loss
    return when(pivot_gains, transfer(challenger, pivot)).otherwise(
        transfer(pivot, challenger)
    )
