"""Cluster near-duplicate documents using DartMinHash LSH banding and exact similarity verification.

Documents whose signatures match in a band share a bucket. A duplicate class is a connected component of the
candidate pairs that pass verification. The classes are found without enumerating every pair in a bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is verified in one tile, a bounded-size group around the most central document
   in its buckets. This links a large cluster of near-duplicates in linear time.
3. Buckets that still span multiple tiles and classes are verified exhaustively, one block pair at a time.
   The central class is not compared with itself, and documents with too many unique shingles to match
   any other member are pruned first, which handles buckets caused by shared boilerplate.

Work is quadratic only for groups whose members neither meet the threshold nor can be pruned,
and it is distributed across tasks of bounded size.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from entrymart.llm.arrays import parent_indices
from entrymart.llm.corpus import (
    select_id_and_text,
    auto_shuffle_partitions,
    shuffle_partition_count,
)
from entrymart.llm.dart_minhash import dart_signatures
from entrymart.llm.rows import with_group_values
from entrymart.llm.shingles import build_shingle_sets, find_spanning_edges
from entrymart.llm.tasks import Batches, slice_batches, map_batches
from entrymart.operators.components import connected_components
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import ScratchFolder, scratch, create_workspace

_SKETCH_SCHEMA = "doc_id bigint, digest binary, weight bigint, buckets array<bigint>"
_SKETCHED_BYTES_AT_ONCE = 1 << 20
_SIGNATURE_COST_IN_BYTES = 8 << 10
_DOCUMENT_COST_IN_SHINGLES = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match at similarity >= ``threshold``. A task compares two blocks of about ``block_shingles`` each.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 400_000


def find_near_duplicates(
    documents: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each input row to a duplicate class, returning ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the minimum id in the class, and ``kept`` is true for the document with that id.

    Null, empty and blank texts form one class. Texts are never truncated. Each id is assumed to identify
    one text, so duplicate rows get the same result. Rows with a null id are not compared and are kept
    with a null class. Extra columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    with auto_shuffle_partitions(documents), scratch(
        spark, "near-duplicates"
    ) as folder:
        sketches = folder.keep(
            map_batches(texts, partial(_compute_sketches, rules=rules), _SKETCH_SCHEMA)
        )
        by_sketch = sketches.filter("doc_id IS NOT NULL").groupBy(
            "digest", "weight", "buckets"
        )
        distinct_sketches = folder.keep(
            by_sketch.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        labels = _DuplicateClassSearch(distinct_sketches, texts, rules, folder).labels()

        min_ids = with_group_values(
            labels, ["label"], F.min("doc_id").alias("least_id"), folder=folder
        )
        duplicated = distinct_sketches.join(min_ids, "doc_id", "left").filter(
            "least_id IS NOT NULL OR copies > 1"
        )
        canonical_ids = folder.keep(
            duplicated.selectExpr("digest", "coalesce(least_id, doc_id) AS leader")
        )
        joined = join_lookup(
            sketches,
            canonical_ids,
            ["digest"],
            "left",
            small=fits_broadcast(canonical_ids),
        )
        classes = joined.selectExpr(
            "doc_id", "IF(doc_id IS NULL, NULL, coalesce(leader, doc_id)) AS class_id"
        )
        return create_workspace(spark, "duplicate-classes").keep(
            classes.withColumn("kept", expr("doc_id <=> class_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`. Rows that share an id are all kept if any one is."""
    keep_flags = (
        find_near_duplicates(documents, rules)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    dropped_ids = keep_flags.filter("NOT kept").select("doc_id")
    keyed = documents.select("doc_id", struct(documents["*"]).alias("row"))
    return join_lookup(
        keyed, dropped_ids, ["doc_id"], "left_anti", small=fits_broadcast(dropped_ids)
    ).select("row.*")


class _DuplicateClassSearch:
    """Verify LSH candidates using exact similarity.

    Any bucket, candidate group (``team``) or class may be heavily skewed, so large ones are split across tasks.
    """

    def __init__(
        self,
        distinct_sketches: DataFrame,
        texts: DataFrame,
        rules: NearDedupConfig,
        folder: ScratchFolder,
    ):
        self._rules, self._folder = rules, folder
        self._with_group_values = partial(with_group_values, folder=folder)
        bucketed = distinct_sketches.select(
            "doc_id", "weight", explode("buckets").alias("bucket")
        )
        candidates = self._with_group_values(
            bucketed, ["bucket"], count("*").alias("count"), having="count > 1"
        )
        centrality = struct(
            F.sum("count").over(Window.partitionBy("doc_id")).alias("company"), "doc_id"
        )
        self._members = folder.keep(
            candidates.select(
                "bucket", "doc_id", "weight", centrality.alias("centrality")
            )
        )

        centre_aggs = (
            F.max("centrality")["company"].alias("company"),
            F.max("centrality")["doc_id"].alias("centre"),
        )
        by_document = self._with_group_values(
            self._members, ["bucket"], *centre_aggs
        ).groupBy("doc_id", "weight")
        groups = folder.keep(
            by_document.agg(F.max(struct("company", "centre"))["centre"].alias("team"))
        )
        self._homes = folder.keep(self._in_blocks(groups, "team"))
        doc_ids = groups.select("doc_id")
        self._texts = folder.keep(
            join_lookup(
                texts, doc_ids, ["doc_id"], small=fits_broadcast(doc_ids)
            ).distinct()
        )

    def labels(self) -> DataFrame:
        """Return ``doc_id`` and class ``label`` for each document that has a near-duplicate."""
        centres = self._homes.selectExpr("team", "block", "team AS doc_id")
        members = self._homes.select(*centres.columns).union(centres).distinct()
        edges = self._links(
            members.selectExpr(
                "team", "block", "block AS other_block", "doc_id", "doc_id AS label"
            )
        )
        labels = self._components(edges)

        unresolved = self._unsettled(labels)
        if unresolved.isEmpty():
            return labels
        new_edges = self._links(self._all_seats(self._without_outsiders(unresolved)))
        return (
            labels if new_edges.isEmpty() else self._components(edges.union(new_edges))
        )

    def _unsettled(self, labels: DataFrame) -> DataFrame:
        """Return members of buckets with unverified cross-class pairs. ``team`` is the bucket's central class."""
        labelled = self._homes.join(labels, "doc_id", "left")
        assignments = labelled.selectExpr(
            "doc_id", "coalesce(label, doc_id) AS label", "team AS home", "block"
        )
        members = self._folder.keep(self._members.join(assignments, "doc_id"))
        is_unresolved = expr(
            "min(label) < max(label) AND (min(home) < max(home) OR min(block) < max(block)) AS is_open"
        )
        central_label = max_by("label", "centrality").alias("team")
        groups = self._with_group_values(
            members, ["bucket"], central_label, is_unresolved, having="is_open"
        )
        return self._folder.keep(
            groups.select("team", "doc_id", "weight", "label").distinct()
        )

    def _without_outsiders(self, groups: DataFrame) -> DataFrame:
        """Prune members of multi-block groups whose similarity upper bound is below the threshold."""
        large_groups = self._in_blocks(groups, "team").filter("blocks > 1")
        if large_groups.isEmpty():
            return groups
        shingle_words = self._rules.shingle_words

        def find_owners(block: pa.Table) -> pa.Table:
            return _find_shingle_owners(block, shingle_words)

        blocks = self._dealt(large_groups.join(self._texts, "doc_id"), "team", "block")
        block_owners = blocks.applyInArrow(
            find_owners, "team bigint, unit bigint, doc_id bigint"
        )
        owners = block_owners.groupBy("team", "unit").agg(
            expr("IF(count(*) = 1, max(doc_id), NULL) AS doc_id")
        )
        unique_counts = (
            owners.filter("doc_id IS NOT NULL")
            .groupBy("team", "doc_id")
            .agg(count("*").alias("own"))
        )
        with_min_weight = self._with_group_values(
            groups, ["team"], F.min("weight").alias("lightest")
        )

        upper_bound = expr("(weight - own) / (own + greatest(weight - own, lightest))")
        stats = with_min_weight.join(unique_counts, ["team", "doc_id"], "left")
        return self._folder.keep(
            stats.filter(
                upper_bound.isNull() | (upper_bound >= self._rules.threshold)
            ).select(*groups.columns)
        )

    def _all_seats(self, groups: DataFrame) -> DataFrame:
        """Assign documents to tiles, with one tile per block pair in each group.

        Blocks of the central class get negative ids and are not paired with each other.
        """
        blocked = self._in_blocks(
            groups.withColumn("central", col("label") == col("team")), "team", "central"
        )
        numbered = self._folder.keep(
            blocked.withColumn("own_block", expr("IF(central, -1 - block, block)"))
        )
        block_range = (
            F.min("own_block").alias("first"),
            F.max("own_block").alias("last"),
        )
        other_block = expr("explode(sequence(IF(central, 0, first), last)) AS partner")
        paired = self._with_group_values(
            numbered, ["team"], *block_range, having="last >= 0"
        ).select("*", other_block)
        tile_key = (
            "least(own_block, partner) AS block",
            "greatest(own_block, partner) AS other_block",
        )
        return paired.filter("own_block != partner OR first = last").selectExpr(
            "team", *tile_key, "doc_id", "label"
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return edges ``a, b`` that connect the similar documents within each tile."""
        rules = self._rules

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, rules)

        with_text = join_lookup(
            self._folder.keep(assignments), self._texts, ["doc_id"], small=False
        )
        tiles = self._dealt(with_text, "team", "block", "other_block")
        return self._folder.keep(tiles.applyInArrow(find_edges, "a bigint, b bigint"))

    def _in_blocks(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Add each group's block count (``blocks``) and hash each document into a ``block``."""
        num_blocks = ceil(
            F.sum(col("weight") + _DOCUMENT_COST_IN_SHINGLES)
            / self._rules.block_shingles
        )
        sized = self._with_group_values(
            df, group_cols, least(num_blocks, count("*")).alias("blocks")
        )
        return sized.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))

    def _components(self, edges: DataFrame) -> DataFrame:
        return connected_components(edges, self._folder).withColumnRenamed(
            "node", "doc_id"
        )

    def _dealt(self, df: DataFrame, *key: str) -> GroupedData:
        """Repartition and group by key. The partition count is fixed because the work is CPU-heavy per input byte."""
        return df.repartition(shuffle_partition_count(self._texts), *key).groupBy(*key)


def _compute_sketches(batches: Batches, rules: NearDedupConfig) -> Batches:
    for batch in slice_batches(
        batches, "text", _SKETCHED_BYTES_AT_ONCE, _SIGNATURE_COST_IN_BYTES
    ):
        sets = build_shingle_sets(batch["text"], rules.shingle_words)
        # Each dart belongs to one signature coordinate, so different bands sum disjoint sets of darts.
        buckets = (
            dart_signatures(sets, rules.bands * rules.band_rows)
            .reshape(-1, rules.band_rows)
            .sum(axis=1)
        )
        weighted_keys = sets.keys + sets.weights.view(np.uint64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [
                    hashlib.sha256(keys).digest()[:16]
                    for keys in np.split(weighted_keys, sets.offsets[1:-1])
                ],
                "weight": sets.totals(),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * rules.bands, buckets.view(np.int64)
                ),
            }
        )


def _find_tile_edges(tile: pa.Table, rules: NearDedupConfig) -> pa.Table:
    sets = build_shingle_sets(tile["text"].combine_chunks(), rules.shingle_words)
    pairs = np.array(
        list(find_spanning_edges(sets, tile["label"].to_numpy(), rules.threshold)),
        np.int64,
    ).reshape(-1, 2)
    return pa.table(dict(zip("ab", tile["doc_id"].to_numpy()[pairs.T])))


def _find_shingle_owners(block: pa.Table, shingle_words: int) -> pa.Table:
    """Return each distinct unit of shingle weight in a block with its owner's ``doc_id``, or null if it is shared."""
    sets = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
    units, first_indices, doc_counts = np.unique(
        sets.units(), return_index=True, return_counts=True
    )
    row_indices = parent_indices(sets.totals())[first_indices]
    owner_ids = block["doc_id"].take(pa.array(row_indices, mask=doc_counts > 1))
    return pa.table(
        {
            "team": block["team"].take(row_indices),
            "unit": units.view(np.int64),
            "doc_id": owner_ids,
        }
    )
