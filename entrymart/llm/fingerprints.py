"""I-Match fingerprints with lexicon randomisation, implemented with built-in DataFrame functions only.

The lexicon contains the terms that are neither common nor rare in the corpus. A text's distinct lexicon
terms are sorted and hashed, so word order, repetition, stop words and typos don't affect the hash. A single
changed lexicon term does, so random subsets of the lexicon are hashed too: any subset that excludes the
changed terms still matches. Progressively smaller subsets tolerate progressively larger edits.

Terms are sorted by hash, which places them on a hash ring in random order. The subsets are consecutive
arcs of that ring, so each is a slice of a text's sorted terms.

A heavily duplicated text makes its own terms common, which excludes them from the lexicon. A text with
few lexicon terms therefore falls back to its other terms on arcs with no lexicon term. The fallback is
applied per arc, so a lexicon term added by an edit only changes the hashes of the arcs that contain it.
"""

from dataclasses import dataclass
from itertools import accumulate
from random import Random
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    lit,
    ln,
    lower,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from entrymart.llm.corpus import count_below, null_to_empty, auto_shuffle_partitions
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import create_workspace

_SEPARATOR = "-"
_TERMS_PER_SLOT = 4
_BYTES_PER_TERM = 32
_MIN_LEXICON_SHARE = 1 / 3


@dataclass(frozen=True)
class LexiconConfig:
    """IDF bounds for lexicon terms, and the fraction of the lexicon in each subset.

    IDF is ln(documents / documents containing the term). The defaults accept document frequencies from 1 in 8,100
    up to about one half, so that large duplicate groups keep their terms. The 48 default subsets start with the
    full lexicon and halve in size every five subsets.
    """

    least_idf: float = 0.7
    most_idf: float = 9.0
    subset_shares: tuple[float, ...] = tuple(2 ** (-step / 5) for step in range(48))
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.subset_shares or not all(
            0 < share <= 1 for share in self.subset_shares
        ):
            raise ValueError(
                "A fingerprint needs one or more subsets, each with a share above 0 and up to 1"
            )


@dataclass(frozen=True)
class Lexicon:
    """The lexicon's 64-bit term hashes. If small enough to broadcast, ``slots`` holds them as a single hash table."""

    terms: DataFrame
    slots: DataFrame | None
    rules: LexiconConfig

    @classmethod
    def build(
        cls, documents: DataFrame, rules: LexiconConfig = LexiconConfig()
    ) -> Self:
        """Build a lexicon from each row's full ``text``. Null, empty and duplicate texts all count as documents."""
        folder = create_workspace(documents.sparkSession, "lexicon")
        doc_frequencies = (
            documents.select(explode(_hash_terms(null_to_empty("text"))).alias("term"))
            .groupBy("term")
            .count()
        )
        idf = ln(documents.count() / col("count"))
        with auto_shuffle_partitions(documents):
            terms = folder.keep(
                doc_frequencies.filter(
                    idf.between(rules.least_idf, rules.most_idf)
                ).select("term")
            )
        term_count = terms.count()
        can_broadcast = fits_broadcast(terms, term_count * _BYTES_PER_TERM)
        return cls(
            terms,
            (
                folder.keep(_build_hash_table(terms, term_count // _TERMS_PER_SLOT + 1))
                if can_broadcast
                else None
            ),
            rules,
        )

    def fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace ``output_col`` with one hash per subset, left empty if the text has no term in that subset.

        Equal texts get equal fingerprints, and null is treated as empty. If fewer than a third of a text's terms are
        in the lexicon, subsets with no lexicon term fall back to its other terms. Texts are never truncated.
        Other columns and duplicate rows are preserved, and empty input returns no rows.
        """
        packed = df.select(
            struct(df["*"]).alias("row"), null_to_empty(text_col).alias("text")
        )
        with_terms = (
            self._join_terms(packed)
            if self.slots is None
            else self._probe_terms(packed)
        )
        has_enough_terms = size("listed") >= size("terms") * _MIN_LEXICON_SHARE
        term_columns = {
            "listed": col("listed"),
            "stand_ins": when(has_enough_terms, None).otherwise(col("terms")),
        }
        sorted_terms = with_terms.select(
            "row",
            *(sort_array(terms).alias(name) for name, terms in term_columns.items()),
        )
        with_offsets = sorted_terms.withColumns(
            {
                f"{name}_cuts": when(size(name) > 0, self._terms_before_arcs(col(name)))
                for name in term_columns
            }
        )
        hashes = transform(
            sequence(lit(0), lit(len(self.rules.subset_shares) - 1)),
            lambda arc: coalesce(
                *(
                    _arc_hash(col(name), col(f"{name}_cuts"), arc)
                    for name in term_columns
                )
            ),
        )
        output_row = col("row").withField(
            output_col, array_join(hashes, _SEPARATOR, "")
        )
        return with_offsets.select(output_row.alias("row")).select("row.*")

    def _probe_terms(self, packed: DataFrame) -> DataFrame:
        """Probe the hash table for each row's ``terms`` and put the matches in ``listed``, without a shuffle."""
        slot_count = self.slots.select(size("slots")).first()[0]
        # After a generator, Spark inlines the hash table column into the lookup instead of copying it into every row.
        tokenized = packed.select(
            "row", explode(array(_hash_terms(col("text")))).alias("terms")
        )
        with_table = tokenized.withColumn("slots", self.slots.scalar())
        lexicon_terms = F.filter(
            "terms",
            lambda term: array_contains(
                get("slots", _slot_index(term, slot_count)), term
            ),
        )
        return with_table.select("row", "terms", lexicon_terms.alias("listed"))

    def _join_terms(self, packed: DataFrame) -> DataFrame:
        """Look up each row's lexicon terms with a join, aggregating once per distinct text."""
        keyed = packed.select(
            "row",
            sha2("text", 256).alias("digest"),
            _hash_terms(col("text")).alias("terms"),
        )
        exploded = keyed.select("digest", explode("terms").alias("term"))
        matches = join_lookup(exploded, self.terms, ["term"], small=False).groupBy(
            "digest"
        )
        return join_lookup(
            keyed,
            matches.agg(collect_set("term").alias("listed")),
            ["digest"],
            "left",
            small=False,
        )

    def _terms_before_arcs(self, terms: Column) -> Column:
        """Return the cumulative term count at each arc's start and the last arc's end, including full ring turns."""
        arc_lengths = (round(share * 2**64) for share in self.rules.subset_shares)
        bounds = (
            divmod(position, 2**64)
            for position in accumulate(
                arc_lengths, initial=Random(self.rules.seed).getrandbits(64)
            )
        )
        bounds_sql = ", ".join(
            f"struct({turns} AS turns, {offset - 2**63}L AS code)"
            for turns, offset in bounds
        )
        return transform(
            expr(f"array({bounds_sql})"),
            lambda bound: bound.turns * size(terms) + count_below(terms, bound.code),
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes over subsets where either text has a term, or 1 for equal fingerprints."""
    hash_arrays = (split(fingerprint, _SEPARATOR) for fingerprint in (left, right))
    matches = array_compact(
        zip_with(*hash_arrays, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    return when(left == right, 1.0).otherwise(
        try_divide(size(array_remove(matches, False)), size(matches))
    )


def _arc_hash(terms: Column, offsets: Column, arc: Column) -> Column:
    """Hash the terms on the arc at index ``arc``, or return null if there are none."""
    start = try_mod(offsets[arc], size(terms))
    length = offsets[arc + 1] - offsets[arc]
    wrapped = F.slice(terms, 1, greatest(start + length - size(terms), lit(0)))
    return when(length > 0, F.hex(xxhash64(wrapped, F.slice(terms, start + 1, length))))


def _hash_terms(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens and return their distinct hashes."""
    words = split(lower(text), r"[^\p{L}\p{N}\p{M}]+")
    return array_remove(
        array_distinct(transform(words, lambda word: xxhash64(word))), xxhash64(lit(""))
    )


def _slot_index(term: Column, slot_count: int) -> Column:
    return pmod(term, lit(slot_count)).cast("int")


def _build_hash_table(terms: DataFrame, slot_count: int) -> DataFrame:
    """Build a single-row DataFrame whose ``slots`` array holds the terms in each hash slot."""
    empty_slots = terms.sparkSession.range(slot_count).selectExpr(
        "int(id) AS slot", "bigint(NULL) AS term"
    )
    entries = terms.select(
        _slot_index(col("term"), slot_count).alias("slot"), "term"
    ).union(empty_slots)
    slots = entries.groupBy("slot").agg(collect_list("term").alias("terms"))
    return slots.agg(
        sort_array(collect_list(struct("slot", "terms")))["terms"].alias("slots")
    )
