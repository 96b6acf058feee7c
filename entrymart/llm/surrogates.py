"""Pseudonymize personal data (PII) with synthetic values of the same kind, using only the DataFrame API.

Entities map one-to-one to surrogates across the corpus, regardless of how each mention is formatted.
A surrogate never equals a real value in the corpus, except for given names, which are permuted
within the same gender and script. Documents without personal data are not shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from entrymart.llm import entities
from entrymart.llm.corpus import null_to_empty, auto_shuffle_partitions
from entrymart.llm.lookalikes import (
    generate_surrogate,
    derive_seed,
    format_like_mention,
)
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import ScratchFolder, scratch, create_workspace

_MAX_ATTEMPTS = 64
_SPANS_SCHEMA = "array<struct<start: bigint, length: int, kind: string>>"


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and record their spans in ``entities``.

    All rows and columns are preserved, and ``entities`` is added or overwritten. Each span has a zero-based
    ``start`` in code points, a ``length`` and a ``kind``. The result is deterministic for a given corpus and
    key. The mapping from real values to surrogates is deleted before this function returns.

    Texts without personal data, including null and empty ones, are unchanged. Texts are never truncated.
    No id column is required, so null ids and duplicate rows pass through. Empty input returns no rows.
    """
    spark = documents.sparkSession
    has_mention = null_to_empty("text").rlike(entities.BASE_MENTION_PATTERN)
    with auto_shuffle_partitions(documents), scratch(spark, "personal-data") as folder:
        split_docs = folder.keep(_split_at_mentions(documents.filter(has_mention)))
        mentions = _explode_mentions(split_docs)
        mapping = _assign_surrogates(
            folder.keep(mentions.select("kind", "identity").distinct()), key, folder
        )
        replacements = join_lookup(
            mentions, mapping, ["kind", "identity"], small=fits_broadcast(mapping)
        )
        pseudonymized = create_workspace(spark, "surrogate-texts").keep(
            _reassemble_documents(split_docs, replacements)
        )
    return (
        documents.filter(~has_mention)
        .withColumn("entities", array().cast(_SPANS_SCHEMA))
        .union(pseudonymized)
    )


def _split_at_mentions(documents: DataFrame) -> DataFrame:
    """Give each ``row`` a unique ``serial`` and split its text into ``mentions`` and ``gaps``, with ``gap_lengths``."""
    row = struct(documents["*"]).withField("text", lit("")).alias("row")
    with_pattern = documents.select(
        row, "text", entities.build_mention_pattern(col("text")).alias("pattern")
    )
    split_exprs = (
        "regexp_extract_all(text, pattern, 0) AS mentions",
        "split(text, pattern) AS gaps",
    )
    split_docs = with_pattern.selectExpr(
        "monotonically_increasing_id() AS serial", "row", *split_exprs
    )
    return split_docs.withColumn(
        "gap_lengths", expr("transform(gaps, gap -> length(gap))")
    )


def _explode_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per mention, dropping the surrounding text to avoid copying and shuffling it with each one."""
    pairs = arrays_zip("mentions", F.slice("gap_lengths", 1, size("mentions")))
    exploded = split_docs.select("serial", posexplode(pairs)).select(
        "serial", "pos", "col.*"
    )
    classified = exploded.toDF("serial", "place", "mention", "gap_length").withColumn(
        "kind", entities.classify_mention(col("mention"))
    )
    return classified.withColumn(
        "identity", entities.normalize_mention(col("mention"), col("kind"))
    )


def _assign_surrogates(
    identities: DataFrame, key: str, folder: ScratchFolder
) -> DataFrame:
    """Assign a ``surrogate`` to each ``kind`` and ``identity``, retrying with a new seed on collision."""
    kind = col("kind")
    identity = col("identity")
    pending = identities
    reserved = identities.filter(kind != entities.GIVEN_NAME).select(
        "kind", identity.alias("surrogate")
    )
    assigned: list[DataFrame] = []
    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", derive_seed(key, kind, identity, lit(str(attempt)))
        )
        candidate = generate_surrogate(kind, identity, col("seed"), key, attempt).alias(
            "surrogate"
        )
        available = folder.keep(seeded.select(kind, identity, candidate)).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned.append(
            folder.keep(
                available.groupBy("kind", "surrogate").agg(
                    F.min(identity).alias("identity")
                )
            )
        )
        pending = folder.keep(
            pending.join(assigned[-1], ["kind", "identity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"The corpus holds so many values of the kind {pending.first().kind} that no unused one is left"
    )


def _reassemble_documents(split_docs: DataFrame, replacements: DataFrame) -> DataFrame:
    formatted = replacements.withColumn(
        "new", format_like_mention(col("mention"), col("kind"), col("surrogate"))
    )
    segments = formatted.selectExpr(
        "serial", "place", "kind", "gap_length", "new", "length(new) AS length"
    )
    start = F.sum(expr("gap_length + length")).over(
        Window.partitionBy("serial").orderBy("place")
    ) - col("length")
    sorted_parts = sort_array(
        collect_list(struct(struct("start", "length", "kind").alias("span"), "new"))
    )
    parts = (
        segments.withColumn("start", start)
        .groupBy("serial")
        .agg(sorted_parts.alias("parts"))
    )

    text = array_join(
        zip_with(
            "gaps", "parts.new", lambda gap, surrogate: concat_ws("", gap, surrogate)
        ),
        "",
    )
    row = col("row").withField("text", text).withField("entities", col("parts.span"))
    return split_docs.join(parts, "serial").select(row.alias("row")).select("row.*")
