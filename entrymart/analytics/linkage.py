"""Record linkage: visits that share an admission or file number resolve to the same traveler."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, months_between, trunc

from entrymart.functions.dates import date_from_day_count
from entrymart.operators.components import connected_components
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import ScratchFolder, scratch, create_workspace

_ADMISSION_KEY = ["admission", "file"]


def link_travelers(records: DataFrame) -> DataFrame:
    """Assign each visit a ``traveler_id`` (the traveler's smallest cicid) and that traveler's ``visits`` count.

    Links are transitive. An unlinked visit counts as its own traveler and is excluded from the graph.
    """
    valid_records = records.filter("cicid IS NOT NULL")
    singletons = valid_records.selectExpr(
        "cicid", "cicid AS traveler_id", "1L AS visits"
    )
    return (
        singletons.unionByName(_linked_visits(valid_records))
        .groupBy("cicid")
        .agg(F.min("traveler_id").alias("traveler_id"), F.max("visits").alias("visits"))
    )


def return_cohorts(records: DataFrame) -> DataFrame:
    """Compute retention: the count and share of each ``first_month`` cohort that arrived ``months_later``."""
    valid_records = records.filter("cicid IS NOT NULL")
    linked = _linked_visits(valid_records).select("cicid", "traveler_id")
    arrivals = valid_records.select(
        "cicid", trunc(date_from_day_count(col("arrdate")), "month").alias("month")
    ).dropna()
    traveler_months = (
        join_lookup(arrivals, linked, ["cicid"], "left", small=fits_broadcast(linked))
        .select(coalesce("traveler_id", "cicid").alias("traveler_id"), "month")
        .distinct()
    )
    # Window partitions stay small: at most one row per month for each traveler and each aggregated cohort.
    cohorts = (
        traveler_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("traveler_id"))
        )
        .groupBy(
            "first_month",
            months_between("month", "first_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("travelers"))
    )
    return cohorts.withColumn(
        "share",
        col("travelers") / F.max("travelers").over(Window.partitionBy("first_month")),
    )


def _linked_visits(records: DataFrame) -> DataFrame:
    """Return the `link_travelers` rows for travelers with multiple visits."""
    spark = records.sparkSession
    with scratch(spark, "linkage") as folder:
        labels = connected_components(_links(records, folder), folder)
        travelers = labels.groupBy("label").agg(
            F.min("node").alias("traveler_id"), count("*").alias("visits")
        )
        linked = join_lookup(labels, travelers, ["label"], small=fits_broadcast(labels))
        return create_workspace(spark, "travelers").keep(
            linked.selectExpr("node AS cicid", "traveler_id", "visits")
        )


def _links(records: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Link each visit to the smallest cicid sharing an identifier: one edge per occurrence, not per pair."""
    identifiers = records.selectExpr(
        "cicid", "stack(2, admnum, '', 0L, insnum) AS (admission, file)"
    )
    identifiers = identifiers.filter("admission > 0 OR file != ''")
    cicid_ranges = identifiers.groupBy(*_ADMISSION_KEY).agg(
        F.min("cicid").alias("first"), F.max("cicid").alias("last")
    )
    shared_keys = folder.keep(cicid_ranges.filter("first < last").drop("last"))
    return join_lookup(
        identifiers, shared_keys, _ADMISSION_KEY, small=fits_broadcast(shared_keys)
    ).selectExpr("first AS a", "cicid AS b")
