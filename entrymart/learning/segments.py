"""Cluster origin countries into market segments by arrival seasonality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit

from entrymart.session import run_concurrently
from entrymart.storage.scratch import checkpoint_dataframe

QUARTER_SHARE_COLUMNS = {quarter: f"q{quarter}_share" for quarter in (1, 2, 3, 4)}


def build_seasonal_profiles(fact: DataFrame) -> DataFrame:
    """Compute each origin country's arrival count and share per calendar quarter, ignoring null arrival dates."""
    arrival_quarter = F.quarter("arrival_date")
    shares = (
        (count_if(arrival_quarter == quarter) / count("*")).alias(name)
        for quarter, name in QUARTER_SHARE_COLUMNS.items()
    )
    by_country = fact.filter("arrival_date IS NOT NULL").groupBy("origin_country_code")
    return by_country.agg(count("*").alias("arrivals"), *shares)


def season_segments(fact: DataFrame, segments: int = 5, attempts: int = 6) -> DataFrame:
    """Add a ``segment`` to the `build_seasonal_profiles` output, using the lowest-cost of several converged k-means runs."""
    # Sort so that the runs, and therefore the cluster IDs, are deterministic.
    profiles = checkpoint_dataframe(
        build_seasonal_profiles(fact).orderBy("origin_country_code")
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*QUARTER_SHARE_COLUMNS.values()))
    )
    # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
    kmeans = partial(
        KMeans, k=segments, tol=0.0, maxIter=300, solver="row", predictionCol="segment"
    )
    models = run_concurrently(
        fact.sparkSession,
        [partial(kmeans(seed=seed).fit, features_df) for seed in range(attempts)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
