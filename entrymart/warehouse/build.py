"""Build a validated star schema in Parquet from the raw inputs."""

import logging

from pyspark.sql import SparkSession

from entrymart.plans.star import StarSchema, register_views
from entrymart.quality.gate import enforce_quality
from entrymart.session import estimate_partition_count, scoped_defaults
from entrymart.sources.inputs import DeliveredInputs, InputLocations
from entrymart.storage.files import Location
from entrymart.warehouse.store import StarStore

log = logging.getLogger(__name__)


def build_star_schema(
    spark: SparkSession, inputs: InputLocations, output: str
) -> StarStore:
    """Build the eight tables, validate the written data, and only then replace their directories under ``output``.

    Records, cities and airports are each staged once; a large records table is counted beforehand.
    A failed write or quality check leaves the previous output intact; a failed check raises `QualityError`.
    On success, the staged and stored tables are registered as session views.
    """
    star = StarSchema(DeliveredInputs(spark, inputs))
    store = StarStore(spark, output)
    store.ensure_apart_from(inputs.paths())
    input_bytes = sum(Location(spark, path).size() for path in inputs.paths())
    with scoped_defaults(
        spark,
        {"spark.sql.shuffle.partitions": estimate_partition_count(spark, input_bytes)},
    ):
        store.write(star.tables(), check=enforce_quality)
    log.info("The checks passed, and the star schema is stored under %s", output)
    register_views({**star.staged_tables(), **store.tables()})
    return store
