"""Predict the destination state for records where it is missing or unknown.

Uses Naive Bayes on port of entry and country of residence: most travelers stay near their port,
and preferred states vary by country. The model is trained on counts per combination, and
feature hashing keeps its size fixed regardless of invalid values in the codes.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from entrymart.operators.copies import deduplicate_by_fingerprint, with_fingerprint
from entrymart.plans.dimensions import STATE, CodeDimensions
from entrymart.plans.staging import clean_records, drop_empty_rows
from entrymart.storage.scratch import checkpoint_dataframe

_FEATURE_COLUMNS = ["i94port", "i94res"]
_NUM_HASHED_FEATURES = 1 << 13
_SMOOTHING = 0.05

log = logging.getLogger(__name__)


def with_known_state(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Add ``known_state``: the destination code if it exists in the state dimension, otherwise null."""
    states = (
        dims[STATE]
        .selectExpr("state_code AS i94addr", "state_code AS known_state")
        .distinct()
    )
    return dims.join(records, states, ["i94addr"], "left")


@dataclass(frozen=True)
class DestinationModel:
    """A fitted destination state classifier. ``stages`` can be saved and loaded like any Spark ML model."""

    stages: PipelineModel

    @classmethod
    def fit(cls, records: DataFrame) -> Self:
        """Train on the staged records that have a ``known_state``."""
        train_counts = checkpoint_dataframe(
            records.filter("known_state IS NOT NULL")
            .groupBy(*_FEATURE_COLUMNS, "known_state")
            .count()
        )
        if train_counts.isEmpty():
            log.warning(
                "There are no records with a known state to learn from; every prediction will be null"
            )
            null_predictor = SQLTransformer(
                statement="SELECT *, string(NULL) AS predicted_state FROM __THIS__"
            )
            return cls(PipelineModel([null_predictor]))

        label_indexer = StringIndexer(
            inputCol="known_state", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_counts)
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS,
            categoricalCols=_FEATURE_COLUMNS,
            numFeatures=_NUM_HASHED_FEATURES,
            outputCol="features",
        )
        classifier = NaiveBayes(weightCol="count", smoothing=_SMOOTHING).fit(
            hasher.transform(label_indexer.transform(train_counts))
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_state",
            labels=label_indexer.labels,
        )
        return cls(PipelineModel([hasher, classifier, label_converter]))

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_state``, always a label seen in training. The record's own state is not a feature."""
        return self.stages.transform(records).select(
            *records.columns, "predicted_state"
        )


def backtest_destinations(
    records: DataFrame, dims: CodeDimensions, held_out_from: date
) -> DataFrame:
    """Stage raw records, train on arrivals with a known state before ``held_out_from``, and predict the rest.

    The train/test split happens before deduplication, so each record is shuffled only once.
    """
    cleaned_df = clean_records(records)
    is_train = col("known_state").isNotNull() & (col("arrdate") < held_out_from)
    train_df = deduplicate_by_fingerprint(
        with_known_state(with_fingerprint(cleaned_df), dims).filter(is_train),
        *_FEATURE_COLUMNS,
        "known_state"
    )
    test_df = (
        with_known_state(drop_empty_rows(cleaned_df), dims)
        .filter(~is_train.eqNullSafe(True))
        .distinct()
    )
    predictions = DestinationModel.fit(train_df).predict(test_df)
    return predictions.select(
        "cicid", "arrdate", "i94port", "known_state", "predicted_state"
    )
