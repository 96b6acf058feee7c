"""Predict a traveler's length of stay in days at the time of arrival.

Fits a ridge regression of ln(1 + days) on features available at arrival. All features are
categorical with bounded cardinality, so the training data is pre-aggregated to a weighted mean per
feature combination. This gives the same fit, and the normal equations need one pass over the aggregates.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
)

from entrymart.analytics.stays import filter_completed_stays
from entrymart.functions.dates import date_from_mmddyyyy
from entrymart.storage.scratch import checkpoint_dataframe

# Regularization strength: each coefficient shrinks towards 0 as if it had this many extra examples with no effect.
_PRIOR_EXAMPLES = 3.0

log = logging.getLogger(__name__)


def _features() -> dict[str, Column]:
    allowed_days = datediff(date_from_mmddyyyy(col("entry_date")), "arrival_date")
    features = {
        "origin": col("origin_country_code"),
        "visa": col("visa_type_code"),
        "mode": col("travel_mode_code"),
        "decade": expr("CASE WHEN age BETWEEN 0 AND 119 THEN age div 10 END"),
        "allowance": floor(log2(allowed_days)),
    }
    return {
        name: coalesce(value.cast("string"), lit("unknown"))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class StayLengthModel:
    """A fitted length-of-stay regression model. ``stages`` can be saved and loaded like any Spark ML model."""

    stages: PipelineModel

    @classmethod
    def fit(cls, fact: DataFrame) -> Self:
        """Train on the completed stays in the fact table."""
        features = _features()
        train_df = checkpoint_dataframe(
            filter_completed_stays(fact)
            .withColumns(features)
            .groupBy(*features)
            .agg(avg(log1p("stay_days")).alias("label"), count("*").alias("weight"))
        )
        num_examples = train_df.agg(F.sum("weight")).first()[0]
        if not num_examples:
            log.warning(
                "There are no completed stays to learn from; every prediction will be 0 days"
            )
            return cls(
                PipelineModel(
                    [
                        SQLTransformer(
                            statement="SELECT *, 0D AS prediction FROM __THIS__"
                        )
                    ]
                )
            )

        index_columns = [f"{name}_index" for name in features]
        one_hot_columns = [f"{name}_flags" for name in features]
        stages = [
            # Unseen categories get the last index, which the encoder drops, so they have no effect.
            StringIndexer(
                inputCols=list(features), outputCols=index_columns, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(inputCols=one_hot_columns, outputCol="features"),
            LinearRegression(
                weightCol="weight",
                regParam=_PRIOR_EXAMPLES / num_examples,
                standardization=False,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    def predict(self, fact: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to fact rows without a shuffle. Departure dates are not used."""
        predictions = self.stages.transform(fact.withColumns(_features()))
        return predictions.select(
            *fact.columns,
            greatest(expm1("prediction"), lit(0.0)).alias("predicted_days"),
        )


def backtest_stay_lengths(fact: DataFrame, held_out_from: date) -> DataFrame:
    """Train on arrivals before ``held_out_from`` and score the completed stays that began on or after it."""
    model = StayLengthModel.fit(fact.filter(col("arrival_date") < held_out_from))
    test_df = filter_completed_stays(fact.filter(col("arrival_date") >= held_out_from))
    return model.predict(test_df).select(
        "cicid", "arrival_date", "stay_days", "predicted_days"
    )
