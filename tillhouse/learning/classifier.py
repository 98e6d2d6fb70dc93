"""A logistic regression classifier that is saved after training and loaded for scoring."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
)

from tillhouse.learning.versions import get_latest_version_path, save_model_version
from tillhouse.session import materialize, release_materialized


@dataclass(frozen=True)
class Classifier:
    """A binary classifier stored in `folder`. Features are numeric or boolean; nulls become 0."""

    folder: str
    features: Sequence[Column]

    def train(self, train_df: DataFrame, label_col: str) -> None:
        labeled_df = train_df.select(self._values(), col(label_col).cast("double"))
        # Add one all-zero example per class as a weak prior, so the model can still be fitted when
        # the training data is empty or has only one class.
        zero_features = array_repeat(lit(0.0), len(self.features))
        prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
            zero_features, col("id").cast("double")
        )
        examples_df = materialize(labeled_df.union(prior_df).toDF("features", "label"))
        estimator = LogisticRegression(maxIter=40, regParam=1e-3, tol=1e-5)
        model = estimator.fit(
            examples_df.withColumn("features", array_to_vector("features"))
        )
        release_materialized(examples_df)
        if model.summary.totalIterations >= estimator.getMaxIter():
            warnings.warn(
                "The classifier stopped at its limit of iterations.", stacklevel=2
            )
        save_model_version(train_df.sparkSession, model, self.folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class `probability` predicted by the latest saved model."""
        model = LogisticRegressionModel.load(
            get_latest_version_path(df.sparkSession, self.folder)
        )
        scored_df = model.transform(
            df.withColumn("features", array_to_vector(self._values()))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )

    def _values(self) -> Column:
        return array(
            *(coalesce(feature.cast("double"), lit(0.0)) for feature in self.features)
        )


def log_scale(value: str | Column) -> Column:
    """Return `ln(1 + x)` with negative values clipped to 0, for long-tailed counts and amounts."""
    return log1p(greatest(value, lit(0)))


def time_of_day_indicators(timestamp_col: str) -> list[Column]:
    """One-hot encode the time of day into three-hour buckets."""
    return [F.hour(timestamp_col).between(hour, hour + 2) for hour in range(0, 24, 3)]
