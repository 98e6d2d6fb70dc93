"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from tillhouse.learning.classifier import log_scale
from tillhouse.learning.versions import get_latest_version_path, save_model_version
from tillhouse.session import materialize

RFM_COLUMNS = ("recency_days", "orders", "spend_usd")


def segment_buyers(
    profiles_df: DataFrame, num_segments: int, model_dir: str
) -> DataFrame:
    """Fit and save k-means on standardized log RFM features, and add each buyer's `segment`."""
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="measures", outputCol="point", withMean=True)
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        maxIter=50,
        tol=5e-3,
        seed=1,
    )
    model = Pipeline(stages=[scaler, k_means]).fit(_with_feature_vector(profiles_df))
    if model.stages[-1].summary.numIter >= k_means.getMaxIter():
        warnings.warn(
            "The segments were still moving at the limit of iterations.", stacklevel=2
        )
    save_model_version(profiles_df.sparkSession, model, model_dir)
    return _predict_segments(model, profiles_df)


def assign_segments(profiles_df: DataFrame, model_dir: str) -> DataFrame:
    """Add a `segment` for new buyers, using the latest saved scaler and centroids."""
    return _predict_segments(
        PipelineModel.load(
            get_latest_version_path(profiles_df.sparkSession, model_dir)
        ),
        profiles_df,
    )


def _predict_segments(model: PipelineModel, profiles_df: DataFrame) -> DataFrame:
    return model.transform(_with_feature_vector(profiles_df)).select(
        *profiles_df.columns, "segment"
    )


def _with_feature_vector(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.withColumn(
        "measures", array_to_vector(array(*map(log_scale, RFM_COLUMNS)))
    )
