"""Append-only model versioning. Each training run adds a version to the model's directory."""

from datetime import UTC, datetime

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from tillhouse.sources.storage import Location


def save_model_version(spark: SparkSession, model: MLWritable, model_dir: str) -> None:
    """Save a new version. Its commit marker is written last, so a partial model is never loaded."""
    trained_at = datetime.now(UTC)
    path = f"{model_dir}/{trained_at:%Y%m%d-%H%M%S-%f}"
    model.save(path)
    Location(spark, f"{path}.json").create_json({"trained_at": trained_at.isoformat()})


def get_latest_version_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest model version that has a commit marker."""
    commit_markers = [
        name for name in Location(spark, model_dir).names() if name.endswith(".json")
    ]
    if not commit_markers:
        raise FileNotFoundError(f"No model has been saved in {model_dir}.")
    return f"{model_dir}/{max(commit_markers).removesuffix('.json')}"
