"""Repayment model persistence. Each model is a folder with one human-readable JSON file of its coefficients."""

from __future__ import annotations

from pyspark.sql import SparkSession

from duebook.errors import NoModelError
from duebook.operators.model import LogisticModel
from duebook.sources.filesystem import join_path, exists, read_text, write_text

MODEL_FILE = "model.json"
_TOMBSTONE = "null"


def save_model(spark: SparkSession, model: LogisticModel, model_dir: str) -> None:
    """Save the model, overwriting any existing one. A reloaded model produces identical scores."""
    write_text(spark, join_path(model_dir, MODEL_FILE), model.to_json())


def load_model(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load the model from ``model_dir``. Raises ``NoModelError`` if it is missing or has been invalidated."""
    path = join_path(model_dir, MODEL_FILE)
    if not exists(spark, path) or (model_json := read_text(spark, path)) == _TOMBSTONE:
        raise NoModelError(f"no model is stored in {model_dir}")
    return LogisticModel.from_json(model_json)


def invalidate_model(spark: SparkSession, model_dir: str) -> None:
    """Overwrite the model file with a tombstone so that a stale model cannot be loaded."""
    write_text(spark, join_path(model_dir, MODEL_FILE), _TOMBSTONE)
