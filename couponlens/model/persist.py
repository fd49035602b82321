"""Saving and reloading a fitted redemption model.

The model is written with MLlib's own writer together with a small JSON
record of the feature names in vector order, so a later run (or a stream)
can check that it scores the features it was fitted on.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from couponlens.model.fit import coefficients
from couponlens.schemas import FEATURES


def save_model(spark: SparkSession, model: LogisticRegressionModel, path: str) -> None:
    """Writes the model and its feature order under ``path`` (overwrites)."""
    model.write().overwrite().save(f"{path}/mllib")
    record = json.dumps({"features": list(FEATURES), "weights": coefficients(model)})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/features")


def load_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Reads a model saved by :func:`save_model`, checking its feature order."""
    record = json.loads(spark.read.text(f"{path}/features").first()["value"])
    if tuple(record["features"]) != FEATURES:
        raise ValueError(f"model at {path} was fitted on {record['features']}, not {list(FEATURES)}")
    return LogisticRegressionModel.load(f"{path}/mllib")
