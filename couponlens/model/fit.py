"""Fitting and applying the logistic redemption model with MLlib.

The model is MLlib's binomial ``LogisticRegression`` with an intercept, an
L2 penalty of 0.01 on standardised coefficients and at most 50 iterations.
The features take few distinct values, so receipts are counted by them first:
the log is read once, and the iterations run over the counts.

Scoring with a fitted model is a plain column expression
(:func:`score_columns`): the margin is the intercept plus the coefficients
times the features, and the probability its logistic.  That keeps scoring in
generated JVM code and lets a saved model score a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.schemas import FEATURES

MAX_ITER = 50
REG_PARAM = 0.01


def assemble(df: DataFrame, output: str = "features") -> DataFrame:
    """Adds the feature vector ``[discount_rate, distance, receive_weekday]``."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output).transform(df)


def count_equal(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row for equal rows of ``train``: ``label``, the features and their number as ``weight``."""
    return train.groupBy(F.col("label").cast("double").alias("label"), *features).agg(
        F.count("*").cast("double").alias("weight"))


def variance_ratio(rows: DataFrame) -> float:
    """By how much an L2 penalty must grow on weighted rows to act as on the single rows they stand for.

    MLlib's variance of weighted rows divides by n - squares / n, that of single rows by n - 1.
    """
    n, squares = rows.agg(F.sum("weight"), F.sum(F.col("weight") ** 2)).first()
    return (n - squares / n) / (n - 1) if n and n > 1 else 1.0


def fit_model(train: DataFrame, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
              elastic_net: float = 0.0) -> LogisticRegressionModel:
    """Fits the model on rows carrying ``label`` and the three features.

    Equal rows become one row weighted by their number, cached for the
    iterations and released afterwards.
    """
    rows = assemble(count_equal(train)).select("label", "features", "weight").persist()
    try:
        ratio = variance_ratio(rows)
        flat, square = reg * elastic_net * ratio ** 0.5, reg * (1 - elastic_net) * ratio
        lr = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", maxIter=max_iter,
                                regParam=flat + square, elasticNetParam=flat / (flat + square) if flat else 0.0,
                                standardization=True, fitIntercept=True, family="binomial")
        return lr.fit(rows)
    finally:
        rows.unpersist()


def coefficients(model: LogisticRegressionModel) -> dict[str, float]:
    """Intercept and one coefficient per feature, on the original scale."""
    values = {"intercept": float(model.intercept)}
    values.update({name: float(w) for name, w in zip(FEATURES, model.coefficients.toArray())})
    return values


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``(term, coefficient)``: intercept first, then the features in order."""
    return spark.createDataFrame(list(coefficients(model).items()), "term string, coefficient double")


def margin_column(weights: dict[str, float]) -> Column:
    """Intercept plus the weighted features."""
    margin = F.lit(weights["intercept"])
    for name in FEATURES:
        margin = margin + F.lit(weights[name]) * F.col(name).cast("double")
    return margin


def score_columns(weights: dict[str, float]) -> list[Column]:
    """``margin``, ``use_prob`` and ``prediction`` (1.0 when use_prob > 0.5)."""
    margin = margin_column(weights)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return [margin.alias("margin"), prob.alias("use_prob"),
            F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")]


def score(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds margin, use_prob and prediction to rows carrying the features."""
    return df.select("*", *score_columns(weights))
