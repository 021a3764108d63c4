"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

The text statistics of good and poor documents are each modelled as a multivariate Gaussian. Good documents cluster
tightly while poor ones deviate in many directions, which per-class covariances capture and a linear decision
boundary cannot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.columns import with_struct_fields
from martwright.llm.tasks import apply_text_udf
from martwright.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from martwright.llm.words import matrix_to_list_array
from martwright.operators.joins import prepare_for_skew_join

QUALITY_THRESHOLD = 0.3
COVARIANCE_POOLING = 0.05
COVARIANCE_SHRINKAGE = 0.05
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Moments:
    """Sample count, mean and covariance of the text statistics for one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class Gaussian:
    """A weighted normal density. Its Cholesky factor is computed and inverted once, when the model is fitted."""

    def __init__(self, weight: float, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self.whitening = np.linalg.inv(cholesky_factor).T
        self.constant = np.log(weight) - np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((points - self.mean) @ self.whitening).sum(
            axis=1
        )
        return self.constant - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier with one Gaussian per class.

    If either class had no training examples, every text scores `base_rate`, the smoothed fraction of good examples.
    """

    base_rate: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if self.good is None:
            return np.full(len(features), self.base_rate)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds)).round(9)

    def score(self, spark: SparkSession) -> Column:
        """Return the probability (0 to 1) that the full `text` is good quality. Null text is scored as empty."""
        return apply_text_udf(
            spark,
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = COVARIANCE_POOLING,
    shrinkage: float = COVARIANCE_SHRINKAGE,
) -> QualityModel:
    """Fit the model on all documents (doc_id, text) that have a label (doc_id, quality) of 0 or 1.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the diagonal of
    overall variances by `shrinkage`. This keeps it invertible with few examples or constant features. Other label
    values are ignored, duplicate labels count once, and a document with both labels is an example of both classes.
    """
    class_moments = compute_class_moments(documents, labels)
    n_examples = sum(moments.count for moments in class_moments.values())
    base_rate = ((class_moments[1].count if 1 in class_moments else 0) + 1) / (
        n_examples + 2
    )
    if len(class_moments) < 2:
        return QualityModel(base_rate)

    poor, good = class_moments[0], class_moments[1]
    pooled_covariance = (
        poor.count * poor.covariance + good.count * good.covariance
    ) / n_examples
    between_class_variance = (
        poor.count * good.count / n_examples**2 * np.square(good.mean - poor.mean)
    )
    variances = np.diag(
        np.maximum(np.diag(pooled_covariance) + between_class_variance, MIN_VARIANCE)
    )

    def build_regularised_gaussian(moments: Moments) -> Gaussian:
        blended = (1 - pooling) * moments.covariance + pooling * pooled_covariance
        return Gaussian(
            moments.count / n_examples,
            moments.mean,
            (1 - shrinkage) * blended + shrinkage * variances,
        )

    return QualityModel(
        base_rate, build_regularised_gaussian(poor), build_regularised_gaussian(good)
    )


def compute_class_moments(
    documents: DataFrame, labels: DataFrame
) -> dict[int, Moments]:
    """Compute the moments of each class. Features are extracted before the join to avoid shuffling text."""
    features = apply_text_udf(
        documents.sparkSession,
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    examples = documents.select("doc_id", features.alias("x")).join(
        prepare_for_skew_join(valid_labels), "doc_id"
    )

    n_features = len(STATISTIC_NAMES)
    upper_indices = np.triu_indices(n_features)
    means = F.expr(f"array({', '.join(f'avg(x[{i}])' for i in range(n_features))})")
    products = F.expr(
        f"array({', '.join(f'avg(x[{i}] * x[{j}])' for i, j in zip(*upper_indices))})"
    )
    class_moments = {}
    for quality, count, mean, product in (
        examples.groupBy("quality").agg(F.count("*"), means, products).collect()
    ):
        second_moment = np.zeros((n_features, n_features))
        second_moment[upper_indices] = second_moment[upper_indices[::-1]] = product
        class_moments[quality] = Moments(
            count, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return class_moments


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace `score` and `predicted` (1 if score >= `threshold`, else 0). Rows are scored independently."""
    scored = with_struct_fields(
        documents,
        F.struct(model.score(documents.sparkSession).alias("score")),
        ["score"],
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return documents.filter(model.score(documents.sparkSession) >= threshold)
