"""Model training and versioned persistence, so that scoring uses exactly the saved model."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.files import HadoopFileSystem


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model as the next version in `folder`."""
    staging_path = f"{folder}/draft-{uuid4().hex}"
    model.save(staging_path)
    HadoopFileSystem(spark, folder).rename(
        staging_path, f"{folder}/version-{_get_latest_version(spark, folder) + 1}"
    )


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from `folder`."""
    return PipelineModel.load(f"{folder}/version-{_get_latest_version(spark, folder)}")


def build_constant_model(column: str, sql_value: str) -> PipelineModel:
    """Build a model that predicts a constant, as a fallback for degenerate training data."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql_value} AS {column} FROM __THIS__")]
    )


def fit_classifier(
    examples: DataFrame, featurizer: Transformer, label_column: str, prior_rows: float
) -> PipelineModel:
    """Fit a logistic regression of the 0/1 `label_column` on the `features` column added by `featurizer`.

    L2 regularization acts like `prior_rows` uninformative examples, which stabilizes small training sets and
    has little effect on large ones. If either class is missing, the model predicts the smoothed base rate.
    """
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if(F.col(label_column) == 1)
    ).first()
    if positive_count in (0, row_count):
        base_rate = (positive_count + 1) / (row_count + 2)
        return build_constant_model(
            "probability", f"array({1 - base_rate}D, {base_rate}D)"
        )
    regression = LogisticRegression(
        labelCol=label_column, regParam=prior_rows / row_count, tol=1e-5
    )
    return Pipeline(stages=[featurizer, regression]).fit(examples)


def positive_class_probability(predictions: DataFrame) -> Column:
    """Return the probability of label 1 from the output of a `fit_classifier` model.

    The value is rounded because its last digits depend on task completion order.
    """
    is_vector = dict(predictions.dtypes)["probability"] == "vector"
    return F.round(
        (vector_to_array("probability") if is_vector else F.col("probability"))[1], 6
    )


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    version_names = (
        name
        for name in HadoopFileSystem(spark, folder).names(folder)
        if name.startswith("version-")
    )
    return max(
        (int(name.removeprefix("version-")) for name in version_names), default=0
    )
