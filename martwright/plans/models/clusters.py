"""Customer clustering on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.jobs import job
from martwright.plans import REPORT_DATE
from martwright.plans.customers.segmentation import recent_orders
from martwright.plans.models.training import (
    build_constant_model,
    load_model,
    save_model,
)
from martwright.sources.scratch import materialize, create_scratch_folder

FEATURE_COLUMNS = ("recency_days", "log_orders", "log_spend")
OUTPUT_COLUMNS = (
    "customer_id",
    "recency_days",
    "order_count",
    "total_spent",
    "cluster_id",
)


def build_rfm_features(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute each customer's recency, order count and spend through `run_date`, and derive `FEATURE_COLUMNS`."""
    return (
        orders.filter(F.col("order_date") <= run_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(run_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            total("total_amount").alias("total_spent"),
        )
        .withColumns(
            {
                "log_orders": F.log1p("order_count"),
                "log_spend": F.log1p(F.greatest("total_spent", F.lit(0))),
            }
        )
    )


def fit_clusters(features: DataFrame, clusters: int) -> PipelineModel:
    """Fit a scaler and k-means pipeline. Clusters are numbered from 1 in descending order of mean log spend."""
    if not any(
        features.agg(*(F.min(name) < F.max(name) for name in FEATURE_COLUMNS)).first()
    ):
        return build_constant_model("cluster_id", "1")
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=clusters, maxIter=100, tol=0.01, seed=0),
    ]
    model = Pipeline(stages=stages).fit(features)
    cluster_spend = (
        model.transform(features)
        .groupBy("prediction")
        .agg(F.avg("log_spend").alias("spend"))
        .collect()
    )
    ranked_ids = ", ".join(
        str(cluster.prediction)
        for cluster in sorted(cluster_spend, key=lambda cluster: -cluster.spend)
    )
    relabel_sql = f"SELECT *, int(array_position(array({ranked_ids}), prediction)) AS cluster_id FROM __THIS__"
    return PipelineModel([*model.stages, SQLTransformer(statement=relabel_sql)])


@job
def customer_spend_clusters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    clusters: int = 4,
    target: str | None = None,
) -> DataFrame:
    """Segment customers with k-means on their recency, order count and spend over the past year.

    Cluster 1 has the highest spend. The fitted pipeline is saved to `target` for use by `assign_spend_clusters`.
    """
    features = materialize(
        build_rfm_features(recent_orders(spark, data_dir, run_date), run_date)
    )
    target = target or create_scratch_folder(spark)
    save_model(spark, fit_clusters(features, clusters), target)
    return load_model(spark, target).transform(features).select(*OUTPUT_COLUMNS)


@job
def assign_spend_clusters(
    spark: SparkSession, data_dir: str, model: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Assign new and existing customers to clusters using the model saved in the folder `model`."""
    features = build_rfm_features(recent_orders(spark, data_dir, run_date), run_date)
    return load_model(spark, model).transform(features).select(*OUTPUT_COLUMNS)
