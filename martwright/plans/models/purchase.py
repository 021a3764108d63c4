"""Purchase propensity, predicted as of each session's first event."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import instant
from martwright.functions.payload import TEXT_PATHS
from martwright.jobs import job
from martwright.operators.sessions import (
    START,
    Measure,
    merge_partial_sessions,
    session_parts,
)
from martwright.plans import REPORT_DATE
from martwright.plans.clickstream.events import recent_events
from martwright.plans.clickstream.funnel import build_funnel_measures
from martwright.plans.models.training import (
    fit_classifier,
    load_model,
    positive_class_probability,
    save_model,
)
from martwright.sources.scratch import materialize, create_scratch_folder

VISITOR_PREFIX = "anon-"
FEATURES = (
    "device_os",
    "experiment_bucket",
    "event_type",
    "landing_section",
    "opens_with_payment",
    "is_visitor",
    "log_earlier_purchase_rate",
)
# Feature hashing keeps the model size fixed regardless of the cardinality of payload values.
NUM_HASHED_FEATURES = 1024
PRIOR_ROWS = 20


def build_session_features(events: DataFrame) -> DataFrame:
    """Label each session with `did_purchase` and build `FEATURES` from its first event and the user's prior sessions."""
    event_features = F.struct(
        "event_ts",
        "device_os",
        "experiment_bucket",
        "event_type",
        F.substring_index(F.substring_index("page_url", "?", 1), "/", 2).alias(
            "landing_section"
        ),
        (F.col("commerce_value") > 0).alias("opens_with_payment"),
    )
    measures = {
        "opening": Measure(F.min(event_features), F.min),
        "revenue": build_funnel_measures()["session_revenue"],
    }
    sessions = merge_partial_sessions(
        session_parts(events, "user_id", "event_ts", measures), "user_id", measures
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("session_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Smooth each user's rate with a prior of one purchase in ten sessions.
    purchase_rate = (F.count_if(F.col("revenue") > 0).over(history_window) + 1) / (
        F.col("session_seq") + 9
    )
    return sessions.select(
        "user_id",
        START,
        (F.col("revenue") > 0).cast("int").alias("did_purchase"),
        "opening.*",
        F.col("user_id").startswith(VISITOR_PREFIX).alias("is_visitor"),
        F.log(purchase_rate).alias("log_earlier_purchase_rate"),
    ).drop("event_ts")


@job
def session_purchase_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    train_before: date = date(2024, 5, 20),
    target: str | None = None,
) -> DataFrame:
    """Predict each session's purchase probability from the features available at its first event.

    Sessions that start before `train_before` form the training set. Later sessions are scored with the saved model
    and returned with their actual outcome.
    """
    events = recent_events(spark, data_dir, run_date, TEXT_PATHS).dropna(
        subset="user_id"
    )
    sessions = materialize(build_session_features(events))
    is_training = F.col(START) < instant(train_before)
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    target = target or create_scratch_folder(spark)
    save_model(
        spark,
        fit_classifier(
            sessions.filter(is_training), hasher, "did_purchase", PRIOR_ROWS
        ),
        target,
    )
    predictions = load_model(spark, target).transform(sessions.filter(~is_training))
    return predictions.select(
        "user_id",
        START,
        "did_purchase",
        positive_class_probability(predictions).alias("purchase_probability"),
    )
