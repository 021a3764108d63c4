"""Customer churn prediction."""

import math
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import instant
from martwright.jobs import job
from martwright.plans.models.training import (
    fit_classifier,
    load_model,
    positive_class_probability,
    save_model,
)
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize, create_scratch_folder

HORIZON_DAYS = 90
PRIOR_ROWS = 2

# Scoring uses a longer history than training, so the features are rates and time-decayed counts.
# Unlike totals, these are comparable between the two.
FEATURES = {
    "log_recency": "log1p(days_since_last_order)",
    "root_recency": "sqrt(days_since_last_order)",
    "log_order_rate": "log(past_orders / (active_days + days_since_last_order + 60))",
    "log_faded_orders": "log1p(faded_orders)",
    "log_recent_orders": "log1p(recent_orders)",
    "log_missed_orders": "log1p(days_since_last_order * past_orders / (active_days + 60))",
}


def build_churn_examples(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one labelled example per customer who ordered before `cutoff`.

    Features use orders before `cutoff`; the `churned` label uses the `horizon_days` days starting at `cutoff`.
    """
    age_days = F.datediff(F.lit(cutoff), "order_ts")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        orders.filter(
            F.col("customer_id").isNotNull()
            & (F.col("order_ts") < instant(cutoff + timedelta(horizon_days)))
        )
        .groupBy("customer_id")
        .agg(
            F.count(past_age_days).alias("past_orders"),
            F.min(past_age_days).alias("days_since_last_order"),
            (F.max(past_age_days) - F.min(past_age_days)).alias("active_days"),
            F.count_if(past_age_days <= HORIZON_DAYS).alias("recent_orders"),
            # Decimal sums are independent of row order, which keeps scores deterministic.
            F.sum(F.exp(-past_age_days / HORIZON_DAYS).cast("decimal(8,7)")).alias(
                "faded_orders"
            ),
            (F.count_if(age_days <= 0) == 0).cast("int").alias("churned"),
            F.min(F.when(age_days <= 0, -age_days)).alias("days_to_next_order"),
        )
        .filter("past_orders > 0")
        .withColumns({name: F.expr(sql_expr) for name, sql_expr in FEATURES.items()})
    )


@job
def score_churn_risk(
    spark: SparkSession, data_dir: str, model: str, cutoff: date
) -> DataFrame:
    """Score customers as of `cutoff` with the churn model saved in the folder `model`."""
    predictions = load_model(spark, model).transform(
        build_churn_examples(read_input(spark, data_dir, "bi_orders"), cutoff)
    )
    raw_probability = positive_class_probability(predictions)
    probability = F.round(
        raw_probability / (raw_probability + (1 - raw_probability) * F.col("stretch")),
        6,
    ).alias("churn_probability")
    return predictions.select(
        "customer_id", "past_orders", "days_since_last_order", "churned", probability
    )


@job
def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days starting at `cutoff`.

    Training uses a cutoff 90 days earlier, so its labels are fully observed by `cutoff`. If most orders are more
    recent than that, their median age is used as the training horizon and predictions are extrapolated to 90 days.
    Actual outcomes after `cutoff` are reported in `churned` but never leak into the model.
    """
    orders = read_input(spark, data_dir, "bi_orders")
    target = target or create_scratch_folder(spark)
    horizon = _choose_training_horizon(orders, cutoff)
    examples = materialize(
        build_churn_examples(orders, cutoff - timedelta(horizon), horizon)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = fit_classifier(examples, assembler, "churned", PRIOR_ROWS)
    multiplier_stage = SQLTransformer(
        statement=f"SELECT *, {_estimate_odds_multiplier(examples, horizon)}D AS stretch FROM __THIS__"
    )
    save_model(spark, PipelineModel([*classifier.stages, multiplier_stage]), target)
    return score_churn_risk(spark, data_dir, target, cutoff)


def _choose_training_horizon(orders: DataFrame, cutoff: date) -> int:
    """Return the label horizon in days: at most 90, and short enough to leave half the orders for features."""
    past_orders = orders.filter(
        F.col("customer_id").isNotNull() & (F.col("order_ts") < instant(cutoff))
    )
    capped_age_days = F.least(
        F.datediff(F.lit(cutoff), "order_ts"), F.lit(HORIZON_DAYS)
    )
    return int(past_orders.agg(F.median(capped_age_days)).first()[0] or HORIZON_DAYS)


def _estimate_odds_multiplier(examples: DataFrame, horizon: int) -> float:
    """Estimate the factor that scales the odds of an order from `horizon` days to 90 days.

    When order rates vary across customers, the odds roughly follow a power law in elapsed time with an exponent of
    at most 1. The exponent is estimated from the fraction of examples with no order at the horizon's midpoint and end.
    """
    if horizon == HORIZON_DAYS:
        return 1.0
    midpoint = math.ceil(horizon / 2)
    is_inactive_at_midpoint = F.coalesce(
        F.col("days_to_next_order") >= midpoint, F.lit(True)
    )
    mid_churn_rate, end_churn_rate = examples.agg(
        F.avg(is_inactive_at_midpoint.cast("int")), F.avg("churned")
    ).first()
    can_estimate = end_churn_rate and end_churn_rate < mid_churn_rate < 1
    exponent = (
        math.log(
            (1 / end_churn_rate - 1) / (1 / mid_churn_rate - 1), horizon / midpoint
        )
        if can_estimate
        else 1
    )
    return (HORIZON_DAYS / horizon) ** min(exponent, 1)
