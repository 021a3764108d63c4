"""Models outperform simple baselines on held-out data and do not leak future data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.plans.models.churn import churn_risk_model
from martwright.plans.models.clusters import (
    assign_spend_clusters,
    customer_spend_clusters,
)
from martwright.plans.models.purchase import session_purchase_model
from tests.support import assert_same_rows, at, column, connect_duckdb, write_inputs

SESSIONS_SQL = """
    WITH events AS (
        SELECT user_id, event_ts, if(json_valid(event_payload), event_payload, NULL) AS doc,
               coalesce(date_diff('minute', lag(event_ts) OVER timeline, event_ts) > 30, true) AS opens
        FROM bi_raw_events WHERE user_id IS NOT NULL AND event_ts >= DATE '2024-05-01'
        WINDOW timeline AS (PARTITION BY user_id ORDER BY event_ts)
    )
    SELECT user_id, session_start_ts,
           (coalesce(sum(try_cast(doc ->> '$.commerce.value' AS DECIMAL(18, 2))), 0) > 0)::INT AS did_purchase,
           coalesce(max(doc ->> '$.device.os') FILTER (event_ts = session_start_ts), '') AS device_os
    FROM (SELECT *, max(event_ts) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_start_ts
          FROM events)
    GROUP BY 1, 2
"""


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def brier_score(labels, probabilities):
    return ((labels - probabilities) ** 2).mean()


def copy_inputs_with_cutoff(data_dir, output_dir, table_name, time, cutoff):
    """Write an input directory with the rows of one table whose `time` column is before the cutoff."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", filters=[(time, "<", cutoff)]
    ).to_pylist()
    return write_inputs(output_dir, **{table_name: rows})


@pytest.fixture(scope="module")
def churn(spark, data_dir):
    return churn_risk_model(spark, data_dir)


@pytest.fixture(scope="module")
def purchases(spark, data_dir):
    return session_purchase_model(spark, data_dir)


def test_churn_features_and_labels_match_reference_sql(churn, data_dir):
    expected_sql = """
        SELECT customer_id, count(*) FILTER (age > 0) AS past_orders,
               (min(age) FILTER (age > 0))::INT AS days_since_last_order,
               (count(*) FILTER (age BETWEEN -89 AND 0) = 0)::INT AS churned
        FROM (SELECT *, DATE '2024-03-01' - order_ts::DATE AS age FROM bi_orders WHERE customer_id IS NOT NULL)
        GROUP BY 1 HAVING past_orders > 0
    """
    assert_same_rows(
        connect_duckdb(data_dir, result=churn),
        "SELECT * EXCLUDE (churn_probability) FROM result",
        expected_sql,
    )


def test_churn_model_outperforms_recency_and_constant_baselines(churn):
    predictions = churn.toPandas()
    recency_auc = roc_auc(predictions.churned, predictions.days_since_last_order)
    assert roc_auc(predictions.churned, predictions.churn_probability) > recency_auc
    assert brier_score(
        predictions.churned, predictions.churn_probability
    ) < brier_score(predictions.churned, predictions.churned.mean())


@pytest.mark.parametrize("start", ["2023-12-03", "2024-01-20"])
def test_churn_model_trains_on_under_90_days_of_history(
    spark, large_dir, tmp_path, start
):
    orders = pq.read_table(
        f"{large_dir}/bi_orders.parquet", filters=[("order_ts", ">=", at(start))]
    ).to_pylist()
    predictions = churn_risk_model(
        spark, write_inputs(tmp_path, bi_orders=orders)
    ).toPandas()
    recency_auc = roc_auc(predictions.churned, predictions.days_since_last_order)
    assert (
        roc_auc(predictions.churned, predictions.churn_probability) > recency_auc - 0.03
    )
    assert brier_score(
        predictions.churned, predictions.churn_probability
    ) < brier_score(predictions.churned, predictions.churned.mean())


def test_churn_scores_ignore_orders_after_cutoff(spark, churn, data_dir, tmp_path):
    cutoff_scores_df = churn_risk_model(
        spark,
        copy_inputs_with_cutoff(
            data_dir, tmp_path, "bi_orders", "order_ts", at("2024-03-01")
        ),
    )
    columns = ["customer_id", "churn_probability"]
    assert dict(cutoff_scores_df.select(columns).collect()) == pytest.approx(
        dict(churn.select(columns).collect()), abs=1e-9
    )


def test_purchase_model_outperforms_per_os_baseline(purchases, data_dir):
    connection = connect_duckdb(data_dir, result=purchases)
    holdout_sql = f"SELECT * EXCLUDE (device_os) FROM ({SESSIONS_SQL}) WHERE session_start_ts >= DATE '2024-05-20'"
    assert_same_rows(
        connection, "SELECT * EXCLUDE (purchase_probability) FROM result", holdout_sql
    )

    training = connection.sql(
        f"FROM ({SESSIONS_SQL}) WHERE session_start_ts < DATE '2024-05-20'"
    ).df()
    predictions = connection.sql(f"FROM result NATURAL JOIN ({SESSIONS_SQL})").df()
    os_baseline = predictions.device_os.map(
        training.groupby("device_os").did_purchase.mean()
    ).fillna(0)
    labels = predictions.did_purchase
    scores = predictions.purchase_probability
    assert roc_auc(labels, scores) > roc_auc(labels, os_baseline)
    assert brier_score(labels, scores) < brier_score(
        labels, training.did_purchase.mean()
    )


def test_purchase_features_are_predictive_on_earlier_validation_split(
    spark, data_dir, tmp_path
):
    input_dir = copy_inputs_with_cutoff(
        data_dir, tmp_path, "bi_raw_events", "event_ts", at("2024-05-20")
    )
    predictions = session_purchase_model(
        spark, input_dir, train_before=date(2024, 5, 13)
    ).toPandas()
    labels = predictions.did_purchase
    scores = predictions.purchase_probability
    assert roc_auc(labels, scores) > 0.65
    assert brier_score(labels, scores) < brier_score(labels, labels.mean())


def test_purchase_scores_ignore_events_after_session_start(
    spark, purchases, data_dir, tmp_path
):
    purchase_session_start = min(
        column(
            purchases.where("did_purchase = 1 AND day(session_start_ts) = 25"),
            "session_start_ts",
        )
    )
    cutoff = purchase_session_start.replace(microsecond=999_999)
    cutoff_scores_df = session_purchase_model(
        spark,
        copy_inputs_with_cutoff(
            data_dir, tmp_path, "bi_raw_events", "event_ts", cutoff
        ),
    )
    expected = {
        row[:2]: row.purchase_probability
        for row in purchases.collect()
        if row.session_start_ts < cutoff
    }
    assert {
        row[:2]: row.purchase_probability for row in cutoff_scores_df.collect()
    } == pytest.approx(expected, abs=1e-9)


def test_clusters_are_compact_ranked_by_spend_and_reusable(
    spark, data_dir, tmp_path, target
):
    customers = customer_spend_clusters(spark, data_dir, target=target).toPandas()
    customers = customers.sort_values(
        ["total_spent", "customer_id"], ascending=[False, True]
    )
    spend = customers.total_spent.astype(float).clip(lower=0)
    features = np.column_stack(
        [customers.recency_days, np.log1p(customers.order_count), np.log1p(spend)]
    )
    features, clusters = (features - features.mean(0)) / features.std(
        0
    ), customers.cluster_id.to_numpy() - 1
    centroids = np.array(
        [features[clusters == cluster].mean(0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)

    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)
    assert (squared_distances.argmin(1) == clusters).mean() > 0.98
    quartile_inertia = sum(
        ((group - group.mean(0)) ** 2).sum() for group in np.array_split(features, 4)
    )
    assert (
        squared_distances[np.arange(len(features)), clusters].sum() < quartile_inertia
    )

    order = {
        "customer_id": "new",
        "order_date": date(2024, 5, 31),
        "total_amount": Decimal(500),
    }
    new_customer_dir = write_inputs(tmp_path / "inputs", raw_orders=[order] * 40)
    assert column(
        assign_spend_clusters(spark, new_customer_dir, target), "cluster_id"
    ) == [1]


@pytest.mark.parametrize(
    "job", [churn_risk_model, customer_spend_clusters, session_purchase_model]
)
def test_models_handle_insufficient_training_data(spark, tmp_path, empty_dir, job):
    single_customer_dir = write_inputs(
        tmp_path,
        bi_orders=[{"customer_id": "C1", "order_ts": at("2023-01-01")}, {}],
        raw_orders=[{"customer_id": "C1", "order_date": date(2024, 1, 1)}, {}],
        bi_raw_events=[{"user_id": "C1", "event_ts": at("2024-05-25")}, {}],
    )
    [row] = job(spark, single_customer_dir).collect()
    assert 0 < row[-1] <= 1
    assert job(spark, empty_dir).collect() == []
