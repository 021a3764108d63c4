"""Order status transition and backlog metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.history import get_value_changes
from martwright.operators.ranking import compute_lower_medians
from martwright.operators.windows import SlicedWindow, lag
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize

TRANSITION_COLUMNS = ["from_status", "to_status"]
FLOW_COLUMNS = ("entries", "exits")


def get_status_transitions(versions: DataFrame) -> DataFrame:
    """Return one row per status change, with the previous status (if any) and the whole seconds spent in it.

    If versions of an order share a timestamp, only the one with the greatest status is used.
    """
    valid_versions = versions.select(
        "order_id", "updated_at", F.col("order_status").alias("to_status")
    ).dropna()
    order_window = SlicedWindow(
        valid_versions, ["order_id"], ["updated_at", "to_status"]
    )
    status_changes = get_value_changes(
        order_window, "updated_at", "to_status", before="from_status"
    )
    return order_window.add(status_changes, since=lag("updated_at")).select(
        "order_id",
        "updated_at",
        *TRANSITION_COLUMNS,
        F.timestamp_diff("SECOND", "since", "updated_at").alias("seconds")
    )


@job
def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and durations in seconds per status pair to identify fulfilment bottlenecks.

    Duration is measured from the start of the previous status to the start of the new one. The median is exact.
    """
    status_changes = get_status_transitions(read_input(spark, data_dir, "src_orders"))
    transitions = materialize(
        status_changes.dropna(subset="from_status").drop("updated_at")
    )
    return (
        transitions.groupBy(*TRANSITION_COLUMNS)
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .join(
            compute_lower_medians(
                transitions, TRANSITION_COLUMNS, "seconds", "median_seconds"
            ),
            TRANSITION_COLUMNS,
        )
        .select(
            *TRANSITION_COLUMNS,
            "move_count",
            "order_count",
            "mean_seconds",
            "median_seconds",
            "max_seconds"
        )
    )


@job
def order_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily entries, exits and end-of-day backlog for each order status.

    The backlog is a running total of daily net flows, which avoids exploding each order into one row per day. A status
    has a row for every day with a transition or a non-zero backlog, up to the latest transition date in the data.
    """
    daily_flows = materialize(
        get_status_transitions(read_input(spark, data_dir, "src_orders"))
        .withColumn("moved_on", F.to_date("updated_at"))
        .unpivot("moved_on", TRANSITION_COLUMNS, "side", "order_status")
        .dropna(subset="order_status")
        .groupBy("moved_on", "order_status")
        .agg(
            F.count_if(F.col("side") == "to_status").alias("entries"),
            F.count_if(F.col("side") == "from_status").alias("exits"),
        )
    )
    status_window = Window.partitionBy("order_status").orderBy("moved_on")
    transition_date = F.col("moved_on")
    fill_end_date = F.coalesce(
        F.date_sub("next_move", 1), daily_flows.agg(F.max(transition_date)).scalar()
    )
    status_dates = F.when(
        F.col("backlog") > 0, F.sequence(transition_date, "quiet_until")
    ).otherwise(F.array(transition_date))
    flow_counts = (
        F.when(F.col("status_date") == transition_date, F.col(name))
        .otherwise(0)
        .alias(name)
        for name in FLOW_COLUMNS
    )
    return (
        daily_flows.withColumn(
            "backlog", F.sum(F.col("entries") - F.col("exits")).over(status_window)
        )
        .withColumn("next_move", F.lead(transition_date).over(status_window))
        .withColumn("quiet_until", fill_end_date)
        .withColumn("status_date", F.explode(status_dates))
        .select("status_date", "order_status", *flow_counts, "backlog")
    )
