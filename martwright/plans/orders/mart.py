"""Table definitions and daily load steps for the orders mart."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType

from martwright.functions.dates import is_in_period, instant
from martwright.operators.ranges import PeriodPartitioning, read_between
from martwright.operators.upserts import UpsertKey, UpsertTable
from martwright.plans.orders import CANCELLED
from martwright.session import run_concurrently
from martwright.sources.schemas import (
    DATE,
    ORDER_VERSIONS_SCHEMA,
    ORDERS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from martwright.sources.table import Layout, Table

logger = logging.getLogger(__name__)

MART_SCHEMA = build_schema(*ORDERS_SCHEMA, load_ts=TIMESTAMP)
ORDER_MONTH_PARTITIONING = PeriodPartitioning("order_ts", "month")
SNAPSHOT_SCHEMA = build_schema(
    snapshot_date=DATE,
    country_code=TEXT,
    total_orders=LongType(),
    total_revenue=DecimalType(28, 2),
    cancelled_orders=LongType(),
)
SNAPSHOT_KEYS = ("snapshot_date", "country_code")
RUN_LOG_SCHEMA = build_schema(
    run_ts=TIMESTAMP, load_mode=TEXT, mart_rows=LongType(), invalid_rows=LongType()
)

INVALID_ROW_CONDITION = "order_id IS NULL OR order_amount < 0"


def is_visible_at(run_ts: datetime) -> Column:
    """Return a predicate for source rows visible at `run_ts`. Rows with a null `updated_at` are always visible."""
    return F.col("updated_at").isNull() | (F.col("updated_at") < instant(run_ts))


def load_mode(run_ts: datetime, previous_run_ts: datetime | None) -> str:
    """Return "full" for the initial run and runs on the first of the month, and "incremental" otherwise."""
    return "full" if previous_run_ts is None or run_ts.day == 1 else "incremental"


def with_snapshot_date(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_ts").isNotNull()).withColumn(
        "snapshot_date", F.to_date("order_ts")
    )


def build_snapshot_aggregates() -> Sequence[Column]:
    """Build the snapshot aggregates. Revenue includes cancelled and negative amounts, with no currency conversion."""
    return (
        F.count("*").alias("total_orders"),
        F.sum("order_amount").alias("total_revenue"),
        F.count_if(F.col("order_status") == CANCELLED).alias("cancelled_orders"),
    )


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and cancellations by day and country. Accepts batch or streaming input."""
    return (
        with_snapshot_date(orders)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(*build_snapshot_aggregates())
    )


def get_snapshot_table(spark: SparkSession, path: str | None) -> Table:
    return Table(
        spark,
        path,
        build_schema(*SNAPSHOT_SCHEMA, backfilled=BooleanType()),
        Layout("snapshot_date"),
    )


def refresh_snapshot(
    snapshot: Table,
    orders: DataFrame,
    start: date,
    days: int = 1,
    backfilled: bool = False,
) -> None:
    """Overwrite the snapshot partitions for `days` days from `start`, clearing any that no longer have orders."""
    summary = aggregate_daily_orders(
        orders.filter(is_in_period("order_ts", start, start + timedelta(days)))
    )
    dates = [start + timedelta(offset) for offset in range(days)]
    snapshot.replace_partitions(
        dates, summary.withColumn("backfilled", F.lit(backfilled))
    )


def check_quality(orders: DataFrame) -> DataFrame:
    """Log and return a single-row summary (mart_rows, invalid_rows). Invalid rows never fail a run."""
    mart_rows, invalid_rows = orders.agg(
        F.count("*"), F.count_if(F.expr(INVALID_ROW_CONDITION))
    ).first()
    level = logging.WARNING if invalid_rows else logging.INFO
    logger.log(level, "%d of the mart's %d rows are invalid", invalid_rows, mart_rows)
    summary_sql = "SELECT bigint(?) AS mart_rows, bigint(?) AS invalid_rows"
    return orders.sparkSession.sql(summary_sql, [mart_rows, invalid_rows])


class OrdersMart:
    """The orders mart tables under a common base path. Every step is atomic and idempotent."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.staging = Table(spark, f"{base_path}/staging", ORDER_VERSIONS_SCHEMA)
        self.orders = UpsertTable(
            spark,
            f"{base_path}/orders",
            MART_SCHEMA,
            UpsertKey(["order_id"]),
            ORDER_MONTH_PARTITIONING,
        )
        self.snapshot = get_snapshot_table(spark, f"{base_path}/daily_snapshot")
        self.run_log = Table(
            spark,
            f"{base_path}/run_log",
            RUN_LOG_SCHEMA,
            Layout("run_date", F.to_date("run_ts")),
        )

    def run(
        self, source: DataFrame, run_ts: datetime, previous_run_ts: datetime | None
    ) -> None:
        """Run the scheduled full or incremental load, then the quality check and the daily snapshot."""
        mode = load_mode(run_ts, previous_run_ts)
        if self.orders.stored.has_reached(run_ts.isoformat()):
            logger.info("The load of %s is already stored", run_ts)
        elif mode == "full":
            self.load_full(
                source.filter(is_visible_at(run_ts.replace(microsecond=0))), run_ts
            )
        else:
            self.load_changes(source, run_ts, previous_run_ts)
        # This run's metrics cannot be computed once a later run has modified the mart.
        if self.orders.stored.mark == run_ts.isoformat():
            self._summarize(run_ts, mode)

    def load_full(self, source: DataFrame, run_ts: datetime) -> None:
        """Stage all source rows and overwrite the mart with them."""
        self.orders.replace(self._staged(source, run_ts), run_ts.isoformat())

    def load_changes(
        self, source: DataFrame, run_ts: datetime, previous_run_ts: datetime
    ) -> None:
        """Stage the rows changed since the previous run, at second precision, and upsert them by order id.

        Rows with a null id never match, so a retry would duplicate them. To prevent this, the run timestamp is
        committed with the data as a high-water mark, and loads that are already committed are skipped.
        """
        if self.orders.stored.has_reached(run_ts.isoformat()):
            return
        if not self.orders.stored.has_reached(previous_run_ts.isoformat()):
            logger.warning(
                "The load of %s is not in the mart; its rows wait for the next full load",
                previous_run_ts,
            )
        is_changed = is_in_period(
            "updated_at",
            previous_run_ts.replace(microsecond=0),
            run_ts.replace(microsecond=0),
        )
        self.orders.upsert(
            self._staged(source.filter(is_changed), run_ts), run_ts.isoformat()
        )

    def report(self, run_date: date) -> DataFrame:
        """Return a run's load mode and quality counts, left-joined to its snapshot rows."""
        run = (
            self.run_log.scan([run_date])
            .withColumnRenamed("run_date", "snapshot_date")
            .drop("run_ts")
        )
        return run.join(
            self.snapshot.read([run_date]).drop("backfilled"), "snapshot_date", "left"
        )

    def _summarize(self, run_ts: datetime, mode: str) -> None:
        run_date = run_ts.date()

        def log_run() -> None:
            audit_columns = {"run_ts": instant(run_ts), "load_mode": F.lit(mode)}
            self.run_log.replace_partitions(
                [run_date], check_quality(self.orders.read()).withColumns(audit_columns)
            )

        daily_orders = read_between(self.orders, run_date, run_date + timedelta(days=1))
        run_concurrently(
            self.spark,
            [log_run, lambda: refresh_snapshot(self.snapshot, daily_orders, run_date)],
        )

    def _staged(self, df: DataFrame, run_ts: datetime) -> DataFrame:
        return (
            self.staging.replace(df)
            .read()
            .withColumn("load_ts", instant(run_ts))
            .select(*MART_SCHEMA.names)
        )
