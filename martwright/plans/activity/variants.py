"""Definitions of recent activity. The variants differ in their start date and column types."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, VarcharType

from martwright.functions.casts import cast_to_declared_type
from martwright.functions.dates import ceil_to_date, instant, subtract_months
from martwright.sources.schemas import DATE, TEXT, TIMESTAMP, build_schema
from martwright.sources.table import WRITE_BUCKET

# Event types that count as activity, and the default for events with a null source.
ACTIVITY_TYPES = ("purchase", "view", "cart_add")
DEFAULT_SOURCE = "direct"

ACTIVITY_SCHEMA = build_schema(
    customer_id=TEXT,
    name=TEXT,
    event_type=TEXT,
    event_date=DATE,
    revenue=DecimalType(10, 2),
    processed_date=TIMESTAMP,
    source=TEXT,
)
BOUNDED_ACTIVITY_SCHEMA = build_schema(
    *ACTIVITY_SCHEMA,
    customer_id=VarcharType(50),
    name=VarcharType(100),
    event_type=VarcharType(20),
    source=VarcharType(50)
)


def is_activity_since(start_date: date) -> Column:
    return F.col("event_type").isin(*ACTIVITY_TYPES) & (
        F.col("event_date") >= start_date
    )


def get_activity_since(
    customers_df: DataFrame, events_df: DataFrame, start_date: date, run_ts: datetime
) -> DataFrame:
    """Join activity events on or after `start_date` to customers. Duplicate customer IDs fan out the events."""
    return (
        events_df.filter(is_activity_since(start_date))
        .join(customers_df, "customer_id")
        .withColumns(
            {
                "processed_date": instant(run_ts),
                "source": F.coalesce("source", F.lit(DEFAULT_SOURCE)),
            }
        )
    )


@dataclass(frozen=True)
class ActivityVariant:
    """An activity table definition. If `lenient`, values that do not fit their type become null instead of raising."""

    first_day: Callable[[datetime], date]
    schema: StructType
    lenient: bool = False

    def columns(self) -> list[Column]:
        return [
            cast_to_declared_type(F.col(f.name), f.dataType, self.lenient).alias(f.name)
            for f in self.schema
        ]

    def rows(
        self, customers_df: DataFrame, events_df: DataFrame, run_ts: datetime
    ) -> DataFrame:
        """Build the table's rows. Any salt on the events is kept, since a hot customer's rows are mostly duplicates."""
        activity_df = get_activity_since(
            customers_df, events_df, self.first_day(run_ts), run_ts
        )
        return activity_df.select(
            *self.columns(), *{WRITE_BUCKET}.intersection(events_df.columns)
        )


DAYS_VARIANT = ActivityVariant(
    lambda run_ts: run_ts.date() - timedelta(days=90), ACTIVITY_SCHEMA, lenient=True
)
MONTHS_VARIANT = ActivityVariant(
    lambda run_ts: subtract_months(run_ts, 3).date(),
    build_schema(*ACTIVITY_SCHEMA, revenue=DecimalType(38, 9)),
)
INSTANT_VARIANT = ActivityVariant(
    lambda run_ts: ceil_to_date(subtract_months(run_ts, 3)), BOUNDED_ACTIVITY_SCHEMA
)
CLUSTERED_MONTHS_VARIANT = ActivityVariant(MONTHS_VARIANT.first_day, ACTIVITY_SCHEMA)
BOUNDED_MONTHS_VARIANT = ActivityVariant(
    MONTHS_VARIANT.first_day, BOUNDED_ACTIVITY_SCHEMA
)
