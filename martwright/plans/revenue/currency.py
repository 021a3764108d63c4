"""Conversion of order amounts to USD, either as booked or at the last known exchange rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.aggregates import total
from martwright.jobs import job
from martwright.operators.asof import asof_join
from martwright.sources.inputs import read_input
from martwright.sources.scratch import materialize

RATE_TYPE = "decimal(12,6)"


def convert_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `order_day`, `amount_usd` and `bookings` to each order.

    An order is booked once for every rate published for its currency and day, or once at a rate of 1 if
    there is none. Rates are pre-aggregated by currency and day so that duplicates do not fan out the join:
    `bookings` is the number of times the order is booked, and `amount_usd` is the unrounded sum of those bookings.
    """
    daily_rates = rates.groupBy(
        "currency_code", F.col("rate_date").alias("order_day")
    ).agg(
        F.count("*").alias("bookings"),
        # The widest decimal type that keeps all eight decimal places when multiplied by an amount.
        F.sum(F.coalesce("rate_to_usd", F.lit(1))).cast("decimal(19,6)").alias("rate"),
    )
    return (
        orders.withColumn("order_day", F.to_date("order_ts"))
        .join(daily_rates, ["currency_code", "order_day"], "left")
        .select(
            *orders.columns,
            "order_day",
            (F.col("order_amount") * F.coalesce("rate", F.lit(1))).alias("amount_usd"),
            F.coalesce("bookings", F.lit(1)).alias("bookings"),
        )
    )


def read_usd_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_to_usd(
        read_input(spark, data_dir, "bi_orders"),
        read_input(spark, data_dir, "bi_fx_rates"),
    )


def convert_to_usd_asof(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_date`, `rate_to_usd` and `amount_usd` using the latest rate on or before the order date.

    Rates are looked up once per currency and day, not per order. The lookup is materialized so that Spark
    knows its size and can broadcast it when it is small, avoiding a shuffle of the orders.
    """
    dated_orders = orders.withColumn("order_day", F.to_date("order_ts"))
    join_keys = materialize(
        dated_orders.select("currency_code", "order_day").distinct()
    )
    lookup = asof_join(
        join_keys,
        rates.dropna(),
        ["currency_code"],
        "order_day",
        "rate_date",
        tiebreak=["rate_to_usd"],
    )
    is_usd = F.col("currency_code") == "USD"
    rate = F.when(is_usd, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("rate_to_usd"))
    return dated_orders.join(
        materialize(lookup), ["currency_code", "order_day"], "left"
    ).select(
        *orders.columns,
        F.when(~is_usd, F.col("rate_date")).alias("rate_date"),
        rate.alias("rate_to_usd"),
        (F.col("order_amount") * rate).alias("amount_usd"),
    )


@job
def orders_usd_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order to USD exactly once, forward-filling missing exchange rates.

    If a day has multiple rates, the highest is used. The USD amount is null if no rate is known as of the order date.
    """
    orders = read_input(spark, data_dir, "bi_orders").select(
        "order_id", "order_ts", "currency_code", "order_amount"
    )
    return convert_to_usd_asof(orders, read_input(spark, data_dir, "bi_fx_rates"))


@job
def revenue_rate_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far booked revenue deviates from fair value due to missing or duplicate rates, by month and currency.

    Fair value uses the last known rate. Orders with no known rate are counted but excluded from the USD totals.
    """
    rates = read_input(spark, data_dir, "bi_fx_rates")
    orders = read_input(spark, data_dir, "bi_orders").dropna(
        subset=["order_ts", "order_amount"]
    )
    usd_orders = convert_to_usd(
        convert_to_usd_asof(orders, rates).withColumnRenamed("amount_usd", "fair_usd"),
        rates,
    )
    overstatement = F.col("amount_usd").cast("decimal(37,8)") - F.col("fair_usd")
    return usd_orders.groupBy(
        F.trunc("order_day", "month").alias("order_month"), "currency_code"
    ).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("fair_usd").isNull()).alias("unrated_orders"),
        F.count_if(overstatement != 0).alias("distorted_orders"),
        total("fair_usd").alias("fair_usd"),
        total(overstatement).alias("overstated_usd"),
    )
