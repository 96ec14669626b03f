"""Jobs that analyze account message rejections over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, unix_date, zeroifnull

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import is_valid
from rowgate.functions.times import seconds_between
from rowgate.jobs import job
from rowgate.operators.ordered import Ordered
from rowgate.sources.feeds import ACCOUNTS, received_day


@job
def reject_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    base_days: int = 7,
    factor: int = 2,
    min_rejected: int = 3,
) -> DataFrame:
    """Flag days when a producer's reject rate exceeds ``factor`` times its rolling baseline."""
    validated_df = ACCOUNTS.validated(spark, data_dir)
    results_df = validated_df.select(
        "message_id", "producer_id", received_day(), is_valid().alias("valid")
    )
    daily_counts_df = (
        ACCOUNTS.once(results_df)
        .groupBy("producer_id", "received_day")
        .agg(*alias_columns(messages=count("*"), rejected=count_if(~col("valid"))))
    )
    # Each producer has one row per day, so window partitions stay small at any message volume.
    baseline_window = (
        Window.partitionBy("producer_id")
        .orderBy(unix_date("received_day"))
        .rangeBetween(-base_days, -1)
    )
    # Cross-multiply to compare rates exactly. Use decimals, as the products can overflow 64 bits.
    message_count, reject_count = (
        col(name).cast("decimal(19,0)") for name in ("messages", "rejected")
    )
    exceeds_threshold = (
        reject_count * col("base_messages")
        > factor * col("base_rejected") * message_count
    )
    return daily_counts_df.withColumns(
        {
            f"base_{name}": zeroifnull(F.sum(name).over(baseline_window))
            for name in ("messages", "rejected")
        }
    ).withColumn("is_spike", (reject_count >= min_rejected) & exceeds_threshold)


@job
def reject_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive rejections per account, and the valid message that ended each."""
    order_cols = ["received_at", "message_id"]
    validated_df = ACCOUNTS.validated(spark, data_dir).where(isnotnull("account_id"))
    results_df = ACCOUNTS.once(
        validated_df.select("account_id", *order_cols, is_valid().alias("valid"))
    )
    episodes_df = (
        Ordered.of(results_df, ["account_id"], order_cols)
        .runs(["valid"])
        .where(~col("valid"))
    )
    return episodes_df.select(
        "account_id",
        col("message_id").alias("first_message_id"),
        col("received_at").alias("started_at"),
        col("run_length").alias("attempts"),
        col("next.message_id").alias("fixed_by"),
        seconds_between(col("received_at"), col("next.received_at")).alias(
            "seconds_to_fix"
        ),
    )
