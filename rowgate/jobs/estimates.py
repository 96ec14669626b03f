"""Approximate metrics from sketches and samples, where exact results need too costly a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import error_counts, is_valid
from rowgate.jobs import job
from rowgate.operators.groups import top_n_per_key
from rowgate.operators.inspection import objects, unknown_keys
from rowgate.operators.validate import validate_json
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import (
    ACCOUNTS,
    OBJECT_FEEDS,
    Feed,
    union_feed_results,
    received_day,
)
from rowgate.sources.scratch import materialize
from rowgate.sources.store import Store

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_PROFILED_FIELDS = ACCOUNT.only("username", "age", "height", "balance").without_rules()
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2000
_TRACKED_KEYS = 10_000


@job
def approx_affected_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct accounts affected by each error type, per week and over ``all`` weeks.

    Stores one HyperLogLog sketch per week and error type, with a standard error under 1 percent.
    The overall estimate merges them; any range of weeks can be merged without rereading messages.
    """
    error_cols = ["field_path", "code"]
    week = trunc(received_day(), "week").cast("string").alias("period")
    validated = ACCOUNTS.validated(spark, data_dir).where(isnotnull("account_id"))
    errors = ACCOUNTS.once(
        validated.select("message_id", "account_id", week, inline(error_counts()))
    )
    weekly_sketches = errors.groupBy("period", *error_cols).agg(
        *alias_columns(
            messages=count("*"), accounts=hll_sketch_agg("account_id", _HLL_PRECISION)
        )
    )
    return (
        Store(spark, output_dir)
        .replace("sketches", weekly_sketches)
        .withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period", *error_cols)
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("accounts_estimate"),
        )
    )


@job
def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of account fields before bounds are applied, to help choose the bounds.

    Each estimate is an observed value, with a rank error of at most 0.05 percent.
    """
    record = col("record")
    measures = {
        name: record[name].cast("double") for name in ("age", "height", "balance")
    }
    measures["username_length"] = length(record["username"]).cast("double")
    validated = ACCOUNTS.validated(spark, data_dir, _PROFILED_FIELDS, partial=True)
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        ACCOUNTS.once(validated.select("message_id", *alias_columns(**measures)))
        .unpivot([], list(measures), "measure", "value")
        .dropna()
        .groupBy("measure")
        .agg(
            *alias_columns(
                value_count=count("*"), pct=lit(list(PERCENTILES)), estimate=quantiles
            )
        )
        .select("measure", "value_count", inline(arrays_zip("pct", "estimate")))
        .select("measure", "pct", "value_count", "estimate")
    )


@job
def approx_frequent_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 1 percent of a feed's undeclared key occurrences.

    Many keys occur only once. A fixed-size frequent-items sketch keeps this long tail out of the
    shuffle, with a count error below 0.05 percent of the total.
    """

    def explode_unknown_keys(feed: Feed, df: DataFrame) -> DataFrame:
        keys = unknown_keys(col("members"), feed.contract)
        return objects(df).select("record_id", explode(keys).alias("key"))

    # The threshold is slightly below 1 percent so that sketch error cannot cause false negatives.
    top_keys = call_function("approx_top_k", col("key"), lit(200), lit(_TRACKED_KEYS))
    return (
        union_feed_results(spark, data_dir, explode_unknown_keys, OBJECT_FEEDS)
        .groupBy("feed")
        .agg(*alias_columns(total=count("*"), top=top_keys))
        .select("feed", "total", inline("top").alias("unknown_key", "estimate"))
        .where(col("estimate") >= 0.009 * col("total"))
        .select("feed", "unknown_key", "total", "estimate")
    )


@job
def sampled_reject_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Estimate each producer's reject rate from a uniform sample, as a check before a full run.

    Samples the ``size`` messages per producer with the lowest seeded ID hashes, independent of row
    order and content. Sampling shuffles only IDs, and only sampled payloads are parsed.
    """
    messages = ACCOUNTS.read(spark, data_dir)
    ids = ACCOUNTS.once(messages.select("message_id", "producer_id"))
    sort_keys = [xxhash64(lit(seed), "message_id"), col("message_id")]
    sampled_ids = materialize(
        top_n_per_key(ids, ["producer_id"], sort_keys, size, "place").select(
            "message_id"
        )
    )
    sample = ACCOUNTS.once(
        messages.join(sampled_ids, "message_id", "left_semi").select(
            *ids.columns, "payload"
        )
    )
    results = validate_json(sample, ACCOUNT).select(
        *ids.columns, is_valid().alias("is_valid")
    )
    rates = (
        Store(spark, output_dir)
        .replace("sample", results)
        .groupBy("producer_id")
        .agg(
            *alias_columns(
                sampled=count("*"), sample_rejected=count_if(~col("is_valid"))
            )
        )
        .withColumn("reject_rate", col("sample_rejected") / col("sampled"))
    )
    return (
        ids.groupBy("producer_id")
        .agg(count("*").alias("messages"))
        .join(rates, "producer_id")
    )
