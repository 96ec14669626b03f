"""Outlier detection and schema matching trained on historical account messages."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log10,
    log2,
    transform,
    when,
)

from rowgate.contracts import BOOLEAN
from rowgate.functions import documents, numbers
from rowgate.functions.columns import let, alias_columns, struct_of
from rowgate.functions.times import start_of_day
from rowgate.jobs import job
from rowgate.operators.inspection import objects
from rowgate.operators.ordered import exact_quantiles
from rowgate.operators.verdicts import accepted
from rowgate.records import ACCOUNT
from rowgate.sources.feeds import ACCOUNTS
from rowgate.sources.store import Store

NO_FIELD = "none"

_TRAINING_END = date(2025, 1, 1)
_BOUNDED_FIELDS = ("age", "height", "balance")
# A value signature must cover roughly this fraction of a field's values to outscore NO_FIELD.
_NO_FIELD_LIKELIHOOD = 0.02


@job
def learned_field_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = _TRAINING_END,
    reach: float = 3.0,
) -> DataFrame:
    """Flag numbers that pass the contract but are outliers relative to earlier valid accounts.

    The bounds are ``reach`` interquartile ranges (IQR) outside the exact quartiles of the training
    messages. They are written to the ``bounds`` table and applied to later messages.
    """
    validated = ACCOUNTS.validated(spark, data_dir)
    is_training = col("received_at") < start_of_day(train_before)

    def unpivot_valid_values(messages: DataFrame) -> DataFrame:
        numeric_cols = [col(name).cast("double") for name in _BOUNDED_FIELDS]
        deduplicated = ACCOUNTS.once(
            accepted(messages, "message_id").select("message_id", *numeric_cols)
        )
        return deduplicated.unpivot(
            "message_id", list(_BOUNDED_FIELDS), "field_name", "field_value"
        )

    quartiles = exact_quantiles(
        unpivot_valid_values(validated.where(is_training)),
        ["field_name"],
        "field_value",
        q1=Fraction(1, 4),
        q3=Fraction(3, 4),
    )
    q1, q3 = col("q1"), col("q3")
    bounds = quartiles.select(
        "field_name",
        *alias_columns(
            lower_bound=q1 - reach * (q3 - q1), upper_bound=q3 + reach * (q3 - q1)
        )
    )
    stored_bounds = Store(spark, output_dir).replace("bounds", bounds)

    value = col("field_value")
    side = when(value < col("lower_bound"), "low").when(
        value > col("upper_bound"), "high"
    )
    return (
        unpivot_valid_values(validated.where(~is_training))
        .join(broadcast(stored_bounds), "field_name")
        .select(
            "message_id",
            "field_name",
            value,
            "lower_bound",
            "upper_bound",
            side.alias("side"),
        )
        .where(isnotnull("side"))
    )


@job
def learned_field_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = _TRAINING_END,
) -> DataFrame:
    """Match each producer's keys to account fields using only their values, ignoring key names.

    Writes the model to the ``model`` table. ``confidence`` is the mean probability of the matched
    field across the key's values.
    """
    messages = ACCOUNTS.read(spark, data_dir)
    is_training = col("received_at") < start_of_day(train_before)
    model = Store(spark, output_dir).replace(
        "model", train_matcher(messages.where(is_training))
    )
    return match_fields(messages.where(~is_training), model)


def train_matcher(messages: DataFrame) -> DataFrame:
    """Compute P(field | value signature) by Bayes' rule with uniform priors; see :func:`look`."""
    counts = _count_value_signatures(messages).where(
        col("sent_key").isin(ACCOUNT.field_names)
    )
    likelihood = F.sum("values") / F.sum(F.sum("values")).over(
        Window.partitionBy("sent_key")
    )
    evidence = F.sum("likelihood") + _NO_FIELD_LIKELIHOOD
    posteriors = {
        name: F.sum(when(col("sent_key") == name, col("likelihood")).otherwise(0))
        / evidence
        for name in ACCOUNT.field_names
    }
    return (
        counts.groupBy("sent_key", "look")
        .agg(likelihood.alias("likelihood"))
        .groupBy("look")
        .agg(
            *alias_columns(**posteriors),
            (_NO_FIELD_LIKELIHOOD / evidence).alias(NO_FIELD)
        )
    )


def match_fields(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Return the most likely field for each producer and key, based on the key's values."""
    weight = col("values")
    scores = [
        struct_of(
            confidence=F.sum(weight * col(name)) / F.sum(weight),
            matched_field=lit(name),
        )
        for name in (*ACCOUNT.field_names, NO_FIELD)
    ]
    # Safe to broadcast: only a few hundred signatures are possible, regardless of training data.
    return (
        _count_value_signatures(messages)
        .join(broadcast(model), "look", "left")
        .fillna({NO_FIELD: 1.0} | dict.fromkeys(ACCOUNT.field_names, 0.0))
        .groupBy("producer_id", "sent_key")
        .agg(*alias_columns(value_count=F.sum(weight), best=greatest(*scores)))
        .select(
            "producer_id",
            "sent_key",
            "value_count",
            "best.matched_field",
            "best.confidence",
        )
    )


def look(value: Column) -> Column:
    """Return a coarse signature of a JSON value, treating quoted and unquoted numbers alike."""

    def build_signature(json_type: Column, text: Column) -> Column:
        abs_value = F.abs(text.try_cast("double"))
        magnitude = least(floor(log10(greatest(abs_value, lit(1)))), lit(9))
        number_type = when(abs_value % 1 == 0, "whole").otherwise("fractional")
        separators = concat_ws(
            "", *(when(text.contains(char), char) for char in "@ -/")
        )
        length_bucket = least(floor(log2(length(text) + 1)), lit(6))
        return (
            when(json_type.isin("array", "object"), json_type)
            .when(isnotnull(BOOLEAN.convert(json_type, text)), "flag")
            .when(numbers.is_numeric(text), concat_ws(":", number_type, magnitude))
            .when(
                json_type == "string",
                concat_ws(":", lit("text"), separators, length_bucket),
            )
        )

    parts = struct_of(kind=documents.kind(value), text=documents.text(value))
    return let(parts, lambda p: build_signature(p["kind"], p["text"]))


def _count_value_signatures(messages: DataFrame) -> DataFrame:
    """Count non-null values by producer, key and value signature."""
    signatures = transform(
        documents.entries(col("members")), lambda e: e.withField("value", look(e.value))
    )
    return (
        ACCOUNTS.once(
            objects(messages).select(
                "message_id", "producer_id", signatures.alias("looks")
            )
        )
        .select("producer_id", inline("looks").alias("sent_key", "look"))
        .where(isnotnull("look"))
        .groupBy("producer_id", "sent_key", "look")
        .agg(count("*").alias("values"))
    )
