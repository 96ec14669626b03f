"""Validate events that have both typed columns and an embedded JSON column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rowgate.contracts import DOUBLE, INTEGER, Field, Json, Record, gt, le
from rowgate.jobs import job
from rowgate.operators.validate import validate_table
from rowgate.operators.verdicts import fault_rows
from rowgate.sources.tables import read_table, repartition_if_small

PROPERTIES = Record("Properties", [Field("k", INTEGER.where(gt(0), le(90)))])
EVENT = Record(
    "Event", [Field("value", DOUBLE.where(le(200))), Field("props", Json(PROPERTIES))]
)


@job
def event_contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event contract violations by event type, field path and error code."""
    events = repartition_if_small(read_table(spark, data_dir, "events"))
    return (
        fault_rows(validate_table(events, EVENT), "event_type")
        .groupBy("event_type", col("path").alias("fault_path"), "code")
        .agg(count("*").alias("faults"))
    )
