"""Validation of a folder of raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, trim, when

from rowgate.contracts import Type
from rowgate.functions.columns import column_named
from rowgate.functions.faults import is_valid
from rowgate.operators.validate import validate_column, validate_json
from rowgate.sources.csv_lines import validate_csv

FILE = "source_file"


def validate_files(
    spark: SparkSession,
    path: str,
    contract: Type,
    file_format: str = "json",
    strict: bool = False,
) -> DataFrame:
    """Return one validated row per line or table row, with its ``source_file`` and raw ``payload``.

    JSON Lines and CSV are read as text, because Spark's built-in readers would coerce or drop the
    values the contract needs to check. Other formats are read as typed columns, and the payload
    of a rejected row is that row serialized as JSON.
    """
    source_file = col("_metadata.file_path").alias(FILE)
    if file_format in ("json", "csv"):
        lines_df = spark.read.text(path).select(
            source_file, col("value").alias("payload")
        )
        if file_format == "json":
            return validate_json(
                lines_df.where(trim("payload") != ""), contract, strict=strict
            )
        if strict:
            raise ValueError("CSV holds only text, so it cannot be read strictly")
        return validate_csv(lines_df, contract, "payload")
    raw_df = spark.read.format(file_format).load(path)
    payload_df = raw_df.select(
        source_file, struct(*map(column_named, raw_df.columns)).alias("payload")
    )
    validated_df = validate_column(payload_df, contract, "payload", strict=strict)
    return validated_df.withColumn("payload", when(~is_valid(), to_json("payload")))
