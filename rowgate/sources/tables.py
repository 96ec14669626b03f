"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.sources.folders import file_bytes

_PAYLOAD_SCHEMA = (
    "payload_id bigint, producer_id bigint, received_at timestamp_ntz, payload string"
)
_OUTLET_PAYLOAD_SCHEMA = f"{_PAYLOAD_SCHEMA}, outlet_id bigint"
_VARIABLE_LOG_SCHEMA = """
    assignment_id bigint, deployment_id bigint, var_name string, var_value string,
    set_at timestamp_ntz"""

SCHEMAS = {
    "account_messages": """
        message_id bigint, account_id bigint, producer_id bigint,
        sent_at timestamp_ntz, received_at timestamp_ntz, payload string""",
    "user_payloads": _PAYLOAD_SCHEMA,
    "person_payloads": _PAYLOAD_SCHEMA,
    "restaurant_payloads": _OUTLET_PAYLOAD_SCHEMA,
    "menu_payloads": _OUTLET_PAYLOAD_SCHEMA,
    "staff_payloads": _OUTLET_PAYLOAD_SCHEMA,
    "producers": """
        producer_id bigint, producer_name string, channel string, validation_mode string,
        extra_policy string, reject_budget_pct int,
        aliases array<struct<field_name string, alias_key string>>""",
    "account_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "outlets": """
        outlet_id bigint, outlet_name string, outlet_location string,
        owner_contact struct<name string, email string>,
        address struct<street string, city string, state string, zip_code string>,
        employees array<struct<name string, position string, email string>>,
        number_of_seats double, delivery string, website string""",
    "food_rows": """
        food_id bigint, outlet_id bigint, line_no int, food_name string, price string,
        ingredients array<string>""",
    "env_vars": _VARIABLE_LOG_SCHEMA,
    "env_files": "deployment_id bigint, collected_at timestamp_ntz, file_text string",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
    "partner_restaurants": _OUTLET_PAYLOAD_SCHEMA,
    "partner_menus": _OUTLET_PAYLOAD_SCHEMA,
    "runtime_vars": _VARIABLE_LOG_SCHEMA,
    "secret_files": "file_id bigint, deployment_id bigint, file_name string, file_text string",
}

_MIN_TASK_BYTES = 256 * 1024
_SMALL_TABLE_BYTES = 512 * 1024 * 1024
_SMALL_TABLE_FILES = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the ``food_rows`` table."""
    return repartition_if_small(read_table(spark, data_dir, "food_rows")).distinct()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across cores so expensive per-row work does not run in one task.

    Parquet cannot be split below row group level. A table that is large, or has enough files to
    keep the cores busy, is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files > min(parallelism // 2, _SMALL_TABLE_FILES):
        return df
    num_partitions = min(
        parallelism, (file_bytes(df, up_to=_SMALL_TABLE_BYTES) or 0) // _MIN_TASK_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > num_files else df
