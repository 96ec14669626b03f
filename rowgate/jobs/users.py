"""Jobs for flat user records: type coercion, strict validation, defaults and field aliases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    explode,
    lit,
    replace,
    uuid,
    when,
)

from rowgate.contracts import IDENTIFIER, INTEGER, TEXT, Field, Record
from rowgate.functions.columns import alias_columns
from rowgate.functions.faults import fault_list, is_valid
from rowgate.jobs import job
from rowgate.operators.dump import dump, dump_json
from rowgate.operators.inspection import mistyped
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import report, store_verdicts
from rowgate.sources.feeds import USERS, with_document
from rowgate.sources.store import Store


def fresh_id() -> Column:
    """Generate a random ID of 32 hex digits."""
    return replace(uuid(), lit("-"))


USER = Record("User", [Field("id", INTEGER), Field("name", TEXT, default="Jane Doe")])
LOGIN = Record("Login", [Field("id", INTEGER), Field("username", TEXT)])
NEW_USER = Record(
    "NewUser",
    [
        Field("id", IDENTIFIER, default_factory=fresh_id),
        Field("name", TEXT, default="John Doe"),
    ],
)
API_USER = Record("ApiUser", [Field("name", TEXT, alias="username")])


@job
def user_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate user payloads and write each valid user both as columns and as a JSON line.

    ``fields_set`` distinguishes a name supplied in the payload from a default value.
    """
    store = Store(spark, output_dir)
    validated = USERS.validated(spark, data_dir, USER, supplied=True)
    stored = store_verdicts(store, validated, ["payload_id", "supplied"])
    record_json = dump_json(col("record"), USER).alias("record_json")
    store.replace(
        "json_lines", stored.where(is_valid()).select(record_json), file_format="text"
    )
    fields_set = when(is_valid(), array_join("supplied", ",")).alias("fields_set")
    return stored.select(
        "payload_id", fault_list().alias("errors"), "record.*", fields_set, record_json
    )


@job
def user_type_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first type mismatch in each user payload, with the expected and actual types.

    Values are not coerced, so ``"123"`` is not a valid ID. Payloads that pass produce no rows.
    """
    return mistyped(USERS.read(spark, data_dir), USER, "payload_id")


@job
def login_strict_and_lax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each login payload against the same contract in both lax and strict mode.

    Each payload is parsed only once, and the validation mode is passed as a column.
    """
    logins = with_document(USERS.read(spark, data_dir))
    logins_by_mode = logins.select(
        "payload_id", "document", explode(lit(["lax", "strict"])).alias("read_mode")
    ).withColumn("is_strict", col("read_mode") == "strict")
    validated = validate_json(logins_by_mode, LOGIN, "document", strict="is_strict")
    return report(validated, "payload_id", "read_mode")


@job
def user_default_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing user IDs with generated values and missing names with a constant default.

    The random IDs are generated once, at write time. The result is read from the written table.
    """
    validated = USERS.validated(spark, data_dir, NEW_USER, supplied=True)
    stored = store_verdicts(
        Store(spark, output_dir), validated, ["payload_id", "supplied"]
    )
    is_generated = when(is_valid(), ~array_contains("supplied", "id"))
    supplied_id = when(~is_generated, col("record.id"))
    return stored.select(
        "payload_id",
        *alias_columns(
            errors=fault_list(), id_is_fresh=is_generated, supplied_id=supplied_id
        ),
        "record.*",
    )


@job
def user_alias_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map between the API alias ``username`` and the database column ``name`` with one contract.

    The ``accepted`` table uses the declared field names, and ``external`` uses the API aliases.
    """
    store = Store(spark, output_dir)
    stored = store_verdicts(
        store, USERS.validated(spark, data_dir, API_USER), ["payload_id"]
    )
    record = col("record")
    external = stored.where(is_valid()).withColumn(
        "record", dump(record, API_USER, by_alias=True)
    )
    store.replace("external", external.select("payload_id", "record.*"))
    return stored.select(
        "payload_id",
        fault_list().alias("errors"),
        "record.name",
        dump_json(record, API_USER, by_alias=True).alias("external_json"),
        dump_json(record, API_USER).alias("internal_json"),
    )
