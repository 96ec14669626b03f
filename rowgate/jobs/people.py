"""Jobs for owner and person records, using custom validation rules and computed fields."""

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    try_subtract,
    when,
)

from rowgate.contracts import (
    INTEGER,
    TEXT,
    Check,
    Computed,
    Field,
    ListOf,
    PythonRule,
    Record,
    Rewrite,
    forbid_key,
)
from rowgate.functions.columns import alias_columns, struct_of
from rowgate.functions.faults import ROOT_PATH, fault_list, is_valid
from rowgate.functions.text import title_case
from rowgate.jobs import job
from rowgate.operators.dump import dump, dump_json, flatten_leaves
from rowgate.operators.validate import validate_json
from rowgate.operators.verdicts import (
    InvalidRowError,
    accepted,
    publish_all_or_nothing,
    report,
    store_verdicts,
)
from rowgate.records import OWNER
from rowgate.sources.feeds import PEOPLE, STAFF_LISTS, Feed, union_feed_results
from rowgate.sources.store import Store

SENSITIVE_KEYS = ("password", "card_number")
ADULT_AGE = 18

TITLED_OWNER = OWNER.with_field(
    "name",
    type=TEXT.where(
        Check(lambda name: name.contains(" "), "must hold a space"), Rewrite(title_case)
    ),
)
SCREENED_OWNER = OWNER.with_options(
    before=[forbid_key(key) for key in SENSITIVE_KEYS]
).where(Check(lambda owner: owner["name"].contains(" "), "the name must hold a space"))
PERSON = Record("Person", [Field("name", TEXT), Field("birth_year", INTEGER)])


def age_in(year: int, birth_year: Column) -> Column:
    """Return the age reached in ``year``, or null on 64-bit overflow."""
    return try_subtract(lit(year), birth_year)


def person_with_age(year: int, stored: bool = True) -> Record:
    """Build a person contract with an ``age`` field computed for ``year``."""
    age = Computed("age", lambda person: age_in(year, person["birth_year"]), stored)
    return PERSON.with_options(computed=[age])


def build_adult_contract(year: int) -> Record:
    """Build a contract for adults as of ``year``. Age changes every year, so it is not stored."""
    min_age_check = Check(
        lambda birth_year: birth_year <= year - ADULT_AGE,
        f"must be {ADULT_AGE} or more years ago",
    )
    return person_with_age(year, stored=False).with_field(
        "birth_year", type=INTEGER.where(min_age_check)
    )


def two_words(name: str) -> str:
    """Normalize a name to Unicode NFKC and collapse whitespace, requiring at least two words."""
    words = re.findall(r"[^ \t\n]+", unicodedata.normalize("NFKC", name))
    if len(words) < 2:
        raise ValueError("needs two words")
    return " ".join(words)


@job
def owner_name_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept owners whose name contains a space, and store the name in title case."""
    validated_df = PEOPLE.validated(spark, data_dir, TITLED_OWNER)
    stored_df = store_verdicts(Store(spark, output_dir), validated_df, ["payload_id"])
    return report(stored_df, "payload_id").drop("is_valid")


@job
def owner_sensitive_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject owner payloads that contain a password or card number before validating any field.

    ``failed_stage`` is the validation stage that failed: parse, before, fields or after. The
    quarantine table stores ids and errors but no payloads, so secrets are never persisted.
    """
    validated_df = PEOPLE.validated(spark, data_dir, SCREENED_OWNER)
    stored_df = store_verdicts(
        Store(spark, output_dir), validated_df, ["payload_id"], evidence=[]
    )
    first_error = get("faults", 0)
    failed_stage = (
        when(first_error["path"] != ROOT_PATH, "fields")
        .when(first_error["code"] == "forbidden_key", "before")
        .when(first_error["code"] == "rule", "after")
        .when(~is_valid(), "parse")
    )
    banned_keys = [
        when(first_error["message"] == rule.message, rule.limit)
        for rule in SCREENED_OWNER.before
    ]
    return stored_df.select(
        "payload_id",
        *alias_columns(
            failed_stage=failed_stage,
            errors=fault_list(),
            banned_key=coalesce(*banned_keys),
        ),
        "record.*",
    )


@job
def person_age_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Export valid person records with the age reached in ``year``.

    The year is passed in rather than read from the system clock, so reruns are deterministic.
    """
    contract = person_with_age(year)
    people_df = accepted(PEOPLE.validated(spark, data_dir, contract), "payload_id")
    stored_df = Store(spark, output_dir).replace("people", people_df)
    return stored_df.withColumn(
        "record_json", dump_json(struct(*stored_df.columns), contract)
    )


@job
def person_adult_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Accept people who are at least 18 in ``year``. Their age is returned but not stored."""
    contract = build_adult_contract(year)
    record = col("record")
    validated_df = PEOPLE.validated(spark, data_dir, contract)
    output_df = validated_df.withColumn("record", dump(record, contract))
    return store_verdicts(Store(spark, output_dir), output_df, ["payload_id"]).select(
        "payload_id",
        fault_list().alias("errors"),
        "record.*",
        *alias_columns(
            age=age_in(year, record["birth_year"]),
            record_json=dump_json(record, contract),
        ),
    )


@job
def custom_name_rule(
    spark: SparkSession, data_dir: str, rule: Callable[[str], str] = two_words
) -> DataFrame:
    """Apply a custom Python rule to the names in the people and staff list feeds.

    Returns one row per string-valued name, with either the cleaned name or the rejection reason.
    """
    name_contract = Record("Named", [Field("name", TEXT.where(PythonRule(rule)))])
    contracts = {PEOPLE: name_contract, STAFF_LISTS: ListOf(name_contract)}
    null_string = lit(None).cast("string")

    def validate_names(feed: Feed, df: DataFrame) -> DataFrame:
        contract = contracts[feed]
        accepted_names = transform(
            flatten_leaves(col("record"), contract.data_type),
            lambda leaf: struct_of(
                name_path=leaf["leaf_path"],
                clean_name=leaf["leaf_value"],
                refusal=null_string,
            ),
        )
        rejected_names = transform(
            F.filter("faults", lambda error: error["code"] == "rule"),
            lambda error: struct_of(
                name_path=error["path"],
                clean_name=null_string,
                refusal=error["message"],
            ),
        )
        return (
            validate_json(df, contract, partial=True)
            .select("record_id", inline(concat(accepted_names, rejected_names)))
            .where(isnotnull(coalesce("clean_name", "refusal")))
        )

    names_df = union_feed_results(spark, data_dir, validate_names, list(contracts))
    return names_df.withColumnRenamed("record_id", "payload_id")


@job
def fail_fast_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the valid owners, then try to atomically overwrite them with the full raw feed.

    Returns one row per load: whether an invalid row aborted it, that row's id and error, and the
    table's row count.
    """
    store = Store(spark, output_dir)

    def try_publish(name: str, input_df: DataFrame) -> DataFrame:
        invalid_id = error_summary = None
        try:
            publish_all_or_nothing(
                store, "owners", validate_json(input_df, OWNER), "payload_id"
            )
        except InvalidRowError as error:
            invalid_id, error_summary = error.row, f"{error.path}:{error.code}"
        return input_df.select(
            *alias_columns(
                load_name=lit(name),
                offered=count("*"),
                stopped=lit(error_summary is not None),
                table_rows=store.read("owners").select(count("*")).scalar(),
                bad_payload_id=lit(invalid_id).cast("bigint"),
                bad_fault=lit(error_summary).cast("string"),
            )
        )

    raw_df = PEOPLE.read(spark, data_dir)
    valid_df = validate_json(raw_df, OWNER).where(is_valid()).select(*raw_df.columns)
    return try_publish("screened", valid_df).unionByName(try_publish("raw", raw_df))
