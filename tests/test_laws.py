"""Tests for invariants that hold for every contract and every input."""

import pytest
from pyspark.sql.functions import col, size

from rowgate import dump_json, is_valid, validate_column, validate_json
from rowgate.operators.dump import extra_paths
from rowgate.operators.redaction import redact
from rowgate.sources.feeds import ACCOUNTS, FEEDS, STAFF_LISTS, read_all_payloads

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)


def assert_same_records(df):
    """Assert that ``df`` is non-empty and ``record`` equals ``again_record`` in every row."""
    match_counts_df = df.groupBy(col("record").eqNullSafe(col("again_record"))).count()
    assert [is_equal for is_equal, _ in match_counts_df.collect()] == [True]


@parametrize_feeds
def test_records_valid_in_strict_mode_are_identical_in_lax_mode(
    spark, odd_tables, feed
):
    strict_valid_df = feed.validated(spark, odd_tables.folder, strict=True).where(
        is_valid()
    )
    assert_same_records(validate_json(strict_valid_df, feed.contract, prefix="again_"))


@parametrize_feeds
def test_json_round_trip_is_lossless_in_strict_mode(spark, odd_tables, feed):
    valid_df = feed.validated(spark, odd_tables.folder).where(is_valid())
    serialized_df = valid_df.withColumn(
        "payload", dump_json(valid_df.record, feed.contract)
    )
    assert_same_records(
        validate_json(serialized_df, feed.contract, strict=True, prefix="again_")
    )


@pytest.mark.parametrize("feed", [ACCOUNTS, STAFF_LISTS], ids=lambda feed: feed.table)
def test_json_round_trip_preserves_extra_fields_in_parent_record(
    spark, odd_tables, feed
):
    contract = feed.contract.with_extra("allow")
    valid_df = feed.validated(spark, odd_tables.folder, contract)
    valid_df = valid_df.where(size(extra_paths(valid_df.record, contract)) > 0)
    serialized_df = valid_df.withColumn("payload", dump_json(valid_df.record, contract))
    assert_same_records(
        validate_json(serialized_df, contract, strict=True, prefix="again_")
    )


@parametrize_feeds
def test_revalidation_leaves_typed_record_unchanged(spark, odd_tables, feed):
    valid_df = feed.validated(spark, odd_tables.folder).where(is_valid())
    assert_same_records(
        validate_column(valid_df, feed.contract, "record", prefix="again_")
    )


def test_redaction_is_idempotent(spark, odd_tables):
    redacted_df = redact(
        read_all_payloads(spark, odd_tables.folder), ["password", "größe"]
    )
    rerun_df = redact(
        redacted_df.withColumn("first", redacted_df.payload), ["password", "größe"]
    )
    assert not redacted_df.where("array_contains(removed_paths, 'größe')").isEmpty()
    assert rerun_df.where(
        "NOT (payload <=> first) OR array_size(removed_paths) > 0"
    ).isEmpty()
